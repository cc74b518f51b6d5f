"""Derived payment columns: sign, normalised amount and description."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygate.functions.parsing import round_to_cents

INCOME_CATEGORY = "Salary"
MIN_AMOUNT = Decimal("0.50")


def type_for_category(category: Column) -> Column:
    """Return ``CREDIT`` for the income category and ``DEBIT`` for anything else, including null."""
    return F.when(category == INCOME_CATEGORY, "CREDIT").otherwise("DEBIT")


def signed_amount(amount: Column, transaction_type: Column) -> Column:
    """Return the balance change: the amount, negated unless the type is exactly ``CREDIT``."""
    return F.when(transaction_type == "CREDIT", amount).otherwise(-amount)


def normalize_amount(amount: Column) -> Column:
    """Round the absolute amount to cents, with a ``MIN_AMOUNT`` floor; null on null or overflow."""
    abs_amount = F.abs(round_to_cents(amount))
    return F.when(abs_amount < MIN_AMOUNT, MIN_AMOUNT).otherwise(abs_amount)


def describe_transaction(merchant: Column, channel: Column) -> Column:
    """Return ``<merchant> - <channel>``, falling back to whichever is non-null."""
    return F.coalesce(F.concat(merchant, F.lit(" - "), channel), merchant, channel)
