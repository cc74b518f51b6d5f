"""Validation rules that determine whether an incoming transaction is loaded or quarantined."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.parsing import is_missing, read_text, read_time
from tallygate.functions.times import scheduled_time_column, time_literal
from tallygate.operators import rules
from tallygate.operators.conform import (
    corrupt_record_rules,
    layout_rules,
    parse,
    parsed_value,
)
from tallygate.operators.joins import skew_join
from tallygate.operators.keys import find_conflicting_keys, flag_key_conflicts
from tallygate.operators.projection import with_columns_computed_once, with_parameters
from tallygate.operators.rules import REASONS, Rule
from tallygate.operators.sizing import repartition_small_scan
from tallygate.schemas import TRANSACTION_TYPES, TRANSACTIONS

# Fields that every transaction must have.
CRITICAL_FIELDS = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_type",
)

DUPLICATE_ID = "duplicate_transaction_id"
UNKNOWN_ACCOUNT = "unknown_account_id"


@dataclass(frozen=True)
class Limits:
    """Maximum amount and age of a retail transaction. Both values appear in the reason codes."""

    amount: int = 1_000_000
    age_years: int = 5


DEFAULT_LIMITS = Limits()


@cache
def critical_fields_rule() -> Rule:
    """Require all critical fields. An unparseable value does not count as missing."""
    return rules.required(
        "null_critical_field", *[read_text(F.col(n)) for n in CRITICAL_FIELDS]
    )


def transaction_type_rule() -> Rule:
    """Require the transaction type to be exactly ``DEBIT`` or ``CREDIT``."""
    transaction_type = F.col("transaction_type")
    return rules.allowed_values(
        "invalid_transaction_type", transaction_type, TRANSACTION_TYPES
    )


def value_rules(now: Column, limits: Limits = DEFAULT_LIMITS) -> list[Rule]:
    """Return the type, amount and timestamp rules for parsed rows, in reporting order."""
    amount = parsed_value("amount")
    timestamp = parsed_value("transaction_date")
    return [
        transaction_type_rule(),
        rules.non_negative(amount),
        rules.not_future(timestamp, now),
        rules.max_magnitude(amount, limits.amount),
        rules.max_age(timestamp, now, limits.age_years),
    ]


def storage_rules() -> list[Rule]:
    """Return the transactions table constraints not covered by the critical-fields rule."""
    covered_codes = {f"null_required_{name}" for name in CRITICAL_FIELDS}
    return [
        rule for rule in layout_rules(TRANSACTIONS) if rule.code not in covered_codes
    ]


@cache
def duplicate_key() -> Column:
    """Return the deduplication key for raw rows. All missing ids map to the same key."""
    return F.coalesce(read_text(F.col("transaction_id")), F.lit(""))


def validate(
    feed: DataFrame,
    now: Column,
    limits: Limits = DEFAULT_LIMITS,
    extra_rules: Sequence[Rule] = (),
    stored: DataFrame | None = None,
    mark: datetime | None = None,
) -> DataFrame:
    """Parse a batch of raw transactions and tag each row with all of its failure reasons.

    ``feed`` needs a unique ``line_id`` giving arrival order. A row is a duplicate if any earlier
    row, valid or not, has the same id. The same pass sets ``is_stored`` for ids in ``stored``.
    Incremental loads can pass their high-water ``mark`` to avoid that lookup for rows they skip.
    """
    stored_ids = None if stored is None else stored.select(TRANSACTIONS.key)
    parsed_df = with_parameters(
        parse_and_flag_duplicates(feed, duplicate_key(), stored_ids, mark), _now=now
    )
    return _tag_failure_reasons(
        parsed_df, [*_standard_rules(limits), *corrupt_record_rules(feed), *extra_rules]
    )


def validate_each_day(feed: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Validate all delivery days at once, each as a separate batch at its scheduled run time."""
    batch_date = F.col("batch_date")
    key = F.concat_ws(" ", F.unix_date(batch_date), duplicate_key())
    parsed_df = parse_and_flag_duplicates(feed, key).withColumn(
        "_now", scheduled_time_column(batch_date)
    )
    return _tag_failure_reasons(parsed_df, _standard_rules(limits)).drop("is_stored")


def parse_and_flag_duplicates(
    feed: DataFrame,
    key: Column,
    stored: DataFrame | None = None,
    mark: datetime | None = None,
) -> DataFrame:
    """Parse raw transactions and add ``is_repeat`` and ``is_stored`` flags based on ``key``.

    Keys whose rows are all at or before the high-water ``mark`` are not looked up in ``stored``.
    """
    is_load_candidate = None
    if mark is not None and "transaction_date" in feed.columns:
        is_late = read_time(F.col("transaction_date")) <= time_literal(mark)
        is_load_candidate = ~is_late.eqNullSafe(True)
    conflicting_keys = find_conflicting_keys(
        feed, key, "line_id", stored, is_load_candidate
    )
    # Parse last, so it runs only once and parsed values are not shuffled with the raw strings.
    return parse(
        flag_key_conflicts(
            repartition_small_scan(feed, "line_id"), key, "line_id", conflicting_keys
        ),
        TRANSACTIONS,
    )


@cache
def _standard_rules(limits: Limits) -> tuple[Rule, ...]:
    return *value_rules(F.col("_now"), limits), *storage_rules()


def _tag_failure_reasons(
    flagged_df: DataFrame, trailing_rules: Sequence[Rule]
) -> DataFrame:
    evaluated_df = with_columns_computed_once(
        flagged_df,
        _leading=critical_fields_rule().reason,
        _trailing=rules.build_failure_reasons(trailing_rules),
    )
    reasons = rules.combine_reasons(
        F.col("_leading"), F.when(F.col("is_repeat"), DUPLICATE_ID), F.col("_trailing")
    )
    return evaluated_df.withColumn(REASONS, reasons).drop(
        "_now", "_leading", "_trailing", "is_repeat"
    )


def tag_unknown_accounts(
    tagged_df: DataFrame, accounts: DataFrame, feed: DataFrame | None = None
) -> DataFrame:
    """Add a failure reason to rows whose ``account_id`` is not in the account master.

    Pass the source ``feed`` to detect skewed account keys without recomputing the validation.
    """
    known_accounts = accounts.select("account_id", F.lit(True).alias("_known"))
    is_unknown = F.col("_known").isNull() & ~is_missing(F.col("account_id"))
    reasons = rules.combine_reasons(F.col(REASONS), F.when(is_unknown, UNKNOWN_ACCOUNT))
    joined_df = skew_join(
        tagged_df, known_accounts, ["account_id"], spread_by="line_id", source=feed
    )
    return joined_df.withColumn(REASONS, reasons).select(*tagged_df.columns)
