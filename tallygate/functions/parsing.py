"""Strict parsing of raw feed strings into typed values.

Spark's casts are lenient: they trim whitespace, accept ``2024`` as a date and drop zone offsets.
Each parser here first validates the whole string against its format and returns null on a mismatch.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tallygate.schemas import DATE, MONEY, TEXT, TIME

# Null markers used by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
MISSING_LABEL = "(missing)"

EXACT_MONEY = DecimalType(38, 18)
_OVERFLOW_THRESHOLD = Decimal("9999999999.995")

_MONEY_FORMAT = r"[+-]?[0-9]{1,20}(?:\.[0-9]{1,18})?"
_DATE_FORMAT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_FORMAT = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"


@cache
def _missing_tokens() -> list[Column]:
    return [F.lit(token) for token in MISSING_TOKENS]


def _is_missing_token(text: Column) -> Column:
    # Most values are longer than any null marker, so check the length first to skip hashing them.
    is_short = F.octet_length(text) <= max(map(len, MISSING_TOKENS))
    return is_short & text.isin(_missing_tokens())


def is_missing(text: Column) -> Column:
    """Check whether the text is null or a null marker. Never returns null."""
    return text.isNull() | _is_missing_token(text)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def read_text(text: Column) -> Column:
    """Convert null markers to null, leaving other text unchanged."""
    return F.when(~_is_missing_token(text), text)


def fill_missing_label(text: Column) -> Column:
    """Replace missing values with ``MISSING_LABEL`` so reports group them together."""
    return F.coalesce(read_text(text), F.lit(MISSING_LABEL))


def read_money(text: Column) -> Column:
    """Parse a plain decimal without rounding, so validation rules treat -0.004 as negative."""
    return F.when(is_full_match(text, _MONEY_FORMAT), text.try_cast(EXACT_MONEY))


def round_to_cents(amount: Column) -> Column:
    """Cast an amount to the storage type, rounding half away from zero; null on overflow."""
    return amount.try_cast(MONEY)


def is_money_overflow(amount: Column) -> Column:
    """Check whether an amount overflows the storage type once rounded to cents."""
    return (amount >= _OVERFLOW_THRESHOLD) | (amount <= -_OVERFLOW_THRESHOLD)


def read_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(is_full_match(text, _DATE_FORMAT), text.try_cast(DATE))


def read_time(text: Column) -> Column:
    """Parse a timezone-naive timestamp: a date with an optional time after a space or ``T``."""
    pattern = f"{_DATE_FORMAT}(?:[ T]{_TIME_FORMAT})?"
    return F.when(is_full_match(text, pattern), text.try_cast(TIME))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text using the parser for a field's storage type."""
    parsers = {TEXT: read_text, MONEY: read_money, DATE: read_date, TIME: read_time}
    return parsers[data_type](text)
