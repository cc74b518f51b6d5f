"""Conversion of failure reasons between semicolon-delimited strings (files) and arrays (tables)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"


def join_codes(*codes: Column) -> Column:
    """Concatenate codes or arrays of codes, skipping nulls; empty string if there are none."""
    return F.concat_ws(SEPARATOR, *codes)


def join_or_null(codes: Column) -> Column:
    """Concatenate an array of codes; null if the array is empty."""
    return F.when(F.size(codes) > 0, F.array_join(codes, SEPARATOR))


def reasons_to_text(reasons: Column) -> Column:
    """Serialize reasons for the bad-rows file, with a semicolon after each one: ``a;b;``."""
    return join_codes(reasons, F.lit(""))


def reasons_to_list(text: Column) -> Column:
    """Split a semicolon-delimited string into non-empty tokens, preserving order and duplicates."""
    return F.array_remove(F.split(text, SEPARATOR), "")
