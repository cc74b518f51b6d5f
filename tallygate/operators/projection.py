"""Projections that evaluate expensive expressions only once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_computed_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without recomputing them.

    Catalyst inlines a projected expression into every predicate that references it, which would
    parse one amount five times. A generator acts as an optimization barrier, even if it emits a
    single row. It also starts a new method in the generated code, keeping each method under the
    JVM's 8,000-byte limit for JIT compilation.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def with_parameters(rows: DataFrame, /, **parameters: Column) -> DataFrame:
    """Add per-run parameters, such as the run timestamp, as columns.

    A plain literal is embedded in the generated code, which would force recompilation on each run.
    """
    return with_columns_computed_once(rows, **parameters)
