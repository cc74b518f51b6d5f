"""Exact profiling of delivered data: column statistics, schema drift and duplicate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.parsing import is_missing, read_text
from tallygate.functions.reasons import join_codes, join_or_null
from tallygate.operators.joins import skew_join
from tallygate.operators.sizing import repartition_small_scan
from tallygate.schemas import TRANSACTIONS
from tallygate.sources import deliveries
from tallygate.sources.deliveries import FILE, REQUIRED_FILES, REQUIRED_LAYOUTS
from tallygate.sources.workspace import materialize


def unpivot_fields(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns to ``batch_date``, ``column_name`` and ``value`` (null if missing)."""
    unpivoted = feed.unpivot("batch_date", list(columns), "column_name", "value")
    return unpivoted.withColumn("value", read_text(F.col("value")))


def column_profile(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute missing and distinct counts, lengths and the mode per batch date and column."""
    value, frequency = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rank"), value))
    )
    return (
        unpivot_fields(repartition_small_scan(feed, "line_id"), columns)
        .groupBy("batch_date", "column_name", "value")
        .count()
        .groupBy("batch_date", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias(
                "missing_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rank"]).alias("top_count"),
        )
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Compare each delivered file's header with its layout and count its malformed records."""
    file_name = F.col("file_name")
    lines = lines.filter(file_name.isin(*REQUIRED_FILES))
    headers = materialize(deliveries.file_headers(lines))
    counts = (
        deliveries.split_records(lines, headers)
        .groupBy(*FILE)
        .agg(
            F.count("*").alias("records"), F.count_if("is_malformed").alias("malformed")
        )
    )
    expected = F.coalesce(
        *[
            F.when(file_name == layout.file_name, F.lit(layout.names))
            for layout in REQUIRED_LAYOUTS
        ]
    )
    actual = F.coalesce("names", F.array())
    # array_intersect and array_except deduplicate and preserve the order of their first argument.
    is_reordered = F.array_intersect(actual, expected) != F.array_intersect(
        expected, actual
    )
    return headers.join(counts, FILE, "left").select(
        *FILE,
        join_or_null(F.array_except(expected, actual)).alias("absent_columns"),
        join_or_null(F.array_except(actual, expected)).alias("extra_columns"),
        is_reordered.alias("is_reordered"),
        F.zeroifnull("records").alias("record_count"),
        F.zeroifnull("malformed").alias("malformed_count"),
    )


def id_conflicts(feed: DataFrame) -> DataFrame:
    """Report the row count, distinct versions and conflicting columns of each duplicate id.

    Duplicates are detected from the id column alone, so only their rows are shuffled in full.
    """
    key, *value_cols = TRANSACTIONS.names
    rows_with_id = feed.filter(~is_missing(F.col(key)))
    dup_ids = materialize(rows_with_id.groupBy(key).count().filter(F.col("count") > 1))
    dup_rows = skew_join(
        feed, dup_ids, [key], "left_semi", spread_by="line_id", matches="count"
    )
    # The empty string already counts as missing, so all missing values can be normalized to it.
    normalized = {
        name: F.coalesce(read_text(F.col(name)), F.lit("")) for name in value_cols
    }
    conflict_cols = join_codes(
        *[F.when(F.min(name) != F.max(name), name) for name in value_cols]
    )
    conflicts = (
        dup_rows.withColumns(normalized)
        .groupBy(key, *value_cols)
        .agg(
            F.count("*").alias("copies"),
            F.min("line_id").alias("first"),
            F.max("line_id").alias("last"),
        )
        .groupBy(key)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_line_id"),
            F.max("last").alias("last_line_id"),
            F.when(F.count("*") > 1, conflict_cols).alias("conflicting_columns"),
        )
    )
    batches = dup_rows.groupBy(key).agg(
        F.count_distinct("batch_date").alias("batch_count")
    )
    return conflicts.join(batches, key).select(
        key, "copies", "batch_count", *conflicts.columns[2:]
    )
