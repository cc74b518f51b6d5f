"""Deduplicate and rank rows by key.

A window partitioned by key would send every row of a hot key to one task. These operators aggregate
instead, so each task reduces its own duplicates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.operators.joins import skew_join
from tallygate.operators.key_screen import split_by_possible_match
from tallygate.sources.workspace import materialize


def first_per_key(df: DataFrame, key_cols: list[str], order_by: list[str]) -> DataFrame:
    """Return the first row for each key by ``order_by``, which must have no ties."""
    value_struct = F.struct(*[name for name in df.columns if name not in key_cols])
    first_row = F.min_by(value_struct, F.struct(*order_by)).alias("_row")
    return df.groupBy(*key_cols).agg(first_row).select(*key_cols, "_row.*")


def last_per_key(df: DataFrame, key_cols: list[str], order_by: list[str]) -> DataFrame:
    """Return the last row for each key by ``order_by``, which must have no ties."""
    value_struct = F.struct(*[name for name in df.columns if name not in key_cols])
    last_row = F.max_by(value_struct, F.struct(*order_by)).alias("_row")
    return df.groupBy(*key_cols).agg(last_row).select(*key_cols, "_row.*")


def top_per_key(
    df: DataFrame, key_cols: list[str], order_by: list[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a one-based ``rank``.

    Spark applies a small rank limit in every task before the shuffle, so each task shuffles at
    most ``limit`` rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def find_existing_keys(stored: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the ``stored`` keys that also appear in ``batch_df``.

    The batch is the build side of the hash join, so bucketed keys from ``Table.keys`` are streamed
    without a shuffle or sort, regardless of the size of either side.
    """
    # Wrap the key in a struct so Spark does not shuffle the stored keys to match the batch's partitioning.
    batch_keys_df = (
        batch_df.select(F.struct(key).alias("wrapped")).distinct().select("wrapped.*")
    )
    return stored.join(batch_keys_df.hint("shuffle_hash"), key, "left_semi")


def find_conflicting_keys(
    df: DataFrame,
    key: Column,
    order_by: str,
    stored: DataFrame | None = None,
    lookup_filter: Column | None = None,
) -> DataFrame:
    """Return the keys that are duplicated or already exist in the single column of ``stored``.

    Conflicts are detected from the key and ``order_by`` columns alone. ``key`` must not be null.
    If ``lookup_filter`` is given, only the keys of matching rows are looked up in ``stored``.
    """
    keys_df = df.select(key.alias("_key"), order_by)
    if stored is not None:
        lookup_df = df if lookup_filter is None else df.filter(lookup_filter)
        existing_df = find_existing_keys(
            stored.toDF("_key"), lookup_df.select(key.alias("_key")), "_key"
        )
        keys_df = keys_df.unionByName(existing_df, allowMissingColumns=True)
    key_stats_df = keys_df.groupBy("_key").agg(
        F.min(order_by).alias("_first"),
        F.count(order_by).alias("_copies"),
        F.bool_or(F.isnull(order_by)).alias("_stored"),
    )
    return materialize(key_stats_df.filter("_copies > 1 OR _copies = 1 AND _stored"))


def flag_key_conflicts(
    df: DataFrame, key: Column, order_by: str, conflicts_df: DataFrame
) -> DataFrame:
    """Add ``is_stored`` and ``is_repeat`` (an earlier row by ``order_by`` has the same key).

    Only the conflicting keys are joined back. If there are few, no rows are shuffled. If there are
    many, ``df`` is scanned twice, and the shuffle is limited almost entirely to rows with those keys.
    """
    candidates_df, unmatched_df = split_by_possible_match(
        df.withColumn("_key", key), conflicts_df, "_key"
    )
    joined_df = skew_join(
        candidates_df, conflicts_df, ["_key"], spread_by=order_by, matches="_copies"
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        *df.columns,
        F.coalesce(F.col(order_by) > F.col("_first"), F.lit(False)).alias("is_repeat"),
        F.coalesce("_stored", F.lit(False)).alias("is_stored"),
    )


def deduplicate_new_rows(
    df: DataFrame, key: str, order_by: str, stored: DataFrame | None = None
) -> DataFrame:
    """Return the first row for each key not in ``stored``. Suits wide rows that are cheap to scan twice."""
    conflicts_df = find_conflicting_keys(df, F.col(key), order_by, stored)
    flagged_df = flag_key_conflicts(df, F.col(key), order_by, conflicts_df)
    return flagged_df.filter(~F.col("is_repeat") & ~F.col("is_stored")).select(
        *df.columns
    )
