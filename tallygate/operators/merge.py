"""Insert and upsert by primary key, implemented as DataFrame transformations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.times import subtract_days, month_start, time_literal
from tallygate.operators.keys import first_per_key

# The high-water mark of an empty table.
INITIAL_HIGH_WATER_MARK = datetime(1970, 1, 1)
# Unvalidated loads create monthly partitions only for dates up to this many days before the load.
PARTITION_WINDOW_DAYS = 5 * 365


def high_water(target_df: DataFrame) -> DataFrame:
    """Return a single row with the latest stored transaction timestamp as ``high_water``."""
    latest = F.coalesce(
        F.max("transaction_date"), time_literal(INITIAL_HIGH_WATER_MARK)
    )
    return target_df.agg(latest.alias("high_water"))


def is_after_high_water_mark(high_water_mark: Column) -> Column:
    """Check if a typed transaction is strictly after the high-water mark shared by all accounts."""
    return F.col("transaction_date") > high_water_mark


def with_loaded_at(df: DataFrame, now: datetime) -> DataFrame:
    """Add the same ``loaded_at`` timestamp to every row in a batch."""
    return df.withColumn("loaded_at", time_literal(now))


def with_month(transactions_df: DataFrame) -> DataFrame:
    """Add the ``month`` partition column, derived from the transaction date."""
    return transactions_df.withColumn("month", month_start(F.col("transaction_date")))


def with_partition_month(loaded_df: DataFrame) -> DataFrame:
    """Apply ``with_month`` to unvalidated rows, sending out-of-range dates to a null partition."""
    loaded_at = F.col("loaded_at")
    is_in_window = F.col("transaction_date").between(
        subtract_days(loaded_at, PARTITION_WINDOW_DAYS), loaded_at
    )
    return with_month(loaded_df).withColumn(
        "month", F.when(is_in_window, F.col("month"))
    )


def exclude_existing_keys(
    source_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return the source rows whose key is not in the target. Source keys must be unique."""
    return source_df.join(target_df.select(key), key, "left_anti")


def rows_to_insert(
    source_df: DataFrame, target_df: DataFrame, key: str, order_by: list[str]
) -> DataFrame:
    """Return the first source row for each new key. Existing rows are never updated."""
    return exclude_existing_keys(
        first_per_key(source_df, [key], order_by), target_df, key
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    order_by: list[str],
    update_cols: list[str],
) -> DataFrame:
    """Merge source rows into the target as if they were applied sequentially by ``order_by``.

    The first row for a new key is inserted in full; all other rows update only ``update_cols``.
    No rows are deleted. ``is_upserted`` flags the keys present in the source.
    """
    insert_only_cols = [
        name for name in target_df.columns if name not in (key, *update_cols)
    ]
    sort_key = F.struct(*order_by)
    changes_df = source_df.groupBy(key).agg(
        F.min_by(F.struct(key, *insert_only_cols), sort_key).alias("first"),
        F.max_by(F.struct(*update_cols), sort_key).alias("last"),
    )
    # Coalesce structs rather than individual columns to preserve nulls in the target.
    current_df = target_df.select(
        key,
        F.struct(key, *insert_only_cols).alias("fixed"),
        F.struct(*update_cols).alias("updated"),
    )
    merged_df = current_df.join(changes_df, key, "full_outer").select(
        F.coalesce("fixed", "first").alias("fixed"),
        F.coalesce("last", "updated").alias("updated"),
        F.col("last").isNotNull().alias("is_upserted"),
    )
    return merged_df.select("fixed.*", "updated.*", "is_upserted").select(
        *target_df.columns, "is_upserted"
    )
