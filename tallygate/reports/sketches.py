"""Estimates from fixed-size sketches: one scan, with a shuffle size independent of row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallygate.functions.parsing import (
    is_missing,
    read_money,
    read_text,
    fill_missing_label,
    round_to_cents,
)
from tallygate.operators.key_screen import KeyBloomFilter
from tallygate.operators.projection import with_columns_computed_once
from tallygate.operators.sizing import parallelism
from tallygate.reports.profiling import unpivot_fields
from tallygate.schemas import COUNT, DATE, TEXT, TRANSACTIONS, schema

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# This many counters per potential heavy hitter keeps the count error below a quarter of the
# threshold.
COUNTERS_PER_HEAVY_KEY = 12

DISTINCT_SUMMARIES = schema(
    batch_date=DATE, column_name=TEXT, value_count=COUNT, sketch=BinaryType()
)


def distinct_summaries(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-missing value count and a HyperLogLog sketch per batch date and column."""
    values = feed.select(
        "batch_date", *[read_text(F.col(name)).alias(name) for name in columns]
    )
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.hll_sketch_agg(name, REGISTER_BITS).alias("sketch"),
        )
        for name in columns
    ]
    per_day = values.groupBy("batch_date").agg(F.array(*summaries).alias("summaries"))
    return per_day.select("batch_date", F.inline("summaries"))


def distinct_estimates(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts from the stored sketches alone."""
    cumulative = Window.partitionBy("column_name").orderBy("batch_date")
    return summaries.select(
        "batch_date",
        "column_name",
        "value_count",
        F.hll_sketch_estimate("sketch").alias("distinct_in_batch"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative)).alias(
            "distinct_to_date"
        ),
    )


def amount_quantiles(feed: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Estimate the given quantiles (in thousandths) of storable amounts per merchant category."""
    amounts = with_columns_computed_once(
        feed, cents=round_to_cents(read_money(F.col("amount"))).cast("double")
    )
    probabilities = [permille / 1000 for permille in permilles]
    return (
        amounts.filter(F.col("cents").isNotNull())
        .groupBy(
            fill_missing_label(F.col("merchant_category")).alias("merchant_category")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("cents", probabilities, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("*", F.posexplode("amounts").alias("index", "amount"))
        .withColumn("permille", F.get(F.lit(list(permilles)), "index"))
        .select("merchant_category", "permille", "row_count", "amount")
    )


def heavy_keys(
    feed: DataFrame, columns: Sequence[str], inverse_support: int = 1000
) -> DataFrame:
    """Find each column's heavy hitters: values with a share of at least ``1 / inverse_support``.

    The frequent-items sketch never underestimates, so a few values just below the threshold may
    also be returned. Per-task sketches are merged in two stages to avoid a single-task merge.
    """
    num_counters = F.lit(COUNTERS_PER_HEAVY_KEY * inverse_support)
    merged = (
        unpivot_fields(feed, columns)
        .filter(F.col("value").isNotNull())
        .withColumn("lane", F.spark_partition_id() % parallelism(feed.sparkSession))
        .groupBy("column_name", "lane")
        .agg(
            F.count("*").alias("values"),
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), num_counters
            ).alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("values").alias("value_count"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), num_counters
            ).alias("sketch"),
        )
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    return merged.select(
        "column_name",
        F.inline(top_k).alias("key_value", "estimated_count"),
        "value_count",
    ).filter(F.col("estimated_count") * inverse_support >= F.col("value_count"))


def probe_bloom_filter(feed: DataFrame, bloom_filter: KeyBloomFilter) -> DataFrame:
    """Count rows per incoming id and flag Bloom filter hits, which need an exact key lookup."""
    key = TRANSACTIONS.key
    id_counts = (
        feed.filter(~is_missing(F.col(key)))
        .groupBy(key)
        .agg(F.count("*").alias("copies"))
    )
    return bloom_filter.probe(id_counts, key, "maybe_stored")
