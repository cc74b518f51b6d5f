"""Sigma clipping: iteratively drop outliers from each group until none remain.

The retained values always form a range, so the iterations can run on a histogram instead of the
rows. Each group's histogram has a bounded number of bins. When a bound falls inside a bin, the
narrower range is rebinned, so the result is exact, usually after one or two passes.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import skew_join
from tallygate.operators.kernels import clip_cells
from tallygate.sources.workspace import materialize, materialize_with_metrics

MAX_CELLS = 2**20

_CLIP_RESULT_SCHEMA = (
    "group string, size long, low long, high long, steps long, settled boolean, kept long, "
    "mean double, deviation double"
)


def clip_outliers(
    df: DataFrame, group: Column, value: Column, sigma: int = 3, cells: int = MAX_CELLS
) -> DataFrame:
    """Sigma-clip the integer ``value`` (up to 12 digits) within each non-null string ``group``.

    A value is dropped if it is strictly more than ``sigma`` population standard deviations from
    the mean of the remaining values. Returns one row per ``group`` with its ``size``, the number of
    ``steps`` that dropped values, and the count ``kept`` with its ``mean`` and ``deviation``.
    """
    if sigma < 1:
        raise ValueError("under one deviation, every value of a group could be dropped")

    def clip_histogram(histogram: pa.Table) -> pa.Table:
        return clip_cells(histogram, sigma)

    counts = materialize(df.groupBy(group.alias("group"), value.alias("value")).count())
    ranges = materialize(
        counts.groupBy("group").agg(
            F.sum("count").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.lit(0).alias("steps"),
        )
    )
    is_converged, converged_dfs = F.col("settled"), []
    while True:
        clipped = (
            _build_histogram(counts, ranges, cells)
            .groupBy("group")
            .applyInArrow(clip_histogram, _CLIP_RESULT_SCHEMA)
        )
        result, metrics = materialize_with_metrics(
            clipped, unsettled=F.count_if(~is_converged)
        )
        converged_dfs.append(result.filter(is_converged))
        if metrics["unsettled"] == 0:
            return reduce(DataFrame.unionByName, converged_dfs).drop(
                "low", "high", "settled"
            )
        ranges = result.filter(~is_converged)


def _build_histogram(counts: DataFrame, ranges: DataFrame, cells: int) -> DataFrame:
    """Compute exact moments of each group's remaining values in at most ``cells`` uniform bins."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_width = F.floor((high - low) / cells) + 1
    decimal_value = value.cast("decimal(13,0)")
    return (
        skew_join(counts, ranges, ["group"], "inner", spread_by="value", matches="size")
        .filter(value.between(low, high))
        .groupBy(
            "group", "size", "steps", F.floor((value - low) / bin_width).alias("cell")
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum("count").alias("count"),
            F.sum(decimal_value * F.col("count")).alias("total"),
            F.sum(decimal_value * decimal_value * F.col("count")).alias("squares"),
        )
    )
