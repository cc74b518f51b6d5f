"""Skew-tolerant running totals and previous non-null values over ordered groups.

A standard window processes each group in one task, and a single account can hold a third of a
ledger. Large groups are therefore range-partitioned into slices at sampled boundaries. The window
runs within each slice, and the carry-over from earlier slices is computed from one summary row per
slice. The boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallygate.operators.projection import with_columns_computed_once
from tallygate.operators.sizing import parallelism

SLICE = "_slice"

SMALLEST_SLICE = 5_000
MAX_SLICE_ROWS = 500_000
# Limits the size of the broadcast boundaries and slice summaries. Beyond it, slices grow instead.
MAX_SLICES = 200_000
SAMPLES_PER_SLICE = 10


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped and ordered for cumulative window operations that share one shuffle.

    ``sliced`` has a ``SLICE`` column, which is null for groups too small to need splitting.
    """

    sliced: DataFrame
    by: list[str]
    order: list[str]
    has_cuts: bool

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    def with_totals(self, **amounts: Column) -> OrderedGroups:
        """Add a per-group running total of each non-nullable amount, including the current row."""
        running_window = self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
        rows = self.sliced.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        if self.has_cuts:
            summaries_df = self._per_slice(
                {name: F.sum(amount) for name, amount in amounts.items()}
            )
            rows = self._inherit(
                rows, summaries_df, {name: F.sum(name) for name in amounts}
            )
            totals = {
                name: F.col(name) + F.zeroifnull(F.col("_inherited")[name])
                for name in amounts
            }
            rows = rows.withColumns(totals).drop("_inherited")
        return replace(self, sliced=rows)

    def with_previous(self, **values: Column) -> OrderedGroups:
        """Add the last non-null value of each expression over the group's preceding rows."""
        preceding_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, -1
        )
        rows = self.sliced.withColumns(
            {
                name: F.last(value, True).over(preceding_window)
                for name, value in values.items()
            }
        )
        if self.has_cuts:
            sort_key = F.struct(*self.order)
            last_non_null = {
                name: F.max_by(value, F.when(value.isNotNull(), sort_key))
                for name, value in values.items()
            }
            carryover = {name: F.last(name, True) for name in values}
            rows = self._inherit(rows, self._per_slice(last_non_null), carryover)
            previous_values = {
                name: F.coalesce(name, F.col("_inherited")[name]) for name in values
            }
            rows = rows.withColumns(previous_values).drop("_inherited")
        return replace(self, sliced=rows)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.by, SLICE).orderBy(*self.order)

    def _per_slice(self, aggregates: dict[str, Column]) -> DataFrame:
        slices = self.sliced.filter(F.col(SLICE).isNotNull()).groupBy(*self.by, SLICE)
        return slices.agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )

    def _inherit(
        self, rows: DataFrame, summaries_df: DataFrame, aggregates: dict[str, Column]
    ) -> DataFrame:
        """Add an ``_inherited`` struct aggregating the summaries of the group's earlier slices."""
        preceding_window = (
            Window.partitionBy(*self.by)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        fields = [
            aggregate.over(preceding_window).alias(name)
            for name, aggregate in aggregates.items()
        ]
        carryover_df = summaries_df.select(SLICE, F.struct(*fields).alias("_inherited"))
        return rows.join(F.broadcast(carryover_df), SLICE, "left")


def build_ordered_groups(
    rows: DataFrame,
    group_by: list[str],
    order_by: list[str],
    slice_rows: int | None = None,
) -> OrderedGroups:
    """Group ``rows`` and order each group ascending, nulls first. ``order_by`` must have no ties.

    The input is counted and sampled eagerly, so pass a plain scan or a materialized table.
    """
    row_count = rows.count()
    if slice_rows is None:
        target_rows = row_count // (4 * parallelism(rows.sparkSession))
        slice_rows = min(max(target_rows, SMALLEST_SLICE), MAX_SLICE_ROWS)
    slice_rows = max(slice_rows, row_count // MAX_SLICES)
    unsliced_groups = OrderedGroups(
        rows.withColumn(SLICE, F.lit(None).cast("long")), group_by, order_by, False
    )
    if row_count <= slice_rows:
        return unsliced_groups

    sampled_df = _sample_slice_boundaries(rows, group_by, order_by, slice_rows)
    # Collect once so that all later stages and retried tasks use the same boundaries.
    boundaries = sampled_df.toArrow()
    if boundaries.num_rows == 0:
        return unsliced_groups
    boundary_counts = pc.list_value_length(boundaries["_cuts"]).to_pylist()
    first_slice_ids = list(
        accumulate((count + 1 for count in boundary_counts[:-1]), initial=0)
    )
    boundaries_df = rows.sparkSession.createDataFrame(
        boundaries.append_column("_first_slice", pa.array(first_slice_ids, pa.int64())),
        StructType([*sampled_df.schema, StructField("_first_slice", LongType())]),
    )
    return OrderedGroups(
        _assign_slices(rows, group_by, order_by, boundaries_df, max(boundary_counts)),
        group_by,
        order_by,
        True,
    )


def _sample_slice_boundaries(
    rows: DataFrame, group_by: list[str], order_by: list[str], slice_rows: int
) -> DataFrame:
    """Sample sorted boundaries that split each large group about every ``slice_rows`` rows."""
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    sort_keys_df = rows.select(
        F.struct(*group_by).alias("_group"), F.struct(*order_by).alias("_place")
    )
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("_place")) - 1
    return (
        sort_keys_df.sample(stride / slice_rows, seed=0)
        .withColumn("_rank", rank)
        .filter((F.col("_rank") > 0) & (F.col("_rank") % stride == 0))
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )


def _assign_slices(
    rows: DataFrame,
    group_by: list[str],
    order_by: list[str],
    boundaries_df: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Assign slice IDs by binary search over each group's boundaries, one projection per step."""
    search_df = (
        rows.withColumn("_group", F.struct(*group_by))
        .join(F.broadcast(boundaries_df), "_group", "left")
        .withColumns({"_place": F.struct(*order_by), "_passed": F.lit(0)})
    )
    slice_offset = F.col("_passed")
    for bit in reversed(range(max_boundaries.bit_length())):
        reached_boundary = F.get("_cuts", slice_offset + (2**bit - 1)) <= F.col(
            "_place"
        )
        search_df = search_df.withColumn(
            "_passed", slice_offset + F.when(reached_boundary, 2**bit).otherwise(0)
        )
    # Block predicate pushdown: a filter on the slice ID would double in size at each projection.
    sliced_df = with_columns_computed_once(
        search_df, **{SLICE: F.col("_first_slice") + slice_offset}
    )
    return sliced_df.select(*rows.columns, SLICE)
