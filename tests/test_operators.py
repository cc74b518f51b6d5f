"""Tests that skew-aware operators match standard Spark results and balance partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygate.operators import joins, key_screen, sizing
from tallygate.operators.joins import skew_join
from tallygate.operators.keys import (
    deduplicate_new_rows,
    first_per_key,
    last_per_key,
    top_per_key,
)
from tallygate.operators.ordered import SLICE, build_ordered_groups
from tallygate.sources.workspace import materialize
from tests.rows import column
from tests.support import assert_same_rows, get_physical_plan, settings, collect_tuples

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_dataframe(spark, num_rows: int) -> DataFrame:
    """Build rows where a third have key 0 and a sixth have a null key, with many ``day`` ties."""
    return spark.range(num_rows, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 499 END AS key",
        "nullif(pmod(hash(id), 4), 3) AS day",
        "pmod(hash(id, 1), 200) - 100 AS amount",
        "CASE WHEN pmod(hash(id, 2), 40) = 0 THEN id END AS rare",
    )


def largest_task_share(df: DataFrame) -> float:
    partition_counts = (
        df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    return partition_counts.agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("matches", [None, "count"])
def test_skew_join_matches_standard_join(spark, either_scale, how, matches):
    df = make_skewed_dataframe(spark, 2000)
    lookup_df = materialize(
        df.groupBy("key").count().filter("key IS NULL OR key % 2 = 0")
    )
    joined_df = skew_join(df, lookup_df, ["key"], how, spread_by="id", matches=matches)
    assert_same_rows(joined_df, collect_tuples(df.join(lookup_df, "key", how)))


def test_skew_join_distributes_hot_and_null_keys_across_partitions(spark):
    df = make_skewed_dataframe(spark, 1_500_000)
    lookup_df = spark.range(499).toDF("key")
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert largest_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            largest_task_share(skew_join(df, lookup_df, ["key"], spread_by="id")) < 0.12
        )
        derived_df = skew_join(
            df.filter("amount > 0"), lookup_df, ["key"], spread_by="id", source=df
        )
        assert largest_task_share(derived_df) < 0.12


def test_skew_join_lets_spark_choose_join_strategy(spark):
    df = make_skewed_dataframe(spark, 2000)
    lookup_df = spark.range(499).toDF("key")
    expected = collect_tuples(df.join(lookup_df, "key", "left"))
    for threshold, strategy in [("4k", "BroadcastHash"), ("10", "SortMerge")]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            joined_df = skew_join(df, lookup_df, ["key"], spread_by="id")
            assert joined_df.sameSemantics(df.join(lookup_df, "key", "left"))
            assert f"{strategy}Join" in get_physical_plan(joined_df)
            assert_same_rows(joined_df, expected)


def test_hottest_key_is_salted_when_hot_keys_exceed_limit(spark):
    key_counts = spark.range(3000).selectExpr("id", "if(id = 2999, 1e10, 1e8) AS _rows")
    (hottest_key_hash,) = (
        key_counts.filter("id = 2999").select(F.xxhash64("id")).first()
    )
    salts = dict(collect_tuples(joins.compute_hot_key_salts(key_counts, ["id"])))
    assert len(salts) == joins.MAX_SALTED_KEYS
    assert salts[hottest_key_hash] == 8 * sizing.parallelism(spark)


def test_skew_join_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full", spread_by="id")


@pytest.mark.parametrize("slice_rows", [1, 7, 200, 10_000])
def test_sliced_running_totals_and_lags_match_standard_window(spark, slice_rows):
    df = make_skewed_dataframe(spark, 3000)
    groups = (
        build_ordered_groups(df, ["key"], ["day", "id"], slice_rows)
        .with_totals(total=F.col("amount"), number=F.lit(1))
        .with_previous(last_rare=F.col("rare"), last_total=F.col("total"))
    )
    window = Window.partitionBy("key").orderBy("day", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*", F.sum("amount").over(window).alias("total"), F.row_number().over(window)
    ).select(
        "*", F.last("rare", True).over(preceding_window), F.lag("total").over(window)
    )
    assert groups.has_cuts == (slice_rows < 1000)
    assert_same_rows(groups.rows, collect_tuples(expected_df))


def test_hot_key_is_sliced_when_all_timestamps_are_equal(spark):
    df = make_skewed_dataframe(spark, 600_000).withColumn("day", F.lit(1))
    with settings(spark, FORCE_SHUFFLE_CONF):
        groups = build_ordered_groups(df, ["key"], ["day", "id"])
        (max_slice_rows,) = (
            groups.sliced.groupBy("key", SLICE).count().agg(F.max("count")).first()
        )
        assert max_slice_rows < 15_000
        totals_df = groups.with_totals(total=F.col("amount")).rows
        assert largest_task_share(totals_df.filter(F.col("total").isNotNull())) < 0.12


def test_physical_plan_stays_small_with_many_slices(spark):
    df = spark.range(70_000).withColumn("key", F.col("id") < 0)
    numbered_df = (
        build_ordered_groups(df, ["key"], ["id"], slice_rows=1)
        .with_totals(number=F.lit(1))
        .rows
    )
    assert len(get_physical_plan(numbered_df)) < 50_000
    assert numbered_df.filter("number = id + 1").count() == 70_000


def test_deduplication_keeps_first_or_last_row_per_key(spark, either_scale):
    df = (
        make_skewed_dataframe(spark, 2000)
        .filter("key IS NOT NULL")
        .select("key", "id", "rare")
    )
    sorted_rows = sorted(collect_tuples(df), key=lambda row: row[1])
    first_rows = {r[0]: r for r in reversed(sorted_rows)}
    last_rows = {r[0]: r for r in sorted_rows}
    assert_same_rows(first_per_key(df, ["key"], ["id"]), first_rows.values())
    assert_same_rows(last_per_key(df, ["key"], ["id"]), last_rows.values())
    new_df = deduplicate_new_rows(df, "key", "id", stored=spark.range(100, 9000))
    assert_same_rows(new_df, [row for key, row in first_rows.items() if key < 100])


def test_top_per_key_applies_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_per_key(make_skewed_dataframe(spark, 100), ["key"], [F.col("id")], 20)
    )
    assert "row_number(), 20, Partial" in plan.partition("Exchange")[2]


def test_filter_possible_matches_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    stored_df = spark.range(200_000)
    batch_df = spark.range(190_000, 210_000)
    with settings(spark, FORCE_SHUFFLE_CONF):
        candidate_ids = column(
            key_screen.filter_possible_matches(stored_df, batch_df, "id"), "id"
        )
        assert (
            candidate_ids[-10_000:] == list(range(190_000, 200_000))
            and len(candidate_ids) < 13_000
        )
        monkeypatch.setattr(key_screen, "MAX_BROADCAST_KEYS", 10_000)
        low_limit_ids = column(
            key_screen.filter_possible_matches(stored_df, batch_df, "id"), "id"
        )
        assert (
            low_limit_ids[-10_000:] == candidate_ids[-10_000:]
            and len(low_limit_ids) < 30_000
        )


def test_only_single_file_scans_within_size_bounds_are_repartitioned(
    spark, monkeypatch
):
    single_file_df = materialize(spark.range(1000, numPartitions=1))
    multi_file_df = materialize(spark.range(1000, numPartitions=4))
    assert sizing.repartition_small_scan(single_file_df, "id") is single_file_df
    monkeypatch.setattr(sizing, "LEAST_SPREAD_BYTES", 1)
    num_cores = spark.sparkContext.defaultParallelism
    assert (
        sizing.repartition_small_scan(single_file_df, "id").rdd.getNumPartitions()
        == num_cores
    )
    assert sizing.repartition_small_scan(multi_file_df, "id") is multi_file_df
    monkeypatch.setattr(sizing, "MOST_SPREAD_BYTES", 1)
    assert sizing.repartition_small_scan(single_file_df, "id") is single_file_df
