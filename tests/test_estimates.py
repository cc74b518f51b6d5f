"""Sketches and samples stay within their stated error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallygate.operators.key_screen import KeyBloomFilter
from tallygate.queries import profiling, reconciliation
from tallygate.queries.dataset import SEED, Dataset
from tallygate.reports.quarantine import review_sample
from tests.support import (
    assert_binomial,
    assert_same_rows,
    fetch_sql_rows,
    read_table_rows,
    collect_tuples,
)


@pytest.fixture(scope="module", params=["largest_data", "awkward_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def values(folder) -> dict[str, list[tuple]]:
    """Map each key column to its (batch_date, text value) pairs, excluding null values."""
    key_columns = profiling.SKEW_PRONE_COLUMNS
    query = f"""-- uses: transaction_text
        SELECT batch_date, {", ".join(key_columns)} FROM transaction_text
    """
    rows = fetch_sql_rows(query, folder)
    return {
        name: [(row[0], row[index]) for row in rows if row[index] is not None]
        for index, name in enumerate(key_columns, start=1)
    }


def test_distinct_counts_are_within_five_percent(spark, folder, values):
    estimates = collect_tuples(profiling.approx_distinct_keys(spark, folder))
    assert len(estimates) == 3 * len({day for day, _ in values["bsb"]})
    for day, name, count, batch_estimate, cumulative_estimate in estimates:
        batch_values = [
            value for batch_date, value in values[name] if batch_date == day
        ]
        cumulative_values = {
            value for batch_date, value in values[name] if batch_date <= day
        }
        assert count == len(batch_values)
        assert batch_estimate == pytest.approx(len(set(batch_values)), rel=0.05, abs=2)
        assert cumulative_estimate == pytest.approx(
            len(cumulative_values), rel=0.05, abs=2
        )


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(
    spark, folder, values, either_scale
):
    heavy_hitters = collect_tuples(profiling.approx_heavy_keys(spark, folder))
    for name, dated_values in values.items():
        exact_counts, total = Counter(value for _, value in dated_values), len(
            dated_values
        )
        reported = {
            key: (count, n) for column, key, count, n in heavy_hitters if column == name
        }
        assert {
            key for key, count in exact_counts.items() if count >= total / 1000
        } <= set(reported)
        for key, (count, value_count) in reported.items():
            assert value_count == total and exact_counts[key] >= total / 2000
            assert abs(count - exact_counts[key]) <= total / 2000


def test_quantile_rank_error_is_within_one_permille(spark, folder):
    query = """-- uses: typed_transactions
        SELECT coalesce(merchant_category, '(missing)'), list(amount::DOUBLE ORDER BY amount)
        FROM typed_transactions WHERE amount IS NOT NULL GROUP BY 1
    """
    amounts = dict(fetch_sql_rows(query, folder))
    quantiles = collect_tuples(profiling.approx_amount_quantiles(spark, folder))
    assert len(quantiles) == len(amounts) * len(profiling.PERMILLES)
    for category, permille, count, amount in quantiles:
        lower_rank, upper_rank = (
            bisect(amounts[category], amount) for bisect in (bisect_left, bisect_right)
        )
        assert count == len(amounts[category]) and lower_rank < upper_rank
        assert lower_rank <= (permille + 1) / 1000 * count + 1
        assert upper_rank >= (permille - 1) / 1000 * count - 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, folder, values
):
    stored_ids = {
        key
        for (key,) in fetch_sql_rows(
            "SELECT transaction_id FROM stored_transactions", folder
        )
    }
    probe_results = collect_tuples(profiling.approx_stored_key_screen(spark, folder))
    id_counts = Counter(value for _, value in values["transaction_id"])
    assert sorted((key, count) for key, count, _ in probe_results) == sorted(
        id_counts.items()
    )
    assert all(
        might_contain for key, _, might_contain in probe_results if key in stored_ids
    )
    new_id_hits = [
        might_contain
        for key, _, might_contain in probe_results
        if key not in stored_ids
    ]
    assert sum(new_id_hits) <= 0.02 * len(new_id_hits) + 5


def test_saved_bloom_filter_is_compact_and_accepts_new_keys(spark, tmp_path):
    KeyBloomFilter.of(spark.range(400_000), "id", capacity=500_000).save(str(tmp_path))
    assert sum(file.stat().st_size for file in Path(tmp_path).rglob("*")) < 4 * 400_000
    updated_filter = KeyBloomFilter.load(spark, str(tmp_path)).including(
        spark.range(400_000, 500_000), "id"
    )
    hits_df = updated_filter.probe(spark.range(1_000_000), "id", "maybe").filter(
        "maybe"
    )
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 500000)", "count_if(id >= 500000)"
    ).first()
    assert true_positives == 500_000 and false_positives < 0.015 * 500_000


def test_review_sample_covers_every_stratum_and_is_deterministic(spark, folder):
    strata = defaultdict(set)
    sampled_by_reason = defaultdict(dict)
    for entry in read_table_rows(folder, "stored_quarantine"):
        for reason in set(entry["failure_reasons"] or []) - {None}:
            strata[reason].add(entry["entry_id"])
    sample = collect_tuples(reconciliation.quarantine_review_sample(spark, folder))
    for reason, sample_rank, entry_id, stratum_size in sample:
        assert entry_id in strata[reason] and stratum_size == len(strata[reason])
        sampled_by_reason[reason][entry_id] = sample_rank
    for reason, entry_ids in strata.items():
        assert sorted(sampled_by_reason[reason].values()) == list(
            range(1, min(20, len(entry_ids)) + 1)
        )
    repartitioned_df = Dataset(spark, folder)["stored_quarantine"].repartition(7)
    assert_same_rows(review_sample(repartitioned_df, 20, SEED), sample)


def test_review_sample_is_uniform(spark):
    reasons = (
        F.sequence(F.lit(1), F.lit(500)).cast("array<string>").alias("failure_reasons")
    )
    entries_df = spark.range(50).select(F.col("id").alias("entry_id"), reasons)
    sample_counts = Counter(
        entry_id
        for _, _, entry_id, _ in collect_tuples(review_sample(entries_df, 20, SEED))
    )
    for entry_id in range(50):
        assert_binomial(sample_counts[entry_id], 500, 20 / 50)
