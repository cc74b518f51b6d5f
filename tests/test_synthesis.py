"""Tests for the formats, distributions and seeded determinism of synthetic data."""

from __future__ import annotations

import csv
import gzip
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tallygate.functions.draws import DeterministicRandom
from tallygate.functions.times import history_timestamp
from tallygate.plans import synthesis
from tallygate.queries import synthesis as queries
from tallygate.queries.dataset import Dataset
from tallygate.reports.ledger import continuity_breaks
from tallygate.schemas import STATES, TRANSACTIONS
from tallygate.sources.delimited import read_csv, read_feed_csv
from tallygate.sources.profiles import build_default_profiles
from tests.rows import column
from tests.support import (
    assert_binomial,
    assert_same_rows,
    settings,
    read_table_rows,
    collect_tuples,
)

TODAY = date(2024, 2, 1)
START = datetime(2023, 8, 5)
END = datetime(2024, 2, 1)


def assert_matches_weights(values: list, weights: dict) -> None:
    counts = Counter(values)
    total_weight = sum(weights.values())
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        assert_binomial(counts[value], len(values), weight / total_weight)


def assert_uniform(values: list, low, high) -> None:
    assert low <= min(values) and max(values) <= high
    bin_indices = [min(int(10 * ((value - low) / (high - low))), 9) for value in values]
    assert_matches_weights(bin_indices, dict.fromkeys(range(10), 1))


def assert_matches_profiles(rows: list[dict], profiles: list[dict]) -> None:
    valid_profiles = {
        p["merchant_category"]: p
        for p in profiles
        if p["weight"] > 0 and p["merchants"]
    }
    categories = [row["merchant_category"] for row in rows]
    assert_matches_weights(
        categories,
        {name: profile["weight"] for name, profile in valid_profiles.items()},
    )
    for name, profile in valid_profiles.items():
        sampled_pairs = [
            (r["merchant_name"], r["channel"])
            for r in rows
            if r["merchant_category"] == name
        ]
        pair_weights = Counter(
            (m, c) for m in profile["merchants"] for c in profile["channels"]
        )
        assert_matches_weights(sampled_pairs, pair_weights)


def test_accounts_match_expected_formats_and_distributions(spark):
    accounts = synthesis.synthesize_accounts(spark, 20_000, TODAY).toArrow().to_pydict()
    formats = {
        "account_id": r"ACC\d{7}",
        "customer_id": r"CUS\d{8}",
        "bsb": r"\d{3}-\d{3}",
        "account_number": r"\d{10}",
    }
    for name, pattern in formats.items():
        assert all(re.fullmatch(pattern, value) for value in accounts[name])
    assert sorted(accounts["account_no"]) == list(range(1, 20_001))
    assert_matches_weights(
        accounts["account_type"], {"SAVINGS": 4, "TRANSACTION": 5, "OFFSET": 1}
    )
    assert_uniform(accounts["open_date"], date(2019, 2, 2), TODAY)
    assert_uniform(accounts["balance"], 500, 80_000)
    assert_uniform(
        [limit for limit in accounts["credit_limit"] if limit], 2_000, 20_000
    )
    has_limit = [limit is not None for limit in accounts["credit_limit"]]
    assert has_limit == [
        account_type == "TRANSACTION" for account_type in accounts["account_type"]
    ]


def test_account_ids_are_unique_beyond_ten_million(spark):
    numeric_id = F.substr("account_id", F.lit(4)).cast("long")
    accounts_df = synthesis.synthesize_accounts(spark, 10_000_100, TODAY)
    bucket_counts = accounts_df.groupBy(F.bitmap_bucket_number(numeric_id)).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(numeric_id))).alias(
            "ids"
        ),
        F.count_if(F.length("account_id") > 10).alias("longer"),
    )
    assert tuple(bucket_counts.agg(F.sum("ids"), F.sum("longer")).first()) == (
        10_000_100,
        100,
    )


def test_transactions_are_consistent_with_profiles_and_accounts(spark, larger_data):
    rows = queries.synthesize_transactions(spark, larger_data).toArrow().to_pylist()
    profiles = read_table_rows(larger_data, "merchant_profiles")
    assert_matches_profiles(rows, profiles)
    assert_matches_weights(
        [row["status"] for row in rows], {"SETTLED": 97, "PENDING": 2, "DECLINED": 1}
    )
    assert_matches_weights(
        [row["merchant_state"] for row in rows], dict.fromkeys(STATES, 1)
    )
    assert_uniform([row["transaction_date"] for row in rows], START, END)
    assert len({row["transaction_id"] for row in rows}) == len(rows)
    for profile in profiles:
        normal = NormalDist(profile["avg_amount"], profile["std_dev"])
        category = profile["merchant_category"]
        amounts = [
            row["amount"] for row in rows if row["merchant_category"] == category
        ]
        for bound in normal.quantiles(5):
            probability = normal.cdf(bound) - normal.cdf(-bound)
            assert_binomial(
                sum(amount <= bound for amount in amounts), len(amounts), probability
            )

    ledgers = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["sequence_no"]):
        ledgers[row["account_id"]].append(row)
    for account in read_table_rows(larger_data, "stored_accounts"):
        balance_cents = int(100 * account["balance"])
        for sequence_no, row in enumerate(ledgers[account["account_id"]], start=1):
            is_credit = row["merchant_category"] == "Salary"
            balance_cents += round(100 * row["amount"]) * (1 if is_credit else -1)
            assert (row["sequence_no"], row["balance_after"]) == (
                sequence_no,
                balance_cents / 100,
            )
            assert row["transaction_type"] == ("CREDIT" if is_credit else "DEBIT")
            assert row["description"] == f"{row['merchant_name']} - {row['channel']}"
            assert all(row[name] == account[name] for name in ("bsb", "account_number"))
            assert row["amount"] >= 0.5 and row["transaction_date"].microsecond == 0
            assert re.fullmatch(
                "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row["transaction_id"]
            )
    assert_matches_weights(
        list(map(len, ledgers.values())), {258 * k // 10: 1 for k in range(3, 13)}
    )


def test_output_depends_on_seed_but_not_partitioning(spark):
    def generate(seed: int, num_partitions: int) -> list[tuple]:
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            accounts_df = synthesis.synthesize_accounts(spark, 30, TODAY).repartition(
                num_partitions
            )
            profiles_df = build_default_profiles(spark).repartition(num_partitions)
            return collect_tuples(
                synthesis.synthesize_transactions(
                    accounts_df, profiles_df, 1, TODAY, seed
                )
            )

    rows = generate(seed=1, num_partitions=3)
    assert_same_rows(generate(seed=1, num_partitions=19), rows)
    assert not set(generate(seed=2, num_partitions=3)) & set(rows)


def test_balances_are_continuous_only_when_computed_in_time_order(spark):
    accounts_df = synthesis.synthesize_accounts(spark, 5, TODAY)
    profiles_df = build_default_profiles(spark)
    for chronological in (False, True):
        df = synthesis.synthesize_transactions(
            accounts_df, profiles_df, 1, TODAY, 1, chronological
        )
        assert continuity_breaks(df).isEmpty() == chronological


def test_export_is_sorted_by_timestamp_across_part_files(spark, tmp_path):
    accounts_df = synthesis.synthesize_accounts(spark, 30, TODAY)
    profiles_df = build_default_profiles(spark)
    ledger = synthesis.write_synthetic_transactions(
        accounts_df, profiles_df, 2, TODAY, str(tmp_path)
    )
    parts = sorted(Path(ledger.export.path).glob("part-*"))
    timestamps = []
    for part in parts:
        header, *records = csv.reader(part.read_text().splitlines())
        assert header == TRANSACTIONS.names
        timestamps += [record[header.index("transaction_date")] for record in records]
    assert len(parts) > 1
    assert timestamps == [
        str(ts) for ts in column(ledger.transactions, "transaction_date")
    ]
    assert (ledger.export.row_count, ledger.mean_per_account) == (
        len(timestamps),
        len(timestamps) // 30,
    )


def test_large_export_splits_into_compressed_parts_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(synthesis, "ROWS_PER_TASK", 50)
    accounts_df = synthesis.synthesize_accounts(spark, 30, TODAY)
    profiles_df = build_default_profiles(spark)
    ledger = synthesis.write_synthetic_transactions(
        accounts_df, profiles_df, 2, TODAY, str(tmp_path), compressed=True
    )
    parts = [
        gzip.decompress(part.read_bytes()) for part in tmp_path.glob("part-*.csv.gz")
    ]
    assert max(len(part.splitlines()) for part in parts) < 100
    generated_df = ledger.transactions.select(*TRANSACTIONS.names)
    assert_same_rows(
        read_csv(spark, str(tmp_path), generated_df.schema),
        collect_tuples(generated_df),
    )
    feed_df = read_feed_csv(spark, str(tmp_path), TRANSACTIONS).select(
        "line_id", "transaction_date"
    )
    timestamps = [ts for _, ts in sorted(collect_tuples(feed_df))]
    assert timestamps == [str(ts) for ts in column(generated_df, "transaction_date")]


@pytest.mark.parametrize("data", ["largest_data", "awkward_data"])
def test_categories_are_assigned_by_weight(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = queries.assign_weighted_category(spark, folder).toArrow().to_pylist()
    assert len(rows) == Dataset(spark, folder)["stored_transactions"].count()
    assert_matches_profiles(rows, read_table_rows(folder, "merchant_profiles"))


def test_zero_weight_profiles_produce_no_assignments_or_transactions(spark):
    zero_weight_df = build_default_profiles(spark).withColumn("weight", F.lit(0))
    assigned_df = synthesis.assign_profiles(
        spark.range(1), zero_weight_df, DeterministicRandom(1, "id")
    )
    assert collect_tuples(assigned_df) == [(0, None, None, None, None, None)]
    accounts_df = synthesis.synthesize_accounts(spark, 3, TODAY)
    assert synthesis.synthesize_transactions(
        accounts_df, zero_weight_df, 1, TODAY
    ).isEmpty()


def test_sampled_timestamps_are_uniform_with_inclusive_bounds(spark, larger_data):
    samples = collect_tuples(queries.history_timestamps(spark, larger_data))
    assert_uniform([ts for _, ts, _ in samples], START, END)
    assert all(text == f"{ts:%Y-%m-%d %H:%M:%S}" for _, ts, text in samples)
    bounds = [
        history_timestamp(F.lit("2024-02-01"), 6, F.lit(f)) for f in (0.0, 1 - 2**-40)
    ]
    assert tuple(spark.range(1).select(*bounds).first()) == (START, END)
