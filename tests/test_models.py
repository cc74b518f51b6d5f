"""The models, judged on rows that they were not trained on."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tallygate.models.categories import CategoryModel
from tallygate.models.plausibility import PlausibilityModel
from tallygate.models.volume import forecast_daily_volume
from tallygate.operators.conform import select_valid_rows
from tallygate.plans import synthesis
from tallygate.queries import models
from tallygate.queries.dataset import Dataset
from tallygate.schemas import CHANNELS, TRANSACTIONS
from tallygate.sources.profiles import build_default_profiles
from tallygate.sources.workspace import materialize
from tests.rows import NOW, collect_by_key, transaction_feed, txn
from tests.support import (
    assert_same_rows,
    fetch_sql_rows,
    read_table_rows,
    collect_tuples,
)


@pytest.mark.parametrize("data", ["usual_data", "larger_data"])
def test_categories_beat_each_merchants_commonest(spark, request, caplog, data):
    folder = request.getfixturevalue(data)
    labels = {
        profile["merchant_category"]
        for profile in read_table_rows(folder, "merchant_profiles")
    }
    votes, overall = defaultdict(Counter), Counter()
    for row in read_table_rows(folder, "stored_transactions"):
        if row["merchant_category"] in labels:
            votes[row["merchant_name"]][row["merchant_category"]] += 1
            overall[row["merchant_category"]] += 1

    def commonest(merchant: str | None) -> str:
        counts = votes.get(merchant, overall)
        return min(counts, key=lambda label: (-counts[label], label))

    feed = read_table_rows(folder, "transaction_feed")
    with caplog.at_level("INFO", models.__name__):
        result = models.predict_merchant_category(spark, folder)
    predicted = collect_by_key(result, "line_id", "predicted_category", "confidence")
    assert set(predicted) == {row["line_id"] for row in feed}
    assert all(
        label in overall and 0 <= sure <= 1 for label, sure in predicted.values()
    )
    labelled = [row for row in feed if row["merchant_category"] in overall]
    accuracy = mean(
        predicted[row["line_id"]][0] == row["merchant_category"] for row in labelled
    )
    baseline = mean(
        commonest(row["merchant_name"]) == row["merchant_category"] for row in labelled
    )
    assert accuracy > max(baseline, 0.9)
    assert caplog.records[-1].args == pytest.approx((accuracy,))


def test_predictions_ignore_the_rows_own_category_and_its_place(
    spark, awkward_data, tmp_path
):
    data = Dataset(spark, awkward_data)
    history = data["stored_transactions"]
    feed = data["transaction_feed"]
    model = CategoryModel.train(history, data["merchant_profiles"], str(tmp_path))
    predictions = collect_tuples(model.predict(feed))
    assert len(predictions) == feed.count()
    # The stored categories that have a profile, whatever its weight.
    assert [label.name for label in model.labels] == [
        "Fares",
        "Food",
        "Salary",
        "Unweighted",
    ]
    assert {label for _, label, _ in predictions} <= {
        label.name for label in model.labels
    }
    relabelled = feed.withColumn("merchant_category", F.lit("Food")).repartition(5)
    assert_same_rows(
        CategoryModel.load(spark, str(tmp_path)).predict(relabelled), predictions
    )


def test_without_training_rows_predictions_are_null(spark, empty_data, tmp_path):
    history = Dataset(spark, empty_data)["stored_transactions"]
    model = CategoryModel.train(history, build_default_profiles(spark), str(tmp_path))
    assert collect_tuples(model.predict(transaction_feed(spark, txn("T1")))) == [
        (1, None, None)
    ]


@pytest.mark.parametrize(
    ("data", "factor"),
    [
        ("usual_data", 1.25),
        ("larger_data", 1.25),
        ("largest_data", 0.8),
        ("awkward_data", 1.25),
    ],
)
def test_forecasts_against_the_weekday_mean(spark, request, data, factor):
    folder = request.getfixturevalue(data)
    channel_days = "SELECT channel, transaction_date::DATE FROM stored_transactions"
    counts = Counter(fetch_sql_rows(channel_days, folder))
    last = max(day for _, day in counts)
    past = [last - timedelta(days) for days in range(14, 42)]
    forecasts = collect_tuples(models.forecast_daily_volume(spark, folder))
    assert sorted(row[:2] for row in forecasts) == sorted(
        (channel, last - timedelta(days)) for channel in CHANNELS for days in range(14)
    )
    errors, baseline_errors = [], []
    for channel, day, actual, expected, low, high, is_unusual in forecasts:
        assert actual == counts[channel, day] and 0 <= low <= expected <= high < float(
            "inf"
        )
        assert is_unusual == (not low <= actual <= high)
        same_weekday = [
            counts[channel, d] for d in past if d.weekday() == day.weekday()
        ]
        errors.append(abs(actual - expected))
        baseline_errors.append(abs(actual - mean(same_weekday)))
    assert mean(errors) <= 1 + factor * mean(baseline_errors)


def test_a_short_day_stands_out_and_changes_no_forecast(spark, largest_data):
    stored = Dataset(spark, largest_data)["stored_transactions"]
    usual = forecast_daily_volume(stored)
    (day,) = usual.agg(F.min("transaction_day")).first()
    lost = f"date(transaction_date) = '{day}' AND channel = 'EFTPOS' AND transaction_id < '8'"
    short = forecast_daily_volume(stored.filter(f"({lost}) IS NOT TRUE"))
    observed = ("actual_count", "is_unusual")
    assert_same_rows(short.drop(*observed), collect_tuples(usual.drop(*observed)))
    assert usual.filter("is_unusual").count() <= 2
    assert ("EFTPOS", day) in [
        row[:2] for row in collect_tuples(short.filter("is_unusual"))
    ]


def test_planted_oddities_are_flagged_and_ordinary_rows_are_not(spark, tmp_path):
    accounts = synthesis.synthesize_accounts(spark, 300, NOW.date())
    profiles = build_default_profiles(spark)
    history, later = (
        materialize(
            synthesis.synthesize_transactions(
                accounts, profiles, months, NOW.date(), seed
            )
        )
        for seed, months in [(1, 6), (2, 1)]
    )
    later = later.withColumn("line_id", F.xxhash64("transaction_id"))
    PlausibilityModel.train(history, str(tmp_path))
    model = PlausibilityModel.load(spark, str(tmp_path))

    def flagged_share(rows) -> float:
        return (
            model.score(rows).agg(F.avg(F.col("is_implausible").cast("int"))).first()[0]
        )

    assert flagged_share(later) < 0.005
    assert flagged_share(later.withColumn("amount", F.col("amount") * 100)) > 0.9
    (least,) = (
        model.score(later.withColumn("channel", F.lit("FAX")))
        .agg(F.min("score"))
        .first()
    )
    assert (
        model.score(later).filter(F.col("score") >= least).count()
        < 0.01 * later.count()
    )


def test_an_amount_is_judged_by_its_own_accounts_history(spark, either_scale, tmp_path):
    def payment(account_id: str, amount: int) -> dict:
        return txn("T", account_id=account_id, amount=str(amount))

    modest = [payment(f"modest {n % 10}", 20 + n % 30) for n in range(500)]
    lavish = [payment("lavish", 4000 + 20 * n) for n in range(100)]
    one_off = payment("modest 2", 5000)
    history = select_valid_rows(
        transaction_feed(spark, *modest, *lavish, one_off), TRANSACTIONS
    )
    payers = ("lavish", "modest 1", "modest 2", "new")
    incoming = transaction_feed(spark, *[payment(payer, 5000) for payer in payers])
    scored = PlausibilityModel.train(history, str(tmp_path)).score(
        select_valid_rows(incoming, TRANSACTIONS)
    )
    assert collect_by_key(scored, "account_id", "history_count", "main_cause") == {
        "lavish": (100, None),
        "modest 1": (50, "amount"),
        "modest 2": (51, "amount"),
        "new": (0, "amount"),
    }


def test_without_history_nothing_is_implausible(spark, empty_data, tmp_path):
    history = Dataset(spark, empty_data)["stored_transactions"]
    model = PlausibilityModel.train(history, str(tmp_path))
    scored = model.score(
        select_valid_rows(transaction_feed(spark, txn("T1")), TRANSACTIONS)
    )
    assert collect_by_key(scored, "line_id", "score", "is_implausible") == {
        1: (0.0, False)
    }


def test_every_good_feed_row_gets_a_finite_score(spark, awkward_data):
    good = fetch_sql_rows(
        "-- uses: one_batch\nSELECT line_id FROM one_batch WHERE good", awkward_data
    )
    scores = collect_by_key(
        models.score_implausible_transactions(spark, awkward_data), "line_id", "score"
    )
    assert set(scores) == {line_id for (line_id,) in good}
    assert all(0 <= score < float("inf") for score in scores.values())
