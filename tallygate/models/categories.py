"""Predict a transaction's merchant category.

A merchant seen in training gets its most frequent category. Any other row, such as one with a new,
misspelt or missing merchant, falls back to a naive Bayes model over the words in its merchant name
and description, its channel, its type and its binned amount.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tallygate.functions.parsing import read_money, read_text
from tallygate.operators.joins import skew_join
from tallygate.plans.branches import run_branches
from tallygate.schemas import COUNT, TEXT, schema
from tallygate.sources.files import Location
from tallygate.sources.profiles import collect_profiles
from tallygate.sources.workspace import (
    materialize,
    scratch_folder,
    write_with_row_count,
)

SMOOTHING = 0.5
# Log-likelihoods are fixed-point integers (millionths), so their sum is independent of row order.
_WEIGHT_UNITS = 1_000_000

CATEGORY = "merchant_category"
MERCHANT = "merchant_name"
PREDICTION_COLUMNS = ["predicted_category", "confidence"]

_MERCHANT_SCHEMA = schema(
    merchant_name=TEXT, predicted_category=TEXT, confidence=DoubleType()
)
_FEATURE_SCHEMA = schema(feature=TEXT, counts=ArrayType(COUNT))


class Label(NamedTuple):
    """A category with its training row count and the total feature count across those rows."""

    name: str
    rows: int
    features: int


@dataclass(frozen=True)
class CategoryModel:
    """A saved category classifier. ``features`` holds one count per label, in ``labels`` order."""

    merchants: DataFrame
    features: DataFrame
    labels: list[Label]
    vocabulary: int

    @classmethod
    def train(
        cls, transactions: DataFrame, profiles: DataFrame, path: str
    ) -> CategoryModel:
        """Train on the transactions whose category has a profile, and save to a new directory."""
        spark = transactions.sparkSession
        category_names = [
            name for (name,) in collect_profiles(profiles.select(CATEGORY))
        ]
        band = _amount_band(F.col("amount")).alias("band")
        grouped = transactions.filter(F.col(CATEGORY).isin(category_names)).groupBy(
            CATEGORY, MERCHANT, "channel", "transaction_type", band
        )
        with scratch_folder(spark, "training") as scratch_dir:
            counts = materialize(grouped.count(), scratch_dir)
            features_df = counts.withColumn(
                "features", _extract_features(F.col(MERCHANT), F.col("band"))
            )
            totals = features_df.groupBy(CATEGORY).agg(
                F.sum("count"), F.sum(F.col("count") * F.size("features"))
            )
            labels = sorted(Label(*row) for row in totals.collect())
            merchants = _most_frequent_categories(counts, len(labels))
            _, vocab_size = run_branches(
                spark,
                lambda: merchants.write.parquet(f"{path}/merchants"),
                lambda: write_with_row_count(
                    _feature_counts(features_df, labels), f"{path}/features"
                ),
            )
        metadata = {"labels": labels, "vocabulary": vocab_size}
        (Location(spark, path) / "model.json").create_text(json.dumps(metadata))
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        """Load a model saved by ``train``."""
        metadata = json.loads((Location(spark, path) / "model.json").read_text())
        return cls(
            spark.read.schema(_MERCHANT_SCHEMA).parquet(f"{path}/merchants"),
            spark.read.schema(_FEATURE_SCHEMA).parquet(f"{path}/features"),
            [Label(*label) for label in metadata["labels"]],
            metadata["vocabulary"],
        )

    def predict(self, feed: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
        """Return the ``keep`` columns, a predicted category and a confidence for each raw row.

        ``keep`` must include ``line_id``. The row's existing category is not used as a feature.
        """
        joined = skew_join(feed, self.merchants, [MERCHANT], spread_by="line_id")
        if not self.labels:
            return joined.select(*keep, *PREDICTION_COLUMNS)
        is_known = F.col("predicted_category").isNotNull()
        fallback_predictions = self._naive_bayes(joined.filter(~is_known), keep)
        return (
            joined.filter(is_known)
            .select(*keep, *PREDICTION_COLUMNS)
            .union(fallback_predictions)
        )

    def accuracy(self) -> Column:
        """Return an aggregate expression for accuracy over rows whose category is a known label.

        The predictions must include the original category column.
        """
        is_labelled = F.col(CATEGORY).isin([label.name for label in self.labels])
        is_correct = F.col(CATEGORY) == F.col("predicted_category")
        return F.avg(F.when(is_labelled, is_correct.cast("int")))

    def _naive_bayes(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        text = F.concat_ws(
            " ", read_text(F.col(MERCHANT)), read_text(F.col("description"))
        )
        features = _extract_features(text, _amount_band(read_money(F.col("amount"))))
        exploded = df.select(*keep, F.explode(features).alias("feature"))
        scores = [
            math.log(label.rows)
            + F.zeroifnull(F.sum(F.get("weights", index))) / _WEIGHT_UNITS
            for index, label in enumerate(self.labels)
        ]
        max_score = F.col("best")
        label_names = F.lit([label.name for label in self.labels])
        prediction = F.element_at(
            label_names, F.array_position("scores", max_score).cast("int")
        )
        sum_exp = F.aggregate(
            "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score)
        )
        return (
            skew_join(exploded, self._weights(), ["feature"], spread_by="line_id")
            .groupBy(*keep)
            .agg(F.array(*scores).alias("scores"))
            .withColumn("best", F.array_max("scores"))
            .select(*keep, prediction, 1 / sum_exp)
            .toDF(*keep, *PREDICTION_COLUMNS)
        )

    def _weights(self) -> DataFrame:
        """Compute each feature's smoothed log-likelihood under each label."""

        def log_likelihood(count: Column, total: Column) -> Column:
            return F.rint(_WEIGHT_UNITS * F.log((count + SMOOTHING) / total)).cast(
                COUNT
            )

        totals = F.lit(
            [label.features + SMOOTHING * self.vocabulary for label in self.labels]
        )
        weights = F.zip_with("counts", totals, log_likelihood)
        return self.features.select("feature", weights.alias("weights"))


def _most_frequent_categories(counts: DataFrame, label_count: int) -> DataFrame:
    """Return each merchant's top category and its smoothed probability, breaking ties by name."""
    grouped = counts.filter(F.col(MERCHANT).isNotNull()).groupBy(MERCHANT, CATEGORY)
    top_category = F.min(F.struct((-F.col("votes")).alias("rank"), CATEGORY))
    confidence = (1 / max(label_count, 1) + F.max("votes")) / (F.sum("votes") + 1)
    return (
        grouped.agg(F.sum("count").alias("votes"))
        .groupBy(MERCHANT)
        .agg(
            top_category[CATEGORY].alias("predicted_category"),
            confidence.alias("confidence"),
        )
    )


def _feature_counts(features_df: DataFrame, labels: list[Label]) -> DataFrame:
    count = F.col("count")
    counts = [
        F.sum(F.when(F.col(CATEGORY) == label.name, count).otherwise(0))
        for label in labels
    ]
    return (
        features_df.withColumn("feature", F.explode("features"))
        .groupBy("feature")
        .agg(F.array(*counts).cast(_FEATURE_SCHEMA["counts"].dataType).alias("counts"))
    )


def _amount_band(amount: Column) -> Column:
    """Bin the absolute amount on a log scale, with two bands per doubling."""
    return F.floor(2 * F.log2(F.abs(amount.cast("double")) + 1))


def _extract_features(text: Column, band: Column) -> Column:
    """Return a row's distinct words, plus one feature each for channel, type and amount band."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    categorical = {
        "channel": F.col("channel"),
        "type": F.col("transaction_type"),
        "band": band,
    }
    prefixed = [
        F.concat_ws(" ", F.lit(f"{name}:"), value)
        for name, value in categorical.items()
    ]
    return F.concat(F.array_distinct(words), F.array(*prefixed))
