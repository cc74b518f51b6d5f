"""Queries that train models on the stored transactions and apply them to new data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.times import time_literal
from tallygate.models import volume
from tallygate.models.categories import CategoryModel
from tallygate.models.plausibility import PlausibilityModel
from tallygate.operators.conform import to_storage_types
from tallygate.operators.rules import split
from tallygate.operators.validation import validate
from tallygate.queries.dataset import AS_OF, Dataset, to_output
from tallygate.schemas import TRANSACTIONS
from tallygate.sources.workspace import materialize_with_metrics, new_folder

log = logging.getLogger(__name__)


def predict_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, predict each feed row's category and log accuracy on the feed."""
    data = Dataset(spark, data_dir)
    folder = new_folder(spark, "category-model")
    model = CategoryModel.train(
        data["stored_transactions"], data["merchant_profiles"], folder
    )
    predictions_df = model.predict(
        data["transaction_feed"], keep=["line_id", "merchant_category"]
    )
    materialized_df, metrics = materialize_with_metrics(
        predictions_df, accuracy=model.accuracy()
    )
    log.info("accuracy on the labelled feed rows: %s", metrics["accuracy"])
    return materialized_df.drop("merchant_category")


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual row counts per channel for the last 14 days of stored data."""
    return volume.forecast_daily_volume(Dataset(spark, data_dir)["stored_transactions"])


def score_implausible_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each valid feed row based on the stored transaction history."""
    data = Dataset(spark, data_dir)
    model = PlausibilityModel.train(
        data["stored_transactions"], new_folder(spark, "plausibility")
    )
    valid_df, _ = split(validate(data["transaction_feed"], time_literal(AS_OF)))
    return to_output(model.score(to_storage_types(valid_df, TRANSACTIONS)))
