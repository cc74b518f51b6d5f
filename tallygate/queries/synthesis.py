"""Queries that generate deterministic synthetic test data at the scale of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.draws import DeterministicRandom
from tallygate.functions.times import history_timestamp, time_literal
from tallygate.plans import synthesis
from tallygate.queries.dataset import AS_OF, SEED, Dataset, to_output
from tallygate.schemas import TEXT
from tallygate.sources.workspace import new_folder

HISTORY_MONTHS = 6


def synthesize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic accounts as there are stored accounts."""
    count = Dataset(spark, data_dir)["stored_accounts"].count()
    output_dir = new_folder(spark, "accounts")
    return to_output(
        synthesis.write_synthetic_accounts(spark, count, AS_OF.date(), output_dir, SEED)
    )


def synthesize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate six months of transactions per stored account and export them as gzipped CSV."""
    data = Dataset(spark, data_dir)
    output_dir = new_folder(spark, "transactions")
    accounts = data["stored_accounts"]
    profiles = data["merchant_profiles"]
    ledger = synthesis.write_synthetic_transactions(
        accounts,
        profiles,
        HISTORY_MONTHS,
        AS_OF.date(),
        output_dir,
        SEED,
        compressed=True,
    )
    return to_output(ledger.transactions)


def assign_weighted_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored transaction a weighted random category, with a merchant and a channel."""
    data = Dataset(spark, data_dir)
    ids = data["stored_transactions"].select("transaction_id")
    return synthesis.assign_profiles(
        ids, data["merchant_profiles"], DeterministicRandom(SEED, "transaction_id")
    )


def history_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a time in the last six months per stored transaction, as a timestamp and a string."""
    fraction = DeterministicRandom(SEED, "transaction_id").fraction("time")
    timestamp = history_timestamp(time_literal(AS_OF), HISTORY_MONTHS, fraction)
    stored = Dataset(spark, data_dir)["stored_transactions"]
    with_timestamps = stored.select("transaction_id", timestamp.alias("drawn_at"))
    return with_timestamps.withColumn("drawn_at_text", F.col("drawn_at").cast(TEXT))
