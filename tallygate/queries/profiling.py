"""Data profiling queries: exact column statistics, sketches and merchant profile comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.key_screen import KeyBloomFilter
from tallygate.queries.dataset import Dataset
from tallygate.reports import merchants, profiling, sketches
from tallygate.schemas import TRANSACTIONS
from tallygate.sources.workspace import new_folder

COUNTED_COLUMNS = ("transaction_id", "account_id", "merchant_name")
SKEW_PRONE_COLUMNS = ("transaction_id", "account_id", "bsb", "merchant_name")
PERMILLES = (10, 250, 500, 750, 950, 990, 999)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column per day: missing values, distinct count, lengths and mode."""
    feed = Dataset(spark, data_dir)["transaction_feed"]
    return profiling.column_profile(feed, TRANSACTIONS.names)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of the key columns from stored sketches."""
    data = Dataset(spark, data_dir)
    sketch_table = data.sandbox().table(
        "distinct_summaries", sketches.DISTINCT_SUMMARIES
    )
    sketch_table.append(
        sketches.distinct_summaries(data["transaction_feed"], COUNTED_COLUMNS)
    )
    return sketches.distinct_estimates(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the feed amounts per category."""
    return sketches.amount_quantiles(
        Dataset(spark, data_dir)["transaction_feed"], PERMILLES
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IDs, accounts, branches and merchants in at least 0.1% of feed rows."""
    return sketches.heavy_keys(
        Dataset(spark, data_dir)["transaction_feed"], SKEW_PRONE_COLUMNS
    )


def approx_stored_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each incoming ID may already be stored, using a persisted Bloom filter."""
    data = Dataset(spark, data_dir)
    filter_dir = new_folder(spark, "key-screen")
    stored = data["stored_transactions"]
    KeyBloomFilter.of(stored, TRANSACTIONS.key, capacity=stored.count()).save(
        filter_dir
    )
    return sketches.probe_bloom_filter(
        data["transaction_feed"], KeyBloomFilter.load(spark, filter_dir)
    )


def match_merchant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each stored merchant name to a merchant in the profiles."""
    data = Dataset(spark, data_dir)
    return merchants.match_to_profiles(
        data["stored_transactions"], data["merchant_profiles"]
    )


def category_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch date's category distribution with the expected weights."""
    data = Dataset(spark, data_dir)
    return merchants.mix_drift(data["transaction_feed"], data["merchant_profiles"])


def fit_merchant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit merchant profiles to the stored transactions and return the resulting table."""
    data = Dataset(spark, data_dir)
    profiles_table = data.sandbox().table("fitted_profiles", merchants.FITTED_PROFILES)
    profiles_table.replace(merchants.fit_profiles(data["stored_transactions"]))
    return profiles_table.read()


def clipped_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an amount limit per category by iteratively dropping outliers until none remain."""
    return merchants.amount_limits(Dataset(spark, data_dir)["stored_transactions"])
