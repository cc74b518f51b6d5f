"""Row-level queries that derive and standardize fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions import payments
from tallygate.functions.parsing import read_money, read_text
from tallygate.queries.dataset import Dataset, to_output
from tallygate.reports import accounts, ledger, quarantine


def derive_transaction_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each feed row's normalized amount, category-based type and sign, and description."""
    amount = payments.normalize_amount(read_money(F.col("amount")))
    transaction_type = payments.type_for_category(F.col("merchant_category"))
    merchant = read_text(F.col("merchant_name"))
    channel = read_text(F.col("channel"))
    return to_output(
        Dataset(spark, data_dir)["transaction_feed"].select(
            "line_id",
            amount.alias("normalized_amount"),
            transaction_type.alias("derived_type"),
            payments.signed_amount(amount, transaction_type).alias("signed_amount"),
            payments.describe_transaction(merchant, channel).alias(
                "standard_description"
            ),
        )
    )


def signed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed balance change for each stored transaction."""
    stored_df = Dataset(spark, data_dir)["stored_transactions"]
    return to_output(
        stored_df.select(
            "transaction_id", ledger.balance_change().alias("signed_amount")
        )
    )


def normalize_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw amount and its absolute value, clamped to a minimum of 0.50."""
    normalized = payments.normalize_amount(read_money(F.col("amount"))).alias(
        "normalized_amount"
    )
    feed_df = Dataset(spark, data_dir)["transaction_feed"]
    return to_output(feed_df.select("line_id", "amount", normalized))


def describe_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard description for each stored transaction."""
    description = payments.describe_transaction(
        F.col("merchant_name"), F.col("channel")
    )
    stored_df = Dataset(spark, data_dir)["stored_transactions"]
    return stored_df.select("transaction_id", description.alias("standard_description"))


def format_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing prefixes, hyphens and leading zeros in the account feed's identifiers."""
    return accounts.standardize_identifiers(Dataset(spark, data_dir)["account_feed"])


def reasons_to_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantine entry's reasons serialized as text and parsed back into an array."""
    return quarantine.reason_tokens(Dataset(spark, data_dir)["stored_quarantine"])
