"""Merchant profiles: expected activity per category. They are configuration and must stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DoubleType, IntegerType

from tallygate.schemas import TEXT, TEXT_LIST, schema
from tallygate.sources.small import collect_bounded, create_small_dataframe

MAX_PROFILES = 1_000

PROFILES_SCHEMA = schema(
    merchant_category=TEXT,
    weight=IntegerType(),
    avg_amount=DoubleType(),
    std_dev=DoubleType(),
    merchants=TEXT_LIST,
    channels=TEXT_LIST,
)

# The standard retail mix: category, percent of transactions, mean amount, its standard deviation,
# number of merchants, and channels.
DEFAULT_PROFILES = (
    ("Supermarkets", 18, 85, 45, 5, ["EFTPOS"]),
    ("Restaurants & Cafes", 14, 28, 18, 9, ["EFTPOS", "ONLINE"]),
    ("Fuel", 7, 95, 30, 5, ["EFTPOS"]),
    ("Online Shopping", 10, 75, 60, 7, ["ONLINE"]),
    ("Transport", 9, 18, 12, 6, ["ONLINE", "EFTPOS"]),
    ("Utilities", 5, 140, 60, 7, ["BPAY", "ONLINE"]),
    ("Healthcare", 6, 35, 25, 5, ["EFTPOS", "ONLINE"]),
    ("Entertainment", 7, 20, 10, 7, ["ONLINE"]),
    ("Retail", 8, 65, 50, 8, ["EFTPOS", "ONLINE"]),
    ("ATM Withdrawal", 6, 200, 100, 4, ["ATM"]),
    ("Insurance", 3, 180, 80, 5, ["BPAY", "ONLINE"]),
    ("Education", 2, 250, 200, 6, ["BPAY", "ONLINE"]),
    ("Salary", 5, 4200, 1500, 1, ["ONLINE"]),
)


def build_default_profiles(spark: SparkSession) -> DataFrame:
    """Build the default profiles, with numbered placeholders for merchant names."""
    rows = [
        (
            category,
            weight,
            mean,
            std_dev,
            [f"{category} {n + 1}" for n in range(count)],
            channels,
        )
        for category, weight, mean, std_dev, count, channels in DEFAULT_PROFILES
    ]
    return create_small_dataframe(spark, rows, PROFILES_SCHEMA)


def collect_profiles(profiles: DataFrame) -> list[Row]:
    """Collect the profiles, sorted by category. Raises if there are more than ``MAX_PROFILES``."""
    rows = collect_bounded(profiles, MAX_PROFILES, "merchant profiles")
    return sorted(rows, key=lambda profile: profile.merchant_category)
