"""Reports that compare observed merchants and categories with the merchant profiles."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallygate.functions.reasons import join_or_null
from tallygate.operators.clipping import clip_outliers
from tallygate.operators.fuzzy import join_within_two_edits
from tallygate.operators.keys import first_per_key, top_per_key
from tallygate.schemas import COUNT, TEXT, schema
from tallygate.sources.profiles import collect_profiles
from tallygate.sources.workspace import materialize

CATEGORY = "merchant_category"
MERCHANT = "merchant_name"

TOP_MERCHANT_COUNT = 5
# A category's profile includes a channel if it accounts for at least 1/N of the category's rows.
CHANNEL_SHARE_DENOMINATOR = 20

FITTED_PROFILES = schema(
    merchant_category=TEXT,
    row_count=COUNT,
    frequency=DoubleType(),
    avg_amount=DoubleType(),
    std_dev=DoubleType(),
    top_merchants=TEXT,
    channels=TEXT,
)


def normalize_name(name: Column) -> Column:
    """Lowercase ASCII letters, collapse spaces and tabs, and trim. Other letters are unchanged."""
    lowercased = F.translate(name, ascii_uppercase, ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, "[ \t]+", " "))


def match_to_profiles(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fuzzy-match each merchant name to the profiles and count its category mismatches."""
    with_merchant = transactions.filter(F.col(MERCHANT).isNotNull())
    counts = materialize(with_merchant.groupBy(MERCHANT, CATEGORY).count())
    names = (
        counts.select(MERCHANT)
        .distinct()
        .withColumn("name", normalize_name(F.col(MERCHANT)))
    )
    lookup = profiles.select(
        F.explode("merchants").alias("listed_name"),
        F.col(CATEGORY).alias("listed_category"),
    ).withColumn("listed", normalize_name(F.col("listed_name")))
    match_cols = ["listed_name", "listed_category", "distance"]
    candidates = join_within_two_edits(names, "name", lookup, "listed").select(
        MERCHANT, *match_cols
    )
    nearest = first_per_key(
        candidates, [MERCHANT], ["distance", "listed_name", "listed_category"]
    )

    row_count = F.col("count")
    listed_category = F.col("listed_category")
    mismatches = F.when(F.col(CATEGORY) == listed_category, 0).when(
        listed_category.isNotNull(), row_count
    )
    return (
        counts.join(nearest, MERCHANT, "left")
        .groupBy(MERCHANT, *match_cols)
        .agg(
            F.sum(row_count).alias("transaction_count"),
            F.sum(mismatches).alias("other_category_count"),
        )
        .select(MERCHANT, "transaction_count", *match_cols, "other_category_count")
    )


def mix_drift(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare observed and expected category counts per batch date, with a chi-square statistic."""
    weighted = collect_profiles(
        profiles.filter(F.col("weight") > 0).select(CATEGORY, "weight")
    )
    categories = F.lit([profile.merchant_category for profile in weighted]).cast(
        "array<string>"
    )
    weights = F.lit([profile.weight for profile in weighted]).cast("array<double>")
    total_weight = sum(profile.weight for profile in weighted)
    observed = F.col("observed_count")
    expected = F.col("expected_count")
    chi_square = F.sum((observed - expected) ** 2 / expected).over(
        Window.partitionBy("batch_date")
    )
    return (
        feed.filter(F.array_contains(categories, F.col(CATEGORY)))
        .groupBy("batch_date", CATEGORY)
        .count()
        .groupBy("batch_date")
        .agg(
            F.sum("count").alias("used"),
            F.map_from_entries(F.collect_list(F.struct(CATEGORY, "count"))).alias(
                "seen"
            ),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(categories, weights)).alias(CATEGORY, "weight"),
        )
        .select(
            "batch_date",
            CATEGORY,
            F.zeroifnull(F.col("seen")[F.col(CATEGORY)]).alias("observed_count"),
            (F.col("used") * F.col("weight") / total_weight).alias("expected_count"),
        )
        .withColumns(
            {"count_ratio": observed / expected, "batch_chi_square": chi_square}
        )
    )


def fit_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each category's frequency, amount statistics, top merchants and common channels."""
    categorized = transactions.filter(F.col(CATEGORY).isNotNull())

    def get_top_values(column: str, n: int) -> DataFrame:
        value = F.col(column).alias("value")
        counts = (
            categorized.filter(F.col(column).isNotNull())
            .groupBy(CATEGORY, value)
            .count()
        )
        top_values = top_per_key(
            counts, [CATEGORY], [F.desc("count"), F.col("value")], n
        )
        ranked = F.sort_array(F.collect_list(F.struct("rank", "value", "count")))
        return top_values.groupBy(CATEGORY).agg(ranked.alias(column))

    row_count = F.col("row_count")
    common_channels = F.filter(
        "channel",
        lambda channel: channel["count"] * CHANNEL_SHARE_DENOMINATOR >= row_count,
    )
    return (
        categorized.groupBy(CATEGORY)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("amount").alias("total"),
            F.stddev_samp("amount").alias("std_dev"),
        )
        .join(get_top_values(MERCHANT, TOP_MERCHANT_COUNT), CATEGORY, "left")
        .join(get_top_values("channel", CHANNEL_SHARE_DENOMINATOR), CATEGORY, "left")
        .select(
            CATEGORY,
            row_count,
            (row_count / categorized.agg(F.count("*")).scalar()).alias("frequency"),
            (F.col("total").cast("double") / row_count).alias("avg_amount"),
            "std_dev",
            join_or_null(F.col(MERCHANT)["value"]).alias("top_merchants"),
            join_or_null(F.sort_array(common_channels["value"])).alias("channels"),
        )
    )


def amount_limits(transactions: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Estimate an upper amount limit per category after removing outliers by sigma clipping."""
    categorized = transactions.filter(F.col(CATEGORY).isNotNull())
    stats = clip_outliers(
        categorized, F.col(CATEGORY), (F.col("amount") * 100).cast("long"), num_stddevs
    )
    mean = F.col("mean") / 100
    stddev = F.col("deviation") / 100
    return stats.select(
        F.col("group").alias(CATEGORY),
        F.col("steps").cast("int").alias("rounds"),
        F.col("kept").alias("kept_count"),
        (F.col("size") - F.col("kept")).alias("dropped_count"),
        mean.alias("mean_amount"),
        stddev.alias("std_amount"),
        (mean + num_stddevs * stddev).alias("upper_limit"),
    )
