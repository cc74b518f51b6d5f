"""Score how implausible a transaction is, given the history of its account and category.

Amounts are cube-root transformed, which makes spending approximately normally distributed. An
account's statistics in a category are shrunk towards the category's, and the category's towards
the bank-wide statistics, so sparse or missing history falls back smoothly to the prior.

The score is a surprisal, in nats: half the squared z-score of an amount above the baseline, plus
the negative log-probability of the row's channel and type in its category.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.parsing import MISSING_LABEL
from tallygate.operators.joins import skew_join
from tallygate.operators.projection import with_columns_computed_once
from tallygate.plans.branches import run_branches
from tallygate.sources.workspace import materialize

# Weight of the prior, as an equivalent number of the group's own transactions.
PRIOR_WEIGHT = 10
# Standard deviation floor on the cube-root scale, so small changes to a fixed fee are not flagged.
MIN_STDDEV = 0.25
# A probability of about 1 in 20,000, or 4.5 standard deviations.
IMPLAUSIBLE_SCORE = 10.0
# Winsorise history at this many standard deviations, so that past outliers do not mask new ones.
WINSOR_DEVIATIONS = 4
# Skip winsorising when an account's outliers reach this fraction and count: they are normal for it.
HABITUAL_SHARE, HABITUAL_ROWS = 0.25, 3

CATEGORY = "merchant_category"
_CHANNEL_USAGE_KEYS = [CATEGORY, "channel", "transaction_type"]
_ACCOUNT_CATEGORY_KEYS = ["account_id", CATEGORY]
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class PlausibilityModel:
    """Amount statistics at bank, category and account-category level, plus channel usage counts."""

    bank: DataFrame
    categories: DataFrame
    habits: DataFrame
    accounts: DataFrame

    @classmethod
    def train(cls, transactions: DataFrame, path: str) -> PlausibilityModel:
        """Train on stored transactions and save the model to a new directory."""
        history = _with_features(transactions)
        quartiles = F.percentile_approx("size", [0.25, 0.5, 0.75], 1000)
        stddev = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        robust_stats = _summary_struct(F.count("*"), quartiles[1], stddev * stddev)
        summaries = {
            "bank": history.agg(robust_stats.alias("bank")),
            "categories": history.groupBy(CATEGORY).agg(robust_stats.alias("wide")),
            "habits": history.groupBy(*_CHANNEL_USAGE_KEYS).count(),
        }
        bank, categories, channel_usage = run_branches(
            transactions.sparkSession,
            *[
                partial(materialize, df, f"{path}/{name}")
                for name, df in summaries.items()
            ],
        )
        accounts = (
            skew_join(
                history,
                categories,
                [CATEGORY],
                spread_by="transaction_id",
                matches="wide.rows",
            )
            .groupBy(*_ACCOUNT_CATEGORY_KEYS)
            .agg(_account_summary().alias("own"))
        )
        return cls(
            bank, categories, channel_usage, materialize(accounts, f"{path}/accounts")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PlausibilityModel:
        """Load a model saved by ``train``."""
        return cls(
            *(spark.read.parquet(f"{path}/{table.name}") for table in fields(cls))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Score typed transactions that have a ``line_id``. With no history, every score is 0."""
        with_bank = self.categories.withColumn("bank", self.bank.scalar())
        categories = with_bank.select(
            CATEGORY, _blend_with_prior(F.col("wide"), F.col("bank")).alias("wide")
        )
        input_columns = (
            "line_id",
            "transaction_id",
            "account_id",
            "amount",
            *_CHANNEL_USAGE_KEYS,
        )
        # Materialize first: a lookup join reads its input twice, and recomputing it may be costly.
        joined = materialize(_with_features(df.select(*input_columns)))
        for lookup_df, join_keys, match_count_column in [
            (self.accounts, _ACCOUNT_CATEGORY_KEYS, None),
            (categories, [CATEGORY], "wide.rows"),
            (self.habits, _CHANNEL_USAGE_KEYS, "count"),
        ]:
            joined = skew_join(
                joined,
                lookup_df,
                join_keys,
                spread_by="line_id",
                matches=match_count_column,
            )
        fallback = self.bank.select(
            F.col("bank").withField("rows", F.lit(0).cast("long"))
        ).scalar()
        blended = with_columns_computed_once(
            joined.withColumn("wide", F.coalesce("wide", fallback)),
            usual=_blend_with_prior(F.col("own"), F.col("wide")),
            habit_share=(F.zeroifnull("count") + 1) / (F.col("wide.rows") + 1),
        )
        centre = F.col("usual.centre")
        z_score = (F.col("size") - centre) / _floored_stddev(F.col("usual"))
        positive_z = F.greatest(z_score, F.lit(0.0))
        scored = with_columns_computed_once(
            blended,
            amount_deviations=z_score,
            by_amount=positive_z * positive_z / 2,
            by_habit=F.log(1 / F.col("habit_share")),
        )
        amount_score = F.col("by_amount")
        usage_score = F.col("by_habit")
        is_implausible = amount_score + usage_score >= IMPLAUSIBLE_SCORE
        cause = F.when(amount_score >= usage_score, "amount").otherwise(
            "channel_or_type"
        )
        return scored.select(
            "line_id",
            "transaction_id",
            *_ACCOUNT_CATEGORY_KEYS,
            "amount",
            F.col("usual.rows").alias("history_count"),
            (centre * centre * centre).alias("usual_amount"),
            "amount_deviations",
            "habit_share",
            (amount_score + usage_score).alias("score"),
            is_implausible.alias("is_implausible"),
            F.when(is_implausible, cause).alias("main_cause"),
        )


def _with_features(df: DataFrame) -> DataFrame:
    filled_columns = {
        name: F.coalesce(name, F.lit(MISSING_LABEL)) for name in _CHANNEL_USAGE_KEYS
    }
    return df.withColumns({**filled_columns, "size": F.cbrt("amount")})


def _summary_struct(count: Column, centre: Column, variance: Column) -> Column:
    return F.struct(
        count.alias("rows"), centre.alias("centre"), variance.alias("variance")
    )


def _account_summary() -> Column:
    """Summarise an account's amounts in a category, winsorising unless outliers are frequent."""
    value, count = F.col("size"), F.count("*")
    centre = F.col("wide.centre")
    margin = WINSOR_DEVIATIONS * _floored_stddev(F.col("wide"))
    clipped = F.greatest(F.least(value, centre + margin), centre - margin)
    min_outliers = F.greatest(HABITUAL_SHARE * count, F.lit(HABITUAL_ROWS))
    raw, winsorised = (
        _summary_struct(count, F.avg(col), F.var_pop(col)) for col in (value, clipped)
    )
    return F.when(F.count_if(clipped != value) >= min_outliers, raw).otherwise(
        winsorised
    )


def _floored_stddev(summary: Column) -> Column:
    return F.greatest(F.sqrt(summary["variance"]), F.lit(MIN_STDDEV))


def _blend_with_prior(summary: Column, prior: Column) -> Column:
    """Return the weighted mixture of a group's summary, which may be null, and its prior."""
    count = F.zeroifnull(summary["rows"])
    weight = count / (count + PRIOR_WEIGHT)
    delta = F.zeroifnull(summary["centre"] - prior["centre"])
    within_var = (
        weight * F.zeroifnull(summary["variance"]) + (1 - weight) * prior["variance"]
    )
    between_var = weight * (1 - weight) * delta * delta
    return _summary_struct(
        count, prior["centre"] + weight * delta, within_var + between_var
    )
