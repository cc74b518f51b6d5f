"""Data quality reports: rule violations, rejection breakdowns and threshold sensitivity."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.parsing import (
    read_money,
    read_text,
    read_time,
    fill_missing_label,
)
from tallygate.functions.reasons import reasons_to_list
from tallygate.operators import rules
from tallygate.operators.conform import parse, violations
from tallygate.operators.projection import with_columns_computed_once
from tallygate.operators.rules import REASONS, Rule
from tallygate.operators.validation import DEFAULT_LIMITS, Limits, validate_each_day
from tallygate.schemas import CHANNELS, STATES, STATUSES, Layout

_BREAKDOWN_LEVELS = ["bsb_channel", "bsb", "channel", "total"]


def field_violations(
    feed: DataFrame, layout: Layout, violation_kinds: Sequence[str]
) -> DataFrame:
    """Return one row per field violation of the given kinds, with the field's ``raw_value``."""
    checks = [
        (field.name, kind, condition)
        for field in layout.fields
        for kind, condition in violations(field).items()
        if kind in violation_kinds
    ]
    columns = [name for name, _, _ in checks]
    checked_layout = Layout(
        layout.name, tuple(f for f in layout.fields if f.name in columns)
    )
    indexed_rules = [
        Rule(str(index), condition) for index, (_, _, condition) in enumerate(checks)
    ]
    tagged = with_columns_computed_once(
        parse(feed, checked_layout), failed=rules.build_failure_reasons(indexed_rules)
    )
    check_index = F.col("check").cast("int")
    return (
        tagged.filter(F.col("failed") != "")
        .withColumn("check", F.explode(reasons_to_list(F.col("failed"))))
        .select(
            "line_id",
            F.get(F.lit(columns), check_index).alias("column_name"),
            F.get(F.lit([kind for _, kind, _ in checks]), check_index).alias(
                "violation"
            ),
            F.elt(check_index + 1, *columns).alias("raw_value"),
        )
    )


def domain_rules(amount_limit: int) -> list[Rule]:
    """Build rules for stored transactions: an amount limit and domains not enforced on load."""
    return [
        rules.max_magnitude(F.col("amount"), amount_limit),
        rules.allowed_values("invalid_status", F.col("status"), STATUSES),
        rules.allowed_values("invalid_channel", F.col("channel"), CHANNELS),
        rules.allowed_values("invalid_merchant_state", F.col("merchant_state"), STATES),
        rules.has_format("invalid_bsb", F.col("bsb"), "[0-9]{3}-[0-9]{3}"),
    ]


def audit_rows(df: DataFrame, checks: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any check, with their failure reasons and ``reason_count``."""
    _, invalid_rows = rules.split(rules.tag(df, checks))
    return invalid_rows.withColumn(
        "reason_count", F.size(reasons_to_list(F.col(REASONS)))
    )


def daily_validation_counts(
    feed: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count valid and invalid rows, validating each batch date independently as of that morning."""
    counts = (
        validate_each_day(feed, limits)
        .groupBy("batch_date")
        .agg(*rules.outcome_counts())
    )
    return counts.withColumn("bad_share", F.col("bad_count") / F.col("total_count"))


def rejection_breakdown(validated: DataFrame) -> DataFrame:
    """Compute rejection rates of validated rows by branch code, by channel, by both and overall."""
    groups = validated.groupBy(
        *[fill_missing_label(F.col(c)).alias(c) for c in ("bsb", "channel")]
    )
    # Pre-aggregate at the finest grain, because the cube expands each input row into four.
    return (
        groups.agg(*rules.outcome_counts())
        .cube("bsb", "channel")
        .agg(
            F.get(F.lit(_BREAKDOWN_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.sum("total_count").alias("row_count"),
            F.sum("bad_count").alias("rejected_count"),
        )
        .select("level", "bsb", "channel", "row_count", "rejected_count")
        .withColumn("rejected_share", F.col("rejected_count") / F.col("row_count"))
    )


def threshold_sweep(
    feed: DataFrame,
    now: Column,
    amount_limits: Sequence[int],
    age_limits: Sequence[int],
) -> DataFrame:
    """Count the rows and accounts that each combination of amount and age limit would reject.

    All combinations are evaluated in one scan and one shuffle, using per-account counters.
    """
    parsed = with_columns_computed_once(
        feed,
        money=read_money(F.col("amount")),
        moment=read_time(F.col("transaction_date")),
    )
    too_big = {
        limit: rules.max_magnitude(F.col("money"), limit).broken
        for limit in amount_limits
    }
    too_old = {
        years: rules.max_age(F.col("moment"), now, years).broken for years in age_limits
    }
    pairs = list(product(too_big, too_old))
    per_account = (
        parsed.filter(too_big[min(too_big)] | too_old[min(too_old)])
        .groupBy(read_text(F.col("account_id")).alias("account"))
        .agg(
            *[
                F.count_if(cond).alias(f"over_{limit}")
                for limit, cond in too_big.items()
            ],
            *[
                F.count_if(cond).alias(f"older_{years}")
                for years, cond in too_old.items()
            ],
            *[
                F.count_if(too_big[a] | too_old[y]).alias(f"either_{a}_{y}")
                for a, y in pairs
            ],
        )
    )

    def build_metrics(limit: int, years: int) -> Column:
        rejected = F.col(f"either_{limit}_{years}")
        return F.struct(
            F.lit(limit).cast("long").alias("amount_limit"),
            F.lit(years).alias("max_age_years"),
            F.zeroifnull(F.sum(f"over_{limit}")).alias("over_amount"),
            F.zeroifnull(F.sum(f"older_{years}")).alias("too_old"),
            F.zeroifnull(F.sum(rejected)).alias("rejected"),
            F.count(F.when(rejected > 0, F.col("account"))).alias("rejected_accounts"),
        )

    totals = per_account.agg(
        F.array(*[build_metrics(*pair) for pair in pairs]).alias("outcomes")
    )
    return totals.select(F.inline("outcomes"))
