"""Quarantine reports: failure reason trends, the unresolved backlog and samples for review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.draws import DeterministicRandom
from tallygate.functions.parsing import is_missing
from tallygate.functions.reasons import join_or_null, reasons_to_list, reasons_to_text
from tallygate.operators.key_screen import filter_possible_matches
from tallygate.operators.keys import top_per_key
from tallygate.operators.merge import exclude_existing_keys
from tallygate.operators.rules import REASONS
from tallygate.schemas import DATE, TRANSACTIONS

NO_REASON = "(none)"


def _distinct_reasons() -> Column:
    return F.array_distinct(F.array_compact(REASONS))


def reason_tokens(entries: DataFrame) -> DataFrame:
    """Serialize each entry's reasons and explode the text into tokens with 1-based positions."""
    serialized = entries.select(
        "entry_id", reasons_to_text(F.col(REASONS)).alias("reasons_text")
    )
    tokens = F.posexplode_outer(reasons_to_list(F.col("reasons_text"))).alias(
        "index", "reason"
    )
    position = F.zeroifnull(F.col("index") + 1).alias("position")
    return serialized.select("*", tokens).select(
        "entry_id", position, "reason", "reasons_text"
    )


def reason_trend(entries: DataFrame) -> DataFrame:
    """Compute the entry count, single-reason entry count and daily share per day and reason."""
    day = F.col("quarantined_at").cast(DATE)
    day_reasons = entries.select(
        day.alias("quarantine_day"), _distinct_reasons().alias("reasons")
    )
    counts = (
        day_reasons.withColumn("is_shared", F.array_size("reasons") > 1)
        .withColumn("reason", F.explode_outer("reasons"))
        .groupBy(
            "quarantine_day", F.coalesce("reason", F.lit(NO_REASON)).alias("reason")
        )
        .agg(
            F.count("*").alias("entry_count"),
            (F.count("*") - F.count_if("is_shared")).alias("sole_count"),
        )
    )
    totals = entries.groupBy(day.alias("day")).count()
    share = (F.col("entry_count") / F.col("count")).alias("day_share")
    same_day = F.col("quarantine_day").eqNullSafe(F.col("day"))
    return counts.join(totals, same_day).select(*counts.columns, share)


def backlog(
    entries: DataFrame, fixes: DataFrame, stored: DataFrame, today: date
) -> DataFrame:
    """Aggregate quarantine entries into one row per id that was never loaded into the table."""
    key = TRANSACTIONS.key
    fixed_entries = fixes.groupBy("entry_id").agg(F.lit(True).alias("is_fixed"))
    reasons = (
        entries.filter(~is_missing(F.col(key)))
        .join(fixed_entries, "entry_id", "left")
        .select("*", F.posexplode_outer(REASONS).alias("index", "reason"))
    )
    first_seen = F.min("quarantined_at")
    per_id = reasons.groupBy(key).agg(
        F.count_if(F.zeroifnull("index") == 0).alias("entry_count"),
        F.count_distinct("dag_run_id").alias("run_count"),
        F.max("entry_id").alias("latest_entry_id"),
        first_seen.alias("first_quarantined_at"),
        F.datediff(F.lit(today.isoformat()), first_seen.cast(DATE)).alias("age_days"),
        join_or_null(F.sort_array(F.collect_set("reason"))).alias("all_reasons"),
        (F.count("is_fixed") > 0).alias("has_fix"),
    )
    return exclude_existing_keys(
        per_id, filter_possible_matches(stored.select(key), entries, key), key
    )


def review_sample(entries: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` entries per reason, uniformly and without replacement."""
    strata = entries.select("entry_id", F.explode(_distinct_reasons()).alias("reason"))
    random_key = DeterministicRandom(seed, "reason", "entry_id").bits("lot")
    sampled = top_per_key(
        strata, ["reason"], [random_key, F.col("entry_id")], sample_size
    )
    stratum_sizes = strata.groupBy("reason").agg(F.count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, "reason").select(
        "reason", F.col("rank").alias("sample_no"), "entry_id", "stratum_size"
    )
