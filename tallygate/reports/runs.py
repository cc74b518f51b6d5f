"""Reconcile the audit log with the daily schedule and the rows each run actually wrote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.times import seconds_between
from tallygate.operators.ordered import build_ordered_groups
from tallygate.plans.audit import (
    FAILED,
    SUCCESS,
    SUCCESS_WITH_QUARANTINE,
    note_for,
    status_for,
)
from tallygate.schemas import DATE
from tallygate.sources.workspace import materialize

DELAYED_AFTER_DAYS = 2


def _explode_day_offsets(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day offset from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(F.lit(0), F.datediff(end_date, start_date)))


def recount(
    runs: DataFrame, transactions: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Add ``found_ingested`` and ``found_rejected``: counts of rows timestamped during each run.

    Rows are counted per timestamp and accumulated into running totals. A run's count is the total
    at its end minus the total at its start, so the cost does not depend on the run's duration.
    """
    row_counts = (
        transactions.select(
            F.col("loaded_at").alias("stamp"), F.lit(True).alias("is_load")
        )
        .union(quarantine.select("quarantined_at", F.lit(False)))
        .groupBy("stamp", F.lit(0).alias("sign"))
        .agg(
            F.count_if("is_load").alias("loads"),
            F.count_if(~F.col("is_load")).alias("entries"),
        )
    )
    bounds = runs.filter(F.col("started_at") <= F.col("completed_at")).selectExpr(
        "run_id", "stack(2, started_at, -1, completed_at, 1) AS (stamp, sign)"
    )
    events = row_counts.unionByName(bounds, allowMissingColumns=True).withColumn(
        "log", F.lit(0)
    )
    actual_counts = (
        build_ordered_groups(materialize(events), ["log"], ["stamp", "sign", "run_id"])
        .with_totals(loaded=F.zeroifnull("loads"), filed=F.zeroifnull("entries"))
        .rows.groupBy("run_id")
        .agg(
            *[
                F.sum(F.col("sign") * F.col(total)).alias(total)
                for total in ("loaded", "filed")
            ]
        )
    )
    return runs.join(actual_counts, "run_id", "left").select(
        *runs.columns,
        F.zeroifnull("loaded").alias("found_ingested"),
        F.zeroifnull("filed").alias("found_rejected"),
    )


def audit_count_mismatches(recounted_runs: DataFrame) -> DataFrame:
    """Return runs whose logged and actual counts differ, treating a null logged count as zero."""
    ingested_count = F.col("found_ingested")
    rejected_count = F.col("found_rejected")
    return recounted_runs.select(
        "run_id",
        "run_date",
        ingested_count,
        rejected_count,
        (ingested_count - F.zeroifnull("rows_ingested")).alias("ingested_gap"),
        (rejected_count - F.zeroifnull("rows_rejected")).alias("rejected_gap"),
    ).filter((F.col("ingested_gap") != 0) | (F.col("rejected_gap") != 0))


def expected_status(recounted_runs: DataFrame) -> DataFrame:
    """Return each run's logged status, and the status and note implied by its actual rejections.

    A run that was logged as failed keeps its status and its note.
    """
    rejected_count = F.col("found_rejected")
    has_failed = F.col("status") == FAILED
    note = F.when(has_failed, F.col("quality_issues")).otherwise(
        note_for(rejected_count)
    )
    return recounted_runs.select(
        "run_id",
        F.col("status").alias("logged_status"),
        rejected_count,
        F.when(has_failed, FAILED)
        .otherwise(status_for(rejected_count))
        .alias("status"),
        note.alias("quality_issues"),
    )


def calendar(runs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarize runs and load latency for every business date from the first run to the last."""
    bounds = runs.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
    dates = bounds.withColumn(
        "offset", _explode_day_offsets(F.col("first"), F.col("last"))
    ).select(F.date_add("first", "offset").alias("run_date"))
    attempts = runs.groupBy("run_date").agg(
        F.count("*").alias("attempts"),
        F.bool_or(F.col("status").isin(SUCCESS, SUCCESS_WITH_QUARANTINE)).alias(
            "succeeded"
        ),
        F.max(seconds_between(F.col("started_at"), F.col("completed_at"))).alias(
            "longest"
        ),
    )
    event_time = F.col("transaction_date")
    loaded_at = F.col("loaded_at")
    days_late = F.datediff(loaded_at.cast(DATE), event_time.cast(DATE))
    delays = transactions.groupBy(event_time.cast(DATE).alias("run_date")).agg(
        F.count_if(days_late >= DELAYED_AFTER_DAYS).alias("delayed"),
        F.max(seconds_between(event_time, loaded_at)).alias("max_delay_seconds"),
    )
    state = F.when(F.col("attempts").isNull(), "missed").when(F.col("succeeded"), "ok")
    return (
        dates.join(attempts, "run_date", "left")
        .join(delays, "run_date", "left")
        .select(
            "run_date",
            F.zeroifnull("attempts").alias("attempts"),
            state.otherwise("failed").alias("day_state"),
            F.col("longest").alias("longest_run_seconds"),
            F.zeroifnull("delayed").alias("delayed_count"),
            "max_delay_seconds",
        )
    )
