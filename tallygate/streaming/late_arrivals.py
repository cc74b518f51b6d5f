"""Detect late-arriving transactions using a per-account high watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.times import scheduled_time_column
from tallygate.operators.conform import select_valid_rows
from tallygate.operators.joins import skew_join
from tallygate.plans.branches import run_branches
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import COUNT, DATE, TEXT, TIME, TRANSACTIONS, schema
from tallygate.sources.table import Table
from tallygate.sources.workspace import materialize
from tallygate.streaming.landing import Landing, get_checkpoint_path, drain

LATE_ARRIVALS_SCHEMA = schema(
    line_id=COUNT,
    account_id=TEXT,
    batch_date=DATE,
    transaction_date=TIME,
    account_mark=TIME,
)

# At most two rows per account: its latest batch date, and an aggregate of all earlier dates. The
# latest is separate because more files may arrive for it, and only earlier dates determine lateness.
ACCOUNT_WATERMARKS_SCHEMA = schema(account_id=TEXT, batch_date=DATE, latest=TIME)

_ACCOUNT_DAY_KEYS = ["account_id", "batch_date"]


def late_arrivals_table(warehouse: Warehouse) -> Table:
    return warehouse.table("late_arrivals", LATE_ARRIVALS_SCHEMA)


def report_late_arrivals(landing: Landing, warehouse: Warehouse) -> None:
    """Record transactions at or before their account's watermark from earlier batch dates.

    Invalid and future-dated rows are ignored so that they cannot advance a watermark.
    """
    late_table = late_arrivals_table(warehouse)
    watermarks_table = warehouse.table("account_marks", ACCOUNT_WATERMARKS_SCHEMA)
    event_time = F.col("transaction_date")
    valid_df = select_valid_rows(landing.stream(TRANSACTIONS), TRANSACTIONS).filter(
        event_time <= scheduled_time_column(F.col("batch_date"))
    )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        if watermarks_table.tagged(batch_tag):
            return
        daily_watermarks_df = materialize(
            _compute_daily_watermarks(watermarks_table.read(), batch_df)
        )
        joined_df = skew_join(
            batch_df,
            daily_watermarks_df,
            _ACCOUNT_DAY_KEYS,
            "inner",
            spread_by="line_id",
            matches="rows",
        )
        _, staged_watermarks = run_branches(
            warehouse.spark,
            lambda: late_table.put(
                joined_df.filter(event_time <= F.col("account_mark")), batch_tag
            ),
            lambda: watermarks_table.stage(
                _compact_watermark_history(daily_watermarks_df), batch_tag
            ),
        )
        # Commit the watermarks last, so an earlier failure replays the batch against the old values.
        watermarks_table.commit(staged_watermarks.parts, watermarks_table.parts)

    drain(
        valid_df.select("line_id", *_ACCOUNT_DAY_KEYS, event_time),
        get_checkpoint_path(warehouse, "late"),
        process_batch,
    )


def _compute_daily_watermarks(
    watermarks_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Compute ``account_mark`` per account and batch date: the max event time of earlier dates."""
    incoming_df = batch_df.withColumnRenamed("transaction_date", "latest")
    daily_df = (
        watermarks_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*_ACCOUNT_DAY_KEYS)
        .agg(F.max("latest").alias("latest"), F.count("line_id").alias("rows"))
    )
    account_window = Window.partitionBy("account_id").orderBy("batch_date")
    return daily_df.withColumns(
        {
            "account_mark": F.max("latest").over(
                account_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "is_newest": F.lead("batch_date").over(account_window).isNull(),
        }
    )


def _compact_watermark_history(daily_watermarks_df: DataFrame) -> DataFrame:
    return daily_watermarks_df.groupBy("account_id", "is_newest").agg(
        F.max("batch_date").alias("batch_date"), F.max("latest").alias("latest")
    )
