"""Hourly control totals per channel, updated incrementally as transactions arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.parsing import MISSING_LABEL
from tallygate.functions.times import hour_start
from tallygate.operators.conform import select_valid_rows
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import COUNT, MONEY_TOTAL, TEXT, TIME, TRANSACTIONS, schema
from tallygate.sources.table import Table
from tallygate.streaming.landing import Landing, get_checkpoint_path

# Output size scales with the number of hours rather than input rows, so a few files are enough.
MAX_FILES = 8

HOURLY_TOTALS_SCHEMA = schema(
    hour_start=TIME,
    channel=TEXT,
    row_count=COUNT,
    debit_total=MONEY_TOTAL,
    credit_total=MONEY_TOTAL,
)


def hourly_totals_table(warehouse: Warehouse) -> Table:
    return warehouse.table("hourly_totals", HOURLY_TOTALS_SCHEMA)


def update_hourly_totals(landing: Landing, warehouse: Warehouse) -> None:
    """Add newly arrived valid rows to the totals for their hour and channel.

    There is no watermark, because a control total must count a row however late it arrives. The
    state still stays small: one row per hour and channel.
    """
    table = hourly_totals_table(warehouse)

    def sum_amount(txn_type: str) -> Column:
        return F.sum(
            F.when(F.col("transaction_type") == txn_type, F.col("amount")).otherwise(0)
        )

    def write_totals(all_totals: DataFrame, _batch_id: int) -> None:
        table.replace(all_totals.coalesce(MAX_FILES))

    totals = (
        select_valid_rows(landing.stream(TRANSACTIONS), TRANSACTIONS)
        .groupBy(
            hour_start(F.col("transaction_date")).alias("hour_start"),
            F.coalesce("channel", F.lit(MISSING_LABEL)).alias("channel"),
        )
        .agg(
            F.count("*").alias("row_count"),
            sum_amount("DEBIT").alias("debit_total"),
            sum_amount("CREDIT").alias("credit_total"),
        )
    )
    (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_totals)
        .option("checkpointLocation", get_checkpoint_path(warehouse, "hourly_totals"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
