"""Maintenance jobs that settle pending transactions and compact small files."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallygate.functions.times import month_start
from tallygate.operators.conform import select_valid_rows
from tallygate.operators.joins import skew_join
from tallygate.operators.keys import last_per_key
from tallygate.operators.merge import with_loaded_at, with_month
from tallygate.operators.sizing import parallelism
from tallygate.schemas import TRANSACTIONS
from tallygate.sources.table import Table, part_path_column
from tallygate.sources.workspace import (
    materialize,
    materialize_with_metrics,
    temporary_results,
)

log = logging.getLogger(__name__)

FINAL_STATUSES = ("SETTLED", "DECLINED")

# Target row count range for compacted files, provided the month has enough rows.
MIN_ROWS_PER_FILE = 100_000
MAX_ROWS_PER_FILE = 4_000_000


class CompactionError(RuntimeError):
    """The compacted files failed the control totals check, so the original files were kept."""


def settle_pending(transactions: Table, feed: DataFrame, now: datetime) -> int:
    """Update pending transactions with their latest final status from the feed.

    Only ``status``, ``loaded_at`` and ``line_id`` change, and only table parts containing a settled
    row are rewritten, partitioned by month. Returns the number of transactions settled.
    """
    key = TRANSACTIONS.key
    update_columns = ("status", "loaded_at", "line_id")
    update_exprs = {
        name: F.coalesce(F.col("change")[name], name) for name in update_columns
    }
    with temporary_results(transactions.spark):
        final_statuses = with_loaded_at(
            _get_latest_final_statuses(transactions, feed), now
        )
        updates_df, metrics = materialize_with_metrics(
            final_statuses.select(
                key, "part", F.struct(*update_columns).alias("change")
            ),
            rows=F.count("*"),
            parts=F.to_json(F.collect_set("part")),
        )
        touched_parts = transactions.parts_holding(json.loads(metrics["parts"]))
        updated_df = (
            transactions.read(touched_parts)
            .join(updates_df, key, "left")
            .withColumns(update_exprs)
        )
        rewritten_parts = (
            transactions.stage(with_month(updated_df), by_month=True).parts
            if touched_parts
            else []
        )
    transactions.commit(rewritten_parts, touched_parts)
    log.info("settled %d pending transactions", metrics["rows"])
    return metrics["rows"]


def _get_latest_final_statuses(transactions: Table, feed: DataFrame) -> DataFrame:
    """Return each pending id's latest final status from valid feed rows, and its table ``part``."""
    key, status = TRANSACTIONS.key, F.col("status")
    pending_df = transactions.read().filter(status == "PENDING")
    pending_keys = materialize(pending_df.select(key, part_path_column().alias("part")))
    final_statuses = feed.filter(status.isin(*FINAL_STATUSES))
    matched_df = skew_join(
        final_statuses, pending_keys, [key], "inner", spread_by="line_id"
    )
    updates_df = select_valid_rows(matched_df, TRANSACTIONS).select(
        key, "part", "status", "line_id"
    )
    return last_per_key(updates_df, [key], ["line_id"])


def compact(transactions: Table, months: Iterable[str] | None = None) -> None:
    """Compact the table, or the given months, into one directory of large files per month.

    Rows are range-partitioned by time, so a large month is written by many tasks and scans can
    skip files by date. The new files are committed only if the control totals match.
    """
    parts = transactions.parts if months is None else transactions.in_months(months)
    df = transactions.read(parts)
    expected_totals = _control_totals(df)
    write_parallelism = min(
        parallelism(transactions.spark), expected_totals.row_count // MIN_ROWS_PER_FILE
    )
    num_partitions = max(
        1, write_parallelism, math.ceil(expected_totals.row_count / MAX_ROWS_PER_FILE)
    )
    repartitioned_df = df.repartitionByRange(
        num_partitions, "transaction_date", TRANSACTIONS.key
    )
    write_result = transactions.stage(with_month(repartitioned_df), by_month=True)
    actual_totals = _control_totals(transactions.read(write_result.parts))
    if actual_totals != expected_totals:
        raise CompactionError(f"expected {expected_totals}, but wrote {actual_totals}")
    transactions.commit(write_result.parts, parts)


def monthly_layout(transactions: Table) -> DataFrame:
    """Return row count, total amount, time range and file count per month to guide compaction."""
    df = transactions.read().withColumn("file", F.col("_metadata.file_path"))
    return df.groupBy(month_start(F.col("transaction_date")).alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.sum("amount").alias("amount_total"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
        F.count_distinct("file").alias("file_count"),
    )


def _control_totals(df: DataFrame) -> Row:
    """Compute the row count, the total amount and a checksum over all columns."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.sum("amount").alias("amount_total"),
        F.bit_xor(F.xxhash64(*df.columns)).alias("checksum"),
    ).first()
