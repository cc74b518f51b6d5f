"""Individual load steps of a run. Each updates its table atomically."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallygate.functions.reasons import reasons_to_list
from tallygate.functions.times import time_literal
from tallygate.operators import merge
from tallygate.operators.conform import to_storage_types, validate_constraints
from tallygate.operators.rules import REASONS, split
from tallygate.operators.validation import DEFAULT_LIMITS, Limits, validate
from tallygate.plans.branches import run_branches
from tallygate.plans.triage import stage_batch
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import ACCOUNTS, COUNT, TRANSACTIONS
from tallygate.sources.table import Table, WriteResult
from tallygate.sources.workspace import scratch_folder, temporary_results

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Load counts for a batch of valid rows. Skipped rows were late-arriving or already stored."""

    high_water: datetime
    loaded: int
    skipped: int


def high_water_mark(transactions: Table) -> datetime:
    """Return the latest stored transaction timestamp, or the initial mark if there is none."""
    return transactions.highest() or merge.INITIAL_HIGH_WATER_MARK


def load_transactions(
    transactions: Table,
    feed: DataFrame | None,
    now: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> LoadReport:
    """Load the valid rows of a feed that are after the high-water mark and not yet stored."""
    mark = high_water_mark(transactions)
    if feed is None:
        return LoadReport(mark, loaded=0, skipped=0)
    with temporary_results(transactions.spark):
        return load_tagged(
            transactions,
            _validate_against_table(transactions, feed, now, limits, mark),
            now,
        )


def load_tagged(transactions: Table, tagged_df: DataFrame, now: datetime) -> LoadReport:
    """Incrementally load parsed rows that already have failure reasons and ``is_stored``."""
    mark = high_water_mark(transactions)
    with scratch_folder(
        transactions.spark, "_triage", transactions.location.path
    ) as staging_dir:
        batch = stage_batch(tagged_df, now, mark, staging_dir)
        transactions.move_in(batch.new_folder, None, batch.latest)
    report = LoadReport(mark, batch.new_count, batch.skipped_count)
    log.info("%s", report)
    return report


def backfill(
    transactions: Table, feed: DataFrame, now: datetime, limits: Limits = DEFAULT_LIMITS
) -> WriteResult:
    """Load new, valid late rows into their month partitions. The high-water mark is unchanged."""
    is_late = ~F.col("is_stored") & ~merge.is_after_high_water_mark(
        time_literal(transactions.highest())
    )
    with temporary_results(transactions.spark):
        valid_df, _ = split(_validate_against_table(transactions, feed, now, limits))
        typed_df = merge.with_loaded_at(to_storage_types(valid_df, TRANSACTIONS), now)
        late_df = merge.with_month(typed_df.filter(is_late))
        # Rebalance so that tasks do not each write a small file to every month partition.
        write_result = transactions.stage(
            late_df.hint("rebalance", "month"), by_month=True
        )
    transactions.commit(write_result.parts)
    log.info("backfilled %d transactions", write_result.row_count)
    return write_result


def _validate_against_table(
    table: Table,
    feed: DataFrame,
    now: datetime,
    limits: Limits,
    mark: datetime | None = None,
) -> DataFrame:
    return validate(
        feed, time_literal(now), limits, stored=table.keys(TRANSACTIONS.key), mark=mark
    )


def to_quarantine_entries(invalid_df: DataFrame, run_id: str, now: Column) -> DataFrame:
    """Convert failure reasons to an array and add the quarantine timestamp and run id."""
    return invalid_df.withColumns(
        {
            REASONS: reasons_to_list(F.col(REASONS)),
            "quarantined_at": now,
            "dag_run_id": F.lit(run_id),
        }
    )


def with_entry_ids(invalid_df: DataFrame, max_entry_id: int) -> DataFrame:
    """Add ``entry_id`` by offsetting ``line_id`` so that every id exceeds ``max_entry_id``.

    This preserves arrival order without a sort and avoids reusing ids that a manual fix may
    already reference.
    """
    (min_line_id,) = invalid_df.agg(F.least(F.min("line_id"), F.lit(1))).first()
    entry_id = F.col("line_id") + F.lit(Decimal(max_entry_id + 1 - min_line_id))
    return invalid_df.withColumn("entry_id", entry_id.try_cast(COUNT))


def load_quarantine(
    quarantine: Table, invalid_df: DataFrame, run_id: str, now: Column
) -> WriteResult:
    """Quarantine tagged raw rows under a run id, replacing that run's previous entries.

    The input is read twice, so materialize it first if it is expensive to compute.
    """
    numbered_df = with_entry_ids(invalid_df, quarantine.highest() or 0)
    write_result = quarantine.stage(
        to_quarantine_entries(numbered_df, run_id, now), run_id
    )
    parts_to_add = write_result.parts
    parts_to_drop = quarantine.tagged(run_id)
    # Pre-existing, untagged parts span runs and may need rewriting without this run's entries.
    untagged_parts = quarantine.tagged(None)
    is_current_run = F.col("dag_run_id").eqNullSafe(run_id)
    if (
        untagged_parts
        and not quarantine.read(untagged_parts).filter(is_current_run).isEmpty()
    ):
        parts_to_add = [
            *quarantine.stage(
                quarantine.read(untagged_parts).filter(~is_current_run)
            ).parts,
            *parts_to_add,
        ]
        parts_to_drop = [*untagged_parts, *parts_to_drop]
    quarantine.commit(parts_to_add, parts_to_drop)
    log.info("quarantined %d rows under %s", write_result.row_count, run_id)
    return write_result


def upsert_accounts(
    warehouse: Warehouse,
    feed: DataFrame,
    run_id: str,
    now: Column,
    order_by: tuple[str, ...] = ("line_id",),
) -> int:
    """Upsert raw account rows into the account master and return the number of accounts upserted.

    New accounts are inserted in full; existing ones get only a new balance, load time and line id.
    Rows that violate table constraints go to ``rejected_accounts`` with their failure reasons.
    """
    valid_df, invalid_df = split(validate_constraints(feed, ACCOUNTS))
    incoming_df = to_storage_types(valid_df, ACCOUNTS).withColumn("loaded_at", now)
    update_columns = ["balance", "loaded_at", "line_id"]
    merged_df = merge.upsert(
        warehouse.accounts.read(),
        incoming_df,
        ACCOUNTS.key,
        list(order_by),
        update_columns,
    )
    observation = Observation()
    observed_df = merged_df.observe(
        observation, F.count_if("is_upserted").alias("upserted")
    )
    run_branches(
        warehouse.spark,
        lambda: warehouse.accounts.replace(observed_df),
        lambda: warehouse.rejected_accounts.put(
            to_quarantine_entries(invalid_df, run_id, now), run_id
        ),
    )
    upserted_count = observation.get["upserted"]
    log.info("upserted %d accounts", upserted_count)
    return upserted_count
