"""Roll back the writes of faulty runs so that a corrected delivery can be loaded instead.

A row belongs to a run if its write timestamp is between the run's start and end, inclusive.
Accounts have no history and are not rolled back. The audit log is not modified.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.functions.times import time_literal
from tallygate.operators.merge import with_month
from tallygate.plans.branches import run_branches
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import COUNT, schema
from tallygate.sources.small import collect_bounded
from tallygate.sources.table import TablePart, Table, part_path_column
from tallygate.sources.workspace import materialize_with_metrics, temporary_results

log = logging.getLogger(__name__)

ROLLBACK_RUN_ID_COLUMN = "withdrawn_run_id"
# Run intervals are serialized with every task. Exceeding this limit raises instead of truncating.
MAX_RUNS = 10_000


@dataclass(frozen=True)
class RollbackCounts:
    """The number of rows deleted from each table."""

    transactions: int
    entries: int


def get_rollback_archive(table: Table) -> Table:
    """Return the archive holding full rolled-back rows, each with its lowest matching run id."""
    archive_schema = StructType(
        [*table.schema, *schema(**{ROLLBACK_RUN_ID_COLUMN: COUNT})]
    )
    return Table(table.spark, f"{table.location.path}_withdrawn", archive_schema)


def roll_back(warehouse: Warehouse, condition: Column) -> RollbackCounts:
    """Roll back the runs whose audit rows match ``condition``. This operation is idempotent.

    Each table is updated atomically, and only parts containing matching rows are rewritten.
    A run without a start or end time matches no rows.
    """
    runs_df = warehouse.runs.read().filter(
        condition & (F.col("started_at") <= F.col("completed_at"))
    )
    runs = collect_bounded(
        runs_df.select("run_id", "started_at", "completed_at"), MAX_RUNS, "runs"
    )
    if not runs:
        return RollbackCounts(0, 0)
    with temporary_results(warehouse.spark):
        counts = run_branches(
            warehouse.spark,
            lambda: _archive_and_delete_rows(
                warehouse.transactions, "loaded_at", runs, _rewrite_transactions
            ),
            lambda: _archive_and_delete_rows(
                warehouse.quarantine,
                "quarantined_at",
                runs,
                _rewrite_quarantine_entries,
            ),
        )
    log.info("withdrew %d transactions and %d quarantine entries", *counts)
    return RollbackCounts(*counts)


def _archive_and_delete_rows(
    table: Table,
    timestamp_column: str,
    runs: list[Row],
    rewrite_parts: Callable[[Table, list[TablePart], DataFrame], None],
) -> int:
    """Archive the runs' rows before deleting them, so a crash between the steps loses no data."""
    min_start = min(run.started_at for run in runs)
    max_end = max(run.completed_at for run in runs)
    is_in_range = F.col(timestamp_column).between(
        time_literal(min_start), time_literal(max_end)
    )
    run_id = F.when(is_in_range, _min_run_id_at(F.col(timestamp_column), runs))
    candidates_df = (
        table.read()
        .filter(is_in_range)
        .withColumns({ROLLBACK_RUN_ID_COLUMN: run_id, "part": part_path_column()})
    )
    matched_df, metrics = materialize_with_metrics(
        candidates_df.filter(F.isnotnull(ROLLBACK_RUN_ID_COLUMN)),
        rows=F.count("*"),
        parts=F.to_json(F.collect_set("part")),
    )
    if metrics["rows"]:
        archive = get_rollback_archive(table)
        archive.append(matched_df.drop("part").subtract(archive.read()))
        touched_parts = table.parts_holding(json.loads(metrics["parts"]))
        rewrite_parts(
            table, touched_parts, table.read(touched_parts).filter(run_id.isNull())
        )
    return metrics["rows"]


def _min_run_id_at(timestamp: Column, runs: list[Row]) -> Column:
    runs_json = F.lit(json.dumps([run.asDict() for run in runs], default=str))
    schema_template = "array<struct<run_id: long, started_at: {0}, completed_at: {0}>>"
    run_intervals = F.from_json(runs_json, schema_template.format("string")).cast(
        schema_template.format("timestamp_ntz")
    )
    matching_runs = F.filter(
        run_intervals, lambda run: timestamp.between(run.started_at, run.completed_at)
    )
    return F.array_min(matching_runs["run_id"])


def _rewrite_transactions(
    table: Table, touched: list[TablePart], rest: DataFrame
) -> None:
    """Rewrite parts and refresh the possibly stale max timestamp shared by parts of one write."""
    max_timestamps = {part.highest for part in touched}
    stale_parts = [
        part
        for part in table.parts
        if part.highest in max_timestamps and part not in touched
    ]
    rewritten_parts = table.stage(with_month(rest), by_month=True).parts
    table.commit(
        [*table.measured(stale_parts), *rewritten_parts], [*stale_parts, *touched]
    )


def _rewrite_quarantine_entries(
    table: Table, touched: list[TablePart], rest: DataFrame
) -> None:
    """Rewrite parts, preserving the recorded max entry id so that deleted ids are never reused."""
    max_entry_id = str(table.highest() or 0)
    table.commit(
        [replace(part, highest=max_entry_id) for part in table.stage(rest).parts],
        touched,
    )
