"""Audit logging: one row per run attempt, regardless of its outcome."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.times import scheduled_time
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import RUNS_TABLE
from tallygate.sources.small import create_small_dataframe
from tallygate.sources.table import Table

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
SUCCESS_WITH_QUARANTINE = "SUCCESS_WITH_QUARANTINE"
FAILED = "FAILED"
QUARANTINE_NOTE = "%d row(s) routed to raw.transactions_quarantine"


@dataclass(frozen=True)
class Run:
    """An ingestion run. Reusing a ``run_id`` is a retry; using a new one is a rerun.

    ``now`` is the reference time for all of the run's rules and timestamps. The business day
    defaults to the day before ``now``.
    """

    run_id: str
    now: datetime
    business_day: date | None = None
    job: str = "daily_ingest"

    @classmethod
    def scheduled(cls, delivery_day: date, prefix: str = "scheduled") -> Run:
        """Create the scheduled morning run for a delivery day."""
        return cls(
            f"{prefix}__{delivery_day.isoformat()}", scheduled_time(delivery_day)
        )

    @property
    def run_date(self) -> date:
        return self.business_day or self.now.date() - timedelta(days=1)


@dataclass
class Attempt:
    """Metrics and status of a run attempt so far. ``tag`` identifies its rows in the tables."""

    run: Run
    tag: str
    high_water: datetime | None = None
    rows_ingested: int = 0
    rows_skipped: int = 0
    rows_rejected: int = 0
    accounts_upserted: int = 0
    failure: str | None = None

    @property
    def status(self) -> str:
        if self.failure is not None:
            return FAILED
        return SUCCESS_WITH_QUARANTINE if self.rows_rejected else SUCCESS

    @property
    def note(self) -> str | None:
        if self.failure is None and self.rows_rejected:
            return QUARANTINE_NOTE % self.rows_rejected
        return self.failure


def status_for(rows_rejected: Column) -> Column:
    """Derive a completed run's status from its rejected row count, treating null as zero."""
    return F.when(rows_rejected > 0, SUCCESS_WITH_QUARANTINE).otherwise(SUCCESS)


def note_for(rows_rejected: Column) -> Column:
    """Return the audit note matching ``status_for``, or null if nothing was quarantined."""
    return F.when(rows_rejected > 0, F.format_string(QUARANTINE_NOTE, rows_rejected))


def audit_row(
    spark: SparkSession, audit_id: int, attempt: Attempt, completed_at: datetime | None
) -> DataFrame:
    """Build a single-row audit log DataFrame for an attempt."""
    run = attempt.run
    row = {
        "run_id": audit_id,
        "dag_id": run.job,
        "run_date": run.run_date,
        "rows_ingested": attempt.rows_ingested,
        "rows_rejected": attempt.rows_rejected,
        "status": attempt.status,
        "started_at": run.now,
        "completed_at": completed_at,
        "quality_issues": attempt.note,
        "dag_run_id": run.run_id,
        "high_water": attempt.high_water,
        "rows_skipped": attempt.rows_skipped,
        "accounts_upserted": attempt.accounts_upserted,
    }
    return create_small_dataframe(
        spark, [[row[name] for name in RUNS_TABLE.names]], RUNS_TABLE
    )


def log_attempt(runs: Table, attempt: Attempt, completed_at: datetime | None) -> None:
    """Append an attempt's audit row with the next sequential id."""
    audit_id = (runs.highest() or 0) + 1
    runs.append(audit_row(runs.spark, audit_id, attempt, completed_at), attempt.tag)
    log.info("audited %s", attempt)


@contextmanager
def audited(warehouse: Warehouse, run: Run) -> Iterator[Attempt]:
    """Audit the block as one attempt, writing the audit row before re-raising any error.

    A marker file is written before the attempt starts. If the process is killed, the next attempt
    finds a marker without an audit row and logs the interrupted attempt as failed.
    """
    marker_dir = warehouse.location / "attempts"
    previous_tags = marker_dir.names()
    if previous_tags and not warehouse.runs.tagged(previous_tags[-1]):
        _log_interrupted_attempt(
            warehouse, previous_tags[-1], (marker_dir / previous_tags[-1]).read_text()
        )
    attempt_number = (
        int(previous_tags[-1].removeprefix("attempt-")) + 1 if previous_tags else 1
    )
    attempt = Attempt(run, f"attempt-{attempt_number:010d}")
    run_metadata = [run.run_id, run.now.isoformat(), run.run_date.isoformat(), run.job]
    (marker_dir / attempt.tag).create_text(json.dumps(run_metadata))
    with recorded(attempt, partial(log_attempt, warehouse.runs)):
        yield attempt


@contextmanager
def recorded(
    attempt: Attempt, record: Callable[[Attempt, datetime], None]
) -> Iterator[Attempt]:
    """Pass the attempt and its end time to ``record``, whether the block succeeds or fails."""
    start_time = time.monotonic()

    def record_completion() -> None:
        record(
            attempt, attempt.run.now + timedelta(seconds=time.monotonic() - start_time)
        )

    try:
        yield attempt
    except Exception as error:
        attempt.failure = f"{type(error).__name__}: {error}".splitlines()[0]
        record_completion()
        raise
    record_completion()


def _log_interrupted_attempt(warehouse: Warehouse, tag: str, marker_json: str) -> None:
    """Log a killed attempt using committed row counts. Its uncommitted writes are discarded."""
    run_id, now, run_date, job = json.loads(marker_json)
    transactions = warehouse.transactions
    quarantine = warehouse.quarantine
    interrupted_attempt = Attempt(
        Run(run_id, datetime.fromisoformat(now), date.fromisoformat(run_date), job),
        tag,
        rows_ingested=transactions.read(transactions.tagged(tag)).count(),
        rows_rejected=quarantine.read(quarantine.tagged(run_id)).count(),
        failure="stopped before it finished; its unfinished writes were discarded",
    )
    log_attempt(warehouse.runs, interrupted_attempt, completed_at=None)
