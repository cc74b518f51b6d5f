"""Referential integrity across two streams: a transaction may arrive before its account does."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tallygate.functions.parsing import is_missing
from tallygate.functions.times import scheduled_time_column
from tallygate.operators.conform import select_valid_rows
from tallygate.operators.joins import skew_join
from tallygate.operators.rules import REASONS
from tallygate.operators.validation import UNKNOWN_ACCOUNT
from tallygate.plans.branches import run_branches
from tallygate.plans.loads import load_quarantine
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import ACCOUNTS, COUNT, DATE, TEXT, TRANSACTIONS, schema
from tallygate.sources.workspace import materialize
from tallygate.streaming.landing import (
    Landing,
    get_checkpoint_path,
    drain,
    union_streams,
)

MAX_WAIT_DAYS = 30

PENDING_SCHEMA = schema(line_id=COUNT, batch_date=DATE, **TRANSACTIONS.text_types)
RESOLVED_SCHEMA = StructType(
    [*PENDING_SCHEMA, *schema(outcome=TEXT, days_waited=IntegerType())]
)
ACCOUNT_ARRIVALS_SCHEMA = schema(account_id=TEXT, arrived_on=DATE)


class PendingTransactionBuffer:
    """Buffers transactions whose account is not in the master until it arrives or they time out.

    Each such row is written to ``decided`` once, in full, with an ``outcome``: ``known`` if the
    account arrived by the row's batch date, ``released`` if it arrived within ``max_wait_days``,
    otherwise ``orphan``. Orphans are also quarantined. Timeouts are measured against the latest
    batch date seen on either stream.
    """

    def __init__(
        self, warehouse: Warehouse, max_wait_days: int = MAX_WAIT_DAYS
    ) -> None:
        self.warehouse = warehouse
        self.patience_days = max_wait_days
        self.held = warehouse.table("held_transactions", PENDING_SCHEMA)
        self.decided = warehouse.table("awaited_transactions", RESOLVED_SCHEMA)
        self.arrivals = warehouse.table("account_arrivals", ACCOUNT_ARRIVALS_SCHEMA)

    def admit(self, landing: Landing) -> None:
        """Process new data from both streams and resolve pending transactions where possible."""
        accounts = select_valid_rows(landing.stream(ACCOUNTS), ACCOUNTS)
        combined = union_streams(
            transactions=landing.stream(TRANSACTIONS),
            accounts=accounts.select("line_id", "batch_date", "account_id"),
        )
        checkpoint = get_checkpoint_path(self.warehouse, "await_accounts")
        drain(combined, checkpoint, self._handle, on_scan=self._keep_strangers)

    def close(self, run_id: str) -> None:
        """Resolve all remaining pending transactions as orphans once the streams have ended."""
        if not self.held.tagged(run_id):
            self._decide(self.held.read(), run_id, today=None)

    def _keep_strangers(self, rows: DataFrame) -> DataFrame:
        """Pack rows with an unknown account into ``stranger``. Others keep only feed and date."""
        master = self.warehouse.accounts.read().select(
            "account_id", F.lit(True).alias("is_known")
        )
        is_unmatched = F.col("is_known").isNull() & ~is_missing(F.col("account_id"))
        unmatched_row = F.when(is_unmatched, F.struct(*PENDING_SCHEMA.names)).alias(
            "stranger"
        )
        joined = skew_join(rows, master, ["account_id"], spread_by="line_id")
        return joined.select("feed", "batch_date", unmatched_row)

    def _handle(self, batch: DataFrame, tag: str) -> None:
        if self.held.tagged(tag):
            return
        unmatched = batch.filter(F.col("stranger.line_id").isNotNull())
        transactions, accounts = (
            unmatched.filter(F.col("feed") == layout.name).select("stranger.*")
            for layout in (TRANSACTIONS, ACCOUNTS)
        )
        all_arrivals = self.arrivals.read().union(
            accounts.select("account_id", "batch_date")
        )
        earliest = all_arrivals.groupBy("account_id").agg(
            F.min("arrived_on").alias("arrived_on")
        )
        _, (today,) = run_branches(
            self.warehouse.spark,
            lambda: self.arrivals.replace(earliest),
            batch.agg(F.max("batch_date")).first,
        )
        self._decide(self.held.read().unionByName(transactions), tag, today)

    def _decide(self, pending: DataFrame, tag: str, today: date | None) -> None:
        joined = skew_join(
            pending, self.arrivals.read(), ["account_id"], spread_by="line_id"
        )
        classified = materialize(joined.withColumns(self._verdict(today)))
        outcome = F.col("outcome")
        orphans = classified.filter(outcome == "orphan").withColumn(
            REASONS, F.lit(UNKNOWN_ACCOUNT)
        )
        now = scheduled_time_column(
            F.lit(today.isoformat()) if today else F.col("batch_date")
        )
        still_pending, *_ = run_branches(
            self.warehouse.spark,
            lambda: self.held.stage(classified.filter(outcome.isNull()), tag),
            lambda: self.decided.put(classified.filter(outcome.isNotNull()), tag),
            lambda: load_quarantine(self.warehouse.quarantine, orphans, tag, now),
        )
        # Commit the pending table last, so a retry after an earlier failure resolves the same rows.
        self.held.commit(still_pending.parts, self.held.parts)

    def _verdict(self, today: date | None) -> dict[str, Column]:
        delay = F.datediff("arrived_on", "batch_date")
        in_time = delay <= self.patience_days
        expired = F.lit(True)
        if today is not None:
            expired = (
                F.datediff(F.lit(today.isoformat()), "batch_date") > self.patience_days
            )
        return {
            "outcome": F.when(delay <= 0, "known")
            .when(in_time, "released")
            .when(expired, "orphan"),
            "days_waited": F.when(in_time, F.greatest(delay, F.lit(0))),
        }
