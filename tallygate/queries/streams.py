"""Queries that run the streaming jobs by replaying daily feed batches as incoming files.

Files are released in two rounds and each job runs after both, so it resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.sizing import repartition_small_scan
from tallygate.queries.dataset import Dataset, to_output
from tallygate.schemas import ACCOUNTS, TRANSACTIONS, Layout
from tallygate.sources.workspace import new_folder
from tallygate.streaming import (
    balances,
    control_totals,
    late_arrivals,
    loading,
    routing,
)
from tallygate.streaming.awaiting_accounts import PendingTransactionBuffer
from tallygate.streaming.landing import Landing, StagedUpload

_FEEDS = {TRANSACTIONS: "transaction_feed", ACCOUNTS: "account_feed"}


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingestion on incoming files and return the inserted transactions."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("transactions", "accounts")
    for landing in _simulate_arrivals(data, TRANSACTIONS, ACCOUNTS):
        loading.ingest_new_files(landing, warehouse.reopen())
    columns = (
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        "status",
        "loaded_at",
    )
    return to_output(warehouse.reopen().transactions.written(), *columns)


def stream_validate_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and route incoming rows, returning each row's route and failure reasons."""
    output_dir = new_folder(spark, "routing")
    for landing in _simulate_arrivals(Dataset(spark, data_dir), TRANSACTIONS):
        routing.route_transactions(landing, output_dir)
    return routing.read_routed_transactions(spark, output_dir).select(
        "line_id", "route", "failure_reasons"
    )


def stream_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first schema-conforming row for each new ID and return the inserted rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("transactions")
    for landing in _simulate_arrivals(data, TRANSACTIONS):
        loading.insert_new_transactions(landing, warehouse.reopen())
    columns = ("transaction_id", "line_id", "transaction_date", "amount", "status")
    return to_output(warehouse.reopen().transactions.written(), *columns)


def stream_upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incoming account files and return the resulting account master."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("accounts")
    for landing in _simulate_arrivals(data, ACCOUNTS):
        loading.upsert_new_accounts(landing, warehouse.reopen())
    return to_output(warehouse.reopen().accounts.read().drop("line_id"))


def stream_hourly_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and debit and credit totals per hour and channel, including late rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    for landing in _simulate_arrivals(data, TRANSACTIONS):
        control_totals.update_hourly_totals(landing, warehouse)
    return to_output(control_totals.hourly_totals_table(warehouse).read())


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current and lowest balance after processing all transactions."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("accounts")
    for landing in _simulate_arrivals(data, TRANSACTIONS):
        balances.update_balances(landing, warehouse)
    return to_output(balances.balances_table(warehouse).read().drop("changed_in"))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that arrived behind their account's high-water mark."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    for landing in _simulate_arrivals(data, TRANSACTIONS):
        late_arrivals.report_late_arrivals(landing, warehouse)
    return late_arrivals.late_arrivals_table(warehouse).read()


def stream_await_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer transactions for unknown accounts and report whether the account arrived in time."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("accounts")
    for landing in _simulate_arrivals(data, TRANSACTIONS, ACCOUNTS):
        PendingTransactionBuffer(warehouse.reopen()).admit(landing)
    buffer = PendingTransactionBuffer(warehouse.reopen())
    buffer.close("end_of_streams")
    return buffer.decided.read().select(
        "line_id", "account_id", "outcome", "days_waited"
    )


def _simulate_arrivals(data: Dataset, *layouts: Layout) -> Iterator[Landing]:
    """Release daily batches into a new landing zone in two halves, yielding it after each."""
    landing = Landing(data.spark, new_folder(data.spark, "landing"))
    feeds = {
        layout: repartition_small_scan(data[_FEEDS[layout]], "line_id")
        for layout in layouts
    }
    upload = StagedUpload(landing, feeds)
    days = upload.waiting_days()
    for days_to_release in (days[: len(days) // 2], days[len(days) // 2 :]):
        upload.release(days_to_release)
        yield landing
