"""Tests that streaming results are independent of batch boundaries, failures and restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallygate.plans.warehouse import Warehouse
from tallygate.queries import sql
from tallygate.queries.dataset import Dataset, to_output
from tallygate.schemas import ACCOUNTS, TRANSACTIONS
from tallygate.sources.table import Table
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
from tests.rows import (
    account,
    account_feed,
    collect_by_key,
    column,
    make_csv_with_unclosed_quote,
    transaction_feed,
    txn,
)
from tests.support import assert_same_rows, run_sql, collect_tuples


class Job(NamedTuple):
    call: Callable[[Landing, Warehouse], None]
    result: Callable[[Warehouse], DataFrame]


def decided_at_the_end(warehouse: Warehouse) -> DataFrame:
    buffer = PendingTransactionBuffer(warehouse)
    buffer.close("end")
    return buffer.decided.read()


JOBS = {
    "ingest_new_files": Job(
        loading.ingest_new_files, lambda w: w.transactions.written()
    ),
    "stream_await_accounts": Job(
        lambda zone, w: PendingTransactionBuffer(w).admit(zone), decided_at_the_end
    ),
    "stream_account_balances": Job(
        balances.update_balances, lambda w: balances.balances_table(w).read()
    ),
    "stream_late_arrivals": Job(
        late_arrivals.report_late_arrivals,
        lambda w: late_arrivals.late_arrivals_table(w).read(),
    ),
    "stream_insert_if_absent": Job(
        loading.insert_new_transactions, lambda w: w.transactions.written()
    ),
    "stream_upsert_accounts": Job(
        loading.upsert_new_accounts, lambda w: w.accounts.read()
    ),
    "stream_hourly_control_totals": Job(
        control_totals.update_hourly_totals,
        lambda w: control_totals.hourly_totals_table(w).read(),
    ),
    "stream_validate_and_route": Job(
        lambda zone, w: routing.route_transactions(zone, w.folder),
        lambda w: routing.read_routed_transactions(w.spark, w.folder),
    ),
}


class CommitFaultInjector:
    """Injects one pre-commit and one post-commit failure per table in the registered folders."""

    def __init__(self, patch: pytest.MonkeyPatch) -> None:
        self.folders: set[str] = set()
        injected_faults = set()
        original_commit = Table.commit

        def fail_once(table: Table, phase: str) -> None:
            path = Path(table.location.path)
            if (
                str(path.parent) in self.folders
                and (path, phase) not in injected_faults
            ):
                injected_faults.add((path, phase))
                raise OSError(f"stopped {phase} a commit")

        def commit_with_faults(table: Table, *changes) -> None:
            fail_once(table, "before")
            original_commit(table, *changes)
            fail_once(table, "after")

        patch.setattr(Table, "commit", commit_with_faults)


def remove_last_checkpoint_commit(warehouse: Warehouse) -> None:
    """Simulate a crash between a micro-batch's writes and its checkpoint commit."""
    last_commit = max(Path(warehouse.folder).glob("checkpoints/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def list_table_files(warehouse: Warehouse) -> list[Path]:
    return sorted(
        p for p in Path(warehouse.folder).rglob("*") if "checkpoints" not in p.parts
    )


def run_day_by_day_with_stops(
    data: Dataset, name: str, tripwires: CommitFaultInjector
) -> None:
    job = JOBS[name]
    warehouse = data.sandbox("transactions", "accounts")
    landing = Landing(data.spark, new_folder(data.spark, "landing é+%41"))
    feeds = {TRANSACTIONS: data["transaction_feed"], ACCOUNTS: data["account_feed"]}
    upload = StagedUpload(landing, feeds)
    first_day, second_day, third_day, *remaining_days = upload.waiting_days()

    def try_run_job() -> bool:
        try:
            job.call(landing, warehouse.reopen())
        except StreamingQueryException as error:
            assert "a commit" in str(error)
            return False
        return True

    for day in (first_day, second_day):
        upload.release([day])
        assert try_run_job()
    upload.release([third_day])
    tripwires.folders.add(warehouse.folder)
    assert any(try_run_job() for _ in range(12))
    tripwires.folders.remove(warehouse.folder)
    upload.release(remaining_days)
    assert try_run_job()
    remove_last_checkpoint_commit(warehouse)
    assert try_run_job()
    files_before_rerun = list_table_files(warehouse)
    assert try_run_job() and list_table_files(warehouse) == files_before_rerun

    expected = run_sql(sql.load_statements()[name], data.folder)
    result_df = to_output(job.result(warehouse.reopen()), *expected.column_names)
    assert_same_rows(result_df, collect_tuples(expected))
    quarantined_line_ids = column(warehouse.reopen().quarantine.read(), "line_id")
    assert len(quarantined_line_ids) == len(set(quarantined_line_ids))


@pytest.fixture(scope="module")
def stopped_runs(spark, awkward_data) -> Iterator[dict[str, Future]]:
    data = Dataset(spark, awkward_data)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        injector = CommitFaultInjector(patch)
        yield {
            name: pool.submit(run_day_by_day_with_stops, data, name, injector)
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_processing_is_exactly_once_across_failures_and_replays(stopped_runs, name):
    stopped_runs[name].result()


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


def deliver(
    landing: Landing, day: date, transactions: list[dict], accounts: list[dict]
) -> None:
    def add_batch_date(rows: list[dict]) -> list[dict]:
        return [{**row, "batch_date": day} for row in rows]

    upload = StagedUpload(
        landing,
        {
            TRANSACTIONS: transaction_feed(
                landing.spark, *add_batch_date(transactions)
            ),
            ACCOUNTS: account_feed(landing.spark, *add_batch_date(accounts)),
        },
    )
    upload.release([day])


def test_transactions_are_buffered_until_account_arrives_or_timeout(landing, warehouse):
    buffer = PendingTransactionBuffer(warehouse)

    def process_batch(
        day: date, transactions: list[dict], accounts: list[dict]
    ) -> dict:
        deliver(landing, day, transactions, accounts)
        buffer.admit(landing)
        return collect_by_key(
            buffer.decided.read(), "account_id", "outcome", "days_waited"
        )

    initial_txns = [txn(name, account_id=name) for name in ("prompt", "slow", "tardy")]
    expected = {"prompt": ("known", 0)}
    assert (
        process_batch(date(2024, 1, 1), initial_txns, [account("prompt")]) == expected
    )
    expected["slow"] = ("released", 30)
    assert process_batch(date(2024, 1, 31), [], [account("slow")]) == expected
    assert column(buffer.held.read(), "account_id") == ["tardy"]
    expected["tardy"] = ("orphan", None)
    assert process_batch(date(2024, 2, 1), [], [account("tardy")]) == expected
    failure_reasons = collect_by_key(
        warehouse.quarantine.read(), "account_id", "failure_reasons"
    )
    assert failure_reasons == {"tardy": ["unknown_account_id"]}


def test_splitting_day_across_runs_does_not_cause_false_late_arrivals(
    landing, warehouse
):
    arrivals = [
        (date(2024, 1, 10), "2024-01-05"),
        (date(2024, 1, 11), "2024-01-09"),
        (date(2024, 1, 11), "2024-01-07"),
        (date(2024, 1, 11), "2024-01-05"),
    ]
    for line_id, (batch_date, event_date) in enumerate(arrivals):
        deliver(landing, batch_date, [txn("T", event_date, line_id=line_id)], [])
        late_arrivals.report_late_arrivals(landing, warehouse)
    assert column(late_arrivals.late_arrivals_table(warehouse).read(), "line_id") == [3]


def test_csv_files_are_ingested_incrementally(landing, warehouse):
    def write_landing_file(
        layout, batch_date: str, name: str, *rows: dict | str
    ) -> None:
        folder = Path(landing.folder, layout.name, f"batch_date={batch_date}")
        folder.mkdir(parents=True, exist_ok=True)
        lines = [
            (
                row
                if isinstance(row, str)
                else ",".join(row[n] or "" for n in layout.names)
            )
            for row in rows
        ]
        (folder / name).write_text("\n".join([",".join(layout.names), *lines, ""]))

    write_landing_file(TRANSACTIONS, "2024-01-11", "a.csv", txn("T1", amount="1"))
    # The truncated line is synthetic test data.
    write_landing_file(
        TRANSACTIONS, "2024-01-11", "b.csv", txn("T1", amount="2"), txn("T2"), "T3,A1"
    )
    loading.ingest_new_csv_files(landing, warehouse)
    write_landing_file(ACCOUNTS, "2024-01-12", "a.csv", account("A1"))
    write_landing_file(
        TRANSACTIONS, "2024-01-12", "a.csv", txn("T4", "2024-01-11"), txn("late")
    )
    for _ in range(2):
        loading.ingest_new_csv_files(landing, warehouse)

    stored_amounts = collect_by_key(
        warehouse.transactions.read(), "transaction_id", "amount"
    )
    assert stored_amounts == {"T1": 1, "T2": 10, "T4": 10}
    failure_reasons = collect_by_key(
        warehouse.quarantine.read(), "transaction_id", "failure_reasons"
    )
    assert (
        failure_reasons["T1"] == ["duplicate_transaction_id"]
        and failure_reasons[None][-1] == "malformed_record"
    )
    assert column(warehouse.malformed_records.read(), "line") == ["T3,A1"]
    assert column(warehouse.accounts.read(), "account_id") == ["A1"]
    assert warehouse.runs.read().count() == 2


def test_ingestion_maps_columns_by_name_and_audits_unreadable_file(landing, warehouse):
    def write_landing_file(batch_date: str, name: str, text: str) -> None:
        folder = Path(landing.folder, TRANSACTIONS.name, f"batch_date={batch_date}")
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)

    columns = TRANSACTIONS.names[::-1]
    row = txn("reordered")
    write_landing_file("2024-01-11", "a.csv", make_csv_with_unclosed_quote(1000)[0])
    write_landing_file(
        "2024-01-11",
        "b.csv",
        ",".join(columns) + "\n" + ",".join(row[name] for name in columns),
    )
    write_landing_file(
        "2024-01-12", "a.csv.gz", "made up for the test, and not compressed at all"
    )
    with pytest.raises(StreamingQueryException):
        loading.ingest_new_csv_files(landing, warehouse)
    run_counts = collect_by_key(
        warehouse.runs.read(), "status", "rows_ingested", "rows_rejected"
    )
    assert run_counts == {"SUCCESS_WITH_QUARANTINE": (1000, 1), "FAILED": (0, 0)}
