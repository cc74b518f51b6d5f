"""End-to-end ingestion runs: output tables and audit logging on success and failure."""

from __future__ import annotations

from datetime import date

import pytest
from tallygate.plans.branch_deliveries import ingest_deliveries
from tallygate.plans.branches import run_branches
from tallygate.plans.replay import replay_quarantine
from tallygate.queries import ingestion
from tallygate.queries.dataset import Dataset
from tallygate.schemas import ACCOUNTS, TRANSACTIONS
from tallygate.sources.delimited import write_csv
from tallygate.sources.workspace import get_shared_folder
from tests.rows import (
    NOW,
    RUN,
    account,
    account_feed,
    collect_by_key,
    column,
    transaction_feed,
    txn,
)
from tests.support import assert_same_rows, fetch_sql_rows, collect_tuples

QUARANTINED = "SUCCESS_WITH_QUARANTINE"


@pytest.fixture
def batch(spark):
    valid_rows = [txn(f"T{n}", f"2024-01-{n:02d}") for n in range(1, 21)]
    return transaction_feed(spark, *valid_rows, txn("T1"), txn("bad", amount="-5"))


@pytest.fixture
def sources(spark, batch, tmp_path) -> list[str]:
    accounts_df = account_feed(spark, account("A1")).select(*ACCOUNTS.names)
    write_csv(batch.select(*TRANSACTIONS.names), str(tmp_path / "transactions"))
    write_csv(accounts_df, str(tmp_path / "accounts"))
    return [str(tmp_path / "transactions"), str(tmp_path / "accounts")]


def read_audit_rows(warehouse) -> list[tuple]:
    audit_df = warehouse.reopen().runs.read()
    rows = collect_by_key(
        audit_df, "run_id", "status", "rows_ingested", "rows_rejected"
    )
    assert sorted(rows) == list(range(1, len(rows) + 1))
    return [rows[run_id] for run_id in sorted(rows)]


def sizes(warehouse) -> list[int]:
    reopened = warehouse.reopen()
    return [
        t.read().count()
        for t in (reopened.transactions, reopened.quarantine, reopened.accounts)
    ]


def test_ingest_deliveries_stores_malformed_records_verbatim(
    spark, warehouse, awkward_data
):
    ingest_deliveries(warehouse, Dataset(spark, awkward_data)["source_lines"], RUN)
    malformed_query = """-- uses: delivered_records
        SELECT s.* FROM source_lines s JOIN delivered_records USING (line_id)
        WHERE is_malformed AND s.delivery NOT IN ('lone', 'blank', 'other')
    """
    assert_same_rows(
        warehouse.malformed_records.read(),
        fetch_sql_rows(malformed_query, awkward_data),
    )
    assert [status for status, *_ in read_audit_rows(warehouse)] == [QUARANTINED]
    assert all(sizes(warehouse))


def test_ingest_run_appends_one_audit_row(spark, usual_data):
    original_runs = collect_tuples(Dataset(spark, usual_data)["load_runs"])
    *existing_runs, new_run = sorted(
        collect_tuples(ingestion.log_ingest_run(spark, usual_data))
    )
    counts_query = (
        "-- uses: batch_counts\nSELECT loaded, rejected, run_status FROM batch_counts"
    )
    assert existing_runs == sorted(original_runs)
    assert new_run[:3] == (existing_runs[-1][0] + 1, "daily_ingest", date(2024, 1, 31))
    assert [new_run[3:6]] == fetch_sql_rows(counts_query, usual_data)
    assert NOW == new_run[6] <= new_run[7]


def test_run_branches_runs_every_branch_and_reports_all_errors(spark):
    finished = []
    with pytest.raises(ZeroDivisionError) as exc_info:
        run_branches(spark, lambda: 1 / 0, lambda: finished.append(True), lambda: [][0])
    assert finished and "IndexError" in exc_info.value.__notes__[0]
