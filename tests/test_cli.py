"""End-to-end CLI tests that run commands in the order an operator would."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tallygate.cli import main
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import TRANSACTIONS
from tallygate.sources.manifest import MissingSourceError
from tests.rows import txn

NOW = "--now 2024-02-01T06:00:00"


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command_line: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out.strip()

    return run_command


def test_synthetic_data_round_trips_through_ingest_export_and_load(
    spark, tmp_path, run
):
    total = int(run(f"synthesize ~/raw --accounts 20 --months 2 {NOW}").split()[0])
    ingest_command = f"ingest ~/raw/transactions ~/raw/accounts ~/bank {NOW}"
    assert "SUCCESS_WITH_QUARANTINE" in run(f"{ingest_command} --amount-limit 1000")
    quarantined_count = (
        Warehouse(spark, str(tmp_path / "bank")).quarantine.read().count()
    )
    assert run(f"replay ~/bank {NOW}") == f"{quarantined_count} loaded, 0 still failing"
    assert (
        run(ingest_command)
        == f"SUCCESS: 0 loaded, {total} skipped, 0 quarantined, 20 accounts upserted"
    )
    assert "SUCCESS_WITH_QUARANTINE" in run("runs ~/bank")
    assert str(tmp_path) in run("compact ~/bank")
    assert run("export ~/bank ~/export").startswith(f"{total} rows")
    assert run(f"load bulk ~/export ~/copy {NOW}") == f"{total} loaded"
    assert run(f"load backfill ~/export ~/copy {NOW}") == "0 loaded"


def write_transactions(path: Path, columns: list[str], *rows: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def test_ingests_branch_deliveries_and_settles_pending_transactions(tmp_path, run):
    columns = TRANSACTIONS.names
    pending_txn = txn("T1", status="PENDING", description="two\nlines")
    write_transactions(
        tmp_path / "in/north/transactions.csv", columns[::-1], pending_txn, txn("T1")
    )
    write_transactions(tmp_path / "in/south/transactions.csv", columns, txn("T1"))
    (tmp_path / "in/north/accounts.csv").write_text("account_id\n")
    assert run(f"ingest-deliveries ~/in ~/bank {NOW}").splitlines() == [
        "refused: source file not found: south/accounts.csv",
        "1 incomplete_delivery, 1 loaded, 1 quarantined",
    ]
    assert run(f"settle ~/in/south/transactions.csv ~/bank {NOW}") == "1 settled"


def test_load_split_ingests_output_of_split_command(tmp_path, run):
    rows = txn("T1"), txn("T1"), txn("T2", "2023-12-24"), txn("T3", amount="500")
    write_transactions(tmp_path / "feed.csv", TRANSACTIONS.names, *rows)
    assert run(f"split ~/feed.csv ~/sides {NOW}") == "3 good, 1 bad"
    output = run(f"load-split ~/sides ~/bank --amount-limit 100 {NOW}")
    assert output.startswith(
        "SUCCESS_WITH_QUARANTINE: 2 loaded, 0 skipped, 2 quarantined"
    )
    assert run("export ~/bank ~/january --first 2024-01-01").startswith("1 rows")


def test_load_good_and_load_bad_are_independent_and_idempotent(spark, tmp_path, run):
    assert run("load-good ~/sides ~/bank") == "0 loaded, 0 skipped"
    assert run("load-bad ~/sides ~/bank") == "0 quarantined"
    rows = txn("T1"), txn("T1"), txn("T2", amount="2000000")
    write_transactions(tmp_path / "feed.csv", TRANSACTIONS.names, *rows)
    assert (
        run(f"split ~/feed.csv ~/sides --amount-limit 5000000 {NOW}") == "2 good, 1 bad"
    )
    for expected_output in ("2 loaded, 0 skipped", "0 loaded, 2 skipped"):
        assert run(f"load-bad ~/sides ~/bank --run-id first {NOW}") == "1 quarantined"
        assert run(f"load-good ~/sides ~/bank {NOW}") == expected_output
    (quarantined_row,) = (
        Warehouse(spark, str(tmp_path / "bank")).quarantine.read().collect()
    )
    assert (quarantined_row.failure_reasons, quarantined_row.dag_run_id) == (
        ["duplicate_transaction_id"],
        "first",
    )


def test_missing_source_raises_error_and_records_failed_run(run):
    with pytest.raises(MissingSourceError):
        run("ingest ~/absent.csv ~/absent.csv ~/bank")
    assert "FAILED" in run("runs ~/bank")


def test_query_is_listed_and_runs_by_name(run, usual_data):
    assert "\ntransactions_per_account: The number of transactions" in run("queries")
    assert "avg_per_account" in run(f"query transactions_per_account {usual_data}")
