"""Individual load and maintenance jobs, tested against a small warehouse."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallygate.functions.times import time_literal
from tallygate.models.volume import forecast_daily_volume
from tallygate.operators.conform import conform_to_layout
from tallygate.operators.keys import find_existing_keys
from tallygate.operators.rules import split
from tallygate.operators.validation import validate
from tallygate.plans import bulk, loads, maintenance
from tallygate.plans.replay import replay_quarantine
from tallygate.queries.dataset import Dataset
from tallygate.reports.runs import expected_status, recount
from tallygate.schemas import (
    QUARANTINE_FIXES,
    RUN_SUMMARY,
    TRANSACTIONS,
    TRANSACTIONS_TABLE,
)
from tallygate.sources.files import Location
from tallygate.sources.small import create_small_dataframe
from tallygate.sources.table import Table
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
from tests.support import (
    as_if_vast,
    assert_same_rows,
    get_physical_plan,
    settings,
    count_shuffled_rows,
    collect_tuples,
)

EARLIER = datetime(2024, 1, 15)
WATERMARK = datetime(2024, 1, 10)


@pytest.fixture
def table(spark, warehouse) -> Table:
    """Return a transactions table seeded with one pending row, which sets the watermark."""
    seed_df = transaction_feed(spark, txn("X1", "2024-01-10", status="PENDING"))
    loads.load_transactions(warehouse.transactions, seed_df, EARLIER)
    return warehouse.transactions


@pytest.fixture
def batch(spark):
    return transaction_feed(
        spark,
        txn("X2", "2023-11-09"),
        txn("X3", "2024-01-10"),
        txn("X4", "2024-01-10 00:00:01"),
        txn("X1", "2024-01-11"),
        txn("X5", "2024-01-12", amount="-1"),
        txn("X6", "2024-01-12", amount="one"),
        txn("X6", "2024-01-13"),
    )


def quarantine(table: Table, feed_df, run_id: str):
    _, invalid_df = split(validate(feed_df, time_literal(NOW)))
    return loads.load_quarantine(table, invalid_df, run_id, time_literal(NOW))


def test_loads_only_new_ids_strictly_after_watermark(table, batch, either_scale):
    assert loads.load_transactions(table, batch, NOW) == loads.LoadReport(
        WATERMARK, 1, 3
    )
    assert collect_by_key(table.read(), "transaction_id", "status", "loaded_at") == {
        "X1": ("PENDING", EARLIER),
        "X4": ("SETTLED", NOW),
    }
    rerun_report = loads.load_transactions(table, batch, NOW)
    assert (rerun_report.loaded, rerun_report.skipped) == (0, 4)


def test_empty_table_watermark_defaults_to_epoch(warehouse, batch):
    report = loads.load_transactions(warehouse.transactions, batch, NOW)
    assert report == loads.LoadReport(datetime(1970, 1, 1), 4, 0)


def test_missing_or_empty_input_loads_nothing(spark, table):
    for feed_df in (None, transaction_feed(spark)):
        assert loads.load_transactions(table, feed_df, NOW) == loads.LoadReport(
            WATERMARK, 0, 0
        )


def test_backfill_partitions_late_rows_by_month_and_preserves_watermark(table, batch):
    write_result = loads.backfill(table, batch, NOW)
    assert [part.month for part in write_result.parts] == ["2023-11-01", "2024-01-01"]
    assert loads.high_water_mark(table) == WATERMARK
    assert loads.backfill(table, batch, NOW).row_count == 0
    loads.load_transactions(table, batch, NOW)
    assert column(table.read(), "transaction_id") == ["X1", "X2", "X3", "X4"]


def test_backfill_of_empty_table_loads_nothing(warehouse, batch):
    assert loads.backfill(warehouse.transactions, batch, NOW).row_count == 0


def test_staged_load_inserts_conforming_rows_and_cleans_up_staging(
    spark, warehouse, table, batch
):
    files_before = Location(spark, get_shared_folder(spark)).names()
    assert bulk.staged_load(warehouse, batch, RUN).row_count == 5
    assert collect_by_key(table.read(), "transaction_id", "line_id", "status") == {
        "X1": (1, "PENDING"),
        **{
            f"X{n}": (line, "SETTLED")
            for n, line in [(2, 1), (3, 2), (4, 3), (5, 5), (6, 7)]
        },
    }
    quarantined_rows = collect_by_key(
        warehouse.quarantine.read(), "line_id", "amount", "failure_reasons"
    )
    assert quarantined_rows == {6: ("one", ["unparseable_amount"])}
    assert Location(spark, get_shared_folder(spark)).names() == files_before
    assert bulk.staged_load(warehouse, batch, RUN).row_count == 0


def test_full_refresh_replaces_all_rows_and_preserves_schema(spark, warehouse, table):
    for _ in range(2):
        bulk.full_refresh(
            warehouse, transaction_feed(spark, txn("N", "2020-05-05")), RUN
        )
        refreshed_df = warehouse.reopen().transactions.read()
        assert collect_by_key(refreshed_df, "transaction_id", "loaded_at") == {"N": NOW}
        assert refreshed_df.schema == TRANSACTIONS_TABLE


def test_upsert_updates_only_balance_and_load_time(spark, warehouse):
    seed_df = account_feed(spark, account("A1"), account("A2", balance="200"))
    loads.upsert_accounts(warehouse, seed_df, "seed", time_literal(EARLIER))
    feed_df = account_feed(
        spark,
        account("A1", account_type="TRANSACTION", balance="150", credit_limit="5000"),
        account("A3", account_type="TRANSACTION", balance="300", credit_limit="2000"),
        account("A4", balance="10"),
        account("A4", account_type="OFFSET", balance="20", credit_limit="1"),
        account("A2", balance="lots", bsb=None),
    )
    for _ in range(2):
        assert (
            loads.upsert_accounts(warehouse, feed_df, "daily", time_literal(NOW)) == 3
        )
        columns = ("account_type", "balance", "credit_limit", "loaded_at")
        assert collect_by_key(warehouse.accounts.read(), "account_id", *columns) == {
            "A1": ("SAVINGS", 150, None, NOW),
            "A2": ("SAVINGS", 200, None, EARLIER),
            "A3": ("TRANSACTION", 300, 2000, NOW),
            "A4": ("SAVINGS", 20, None, NOW),
        }
        rejected_rows = collect_by_key(
            warehouse.rejected_accounts.read(), "line_id", "failure_reasons"
        )
        assert rejected_rows == {5: ["unparseable_balance", "null_required_bsb"]}


def test_rerun_replaces_only_its_own_quarantine_entries(spark, warehouse, batch):
    table = warehouse.quarantine
    assert quarantine(table, batch, "one").row_count == 3
    quarantine(table, batch, "two")
    previous_ids = column(table.read(), "entry_id")
    quarantine(table, transaction_feed(spark, txn("NA")), "two")
    assert column(table.read(), "dag_run_id") == ["one"] * 3 + ["two"]
    (latest_entry,) = table.read(table.tagged("two")).collect()
    assert latest_entry.entry_id > max(previous_ids) and len(set(previous_ids)) == 6
    assert latest_entry.transaction_id == "NA"
    quarantine(table, transaction_feed(spark), "one")
    assert column(table.read(), "dag_run_id") == ["two"]


def test_rerun_replaces_its_entries_in_preexisting_quarantine_data(
    spark, awkward_data, batch
):
    dataset = Dataset(spark, awkward_data)
    table = dataset.sandbox("quarantine").quarantine
    quarantine(table, batch, "first")
    is_other_run = ~F.col("dag_run_id").eqNullSafe("first")
    other_run_rows = collect_tuples(dataset["stored_quarantine"].filter(is_other_run))
    assert_same_rows(table.read().filter(is_other_run).drop("line_id"), other_run_rows)
    assert column(table.read().filter(~is_other_run), "line_id") == [5, 6, 7]


def test_replay_loads_corrected_rows_once_even_if_older_than_watermark(
    spark, warehouse, table
):
    rejected_rows = [
        txn("R1", "2023-01-01", transaction_type="debit"),
        txn("R2", amount="-0.004"),
    ]
    quarantine(warehouse.quarantine, transaction_feed(spark, *rejected_rows), "one")
    corrections = [
        (1, 1, "transaction_type", "?"),
        (2, 1, "transaction_type", "CREDIT"),
    ]
    fixes_df = create_small_dataframe(
        spark, [*corrections, (3, 1, "status", None)], QUARANTINE_FIXES
    )

    assert replay_quarantine(warehouse, None, NOW).loaded.count() == 0
    assert (
        replay_quarantine(warehouse, fixes_df, NOW, run_id="another").loaded.count()
        == 0
    )
    replay = replay_quarantine(warehouse, fixes_df, NOW)
    columns = ("transaction_type", "status", "fields_fixed")
    assert collect_by_key(replay.loaded, "transaction_id", *columns) == {
        "R1": ("CREDIT", None, 2)
    }
    assert collect_by_key(replay.still_failing, "entry_id", "failure_reasons") == {
        2: ["negative_amount"]
    }
    assert replay_quarantine(warehouse, fixes_df, NOW).loaded.count() == 0
    assert column(table.read(), "transaction_id") == ["R1", "X1"]
    assert column(warehouse.quarantine.read(), "transaction_type") == ["DEBIT", "debit"]


def test_settle_pending_rewrites_only_affected_parts(spark, warehouse, table):
    late_rows = [txn("P", "2023-10-05", status="PENDING"), txn("S", "2023-11-05")]
    loads.backfill(table, transaction_feed(spark, *late_rows), EARLIER)
    (november_part,) = [part for part in table.parts if part.month == "2023-11-01"]
    updates_df = transaction_feed(
        spark,
        txn("X1", status="SETTLED"),
        txn("X1", status="DECLINED", amount="99"),
        txn("X1", status="PENDING"),
        txn("P"),
        txn("S", status="DECLINED"),
        txn("new"),
    )
    assert maintenance.settle_pending(table, updates_df, NOW) == 2
    assert collect_by_key(
        table.read(), "transaction_id", "status", "amount", "loaded_at"
    ) == {
        "X1": ("DECLINED", Decimal(10), NOW),
        "P": ("SETTLED", Decimal(10), NOW),
        "S": ("SETTLED", Decimal(10), EARLIER),
    }
    parts = table.parts
    assert november_part in parts and "2023-10-01" in [part.month for part in parts]
    assert maintenance.settle_pending(table, updates_df, NOW) == 0
    assert warehouse.reopen().transactions.parts == parts


def test_compaction_preserves_data(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    table = dataset.sandbox("transactions").transactions
    watermark = loads.high_water_mark(table)
    maintenance.compact(table)
    assert_same_rows(
        table.read().drop("line_id"), collect_tuples(dataset["stored_transactions"])
    )
    assert all(part.month for part in table.parts)
    assert loads.high_water_mark(table) == watermark


def test_compaction_keeps_original_files_if_verification_fails(
    warehouse, table, monkeypatch
):
    original_stage = table.stage
    original_parts = table.parts

    def stage_corrupted_rows(rows, **options):
        return original_stage(rows.withColumn("channel", F.lit("ATM")), **options)

    monkeypatch.setattr(table, "stage", stage_corrupted_rows)
    with pytest.raises(maintenance.CompactionError):
        maintenance.compact(table)
    assert warehouse.reopen().transactions.parts == original_parts


def test_stored_ids_are_joined_without_shuffle_or_sort(
    spark, table, batch, either_scale
):
    loads.load_transactions(table, batch, NOW)
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        existing_keys_df = find_existing_keys(
            table.keys("transaction_id"), batch, "transaction_id"
        )
        plan_above_scan, bucketed_scan, _ = get_physical_plan(
            existing_keys_df
        ).partition("Bucketed: true")
    assert (
        bucketed_scan
        and "Exchange" not in plan_above_scan
        and "Sort" not in plan_above_scan
    )
    assert column(existing_keys_df, "transaction_id") == ["X1", "X4"]
    assert set(table.keys("transaction_id").inputFiles()) == set(
        existing_keys_df.inputFiles()
    )
    duplicate_df = transaction_feed(spark, txn("X4", "2024-01-30"))
    assert loads.load_transactions(table, duplicate_df, NOW).skipped == 1


def test_full_refresh_updates_stored_ids(spark, warehouse, table):
    assert column(table.keys("transaction_id"), "transaction_id") == ["X1"]
    bulk.full_refresh(warehouse, transaction_feed(spark, txn("N")), RUN)
    assert column(table.keys("transaction_id"), "transaction_id") == ["N"]


def test_monthly_partitioning_prunes_reads_and_rewrites(spark, warehouse):
    table = warehouse.transactions
    rows = [
        txn(f"T{month}", f"2023-{month}-15", status="PENDING") for month in (10, 11, 12)
    ]
    loads.load_transactions(table, transaction_feed(spark, *rows), NOW)
    october_part, _, december_part = table.parts
    november_df = table.between(datetime(2023, 11, 10), datetime(2023, 11, 30))
    assert column(november_df, "transaction_id") == ["T11"]
    assert all("month=2023-11-01" in file for file in november_df.inputFiles())
    maintenance.settle_pending(table, transaction_feed(spark, txn("T11")), NOW)
    assert table.parts[:2] == [october_part, december_part] and len(table.parts) == 3

    mixed_date_rows = [
        txn("old", "1900-01-01"),
        txn("future", "2999-01-01"),
        txn("usual"),
    ]
    write_result = bulk.staged_load(
        warehouse, transaction_feed(spark, *mixed_date_rows), RUN
    )
    assert [part.month for part in write_result.parts] == ["2024-01-01", None]
    assert column(
        table.between(datetime.min, datetime(2000, 1, 1)), "transaction_id"
    ) == ["old"]


def test_forecast_pushes_down_start_date_filter(spark, table):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(forecast_daily_volume(table.read()))
    assert "GreaterThanOrEqual(transaction_date,2023-10-26" in plan


def test_entry_ids_are_unique_regardless_of_starting_line_id(spark, warehouse):
    feed_df = transaction_feed(
        spark, *[txn(None, line_id=line_id) for line_id in (-1, 0, 1)]
    )
    for run_id in ("one", "two"):
        quarantine(warehouse.quarantine, feed_df, run_id)
    assert column(warehouse.quarantine.read(), "entry_id") == [1, 2, 3, 4, 5, 6]


def test_conform_sets_oversized_and_unparseable_values_to_null(spark):
    feed_df = transaction_feed(
        spark,
        txn("T1", merchant_state="NSWX", amount="1" * 11, balance_after="1.005"),
        txn("T2", merchant_state="漢字漢", balance_after="lots"),
    )
    columns = ("merchant_state", "amount", "balance_after", "status")
    assert collect_by_key(
        conform_to_layout(feed_df.drop("status"), TRANSACTIONS),
        "transaction_id",
        *columns,
    ) == {
        "T1": (None, None, Decimal("1.01"), "SETTLED"),
        "T2": ("漢字漢", 10, None, "SETTLED"),
    }


def test_recount_handles_very_long_runs_and_preserves_failed_status(warehouse, table):
    runs = [
        (
            1,
            "job",
            None,
            0,
            0,
            "FAILED",
            datetime(1970, 1, 1),
            datetime(9999, 12, 31),
            "disk lost",
        ),
        (
            2,
            "job",
            None,
            0,
            5,
            "SUCCESS_WITH_QUARANTINE",
            EARLIER,
            EARLIER,
            "five rows",
        ),
        (3, "job", None, 0, 0, "SUCCESS", NOW, NOW, None),
    ]
    audit_df = create_small_dataframe(warehouse.spark, runs, RUN_SUMMARY)
    recounted_df = recount(audit_df, table.read(), warehouse.quarantine.read())
    assert "explode" not in get_physical_plan(recounted_df)
    assert collect_by_key(recounted_df, "run_id", "found_ingested") == {
        1: 1,
        2: 1,
        3: 0,
    }
    status_by_run = collect_by_key(
        expected_status(recounted_df), "run_id", "status", "quality_issues"
    )
    assert status_by_run == {
        1: ("FAILED", "disk lost"),
        2: ("SUCCESS", None),
        3: ("SUCCESS", None),
    }


def test_validation_shuffles_only_rows_with_duplicate_or_stored_ids(spark, table):
    feed_df = transaction_feed(
        spark, *[txn(f"T{n % 990}") for n in range(1000)], txn("X1")
    )
    with as_if_vast(spark):
        validated_df = validate(
            feed_df, time_literal(NOW), stored=table.keys("transaction_id")
        )
        assert 21 <= count_shuffled_rows(validated_df, "description") < 50
        valid_df, invalid_df = split(validated_df)
        assert column(valid_df, "line_id") == [*range(1, 991), 1001]
        assert column(invalid_df, "line_id") == list(range(991, 1001))
        assert column(validated_df.filter("is_stored"), "transaction_id") == ["X1"]
