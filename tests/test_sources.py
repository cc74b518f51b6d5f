"""Tests for file I/O, tables and the shared workspace. The malformed CSV data is synthetic."""

from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql import functions as F

from tallygate.operators.numbering import write_in_order
from tallygate.plans.branches import run_branches
from tallygate.schemas import (
    ACCOUNTS,
    COUNT,
    DELIVERED_LINES,
    TEXT,
    TRANSACTIONS,
    schema,
)
from tallygate.sources import delimited, workspace
from tallygate.sources.deliveries import read_records
from tallygate.sources.files import Location
from tallygate.sources.manifest import (
    MissingSourceError,
    build_delivery_manifest,
    require_sources,
    write_deliveries,
)
from tallygate.sources.small import collect_bounded, create_small_dataframe
from tallygate.sources.table import ConcurrentWriteError, Table
from tests.rows import collect_by_key, column
from tests.support import assert_same_rows, settings, collect_tuples

PAIRS_SCHEMA = schema(id=COUNT, left=TEXT, right=TEXT)
NUMBERS_SCHEMA = schema(id=COUNT)

TEXTS = strategies.none() | strategies.text(
    "ab ,\"'\\\t\r\n#;Né😀\x00\x1a\u2028", max_size=6
)
TEXT_PAIRS = strategies.lists(
    strategies.tuples(TEXTS, TEXTS), min_size=150, max_size=150
)
few_large_examples = hypothesis_settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=["generate"],
    suppress_health_check=list(HealthCheck),
)


def add_row_ids(pairs: list[tuple]) -> list[tuple]:
    return [(row_id, *pair) for row_id, pair in enumerate(pairs)]


def replace_with_null(null_marker: str, rows: list[tuple]) -> list[tuple]:
    return [
        tuple(None if value == null_marker else value for value in row) for row in rows
    ]


def list_part_files(export: delimited.Export) -> list[Path]:
    return sorted(Path(export.path).glob("part-*"))


@few_large_examples
@given(TEXT_PAIRS)
def test_csv_round_trips_through_spark_and_python_readers(spark, pairs):
    rows = add_row_ids(pairs)
    folder = workspace.new_folder(spark, "csv")
    export = delimited.write_csv(
        create_small_dataframe(spark, rows, PAIRS_SCHEMA), folder
    )
    assert_same_rows(
        delimited.read_csv(spark, folder, PAIRS_SCHEMA), replace_with_null("", rows)
    )
    parsed_rows = []
    for part in list_part_files(export):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file, strict=True)
        assert header == PAIRS_SCHEMA.names
        parsed_rows += [(int(row_id), *fields) for row_id, *fields in records]
    assert_same_rows(replace_with_null("", parsed_rows), replace_with_null("", rows))


@few_large_examples
@given(TEXT_PAIRS)
def test_bulk_text_round_trips_all_values_except_null_marker(spark, pairs):
    rows = add_row_ids([*pairs, ("\\N", "")])
    folder = workspace.new_folder(spark, "bulk")
    delimited.write_bulk_text(create_small_dataframe(spark, rows, PAIRS_SCHEMA), folder)
    assert_same_rows(
        delimited.read_bulk_text(spark, folder, PAIRS_SCHEMA),
        replace_with_null("\\N", rows),
    )


@few_large_examples
@given(TEXT_PAIRS)
def test_read_records_preserves_quoted_fields(spark, pairs):
    rows = add_row_ids([("bsb", "account_id"), *((a or "", b or "") for a, b in pairs)])
    lines = [
        (
            n,
            "branch",
            "accounts.csv",
            ",".join('"' + f.replace('"', '""') + '"' for f in fields),
        )
        for n, *fields in rows
    ]
    records_df = read_records(
        create_small_dataframe(spark, lines, DELIVERED_LINES), ACCOUNTS
    )
    assert_same_rows(records_df.select("line_id", "bsb", "account_id"), rows[1:])


def test_bulk_text_is_tab_delimited_with_null_marker_and_no_header(spark, tmp_path):
    df = create_small_dataframe(spark, [(1, None, 'a"\\')], PAIRS_SCHEMA)
    export = delimited.write_bulk_text(df, str(tmp_path))
    assert [part.read_text() for part in list_part_files(export)] == [
        '1\t\\N\t"a""\\"\n'
    ]


@pytest.mark.parametrize("text", ["a\rb\nc", "a\r\nb\nc"])
def test_newline_in_first_record_is_not_inferred_as_line_separator(
    spark, tmp_path, text
):
    delimited.write_bulk_text(
        create_small_dataframe(spark, [(1, text, text)], PAIRS_SCHEMA), str(tmp_path)
    )
    assert collect_tuples(
        delimited.read_bulk_text(spark, str(tmp_path), PAIRS_SCHEMA)
    ) == [(1, text, text)]


def test_empty_export_overwrites_previous_but_failed_export_does_not(spark, tmp_path):
    folder = str(tmp_path)
    delimited.write_csv(spark.range(3), folder)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        delimited.write_csv(spark.range(3).selectExpr("1 div id AS id"), folder)
    assert column(delimited.read_csv(spark, folder, NUMBERS_SCHEMA), "id") == [0, 1, 2]
    empty_export = delimited.write_csv(spark.range(0), folder)
    assert (
        delimited.read_csv(spark, folder, NUMBERS_SCHEMA).count()
        == empty_export.row_count
        == 0
    )
    assert [part.read_text() for part in list_part_files(empty_export)] == ["id\n"]


def test_external_readers_see_only_latest_export(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("not the export's")
    for num_rows in (3, 2, 0):
        delimited.write_csv(spark.range(num_rows), str(tmp_path))
        for is_recursive in (False, True):
            exported_df = spark.read.csv(
                str(tmp_path), header=True, recursiveFileLookup=is_recursive
            )
            assert exported_df.count() == num_rows
    assert (tmp_path / "_notes.txt").exists() and (tmp_path / "_SUCCESS").exists()


def read_feed(spark, tmp_path: Path, text: str, **options):
    (tmp_path / "feed.csv").write_bytes(text.encode())
    return delimited.read_feed_csv(
        spark, str(tmp_path / "feed.csv"), TRANSACTIONS, **options
    )


def test_feed_maps_columns_by_exact_name_and_flags_malformed_records(spark, tmp_path):
    text = 'extra,account_number,Amount,transaction_id\r\nx,007,1,"a\nb"\r\nshort\r\n1,2,3,4,5\r\n'
    feed_df = read_feed(spark, tmp_path, text)
    columns = ("is_malformed", "transaction_id", "account_number", "amount", "status")
    records = collect_by_key(feed_df, "line_id", *columns)
    assert records[2] == (False, "a\nb", "007", None, "SETTLED")
    assert records[4] == records[5] == (True, None, None, None, None)


def test_unnamed_index_column_is_dropped(spark, tmp_path):
    feed_df = read_feed(spark, tmp_path, "\ufeff,transaction_id,note,note\n0,T1,a,b\n")
    assert collect_by_key(feed_df, "transaction_id", "is_malformed") == {"T1": False}


def test_feed_uses_per_file_headers_and_first_duplicate_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "transaction_id,amount,status,status\nT1,1,DECLINED,x\n"
    )
    (tmp_path / "b.csv").write_text(
        "Status,status,amount,transaction_id\nx,PENDING,2,T2\n"
    )
    feed_df = delimited.read_feed_csv(spark, str(tmp_path), TRANSACTIONS)
    records = collect_by_key(feed_df, "transaction_id", "amount", "status")
    assert records == {"T1": ("1", "DECLINED"), "T2": ("2", "PENDING")}


def test_order_column_is_opt_in_and_must_be_unique(spark, tmp_path):
    text = "line_id,transaction_id\n9,T1\n4,T2\n"
    assert (
        collect_by_key(read_feed(spark, tmp_path, text), "line_id", "transaction_id")[2]
        == "T1"
    )
    ordered_df = read_feed(spark, tmp_path, text, order_column="line_id")
    assert collect_by_key(ordered_df, "line_id", "transaction_id") == {9: "T1", 4: "T2"}
    with pytest.raises(ValueError, match=r"2 record\(s\) lack a line_id"):
        read_feed(spark, tmp_path, text + "4,T3\n,T4\n", order_column="line_id")


@pytest.mark.parametrize(
    "text", ["", "transaction_id,amount\n"], ids=["empty", "header only"]
)
def test_feed_without_records_is_empty(spark, tmp_path, text):
    assert read_feed(spark, tmp_path, text).count() == 0


def test_records_are_numbered_in_file_order_across_splits(spark, tmp_path):
    text = "transaction_id\n" + "".join(
        f"{line_number}\n" for line_number in range(2, 5002)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        feed_df = read_feed(spark, tmp_path, text)
    assert collect_by_key(feed_df, "line_id", "transaction_id") == {
        n: str(n) for n in range(2, 5002)
    }
    assert len(feed_df.inputFiles()) > 5


def test_require_sources_reports_all_missing_paths(spark, tmp_path):
    (tmp_path / "a.csv").write_text("12345")
    assert require_sources(spark, f"{tmp_path}/*.csv") == {f"{tmp_path}/*.csv": 5}
    with pytest.raises(MissingSourceError, match=r"b\.csv, .*c\.csv"):
        require_sources(spark, *(f"{tmp_path}/{name}.csv" for name in "abc"))


def test_folder_manifest_rejects_only_incomplete_deliveries(spark, tmp_path):
    file_sizes = {
        "north/transactions.csv": 150_000,
        "north/accounts.csv": 49_999,
        "south/accounts.csv": 1,
    }
    for name, size in file_sizes.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("x" * size)
    error = "source file not found: south/transactions.csv"
    assert sorted(collect_tuples(build_delivery_manifest(spark, str(tmp_path)))) == [
        ("north", "accounts.csv", True, 49_999, 0.0, True, None),
        ("north", "transactions.csv", True, 150_000, 0.2, True, None),
        ("south", "accounts.csv", True, 1, 0.0, False, None),
        ("south", "transactions.csv", False, None, None, False, error),
    ]


def test_delivery_name_need_not_be_valid_folder_name(spark, tmp_path):
    name = "漢/" * 300
    folder = str(tmp_path / "deliveries")
    rows = [(1, name, "accounts.csv", "é"), (2, name, name, "other")]
    names = write_deliveries(
        create_small_dataframe(spark, rows, DELIVERED_LINES), folder
    )
    manifest = collect_by_key(
        build_delivery_manifest(spark, folder, names),
        "file_name",
        "delivery",
        "size_bytes",
    )
    assert manifest == {"accounts.csv": (name, 3), "transactions.csv": (name, None)}


def test_write_in_order_names_part_files_in_sort_order(spark, tmp_path):
    multi_file_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "50",
    }
    with settings(spark, multi_file_conf):
        numbered_df = write_in_order(
            spark.range(1000), [F.desc("id")], str(tmp_path / "sorted")
        )
    assert collect_by_key(numbered_df, "id", "position") == {
        n: 1000 - n for n in range(1000)
    }
    parts = sorted((tmp_path / "sorted").glob("part-*"))
    written_ids = [
        value for part in parts for value in pq.read_table(part)["id"].to_pylist()
    ]
    assert len(parts) > 8 and written_ids == list(reversed(range(1000)))


def test_staged_rows_are_not_visible_until_committed(spark, tmp_path):
    table = Table(spark, str(tmp_path), NUMBERS_SCHEMA)
    table.append(spark.range(2))
    staged = table.stage(spark.range(2, 4))
    assert column(Table(spark, str(tmp_path), NUMBERS_SCHEMA).read(), "id") == [0, 1]
    assert len(table.unused_folders()) == 1
    table.commit(staged.parts)
    assert column(Table(spark, str(tmp_path), NUMBERS_SCHEMA).read(), "id") == [
        0,
        1,
        2,
        3,
    ]
    assert table.unused_folders() == []


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path), NUMBERS_SCHEMA)
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (column(snapshot_df, "id"), column(table.read(), "id")) == ([0, 1], [10, 11])


def test_tracked_column_max_reflects_committed_writes(spark, tmp_path):
    def open_table() -> Table:
        return Table(spark, str(tmp_path / "table"), NUMBERS_SCHEMA, tracked="id")

    assert open_table().highest() is None
    spark.range(10).write.parquet(str(tmp_path / "source"))
    open_table().adopt(str(tmp_path / "source"))
    open_table().stage(spark.range(500))
    assert open_table().highest() == 9
    open_table().put(spark.range(101), "retried")
    assert open_table().highest() == 100
    open_table().put(spark.range(0), "retried")
    assert open_table().highest() == 9
    open_table().replace(spark.range(1))
    assert open_table().highest() == 0


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    writer, stale_writer = (
        Table(spark, str(tmp_path), NUMBERS_SCHEMA) for _ in range(2)
    )
    assert stale_writer.read().count() == 0
    writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(spark.range(1))
    assert Table(spark, str(tmp_path), NUMBERS_SCHEMA).read().count() == 1


def test_replace_does_not_modify_external_source_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "source"))
    original_files = sorted((tmp_path / "source").iterdir())
    table = Table(spark, str(tmp_path / "table"), NUMBERS_SCHEMA)
    table.adopt(str(tmp_path / "source"))
    table.replace(table.read().filter("id > 0"))
    assert column(table.read(), "id") == [1, 2]
    assert sorted((tmp_path / "source").iterdir()) == original_files


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file_path, *_ = workspace.materialize(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_temporary_results_are_cleaned_up_on_failure(spark):
    retained_df = workspace.materialize(spark.range(1))
    temp_files = []

    def write_then_fail() -> None:
        temp_files.extend(workspace.materialize(spark.range(1)).inputFiles())
        raise ValueError("failed after writing")

    with pytest.raises(ValueError, match="after writing"), workspace.temporary_results(
        spark
    ):
        run_branches(spark, write_then_fail)
    assert temp_files and not any(Location(spark, path).exists() for path in temp_files)
    assert retained_df.count() == workspace.materialize(retained_df).count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")
