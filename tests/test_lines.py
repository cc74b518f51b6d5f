"""Parallel detection of CSV record boundaries. The malformed lines are synthetic test data."""

from __future__ import annotations

import csv
import io
import random
import re
from collections.abc import Iterator

import pytest

from tallygate.schemas import TRANSACTIONS
from tallygate.sources import delimited, lines
from tallygate.sources.manifest import read_deliveries
from tests.support import (
    as_if_vast,
    assert_same_rows,
    settings,
    count_shuffled_rows,
    collect_tuples,
)


@pytest.fixture
def tiny_splits(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        yield


def format_csv_record(*fields: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_edge_case_records(count: int) -> list[str]:
    """Generate three-field records consisting mostly of quotes, commas and line breaks."""
    rng = random.Random(count)
    fields = [
        "".join(rng.choices('a,""\n\n\ré', k=rng.randrange(6)))
        for _ in range(3 * count)
    ]
    return [
        format_csv_record(*fields[start : start + 3])
        for start in range(0, len(fields), 3)
    ]


def collect_raw_records(spark, path) -> list[str]:
    records_df = lines.read_raw_records(spark, str(path)).select("line_id", "line")
    return [line for _, line in sorted(collect_tuples(records_df))]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_reads_records_intact_and_in_order(
    spark, tmp_path, either_scale, tiny_splits, line_end
):
    # Each line of these records could be either the start or the end of a record.
    ambiguous_records = [format_csv_record("\n")] * 5
    files = {
        "a.csv": ["x,y,z", *make_edge_case_records(700)],
        "b.csv": [
            "x,y,z",
            *[format_csv_record("\n", "\n", "\n")] * 5,
            *make_edge_case_records(30),
        ],
        "c.csv": ["x", *ambiguous_records],
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes((line_end.join(records) + line_end).encode())
    assert (
        collect_raw_records(spark, tmp_path)
        == files["a.csv"] + files["b.csv"] + files["c.csv"]
    )


def test_unmatched_quote_does_not_merge_records(spark, tmp_path):
    records_a = [
        '1,"cut off',
        "2,plain",
        '3,"two\nlines"',
        '4,"cut',
        '5,"a,b"',
        '6,stray"',
        '7,"cut',
    ]
    records_b = ['closed in another file",8']
    (tmp_path / "a.csv").write_text("\n".join(["id,note", *records_a]))
    (tmp_path / "b.csv").write_text("\n".join(records_b))
    assert collect_raw_records(spark, tmp_path) == ["id,note", *records_a, *records_b]


def test_records_between_two_unmatched_quotes_are_not_merged(
    spark, tmp_path, tiny_splits
):
    valid_records = [f"{number},plain,ok" for number in range(500)]
    records = [
        "id,note,status",
        '1,"cut off',
        *valid_records,
        '2,screen,27"',
        '3,"cut',
        '4,"\nlate",ok',
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    assert collect_raw_records(spark, tmp_path) == records


def test_record_boundaries_in_malformed_files_match_brute_force(
    spark, tmp_path, tiny_splits
):
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
    rng = random.Random(0)
    expected = []
    for num_columns in (1, 2, 3):
        header, record_pattern = ",".join("xyz"[:num_columns]), re.compile(
            ",".join([field_pattern] * num_columns)
        )
        remaining = [
            "".join(rng.choices('a,"', k=rng.randrange(5))) for _ in range(400)
        ]
        (tmp_path / f"{num_columns}.csv").write_text(
            "\n".join([header, *remaining, ""])
        )
        expected.append(header)
        while remaining:
            lengths = range(1, len(remaining) + 1)
            line_count = next(
                (
                    n
                    for n in lengths
                    if record_pattern.fullmatch("\n".join(remaining[:n]))
                ),
                1,
            )
            expected.append("\n".join(remaining[:line_count]))
            del remaining[:line_count]
    assert collect_raw_records(spark, tmp_path) == expected


def test_quoted_field_can_span_any_number_of_lines(spark, tmp_path):
    records = ["before", format_csv_record("line\n" * 120_000), "after"]
    (tmp_path / "a.csv").write_text("\n".join(records))
    assert collect_raw_records(spark, tmp_path) == records


def test_parsed_feed_is_independent_of_split_size(spark, tmp_path):
    valid_records = make_edge_case_records(400)
    records = [
        "description,an.extra,transaction_id",
        *valid_records,
        "short",
        "",
        "1,2,3,4",
        '1,2,"cut',
    ]
    (tmp_path / "feed.csv").write_bytes("\n".join(records).encode())
    expected = [
        (False, description, txn_id)
        for description, _, txn_id in csv.reader(valid_records)
    ]
    for split_size in ("1k", "128m"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            feed_df = delimited.read_feed_csv(spark, str(tmp_path), TRANSACTIONS)
        actual_df = feed_df.orderBy("line_id").select(
            "is_malformed", "description", "transaction_id"
        )
        assert collect_tuples(actual_df) == expected + [(True, None, None)] * 3


def test_read_deliveries_preserves_folder_names(spark, tmp_path):
    names = ["north", "a+b c", "é 100%"]
    for name in names:
        (tmp_path / "in box" / name).mkdir(parents=True)
        (tmp_path / "in box" / name / "accounts.csv").write_text("account_id\n")
    actual_df = read_deliveries(spark, str(tmp_path / "in box")).drop("line_id")
    assert_same_rows(
        actual_df, [(name, "accounts.csv", "account_id") for name in names]
    )


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    records = [
        "x,y",
        *[
            format_csv_record(str(n), "a\nb" if n % 200 == 0 else "c")
            for n in range(1000)
        ],
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    with as_if_vast(spark):
        actual_df = lines.read_raw_records(spark, str(tmp_path)).select(
            "line_id", "line"
        )
        assert 10 <= count_shuffled_rows(actual_df, "line") < 40
        assert [line for _, line in sorted(collect_tuples(actual_df))] == records
