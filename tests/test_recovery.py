"""Tests for recovering records from malformed CSV deliveries. The malformed lines are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pytest

from tallygate.cli import main
from tallygate.queries.files import recover_csv_records
from tests.rows import column, make_csv_with_unclosed_quote
from tests.support import assert_same_rows, settings, read_table_rows

FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
LINE_PATTERN = re.compile(r"([^\n]*?)\r?\n")


def parse_records_sequentially(text: str) -> Iterator[tuple[int, int, bool, str]]:
    """Parse a file in order, yielding (line number, line count, is malformed, text) per record."""
    header = LINE_PATTERN.match(text)
    record_pattern = None
    if re.fullmatch(f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*", header[1]):
        num_delimiters = re.sub('"[^"]*"', "", header[1]).count(",")
        record_pattern = re.compile(
            rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{num_delimiters}}})\r?\n"
        )
    offset, line_number = header.end(), 2
    while offset < len(text):
        valid_match = record_pattern and record_pattern.match(text, offset)
        match = valid_match or LINE_PATTERN.match(text, offset)
        if match[1]:
            yield line_number, match[0].count("\n"), not valid_match, match[1]
        offset = match.end()
        line_number = line_number + match[0].count("\n")


@pytest.mark.parametrize("data", ["larger_data", "awkward_data"])
def test_partitioned_recovery_matches_sequential_parser(spark, request, data):
    folder = request.getfixturevalue(data)
    file_contents = defaultdict(str)
    for row in sorted(
        read_table_rows(folder, "source_lines"), key=lambda row: row["line_id"]
    ):
        file_contents[row["delivery"], row["file_name"]] += row["line"] + "\n"
    expected = [
        (*file_key, *record)
        for file_key, text in file_contents.items()
        for record in parse_records_sequentially(text)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(recover_csv_records(spark, folder), expected)


def test_recover_command_reports_counts_and_stores_malformed_lines(
    tmp_path, warehouse, capsys
):
    text, truncated_line = make_csv_with_unclosed_quote(50)
    branch_folder = tmp_path / "in" / "north"
    branch_folder.mkdir(parents=True)
    (branch_folder / "transactions.csv").write_text(text)
    (branch_folder / "accounts.csv").write_text("account_id\n")
    main(["recover", str(branch_folder.parent), warehouse.folder])
    assert capsys.readouterr().out.splitlines() == [
        "north/accounts.csv: 0 sound, 0 malformed",
        "north/transactions.csv: 49 sound, 1 malformed",
    ]
    assert column(warehouse.malformed_records.read(), "line") == [truncated_line]
