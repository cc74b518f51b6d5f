"""WARC read and write tests. All pages and archives, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import io

import pytest
from pyspark.sql import functions as F

from tallygate.llm import captures, queries, statements, warc
from tallygate.llm.warc_format import decode_records, encode_record
from tallygate.sources.workspace import materialize
from tests.llm.corpus import generate_text, write_tables
from tests.llm.sql import assert_matches_sql
from tests.support import assert_same_rows

EDGE_CASE_PAGES = [
    (1, "http://a.example/", None),
    (2, None, ""),
    (
        3,
        "no scheme\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ),
    (4, "http://a.example/ü ?q#f", "é" * 500),
    (9, "http://b.example/", "é" * 500),
    (None, "http://c.example/", "é" * 500),
    (5, "", "x" * 999),
    (6, "", "x" * 999),
    (7, "http://tie.example/", "y" * 1000),
    (7, "http://tie.example/", "y" * 1000),
    (-1, "http://tie.example/", "y" * 1000),
    (8, "http://long.example/", generate_text(1, 50_000) * 20),
    *[
        (page_id, f"http://hot.example/{page_id}", generate_text(2, 300))
        for page_id in range(100, 400)
    ],
]


def make_warc_record(record_type: str, record_id: str, *concurrent_to: str) -> bytes:
    links = "".join(
        f"warc-concurrent-to:\r\n <{linked_id}>\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}"
    return f"{header}Content-Length: 2\r\n\r\nok\r\n\r\n".encode()


@pytest.fixture
def odd_pages(tmp_path) -> str:
    return write_tables(tmp_path, pages=EDGE_CASE_PAGES)


@pytest.mark.parametrize("data", ["usual_data", "odd_pages", "empty_corpus"])
def test_archive_round_trip_matches_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual_df = queries.archive_round_trip(spark, data_dir)
    assert_matches_sql(actual_df, statements.ARCHIVED_PAYLOADS, data_dir)


def test_round_trip_preserves_payload_bytes(spark, odd_pages, tmp_path):
    pages_df = queries.read_table(spark, odd_pages, "pages")
    archive_dir = str(tmp_path / "web archives")
    warc.write_archives(pages_df, archive_dir, smallest_revisited=10**9)
    responses_df = warc.read_records(spark, archive_dir).filter(
        "record_type = 'response'"
    )
    expected = [
        ("HTTP/1.1 200 OK", (html or "").encode()) for _, _, html in EDGE_CASE_PAGES
    ]
    assert_same_rows(responses_df.select("first_line", "payload"), expected)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


def test_assembles_captures_across_archives_regardless_of_link_direction(
    spark, tmp_path
):
    first_archive = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "a-request", "a"),
        make_warc_record("response", "b", "b-request", "lost"),
        make_warc_record("metadata", "b-notes", "b-request"),
        make_warc_record("metadata", "c-notes", "c-request"),
        make_warc_record("response", "d"),
    ]
    second_archive = [
        make_warc_record("metadata", "a-notes-2", "a-request", "a"),
        make_warc_record("metadata", "a-notes-1", "a"),
        make_warc_record("response", "a"),
        make_warc_record("request", "b-request"),
        make_warc_record("request", "c-request"),
        *first_archive[:3],
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_archive))
    )
    actual_df = captures.assemble_captures(
        materialize(warc.read_records(spark, str(tmp_path)))
    )
    id_columns = [
        F.col(f"{field}.record_id").alias(field)
        for field in ("response", "requests", "metadata")
    ]
    assert_same_rows(
        actual_df.select("capture_id", *id_columns),
        [
            ("a", "a", ["a-request"], ["a-notes-1", "a-notes-2"]),
            ("b", "b", ["b-request"], ["b-notes"]),
            ("c-request", None, ["c-request"], ["c-notes"]),
            ("d", "d", [], []),
        ],
    )


@pytest.mark.parametrize(
    "archive",
    [
        make_warc_record("response", "a")[:-5],
        b"HTTP/1.1 200\r\n",
        encode_record({}, b"abc" * 99)[:-12],
    ],
)
def test_corrupt_archive_raises_error(archive):
    with pytest.raises((ValueError, EOFError)):
        list(decode_records(io.BytesIO(archive)))
