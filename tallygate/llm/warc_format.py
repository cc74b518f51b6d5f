"""Encode individual WARC records (ISO 28500) and decode them incrementally from a stream."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LINE_BYTES = 64 << 20
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as its own gzip member, so that a reader can seek to any record."""
    header = encode_fields({**fields, "Content-Length": str(len(block))})
    record = b"".join(
        [b"WARC/1.1", _LINE_END, header, _LINE_END, block, _LINE_END, _LINE_END]
    )
    return gzip.compress(record, compresslevel=3, mtime=0)


def encode_fields(fields: Mapping[str, object]) -> bytes:
    """Encode fields as ``name: value`` lines, skipping ``None`` values."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def decode_fields(data: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lower-case name, joining folded and repeated fields."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", data.decode(errors="replace")).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def split_http(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split an HTTP message into its start line, headers and raw body."""
    head, *body = _HTTP_HEAD_END.split(block, maxsplit=1)
    first_line, _, headers = head.partition(b"\n")
    return (
        first_line.decode(errors="replace").strip(),
        decode_fields(headers),
        b"".join(body),
    )


def decode_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped archive.

    Only one record is held in memory at a time. A corrupt or truncated archive raises an error.
    """
    stream = io.BufferedReader(source, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, but found {line[:40]!r}")
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip(_LINE_END):
            header_lines.append(line)
        fields = decode_fields(b"".join(header_lines))
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"the record {fields.get('warc-record-id')} is incomplete")
        yield fields, block
