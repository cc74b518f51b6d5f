"""Write pages to WARC archives and read records from arbitrary WARC archives.

Each task streams one archive, so memory use does not depend on archive size. Archives are opened
through Arrow's file systems: mounted directories, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallygate.llm.frames import working_space
from tallygate.llm.warc_format import (
    decode_fields,
    decode_records,
    encode_fields,
    encode_record,
    split_http,
)
from tallygate.operators.joins import skew_join
from tallygate.sources.files import Location
from tallygate.sources.workspace import materialize

MIN_REVISIT_BYTES = 1000
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD = 1000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "first_line": pa.string(),
        "fields": _FIELDS_TYPE,
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    smallest_revisited: int = MIN_REVISIT_BYTES,
) -> None:
    """Archive rows of ``page_id``, ``url`` and ``html`` in a directory that must not exist yet.

    Each page produces a response record, plus request and metadata records marked as concurrent to
    it. The metadata holds the ``page-id``. Payloads of at least ``smallest_revisited`` bytes are
    deduplicated: the copy with the largest id is stored, and the others become revisit records
    that refer to it.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort first.
    Rows that tie for the largest id are all responses. Empty input produces an empty directory.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    target.make_folder()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_captures(df: DataFrame, file_prefix: str) -> DataFrame:
        writer = partial(_write_archive, f"{target.full_path()}/{file_prefix}", date)
        return materialize(df.mapInArrow(writer, "digest string, record_id string"))

    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.when(F.length(payload) >= smallest_revisited, F.sha2(payload, 256))
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
        digest.alias("digest"),
    )
    with working_space(pages.sparkSession):
        digests = materialize(captures.drop("payload"))
        duplicates = materialize(
            digests.groupBy("digest")
            .agg(F.max("page_id").alias("original"), F.count("digest").alias("copies"))
            .where(F.col("copies") > 1)
        )
        is_original = F.col("page_id").eqNullSafe(F.col("original"))
        joined = skew_join(
            captures, duplicates, ["digest"], spread_by="page_id", source=digests
        )
        responses = write_captures(
            joined.where(F.isnull("copies") | is_original), "responses"
        )
        originals = responses.groupBy("digest").agg(
            F.min("record_id").alias("refers_to")
        )
        originals = materialize(originals.join(duplicates, "digest"))
        duplicate_pages = skew_join(
            digests,
            originals,
            ["digest"],
            "inner",
            spread_by="page_id",
            matches="copies",
        )
        write_captures(duplicate_pages.where(~is_original), "revisits")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at a path or glob into one row per record.

    An HTTP message is split into its ``first_line``, header ``fields`` and ``payload``. A block of
    WARC fields is returned as ``fields``, and any other block as ``payload``. Missing WARC headers
    are null. A directory without archives returns no rows, and a corrupt archive raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    paths = files.select("_metadata.file_path")
    return paths.mapInArrow(_read_archives, from_arrow_schema(_RECORD_SCHEMA))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _write_archive(
    prefix: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition's captures and yield the record ids of those with duplicated payloads.

    The archive is written to a temporary file and renamed once complete. A task retry replaces it.
    """
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, path = _resolve_filesystem(
        f"{prefix}-{TaskContext.get().partitionId():05d}.warc.gz"
    )
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    archive_id, capture_index = uuid.uuid5(uuid.NAMESPACE_URL, path), 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for batch in chain([first_batch], batches):
            record_ids = []
            for offset in range(0, len(batch), 256):
                for capture in batch.slice(offset, 256).to_pylist():
                    ids = [
                        uuid.uuid5(archive_id, f"{capture_index}.{n}").urn
                        for n in range(3)
                    ]
                    archive.write(_encode_capture(capture, date, *ids))
                    record_ids.append(ids[0])
                    capture_index += 1
            columns = {
                "digest": batch["digest"],
                "record_id": pa.array(record_ids, pa.string()),
            }
            yield pa.record_batch(columns).filter(batch["copies"].is_valid())
    filesystem.move(temp_path, path)


def _encode_capture(
    capture: dict, date: str, record_id: str, request_id: str, metadata_id: str
) -> bytes:
    uri = re.sub(
        r"[\x00-\x20\x7f<>]", lambda m: quote(m[0]), capture["url"] or "about:blank"
    )

    def encode(
        warc_type: str, warc_id: str, content_type: str, block: bytes, extra: dict
    ) -> bytes:
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": f"<{warc_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            **extra,
            "Content-Type": content_type,
        }
        return encode_record(fields, block)

    sha1 = base64.b32encode(bytes.fromhex(capture["sha1"])).decode()
    warc_type, headers = "response", {"WARC-Payload-Digest": f"sha1:{sha1}"}
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original_id := capture.get("refers_to"):
        warc_type, response = "revisit", response + b"\r\n"
        headers |= {
            "WARC-Refers-To": f"<{original_id}>",
            "WARC-Profile": _REVISIT_PROFILE,
        }
    else:
        response += b"Content-Length: %d\r\n\r\n%b" % (
            len(capture["payload"]),
            capture["payload"],
        )
    uri_match = re.search("://([^/?#]*)/?([^#]*)", uri)
    host, resource = uri_match.groups() if uri_match else ("", "")
    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    metadata = encode_fields({"page-id": capture["page_id"]})
    concurrent_to = {"WARC-Concurrent-To": f"<{record_id}>"}
    return (
        encode(
            "request",
            request_id,
            "application/http; msgtype=request",
            request,
            concurrent_to,
        )
        + encode(
            warc_type,
            record_id,
            "application/http; msgtype=response",
            response,
            headers,
        )
        + encode(
            "metadata", metadata_id, "application/warc-fields", metadata, concurrent_to
        )
    )


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        filesystem, path = _resolve_filesystem(unquote(uri))
        with filesystem.open_input_stream(path, compression=None) as archive:
            for fields, block in decode_records(archive):
                rows.append(_record_to_row(fields, block))
                buffered_bytes += len(block) + _RECORD_OVERHEAD
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(header: dict[str, str], block: bytes) -> dict:
    def get_uri_field(name: str) -> str | None:
        return (
            header[name].removeprefix("<").removesuffix(">") if name in header else None
        )

    content_type = header.get("content-type", "").lower()
    first_line = None
    fields = {}
    if content_type.startswith("application/http"):
        first_line, fields, block = split_http(block)
    elif content_type.startswith("application/warc-fields"):
        fields, block = decode_fields(block), b""
    return {
        "record_id": get_uri_field("warc-record-id"),
        "record_type": header.get("warc-type"),
        "target_uri": get_uri_field("warc-target-uri"),
        "date": header.get("warc-date"),
        "concurrent_to": re.findall("<([^>]*)>", header.get("warc-concurrent-to", "")),
        "refers_to": get_uri_field("warc-refers-to"),
        "declared_digest": header.get("warc-payload-digest"),
        "first_line": first_line,
        "fields": list(fields.items()),
        "payload": block,
    }
