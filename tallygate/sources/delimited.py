"""Read and write CSV with headers, and tab-separated text for database bulk loads.

An export is staged and replaces the previous one only once it is complete. The previous files are
archived in an underscore-prefixed subdirectory, which Spark and Hadoop tools ignore.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.schemas import COUNT, Layout
from tallygate.sources.deliveries import materialize_records
from tallygate.sources.files import Location
from tallygate.sources.lines import read_raw_records
from tallygate.sources.workspace import new_folder, scratch_folder

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_QUOTING = {
    "escape": '"',
    # The default is NUL, which would cause NUL characters to be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}
CSV_FORMAT = {
    **_QUOTING,
    "header": "true",
    "enforceSchema": "false",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
BULK_TEXT_FORMAT = {
    **_QUOTING,
    "sep": "\t",
    # Without a header, the reader would auto-detect a line break in a field as the line separator.
    "lineSep": "\n",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Use a moderate compression level: higher levels are much slower and save little space.
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Multiline CSV is not splittable, so Spark reads each file in one task. Cap the records per
# exported file to keep reads parallel.
RECORDS_PER_FILE = 1_000_000

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Export:
    """The output directory and row count of a completed export."""

    path: str
    row_count: int


def write_csv(df: DataFrame, output_dir: str, compressed: bool = False) -> Export:
    """Export rows as CSV with a header in every file. Nulls become empty fields.

    ``compressed`` files end in ``.csv.gz``; this module's readers decompress them transparently.
    """
    return _export(df, output_dir, CSV_FORMAT | _GZIP if compressed else CSV_FORMAT)


def write_bulk_text(df: DataFrame, output_dir: str) -> Export:
    r"""Export rows as tab-separated text without a header. Nulls become ``\N``."""
    return _export(df, output_dir, BULK_TEXT_FORMAT)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose header matches ``schema`` exactly; any other header is an error."""
    return spark.read.options(**CSV_FORMAT).schema(schema).csv(path)


def read_bulk_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read bulk-load text, mapping fields to ``schema`` by position."""
    return spark.read.options(**BULK_TEXT_FORMAT).schema(schema).csv(path)


def read_feed_csv(
    spark: SparkSession,
    path: str | list[str],
    layout: Layout,
    order_column: str | None = None,
) -> DataFrame:
    """Read files, directories or globs as a feed: ``line_id``, ``is_malformed`` and text fields.

    Files of any size are read in parallel with the same strict parsing rules. Fields are mapped by
    exact name using each file's own header; for duplicate names, the first is used. Extra columns
    are dropped and missing ones take their default. A malformed record has null fields, but keeps
    its raw ``line`` and its file path in ``delivery``.

    ``line_id`` is the record's starting line number, counted across the files in order. If
    ``order_column`` is given, it is used instead and must contain a unique integer for every
    record.
    """
    lines = read_raw_records(spark, path).withColumnRenamed("file", "delivery")
    records = materialize_records(
        lines.withColumn("file_name", F.lit(layout.file_name)),
        layout,
        order_column=order_column,
    )
    if order_column is None:
        return records
    ordered = records.withColumn("line_id", F.col("sent_order").try_cast(COUNT)).drop(
        "sent_order"
    )
    (invalid_count,) = ordered.agg(F.count("*") - F.count_distinct("line_id")).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} record(s) lack a {order_column} of their own in {path}"
        )
    return ordered


def _export(
    df: DataFrame, output_dir: str, format_options: Mapping[str, str]
) -> Export:
    spark = df.sparkSession
    observation = Observation()
    target = Location(spark, output_dir)
    with scratch_folder(spark, "_draft", within=target.path) as staging_dir:
        (
            df.observe(observation, F.count("*").alias("rows"))
            .write.options(**format_options)
            .options(lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .csv(staging_dir)
        )
        # Move the old _SUCCESS first and the new one last, so a partial export never has a marker.
        archive = Location(spark, new_folder(spark, "_replaced", within=target.path))
        marker = [_SUCCESS_MARKER] if (target / _SUCCESS_MARKER).exists() else []
        for name in [
            *marker,
            *(name for name in target.names() if name.startswith("part-")),
        ]:
            (target / name).publish_as(archive / name)
        staging = Location(spark, staging_dir)
        for name in [*staging.names(), _SUCCESS_MARKER]:
            (staging / name).publish_as(target / name)
    return Export(target.path, observation.get["rows"])
