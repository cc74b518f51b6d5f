"""Check delivery folders for required files, and read and write them as DataFrames of lines."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.operators.joins import skew_join
from tallygate.sources.deliveries import FILE, REQUIRED_FILES
from tallygate.sources.files import Location
from tallygate.sources.lines import read_raw_records
from tallygate.sources.workspace import materialize

log = logging.getLogger(__name__)

BYTES_PER_MB = 1_000_000
_NOT_FOUND_PREFIX = "source file not found: "
_STORAGE_KEY_COLUMNS = ["digest", "stored_name"]


class MissingSourceError(FileNotFoundError):
    """Raised when a required source file was not delivered."""


def require_sources(spark: SparkSession, *paths: str) -> dict[str, int]:
    """Return the size in bytes of each file, folder or glob, or raise listing all missing paths."""
    sizes = {path: Location(spark, path).size() for path in paths}
    missing_paths = [path for path, size in sizes.items() if size is None]
    if missing_paths:
        raise MissingSourceError(_NOT_FOUND_PREFIX + ", ".join(missing_paths))
    for path, size in sizes.items():
        log.info("source %s holds %d bytes", path, size)
    return sizes


def read_deliveries(
    spark: SparkSession, folder: str, name_mapping: DataFrame | None = None
) -> DataFrame:
    """Read the files under ``<folder>/<delivery>/`` into one DataFrame of delivered lines.

    If ``write_deliveries`` wrote the folder, pass its result as ``name_mapping``.
    """
    root = Location(spark, folder).full_path()
    # Scans report paths as URIs. Escape plus signs so that they are not decoded as spaces.
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    records = read_raw_records(spark, root, in_parts=name_mapping is not None)
    lines = records.select("line_id", *_parse_delivery_path(path, root), "line")
    if name_mapping is None:
        return lines
    stored = lines.toDF("line_id", *_STORAGE_KEY_COLUMNS, "line")
    files = materialize(name_mapping)
    joined = skew_join(
        stored,
        files,
        _STORAGE_KEY_COLUMNS,
        "inner",
        spread_by="line_id",
        matches="count",
    )
    return joined.select(*lines.columns)


def write_deliveries(lines: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame of delivered lines back to files, one folder per delivery.

    Each file becomes a folder of numbered parts in line order, so large files are written in
    parallel. Names may exceed the folder name limit, so all except the required file names are
    hashed. Returns each file with its delivery's ``digest``, its ``stored_name`` and line count.
    """
    name = F.col("file_name")
    digest = F.sha2("delivery", 256)
    stored_name = F.when(name.isin(*REQUIRED_FILES), name).otherwise(F.sha2(name, 256))
    hashed = lines.withColumns({"delivery": digest, "file_name": stored_name})
    ordered = hashed.repartitionByRange(*FILE, "line_id").sortWithinPartitions(
        *FILE, "line_id"
    )
    ordered.select(*FILE, "line").write.partitionBy(*FILE).text(folder, lineSep="\n")
    return (
        lines.groupBy(*FILE)
        .count()
        .withColumns({"digest": digest, "stored_name": stored_name})
    )


def build_delivery_manifest(
    spark: SparkSession, folder: str, name_mapping: DataFrame | None = None
) -> DataFrame:
    """Return one row per delivery under ``folder`` and required file, with its presence and size.

    A delivery is a folder; a file in it may itself be a folder of parts. Empty files count as
    missing. On the row of each missing file, ``error`` gives the reason the delivery is rejected.
    If ``write_deliveries`` wrote the folder, pass its result as ``name_mapping``.
    """
    root = Location(spark, folder).full_path()
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    files = listing.select(*_parse_delivery_path(F.col("path"), root), "length")
    sizes = [
        F.sum(F.when(F.col("file_name") == name, F.col("length")))
        for name in REQUIRED_FILES
    ]
    deliveries = files.groupBy("delivery").agg(F.array(*sizes).alias("sizes"))
    if name_mapping is not None:
        digests = name_mapping.select("delivery", "digest").distinct()
        deliveries = deliveries.withColumnRenamed("delivery", "digest").join(
            digests, "digest"
        )
    sizes_by_file = F.map_from_arrays(F.lit(list(REQUIRED_FILES)), "sizes")
    size = F.col("size_bytes")
    missing_path = F.concat_ws("/", *FILE)
    return deliveries.select(
        "delivery",
        F.explode(sizes_by_file).alias("file_name", "size_bytes"),
        F.forall("sizes", F.isnotnull).alias("delivery_complete"),
    ).select(
        *FILE,
        size.isNotNull().alias("is_present"),
        size,
        F.round(size.cast("decimal(20,0)") / BYTES_PER_MB, 1)
        .cast("double")
        .alias("size_mb"),
        "delivery_complete",
        F.when(size.isNull(), F.concat(F.lit(_NOT_FOUND_PREFIX), missing_path)).alias(
            "error"
        ),
    )


def _parse_delivery_path(path: Column, root: str) -> list[Column]:
    """Extract the ``delivery`` and ``file_name`` columns from a path under ``root``."""
    segments = F.split(F.substr(path, F.lit(len(root) + 2)), "/")
    return [
        _parse_path_segment(F.get(segments, depth), key).alias(key)
        for depth, key in enumerate(FILE)
    ]


def _parse_path_segment(segment: Column, key: str) -> Column:
    """Return the value of a plain or Hive-style (``key=value``) path segment."""
    return F.regexp_replace(segment, f"^{key}=", "")
