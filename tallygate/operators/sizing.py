"""Parallelism and repartitioning helpers."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallygate.sources.files import Location

# Files below this size range are not worth a shuffle. Spark splits files above it automatically.
LEAST_SPREAD_BYTES = 1024 * 1024
MOST_SPREAD_BYTES = 128 * 1024 * 1024


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_small_scan(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a scan of a single small file by a unique column.

    Each row group is read by one task, so expensive transformations on such a file would otherwise
    run on a single core. All other inputs, including streams, are returned unchanged.
    """
    files = [] if rows.isStreaming else rows.inputFiles()
    if len(files) != 1:
        return rows
    size_bytes = Location(rows.sparkSession, unquote(files[0])).size() or 0
    if not LEAST_SPREAD_BYTES <= size_bytes <= MOST_SPREAD_BYTES:
        return rows
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, partition_col
    )
