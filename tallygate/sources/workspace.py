"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so they outlive any executor.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallygate.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Compression codec for intermediate files that contain an entire feed as text.
COMPACT_CODEC = "zstd"

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_local_temp_folder(spark: SparkSession) -> str:
    """Create a local temporary folder that is deleted on process exit. Raises on a cluster."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tallygate-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary one in local mode only."""
    configured = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured:
        return configured
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(create_local_temp_folder(spark))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str, within: str | None = None) -> str:
    """Return a unique path in the shared folder, or in another accessible to all executors."""
    parent = within or _job_folder.get() or get_shared_folder(spark)
    return f"{parent.rstrip('/')}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, within: str | None = None
) -> Iterator[str]:
    """Yield a new scratch folder path and delete the folder recursively on exit."""
    folder = Location(spark, new_folder(spark, purpose, within))
    try:
        yield folder.path
    finally:
        folder.file_system.delete(folder.hadoop_path, True)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Keep all intermediate files of a block in one scratch folder that is deleted on exit.

    Intended for jobs that persist their results to tables. A DataFrame that reads an intermediate
    file must not be used after the block exits.
    """
    with scratch_folder(spark, "job") as folder:
        token = _job_folder.set(folder)
        try:
            yield
        finally:
            _job_folder.reset(token)


def write_with_metrics(
    rows: DataFrame,
    path: str,
    /,
    *partition_by: str,
    codec: str | None = None,
    **aggregates: Column,
) -> dict[str, Any]:
    """Write a new Parquet folder and return the aggregates observed during the write."""
    observation = Observation()
    observed = rows.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    observed.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=codec
    )
    return observation.get


def write_with_row_count(rows: DataFrame, path: str, *partition_by: str) -> int:
    """Write a new Parquet folder and return the number of rows in it."""
    return write_with_metrics(rows, path, *partition_by, rows=F.count("*"))["rows"]


def materialize(
    rows: DataFrame,
    path: str | None = None,
    *partition_by: str,
    codec: str | None = None,
) -> DataFrame:
    """Checkpoint rows to Parquet to truncate their lineage, by default in the shared folder."""
    path = path or new_folder(rows.sparkSession, "rows")
    rows.write.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, codec: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregates of the rows without an extra pass."""
    path = new_folder(rows.sparkSession, "rows")
    metrics = write_with_metrics(rows, path, codec=codec, **aggregates)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics
