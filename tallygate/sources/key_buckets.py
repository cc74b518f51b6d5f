"""A hash-bucketed copy of a table's keys, so that joins do not have to shuffle them.

The keys of each write are bucketed once, on first access. Written data is immutable, so its buckets
are too, and a failed or interrupted load cannot leave them out of sync.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallygate.sources.files import Location
from tallygate.sources.workspace import scratch_folder


def bucketed_keys(
    folder: Location, key: str, writes: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Return a single bucketed scan of the string column ``key`` across the given writes.

    ``writes`` maps a stable name for each write to a function that reads it. The bucket count is
    fixed at the cluster's default parallelism when keys are first written to the folder.
    """
    spark = folder.spark
    num_buckets = int(next(iter(folder.names()), spark.sparkContext.defaultParallelism))
    root = Location(spark, folder.full_path()) / str(num_buckets)
    for name in sorted(set(writes) - set(root.names())):
        with scratch_folder(
            spark, "_draft", root.path
        ) as staging_path, _temporary_table_name(spark) as table:
            keys = writes[name]().select(key).repartition(num_buckets, key)
            keys.write.bucketBy(num_buckets, key).saveAsTable(
                table, "parquet", path=staging_path
            )
            Location(spark, staging_path).publish_as(root / name)

    # Spark only reads bucket metadata from the catalog. The scan stays valid after the table drop.
    paths = f"{root.path}/{{{','.join(writes)}}}".replace("'", r"\'")
    with _temporary_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({key} STRING) USING parquet "
            f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{paths}'"
        )
        return spark.table(table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files are not deleted."""
    name = f"tallygate_keys_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
