"""DataFrame helpers shared by several operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_folder,
    temporary_results,
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build an (ID, text hash) key that distinguishes documents even with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def select_rows_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs_df`` for each ``row_key`` in the single-column ``keys_df``."""
    key_col = f"key_{uuid4().hex}"
    deduplicated_df = docs_df.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduplicated_df.join(keys_df.toDF(key_col), key_col, "left_semi").drop(
        key_col
    )


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` to shared storage to truncate its lineage, counting rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows=F.count("*"))
    return materialized_df, metrics["rows"]


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up intermediate tables and shuffle files created in this context to limit disk usage.

    A step's shuffle files are deleted as soon as its table is written, and the tables are deleted
    on exit. Yields a function that materializes the one result that outlives the context.
    """
    save_result = partial(materialize, path=new_folder(spark, "result"))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with temporary_results(spark):
            yield save_result
    finally:
        if previous_setting is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
