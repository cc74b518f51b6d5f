"""Assign global 1-based row numbers without moving all rows to a single partition."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.sources.workspace import materialize

_INDEX = "_index"


def number_blocks(
    df: DataFrame, block_cols: list[str], local_index: Column, output_col: str
) -> DataFrame:
    """Assign consecutive row numbers across ordered blocks, such as files or file splits.

    ``block_cols`` define the block order and are dropped from the result. ``local_index`` must
    increment by one within a block. Only one summary row per block is collected, which is smaller
    than the file listing Spark already holds for the same files.
    """
    indexed_df = df.withColumn(_INDEX, local_index)
    block_stats_df = indexed_df.groupBy(*block_cols).agg(
        F.count("*").alias("_rows"), F.min(_INDEX).alias("_start")
    )
    blocks = block_stats_df.toArrow().sort_by(
        [(column, "ascending") for column in block_cols]
    )
    preceding_counts = pc.subtract(pc.cumulative_sum(blocks["_rows"]), blocks["_rows"])
    offsets = blocks.append_column(
        "_shift", pc.subtract(preceding_counts, blocks["_start"])
    )
    joined_df = indexed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), block_cols
    )
    row_number = F.col(_INDEX) + F.col("_shift") + 1
    return joined_df.select(*df.drop(*block_cols).columns, row_number.alias(output_col))


def with_scan_order(df: DataFrame) -> DataFrame:
    """Add a column recording the scan order. Write the result before assigning row numbers."""
    return df.withColumn("_scanned", F.monotonically_increasing_id())


def number_records(df: DataFrame) -> DataFrame:
    """Derive a 1-based ``line_id`` from ``file_path``, ``file_block_start`` and the scan order."""
    block_cols = ["file_path", "file_block_start"]
    return number_blocks(df, block_cols, F.col("_scanned"), "line_id").drop("_scanned")


def write_in_order(df: DataFrame, order_by: list[Column], output_dir: str) -> DataFrame:
    """Write globally sorted Parquet files and return the rows with a 1-based ``position``.

    The position is derived from the part file names and the row index within each file.
    """
    written_df = materialize(df.orderBy(*order_by), output_dir)
    file_name = F.col("_metadata.file_name")
    indexed_df = written_df.select(
        "*",
        F.split_part(file_name, F.lit("-"), F.lit(2)).cast("int").alias("_task"),
        F.length(file_name).alias("_name_length"),
        file_name.alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    block_cols = ["_task", "_name_length", "_file"]
    return number_blocks(indexed_df, block_cols, F.col("_row"), "position").drop("_row")
