"""Classify the rows of a validated batch as new, rejected or skipped in a single pass.

The batch is parsed, validated and joined once. New rows are staged in their final format, so
loading them only requires a rename; only rejected rows are read a second time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallygate.functions.times import month_start, time_literal
from tallygate.operators.conform import prepare_for_staging, split_staged
from tallygate.operators.merge import is_after_high_water_mark
from tallygate.operators.projection import with_parameters
from tallygate.schemas import TEXT, TRANSACTIONS, TRANSACTIONS_TABLE
from tallygate.sources.files import Location


@dataclass(frozen=True)
class StagedBatch:
    """A batch staged on disk. ``latest`` is the maximum timestamp of its new rows, as a string."""

    new_folder: Location
    rejected: DataFrame
    new_count: int
    skipped_count: int
    latest: str | None


def stage_batch(
    validated_df: DataFrame,
    now: datetime,
    high_water_mark: datetime | None,
    folder: str,
) -> StagedBatch:
    """Stage a batch's new rows (partitioned by month) and rejected rows in a new folder.

    A valid row is skipped if ``is_stored`` is true or it is not after the high-water mark, if any.
    """
    spark = validated_df.sparkSession
    outcome = F.col("fate")
    parameterized_df = with_parameters(
        validated_df, loaded_at=time_literal(now), mark=time_literal(high_water_mark)
    )
    is_skipped = F.col("is_stored") | ~is_after_high_water_mark(F.col("mark"))
    outcome_expr = F.when(F.col("rejected").isNotNull(), "rejected").when(
        is_skipped, "skipped"
    )
    classified_df = prepare_for_staging(parameterized_df, TRANSACTIONS).select(
        *TRANSACTIONS_TABLE.names,
        "rejected",
        outcome_expr.otherwise("new").alias("fate"),
    )
    observation = Observation()
    observed_df = classified_df.observe(
        observation,
        F.count_if(outcome == "new").alias("new_count"),
        F.count_if(outcome == "skipped").alias("skipped_count"),
        F.max(F.when(outcome == "new", F.col("transaction_date")))
        .cast(TEXT)
        .alias("latest"),
    )
    month = F.when(outcome == "new", month_start(F.col("transaction_date")))
    output_df = observed_df.filter(outcome != "skipped").withColumn("month", month)
    output_df.write.partitionBy("fate", "month").parquet(folder)

    new_folder, rejected_folder = (
        Location(spark, folder) / f"fate={name}" for name in ("new", "rejected")
    )
    # Spark does not create directories for empty partitions.
    new_folder.make_folder()
    rejected_folder.make_folder()
    reader = spark.read.schema(classified_df.drop("fate").schema)
    staged_df = reader.parquet(rejected_folder.path, recursiveFileLookup=True)
    _, rejected_df = split_staged(staged_df, TRANSACTIONS)
    return StagedBatch(new_folder, rejected_df, **observation.get)
