"""Standalone validation step that writes valid and invalid rows to separate CSV directories."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.reasons import SEPARATOR, reasons_to_text
from tallygate.functions.times import time_literal
from tallygate.operators.rules import REASONS, is_good
from tallygate.operators.validation import (
    DEFAULT_LIMITS,
    Limits,
    parse_and_flag_duplicates,
    validate,
)
from tallygate.plans import loads
from tallygate.plans.audit import Attempt, Run, audited
from tallygate.plans.branches import run_branches
from tallygate.plans.triage import stage_batch
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import COUNT, TEXT, TRANSACTIONS, schema
from tallygate.sources.delimited import read_csv, write_csv
from tallygate.sources.files import Location
from tallygate.sources.table import Table
from tallygate.sources.workspace import (
    COMPACT_CODEC,
    materialize,
    scratch_folder,
    temporary_results,
)

log = logging.getLogger(__name__)

GOOD_FILE = schema(line_id=COUNT, **TRANSACTIONS.text_types)
BAD_FILE = schema(line_id=COUNT, **TRANSACTIONS.text_types, failure_reasons=TEXT)


@dataclass(frozen=True)
class SplitCounts:
    """The number of rows written to each export."""

    good: int
    bad: int

    @property
    def total(self) -> int:
        return self.good + self.bad


def split_to_files(
    feed: DataFrame, export_dir: str, now: datetime, limits: Limits = DEFAULT_LIMITS
) -> SplitCounts:
    """Validate a feed and export its raw rows to ``good`` and ``bad`` under ``export_dir``.

    Both previous exports are overwritten, even if one of the new exports is empty.
    """
    with temporary_results(feed.sparkSession):
        tagged_df = validate(feed, time_literal(now), limits).select(
            *GOOD_FILE.names,
            reasons_to_text(F.col(REASONS)).alias(REASONS),
            F.when(is_good(), "good").otherwise("bad").alias("side"),
        )
        partitioned_df = materialize(tagged_df, None, "side", codec=COMPACT_CODEC)
        valid_df = partitioned_df.filter(F.col("side") == "good").select(
            *GOOD_FILE.names
        )
        invalid_df = partitioned_df.filter(F.col("side") == "bad").select(
            *BAD_FILE.names
        )
        exports = run_branches(
            feed.sparkSession,
            lambda: write_csv(valid_df, f"{export_dir}/good"),
            lambda: write_csv(invalid_df, f"{export_dir}/bad"),
        )
    counts = SplitCounts(*(export.row_count for export in exports))
    log.info(
        "split %d rows into %d good and %d bad", counts.total, counts.good, counts.bad
    )
    return counts


def read_split(spark: SparkSession, export_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the valid and invalid raw rows last written by ``split_to_files``."""
    invalid_df = read_csv(spark, f"{export_dir}/bad", BAD_FILE)
    tagged_df = invalid_df.withColumn(REASONS, F.rtrim(REASONS, F.lit(SEPARATOR)))
    return read_csv(spark, f"{export_dir}/good", GOOD_FILE), tagged_df


def load_good_file(
    transactions: Table, export_dir: str, now: datetime
) -> loads.LoadReport:
    """Load new rows after the high-water mark from the ``good`` export, without revalidating.

    A missing or empty export loads nothing, and retries are idempotent.
    """
    spark = transactions.spark
    path = f"{export_dir}/good"
    key = F.col(TRANSACTIONS.key)
    if not Location(spark, path).exists():
        return loads.load_transactions(transactions, None, now)
    with temporary_results(spark):
        valid_df = materialize(read_csv(spark, path, GOOD_FILE), codec=COMPACT_CODEC)
        existing_keys = transactions.keys(TRANSACTIONS.key)
        flagged_df = parse_and_flag_duplicates(
            valid_df, key, existing_keys, loads.high_water_mark(transactions)
        )
        # Treat duplicates as already stored, so a manually edited file cannot insert an id twice.
        validation_columns = {
            REASONS: F.lit(""),
            "is_stored": F.col("is_stored") | F.col("is_repeat"),
        }
        return loads.load_tagged(
            transactions, flagged_df.withColumns(validation_columns), now
        )


def load_bad_file(quarantine: Table, export_dir: str, run: Run) -> int:
    """Quarantine the ``bad`` export with its existing failure reasons and return the row count.

    A missing or empty export adds nothing. A retry replaces the entries for its run id.
    """
    spark = quarantine.spark
    path = f"{export_dir}/bad"
    if not Location(spark, path).exists():
        return 0
    with temporary_results(spark):
        invalid_df = materialize(read_csv(spark, path, BAD_FILE))
        return loads.load_quarantine(
            quarantine, invalid_df, run.run_id, time_literal(run.now)
        ).row_count


def load_split(
    warehouse: Warehouse, export_dir: str, run: Run, limits: Limits = DEFAULT_LIMITS
) -> Attempt:
    """Load the ``good`` export and quarantine the ``bad`` export in one audited run.

    Rows in ``good`` are revalidated because the files can change between steps. Any that now fail
    are quarantined along with the rows in ``bad``.
    """
    table = warehouse.transactions
    now = time_literal(run.now)
    with (
        audited(warehouse, run) as attempt,
        temporary_results(warehouse.spark),
        scratch_folder(
            warehouse.spark, "_triage", within=warehouse.folder
        ) as staging_dir,
    ):
        valid_df, invalid_df = read_split(warehouse.spark, export_dir)
        attempt.high_water = loads.high_water_mark(table)
        valid_df, existing_keys = materialize(
            valid_df, codec=COMPACT_CODEC
        ), table.keys(TRANSACTIONS.key)
        tagged_df = validate(
            valid_df, now, limits, stored=existing_keys, mark=attempt.high_water
        )
        batch = stage_batch(tagged_df, run.now, attempt.high_water, staging_dir)
        table.move_in(batch.new_folder, attempt.tag, batch.latest)
        attempt.rows_ingested, attempt.rows_skipped = (
            batch.new_count,
            batch.skipped_count,
        )
        rejected_df = invalid_df.unionByName(batch.rejected.select(*BAD_FILE.names))
        write_result = loads.load_quarantine(
            warehouse.quarantine, rejected_df, run.run_id, now
        )
        attempt.rows_rejected = write_result.row_count
    return attempt
