"""End-to-end ingestion queries."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.parsing import read_text
from tallygate.plans.branch_deliveries import ingest_deliveries
from tallygate.plans.ingest import ingest, ingest_days, ingest_files
from tallygate.queries.dataset import BATCH_RUN, Dataset, union_by_target, to_output
from tallygate.schemas import DATE, RUN_SUMMARY

_ROW_COUNTS = ("rows_ingested", "rows_skipped", "rows_rejected")


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingestion from two CSV files and return one row per record written to any table."""
    dataset = Dataset(spark, data_dir)
    sandbox = dataset.sandbox("transactions", "accounts", "quarantine", "runs")
    ingest_files(
        spark,
        *dataset.export_feeds(),
        sandbox.folder,
        BATCH_RUN,
        order_column="line_id",
    )
    warehouse = sandbox.reopen()
    loaded_df = warehouse.transactions.written()
    quarantined_df = warehouse.quarantine.written()
    quarantined_df = quarantined_df.filter(F.col("dag_run_id") == BATCH_RUN.run_id)
    upserted_df = warehouse.accounts.read().filter(F.col("line_id").isNotNull())
    written_df = union_by_target(
        ["figure", "detail"],
        transactions=loaded_df.select("transaction_id", "amount", "status"),
        quarantine=quarantined_df.select(
            "line_id", F.lit(None), read_text(F.col("transaction_id"))
        ),
        accounts=upserted_df.select("account_id", "balance", "account_type"),
        runs=warehouse.runs.written().select("run_id", "rows_ingested", "status"),
    )
    return to_output(written_df)


def ingest_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the branches' raw CSV lines and return the outcome of each transaction record."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("transactions", "accounts")
    outcomes_df = ingest_deliveries(warehouse, dataset["source_lines"], BATCH_RUN)
    stored_cols = [f"stored.{name}" for name in ("transaction_id", "amount", "status")]
    return to_output(outcomes_df, "line_id", "delivery", "outcome", *stored_cols)


def ingest_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery day into one warehouse; return each run's starting watermark and results."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("transactions", "accounts")
    ingest_days(warehouse, dataset["transaction_feed"], dataset["account_feed"])
    batch_date = F.col("started_at").cast(DATE).alias("batch_date")
    audit_df = warehouse.runs.read()
    return audit_df.select(
        batch_date, "high_water", *_ROW_COUNTS, "accounts_upserted", "status"
    )


def ingest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit counts and table row counts after a run, its retry and a rerun with a new id."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("transactions")
    attempt_dfs = []
    for run in (
        BATCH_RUN,
        BATCH_RUN,
        replace(BATCH_RUN, run_id=f"{BATCH_RUN.run_id}_again"),
    ):
        attempt = ingest(warehouse, dataset["transaction_feed"], None, run)
        audit_df = warehouse.runs.read(warehouse.runs.tagged(attempt.tag))
        attempt_dfs.append(
            audit_df.select(
                F.lit(len(attempt_dfs) + 1).alias("attempt"),
                "rows_ingested",
                "rows_rejected",
                _row_count(warehouse.transactions.read()).alias("transaction_rows"),
                _row_count(warehouse.quarantine.read()).alias("quarantine_rows"),
                _row_count(warehouse.runs.read()).alias("audit_rows"),
            )
        )
    return reduce(DataFrame.union, attempt_dfs)


def log_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one ingestion and return the updated audit log."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("transactions", "runs")
    ingest(warehouse, dataset["transaction_feed"], None, BATCH_RUN)
    return warehouse.runs.read().select(*RUN_SUMMARY.names)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with a run's actual upserted, inserted, skipped and quarantined row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("transactions", "accounts")
    ingest(warehouse, dataset["transaction_feed"], dataset["account_feed"], BATCH_RUN)
    return warehouse.runs.read().select("accounts_upserted", *_ROW_COUNTS)


def _row_count(rows: DataFrame) -> Column:
    return rows.agg(F.count("*")).scalar()
