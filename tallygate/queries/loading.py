"""Queries for individual load steps and table repair jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.parsing import read_text
from tallygate.functions.reasons import join_codes
from tallygate.functions.times import month_start, time_literal
from tallygate.operators import merge
from tallygate.operators.conform import (
    to_storage_types,
    conform_to_layout,
    select_valid_rows,
)
from tallygate.operators.keys import find_existing_keys
from tallygate.operators.rules import REASONS, split
from tallygate.operators.validation import validate
from tallygate.plans import bulk, loads, maintenance, replay, rollback, split_files
from tallygate.queries.dataset import (
    AS_OF,
    BATCH_RUN,
    Dataset,
    union_by_target,
    to_output,
)
from tallygate.schemas import TEXT, TRANSACTIONS
from tallygate.sources.database import DatabaseTable, private_database
from tallygate.sources.table import Table
from tallygate.sources.workspace import materialize, new_folder

FIRST_FAULTY_DAY = date(2023, 11, 1)

_IDENTITY = ("transaction_id", "account_id", "transaction_date", "amount")


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account feed and return the updated accounts table."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("accounts")
    loads.upsert_accounts(
        warehouse, data["account_feed"], BATCH_RUN.run_id, time_literal(AS_OF)
    )
    return to_output(warehouse.accounts.read().drop("line_id"))


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load valid feed rows and return the updated transactions table."""
    data = Dataset(spark, data_dir)
    table = data.sandbox("transactions").transactions
    loads.load_transactions(table, data["transaction_feed"], AS_OF)
    return to_output(table.read().drop("line_id"))


def backfill_late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill valid late-arriving rows behind the high-water mark and return those written."""
    data = Dataset(spark, data_dir)
    table = data.sandbox("transactions").transactions
    loads.backfill(table, data["transaction_feed"], AS_OF)
    return to_output(table.written(), *_IDENTITY, "status", "loaded_at")


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows and return the new entries."""
    data = Dataset(spark, data_dir)
    table = data.sandbox("quarantine").quarantine
    now = time_literal(AS_OF)
    _, invalid_df = split(validate(data["transaction_feed"], now))
    entries_df = materialize(invalid_df.select("line_id", *TRANSACTIONS.names, REASONS))
    write_result = loads.load_quarantine(table, entries_df, BATCH_RUN.run_id, now)
    return table.read(write_result.parts).select(
        "line_id",
        *[
            read_text(F.col(n)).alias(n)
            for n in ("transaction_id", "transaction_date", "amount")
        ],
        join_codes(F.col(REASONS)).alias(REASONS),
        "quarantined_at",
        "dag_run_id",
    )


def load_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and invalid files, load each and return the rows added."""
    data = Dataset(spark, data_dir)
    folder = new_folder(spark, "split")
    warehouse = data.sandbox("transactions", "quarantine")
    split_files.split_to_files(data["transaction_feed"], folder, AS_OF)
    split_files.load_good_file(warehouse.transactions, folder, AS_OF)
    split_files.load_bad_file(warehouse.quarantine, folder, BATCH_RUN)
    output_columns = ["account_number", "amount", "description", "status"]
    string_columns = [read_text(F.col(name).cast(TEXT)) for name in output_columns]
    loaded_df = warehouse.transactions.written()
    quarantined_df = warehouse.quarantine.written()
    quarantined_df = quarantined_df.filter(F.col("dag_run_id") == BATCH_RUN.run_id)
    return union_by_target(
        [*output_columns, REASONS],
        transactions=loaded_df.select("transaction_id", *string_columns, F.lit(None)),
        quarantine=quarantined_df.select(
            "line_id", *string_columns, join_codes(F.col(REASONS))
        ),
    )


def rollback_runs(
    spark: SparkSession, data_dir: str, since: date = FIRST_FAULTY_DAY
) -> DataFrame:
    """Roll back runs on or after ``since`` and return each row's rolled-back run ID, if any."""
    warehouse = Dataset(spark, data_dir).sandbox("transactions", "quarantine", "runs")
    rollback.roll_back(warehouse, F.col("run_date") >= since)

    def get_rollback_status(table: Table, key: str) -> DataFrame:
        archived_df = (
            rollback.get_rollback_archive(table)
            .read()
            .select(key, rollback.ROLLBACK_RUN_ID_COLUMN)
        )
        return archived_df.union(table.read().select(key, F.lit(None)))

    return union_by_target(
        [rollback.ROLLBACK_RUN_ID_COLUMN],
        transactions=get_rollback_status(warehouse.transactions, TRANSACTIONS.key),
        quarantine=get_rollback_status(warehouse.quarantine, "entry_id"),
    ).withColumn(
        "high_water", time_literal(loads.high_water_mark(warehouse.transactions))
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined transactions with manual fixes applied and return those that load."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("transactions", "quarantine")
    loaded_df = replay.replay_quarantine(
        warehouse, data["quarantine_fixes"], AS_OF
    ).loaded
    detail_columns = (*_IDENTITY[1:], "transaction_type", "status")
    return to_output(
        loaded_df, "transaction_id", "entry_id", *detail_columns, "fields_fixed"
    )


def staged_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the feed through a staging table and return the updated transactions table."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("transactions")
    bulk.staged_load(warehouse, data["transaction_feed"], BATCH_RUN)
    transactions_df = warehouse.transactions.read().withColumn(
        "is_new", F.col("line_id").isNotNull()
    )
    return to_output(
        transactions_df, *_IDENTITY, "transaction_type", "status", "is_new"
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the transactions table from the feed and return its monthly totals."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("transactions")
    bulk.full_refresh(warehouse, data["transaction_feed"], BATCH_RUN)
    month = month_start(F.col("transaction_date")).alias("month_start")
    grouped_by_month = warehouse.transactions.read().groupBy(month)
    return to_output(
        grouped_by_month.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("account_id").alias("account_count"),
            F.sum("amount").alias("amount_total"),
            F.max("transaction_date").alias("latest_transaction"),
        )
    )


def batched_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch insert schema-valid feed rows into a process-local database and read them back."""
    valid_df = materialize(
        select_valid_rows(Dataset(spark, data_dir)["transaction_feed"], TRANSACTIONS)
    )
    id_columns = ("transaction_id", "account_id", "account_number")
    payment_columns = (
        "transaction_date",
        "amount",
        "transaction_type",
        "merchant_name",
        "status",
    )
    with private_database(spark) as database:
        table = DatabaseTable(database, "transactions", TRANSACTIONS)
        table.create()
        table.insert_in_pages(valid_df)
        return materialize(to_output(table.read(), *id_columns, *payment_columns))


def merge_pending_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge status updates from the feed and return all originally pending transactions."""
    data = Dataset(spark, data_dir)
    table = data.sandbox("transactions").transactions
    maintenance.settle_pending(table, data["transaction_feed"], AS_OF)
    transactions_df = table.read().withColumnRenamed("line_id", "decided_by")
    originally_pending_df = transactions_df.filter(
        (F.col("status") == "PENDING") | F.col("decided_by").isNotNull()
    )
    return to_output(
        originally_pending_df,
        "transaction_id",
        "amount",
        "status",
        "loaded_at",
        "decided_by",
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the high-water mark for the next incremental load."""
    return merge.high_water(Dataset(spark, data_dir)["stored_transactions"])


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed rows dated after the high-water mark."""
    data = Dataset(spark, data_dir)
    high_water = merge.high_water(data["stored_transactions"]).scalar()
    valid_df, _ = split(validate(data["transaction_feed"], time_literal(AS_OF)))
    return to_output(
        to_storage_types(valid_df, TRANSACTIONS).filter(
            merge.is_after_high_water_mark(high_water)
        ),
        "line_id",
        *_IDENTITY,
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first schema-valid feed row for each transaction ID not already stored."""
    data = Dataset(spark, data_dir)
    valid_df = select_valid_rows(data["transaction_feed"], TRANSACTIONS).select(
        "line_id", *_IDENTITY
    )
    stored_keys = data.sandbox("transactions").transactions.keys(TRANSACTIONS.key)
    matched_keys = find_existing_keys(
        stored_keys, data["transaction_feed"], TRANSACTIONS.key
    )
    new_df = merge.rows_to_insert(valid_df, matched_keys, TRANSACTIONS.key, ["line_id"])
    return to_output(new_df, *valid_df.columns)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all feed rows to the table schema. Values that do not parse or fit become null."""
    conformed_df = conform_to_layout(
        Dataset(spark, data_dir)["transaction_feed"], TRANSACTIONS
    )
    return to_output(
        merge.with_loaded_at(conformed_df, AS_OF),
        "line_id",
        *TRANSACTIONS.names,
        "loaded_at",
    )


def stamp_load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add audit columns: load time for valid rows, quarantine time and run ID for invalid rows."""
    now = time_literal(AS_OF)
    valid_df, invalid_df = split(
        validate(Dataset(spark, data_dir)["transaction_feed"], now)
    )
    loaded_df = merge.with_loaded_at(valid_df.select("line_id"), AS_OF)
    quarantined_df = loads.to_quarantine_entries(
        invalid_df.select("line_id", REASONS), BATCH_RUN.run_id, now
    ).drop(REASONS)
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
