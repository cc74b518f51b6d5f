"""Streaming jobs that load landing zone files into the warehouse."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.times import scheduled_time_column
from tallygate.operators.conform import (
    validate_constraints,
    prepare_for_staging,
    split_staged,
)
from tallygate.operators.merge import with_partition_month
from tallygate.plans import loads
from tallygate.plans.audit import Run, audited
from tallygate.plans.branches import run_branches
from tallygate.plans.ingest import (
    DEFAULT_POLICY,
    Policy,
    ingest_days,
    load_feeds,
    read_source,
)
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import ACCOUNTS, TRANSACTIONS, Layout
from tallygate.streaming.landing import (
    STREAM_ORDER,
    Landing,
    get_checkpoint_path,
    drain,
    process_available_feeds,
    deduplicate_batch,
    union_streams,
)

_LANDED_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary, batch_date date"


def ingest_new_files(
    landing: Landing, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> None:
    """Run a full, audited ingest for each batch date that arrived since the last call.

    A replayed batch reuses its run IDs, so each of its runs is an idempotent retry.
    """

    def process_batch(feed_dfs: list[DataFrame], batch_tag: str) -> None:
        ingest_days(warehouse, *feed_dfs, policy, run_prefix=batch_tag)

    process_available_feeds(
        landing,
        [TRANSACTIONS, ACCOUNTS],
        get_checkpoint_path(warehouse, "ingest"),
        process_batch,
    )


def ingest_new_csv_files(
    landing: Landing, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> None:
    """Ingest CSV files like ``ingest_new_files``, mapping columns by each file's own header.

    The stream only lists the files. They are read within each date's run, so failures are audited.
    """
    layouts = (TRANSACTIONS, ACCOUNTS)

    def stream_file_paths(layout: Layout) -> DataFrame:
        reader = landing.spark.readStream.format("binaryFile").schema(
            _LANDED_FILE_SCHEMA
        )
        return landing.load(reader, layout).select("path", "batch_date")

    def process_batch(files_df: DataFrame, batch_tag: str) -> None:
        paths_by_date = defaultdict(lambda: defaultdict(list))
        for file in files_df.collect():
            paths_by_date[file.batch_date][file.feed].append(file.path)
        for batch_date, paths_by_feed in sorted(paths_by_date.items()):
            run = Run.scheduled(batch_date, batch_tag)
            readers = [
                partial(read_source, warehouse, run, layout, paths_by_feed[layout.name])
                for layout in layouts
            ]
            with audited(warehouse, run) as attempt:
                load_feeds(warehouse, attempt, *readers, policy)

    file_stream_df = union_streams(
        **{layout.name: stream_file_paths(layout) for layout in layouts}
    )
    drain(file_stream_df, get_checkpoint_path(warehouse, "ingest_csv"), process_batch)


def insert_new_transactions(landing: Landing, warehouse: Warehouse) -> None:
    """Insert the first valid row per transaction ID, however late, and quarantine invalid rows.

    The target table itself serves as the deduplication state.
    """
    table = warehouse.transactions
    load_time = scheduled_time_column(F.col("batch_date"))

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        valid_df, invalid_df = split_staged(batch_df, TRANSACTIONS)
        new_df = deduplicate_batch(
            valid_df, TRANSACTIONS.key, table.keys(TRANSACTIONS.key)
        )
        inserts_df = with_partition_month(new_df.withColumn("loaded_at", load_time))
        run_branches(
            warehouse.spark,
            lambda: table.append(inserts_df, batch_tag, by_month=True),
            lambda: loads.load_quarantine(
                warehouse.quarantine, invalid_df, batch_tag, load_time
            ),
        )

    staged_df = prepare_for_staging(
        validate_constraints(landing.stream(TRANSACTIONS), TRANSACTIONS), TRANSACTIONS
    )
    drain(
        staged_df, get_checkpoint_path(warehouse, "insert_transactions"), process_batch
    )


def upsert_new_accounts(landing: Landing, warehouse: Warehouse) -> None:
    """Upsert new account files into the account master, ordered by batch date and line ID."""
    load_time = scheduled_time_column(F.col("batch_date"))

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        loads.upsert_accounts(warehouse, batch_df, batch_tag, load_time, STREAM_ORDER)

    drain(
        landing.stream(ACCOUNTS),
        get_checkpoint_path(warehouse, "upsert_accounts"),
        process_batch,
    )
