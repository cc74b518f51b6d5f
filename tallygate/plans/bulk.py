"""Bulk loads that enforce only table constraints, without business rules or a high-water mark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallygate.functions.times import time_literal
from tallygate.operators.conform import (
    validate_constraints,
    prepare_for_staging,
    split_staged,
)
from tallygate.operators.keys import deduplicate_new_rows
from tallygate.operators.merge import with_loaded_at, with_partition_month
from tallygate.plans.audit import Run
from tallygate.plans.branches import run_branches
from tallygate.plans.loads import load_quarantine
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import TRANSACTIONS
from tallygate.sources.table import WriteResult
from tallygate.sources.workspace import materialize, temporary_results

KEY = TRANSACTIONS.key


def staged_load(warehouse: Warehouse, feed: DataFrame, run: Run) -> WriteResult:
    """Write a feed to a staging table, then insert the first valid row for each new id.

    The staging table is dropped afterwards. Rows that violate table constraints are quarantined.
    """
    target = warehouse.transactions

    def insert_new_rows(staged_df: DataFrame) -> WriteResult:
        new_df = deduplicate_new_rows(staged_df, KEY, "line_id", target.keys(KEY))
        return target.append(with_partition_month(new_df), run.run_id, by_month=True)

    return _load_via_staging(warehouse, feed, run, insert_new_rows)


def full_refresh(warehouse: Warehouse, feed: DataFrame, run: Run) -> WriteResult:
    """Atomically overwrite the transactions table with the first valid row for each id."""

    def overwrite_table(staged_df: DataFrame) -> WriteResult:
        deduplicated_df = with_partition_month(
            deduplicate_new_rows(staged_df, KEY, "line_id")
        )
        return warehouse.transactions.replace(
            deduplicated_df, run.run_id, by_month=True
        )

    return _load_via_staging(warehouse, feed, run, overwrite_table)


def _load_via_staging(
    warehouse: Warehouse,
    feed: DataFrame,
    run: Run,
    load: Callable[[DataFrame], WriteResult],
) -> WriteResult:
    """Parse and stage the feed once, then load valid rows and quarantine invalid ones as text."""
    typed_df = with_loaded_at(
        prepare_for_staging(validate_constraints(feed, TRANSACTIONS), TRANSACTIONS),
        run.now,
    )
    with temporary_results(warehouse.spark):
        staged_df = materialize(
            typed_df.select(*warehouse.transactions.schema.names, "rejected")
        )
        valid_df, invalid_df = split_staged(staged_df, TRANSACTIONS)
        write_result, _ = run_branches(
            warehouse.spark,
            lambda: load(valid_df),
            lambda: load_quarantine(
                warehouse.quarantine, invalid_df, run.run_id, time_literal(run.now)
            ),
        )
    return write_result
