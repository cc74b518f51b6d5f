"""Reprocess quarantined rows after manual correction."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.reasons import reasons_to_list
from tallygate.functions.times import time_literal
from tallygate.operators import validation
from tallygate.operators.conform import to_storage_types, parse
from tallygate.operators.keys import find_existing_keys
from tallygate.operators.merge import rows_to_insert, with_loaded_at, with_month
from tallygate.operators.rules import REASONS, split, tag
from tallygate.operators.validation import DEFAULT_LIMITS, Limits
from tallygate.plans.branches import run_branches
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import COUNT, TEXT, TEXT_LIST, TRANSACTIONS, schema
from tallygate.sources.workspace import materialize

log = logging.getLogger(__name__)

STILL_FAILING_TABLE = schema(
    entry_id=COUNT, transaction_id=TEXT, failure_reasons=TEXT_LIST
)


@dataclass(frozen=True)
class ReplayResult:
    """The rows a replay loaded, each with its ``entry_id``, and the entries that still fail."""

    loaded: DataFrame
    still_failing: DataFrame


def apply_fixes(entries: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the latest fix to each field of each entry and add a ``fields_fixed`` count.

    A null value clears the field. Fixes for unknown entries or columns are ignored.
    """

    def get_latest_fix(name: str) -> Column:
        fix_id = F.when(F.col("column_name") == name, F.col("fix_id"))
        return F.max_by(F.struct("new_value"), fix_id).alias(f"_{name}_fix")

    def get_corrected_value(name: str) -> Column:
        original_value = F.struct(F.col(name).alias("new_value"))
        return F.coalesce(f"_{name}_fix", original_value)["new_value"]

    column_names = TRANSACTIONS.names
    latest_fixes = fixes.groupBy("entry_id").agg(*map(get_latest_fix, column_names))
    fixed_count = sum(
        F.col(f"_{name}_fix").isNotNull().cast("int") for name in column_names
    )
    return (
        entries.join(latest_fixes, "entry_id", "left")
        .withColumns({name: get_corrected_value(name) for name in column_names})
        .select(*entries.columns, fixed_count.alias("fields_fixed"))
    )


def replay_quarantine(
    warehouse: Warehouse,
    fixes: DataFrame | None,
    now: datetime,
    limits: Limits = DEFAULT_LIMITS,
    run_id: str | None = None,
) -> ReplayResult:
    """Revalidate corrected quarantine entries, for one run or all, and load those that now pass.

    The high-water mark is ignored, since these rows nearly always predate it. The earliest valid
    entry for each id is loaded unless the id is already stored, so replays are idempotent.
    The quarantine table is not modified, and the ``still_failing`` table is overwritten.
    """
    entries = warehouse.quarantine.read()
    if run_id is not None:
        entries = entries.filter(F.col("dag_run_id") == run_id)
    if fixes is None:
        entries = entries.withColumn("fields_fixed", F.lit(0))
    else:
        entries = materialize(apply_fixes(entries, fixes))
    rules = [
        validation.critical_fields_rule(),
        *validation.value_rules(time_literal(now), limits),
        *validation.storage_rules(),
    ]
    valid_df, invalid_df = split(tag(parse(entries, TRANSACTIONS), rules))
    target = warehouse.transactions
    key = TRANSACTIONS.key
    report_table = warehouse.table("still_failing", STILL_FAILING_TABLE)

    def load_valid_entries() -> DataFrame:
        typed_df = to_storage_types(valid_df, TRANSACTIONS)
        existing_keys = find_existing_keys(target.keys(key), entries, key)
        new_df = materialize(rows_to_insert(typed_df, existing_keys, key, ["entry_id"]))
        write_result = target.append(
            with_month(with_loaded_at(new_df, now)), by_month=True
        )
        log.info("replay loaded %d transactions", write_result.row_count)
        return target.read(write_result.parts).join(
            new_df.select(key, "entry_id", "fields_fixed"), key
        )

    def write_failure_report() -> DataFrame:
        write_result = report_table.replace(
            invalid_df.withColumn(REASONS, reasons_to_list(F.col(REASONS)))
        )
        log.info("%d entries still fail", write_result.row_count)
        return report_table.read()

    return ReplayResult(
        *run_branches(warehouse.spark, load_valid_entries, write_failure_report)
    )
