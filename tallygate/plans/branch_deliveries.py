"""Ingest branch deliveries from raw CSV lines and track the outcome of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygate.operators.joins import skew_join
from tallygate.operators.keys import find_existing_keys
from tallygate.plans.audit import Attempt, Run, audited
from tallygate.plans.branches import run_branches
from tallygate.plans.ingest import DEFAULT_POLICY, Policy, load_feeds
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import ACCOUNTS, TRANSACTIONS
from tallygate.sources.deliveries import (
    REQUIRED_FILES,
    file_headers,
    materialize_records,
    split_records,
)
from tallygate.sources.workspace import materialize


def ingest_deliveries(
    warehouse: Warehouse, lines: DataFrame, run: Run, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Ingest all complete deliveries as one batch and return each transaction record's outcome.

    Deliveries missing a required file are skipped. Malformed records are stored verbatim in
    ``malformed_records``. Returns ``line_id``, ``delivery``, ``outcome`` and, for loaded records,
    the ``stored`` row.
    """
    existing_keys = warehouse.transactions.keys(TRANSACTIONS.key)
    is_malformed = F.col("is_malformed")
    is_complete = F.col("files") == len(REQUIRED_FILES)
    with audited(warehouse, run) as attempt:
        headers = file_headers(lines.filter(F.col("file_name").isin(*REQUIRED_FILES)))
        file_count = F.count("*").over(Window.partitionBy("delivery"))
        headers = materialize(headers.withColumn("files", file_count))
        transactions, accounts = run_branches(
            warehouse.spark,
            lambda: materialize_records(
                lines, TRANSACTIONS, headers.filter(is_complete)
            ),
            lambda: materialize_records(lines, ACCOUNTS, headers.filter(is_complete)),
        )
        malformed_df = transactions.unionByName(
            accounts, allowMissingColumns=True
        ).filter(is_malformed)
        readers = (
            lambda: transactions.filter(~is_malformed),
            lambda: accounts.filter(~is_malformed),
        )
        run_branches(
            warehouse.spark,
            lambda: load_feeds(warehouse, attempt, *readers, policy),
            lambda: warehouse.malformed_records.put(malformed_df, run.run_id),
        )

    is_transactions_file = F.col("file_name") == TRANSACTIONS.file_name
    incomplete_df = split_records(
        lines.filter(is_transactions_file), headers.filter(~is_complete)
    )
    outcomes = _resolve_record_outcomes(
        warehouse, attempt, transactions.filter(~is_malformed), existing_keys
    )
    for outcome, records in [
        ("incomplete_delivery", incomplete_df),
        ("malformed", transactions.filter(is_malformed)),
    ]:
        unprocessed_df = records.select(
            "line_id", "delivery", F.lit(outcome).alias("outcome")
        )
        outcomes = outcomes.unionByName(unprocessed_df, allowMissingColumns=True)
    return outcomes


def _resolve_record_outcomes(
    warehouse: Warehouse, attempt: Attempt, records: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Join well-formed records to loaded and quarantined rows. Unmatched records were skipped."""
    table = warehouse.transactions
    quarantine = warehouse.quarantine
    loaded_df = table.read(table.tagged(attempt.tag)).select(
        "line_id",
        F.lit("loaded").alias("written"),
        F.struct(*TRANSACTIONS.names).alias("stored"),
    )
    quarantined_df = quarantine.read(quarantine.tagged(attempt.run.run_id)).select(
        "line_id", F.lit("quarantined").alias("written")
    )
    record_keys = records.select("line_id", "delivery", "transaction_id")
    stored_ids = find_existing_keys(existing_keys, record_keys, "transaction_id")
    already_stored_df = materialize(stored_ids).withColumn(
        "known", F.lit("already_stored")
    )
    outcome = F.coalesce("written", "known", F.lit("late"))
    return (
        skew_join(
            record_keys, already_stored_df, ["transaction_id"], spread_by="line_id"
        )
        .join(
            loaded_df.unionByName(quarantined_df, allowMissingColumns=True),
            "line_id",
            "left",
        )
        .select("line_id", "delivery", outcome.alias("outcome"), "stored")
    )
