"""Reconciliation queries across the feeds, the warehouse tables and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.times import time_literal
from tallygate.queries.dataset import AS_OF, SEED, Dataset, to_output
from tallygate.reports import accounts, profiling, quarantine, reconciliation, runs

SAMPLE_PER_REASON = 20


def reconcile_feed_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed rows and amounts by outcome: loaded, quarantined, already stored or late."""
    data = Dataset(spark, data_dir)
    feed = data["transaction_feed"]
    stored = data["stored_transactions"]
    return to_output(reconciliation.feed_outcomes(feed, stored, time_literal(AS_OF)))


def high_water_mark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid transactions that arrive behind the high-water mark and daily runs never load."""
    data = Dataset(spark, data_dir)
    feed = data["transaction_feed"]
    stored = data["stored_transactions"]
    return reconciliation.lost_behind_the_mark(feed, stored)


def resent_transaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent transactions that differ from the stored row. The load ignores these changes."""
    data = Dataset(spark, data_dir)
    feed = data["transaction_feed"]
    stored = data["stored_transactions"]
    return to_output(reconciliation.resent_changes(feed, stored))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate ID and whether its rows conflict."""
    return profiling.id_conflicts(Dataset(spark, data_dir)["transaction_feed"])


def ignored_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account master fields that are stale because upserts only update balances."""
    data = Dataset(spark, data_dir)
    return accounts.ignored_changes(data["account_feed"], data["stored_accounts"])


def account_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table of reported account balances, which upserts would overwrite."""
    data = Dataset(spark, data_dir)
    history_table = data.sandbox().table(
        "account_balance_history", accounts.BALANCE_HISTORY
    )
    history_table.replace(accounts.balance_history(data["account_feed"]))
    return to_output(history_table.read())


def account_master_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose stored transactions are inconsistent with the account master."""
    data = Dataset(spark, data_dir)
    return accounts.master_mismatches(
        data["stored_transactions"], data["stored_accounts"]
    )


def link_account_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared customer IDs or bank account numbers."""
    data = Dataset(spark, data_dir)
    return accounts.identity_groups(data["stored_accounts"], data["account_feed"])


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past runs whose audit counts differ from the number of rows they wrote."""
    return runs.audit_count_mismatches(_recounted_runs(Dataset(spark, data_dir)))


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's logged status with the status and note expected from its actual output."""
    return runs.expected_status(_recounted_runs(Dataset(spark, data_dir)))


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs and load delays per business day, including missed and failed days."""
    data = Dataset(spark, data_dir)
    return to_output(runs.calendar(data["load_runs"], data["stored_transactions"]))


def quarantine_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections per rule and day, and how often each rule was the only failure reason."""
    return quarantine.reason_trend(Dataset(spark, data_dir)["stored_quarantine"])


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quarantined transactions that were never loaded into the target table."""
    data = Dataset(spark, data_dir)
    quarantined = data["stored_quarantine"]
    fixes = data["quarantine_fixes"]
    return quarantine.backlog(
        quarantined, fixes, data["stored_transactions"], AS_OF.date()
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 20 quarantined rows per failure reason for manual review."""
    quarantined = Dataset(spark, data_dir)["stored_quarantine"]
    return quarantine.review_sample(quarantined, SAMPLE_PER_REASON, SEED)


def _recounted_runs(data: Dataset) -> DataFrame:
    return runs.recount(
        data["load_runs"], data["stored_transactions"], data["stored_quarantine"]
    )
