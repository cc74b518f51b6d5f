"""Balance and posting queries over the stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.queries.dataset import Dataset, to_output
from tallygate.reports import ledger
from tallygate.reports.posting_order import posting_order


def transactions_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of transactions, and their floored mean per account."""
    data = Dataset(spark, data_dir)
    return ledger.transactions_per_account(
        data["stored_transactions"], data["stored_accounts"]
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running balance after every transaction."""
    data = Dataset(spark, data_dir)
    balances_df = ledger.running_balances(
        data["stored_transactions"], data["stored_accounts"]
    )
    value_columns = ("sequence_no", "signed_amount", "running_balance")
    return to_output(balances_df, "transaction_id", "account_id", *value_columns)


def monthly_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly control totals per account, forward-filling balances for inactive months."""
    data = Dataset(spark, data_dir)
    return to_output(
        ledger.monthly_balances(data["stored_transactions"], data["stored_accounts"])
    )


def overdrawn_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which an account was overdrawn beyond its credit limit."""
    data = Dataset(spark, data_dir)
    return to_output(
        ledger.overdrawn_spells(data["stored_transactions"], data["stored_accounts"])
    )


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaks in bank-reported balances that indicate missing or out-of-order transactions."""
    return to_output(
        ledger.continuity_breaks(Dataset(spark, data_dir)["stored_transactions"])
    )


def suspected_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments, reposted with a new ID within one minute."""
    return to_output(
        ledger.double_postings(Dataset(spark, data_dir)["stored_transactions"])
    )


def recover_posting_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each transaction's position in the posting order from bank-reported balances."""
    return posting_order(Dataset(spark, data_dir)["stored_transactions"])
