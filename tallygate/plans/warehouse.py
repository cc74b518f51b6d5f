"""Warehouse tables maintained by ingestion, stored under a single root folder."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallygate import schemas
from tallygate.sources.files import Location
from tallygate.sources.table import Table


class Warehouse:
    """Tables whose state is loaded from disk on first use. A new folder is an empty warehouse."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.location = Location(spark, folder)
        self.transactions = self.table(
            "transactions", schemas.TRANSACTIONS_TABLE, tracked="transaction_date"
        )
        self.accounts = self.table("accounts", schemas.ACCOUNTS_TABLE)
        self.quarantine = self.table(
            "quarantine", schemas.QUARANTINE_TABLE, tracked="entry_id"
        )
        self.rejected_accounts = self.table(
            "rejected_accounts", schemas.REJECTED_ACCOUNTS_TABLE
        )
        self.malformed_records = self.table(
            "malformed_records", schemas.DELIVERED_LINES
        )
        self.runs = self.table("runs", schemas.RUNS_TABLE, tracked="run_id")

    @property
    def folder(self) -> str:
        return self.location.path

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return (self.location / name).path

    def table(self, name: str, schema: StructType, tracked: str | None = None) -> Table:
        """Return a handle to a table in this warehouse, such as a job-specific table."""
        return Table(self.spark, self.path(name), schema, tracked)

    def reopen(self) -> Warehouse:
        """Return a new instance of this warehouse that reloads its state from disk."""
        return Warehouse(self.spark, self.folder)
