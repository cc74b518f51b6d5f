"""Read a data directory of input feeds and a warehouse snapshot, stored as ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tallygate import schemas
from tallygate.operators.sizing import repartition_small_scan
from tallygate.plans.audit import Run
from tallygate.plans.branches import run_branches
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import ACCOUNTS, COUNT, DATE, TEXT, TRANSACTIONS, schema
from tallygate.sources.delimited import write_csv
from tallygate.sources.profiles import PROFILES_SCHEMA
from tallygate.sources.workspace import new_folder

# The run that ingests an entire feed as one batch, and the seed for all random generation.
AS_OF = datetime(2024, 2, 1)
BATCH_RUN = Run(f"manual__{AS_OF.date().isoformat()}", AS_OF)
SEED = 42


def _without_lineage(table_schema: StructType) -> StructType:
    return StructType([field for field in table_schema if field.name != "line_id"])


TABLES = {
    "transaction_feed": schema(
        line_id=COUNT, batch_date=DATE, **TRANSACTIONS.text_types
    ),
    "account_feed": schema(line_id=COUNT, batch_date=DATE, **ACCOUNTS.text_types),
    "source_lines": schemas.DELIVERED_LINES,
    "stored_transactions": _without_lineage(schemas.TRANSACTIONS_TABLE),
    "stored_accounts": _without_lineage(schemas.ACCOUNTS_TABLE),
    "stored_quarantine": _without_lineage(schemas.QUARANTINE_TABLE),
    "load_runs": schemas.RUN_SUMMARY,
    "quarantine_fixes": schemas.QUARANTINE_FIXES,
    "merchant_profiles": PROFILES_SCHEMA,
}

_SNAPSHOTS = {
    "transactions": "stored_transactions",
    "accounts": "stored_accounts",
    "quarantine": "stored_quarantine",
    "runs": "load_runs",
}


@dataclass(frozen=True)
class Dataset:
    """The tables in a data directory, read by name, e.g. ``data["account_feed"]``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    def sandbox(self, *tables: str) -> Warehouse:
        """Create a warehouse with the given tables as zero-copy clones of the snapshot."""
        warehouse = Warehouse(self.spark, new_folder(self.spark, "warehouse"))
        for name in tables:
            getattr(warehouse, name).adopt(self.path(_SNAPSHOTS[name]))
        return warehouse

    def export_feeds(self) -> list[str]:
        """Export the raw transaction and account feeds as CSV and return both paths."""

        def export_feed(feed: str) -> str:
            feed_df = repartition_small_scan(self[feed].drop("batch_date"), "line_id")
            return write_csv(feed_df, new_folder(self.spark, feed)).path

        feeds = ("transaction_feed", "account_feed")
        return run_branches(self.spark, *[partial(export_feed, feed) for feed in feeds])


def to_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (or all) and cast decimals to double. Amounts are exact until here."""
    df = df.select(*columns) if columns else df
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def union_by_target(columns: list[str], **targets: DataFrame) -> DataFrame:
    """Union several tables into one DataFrame with ``target``, ``record_key`` and ``columns``.

    Columns are matched by position: each input must have its key first, followed by ``columns``.
    """
    labeled_dfs = [
        df.toDF("record_key", *columns).select(
            F.lit(target).alias("target"), F.col("record_key").cast(TEXT), *columns
        )
        for target, df in targets.items()
    ]
    return reduce(DataFrame.union, labeled_dfs)
