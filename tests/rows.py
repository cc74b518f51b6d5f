"""Builders for test feeds. Every field defaults to a valid value unless a test overrides it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallygate.plans.audit import Run
from tallygate.queries.dataset import TABLES
from tallygate.sources.small import create_small_dataframe

NOW = datetime(2024, 2, 1)
RUN = Run("first", NOW)

# Synthetic test data.
TRANSACTION = {
    "batch_date": date(2024, 1, 31),
    "transaction_id": "T01",
    "account_id": "A1",
    "bsb": "012-345",
    "account_number": "0001234567",
    "transaction_date": "2024-01-10 09:00:00",
    "amount": "10.00",
    "transaction_type": "DEBIT",
    "merchant_name": "Corner Grocer",
    "merchant_category": "Supermarkets",
    "merchant_state": "NSW",
    "description": "Corner Grocer - EFTPOS",
    "balance_after": "990.00",
    "channel": "EFTPOS",
    "status": "SETTLED",
}
DEFAULT_ACCOUNT = {
    "batch_date": date(2024, 1, 31),
    "account_id": "A1",
    "customer_id": "CUS00000001",
    "bsb": "012-345",
    "account_number": "0001234567",
    "account_type": "SAVINGS",
    "open_date": "2021-03-04",
    "balance": "1000.00",
    "credit_limit": None,
}


def txn(
    transaction_id: str | None,
    timestamp: str | None = "2024-01-10 09:00:00",
    **overrides,
) -> dict:
    return {
        **TRANSACTION,
        "transaction_id": transaction_id,
        "transaction_date": timestamp,
        **overrides,
    }


def account(account_id: str | None, **overrides) -> dict:
    return {**DEFAULT_ACCOUNT, "account_id": account_id, **overrides}


def transaction_feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_feed(spark, "transaction_feed", rows)


def account_feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_feed(spark, "account_feed", rows)


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values as a sorted list, with nulls last."""
    return sorted(
        df.select(name).toArrow().column(0).to_pylist(), key=lambda v: (v is None, v)
    )


def collect_by_key(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Map each unique key to its column value, or to a tuple if several columns are given."""
    rows = df.select(key_column, *value_columns).collect()
    values_by_key = {
        row[0]: row[1] if len(value_columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_column} repeats"
    return values_by_key


def _make_feed(spark: SparkSession, table: str, rows: tuple[dict, ...]) -> DataFrame:
    schema = TABLES[table]
    numbered_rows = [
        {"line_id": line_id, **row} for line_id, row in enumerate(rows, start=1)
    ]
    return create_small_dataframe(
        spark, [[row[name] for name in schema.names] for row in numbered_rows], schema
    )


def make_csv_with_unclosed_quote(record_count: int) -> tuple[str, str]:
    """Return transaction CSV text and its tenth record, which is truncated inside a quoted field."""
    columns = [name for name in TRANSACTION if name != "batch_date"]
    lines = [
        ",".join(txn(f"T{n}")[name] for name in columns) for n in range(record_count)
    ]
    lines[9] = lines[9].partition(TRANSACTION["description"])[0] + '"cut off'
    return "\n".join([",".join(columns), *lines, ""]), lines[9]
