"""Feed record layouts, warehouse table schemas and value domains."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(28, 2)
DATE = DateType()
TIME = TimestampNTZType()
COUNT = LongType()
TEXT_LIST = ArrayType(TEXT)

# Allowed values for the categorical transaction fields.
TRANSACTION_TYPES = ("DEBIT", "CREDIT")
STATUSES = ("SETTLED", "PENDING", "DECLINED")
CHANNELS = ("EFTPOS", "ATM", "ONLINE", "BPAY")
STATES = ("NSW", "VIC", "QLD", "WA", "SA", "TAS", "ACT", "NT")


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Field:
    """A source text field, with the type and constraints of its target column.

    ``default`` applies only when the source lacks the column, never to a missing value.
    """

    name: str
    type: DataType = TEXT
    width: int | None = None
    required: bool = False
    default: str | None = None

    @property
    def has_limits(self) -> bool:
        """Whether the field has a constraint that an input value could violate."""
        return self.required or self.width is not None or self.type != TEXT


@dataclass(frozen=True)
class Layout:
    """The ordered fields of a record type. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def text_types(self) -> dict[str, DataType]:
        return dict.fromkeys(self.names, TEXT)

    @property
    def stored_types(self) -> dict[str, DataType]:
        return {field.name: field.type for field in self.fields}


TRANSACTIONS = Layout(
    "transactions",
    (
        Field("transaction_id", width=36, required=True),
        Field("account_id", width=20, required=True),
        Field("bsb", width=7, required=True),
        Field("account_number", width=10, required=True),
        Field("transaction_date", TIME, required=True),
        Field("amount", MONEY, required=True),
        Field("transaction_type", width=20, required=True),
        Field("merchant_name", width=100),
        Field("merchant_category", width=50),
        Field("merchant_state", width=3),
        Field("description"),
        Field("balance_after", MONEY),
        Field("channel", width=20),
        Field("status", width=20, default="SETTLED"),
    ),
)

ACCOUNTS = Layout(
    "accounts",
    (
        Field("account_id", width=20, required=True),
        Field("customer_id", width=20, required=True),
        Field("bsb", width=7, required=True),
        Field("account_number", width=10, required=True),
        Field("account_type", width=30, required=True),
        Field("open_date", DATE, required=True),
        Field("balance", MONEY, required=True),
        Field("credit_limit", MONEY),
    ),
)

# ``line_id`` traces a row to the feed line that last wrote it. It is null for migrated rows.
TRANSACTIONS_TABLE = schema(**TRANSACTIONS.stored_types, loaded_at=TIME, line_id=COUNT)

ACCOUNTS_TABLE = schema(**ACCOUNTS.stored_types, loaded_at=TIME, line_id=COUNT)

QUARANTINE_TABLE = schema(
    entry_id=COUNT,
    **TRANSACTIONS.text_types,
    failure_reasons=TEXT_LIST,
    quarantined_at=TIME,
    dag_run_id=TEXT,
    line_id=COUNT,
)

REJECTED_ACCOUNTS_TABLE = schema(
    **ACCOUNTS.text_types,
    failure_reasons=TEXT_LIST,
    quarantined_at=TIME,
    dag_run_id=TEXT,
    line_id=COUNT,
)

DELIVERED_LINES = schema(line_id=COUNT, delivery=TEXT, file_name=TEXT, line=TEXT)

QUARANTINE_FIXES = schema(
    fix_id=COUNT, entry_id=COUNT, column_name=TEXT, new_value=TEXT
)

RUN_SUMMARY = schema(
    run_id=COUNT,
    dag_id=TEXT,
    run_date=DATE,
    rows_ingested=COUNT,
    rows_rejected=COUNT,
    status=TEXT,
    started_at=TIME,
    completed_at=TIME,
    quality_issues=TEXT,
)

# These link a run to its quarantine entries and record what it skipped. Null for migrated rows.
RUN_DETAILS = schema(
    dag_run_id=TEXT, high_water=TIME, rows_skipped=COUNT, accounts_upserted=COUNT
)

RUNS_TABLE = StructType([*RUN_SUMMARY, *RUN_DETAILS])
