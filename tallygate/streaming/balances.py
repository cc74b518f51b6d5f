"""Each account's current and lowest balance, updated incrementally as transactions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.parsing import read_money
from tallygate.functions.payments import signed_amount
from tallygate.operators.conform import select_valid_rows
from tallygate.operators.ordered import build_ordered_groups
from tallygate.operators.validation import DEFAULT_LIMITS, Limits
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import (
    COUNT,
    DATE,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TRANSACTION_TYPES,
    TRANSACTIONS,
    schema,
)
from tallygate.sources.table import Table
from tallygate.streaming.landing import (
    STREAM_ORDER,
    Landing,
    get_checkpoint_path,
    drain,
    deduplicate_batch,
)

POSTINGS_SCHEMA = schema(
    transaction_id=TEXT, account_id=TEXT, batch_date=DATE, line_id=COUNT, change=MONEY
)

# ``changed_in`` is the tag of the batch that last updated a row, for incremental readers.
BALANCES_SCHEMA = schema(
    account_id=TEXT,
    transaction_count=COUNT,
    current_balance=MONEY_TOTAL,
    lowest_balance=MONEY_TOTAL,
    last_line_id=COUNT,
    changed_in=TEXT,
)


def balances_table(warehouse: Warehouse) -> Table:
    return warehouse.table("balances", BALANCES_SCHEMA)


def update_balances(
    landing: Landing, warehouse: Warehouse, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Post the first valid row for each transaction ID to its account, in arrival order.

    A valid row conforms to the schema, is a debit or a credit and has an amount within the limit.
    Opening balances come from the account master; accounts missing from it get no balance.
    """
    postings = warehouse.table("postings", POSTINGS_SCHEMA)
    balances = balances_table(warehouse)
    amount = F.col("amount")
    txn_type = F.col("transaction_type")
    # Check the limit against the exact parsed value, before it is rounded to cents.
    within_limit = read_money(amount).between(0, limits.amount)
    filtered = landing.stream(TRANSACTIONS).filter(
        txn_type.isin(*TRANSACTION_TYPES) & within_limit
    )
    valid = select_valid_rows(filtered, TRANSACTIONS).withColumn(
        "change", signed_amount(amount, txn_type)
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        if balances.tagged(tag):
            return
        existing_keys = postings.keys(
            TRANSACTIONS.key, [part for part in postings.parts if part.tag != tag]
        )
        new_postings = deduplicate_batch(batch, TRANSACTIONS.key, existing_keys)
        changes = _aggregate_balance_changes(
            postings.read(postings.put(new_postings, tag).parts)
        )
        balances.replace(
            _apply_balance_changes(
                balances.read(), changes, warehouse.accounts.read(), tag
            ),
            tag,
        )

    drain(
        valid.select(*POSTINGS_SCHEMA.names),
        get_checkpoint_path(warehouse, "balances"),
        process_batch,
    )


def _aggregate_balance_changes(postings: DataFrame) -> DataFrame:
    """Aggregate a batch into each account's ``net`` change and minimum running total (``dip``)."""
    ordered = build_ordered_groups(
        postings.drop("transaction_id"), ["account_id"], list(STREAM_ORDER)
    )
    return (
        ordered.with_totals(so_far=F.col("change"))
        .rows.groupBy("account_id")
        .agg(
            F.count("*").alias("postings"),
            F.sum("change").alias("net"),
            F.min("so_far").alias("dip"),
            F.max(F.struct(*STREAM_ORDER))["line_id"].alias("line_id"),
        )
    )


def _apply_balance_changes(
    balances: DataFrame, changes: DataFrame, accounts: DataFrame, tag: str
) -> DataFrame:
    """Return all balances with the changes applied. Accounts with no new postings are unchanged."""
    matched_changes = changes.join(
        accounts.select("account_id", "balance"), "account_id"
    )
    opening_balance = F.coalesce("current_balance", "balance")
    return balances.join(matched_changes, "account_id", "full_outer").withColumns(
        {
            "transaction_count": F.zeroifnull("transaction_count")
            + F.zeroifnull("postings"),
            "current_balance": opening_balance + F.zeroifnull("net"),
            "lowest_balance": F.least("lowest_balance", opening_balance + F.col("dip")),
            "last_line_id": F.coalesce("line_id", "last_line_id"),
            "changed_in": F.when(F.col("postings") > 0, tag).otherwise(
                F.col("changed_in")
            ),
        }
    )
