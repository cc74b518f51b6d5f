"""Generate synthetic accounts and transactions at any scale for load testing.

Every value is derived from the seed and the row key, so the output is deterministic regardless
of partitioning or task retries.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tallygate.functions import payments
from tallygate.functions.draws import DeterministicRandom
from tallygate.functions.identifiers import IDENTIFIER_FORMATS, deterministic_uuid
from tallygate.functions.times import history_fraction, history_timestamp
from tallygate.operators.projection import with_columns_computed_once
from tallygate.operators.sizing import parallelism
from tallygate.schemas import ACCOUNTS, DATE, MONEY, STATES, TRANSACTIONS
from tallygate.sources.delimited import Export, write_csv
from tallygate.sources.profiles import PROFILES_SCHEMA, collect_profiles
from tallygate.sources.small import create_small_dataframe

log = logging.getLogger(__name__)

DEFAULT_SEED = 42
CENT = Decimal("0.01")

# Distribution parameters for the synthetic data. Shares are percentages and ranges are inclusive.
ACCOUNT_TYPE_SHARES = {"SAVINGS": 40, "TRANSACTION": 50, "OFFSET": 10}
STATUS_SHARES = {"SETTLED": 97, "PENDING": 2, "DECLINED": 1}
BALANCE_RANGE = (500, 80_000)
CREDIT_LIMIT_RANGE = (2_000, 20_000)
ACCOUNT_AGE_DAYS = (0, 1_825)
TRANSACTIONS_PER_WEEK = (3, 12)
WEEKS_PER_TEN_MONTHS = 43

# Number of transactions a task can sort without spilling to disk.
ROWS_PER_TASK = 750_000

# Coprime with 10, so modular multiplication by it permutes the seven-digit numbers.
_ID_STRIDE = 6_180_339


@dataclass(frozen=True)
class SyntheticLedger:
    """Generated transactions, their CSV export and the mean count per account (rounded down)."""

    transactions: DataFrame
    export: Export
    mean_per_account: int | None


def synthesize_accounts(
    spark: SparkSession, size: int, today: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``size`` accounts with unique IDs and a 1-based ``account_no``."""
    account_no = F.col("account_no")
    rng = DeterministicRandom(seed, account_no)

    def random_identifier(name: str) -> Column:
        id_format = IDENTIFIER_FORMATS[name]
        return id_format.render(rng.integer(name, 0, id_format.capacity - 1)).alias(
            name
        )

    def random_amount(name: str, low: int, high: int) -> Column:
        return (rng.integer(name, 100 * low, 100 * high) * CENT).cast(MONEY)

    account_type = rng.weighted("account_type", ACCOUNT_TYPE_SHARES)
    age_days = rng.integer("age", *ACCOUNT_AGE_DAYS).cast("int")
    credit_limit = F.when(
        account_type == "TRANSACTION",
        random_amount("credit_limit", *CREDIT_LIMIT_RANGE),
    )
    return (
        spark.range(1, size + 1)
        .toDF("account_no")
        .select(
            account_no,
            _distinct_account_id(account_no - 1, seed).alias("account_id"),
            *map(random_identifier, ("customer_id", "bsb", "account_number")),
            account_type.alias("account_type"),
            F.date_sub(F.lit(today.isoformat()).cast(DATE), age_days).alias(
                "open_date"
            ),
            random_amount("balance", *BALANCE_RANGE).alias("balance"),
            credit_limit.alias("credit_limit"),
        )
    )


def _distinct_account_id(index: Column, seed: int) -> Column:
    """Map an index to a unique, random-looking ID. IDs widen only once the ID space runs out."""
    id_format = IDENTIFIER_FORMATS["account_id"]
    offset = index % id_format.capacity
    start = DeterministicRandom(seed).integer(
        "first_account_id", 0, id_format.capacity - 1
    )
    return id_format.render(
        index - offset + (start + offset * _ID_STRIDE) % id_format.capacity
    )


def assign_profiles(
    rows: DataFrame, profiles: DataFrame, rng: DeterministicRandom
) -> DataFrame:
    """Sample a category for each row by weight, then a merchant and a channel from its profile.

    Also adds the profile's ``avg_amount`` and ``std_dev``. Profiles without a positive weight,
    merchants or channels are excluded; if none remain, the new columns are null.
    """
    all_profiles = collect_profiles(profiles.select(*PROFILES_SCHEMA.names))
    eligible_profiles = [
        p for p in all_profiles if p.weight > 0 and p.merchants and p.channels
    ]
    lookup_df = create_small_dataframe(
        rows.sparkSession,
        [(*profile, index) for index, profile in enumerate(eligible_profiles)],
        StructType([*PROFILES_SCHEMA, StructField("_profile", IntegerType())]),
    )
    profile_index = rng.weighted_index(
        "category", [profile.weight for profile in eligible_profiles] or [1]
    )
    return (
        rows.withColumn("_profile", profile_index)
        .join(F.broadcast(lookup_df), "_profile", "left")
        .select(
            *rows.columns,
            "merchant_category",
            rng.element("merchant", F.col("merchants")).alias("merchant_name"),
            rng.element("channel", F.col("channels")).alias("channel"),
            "avg_amount",
            "std_dev",
        )
    )


def synthesize_transactions(
    accounts: DataFrame,
    profiles: DataFrame,
    months: int,
    end_date: date,
    seed: int = DEFAULT_SEED,
    post_in_time_order: bool = False,
) -> DataFrame:
    """Generate ``months`` of transactions per account, with a 1-based ``sequence_no``.

    ``balance_after`` accumulates in ``sequence_no`` order, which, like a bank's posting order,
    is not chronological. Set ``post_in_time_order`` to accumulate by timestamp instead.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    weekly_count = DeterministicRandom(seed, "account_id").integer(
        "weekly", *TRANSACTIONS_PER_WEEK
    )
    transaction_count = F.floor(
        weekly_count * (months * WEEKS_PER_TEN_MONTHS) / 10
    ).cast("int")
    # Repartition by account before the explode so the balance window can reuse this shuffle.
    exploded_df = accounts.repartition(
        _task_count(accounts, months), "account_id"
    ).select(
        "account_id",
        "bsb",
        "account_number",
        "balance",
        F.explode(F.sequence(F.lit(1), transaction_count)).alias("sequence_no"),
    )
    order_by = (
        ["transaction_date", "sequence_no"] if post_in_time_order else ["sequence_no"]
    )
    payments_df = _with_payments(exploded_df, profiles, months, end_date, seed)
    balances_df = payments_df.withColumn("balance_after", _balance_after(order_by))
    return _with_detail_columns(balances_df, seed).select(
        "sequence_no", *TRANSACTIONS.names
    )


def _task_count(accounts: DataFrame, months: int) -> int:
    """Estimate the number of tasks needed to sort each partition of transactions in memory."""
    expected_rows = (
        accounts.count()
        * fmean(TRANSACTIONS_PER_WEEK)
        * months
        * WEEKS_PER_TEN_MONTHS
        / 10
    )
    return max(
        parallelism(accounts.sparkSession), math.ceil(expected_rows / ROWS_PER_TASK)
    )


def _transaction_hash() -> Column:
    return F.xxhash64("account_id", "sequence_no")


def _random_timestamp(rng: DeterministicRandom, months: int, end_date: date) -> Column:
    return history_timestamp(F.lit(end_date.isoformat()), months, rng.fraction("time"))


def _with_payments(
    df: DataFrame, profiles: DataFrame, months: int, end_date: date, seed: int
) -> DataFrame:
    """Generate the merchant, timestamp and amount for each account and sequence number."""
    # Hash the string key once per row rather than once per random value.
    df = with_columns_computed_once(df, lot=_transaction_hash())
    rng = DeterministicRandom(seed, "lot")
    categorized_df = assign_profiles(df, profiles, rng).filter(
        F.col("merchant_category").isNotNull()
    )
    cents = F.rint(100 * rng.normal("amount", F.col("avg_amount"), F.col("std_dev")))
    amounts_df = with_columns_computed_once(
        categorized_df, drawn=cents.try_cast("long").try_cast("decimal(12,0)") * CENT
    )
    payment_columns = {
        "transaction_date": _random_timestamp(rng, months, end_date),
        "amount": payments.normalize_amount(F.col("drawn")),
        "transaction_type": payments.type_for_category(F.col("merchant_category")),
    }
    return amounts_df.withColumns(payment_columns)


def _with_detail_columns(payments_df: DataFrame, seed: int) -> DataFrame:
    """Add the columns that are not sort keys and can therefore be computed after sorting."""
    rng = DeterministicRandom(seed, "lot")
    detail_columns = {
        "transaction_id": deterministic_uuid(
            F.concat_ws(":", F.lit(seed), "account_id", "sequence_no")
        ),
        "merchant_state": rng.element("state", F.lit(list(STATES))),
        "description": payments.describe_transaction(
            F.col("merchant_name"), F.col("channel")
        ),
        "status": rng.weighted("status", STATUS_SHARES),
    }
    return payments_df.withColumns(detail_columns)


def _balance_after(order_by: list[str]) -> Column:
    # A synthetic account has at most 12 rows per week, so the window needs no skew handling.
    account_window = Window.partitionBy("account_id").orderBy(*order_by)
    balance_change = payments.signed_amount(F.col("amount"), F.col("transaction_type"))
    return F.col("balance") + F.sum(balance_change).over(
        account_window.rowsBetween(Window.unboundedPreceding, 0)
    )


def write_synthetic_accounts(
    spark: SparkSession, size: int, today: date, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate accounts, write them as a source CSV and return them."""
    accounts = synthesize_accounts(spark, size, today, seed)
    write_csv(accounts.select(*ACCOUNTS.names), folder)
    return accounts


def write_synthetic_transactions(
    accounts: DataFrame,
    profiles: DataFrame,
    months: int,
    end_date: date,
    folder: str,
    seed: int = DEFAULT_SEED,
    compressed: bool = False,
) -> SyntheticLedger:
    """Generate transactions and write them as source CSV part files in chronological order."""
    transactions = synthesize_transactions(accounts, profiles, months, end_date, seed)
    # Timestamps are uniformly distributed, so equal-width time ranges give evenly sized files.
    # This avoids the sampling pass of a global sort, which would generate every row twice.
    num_files = _task_count(accounts, months)
    timestamp = _random_timestamp(
        DeterministicRandom(seed, _transaction_hash()), months, end_date
    )
    elapsed_fraction = history_fraction(F.lit(end_date.isoformat()), months, timestamp)
    # Shuffle only the columns that cannot be regenerated from the row key.
    projected_df = transactions.select(
        "account_id", "bsb", "account_number", "sequence_no", "balance_after"
    )
    partitioned_df = projected_df.repartitionById(
        num_files, F.floor(elapsed_fraction * num_files).cast("int")
    )
    payments_df = _with_payments(partitioned_df, profiles, months, end_date, seed)
    sorted_df = payments_df.sortWithinPartitions(
        "transaction_date", "account_id", "sequence_no"
    )
    output_df = _with_detail_columns(sorted_df, seed).select(*TRANSACTIONS.names)
    export = write_csv(output_df, folder, compressed)
    account_count = accounts.count()
    mean_per_account = export.row_count // account_count if account_count else None
    log.info(
        "synthesized %d transactions, %s per account",
        export.row_count,
        mean_per_account,
    )
    return SyntheticLedger(transactions, export, mean_per_account)
