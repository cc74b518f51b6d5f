"""Reports that reconcile the account master with the account feed and transactions."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from tallygate.functions.identifiers import IDENTIFIER_FORMATS
from tallygate.functions.parsing import read_text
from tallygate.functions.times import day_start
from tallygate.operators.components import connected_components
from tallygate.operators.conform import select_valid_rows
from tallygate.operators.joins import skew_join
from tallygate.operators.keys import last_per_key
from tallygate.schemas import ACCOUNTS, DATE, MONEY, TEXT, schema
from tallygate.sources.workspace import materialize

KEY = ACCOUNTS.key

BALANCE_HISTORY = schema(
    account_id=TEXT,
    version=IntegerType(),
    balance=MONEY,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BooleanType(),
)


def standardize_identifiers(feed: DataFrame) -> DataFrame:
    """Normalize account identifiers to their standard formats and flag the rows that changed."""
    normalized = {
        n: fmt.restore(read_text(F.col(n))) for n, fmt in IDENTIFIER_FORMATS.items()
    }
    is_changed = reduce(
        or_, [value != F.col(name) for name, value in normalized.items()]
    )
    return feed.select(
        "line_id",
        *[value.alias(name) for name, value in normalized.items()],
        F.coalesce(is_changed, F.lit(False)).alias("is_changed"),
    )


def ignored_changes(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per field that differs in the latest feed record but that upserts ignore."""
    insert_only_cols = [name for name in ACCOUNTS.names if name not in (KEY, "balance")]
    valid_rows = select_valid_rows(feed, ACCOUNTS).select(
        KEY, "line_id", *insert_only_cols
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("stored")[name].cast(TEXT).alias("stored_value"),
            F.col(name).cast(TEXT).alias("feed_value"),
        )
        for name in insert_only_cols
    ]
    return (
        accounts.select(KEY, F.struct(*insert_only_cols).alias("stored"))
        .join(last_per_key(valid_rows, [KEY], ["line_id"]), KEY)
        .select(KEY, F.inline(F.array(*comparisons)), "line_id")
        .filter(~F.col("stored_value").eqNullSafe(F.col("feed_value")))
    )


def balance_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's reported balance."""
    daily = select_valid_rows(feed, ACCOUNTS).groupBy(
        KEY, F.col("batch_date").alias("valid_from")
    )
    # Aggregating first limits the window to one row per batch date, even for skewed accounts.
    window = Window.partitionBy(KEY).orderBy("valid_from")
    return (
        daily.agg(F.max_by("balance", "line_id").alias("balance"))
        .withColumn(
            "is_same", F.lag("balance").over(window).eqNullSafe(F.col("balance"))
        )
        .filter(~F.col("is_same"))
        .withColumn("version", F.row_number().over(window))
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*BALANCE_HISTORY.names)
    )


def master_mismatches(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find accounts whose transactions have a mismatched BSB or number or predate the open date."""
    master = accounts.select(
        KEY, F.struct("bsb", "account_number", "open_date").alias("master")
    )
    number = F.col("account_number")
    master_number = F.col("master.account_number")
    matches_unpadded = F.ltrim(number, F.lit("0")) == F.ltrim(master_number, F.lit("0"))
    is_before_opening = F.col("transaction_date") < day_start(F.col("master.open_date"))
    return (
        skew_join(transactions, master, [KEY], "inner", spread_by="transaction_id")
        .groupBy(KEY)
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(F.col("bsb") != F.col("master.bsb")).alias("bsb_mismatches"),
            F.count_if(number != master_number).alias("number_mismatches"),
            F.count_if((number != master_number) & matches_unpadded).alias(
                "lost_zeros"
            ),
            F.count_if(is_before_opening).alias("before_opening"),
        )
        .filter(F.greatest("bsb_mismatches", "number_mismatches", "before_opening") > 0)
    )


def identity_groups(accounts: DataFrame, feed: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared customer ID or bank account number.

    The group ID is the smallest account ID in the component. Accounts that share an identifier
    are linked only to the smallest of them rather than pairwise, so the edge count stays linear
    even for a customer with a million accounts.
    """
    columns = [KEY, "customer_id", "bsb", "account_number"]
    records = accounts.select(*columns).union(
        select_valid_rows(feed, ACCOUNTS).select(*columns)
    )
    customer_key = F.concat(F.lit("customer "), "customer_id")
    # The length prefix prevents collisions between different (bsb, account_number) pairs.
    bank_key = F.concat_ws(
        " ", F.lit("number"), F.length("bsb"), "bsb", "account_number"
    )
    identifiers = materialize(
        records.select(
            KEY, F.explode(F.array(customer_key, bank_key)).alias("identifier")
        ).distinct()
    )
    stats = identifiers.groupBy("identifier").agg(
        F.min(KEY).alias("b"), F.count("*").alias("size")
    )
    shared = materialize(stats.filter(F.col("size") > 1))
    links = skew_join(
        identifiers, shared, ["identifier"], "inner", spread_by=KEY, matches="size"
    )
    edges = links.select(F.col(KEY).alias("a"), "b").filter(F.col("a") != F.col("b"))

    members = materialize(connected_components(edges).withColumnRenamed("node", KEY))
    groups = materialize(
        members.groupBy("leader").agg(
            F.min(KEY).alias("smallest"), F.count("*").alias("size")
        )
    )
    grouped_accounts = skew_join(
        members, groups, ["leader"], spread_by=KEY, matches="size"
    )
    all_accounts = identifiers.select(KEY).distinct()
    return all_accounts.join(grouped_accounts, KEY, "left").select(
        KEY,
        F.coalesce("smallest", KEY).alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
