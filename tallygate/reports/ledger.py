"""Reports on balances over time and on missing, duplicate or out-of-order postings.

Each account's transactions are ordered by timestamp, then by ID. All statuses are included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.payments import signed_amount
from tallygate.functions.times import month_start
from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import build_ordered_groups
from tallygate.sources.workspace import materialize

ACCOUNT = ["account_id"]
TIME_ORDER = ["transaction_date", "transaction_id"]


def balance_change() -> Column:
    """Return the signed amount that a stored transaction adds to its account's balance."""
    return signed_amount(F.col("amount"), F.col("transaction_type"))


def transactions_per_account(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row with both row counts and the mean transactions per account, rounded down."""
    counts = transactions.agg(F.count("*").alias("total_transactions")).withColumn(
        "account_count", accounts.agg(F.count("*")).scalar()
    )
    mean = F.expr("total_transactions div nullif(account_count, 0)")
    return counts.withColumn("avg_per_account", mean)


def running_balances(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute ``sequence_no``, ``signed_amount``, ``running_balance`` and ``floor`` for each row.

    ``floor`` is the minimum balance allowed by the credit limit. Both it and the balance are null
    for unknown accounts. Accounts are unioned in as undated opening rows that sort first, which
    avoids a join and leaves only the shuffle needed for ordering.
    """
    postings = transactions.select(
        *ACCOUNT, *TIME_ORDER, balance_change().alias("signed_amount")
    )
    opening_rows = accounts.select(
        *ACCOUNT,
        F.col("balance").alias("signed_amount"),
        F.zeroifnull("credit_limit").alias("limit"),
    )
    ledger = build_ordered_groups(
        postings.unionByName(opening_rows, allowMissingColumns=True),
        ACCOUNT,
        TIME_ORDER,
    )
    is_posting = F.col("limit").isNull()
    is_known_account = F.col("openings") > 0
    running_totals = ledger.with_totals(
        sequence_no=is_posting.cast("long"),
        openings=(~is_posting).cast("long"),
        balance=F.col("signed_amount"),
        credit=F.zeroifnull("limit"),
    )
    return running_totals.rows.filter(is_posting).select(
        *postings.columns,
        "sequence_no",
        F.when(is_known_account, F.col("balance")).alias("running_balance"),
        F.when(is_known_account, -F.col("credit")).alias("floor"),
    )


def overdrawn_spells(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per continuous period in which an account is below its minimum balance."""
    balance = F.col("running_balance")
    floor = F.col("floor")
    is_overdrawn = F.col("is_over")
    was_overdrawn = F.col("was_over")
    # The previous balance can be derived from the current row, so no lag is needed.
    flagged = running_balances(transactions, accounts).select(
        *ACCOUNT,
        "sequence_no",
        "transaction_date",
        balance,
        (balance < floor).alias("is_over"),
        ((F.col("sequence_no") > 1) & (balance - F.col("signed_amount") < floor)).alias(
            "was_over"
        ),
    )
    overdrafts = build_ordered_groups(
        materialize(flagged.filter(is_overdrawn | was_overdrawn)),
        ACCOUNT,
        ["sequence_no"],
    )
    return (
        overdrafts.with_totals(spell_no=(is_overdrawn & ~was_overdrawn).cast("long"))
        .rows.groupBy(*ACCOUNT, "spell_no")
        .agg(
            F.min("transaction_date").alias("started_at"),
            F.max(F.when(~is_overdrawn, F.col("transaction_date"))).alias(
                "recovered_at"
            ),
            F.count_if(is_overdrawn).alias("transaction_count"),
            F.min(balance).alias("lowest_balance"),
        )
    )


def monthly_balances(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly control totals per stored account, from its first to last active month."""
    is_credit = F.col("transaction_type") == "CREDIT"
    amount = F.col("amount")
    month = month_start(F.col("transaction_date")).alias("month")
    monthly_totals = transactions.groupBy(*ACCOUNT, month).agg(
        F.count("*").alias("transaction_count"),
        F.sum(F.when(is_credit, amount).otherwise(0)).alias("credit_total"),
        F.sum(F.when(is_credit, 0).otherwise(amount)).alias("debit_total"),
    )
    # Aggregating first limits the window to one row per month, even for skewed accounts.
    window = Window.partitionBy(*ACCOUNT).orderBy("month")
    net = F.col("credit_total") - F.col("debit_total")
    month_index = 12 * F.year("month") + F.month("month")
    gap_months = F.zeroifnull(F.lead(month_index).over(window) - month_index - 1)
    balances = monthly_totals.join(
        accounts.select(*ACCOUNT, "balance"), ACCOUNT
    ).withColumns(
        {
            "closing_balance": F.col("balance") + F.sum(net).over(window),
            "idle_after": gap_months,
        }
    )
    metric_cols = ["transaction_count", "credit_total", "debit_total"]
    return (
        balances.withColumn("ahead", F.explode(F.sequence(F.lit(0), "idle_after")))
        .withColumns(
            {n: F.when(F.col("ahead") == 0, F.col(n)).otherwise(0) for n in metric_cols}
        )
        .select(
            *ACCOUNT,
            F.add_months("month", "ahead").alias("month_start"),
            "transaction_count",
            (F.col("closing_balance") - net).alias("opening_balance"),
            "credit_total",
            "debit_total",
            "closing_balance",
        )
    )


def continuity_breaks(transactions: DataFrame) -> DataFrame:
    """Find transactions whose ``balance_after`` is inconsistent with the previous non-null one."""
    change = balance_change().alias("change")
    postings = transactions.select(*ACCOUNT, *TIME_ORDER, "balance_after", change)
    # The opening balance implied by this row's balance and the cumulative net change.
    opening_balance = F.col("balance_after") - F.col("net")
    baseline = F.when(
        opening_balance.isNotNull(),
        F.struct("transaction_id", opening_balance.alias("origin")),
    )
    return (
        build_ordered_groups(postings, ACCOUNT, TIME_ORDER)
        .with_totals(net=F.col("change"))
        .with_previous(anchor=baseline)
        .rows.select(
            "transaction_id",
            *ACCOUNT,
            F.col("anchor.transaction_id").alias("previous_id"),
            (F.col("anchor.origin") + F.col("net")).alias("expected_balance"),
            (opening_balance - F.col("anchor.origin")).alias("gap"),
        )
        .filter(F.col("gap") != 0)
    )


def double_postings(transactions: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find payments reposted under another ID within ``within_seconds`` of the previous posting.

    Each duplicate includes the ID of the first posting in its burst and the burst size. Declined
    transactions are excluded.
    """
    payment_key = [*ACCOUNT, "amount", "transaction_type", "merchant_name"]
    postings = transactions.filter(~F.col("status").eqNullSafe("DECLINED")).select(
        *payment_key, *TIME_ORDER
    )
    timestamp = F.col("transaction_date")
    is_within_window = timestamp - F.col("before") <= F.lit(within_seconds).cast(
        "interval second"
    )
    is_duplicate = F.coalesce(is_within_window, F.lit(False))
    duplicates = materialize(
        build_ordered_groups(postings, payment_key, TIME_ORDER)
        .with_previous(before=timestamp)
        .with_previous(original_id=F.when(~is_duplicate, F.col("transaction_id")))
        .rows.filter(is_duplicate)
        .select("transaction_id", *ACCOUNT, "amount", "original_id")
    )
    burst_key = ["original_id"]
    sizes = materialize(
        duplicates.groupBy(*burst_key).agg((F.count("*") + 1).alias("burst_size"))
    )
    joined = skew_join(
        duplicates, sizes, burst_key, spread_by="transaction_id", matches="burst_size"
    )
    return joined.select(*duplicates.columns, "burst_size")
