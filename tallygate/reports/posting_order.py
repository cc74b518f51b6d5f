"""Reconstruct the bank's posting order by linking transactions through their balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.operators.chains import rank_chains
from tallygate.operators.ordered import SLICE, build_ordered_groups
from tallygate.operators.sizing import parallelism, repartition_small_scan
from tallygate.reports.ledger import ACCOUNT, TIME_ORDER, balance_change

ROWS_PER_BLOCK = 100_000


def posting_order(transactions: DataFrame) -> DataFrame:
    """Rank each transaction with a non-null ``balance_after`` within its balance chain.

    Chains never span accounts and are mostly chronological. Partitioning into blocks by account,
    and by time range for large accounts, therefore leaves few edges between blocks.
    """
    after = F.col("balance_after")
    postings = transactions.filter(after.isNotNull()).select(
        *ACCOUNT,
        *TIME_ORDER,
        after.alias("after"),
        (after - balance_change()).alias("before"),
    )
    num_blocks = max(
        4 * parallelism(postings.sparkSession), transactions.count() // ROWS_PER_BLOCK
    )
    nodes = build_ordered_groups(postings, ACCOUNT, TIME_ORDER).sliced.select(
        F.col("transaction_id").alias("node"),
        *ACCOUNT,
        F.pmod(F.xxhash64(*ACCOUNT, SLICE), F.lit(num_blocks)).alias("block"),
    )
    ranked = rank_chains(
        nodes.join(
            _build_balance_edges(repartition_small_scan(postings, "transaction_id")),
            "node",
            "left",
        )
    )
    return ranked.withColumnRenamed("node", "transaction_id")


def _build_balance_edges(postings: DataFrame) -> DataFrame:
    """Build unambiguous edges where ``node`` starts from the ending balance of ``previous``.

    An edge is unambiguous when exactly two of an account's transactions start or end at that
    balance. A grouped count therefore finds every edge without a self-join.
    """
    before = F.col("before")
    after = F.col("after")
    balance = F.col("balance")
    distinct_balances = F.when(before == after, F.array(after)).otherwise(
        F.array(before, after)
    )
    endpoint = F.struct(
        F.col("transaction_id").alias("id"),
        (after == balance).alias("leaves"),
        (before == balance).alias("takes"),
    )
    candidate_pairs = (
        postings.withColumn("balance", F.explode(distinct_balances))
        .groupBy(*ACCOUNT, "balance")
        .agg(
            F.count("*").alias("touches"),
            F.min(endpoint).alias("one"),
            F.max(endpoint).alias("other"),
        )
        .filter(F.col("touches") == 2)
    )

    def build_edge(src: Column, dst: Column) -> Column:
        edge = F.struct(dst["id"].alias("node"), src["id"].alias("previous"))
        return F.when(src["leaves"] & dst["takes"], edge)

    left, right = F.col("one"), F.col("other")
    edges = candidate_pairs.select(
        F.inline(F.array(build_edge(left, right), build_edge(right, left)))
    )
    return edges.filter(F.col("node").isNotNull())
