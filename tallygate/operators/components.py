"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into the neighbour with the lowest hash. That shrinks any graph by a
constant factor in expectation, so long chains take a logarithmic number of ever cheaper passes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import skew_join
from tallygate.operators.kernels import merge_components
from tallygate.sources.workspace import materialize, materialize_with_metrics

# Once contraction leaves at most this many edges, a single task resolves the residual graph.
MAX_RESIDUAL_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_residual_edges: int = MAX_RESIDUAL_EDGES
) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to the ``leader`` of its connected component."""
    edges = materialize(edges)
    mappings = []
    for seed in count():
        leaders = materialize(_choose_leaders(edges, seed))
        mappings.append(leaders.drop("degree"))
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, leaders), edges=F.count("*")
        )
        if metrics["edges"] <= max_residual_edges:
            break
    if metrics["edges"]:
        residual = edges.groupBy(F.lit(True).alias("remnant"))
        node_type = edges.schema["a"].dataType.simpleString()
        resolved = residual.applyInArrow(
            merge_components, f"node {node_type}, leader {node_type}"
        )
        mappings.append(materialize(resolved))

    components = mappings.pop()
    for mapping in reversed(mappings):
        next_leaders = components.toDF("leader", "onward")
        components = skew_join(
            mapping, next_leaders, ["leader"], spread_by="node"
        ).select("node", F.coalesce("onward", "leader").alias("leader"))
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("node")
        )

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    leader = F.least(F.min(rank_by_hash("neighbour")), rank_by_hash("node"))
    return adjacency.groupBy("node").agg(
        leader["node"].alias("leader"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    edges = edges.withColumn("edge", F.xxhash64("a", "b"))
    for endpoint in ("a", "b"):
        lookup = leaders.withColumnRenamed("node", endpoint)
        joined = skew_join(
            edges, lookup, [endpoint], "inner", spread_by="edge", matches="degree"
        )
        edges = joined.withColumn(endpoint, F.col("leader")).select("a", "b", "edge")
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
