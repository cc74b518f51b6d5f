"""Approximate maximum inner product search on a k-NN graph built with NN-descent.

Each distinct vector is a node, initialized with random neighbours. Each iteration joins every node
with its neighbours' neighbours and keeps the best (Dong, Charikar and Li, WWW 2011). Queries use
greedy beam search: each tracks its best nodes so far and expands the newly added ones until its
beam converges. All active queries advance together, one step at a time.

Recall at a fixed beam width drops as the table grows. Each search therefore measures recall against
brute force on a query sample, then refines the graph and doubles the beam until it meets the target.

The graph is stored as a table in the shared directory, in blocks of bounded size. No vectors are
broadcast.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from tallygate.llm import graph_blocks
from tallygate.llm.frames import working_space
from tallygate.llm.graph_blocks import GraphLayout
from tallygate.operators.joins import skew_join
from tallygate.operators.keys import top_per_key
from tallygate.operators.projection import with_columns_computed_once
from tallygate.sources.workspace import materialize, materialize_with_metrics

DEGREE = 64
BEAM_WIDTH = 128
BLOCK_NODES = 8192
# The initial NN-descent stops at this fraction of new edges. Each beam doubling halves the fraction.
CONVERGENCE_THRESHOLD = 0.25
ENTRY_NODES = 32
# A search stops when recall on this many queries, minus two standard errors, reaches the target.
SAMPLED_QUERIES = 512
TARGET_RECALL = 0.95

_log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, node long, score float"
_CANDIDATE_SCHEMA = "block int, node long, neighbours array<long>, scores array<float>"
_NODE_SCHEMA = "block int, node long, point array<float>, floor float"
_LOCAL_JOIN_SCHEMA = f"{_NODE_SCHEMA}, meetings array<long>, fresh array<boolean>"
_GRAPH_SCHEMA = (
    f"{_NODE_SCHEMA}, neighbours array<long>, scores array<float>, fresh array<boolean>"
)
_REQUEST_SCHEMA = (
    "block int, query_id long, point array<float>, floor float, candidates array<long>"
)


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-NN ``graph``, with ``members`` mapping each ``vec_id`` to its ``vector`` and ``node``.

    Index and query rows are ignored if the id is null, or if the embedding is null, all zeros,
    contains a null or non-finite value, or differs from the most common indexed dimension.
    Duplicate ids are deduplicated, keeping the lexicographically smallest vector.
    """

    graph: DataFrame
    members: DataFrame
    layout: GraphLayout
    dimensions: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, degree: int = DEGREE, block_nodes: int = BLOCK_NODES
    ) -> NeighbourIndex:
        """Build an index from a DataFrame with ``vec_id`` and ``embedding`` columns.

        Each task holds at most roughly ``block_nodes * degree`` vectors.
        """
        spark = embeddings.sparkSession
        dimension_counts = (
            _filter_valid_embeddings(embeddings)
            .groupBy(F.size("vector").alias("size"))
            .count()
        )
        dimensions, num_rows = dimension_counts.orderBy(
            F.desc("count"), "size"
        ).first() or (0, 0)
        num_blocks = max(
            spark.sparkContext.defaultParallelism, math.ceil(num_rows / block_nodes)
        )

        vectors = _deduplicate_vectors(embeddings, dimensions)
        block_id = F.pmod(F.xxhash64("vector"), F.lit(num_blocks)).cast("int")
        local_index = (
            F.row_number()
            .over(Window.partitionBy("block").orderBy("first"))
            .cast("long")
            - 1
        )
        nodes, metrics = materialize_with_metrics(
            vectors.groupBy("vector")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
            .withColumn("block", block_id)
            .withColumn("node", local_index * num_blocks + F.col("block")),
            nodes=F.count("*"),
            scale=F.coalesce(F.max(_max_abs_component()), F.lit(1.0)),
        )
        members = skew_join(
            vectors, nodes, ["vector"], "inner", spread_by="vec_id", matches="copies"
        )
        members = materialize(members.select("vec_id", "vector", "node"))
        layout = GraphLayout(metrics["nodes"], num_blocks, degree)
        points = nodes.select("block", "node", _scaled_vector(F.lit(metrics["scale"])))
        return cls(
            _run_nn_descent(_init_graph(points), layout, CONVERGENCE_THRESHOLD),
            members,
            layout,
            dimensions,
        )

    def search(
        self, queries: DataFrame, k: int, beam_width: int = BEAM_WIDTH
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query, excluding the query's own id.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product
        in double precision. Ties go to the smaller id. Empty input or an empty index returns no rows.

        ``beam_width`` is only the initial width. If recall stays below target until a beam would
        have as many edges as the graph has nodes, the search falls back to brute force.
        """
        with working_space(queries.sparkSession) as persist_result:
            vectors = _deduplicate_vectors(queries, self.dimensions).toDF(
                "query_id", "vector"
            )
            with_scale = with_columns_computed_once(vectors, scale=_max_abs_component())
            query_vectors = materialize(
                with_scale.select("query_id", "vector", _scaled_vector(F.col("scale")))
            )
            members = top_per_key(
                self.members, ["node"], [F.col("vec_id")], k + 1
            ).drop("rank")
            num_candidates = 2 * (k + 1)

            def rerank(beams: DataFrame) -> DataFrame:
                return _rerank_candidates(
                    beams.where(F.col("rank") <= num_candidates),
                    members,
                    query_vectors,
                    k,
                )

            query_sample = query_vectors.orderBy(
                F.xxhash64("query_id"), "query_id"
            ).limit(SAMPLED_QUERIES)
            ground_truth = materialize(rerank(self._scan(query_sample, num_candidates)))
            index, width, beams = self, max(beam_width, num_candidates), None
            while True:
                beams = index._walk(query_vectors, width, beams)
                results = materialize(rerank(beams))
                recall, std_error = _estimate_recall(results, ground_truth)
                _log.info(
                    "recall %.4f, standard error %.4f, at beam %d",
                    recall,
                    std_error,
                    width,
                )
                if recall - 2 * std_error >= TARGET_RECALL:
                    return persist_result(results)
                width *= 2
                if width * self.layout.degree >= self.layout.nodes:
                    _log.info(
                        "comparing every query with all %d nodes", self.layout.nodes
                    )
                    return persist_result(
                        rerank(self._scan(query_vectors, num_candidates))
                    )
                index = index._refined()

    def _refined(self) -> NeighbourIndex:
        """Return the index after running NN-descent until the fraction of new edges halves."""
        num_new_edges, num_edges = self.graph.agg(*_edge_counts().values()).first()
        if not num_new_edges:
            return self
        return replace(
            self,
            graph=_run_nn_descent(
                self.graph, self.layout, num_new_edges / num_edges / 2
            ),
        )

    def _blocks_with(self, requests: DataFrame) -> PandasCogroupedOps:
        points = _partition_by_block(
            self.graph.select("block", "node", "point"), self.layout
        )
        return points.cogroup(_partition_by_block(requests, self.layout))

    def _scan(self, query_vectors: DataFrame, width: int) -> DataFrame:
        """Return the top ``width`` nodes per query from a brute-force scan of every block."""

        def scan_block(block: pa.Table, requests: pa.Table) -> pa.Table:
            return graph_blocks.scan_block(width, block, requests)

        block_id = F.explode(F.sequence(F.lit(0), F.lit(self.layout.blocks - 1))).alias(
            "block"
        )
        requests = query_vectors.select(block_id, "query_id", "point")
        candidates = self._blocks_with(requests).applyInArrow(
            scan_block, _RESULT_SCHEMA
        )
        return materialize(_top_k_nodes(candidates, width))

    def _walk(
        self,
        query_vectors: DataFrame,
        width: int,
        previous_beams: DataFrame | None = None,
    ) -> DataFrame:
        """Run beam search and return each query's converged beam.

        Each query starts from random entry nodes, plus its beam in ``previous_beams`` if given, or
        otherwise its own node if it has one.
        """
        layout = self.layout
        edges = self.graph.select("node", "neighbours")
        entry_nodes = (
            edges.orderBy(F.xxhash64("node", F.lit(width)))
            .select("node")
            .take(ENTRY_NODES)
        )
        if previous_beams is None:
            nodes = self.members.select("vector", "node").distinct().join(edges, "node")
            seeds = skew_join(query_vectors, nodes, ["vector"], spread_by="query_id")
            seed_nodes = F.coalesce(
                F.array_append("neighbours", F.col("node")), F.array()
            )
        else:
            seeds = previous_beams.groupBy("query_id").agg(
                F.collect_list("node").alias("nodes")
            )
            seed_nodes = F.col("nodes")
        frontier = seeds.select(
            "query_id",
            F.lit(-math.inf).cast("float").alias("floor"),
            F.array_union(seed_nodes, F.lit([node for (node,) in entry_nodes])).alias(
                "candidates"
            ),
        )

        def score_block(block: pa.Table, requests: pa.Table) -> pa.Table:
            return graph_blocks.score(layout, width, block, requests)

        beams, converged_beams = None, []
        while True:
            requests = frontier.join(
                query_vectors.drop("vector"), "query_id"
            ).mapInArrow(partial(graph_blocks.route, layout), _REQUEST_SCHEMA)
            candidates = self._blocks_with(requests).applyInArrow(
                score_block, _RESULT_SCHEMA
            )
            candidates = candidates.withColumn("is_new", F.lit(True))
            if beams is not None:
                candidates = candidates.union(
                    beams.select("query_id", "node", "score", F.lit(False))
                )
            beams, metrics = materialize_with_metrics(
                _prune_beam(candidates, width), new=F.count_if("is_new")
            )
            converged_beams.append(
                beams.where("NOT is_moving").select("query_id", "node", "rank")
            )
            if not metrics["new"]:
                return reduce(DataFrame.union, converged_beams)
            beams = beams.where("is_moving")
            expanded = skew_join(
                beams.where("is_new"), edges, ["node"], "inner", spread_by="query_id"
            )
            frontier = expanded.groupBy("query_id", "floor").agg(
                F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                    "candidates"
                )
            )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    vectors = embeddings.select(F.col("vec_id").cast("long"), vector)
    return vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_embeddings(embeddings).where(
        F.size("vector") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _max_abs_component() -> Column:
    return F.greatest(F.array_max("vector"), -F.array_min("vector"))


def _scaled_vector(scale: Column) -> Column:
    """Return the vector in single precision, scaled to prevent overflow in products."""
    return F.transform("vector", lambda value: (value / scale).cast("float")).alias(
        "point"
    )


def _partition_by_block(df: DataFrame, layout: GraphLayout) -> GroupedData:
    return df.repartitionById(layout.blocks, "block").groupBy("block")


def _init_graph(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "*",
        "float('-inf') AS floor",
        "CAST(array() AS array<long>) AS neighbours",
        "CAST(array() AS array<float>) AS scores",
        "CAST(array() AS array<boolean>) AS fresh",
    )


def _edge_counts() -> dict[str, Column]:
    return {
        "fresh": F.zeroifnull(F.sum(F.size(F.array_remove("fresh", False)))),
        "edges": F.zeroifnull(F.sum(F.size("fresh"))),
    }


def _run_nn_descent(
    graph: DataFrame, layout: GraphLayout, threshold: float
) -> DataFrame:
    """Refine the graph until the fraction of new edges is at most ``threshold``."""

    def run_local_join(routed_nodes: pa.Table) -> pa.Table:
        return graph_blocks.local_join(layout, routed_nodes)

    def update_block(block: pa.Table, candidates: pa.Table) -> pa.Table:
        return graph_blocks.update_neighbours(layout, block, candidates)

    with working_space(graph.sparkSession) as persist_result:
        while True:
            routed_nodes = graph.drop("scores").mapInArrow(
                partial(graph_blocks.invite, layout), _LOCAL_JOIN_SCHEMA
            )
            candidates = _partition_by_block(routed_nodes, layout).applyInArrow(
                run_local_join, _CANDIDATE_SCHEMA
            )
            cogrouped = _partition_by_block(graph.drop("fresh"), layout).cogroup(
                _partition_by_block(candidates, layout)
            )
            updated_graph = cogrouped.applyInArrow(update_block, _GRAPH_SCHEMA)
            graph, metrics = materialize_with_metrics(updated_graph, **_edge_counts())
            if metrics["fresh"] <= threshold * metrics["edges"]:
                return persist_result(graph)


def _top_k_nodes(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_key(candidates, ["query_id"], [F.desc("score"), F.col("node")], k)


def _prune_beam(candidates: DataFrame, width: int) -> DataFrame:
    """Keep the top ``width`` nodes per query, with the score a new node must exceed as ``floor``.

    ``is_moving`` is true while the query's beam contains any new node.
    """
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "node")
        .agg(F.max("score").alias("score"), F.bool_and("is_new").alias("is_new"))
    )
    cutoff_score = (
        F.when(F.col("rank") == width, F.col("score"))
        .otherwise(-math.inf)
        .cast("float")
    )
    query_window = Window.partitionBy("query_id")
    return _top_k_nodes(deduplicated, width).withColumns(
        {
            "floor": F.max(cutoff_score).over(query_window),
            "is_moving": F.max("is_new").over(query_window),
        }
    )


def _rerank_candidates(
    candidates: DataFrame, members: DataFrame, query_vectors: DataFrame, k: int
) -> DataFrame:
    """Rescore the candidate nodes' ``members`` in double precision and keep the top ``k`` per query."""
    nodes = candidates.select("query_id", "node")
    pairs = skew_join(nodes, members, ["node"], "inner", spread_by="query_id").join(
        query_vectors.select("query_id", F.col("vector").alias("wanted")), "query_id"
    )
    products = F.zip_with("wanted", "vector", lambda x, y: x * y)
    scored = pairs.where(F.col("vec_id") != F.col("query_id")).select(
        "query_id",
        "vec_id",
        F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("score"),
    )
    ranked = top_per_key(scored, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _estimate_recall(
    results: DataFrame, ground_truth: DataFrame
) -> tuple[float, float]:
    """Return mean recall and its standard error over ``ground_truth`` queries. Ties count as hits."""
    expected = ground_truth.groupBy("query_id").agg(
        F.min("score").alias("least"), F.count("*").alias("due")
    )
    query_recalls = (
        expected.join(results, "query_id", "left")
        .groupBy("query_id")
        .agg(
            (F.count_if(F.col("score") >= F.col("least")) / F.max("due")).alias("share")
        )
    )
    mean, std_error = query_recalls.agg(
        F.avg("share"), F.sqrt(F.var_pop("share") / F.count("*"))
    ).first()
    return (1.0, 0.0) if mean is None else (mean, std_error)
