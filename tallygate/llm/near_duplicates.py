"""Near-duplicate clustering with MinHash LSH, without enumerating all pairs in a bucket.

Documents with identical shingle sets are collapsed into one node. Each node is compared with a
single centre per bucket (a star graph), so a bucket of ``m`` nodes costs ``m - 1`` comparisons.
The bucket is resolved if all non-centre nodes end up in the same connected component.

Otherwise, two nodes may be similar to each other but not to the centre. These nodes are rebucketed
by their rarest shingles, at least one of which any two similar sets must share (prefix and
positional filtering; Xiao, Wang, Lin and Yu, WWW 2008). Star comparisons then repeat until no
cross-component pair remains, so the result matches comparing every LSH candidate pair or improves
on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from tallygate.llm import arrays
from tallygate.llm.frames import (
    materialize_and_count,
    select_rows_by_key,
    row_key,
    working_space,
)
from tallygate.llm.minhash import ShingleSets
from tallygate.operators.components import connected_components
from tallygate.operators.joins import skew_join
from tallygate.operators.keys import top_per_key
from tallygate.sources.workspace import materialize

# Factor by which the number of centres per bucket grows in each round of star comparisons.
CENTRE_GROWTH = 16
_PARITY_WORDS = 4
_MEMBER_COLUMNS = ("node", "size", "rest", "previous", "held", "parity")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``), Jaccard threshold (``percent``) and LSH banding parameters.

    The default bands miss a pair at exactly 80 percent similarity with probability 3e-6.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows_per_band: int = 5

    def is_reached(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return 100 * overlap.cast("long") >= self.percent * (total_size - overlap)


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true when it
    equals the row's id. Every edge is verified on the full sets of 64-bit shingle hashes. A text
    that is null or has no words matches nothing. Rows with duplicate or null ids are compared by
    their own texts; a component with only null ids has a null ``component_id``. Empty input returns
    no rows.
    """
    component_id = F.col("keeper.doc_id")
    return _group(docs, similarity).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, per ``find_near_duplicates`` component."""
    members = _group(docs, similarity)
    return select_rows_by_key(
        docs, members.filter(F.col("key") == F.col("keeper")).select("key")
    )


def _group(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``key``, shingle set ``size`` and canonical row key (``keeper``)."""
    texts = docs.select(row_key().alias("key"), "text")
    sketch_schema = (
        StructType([texts.schema["key"]])
        .add("size", LongType())
        .add("digest", BinaryType())
        .add("buckets", ArrayType(LongType()))
    )
    with working_space(docs.sparkSession) as persist_result:
        sketches = materialize(
            texts.mapInArrow(partial(_compute_sketches, similarity), sketch_schema)
        )
        nodes = materialize(
            sketches.filter(F.col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min(F.struct(F.isnull("key.doc_id"), "key")).alias("first"),
                F.any_value("buckets").alias("buckets"),
                F.count("*").alias("copies"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        clustered = _with_leader(
            nodes.drop("buckets", "size"), _cluster_candidates(texts, nodes, similarity)
        )
        clusters = materialize(
            clustered.groupBy("leader")
            .agg(F.min("first")["key"].alias("keeper"), F.sum("copies").alias("rows"))
            .filter(F.col("rows") > 1)
        )
        canonical_keys = skew_join(
            clustered, clusters, ["leader"], "inner", spread_by="node", matches="rows"
        )
        canonical_keys = materialize(
            canonical_keys.select("digest", "keeper", "copies")
        )
        members = skew_join(
            sketches, canonical_keys, ["digest"], spread_by="key", matches="copies"
        )
        return persist_result(
            members.select("key", "size", F.coalesce("keeper", "key").alias("keeper"))
        )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        sets = ShingleSets.of(batch["text"], similarity.words)
        buckets = sets.buckets(similarity.bands, similarity.rows_per_band)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": sets.sizes,
                "digest": sets.digests(),
                "buckets": arrays.to_list_array(
                    buckets.ravel(), np.full(len(batch), similarity.bands)
                ),
            }
        )


def _compute_shingle_sets(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        sets = ShingleSets.of(batch["text"], words)
        shingles = arrays.to_list_array(sets.hashes.view(np.int64), sets.sizes)
        yield pa.record_batch({"node": batch["node"], "shingles": shingles})


def _cluster_candidates(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each matched ``node`` to its component ``leader``, reshingling only LSH candidates."""
    star_edges = materialize(_build_star_edges(nodes))
    candidates = nodes.join(star_edges.select("node").distinct(), "node").select(
        "node", "first.key"
    )
    sets = materialize(
        texts.dropDuplicates(["key"])
        .join(candidates, "key")
        .select("node", "text")
        .mapInArrow(
            partial(_compute_shingle_sets, similarity.words),
            "node long, shingles array<long>",
        )
    )
    star_edges = star_edges.filter(F.col("node") != F.col("centre"))
    edges = materialize(star_edges.select("node", "centre").distinct())
    verified_edges = materialize(_confirmed(edges, sets, similarity))
    components = materialize(connected_components(verified_edges))
    unresolved, count = materialize_and_count(
        sets.join(_find_unresolved_nodes(star_edges, components), "node", "left_semi")
    )
    return (
        _merge_linked_groups(unresolved, components, similarity)
        if count
        else components
    )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` in a multi-node ``bucket`` with that bucket's ``centre``.

    The centre is the smallest set, as it has the fewest shingles beyond those the members share.
    """
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    sort_key = F.shiftleft("size", 32) + F.hash("node")
    shared_buckets = materialize(
        members.groupBy("bucket")
        .agg(F.min_by("node", sort_key).alias("centre"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    star_edges = skew_join(
        members,
        shared_buckets,
        ["bucket"],
        "inner",
        spread_by="node",
        matches="members",
    )
    return star_edges.select("bucket", "node", "centre")


def _confirmed(
    edges: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify ``node``-``centre`` edges on full shingle sets and return matches as ``a``-``b``."""
    centres = sets.toDF("centre", "others")
    pairs = skew_join(
        edges.join(sets, "node"),
        centres,
        ["centre"],
        "inner",
        spread_by="node",
        source=edges,
    )
    overlap = F.size(F.array_intersect("shingles", "others"))
    total_size = F.size("shingles").cast("long") + F.size("others")
    matched_pairs = pairs.filter(similarity.is_reached(overlap, total_size))
    return matched_pairs.select(F.col("node").alias("a"), F.col("centre").alias("b"))


def _with_leader(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )


def _find_unresolved_nodes(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-centre nodes of buckets in which those nodes span multiple components."""
    unresolved_buckets = materialize(
        _with_leader(star_edges, components)
        .groupBy("bucket")
        .agg(
            (F.min("leader") != F.max("leader")).alias("is_split"),
            F.count("*").alias("members"),
        )
        .filter("is_split")
    )
    unresolved = skew_join(
        star_edges,
        unresolved_buckets,
        ["bucket"],
        "left_semi",
        spread_by="node",
        matches="members",
    )
    return unresolved.select("node").distinct()


def _build_prefix_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the prefix filter index, with a ``bucket`` per shingle in a node's rarest-first prefix.

    ``rest`` is the suffix length including that shingle, an upper bound on the overlap if it is the
    first match. ``previous`` is the node's preceding bucket. ``held`` counts the node's shingles
    that also occur in another node, each of which toggles one bit of the ``parity`` bitmap.
    """
    shingles = sets.select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("bucket"),
    )
    shingle_counts = materialize(
        shingles.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    shared_shingles = skew_join(
        shingles, shingle_counts, ["bucket"], "inner", spread_by="node", matches="count"
    )
    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(F.desc("count"), "bucket")
    bit_masks = [
        F.expr(
            f"if(pmod(bucket >> 6, {_PARITY_WORDS}) = {word}, 1L << int(bucket & 63), 0)"
        )
        for word in range(_PARITY_WORDS)
    ]
    ranked = shared_shingles.select(
        "bucket",
        "node",
        "size",
        F.row_number().over(frequency_window).cast("long").alias("rest"),
        F.lead("bucket").over(frequency_window).alias("previous"),
        F.count("*").over(node_window).alias("held"),
        F.array(*[F.bit_xor(mask).over(node_window) for mask in bit_masks]).alias(
            "parity"
        ),
    )
    return ranked.filter(100 * F.col("rest") >= similarity.percent * F.col("size"))


def _merge_linked_groups(
    sets: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge components connected by any similar pair in ``sets``, using rounds of star comparisons.

    Centres are chosen from outside a bucket's largest component, earliest relative prefix position
    first, and are removed from the bucket once compared.
    """
    members = materialize(_build_prefix_buckets(sets, similarity))
    centres_per_bucket = CENTRE_GROWTH
    while True:
        members, count = materialize_and_count(
            _filter_unresolved_members(_with_leader(members, components), similarity)
        )
        if not count:
            return components
        centre_candidates = members.filter(F.col("leader") != F.col("largest"))
        order_by = [F.col("size") / F.col("rest"), F.col("node")]
        centres = materialize(
            top_per_key(centre_candidates, ["bucket"], order_by, centres_per_bucket)
        )
        edges, count = materialize_and_count(
            _find_candidate_edges(members, centres, similarity)
        )
        if count:
            verified_edges, count = materialize_and_count(
                _confirmed(edges, sets, similarity)
            )
        if count:
            components = materialize(
                connected_components(verified_edges.union(components))
            )
        members = members.join(centres, ["bucket", "node"], "left_anti")
        members = members.select("bucket", *_MEMBER_COLUMNS)
        centres_per_bucket *= CENTRE_GROWTH


def _filter_unresolved_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members that could still match, with their bucket's ``largest`` component."""
    component_stats = members.groupBy("bucket", "leader").agg(
        F.count("*").alias("members"), F.min("size").alias("least")
    )
    unresolved_buckets = materialize(
        component_stats.groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            F.max_by("leader", "members").alias("largest"),
            F.sum("members").alias("members"),
            F.min("least").alias("least"),
        )
        .filter(F.col("groups") > 1)
    )
    joined = skew_join(
        members,
        unresolved_buckets,
        ["bucket"],
        "inner",
        spread_by="node",
        matches="members",
    )
    return joined.filter(
        similarity.is_reached(F.col("rest"), F.col("size") + F.col("least"))
    )


def _find_candidate_edges(
    members: DataFrame, centres: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-component edges to the centres whose overlap upper bound meets the threshold.

    Pairs that also share their previous bucket are skipped, as an earlier bucket covers them. Each
    differing parity bit implies a shingle in only one of the sets (bitmap filter; Sandes, Teodoro
    and Melo, 2020).
    """
    centre_structs = centres.select(
        "bucket", "members", F.struct(*_MEMBER_COLUMNS, "leader").alias("hub")
    )
    pairs = skew_join(
        members.drop("members"),
        centre_structs,
        ["bucket"],
        "inner",
        spread_by="node",
        matches="members",
    )
    shares_previous = F.coalesce(
        F.col("previous") == F.col("hub.previous"), F.lit(False)
    )
    hamming_distance = sum(
        F.bit_count(F.col("parity")[word].bitwiseXOR(F.col("hub.parity")[word]))
        for word in range(_PARITY_WORDS)
    )
    max_overlap = F.least(
        "rest", "hub.rest", (F.col("held") + F.col("hub.held") - hamming_distance) / 2
    )
    may_match = similarity.is_reached(max_overlap, F.col("size") + F.col("hub.size"))
    candidates = pairs.filter(
        (F.col("leader") != F.col("hub.leader")) & ~shares_previous & may_match
    )
    return candidates.select("node", F.col("hub.node").alias("centre")).distinct()
