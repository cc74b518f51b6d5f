"""Distributed list ranking: number the nodes of linked chains of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.operators.joins import skew_join
from tallygate.operators.kernels import walk_chains
from tallygate.schemas import COUNT, TEXT, schema
from tallygate.sources.workspace import materialize, materialize_with_metrics


def rank_chains(links: DataFrame) -> DataFrame:
    """Add each node's ``chain_head``, 1-based ``position`` and ``chain_length``.

    ``links`` has a unique string ``node``, a nullable ``previous`` node and a ``block``. No two
    nodes share a predecessor. A cycle starts at its smallest node. Other columns are preserved.

    Each block is traversed by a single task, so its size must be bounded. Block assignment does
    not affect the result, but fewer cross-block links mean less pointer jumping to connect the
    chain segments.
    """
    added_fields = schema(previous=TEXT, piece=TEXT, position=COUNT, length=COUNT)
    ranked_schema = StructType(
        [*links.drop("previous").schema.toNullable(), *added_fields]
    )
    ranked, metrics = materialize_with_metrics(
        links.groupBy("block").applyInArrow(walk_chains, ranked_schema),
        crossings=F.count("previous"),
    )
    columns = links.drop("previous", "block").columns
    head = F.col("piece")
    position = F.col("position")
    length = F.col("length")
    if metrics["crossings"]:
        ranked = skew_join(
            ranked,
            _compute_segment_offsets(ranked),
            ["piece"],
            spread_by="node",
            matches="rows",
        )
        head = F.coalesce("anchor", head)
        length = F.coalesce("chain_length", length)
        position = position + F.zeroifnull("distance")
    return ranked.select(
        *columns,
        head.alias("chain_head"),
        position.alias("position"),
        length.alias("chain_length"),
    )


def _compute_segment_offsets(ranked: DataFrame) -> DataFrame:
    """Return the chain head, chain length and offset for each segment of a multi-segment chain."""
    segment_starts = ranked.filter(F.col("previous").isNotNull()).select(
        "piece", "previous", F.col("length").alias("rows")
    )
    segment_ends = ranked.filter(F.col("position") == F.col("length")).select(
        F.col("node").alias("previous"),
        F.col("piece").alias("anchor"),
        F.col("length").alias("distance"),
    )
    resolved = _resolve_chain_heads(
        materialize(segment_starts.join(segment_ends, "previous").drop("previous"))
    )
    non_heads = resolved.filter(F.col("piece") != F.col("anchor"))
    chains = materialize(
        non_heads.groupBy("anchor").agg(
            F.max(F.col("distance") + F.col("rows")).alias("chain_length"),
            F.min("distance").alias("head_rows"),
            F.count("*").alias("pieces"),
        )
    )
    heads = chains.withColumns(
        {"piece": F.col("anchor"), "rows": F.col("head_rows"), "distance": F.lit(0)}
    )
    offsets = skew_join(
        non_heads, chains, ["anchor"], "inner", spread_by="piece", matches="pieces"
    )
    return materialize(offsets.unionByName(heads).drop("head_rows", "pieces"))


def _resolve_chain_heads(segments: DataFrame) -> DataFrame:
    """Resolve each segment's ``anchor`` to the head of its chain by pointer jumping.

    Each segment tracks the smallest segment it has visited. Reaching that segment a second time
    means the chain is a cycle, and that segment becomes its head.
    """
    state = segments.withColumns(
        {
            "least": F.col("piece"),
            "to_least": F.lit(0).cast(COUNT),
            "done": F.lit(False),
        }
    )
    while True:
        done = F.col("done")
        targets = state.select(
            F.col("piece").alias("anchor"), F.struct("*").alias("target")
        )
        # Unresolved segments all have distinct anchors, so this join has no hot key.
        unresolved = state.filter(~done).join(targets, "anchor", "left")
        updated = unresolved.withColumns(_pointer_jump(F.col("target"))).drop("target")
        state, metrics = materialize_with_metrics(
            state.filter(done).unionByName(updated), unfinished=F.count_if(~done)
        )
        if metrics["unfinished"] == 0:
            return state.select("piece", "rows", "anchor", "distance")


def _pointer_jump(target: Column) -> dict[str, Column]:
    """Return a segment's next state from its anchor's, which is null if the anchor is a head."""
    distance = F.col("distance")
    min_id = F.col("least")
    distance_to_min = F.col("to_least")
    is_cycle = target["least"] == min_id
    return {
        "anchor": F.when(is_cycle, min_id).otherwise(
            F.coalesce(target["anchor"], "anchor")
        ),
        "distance": F.when(is_cycle, distance_to_min).otherwise(
            distance + F.zeroifnull(target["distance"])
        ),
        "least": F.least(min_id, target["least"]),
        "to_least": F.when(
            target["least"] < min_id, distance + target["to_least"]
        ).otherwise(distance_to_min),
        "done": F.coalesce(is_cycle | target["done"], F.lit(True)),
    }
