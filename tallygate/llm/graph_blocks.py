"""Per-block kernels for building and searching a nearest-neighbour graph.

Node ``n`` is row ``n // blocks`` of block ``n % blocks``. A *local join* compares a group of nodes
that share a neighbour and are therefore within two hops of each other. The ``meetings`` column
lists the join keys of a node's groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygate.llm import arrays

# Number of candidate neighbours each node keeps from a local join.
CANDIDATES_PER_LOCAL_JOIN = 4
INITIAL_LOCAL_JOINS = 2
_BATCH_ROWS = 256


@dataclass(frozen=True)
class GraphLayout:
    """Graph dimensions: the number of ``nodes``, ``blocks`` and neighbours per node (``degree``)."""

    nodes: int
    blocks: int
    degree: int


def invite(
    layout: GraphLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each node to its own and its neighbours' local joins, sending its point once per block.

    Nodes without neighbours are assigned to random groups. When a single batch fills whole groups
    for one neighbour, their join keys are salted so that a hub node does not skew its own block.
    """
    for batch in batches:
        nodes = batch["node"].to_numpy()
        source_rows, neighbour_keys = _unnest(batch["neighbours"])
        _, is_new = _unnest(batch["fresh"])
        order = neighbour_keys.argsort()
        source_rows = source_rows[order]
        neighbour_keys = neighbour_keys[order]
        is_new = is_new[order]
        key_counts = arrays.run_lengths(neighbour_keys)
        group_size = 2 * layout.degree
        positions = arrays.positions_in_group(key_counts)
        is_full = (
            positions // group_size < np.repeat(key_counts, key_counts) // group_size
        )
        first_members = nodes[
            source_rows[np.arange(len(positions)) - positions % group_size]
        ]
        neighbour_keys = np.where(
            is_full, -1 - _salted_hash(neighbour_keys, first_members), neighbour_keys
        )

        isolated_rows = np.flatnonzero(
            np.bincount(source_rows, minlength=len(nodes)) == 0
        )
        rounds = np.tile(np.arange(INITIAL_LOCAL_JOINS), len(isolated_rows))
        isolated_rows = np.repeat(isolated_rows, INITIAL_LOCAL_JOINS)
        random_groups = _salted_hash(nodes[isolated_rows], rounds) % max(
            1, layout.nodes // layout.degree
        )

        source_rows = np.concatenate(
            [source_rows, np.arange(len(nodes)), isolated_rows]
        )
        join_keys = np.concatenate(
            [neighbour_keys, nodes, -1 - (random_groups * INITIAL_LOCAL_JOINS + rounds)]
        )
        is_new = np.concatenate(
            [is_new, np.ones(len(nodes) + len(isolated_rows), bool)]
        )
        rows, blocks, list_columns = _group_by_block(
            source_rows, join_keys, layout, meetings=join_keys, fresh=is_new
        )
        node_columns = {
            name: batch[name].take(rows) for name in ("node", "point", "floor")
        }
        yield pa.record_batch({"block": blocks, **node_columns, **list_columns})


def local_join(layout: GraphLayout, members: pa.Table) -> pa.Table:
    """Score all pairs in each join group and return each node's top candidates above its ``floor``.

    Pairs in which both nodes were already in the group in the previous round are excluded.
    """
    nodes = members["node"].to_numpy()
    thresholds = members["floor"].to_numpy()
    points = _to_point_matrix(members)
    rows, join_keys = _unnest(members["meetings"])
    _, is_new = _unnest(members["fresh"])
    order = np.lexsort((_salted_hash(nodes[rows], join_keys), join_keys))
    rows, is_new = rows[order], is_new[order]
    group_sizes = arrays.run_lengths(join_keys[order])
    chunk_sizes = np.repeat(
        -(-group_sizes // -(-group_sizes // (2 * layout.degree))), group_sizes
    )
    starts = np.flatnonzero(arrays.positions_in_group(group_sizes) % chunk_sizes == 0)

    results = [(rows[:0], rows[:0], thresholds[:0])]
    for start, end in pairwise([*starts.tolist(), len(rows)]):
        chunk_rows = rows[start:end]
        is_old = ~is_new[start:end]
        chunk_points = points[chunk_rows]
        scores = chunk_points @ chunk_points.T.copy()
        cutoffs = thresholds[chunk_rows]
        scores[is_old[:, None] & is_old] = -np.inf
        scores.flat[:: len(chunk_rows) + 1] = -np.inf
        if len(chunk_rows) > CANDIDATES_PER_LOCAL_JOIN and cutoffs.max() > -np.inf:
            top_k = np.sort(scores, axis=1)[:, -CANDIDATES_PER_LOCAL_JOIN]
            cutoffs = np.maximum(cutoffs, np.nextafter(top_k, -np.inf))
        sources, targets = np.divmod(
            np.flatnonzero(scores > cutoffs[:, None]), len(chunk_rows)
        )
        results.append(
            (chunk_rows[sources], chunk_rows[targets], scores[sources, targets])
        )

    sources, targets, scores = map(np.concatenate, zip(*results, strict=True))
    del results
    top_k = _top_k_indices(sources, targets, scores, layout.degree)
    sources, counts = sources[top_k], arrays.run_lengths(sources[top_k])
    source_nodes = nodes[sources[arrays.find_run_starts(sources)]]
    return pa.table(
        {
            "block": (source_nodes % layout.blocks).astype(np.int32),
            "node": source_nodes,
            "neighbours": arrays.to_list_array(nodes[targets[top_k]], counts),
            "scores": arrays.to_list_array(scores[top_k], counts),
        }
    )


def update_neighbours(
    layout: GraphLayout, block: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Merge candidates into each node's top-k neighbours, flagging new neighbours as ``fresh``."""
    block = block.sort_by("node")
    combined = pa.concat_tables(
        [block.select(candidates.column_names), candidates], promote_options="default"
    )
    rows, targets = _unnest(combined["neighbours"])
    _, scores = _unnest(combined["scores"])
    source_rows = combined["node"].to_numpy()[rows] // layout.blocks
    top_k = _top_k_indices(source_rows, targets, scores, layout.degree)
    counts = np.bincount(source_rows[top_k], minlength=len(block))
    thresholds = np.full(len(block), -np.inf, np.float32)
    is_full = counts == layout.degree
    thresholds[is_full] = scores[top_k[np.cumsum(counts)[is_full] - 1]]
    return pa.table(
        {
            **{name: block[name] for name in ("block", "node", "point")},
            "floor": thresholds,
            "neighbours": arrays.to_list_array(targets[top_k], counts),
            "scores": arrays.to_list_array(scores[top_k], counts),
            "fresh": arrays.to_list_array(rows[top_k] >= len(block), counts),
        }
    )


def route(
    layout: GraphLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each query once to every block that contains any of its ``candidates``."""
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            chunk = batch.slice(start, _BATCH_ROWS)
            query_rows, candidates = _unnest(chunk["candidates"])
            rows, blocks, list_columns = _group_by_block(
                query_rows, candidates, layout, candidates=candidates
            )
            query_columns = {
                name: chunk[name].take(rows) for name in ("query_id", "point", "floor")
            }
            yield pa.record_batch({"block": blocks, **query_columns, **list_columns})


def score(layout: GraphLayout, k: int, block: pa.Table, queries: pa.Table) -> pa.Table:
    """Return each query's top ``k`` candidates in the block that score above its ``floor``."""
    points = _to_point_matrix(block.sort_by("node"))
    query_points = _to_point_matrix(queries)
    thresholds = queries["floor"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), thresholds[:0])]
    for row, candidate_list in enumerate(queries["candidates"]):
        candidates = candidate_list.values.to_numpy()
        scores = points[candidates // layout.blocks] @ query_points[row]
        top_k = np.flatnonzero(scores > thresholds[row])
        if len(top_k) > k:
            top_k = top_k[scores[top_k].argpartition(-k)[-k:]]
        results.append((np.full(len(top_k), row), candidates[top_k], scores[top_k]))
    rows, nodes, scores = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {"query_id": queries["query_id"].take(rows), "node": nodes, "score": scores}
    )


def scan_block(k: int, block: pa.Table, queries: pa.Table) -> pa.Table:
    """Return each query's top ``k`` nodes from a brute-force scan of the block."""
    nodes = block["node"].to_numpy()
    points = _to_point_matrix(block)
    query_points = _to_point_matrix(queries)
    k = min(k, len(nodes))
    results = [(np.empty(0, np.int64), nodes[:0], np.empty(0, np.float32))]
    for start in range(0, len(queries) if k else 0, _BATCH_ROWS):
        scores = query_points[start : start + _BATCH_ROWS] @ points.T
        top_k = scores.argpartition(-k, axis=1)[:, -k:].ravel()
        rows = np.repeat(np.arange(len(scores)), k)
        results.append((start + rows, nodes[top_k], scores[rows, top_k]))
    rows, nodes, scores = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {"query_id": queries["query_id"].take(rows), "node": nodes, "score": scores}
    )


def _to_point_matrix(table: pa.Table) -> np.ndarray:
    values = pc.list_flatten(table["point"]).to_numpy()
    return values.reshape(len(table), len(values) // max(len(table), 1))


def _unnest(list_column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parent row indices and values."""
    counts = pc.list_value_length(list_column).to_numpy()
    return arrays.group_indices(counts), pc.list_flatten(list_column).to_numpy(
        zero_copy_only=False
    )


def _salted_hash(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each (value, salt) pair."""
    hashes = arrays.mix64(
        arrays.mix64(values.astype(np.uint64)) ^ salts.astype(np.uint64)
    )
    return (hashes >> 2).astype(np.int64)


def _group_by_block(
    source_rows: np.ndarray,
    targets: np.ndarray,
    layout: GraphLayout,
    **columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, dict[str, pa.ListArray]]:
    """Group by source row and target block, collecting each column's values into lists."""
    keys = source_rows * layout.blocks + targets % layout.blocks
    order = keys.argsort()
    keys = keys[order]
    rows, blocks = np.divmod(keys[arrays.find_run_starts(keys)], layout.blocks)
    counts = arrays.run_lengths(keys)
    list_columns = {
        name: arrays.to_list_array(values[order], counts)
        for name, values in columns.items()
    }
    return rows, blocks.astype(np.int32), list_columns


def _top_k_indices(
    sources: np.ndarray, targets: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each source's top ``k`` distinct targets.

    Duplicate pairs keep their first occurrence. Results are sorted by source, then descending score.
    """
    pair_keys = targets * (sources.max(initial=0) + 1) + sources
    order = pair_keys.argsort()
    first_indices = np.minimum.reduceat(
        order, np.flatnonzero(arrays.find_run_starts(pair_keys[order]))
    )
    # Flipping the magnitude bits of negative floats makes their integer views sort in float order.
    bits = scores[first_indices].view(np.int32)
    first_indices = first_indices[
        ((sources[first_indices] << 33) - (bits ^ (bits >> 31) & 0x7FFFFFFF)).argsort()
    ]
    return first_indices[
        arrays.positions_in_group(arrays.run_lengths(sources[first_indices])) < k
    ]
