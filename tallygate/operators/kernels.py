"""Arrow kernels that run inside a Spark task on a block of rows of bounded size."""

from __future__ import annotations

import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Hashable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def walk_chains(block: pa.Table) -> pa.Table:
    """Traverse ``previous`` links within a block and group the nodes into chain segments.

    Adds ``piece`` (the segment's head node), ``position`` within the segment and the segment's
    ``length``. Only the head keeps ``previous``. A cycle within the block is broken before its
    smallest node. A segment linked from outside the block may belong to a larger cycle, so it is
    also split before its smallest node, making that node a segment head.
    """
    block = block.sort_by("node")
    nodes = block["node"].combine_chunks()
    node_count = block.num_rows
    predecessors = pc.index_in(block["previous"], nodes).fill_null(-1).to_numpy()
    successors = np.full(node_count, -1)
    successors[predecessors[predecessors >= 0]] = np.flatnonzero(predecessors >= 0)
    successor_list = successors.tolist()
    is_linked_head = pc.is_valid(block["previous"]).to_numpy() & (predecessors < 0)

    visit_order = []
    lengths = []
    visited = [False] * node_count
    for start in [*np.flatnonzero(predecessors < 0).tolist(), *range(node_count)]:
        path, node = [], start
        while node >= 0 and not visited[node]:
            visited[node] = True
            path.append(node)
            node = successor_list[node]
        if not path:
            continue
        split_index = path.index(min(path)) if is_linked_head[start] else 0
        if split_index:
            is_linked_head[path[split_index]] = True
            lengths.append(split_index)
        lengths.append(len(path) - split_index)
        visit_order.extend(path)

    row_indices = np.array(visit_order)
    segment_starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    ordered_block = block.take(row_indices)
    return (
        ordered_block.drop_columns("previous")
        .append_column(
            "previous",
            pc.if_else(is_linked_head[row_indices], ordered_block["previous"], None),
        )
        .append_column("piece", nodes.take(row_indices[segment_starts]))
        .append_column(
            "position", pa.array(np.arange(1, node_count + 1) - segment_starts)
        )
        .append_column("length", pa.array(np.repeat(lengths, lengths)))
    )


def merge_components(edges: pa.Table) -> pa.Table:
    """Run union-find on edges ``a``-``b``, mapping each ``node`` to its component's ``leader``."""
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist(), strict=True):
        parent[find_root(a)] = find_root(b)
    nodes = list(parent)
    return pa.table({"node": nodes, "leader": [find_root(node) for node in nodes]})


def clip_cells(bins: pa.Table, deviations: int) -> pa.Table:
    """Iteratively sigma-clip one group's integer histogram using exact integer arithmetic.

    Stops on convergence or when a clipping bound falls inside a bin. In the latter case
    ``settled`` is false and the group needs a finer histogram between ``low`` and ``high``.
    """
    bins = bins.sort_by("low")
    lows = bins["low"].to_pylist()
    highs = bins["high"].to_pylist()

    def sum_moments(start: int, stop: int) -> list[int]:
        retained_bins = bins.slice(start, stop - start)
        return [
            int(pc.sum(retained_bins[name]).as_py())
            for name in ("count", "total", "squares")
        ]

    start, stop, iterations = 0, len(lows), bins["steps"][0].as_py()
    while True:
        count, total, sum_squares = sum_moments(start, stop)
        scaled_variance = count * sum_squares - total * total
        scaled_margin = math.isqrt(deviations * deviations * scaled_variance)
        low = max(lows[start], -((scaled_margin - total) // count))
        high = min(highs[stop - 1], (total + scaled_margin) // count)
        converged = (low, high) == (lows[start], highs[stop - 1])
        if converged:
            break
        iterations += 1
        start, stop = bisect_left(highs, low), bisect_right(lows, high)
        if lows[start] < low or highs[stop - 1] > high:
            break
    stats = {
        "low": low,
        "high": high,
        "steps": iterations,
        "settled": converged,
        "kept": count,
        "mean": total / count,
        "deviation": math.sqrt(scaled_variance) / count,
    }
    result = bins.select(["group", "size"]).slice(0, 1)
    for name, value in stats.items():
        result = result.append_column(name, pa.array([value]))
    return result
