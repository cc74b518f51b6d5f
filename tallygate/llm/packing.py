"""Pack documents into training sequences, minimizing padding against a provable lower bound.

Pieces are stratified by length into partitions of bounded size, and each partition is packed with
best-fit decreasing. A dual-feasible function, selected for the whole corpus, then gives each
partition a lower bound. A partition that meets its bound is optimal and releases only its
least-filled sequence for exchange. Any other partition releases everything except its exact-fit
pairs, which no packing can improve on. Released sequences are repartitioned intact and repacked
until the improvement is negligible. A new packing is accepted only if it is no worse.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallygate.llm import arrays
from tallygate.llm.bin_packing import (
    DualFeasibleFunction,
    best_fit_decreasing,
    select_tightest_function,
)
from tallygate.llm.byte_tokens import BlockTokenizer, load_tokenizer_parts
from tallygate.llm.frames import working_space
from tallygate.sources.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

PIECES_PER_PARTITION = 20_000
_TOKENIZED_BLOCK_BYTES = 8 << 20
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_exchanged boolean"
)


@dataclass(frozen=True)
class PackingResult:
    """The packed ``pieces``, the number of ``sequences`` used, and a lower bound on that number."""

    pieces: DataFrame
    sequences: int
    lower_bound: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and ``ids`` (encoded as
    little-endian uint32). Only a document's first piece may be shorter than ``capacity``. Null or
    empty text yields just ``end_id``. Each row is a separate document, even if its id is null or
    duplicated.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_parts = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer_parts(tokenizer_json)
    )
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        partial(_tokenize_and_split_batches, broadcast_parts, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces_df: DataFrame, capacity: int, partition_size: int = PIECES_PER_PARTITION
) -> PackingResult:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, overwriting those columns.

    Raises an error if any ``length`` is null or outside 1 to ``capacity``. Duplicate rows are
    placed separately. Empty input produces no sequences.
    """
    spark = pieces_df.sparkSession
    length = F.col("length").cast("long")
    row_struct = F.struct("*").alias("whole")
    indexed_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("item"),
            length.alias("length"),
            row_struct,
        )
    )
    histogram = _length_histogram(indexed_df, capacity)
    bound_function = select_tightest_function(histogram)
    lower_bound = math.ceil(bound_function.total(histogram))
    initial_df = indexed_df.selectExpr(
        "item", "length", "item AS sequence_id", "0L AS offset"
    )
    finalized_dfs = [initial_df.filter(length == capacity)]
    pending_df = initial_df.filter(length < capacity)
    num_finalized = int(histogram[capacity])
    num_pending_pieces = int(histogram[:capacity].sum())
    num_sequences = num_finalized + num_pending_pieces

    def repack(partition: pa.Table) -> pa.Table:
        return _repack(partition, capacity, bound_function)

    with working_space(spark) as persist_result:
        for seed in count():
            num_partitions = max(1, math.ceil(num_pending_pieces / partition_size))
            is_first, is_exchanged = F.col("offset") == 0, F.col("is_exchanged")
            packed_df, metrics = materialize_with_metrics(
                _partition_pieces(pending_df, num_partitions, seed).applyInArrow(
                    repack, _PLACEMENT_SCHEMA
                ),
                sequences=F.count_if(is_first),
                fixed=F.count_if(is_first & ~is_exchanged),
                loose_pieces=F.count_if(is_exchanged),
            )
            improvement = num_sequences - (num_finalized + metrics["sequences"])
            num_sequences, num_finalized = (
                num_sequences - improvement,
                num_finalized + metrics["fixed"],
            )
            log.info(
                "packed into %d sequences; none can have under %d",
                num_sequences,
                lower_bound,
            )
            finalized_dfs.append(packed_df.filter(~is_exchanged).drop("is_exchanged"))
            pending_df = packed_df.filter(is_exchanged).drop("is_exchanged")
            num_pending_pieces = metrics["loose_pieces"]
            if (
                num_sequences == lower_bound
                or num_partitions == 1
                or improvement <= num_partitions // 4
            ):
                break
        placements_df = persist_result(
            reduce(DataFrame.union, finalized_dfs, pending_df).drop("length")
        )
    result_df = indexed_df.join(placements_df, "item").select(
        "whole.*", "sequence_id", "offset"
    )
    return PackingResult(result_df, num_sequences, lower_bound)


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _tokenize_and_split_batches(
    parts: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = BlockTokenizer(*parts.value)
    for block in arrays.split_batches(batches, _TOKENIZED_BLOCK_BYTES):
        ids, token_counts = tokenizer.encode(block["text"])
        ids = np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4", copy=False)
        full_pieces, remainders = np.divmod(token_counts, capacity)
        doc_idx = arrays.group_indices(full_pieces + 1)
        piece_idx = arrays.positions_in_group(full_pieces + 1)
        lengths = np.where(piece_idx == 0, remainders[doc_idx] + 1, capacity)
        offsets = arrays.group_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": offsets[:-1] - arrays.group_offsets(token_counts + 1)[doc_idx],
                "length": lengths,
                "ids": arrays.to_binary_array(ids, ids.itemsize * offsets).cast(
                    pa.binary()
                ),
            }
        )


def _length_histogram(pieces_df: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for value, frequency in pieces_df.groupBy(length).count().collect():
        histogram[value] = frequency
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _partition_pieces(
    pieces_df: DataFrame, num_partitions: int, seed: int
) -> GroupedData:
    """Partition pieces round-robin by length on the first pass, then by a seeded sequence id hash."""
    if seed:
        partition_key = F.xxhash64("sequence_id", F.lit(seed))
    else:
        pieces_df = pieces_df.sortWithinPartitions("length", "item")
        partition_key = F.monotonically_increasing_id()
    return pieces_df.withColumn(
        "home", F.pmod(partition_key, F.lit(num_partitions))
    ).groupBy("home")


def _repack(
    partition: pa.Table, capacity: int, bound_function: DualFeasibleFunction
) -> pa.Table:
    """Repack one partition and flag the sequences to repartition in the next pass."""
    partition = partition.sort_by("item")
    items, lengths, sequence_ids, offsets = (
        partition[name].to_numpy()
        for name in ("item", "length", "sequence_id", "offset")
    )
    first_item_idx, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) <= np.count_nonzero(offsets == 0):
        sequence_ids = items[first_item_idx]
        offsets = new_offsets
    _, sequence_idx, piece_counts = np.unique(
        sequence_ids, return_inverse=True, return_counts=True
    )
    sequence_lengths = np.bincount(sequence_idx, lengths)
    is_exchanged = ((sequence_lengths < capacity) | (piece_counts > 2))[sequence_idx]
    if len(sequence_lengths) == bound_function.bound(lengths):
        is_exchanged &= sequence_idx == sequence_lengths.argmin()
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "is_exchanged": is_exchanged,
        }
    )
