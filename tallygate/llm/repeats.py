"""Corpus-wide exact substring deduplication using suffix sorting.

A byte is removed if it falls in a fixed-size byte window that also occurs at another position
(Lee et al., ACL 2022). Texts are split into segments and sharded by anchor, so identical windows
always land in the same shard. Each shard sorts its suffixes with external induced sorting, and
adjacent suffixes whose common prefix covers a full window are duplicates.

Two lossless optimisations run first: duplicate segments are sorted only once and marked as
repeated, and anchors that occur only once across the distinct segments skip the sort. To handle
skew, an anchor whose text exceeds the target shard size is re-segmented with longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallygate.llm import arrays, spans
from tallygate.llm.frames import row_key, text_or_empty, working_space
from tallygate.llm.induced_sort import sort_suffixes
from tallygate.llm.segments import find_segments
from tallygate.llm.spill import SpillConfig, DiskQueue, DiskArray
from tallygate.operators.joins import skew_join
from tallygate.sources.files import Location
from tallygate.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_folder,
)

WINDOW = 400
SHARD_BYTES = 4 << 20
# Each split of a skewed anchor divides (window - anchor_length) by this factor.
_ANCHOR_REDUCTION_FACTOR = 16
_DIGEST_BYTES = 16
_SEGMENTS_TYPE = (
    "array<struct<start: int, length: int, anchor: long, anchors: int, digest: binary>>"
)


@dataclass(frozen=True)
class _SearchConfig:
    window: int
    shard_bytes: int
    disk: SpillConfig


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove repeated passages, returning one row per document.

    The output has ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes. Text is
    processed as UTF-8 bytes, so a span boundary may split a multi-byte character. All occurrences
    are removed, including the first. Matching windows may overlap or come from the same document,
    but a window never crosses documents. Null text is treated as empty. Duplicate rows count as
    repeats of each other, and rows with null or duplicate ids are evaluated on their own text.
    Empty input returns no rows.

    The sort queues spill to ``spill_dir``, which must be mounted on every executor. It defaults to
    the session's shared directory; if that is on remote storage, shards are sorted in memory.
    """
    if window < 1:
        raise ValueError("a window has at least one byte")
    spark = docs.sparkSession
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    with working_space(spark) as keep:
        search = _SearchConfig(
            window, shard_bytes, SpillConfig(spill_dir or _create_spill_folder(spark))
        )
        repeated_spans = keep(_repeated_spans(texts, math.ceil(window / 4), search))

    def slice_text(span: Column) -> Column:
        return F.substring("text", span["start"] + 1, span["end"] - span["start"]).cast(
            "string"
        )

    joined = texts.join(repeated_spans, "key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    retained_parts = F.transform(
        spans.between(F.col("spans"), F.length("text")), slice_text
    )
    return joined.select(
        "key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.col("spans").alias("removed"),
        F.array_join(retained_parts, "").cast("binary").alias("kept"),
    )


def _create_spill_folder(spark: SparkSession) -> str | None:
    """Create a spill directory in shared storage, or return None if tasks cannot mmap from it."""
    location = Location(spark, new_folder(spark, "spill"))
    if urlparse(location.full_path()).scheme != "file":
        return None
    location.make_folder()
    return location.full_path().removeprefix("file:")


def _repeated_spans(
    texts: DataFrame, anchor_length: int, search: _SearchConfig
) -> DataFrame:
    """Return the merged ``spans`` of repeated windows for each ``key`` that has any."""
    occurrences = materialize(
        _find_shared_segments(texts, anchor_length, search.window)
    )
    distinct_segments = materialize(
        occurrences.groupBy("anchor", "digest", "length", "anchors").agg(
            F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("first")
        )
    )
    exact_duplicates = distinct_segments.filter(F.col("copies") > 1).selectExpr(
        "digest", "0 AS start", "length AS end"
    )
    overlaps = _find_overlaps(
        _select_candidate_segments(texts, distinct_segments), anchor_length, search
    )
    spans_by_digest = materialize(
        _merge_spans(exact_duplicates.unionByName(overlaps), "digest")
    )
    matches = skew_join(
        occurrences, spans_by_digest, ["digest"], "inner", spread_by="key"
    )
    relative_spans = matches.select(
        "key", F.col("start").alias("shift"), F.inline("spans")
    )
    absolute_spans = relative_spans.selectExpr(
        "key", "shift + start AS start", "shift + end AS end"
    )
    return _merge_spans(absolute_spans, "key")


def _merge_spans(rows: DataFrame, key: str) -> DataFrame:
    grouped = rows.groupBy(key).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return grouped.withColumn("spans", spans.merge_overlapping(F.col("spans")))


def _find_shared_segments(
    texts: DataFrame, anchor_length: int, window: int
) -> DataFrame:
    """Find segments whose anchor occurs more than once, since only these can contain repeats."""
    schema = StructType([texts.schema["key"]]).add(
        "segments", DataType.fromDDL(_SEGMENTS_TYPE)
    )
    segmented = materialize(
        texts.mapInArrow(partial(find_segments, window, anchor_length), schema)
    )
    segments = segmented.select("key", F.inline("segments"))
    anchor_counts = segments.groupBy("anchor").agg(F.sum("anchors").alias("uses"))
    shared_anchors = materialize(anchor_counts.filter(F.col("uses") > 1))
    return skew_join(
        segments,
        shared_anchors,
        ["anchor"],
        "left_semi",
        spread_by="key",
        matches="uses",
    )


def _select_candidate_segments(
    texts: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    """Return the distinct segments to sort, with their ``text`` and bytes per anchor (``load``)."""
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.sum("anchors").alias("uses"), F.sum("length").alias("load")
    )
    shared_anchors = materialize(anchor_stats.filter(F.col("uses") > 1))
    candidates = skew_join(
        distinct_segments,
        shared_anchors,
        ["anchor"],
        "inner",
        spread_by="digest",
        matches="uses",
    )
    segment_struct = F.struct("anchor", "digest", "load", "first.start", "length")
    segments_by_key = candidates.groupBy(F.col("first.key").alias("key")).agg(
        F.collect_list(segment_struct).alias("segments")
    )

    # Extract substrings before exploding to avoid copying a long text once per segment.
    def with_text(segment: Column) -> Column:
        return segment.withField(
            "text", F.substring("text", segment["start"] + 1, segment["length"])
        )

    joined = texts.dropDuplicates(["key"]).join(segments_by_key, "key")
    return joined.select(F.inline(F.transform("segments", with_text))).drop("start")


def _find_overlaps(
    segments: DataFrame, anchor_length: int, search: _SearchConfig
) -> DataFrame:
    """Return ``digest``, ``start`` and ``end`` for windows repeated among distinct segments."""
    is_skewed = (F.col("load") > search.shard_bytes) & F.lit(
        anchor_length < search.window
    )
    segments, metrics = materialize_with_metrics(
        segments,
        crowded=F.count_if(is_skewed),
        sortable_bytes=F.sum(F.when(~is_skewed, F.col("length"))),
    )
    num_cores = segments.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        num_cores, math.ceil((metrics["sortable_bytes"] or 0) / search.shard_bytes)
    )
    overlaps = (
        segments.filter(~is_skewed)
        .repartition(num_shards, "anchor")
        .select("digest", "text")
        .mapInArrow(partial(_sort_shard, search), "digest binary, start int, end int")
    )
    if metrics["crowded"]:
        skewed_segments = segments.filter(is_skewed).selectExpr("digest AS key", "text")
        next_anchor_length = (
            search.window - (search.window - anchor_length) // _ANCHOR_REDUCTION_FACTOR
        )
        skewed_spans = _repeated_spans(
            skewed_segments, next_anchor_length, search
        ).withColumnRenamed("key", "digest")
        overlaps = overlaps.unionByName(
            skewed_spans.select("digest", F.inline("spans"))
        )
    return overlaps


def _sort_shard(
    search: _SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a shard's segments to disk, sort its suffixes and yield spans of repeated windows."""
    disk_arrays = [
        DiskArray(search.disk, dtype) for dtype in (np.uint8, np.uint8, np.int64)
    ]
    total_bytes = 0
    disk_arrays[2].append(np.zeros(1))
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["text"])
        columns = (
            data,
            arrays.flatten_bytes(batch["digest"])[0],
            total_bytes + offsets[1:],
        )
        for disk_array, values in zip(disk_arrays, columns, strict=True):
            disk_array.append(values)
        total_bytes += len(data)
    text, digests, offsets = (disk_array.finish() for disk_array in disk_arrays)

    for rows in _find_repeated_windows(text, offsets, search).drain():
        positions = rows[:, 0]
        segment_ids = offsets.searchsorted(positions, "right") - 1
        has_gap = np.diff(positions, prepend=positions[0]) > search.window
        run_starts = np.flatnonzero(arrays.find_run_starts(segment_ids) | has_gap)
        run_ends = np.append(run_starts[1:], len(positions)) - 1
        segment_ids = segment_ids[run_starts]
        run_digests = digests.reshape(-1, _DIGEST_BYTES)[segment_ids]
        yield pa.record_batch(
            {
                "digest": [digest.tobytes() for digest in run_digests],
                "start": (positions[run_starts] - offsets[segment_ids]).astype(
                    np.int32
                ),
                "end": (
                    positions[run_ends] + search.window - offsets[segment_ids]
                ).astype(np.int32),
            }
        )


def _find_repeated_windows(
    text: np.ndarray, offsets: np.ndarray, search: _SearchConfig
) -> DiskQueue:
    """Return the positions of duplicate windows, ignoring any that cross a segment boundary."""
    repeat_queue = DiskQueue(search.disk, 1)
    last_group_id = 0
    positions, group_ids = np.empty((2, 0), np.int64)
    last_was_emitted = False
    for suffixes, lcp in sort_suffixes(text, search.window, search.disk):
        block_group_ids = last_group_id + np.cumsum(lcp < search.window)
        last_group_id = block_group_ids[-1]
        in_bounds = (
            suffixes + search.window <= offsets[offsets.searchsorted(suffixes, "right")]
        )
        # Carry over the previous block's last window, since a duplicate pair may span two blocks.
        positions = np.concatenate([positions[-1:], suffixes[in_bounds]])
        group_ids = np.concatenate([group_ids[-1:], block_group_ids[in_bounds]])
        if len(positions) > 1:
            matches_previous = ~arrays.find_run_starts(group_ids)
            is_repeat = matches_previous | np.roll(matches_previous, -1)
            is_repeat[0] &= not last_was_emitted
            repeat_queue.push(positions[is_repeat, None])
            last_was_emitted = is_repeat[-1]
    return repeat_queue
