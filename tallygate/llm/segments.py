"""Content-defined segmentation, used to route identical windows to the same shard.

A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash (Roberts et
al., Bioinformatics 2004). Identical windows have identical anchors. Consecutive windows usually
share an anchor, and each such run forms a *segment*. Every window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tallygate.llm import arrays

_BLOCK_BYTES = 1 << 16
_CHUNK_WINDOWS = 1 << 18
_BYTE_HASHES = arrays.mix64(np.arange(256, dtype=np.uint64))


def find_segments(
    window: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``key`` and ``segments`` of each ``text``. Texts shorter than a window have none.

    Each segment has a ``start``, a ``length``, an ``anchor`` hash, a 128-bit ``digest`` of its
    bytes and a count of anchor positions (``anchors``). A segment can contain the same window twice
    only if it has multiple anchor positions, as in periodic text.
    """
    for block in arrays.split_batches(batches):
        data, offsets = arrays.flatten_bytes(block["text"])
        chunk_results = [np.empty((5, 0), np.int64)]
        for row_slice in arrays.text_blocks(block["text"], _BLOCK_BYTES):
            end = offsets[row_slice.stop]
            for chunk_start in range(
                offsets[row_slice.start], end - window + 1, _CHUNK_WINDOWS
            ):
                chunk = data[
                    chunk_start : min(chunk_start + _CHUNK_WINDOWS + window - 1, end)
                ]
                chunk_results.append(
                    _segment_chunk(chunk, offsets - chunk_start, window, anchor_length)
                )
        row_indices, starts, lengths, anchor_hashes, anchor_counts = np.concatenate(
            chunk_results, axis=1
        )
        view, absolute_starts = memoryview(data), offsets[row_indices] + starts
        bounds = zip(
            absolute_starts.tolist(), (absolute_starts + lengths).tolist(), strict=True
        )
        digests = [xxhash.xxh3_128_digest(view[start:end]) for start, end in bounds]
        fields = {
            "start": starts.astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchor_hashes,
            "anchors": anchor_counts.astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
        structs = pa.record_batch(fields).to_struct_array()
        segments = arrays.to_list_array(
            structs, np.bincount(row_indices, minlength=len(block))
        )
        yield pa.record_batch({"key": block["key"], "segments": segments})


def _segment_chunk(
    chunk: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> np.ndarray:
    """Return the row index, start, length, anchor hash and anchor count of a chunk's segments."""
    hashes = _sliding_reduce(_BYTE_HASHES[chunk], anchor_length, _combine_hashes)
    position_bits = (_CHUNK_WINDOWS + window).bit_length()
    packed_keys = hashes << position_bits | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_reduce(packed_keys, window - anchor_length + 1, np.minimum)

    is_boundary = np.append(arrays.find_run_starts(minimizers), True)
    is_boundary[
        np.concatenate([offsets, offsets - window + 1]).clip(0, len(minimizers))
    ] = True
    bounds = np.flatnonzero(is_boundary)
    row_indices = offsets.searchsorted(bounds[:-1], "right") - 1
    within_text = bounds[:-1] + window <= offsets[row_indices + 1]
    row_indices = row_indices[within_text]
    starts = bounds[:-1][within_text]
    ends = bounds[1:][within_text]
    anchor_hashes = hashes[minimizers[starts] & (1 << position_bits) - 1].view(np.int64)

    # Periodic text repeats its anchor every period. Merge those runs, one segment per window length.
    is_boundary = arrays.find_run_starts(row_indices) | arrays.find_run_starts(
        anchor_hashes
    )
    is_boundary |= arrays.find_run_starts(
        (starts - np.maximum.accumulate(starts * is_boundary)) // window
    )
    first_runs = np.flatnonzero(is_boundary)
    anchor_counts = np.diff(first_runs, append=len(is_boundary))
    row_indices = row_indices[first_runs]
    starts = starts[first_runs]
    lengths = ends[first_runs + anchor_counts - 1] - starts + window - 1
    return np.stack(
        [
            row_indices,
            starts - offsets[row_indices],
            lengths,
            anchor_hashes[first_runs],
            anchor_counts,
        ]
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Combined ranges may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 32
    mixed += right
    return mixed
