"""Vectorized helpers that process a task's texts without per-byte or per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20
ASCII_SPACE = b" \t\n\v\f\r"


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``block_bytes`` bytes. Longer texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(find_run_starts(group_offsets(lengths)[:-1] // block_bytes))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so each holds about ``block_bytes`` bytes in its ``text`` column."""
    for batch in batches:
        yield from (batch[block] for block in text_blocks(batch["text"], block_bytes))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def token_hashes(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every token and the token count of each text.

    A token is a maximal run of bytes of the same class. Class 0 bytes are delimiters.
    """
    data, offsets = flatten_bytes(texts)
    classes = byte_classes[data]
    is_boundary = np.append(find_run_starts(classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = classes[boundaries[:-1]] != 0
    tokens = to_binary_array(data, boundaries).filter(is_token).dictionary_encode()
    vocab = tokens.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    counts = np.diff(np.searchsorted(boundaries[:-1][is_token], offsets))
    return hashes[tokens.indices.to_numpy()], counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given consecutive group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its group, given consecutive group sizes."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal values."""
    return np.diff(np.flatnonzero(find_run_starts(values)), append=len(values))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and consecutive group sizes."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(counts), pa.int32()), values)
