"""Suffix array and longest common prefix (LCP) construction by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), with disk-backed priority queues in place of the
suffix array as in Bingmann, Fischer and Osipov (ALENEX 2013). A suffix is *L-type* if it is greater
than the next one and *S-type* otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix that
follows an L-type one. Given the sorted LMS suffixes, an ascending pass sorts all L-type suffixes
and a descending pass sorts the rest. The LMS suffixes themselves are sorted by ranking the LMS
substrings and recursing on the reduced text of ranks.

A queue row is (priority, position, LCP with the previous row). Rows are dequeued in batches, sized
so that no row induced by a batch can sort before a row of that batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tallygate.llm.spill import SpillConfig, DiskQueue

# A priority packs the bucket into its high bits and the insertion order into this many low bits.
_SERIAL_BITS = 32
_SENTINEL = np.iinfo(np.int64).max
_MAX_RUN_STEP = 512

Suffixes = tuple[np.ndarray, np.ndarray]


def sort_suffixes(
    text: np.ndarray, max_lcp: int, spill: SpillConfig
) -> Iterator[Suffixes]:
    """Yield blocks of suffixes in descending order, for a text of fewer than 2**31 symbols.

    Each block holds suffix positions and each suffix's LCP with the previous one, capped at
    ``max_lcp``. Memory usage is independent of the length of the text, which may be memory-mapped.
    """
    if len(text) >= 1 << (_SERIAL_BITS - 1):
        raise ValueError("the text is too long for one shard")
    if not len(text):
        return
    lms_positions = spill.store(_find_lms_positions(text, spill), np.int32)
    reduced_text = _rank_lms_substrings(text, lms_positions, spill)
    # Each symbol of the reduced text represents at least two original symbols.
    reduced_suffixes = sort_suffixes(reduced_text, (max_lcp + 1) // 2, spill)
    for positions, lcp, _ in _induce_sort(
        text,
        _restore_lms_suffixes(text, lms_positions, reduced_suffixes, max_lcp),
        max_lcp,
        spill,
    ):
        yield positions, lcp


def _find_lms_positions(text: np.ndarray, spill: SpillConfig) -> Iterator[np.ndarray]:
    """Yield the LMS positions from left to right, followed by the end-of-text position."""
    run_starts = np.zeros(1, np.int64)
    is_descent = np.zeros(1, bool)
    for block in spill.slices(len(text) - 1):
        symbols = text[block]
        next_symbols = text[block.start + 1 : block.stop + 1]
        change_indices = np.flatnonzero(symbols != next_symbols)
        run_starts = np.concatenate([run_starts[-1:], change_indices + block.start + 1])
        is_descent = np.concatenate(
            [is_descent[-1:], (symbols > next_symbols)[change_indices]]
        )
        yield run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]
    yield np.array([len(text)])


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, spill: SpillConfig
) -> np.ndarray:
    """Return the rank of each LMS substring, which spans one LMS position to the next."""
    unsorted_blocks = (
        lms_positions[block].astype(np.int64)
        for block in spill.slices(len(lms_positions) - 1)
    )
    seeds = ((positions, np.zeros_like(positions)) for positions in unsorted_blocks)
    rank_queue = DiskQueue(spill, 2)
    last_position = last_length = num_distinct = 0
    for positions, _, is_s_type in _induce_sort(text, seeds, 0, spill):
        positions = positions[
            is_s_type & (positions > 0) & (text[positions - 1] > text[positions])
        ]
        if not len(positions):
            continue
        lms_indices = lms_positions.searchsorted(positions.astype(lms_positions.dtype))
        lengths = lms_positions[lms_indices + 1] - positions + 1
        compare_lengths = np.where(
            lengths == _shift_right(lengths, last_length), lengths, 0
        )
        lcp = _common_prefix_length(
            text, positions, _shift_right(positions, last_position), compare_lengths
        )
        ranks = num_distinct + np.cumsum(lcp < lengths)
        rank_queue.push(np.column_stack([lms_indices, ranks]))
        last_position, last_length, num_distinct = positions[-1], lengths[-1], ranks[-1]
    return spill.store(
        (num_distinct - rows[:, 1] for rows in rank_queue.drain()), np.int32
    )


def _restore_lms_suffixes(
    text: np.ndarray,
    lms_positions: np.ndarray,
    reduced_suffixes: Iterable[Suffixes],
    max_lcp: int,
) -> Iterator[Suffixes]:
    """Map sorted suffixes of the reduced text to LMS positions and LCPs in the original text."""
    last_position = len(text)
    for lms_indices, reduced_lcp in reduced_suffixes:
        positions = lms_positions[lms_indices].astype(np.int64)
        base_lcp = np.minimum(
            lms_positions[lms_indices + reduced_lcp] - positions, max_lcp
        )
        extra_lcp = _common_prefix_length(
            text,
            positions + base_lcp,
            _shift_right(positions, last_position) + base_lcp,
            max_lcp - base_lcp,
        )
        yield positions, base_lcp + extra_lcp
        last_position = positions[-1]


def _induce_sort(
    text: np.ndarray, lms_suffixes: Iterable[Suffixes], max_lcp: int, spill: SpillConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Induce all suffixes in descending order, with S-type flags, from descending LMS suffixes."""
    ascending_pass = _coalesce_batches(
        _induce_pass(text, lms_suffixes, 1, max_lcp, spill), spill.block
    )
    l_type_suffixes = (
        (positions[is_induced], lcp[is_induced])
        for positions, lcp, is_induced in ascending_pass
    )
    return _coalesce_batches(
        _induce_pass(text, l_type_suffixes, -1, max_lcp, spill), spill.block
    )


def _induce_pass(
    text: np.ndarray,
    seeds: Iterable[Suffixes],
    direction: int,
    max_lcp: int,
    spill: SpillConfig,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Sort the seeds and the suffixes they induce. Seeds must arrive in reverse output order.

    Yields positions, LCPs, and whether each suffix was induced. Each symbol has two buckets: an
    even one for induced suffixes, followed by an odd one for seeds.
    """

    def get_buckets(positions: np.ndarray) -> np.ndarray:
        return text[positions].astype(np.int64) * (2 * direction)

    queue = DiskQueue(spill, 3)
    serial = 1 << _SERIAL_BITS
    for positions, lcp in _reverse_lcp(seeds):
        serials = serial - 1 - np.arange(len(positions))
        priorities = (get_buckets(positions) + 1 << _SERIAL_BITS) + serials
        queue.push(np.column_stack([priorities, positions, lcp]))
        serial -= len(positions)
    if direction > 0:
        queue.push(np.array([[2 * int(text[-1]) << _SERIAL_BITS, len(text) - 1, 0]]))

    serial = 1
    last_position = len(text)
    lookahead = spill.block
    while len(rows := queue.front()[:lookahead]):
        buckets = rows[:, 0] >> _SERIAL_BITS
        prev_buckets = get_buckets(rows[:, 1] - 1)
        can_induce = (prev_buckets >= buckets) & (rows[:, 1] > 0)
        min_induced_bucket = np.minimum.accumulate(
            np.where(can_induce, prev_buckets, _SENTINEL)
        )
        batch_size = np.count_nonzero(buckets <= min_induced_bucket)
        queue.drop(batch_size)
        lookahead = 4 * batch_size + 1024
        buckets = buckets[:batch_size]
        prev_buckets = prev_buckets[:batch_size]
        can_induce = can_induce[:batch_size]
        positions, lcp, is_induced = (
            rows[:batch_size, 1],
            rows[:batch_size, 2].copy(),
            buckets & 1 == 0,
        )

        bucket = buckets[0]
        if (
            bucket == buckets[-1]
            and (in_run := can_induce & (prev_buckets == bucket)).any()
        ):
            next_rows = queue.front()
            if not len(next_rows) or next_rows[0, 0] >> _SERIAL_BITS > bucket:
                run_positions, is_pending = _induce_runs(
                    text, positions[in_run], spill.block
                )
                positions = np.concatenate([positions, run_positions])
                lcp = np.concatenate([lcp, np.zeros_like(run_positions)])
                is_induced = np.ones(len(positions), bool)
                prev_buckets = get_buckets(positions - 1)
                can_induce = (
                    np.concatenate([~in_run, is_pending])
                    & (prev_buckets >= bucket)
                    & (positions > 0)
                )

        sources = np.flatnonzero(can_induce)
        sources = sources[prev_buckets[sources].argsort(kind="stable")]
        induced_rows = np.zeros((len(sources), 3), np.int64)
        induced_rows[:, 0] = (prev_buckets[sources] << _SERIAL_BITS) + np.arange(
            serial, serial + len(sources)
        )
        induced_rows[:, 1] = positions[sources] - 1
        if max_lcp:
            _fill_boundary_lcp(text, positions, lcp, last_position, max_lcp)
            induced_rows[:, 2] = _compute_induced_lcp(
                lcp, sources, prev_buckets[sources], max_lcp
            )
        queue.push(induced_rows)
        serial = serial + len(sources)
        last_position = positions[-1]
        yield positions, lcp, is_induced


def _induce_runs(
    text: np.ndarray, start_positions: np.ndarray, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Induce suffixes along runs of a repeated symbol in bulk, to avoid one batch per step.

    Returns the positions in order, and a mask of those that have yet to induce their predecessor.
    """
    depth = max(1, min(_MAX_RUN_STEP, max_rows // len(start_positions)))
    candidates = start_positions - np.arange(1, depth + 1)[:, None]
    is_same_symbol = (candidates >= 0) & (
        text.take(candidates, mode="clip") == text[start_positions[0]]
    )
    in_run = np.logical_and.accumulate(is_same_symbol)
    is_pending = np.ones_like(in_run)
    is_pending[:-1] = ~in_run[1:]
    return candidates[in_run], is_pending[in_run]


def _compute_induced_lcp(
    lcp: np.ndarray, sources: np.ndarray, buckets: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Compute the LCP of adjacent suffixes in a bucket as that of their source suffixes plus one."""
    induced_lcp = np.zeros(len(sources), np.int64)
    pair_indices = np.flatnonzero(buckets[1:] == buckets[:-1])
    if len(pair_indices):
        source_lcp = _range_minima(
            lcp, sources[pair_indices] + 1, sources[pair_indices + 1] + 1
        )
        induced_lcp[pair_indices + 1] = np.minimum(source_lcp + 1, max_lcp)
    return induced_lcp


def _fill_boundary_lcp(
    text: np.ndarray,
    positions: np.ndarray,
    lcp: np.ndarray,
    last_position: int,
    max_lcp: int,
) -> None:
    """Fill zero LCPs in place by directly comparing adjacent suffixes not induced together."""
    boundaries = np.flatnonzero(lcp == 0)
    prev_positions = _shift_right(positions, last_position)[boundaries]
    lcp[boundaries] = _common_prefix_length(
        text, positions[boundaries], prev_positions, max_lcp
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max() + 1, len(values)), np.int32)
    table[0] = values
    for level in range(len(table) - 1):
        span = 1 << level
        np.minimum(
            table[level, :-span], table[level, span:], out=table[level + 1, :-span]
        )
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])


def _common_prefix_length(
    text: np.ndarray,
    left_positions: np.ndarray,
    right_positions: np.ndarray,
    max_lcp: np.ndarray | int,
) -> np.ndarray:
    """Return the LCP of the suffixes at each pair of positions, capped at ``max_lcp``."""
    max_lcp = np.minimum(
        max_lcp, len(text) - np.maximum(left_positions, right_positions)
    ).clip(0)
    lcp = np.zeros(len(left_positions), np.int64)
    active = np.flatnonzero(max_lcp)
    offset = 0
    width = 4
    while len(active):
        window_offsets = np.arange(offset, offset + width)
        left_symbols = text.take(
            left_positions[active, None] + window_offsets, mode="clip"
        )
        is_mismatch = np.ones((len(active), width + 1), bool)
        is_mismatch[:, :-1] = left_symbols != text.take(
            right_positions[active, None] + window_offsets, mode="clip"
        )
        match_lengths = is_mismatch.argmax(axis=1)
        lcp[active] += match_lengths
        offset += width
        active = active[(match_lengths == width) & (max_lcp[active] > offset)]
        width = min(4 * width, 64)
    return np.minimum(lcp, max_lcp)


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift values right by one position, inserting ``fill_value`` at the start."""
    return np.concatenate([[fill_value], values[:-1]])


def _reverse_lcp(blocks: Iterable[Suffixes]) -> Iterator[Suffixes]:
    """Realign LCPs so that each refers to the next suffix instead of the previous one."""
    carry = np.empty(0, np.int64)
    for positions, lcp in blocks:
        if len(positions):
            yield np.concatenate([carry, positions[:-1]]), lcp[1 - len(carry) :]
            carry = positions[-1:]
    yield carry, np.zeros_like(carry)


def _coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]], min_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate small batches of parallel arrays until they have at least ``min_rows`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch[0])
        if num_rows >= min_rows:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, num_rows = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
