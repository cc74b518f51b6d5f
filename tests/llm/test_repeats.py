from __future__ import annotations

import hashlib
import os
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygate.llm import queries, repeats
from tallygate.llm.induced_sort import sort_suffixes
from tallygate.llm.spill import SpillConfig, DiskQueue
from tests.llm.corpus import generate_text, read_table_rows, write_tables
from tests.support import assert_same_rows

REPEATED_BYTE_PATTERNS = st.tuples(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=6), st.integers(1, 12)
)


def expected_removal_masks(
    rows: list[tuple], window_size: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return each document's ID, bytes and removal mask, using a brute-force window count."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows, strict=True):
        mask = np.zeros(len(text), bool)
        for start in np.flatnonzero([counts[window] > 1 for window in doc_windows]):
            mask[start : start + window_size] = True
        result.append((doc_id, np.frombuffer(text, np.uint8), mask))
    return result


@pytest.mark.parametrize(("block", "buffer"), [(4, 8), (1 << 14, 1 << 18)])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, block, buffer):
    @settings(deadline=None, max_examples=60, database=None)
    @given(
        st.lists(REPEATED_BYTE_PATTERNS, max_size=8),
        st.sampled_from([1, 5, 400]),
        st.booleans(),
    )
    def check(patterns, max_lcp, on_disk):
        text = b"".join(bytes(pattern) * count for pattern, count in patterns)
        suffix_array = sorted(
            range(len(text)), key=lambda start: text[start:], reverse=True
        )
        expected_lcps = [
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in pairwise(suffix_array)
        ]
        spill_config = SpillConfig(str(tmp_path) if on_disk else None, block, buffer)
        blocks = list(
            sort_suffixes(np.frombuffer(text, np.uint8), max_lcp, spill_config)
        )
        assert [start for positions, _ in blocks for start in positions] == suffix_array
        actual_lcps = [length for _, lcps in blocks for length in lcps]
        assert actual_lcps[1:] == [min(length, max_lcp) for length in expected_lcps]

    check()
    assert not os.listdir(tmp_path)


def test_disk_queue_keeps_priority_order_with_interleaved_pushes(tmp_path):
    queue, pending = DiskQueue(SpillConfig(str(tmp_path), block=16, buffer=50), 2), []
    for priorities in np.split(np.random.default_rng(0).permutation(3000), 100):
        queue.push(np.column_stack([priorities, -priorities]))
        popped = queue.front()[:7]
        queue.drop(len(popped))
        pending = sorted([*pending, *priorities])
        assert popped.tolist() == [
            [priority, -priority] for priority in pending[: len(popped)]
        ]
        pending = pending[len(popped) :]
    assert np.concatenate(list(queue.drain()))[:, 0].tolist() == pending


def test_sort_peak_memory_is_well_below_suffix_array_size(tmp_path):
    spill_config = SpillConfig(str(tmp_path), block=1024, buffer=4096)
    text = spill_config.store(
        [np.frombuffer(generate_text(1, 60_000).encode(), np.uint8)], np.uint8
    )
    tracemalloc.start()
    try:
        suffix_count = sum(
            len(positions) for positions, _ in sort_suffixes(text, 400, spill_config)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert suffix_count == len(text) and peak_bytes < 16 * len(text) / 4


@pytest.mark.parametrize("data", ["usual_data", "odd_corpus", "empty_corpus"])
def test_repeated_passages_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = [
        (
            doc_id,
            len(text),
            int(mask.sum()),
            int(np.count_nonzero(np.diff(mask.astype(int), prepend=0) > 0)),
            hashlib.sha256(text[~mask]).hexdigest(),
        )
        for doc_id, text, mask in expected_removal_masks(
            read_table_rows(data_dir, "documents"), 400
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_frequent_passage_is_split_across_shards_and_removed(
    spark, tmp_path, monkeypatch
):
    passage = generate_text(0, 30).replace("a", "ä")
    texts = [
        f"{generate_text(n, 8)}{passage[n % 9 : 20 + n]}{generate_text(-n, 8)}"
        for n in range(1, 120)
    ]
    texts += [
        "ab" * 21,
        "xy" * 20,
        "q" * 41,
        generate_text(500, 9)[:30],
        generate_text(500, 9)[30:],
        generate_text(500, 9),
    ]
    rows = list(enumerate(texts))
    anchor_lengths = []
    original_repeated_spans = repeats._repeated_spans

    def spy_repeated_spans(texts, anchor_length, *args):
        anchor_lengths.append(anchor_length)
        return original_repeated_spans(texts, anchor_length, *args)

    monkeypatch.setattr(repeats, "_repeated_spans", spy_repeated_spans)
    docs_df = queries.read_documents(spark, write_tables(tmp_path, documents=rows))
    actual_df = repeats.remove_repeats(docs_df, window=40, shard_bytes=1000)
    expected = [
        (doc_id, text[~mask].tobytes())
        for doc_id, text, mask in expected_removal_masks(rows, 40)
    ]
    assert_same_rows(actual_df.select("doc_id", "kept"), expected)
    assert len(anchor_lengths) > 1
