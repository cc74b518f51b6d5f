from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallygate.llm import near_duplicates as near
from tallygate.llm import queries, statements
from tallygate.llm.minhash import ShingleSets
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    generate_text,
    write_tables,
)
from tests.llm.sql import assert_matches_sql
from tests.support import assert_same_rows


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def find_canonical_rows(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Return the canonical row of each row's group, using all-pairs Jaccard similarity."""
    shingle_sets, labels = [shingles(text, shingle_size) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            old_label, new_label = labels[a], labels[b]
            labels = [new_label if label == old_label else label for label in labels]
    sorted_indices = sorted(
        range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0)
    )
    return [
        next(rows[i] for i in sorted_indices if labels[i] == label) for label in labels
    ]


def expected_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    return [
        (
            doc_id,
            len(shingles(text, shingle_size)),
            canonical_row[0],
            doc_id == canonical_row[0],
        )
        for (doc_id, text), canonical_row in zip(
            rows, find_canonical_rows(rows, shingle_size), strict=True
        )
    ]


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("size", [5, 40, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    starts = range(0, 200 * size, size)
    texts = [
        make_numbered_words(start, start + length)
        for start in starts
        for length in (size, size * 4 // 5)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(160)
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.015)


def test_query_matches_reference_sql(spark, larger_data):
    result_df = queries.near_duplicate_groups(spark, larger_data)
    assert_matches_sql(result_df, statements.NEAR_DUPLICATE_GROUPS, larger_data)


def test_groups_edge_case_documents_by_text_similarity(spark, odd_corpus):
    result_df = queries.near_duplicate_groups(spark, odd_corpus)
    assert_same_rows(result_df, expected_groups(make_edge_case_documents(), 4))


def test_deduplication_keeps_one_complete_row_per_group(spark, odd_corpus):
    deduplicated_df = near.drop_near_duplicates(
        queries.read_documents(spark, odd_corpus)
    )
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in set(find_canonical_rows(make_edge_case_documents(), 5))
        ],
    )


def test_finds_all_groups_among_texts_near_similarity_threshold(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    texts = [
        make_numbered_words(900, 908),
        make_numbered_words(900, 907),
        make_numbered_words(900, 905),
    ]
    for _ in range(150):
        words = make_numbered_words(0, 80).split()
        for i in rng.sample(range(4, 76, 4), 4):
            words[i] = "changed"
        texts.append(" ".join(words))
    texts += [make_numbered_words(start, start + 50) for start in range(100, 300, 4)]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    docs_df = queries.read_documents(spark, write_tables(tmp_path, documents=rows))
    monkeypatch.setattr(near, "CENTRE_GROWTH", 6)
    # With one row per band, nearly all of these texts hash to the same few LSH buckets.
    result_df = near.find_near_duplicates(
        docs_df, near.SimilarityConfig(words=4, bands=10, rows_per_band=1)
    )
    expected = expected_groups(rows, 4)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 100
    assert_same_rows(result_df, expected)


def test_shared_boilerplate_does_not_cause_quadratic_comparisons(
    spark, tmp_path, monkeypatch
):
    rows = [
        (i, f"{generate_text(0, 100)} {make_numbered_words(20 * i, 20 * i + 16)}")
        for i in range(2000)
    ]
    docs_df = queries.read_documents(spark, write_tables(tmp_path, documents=rows))
    comparison_counts = []
    original_confirmed = near._confirmed

    def count_comparisons(edges_df, *args):
        comparison_counts.append(edges_df.count())
        return original_confirmed(edges_df, *args)

    monkeypatch.setattr(near, "_confirmed", count_comparisons)
    assert near.find_near_duplicates(docs_df).filter("kept").count() == len(rows)
    assert len(rows) <= sum(comparison_counts) < 10 * len(rows)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.near_duplicate_groups(spark, empty_corpus).count() == 0
