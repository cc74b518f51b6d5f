from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallygate.llm import queries, statements
from tallygate.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, make_edge_case_documents
from tests.llm.sql import assert_matches_sql
from tests.support import assert_same_rows, collect_tuples


def group_by_normalised_text(rows: list[tuple]) -> dict[str, list[tuple]]:
    """Group rows by normalised text, with the canonical row first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[re.sub("[ \t-\r]", "", row[1] or "")].append(row)
    return groups


def test_query_matches_reference_sql(spark, larger_data):
    result_df = queries.exact_duplicate_groups(spark, larger_data)
    assert_matches_sql(result_df, statements.EXACT_DUPLICATE_GROUPS, larger_data)


def test_groups_edge_case_documents_by_normalised_text(spark, odd_corpus):
    expected = [
        (
            row[0],
            rows[0][0],
            len(rows),
            row == rows[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, rows in group_by_normalised_text(make_edge_case_documents()).items()
        for row in rows
    ]
    assert_same_rows(queries.exact_duplicate_groups(spark, odd_corpus), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark, odd_corpus):
    deduplicated_df = drop_exact_duplicates(queries.read_documents(spark, odd_corpus))
    assert_same_rows(
        deduplicated_df,
        [
            (*rows[0], *CONFLICTING_COLUMN_NAMES)
            for rows in group_by_normalised_text(make_edge_case_documents()).values()
        ],
    )


def test_reduces_hot_key_over_multiple_pairwise_merge_rounds(spark):
    docs_df = spark.range(3000, numPartitions=37).selectExpr(
        "id AS doc_id",
        "concat(if(id % 3 = 0, 'hot', string(id % 750)), if(id = 1500, ' ', '')) AS text",
    )
    expected = [
        (doc_id, rows[0][0], len(rows))
        for rows in group_by_normalised_text(collect_tuples(docs_df)).values()
        for doc_id, _ in rows
    ]
    result_df = find_exact_duplicates(docs_df, fan_in=2, compare_texts=False)
    assert_same_rows(result_df.select("doc_id", "keep_id", "group_size"), expected)


def test_digest_collision_raises_instead_of_dropping_documents(spark):
    docs_df = spark.range(10, 20, numPartitions=10).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    with pytest.raises(Exception, match="different texts have the same digest"):
        find_exact_duplicates(docs_df, digest=F.length, compare_texts=False)


def test_text_comparison_detects_collision_of_both_hashes(spark, monkeypatch):
    docs_df = spark.range(300, numPartitions=5).selectExpr(
        "id AS doc_id", "if(id = 77, 'odd', 'hot') AS text"
    )
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    with pytest.raises(ValueError, match="different texts have the same digest"):
        find_exact_duplicates(docs_df, digest=F.length)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.exact_duplicate_groups(spark, empty_corpus).count() == 0
