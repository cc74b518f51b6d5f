from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from tallygate.llm import graph_blocks, queries
from tallygate.llm.neighbours import NeighbourIndex
from tests.llm.corpus import read_table_rows, write_tables
from tests.support import assert_same_rows, collect_tuples


def exact_neighbours(
    rows: list[tuple], query_rows: list[tuple], k: int = 20
) -> list[tuple]:
    ids, vectors = (np.array(column) for column in zip(*rows, strict=True))
    neighbours = []
    for query_id, query_vector in query_rows:
        scores = (vectors * query_vector).sum(axis=1)
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_query_has_high_recall_and_exact_scores(spark, largest_data):
    rows = read_table_rows(largest_data, "embeddings")
    actual = collect_tuples(queries.nearest_neighbours(spark, largest_data))
    vectors = dict(rows)
    assert (
        recall(
            actual, exact_neighbours(rows, [row for row in rows if row[0] % 20 == 0])
        )
        > 0.97
    )
    for query_id, _, vec_id, score in actual:
        assert math.isclose(
            score, np.dot(vectors[query_id], vectors[vec_id]), rel_tol=1e-12
        )


def test_held_out_queries_have_high_recall_with_varied_norms_and_duplicates(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3060, 12)) * rng.lognormal(0, 0.4, (3060, 1))).astype(
        np.float32
    )
    vectors[:3000:3] = 2 * vectors[1]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = queries.read_table(
        spark, write_tables(tmp_path, embeddings=rows), "embeddings"
    )
    index = NeighbourIndex.build(
        embeddings_df.filter("vec_id < 3000"), degree=24, block_nodes=300
    )
    assert index.members.count() == 3000 and index.graph.count() == 2001
    actual = collect_tuples(
        index.search(embeddings_df.filter("vec_id >= 3000"), 20, beam_width=64)
    )
    assert recall(actual, exact_neighbours(rows[:3000], rows[3000:])) > 0.9


def test_search_increases_insufficient_beam_width(spark, tmp_path, caplog):
    vectors = np.random.default_rng(1).normal(size=(12_000, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = queries.read_table(
        spark, write_tables(tmp_path, embeddings=rows), "embeddings"
    )
    index = NeighbourIndex.build(embeddings_df, degree=18)
    with caplog.at_level("INFO", "tallygate.llm.neighbours"):
        actual = collect_tuples(
            index.search(embeddings_df.filter("vec_id % 15 = 0"), 20, beam_width=42)
        )
    assert recall(actual, exact_neighbours(rows, rows[::15])) > 0.95
    assert "at beam 84" in caplog.text and "comparing every query" not in caplog.text


def test_search_reaches_disconnected_clusters(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = np.tile(np.eye(80), (13, 1)) + rng.normal(0, 0.01, (1040, 80))
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    embeddings_df = queries.read_table(
        spark, write_tables(tmp_path, embeddings=rows), "embeddings"
    )
    index = NeighbourIndex.build(embeddings_df.filter("vec_id < 960"), degree=8)
    actual = collect_tuples(
        index.search(embeddings_df.filter("vec_id >= 960"), 5, beam_width=64)
    )
    assert recall(actual, exact_neighbours(rows[:960], rows[960:], 5)) > 0.95


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark, tmp_path):
    vectors = {
        0: [1.0, 0.0],
        20: [1.0, 0.0],
        3: [1.0, 5.0],
        2: [1.0, -5.0],
        -40: [-2.0, 0.5],
    }
    valid_rows = list(vectors.items())
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [*valid_rows, valid_rows[2], (None, [9.0, 9.0])]
    rows += [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 2)]
    result_df = queries.nearest_neighbours(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert_same_rows(
        result_df,
        exact_neighbours(valid_rows, [row for row in valid_rows if row[0] % 20 == 0]),
    )


def test_hub_node_does_not_skew_block_assignments():
    num_nodes = 4000
    layout = graph_blocks.GraphLayout(nodes=4000, blocks=10, degree=4)
    columns = {"point": [1.0], "floor": 0.0, "neighbours": [0], "fresh": [True]}
    graph = pa.record_batch(
        {
            "node": range(num_nodes),
            **{name: [value] * num_nodes for name, value in columns.items()},
        }
    )
    (assignments,) = graph_blocks.invite(layout, iter([graph]))
    assert np.bincount(assignments["block"]).max() < 0.15 * len(assignments)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.nearest_neighbours(spark, empty_corpus).count() == 0
