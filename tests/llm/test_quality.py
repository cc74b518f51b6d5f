from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallygate.llm import quality, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    write_tables,
)
from tests.support import assert_binomial, assert_same_rows, collect_tuples


def test_predicts_held_out_labels(spark, largest_data):
    labels_df = queries.read_table(spark, largest_data, "labels").filter(
        "doc_id % 2 = 0"
    )
    report_df = quality.resample(
        queries.read_documents(spark, largest_data), labels_df
    ).report()
    kept_by_id = dict(collect_tuples(report_df.select("doc_id", "kept")))
    held_out = [
        (label, kept_by_id[doc_id])
        for doc_id, label in read_table_rows(largest_data, "labels")
        if doc_id % 2
    ]
    positives, negatives = (
        [is_kept for label, is_kept in held_out if label == target] for target in (1, 0)
    )
    assert sum(positives) / len(positives) > 0.99
    assert sum(negatives) / len(negatives) < 0.05


def test_gumbel_max_samples_rows_in_proportion_to_weight(spark):
    df = spark.range(30_000).selectExpr(
        "id", "id DIV 3 AS trial", "id % 3 + 1 AS weight"
    )
    sampling_key = F.log("weight") + quality.gumbel_noise(0, "id")
    sampled_df = df.groupBy("trial").agg(
        F.max_by("weight", sampling_key).alias("weight")
    )
    for weight, count in collect_tuples(sampled_df.groupBy("weight").count()):
        assert_binomial(count, 10_000, weight / 6)


@pytest.mark.parametrize("rank", [0, 1, 777, 4999, 9000])
def test_kth_largest_is_exact_with_ties_and_outliers(spark, rank):
    df = spark.range(5000).selectExpr("if(id = 0, 1e12, hash(id DIV 2) / 7e3) AS value")
    values = [
        math.inf,
        *sorted((value for (value,) in collect_tuples(df)), reverse=True),
    ]
    assert quality.kth_largest(df, F.col("value"), rank) == values[min(rank, 5000)]


def test_resample_returns_requested_size_and_preserves_columns(spark, tmp_path):
    high_quality = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)]
    low_quality = [
        (doc_id, generate_text(doc_id, 200).upper().replace(" ", "!! "))
        for doc_id in range(40, 50)
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(20)),
        (None, 1),
        (41, None),
        (42, 1),
        (42, 0),
    ]
    data_dir = write_tables(
        tmp_path, documents=high_quality + low_quality, labels=labels
    )
    docs_df = queries.read_documents(spark, data_dir)
    selection = quality.resample(
        docs_df, queries.read_table(spark, data_dir, "labels"), 40, max_labels=15
    )
    assert_same_rows(
        selection.apply(docs_df.repartition(5)),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in high_quality],
    )


def test_keeps_all_edge_case_documents_with_zero_log_weight_without_labels(
    spark, odd_corpus
):
    report_df = queries.quality_selection(spark, odd_corpus).select(
        "doc_id", "log_weight", "kept"
    )
    assert_same_rows(
        report_df, [(doc_id, 0.0, True) for doc_id, _ in make_edge_case_documents()]
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.quality_selection(spark, empty_corpus).count() == 0
