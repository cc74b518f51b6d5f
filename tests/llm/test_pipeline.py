"""Corpus pipeline tests. The corpus and the credential it contains are synthetic."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tallygate.llm import queries
from tallygate.llm.frames import working_space
from tallygate.sources.workspace import materialize, get_shared_folder
from tests.llm.corpus import make_edge_case_documents, generate_text, write_tables
from tests.llm.test_packing import count_valid_sequences, expected_pieces
from tests.support import assert_same_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    clean = {doc_id: generate_text(doc_id, 300) for doc_id in range(60)}
    low_quality = {
        doc_id: generate_text(doc_id, 300).replace(" ", "### ")
        for doc_id in range(60, 70)
    }
    duplicate = {70: clean[0].replace(" ", "\n")}
    near_duplicate = {71: clean[1] + " ba ne"}
    with_secret = {72: f"{generate_text(72, 300)} password: opensesame"}
    texts = clean | low_quality | duplicate | near_duplicate | with_secret
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 70, 2)]
    data_dir = write_tables(tmp_path, documents=list(texts.items()), labels=labels)
    redacted = clean | {72: with_secret[72].replace("opensesame", "<SECRET>")}
    expected_by_stage = [
        clean | duplicate | near_duplicate | with_secret,
        clean | near_duplicate | with_secret,
        clean | with_secret,
        redacted,
    ]

    docs_df = queries.read_documents(spark, data_dir).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_dtypes = docs_df.dtypes
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        actual_df = docs_df.select("doc_id", "text", "n_chars")
        assert_same_rows(
            actual_df, [(doc_id, text, len(text)) for doc_id, text in expected.items()]
        )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).drop(
        "sequence_id", "offset"
    )
    assert_same_rows(packed_df, expected_pieces(list(redacted.items()), tokenizer_dir))


def test_pipeline_handles_edge_case_documents(spark, odd_corpus, tokenizer_dir):
    duplicates = [
        (1, None),
        (2, ""),
        (None, None),
        (None, generate_text(1, 90)),
        (8, "one "),
    ]
    unique_docs = set(make_edge_case_documents()) - set(duplicates)
    packed_df = corpus_pipeline.run(spark, odd_corpus)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        expected_pieces([*unique_docs], tokenizer_dir),
    )
    assert count_valid_sequences(packed_df, 1024)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0


def test_working_space_removes_temp_tables_and_restores_config_on_error(spark):
    initial_state = set(os.listdir(get_shared_folder(spark))), spark.conf.getAll
    with pytest.raises(ZeroDivisionError), working_space(spark):
        materialize(spark.range(5))
        raise ZeroDivisionError
    assert (
        set(os.listdir(get_shared_folder(spark))),
        spark.conf.getAll,
    ) == initial_state
