from __future__ import annotations

import json
import logging
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallygate.llm import bin_packing, packing, queries
from tallygate.llm.byte_tokens import BlockTokenizer, load_tokenizer_parts
from tests.llm.corpus import read_table_rows
from tests.support import assert_same_rows, collect_tuples

FRAGMENTS = [
    *" \n\t\u00a0a'7é漢!😀\uffff",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    "ab" * 150,
]


def expected_pieces(rows: list[tuple], tokenizer_dir: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.BYTE_TOKENIZER}")
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        bounds = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for piece_index, (start, end) in enumerate(pairwise(bounds)):
            pieces.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    return pieces


def count_valid_sequences(packed_df, capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, *span in sorted(
        collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append(span)
    for spans in sequences.values():
        offsets, lengths = zip(*spans, strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_block_tokenizer_matches_reference_tokenizer(tokenizer_dir, name):
    definition = Path(tokenizer_dir, name).read_text(encoding="utf-8")
    block_tokenizer = BlockTokenizer(*load_tokenizer_parts(definition))
    reference = Tokenizer.from_str(definition)

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    def check(texts):
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, counts = block_tokenizer.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    check()


def test_rank_based_encoding_matches_reference_for_all_supported_characters(
    tokenizer_dir,
):
    definition = Path(tokenizer_dir, queries.BYTE_TOKENIZER).read_text(encoding="utf-8")
    block_tokenizer = BlockTokenizer(*load_tokenizer_parts(definition))
    supported_chars = map(chr, np.flatnonzero(block_tokenizer.is_settled))
    texts = [f"{c}'s a{c}b 1{c}2\n\n{c}!{c}" for c in supported_chars]
    expected = block_tokenizer.tokenizer.encode_batch_fast(
        texts, add_special_tokens=False
    )
    ids, _ = block_tokenizer.encode(pa.array(texts))
    assert block_tokenizer.ranked is not None
    assert ids.tolist() == [
        token_id for encoding in expected for token_id in encoding.ids
    ]


def test_unreachable_token_disables_rank_based_encoding(tokenizer_dir):
    definition = json.loads(
        Path(tokenizer_dir, queries.BYTE_TOKENIZER).read_text(encoding="utf-8")
    )
    byte_vocab = {
        token: token_id
        for token, token_id in definition["model"]["vocab"].items()
        if token_id < 256
    }
    definition["added_tokens"] = []
    definition["model"]["vocab"] = byte_vocab | {"bc": 256, "ab": 257, "abc": 258}
    definition["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    block_tokenizer = BlockTokenizer(*load_tokenizer_parts(json.dumps(definition)))
    assert block_tokenizer.ranked is None
    assert block_tokenizer.encode(pa.array(["abc"]))[0].tolist() == [
        byte_vocab["a"],
        256,
    ]


@pytest.mark.parametrize("capacity", [1, 2, 17, 24])
def test_feasible_bin_weight_never_exceeds_scale(capacity):
    for function in bin_packing.dual_feasible_functions(capacity):
        max_weights = [0]
        for size in range(1, capacity + 1):
            candidates = [
                max_weights[size - n] + function.weights[n] for n in range(1, size + 1)
            ]
            max_weights.append(max(candidates))
        assert max_weights[-1] <= function.scale


@pytest.mark.parametrize(
    ("lengths", "bins"), [([34] * 10, 5), ([51] * 7, 7), ([70, 40] * 4, 6)]
)
def test_dual_feasible_bound_is_tighter_than_total_length_bound(lengths, bins):
    lengths = np.array(lengths)
    function = bin_packing.select_tightest_function(np.bincount(lengths, minlength=101))
    bin_ids, _ = bin_packing.best_fit_decreasing(lengths, 100)
    assert (
        len(set(bin_ids))
        == function.bound(lengths)
        == bins
        > np.ceil(lengths.sum() / 100)
    )


@pytest.mark.parametrize("data", ["larger_data", "odd_corpus", "empty_corpus"])
def test_packs_each_token_once_with_near_optimal_sequence_count(
    spark, tokenizer_dir, request, data
):
    data_dir = request.getfixturevalue(data)
    packed_df = queries.pack_documents(spark, data_dir)
    expected = expected_pieces(read_table_rows(data_dir, "documents"), tokenizer_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    token_count = sum(length for _, _, _, length, _ in expected)
    assert count_valid_sequences(packed_df, 1024) <= 1.02 * token_count / 1024 + 1


def test_exchange_rounds_reduce_optimality_gap_with_small_partitions(spark, caplog):
    pieces_df = spark.range(4000).selectExpr(
        "pmod(hash(id), 100) + 1 AS length", "0 AS offset"
    )
    with caplog.at_level(logging.INFO, packing.log.name):
        packed = packing.pack(pieces_df, 100, partition_size=200)
    initial_count = next(
        record.args[0] for record in caplog.records if record.name == packing.log.name
    )
    assert count_valid_sequences(packed.pieces, 100) == packed.sequences
    assert (
        0
        <= packed.sequences - packed.lower_bound
        < (initial_count - packed.lower_bound) / 2
    )


def test_build_sequences_concatenates_token_ids_in_order(spark, tokenizer_dir):
    docs_df = spark.sql(
        "VALUES (1, 'a b c'), (2, NULL), (3, 'a') AS docs(doc_id, text)"
    )
    pieces_df = packing.tokenize_and_split(
        docs_df, f"{tokenizer_dir}/{queries.BYTE_TOKENIZER}", 7, end_id=2
    )
    (sequence,) = packing.build_sequences(packing.pack(pieces_df, 7).pieces).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [64, 275, 269, 2, 64, 2, 2]
    assert (sequence.doc_ids, sequence.lengths) == ([1, 3, 2], [4, 2, 1])


def test_pack_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(spark.sql("VALUES (5), (NULL), (0), (11) AS pieces(length)"), 10)
