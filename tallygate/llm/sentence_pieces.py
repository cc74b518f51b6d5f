"""SentencePiece encoding and decoding of text columns.

The ``sentencepiece`` library is used only for normalisation. ``StreamingViterbi`` does the
segmentation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallygate.llm import arrays
from tallygate.llm.frames import text_or_empty
from tallygate.llm.lockstep import MAX_CACHED_STEPS, LockstepViterbi
from tallygate.llm.piece_model import BYTE, NORMAL, SPACE, UNKNOWN, PieceModel
from tallygate.llm.viterbi import StreamingViterbi

_ENCODED_BLOCK_BYTES = 8 << 20


class Codec:
    """Per-worker SentencePiece encoder and decoder.

    If no piece crosses a word boundary, all Viterbi paths converge at each boundary. Each distinct
    word in a block is then segmented independently and only once.
    """

    def __init__(
        self, serialized: bytes, remembered_steps: int = MAX_CACHED_STEPS
    ) -> None:
        model = PieceModel.parse(serialized)
        self._normalize = SentencePieceProcessor(model_proto=serialized).normalize
        self._search = LockstepViterbi(
            StreamingViterbi(model), self._as_ids, remembered_steps
        )
        self._ids = model.ids_of(NORMAL)
        (self._unknown,) = model.ids_of(UNKNOWN).values()
        self._byte_ids = [
            token_id for _, token_id in sorted(model.ids_of(BYTE).items())
        ]
        self._by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        self._surfaces = pa.array(model.surfaces(), pa.binary())
        self._added_space = b" " if model.adds_space else b""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        normalized = pa.array(
            map(self._normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = arrays.flatten_bytes(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[_word_starts(data)] = True
        bounds = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, bounds).dictionary_encode()
        encoded = self._search.encode(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        ids = encoded.flatten().to_numpy()
        counts = np.diff(encoded.offsets.to_numpy()[bounds.searchsorted(offsets)])
        if self._byte_ids:
            return arrays.to_list_array(ids, counts)
        # Without byte fallback, consecutive unknown characters collapse into a single id.
        row_indices = arrays.group_indices(counts)
        keep_mask = (
            (ids != self._unknown)
            | arrays.find_run_starts(ids)
            | arrays.find_run_starts(row_indices)
        )
        return arrays.to_list_array(
            ids[keep_mask], np.bincount(row_indices[keep_mask], minlength=len(counts))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        surfaces = self._surfaces.take(ids.flatten()).fill_null(b"")
        joined = pc.binary_join(arrays.to_list_array(surfaces, counts), b"").to_pylist()
        texts = [
            text.removeprefix(self._added_space).decode(errors="replace")
            for text in joined
        ]
        return pa.array(texts, pa.string())

    def _as_ids(self, pieces: Iterable[str]) -> list[int]:
        ids, vocab = [], self._ids
        for piece in pieces:
            if piece in vocab:
                ids.append(vocab[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            else:
                ids.append(self._unknown)
        return ids


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode documents, returning ``doc_id``, ``ids`` and ``round_trip`` for each input row.

    ``round_trip`` is true if decoding the ids reproduces the text, which fails when the model's
    normalisation is lossy. Duplicate rows and null document ids are preserved. Null or empty text
    produces no token ids. Empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        partial(_encode_batches, _broadcast_model(docs, model_file)),
        "doc_id long, ids array<int>, round_trip boolean",
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null lists, null token ids and control pieces decode to an empty string. An out-of-vocabulary id
    raises an error.
    """
    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, _broadcast_model(encoded, model_file)),
        "doc_id long, text string",
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each run of space markers in normalised UTF-8 text."""
    marker = SPACE.encode()
    positions = np.flatnonzero(data == marker[0])
    for i in range(1, len(marker)):
        positions = positions[data[positions + i] == marker[i]]
    return positions[np.diff(positions, prepend=positions[:1]) != len(marker)]


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    return _broadcast_once(df.sparkSession.sparkContext, Path(model_file).read_bytes())


@lru_cache(maxsize=1)
def _broadcast_once(context: SparkContext, serialized: bytes) -> Broadcast:
    """Broadcast the model, caching the broadcast so each worker holds a single codec for it."""
    PieceModel.parse(serialized)
    return context.broadcast({"serialized": serialized})


def _get_codec(model: Broadcast) -> Codec:
    """Return the worker's codec, stored on the broadcast value so later tasks reuse its caches."""
    cache = model.value
    if "codec" not in cache:
        cache["codec"] = Codec(cache["serialized"])
    return cache["codec"]


def _encode_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.split_batches(batches):
        codec = _get_codec(model)
        ids = codec.encode(block["text"])
        round_trip = pc.equal(codec.decode(ids), block["text"])
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "ids": ids, "round_trip": round_trip}
        )


def _decode_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codec = _get_codec(model)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
        )
