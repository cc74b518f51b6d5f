"""Batch tokenization from a ``tokenizers`` file, encoding each distinct word only once.

``tiktoken`` runs BPE merges several times faster than ``tokenizers``. It is loaded with the file's
vocabulary and used only for words on which both libraries are guaranteed to agree.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallygate.llm import arrays

# The byte-level pre-tokenizer's regex, and the bytes that map to their own code points.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# A Unicode noncharacter, so it never appears in a word routed to tiktoken.
_WORD_END = "\uffff"
# Rank-based merging can take quadratic time in a word's byte length.
_MAX_RANKED_WORD_LENGTH = 256


@dataclass(frozen=True)
class BlockTokenizer:
    """Produces the same ids as ``tokenizer`` for each full text, without adding special tokens.

    A byte-level tokenizer never merges across the space before a word, so words can be encoded
    independently. If there is no equivalent tiktoken encoding (``ranked``), texts are encoded whole.
    """

    tokenizer: Tokenizer
    ranked: Encoding | None
    is_settled: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's token count. Null is treated as empty."""
        if self.ranked is None:
            encoded = self._one_by_one(texts)
            text_starts = np.arange(len(texts) + 1)
        else:
            data, offsets = arrays.flatten_bytes(texts)
            boundaries = _find_word_boundaries(data, offsets)
            words = arrays.to_binary_array(data, boundaries).dictionary_encode()
            encoded = self._encode_words(words.dictionary).take(words.indices)
            text_starts = np.searchsorted(boundaries, offsets)
        counts = np.diff(encoded.offsets.to_numpy()[text_starts])
        return encoded.flatten().to_numpy(), counts.astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_slow = self._is_unusual(words)
        fast_words = words.filter(~is_slow)
        slow_words = words.filter(is_slow)
        encoded = pa.concat_arrays(
            [self._by_rank(fast_words), self._one_by_one(slow_words)]
        )
        positions = np.where(
            is_slow, len(fast_words) + np.cumsum(is_slow), np.cumsum(~is_slow)
        )
        return encoded.take(positions - 1)

    def _is_unusual(self, words: pa.Array) -> np.ndarray:
        """Flag slow-path words: too long, or containing an added token or unstable code point."""
        data, offsets = arrays.flatten_bytes(words)
        is_slow = np.diff(offsets) > _MAX_RANKED_WORD_LENGTH
        for token in self.tokenizer.get_added_tokens_decoder().values():
            is_slow |= pc.match_substring(words, token.content).to_numpy(
                zero_copy_only=False
            )
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        unstable_offsets = char_offsets[~self.is_settled.take(code_points, mode="clip")]
        is_slow[np.searchsorted(offsets, unstable_offsets, side="right") - 1] = True
        return is_slow

    def _by_rank(self, words: pa.Array) -> pa.ListArray:
        word_strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        text = _WORD_END.join([*word_strings, ""])
        ids = self.ranked.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )
        is_end = ids == self.ranked.encode_single_token(_WORD_END)
        return arrays.to_list_array(
            ids[~is_end], np.diff(np.flatnonzero(is_end), prepend=-1) - 1
        )

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        ids_per_text = [
            self.tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[
                0
            ].ids
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), np.uint32)
        return arrays.to_list_array(ids, np.fromiter(map(len, ids_per_text), np.int64))


def load_tokenizer_parts(
    tokenizer_json: str,
) -> tuple[Tokenizer, Encoding | None, np.ndarray]:
    """Build the ``BlockTokenizer`` fields from tokenizer JSON, as a tuple that can be broadcast."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rank_encoding = (
        _build_rank_encoding(tokenizer) if _splits_at_words(tokenizer) else None
    )
    return tokenizer, rank_encoding, _stable_code_points()


def _stable_code_points() -> np.ndarray:
    """Flag code points up to U+FFFF that are old enough for all regex engines to classify alike."""
    old_category = unicodedata.ucd_3_2_0.category
    new_category = unicodedata.category
    characters = map(chr, range(0x10000))
    return np.array(
        [old_category(c) == new_category(c) not in ("Cn", "Cs") for c in characters]
    )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _build_rank_encoding(tokenizer: Tokenizer) -> Encoding | None:
    """Convert the BPE merges to a tiktoken encoding, or return ``None`` if the ids could differ.

    Rank-based merging joins any adjacent pair that forms a token, whereas a merge rule joins one
    specific pair. The two are equivalent if ids increase in merge order and every token's string
    encodes to that single token.
    """
    model = tokenizer.model
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    if not isinstance(model, BPE) or model.dropout or model.ignore_merges:
        return None
    merged_tokens = [
        "".join(pair) for pair in json.loads(tokenizer.to_str())["model"]["merges"]
    ]
    nonprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(nonprintable_bytes, start=256))
    tokens = [*map(chr, (*_PRINTABLE_BYTES, *byte_decoder)), *merged_tokens]
    if any(
        [part.value for part in model.tokenize(token)] != [token] for token in tokens
    ):
        return None
    if (np.diff([vocab[token] for token in merged_tokens]) <= 0).any():
        return None
    return Encoding(
        "ranked",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks={
            t.translate(byte_decoder).encode("latin-1"): vocab[t] for t in tokens
        },
        special_tokens={_WORD_END: max(vocab.values()) + 1},
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces adjacent to a visible ASCII character."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
