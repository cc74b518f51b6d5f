"""Vectorized streaming Viterbi search over a batch of words.

The only state carried between characters is the window of uncommitted text. Each step, which maps
a window and a character to the committed token IDs and the remaining window, is therefore computed
once and cached in a transition table. All words in a batch then advance together by array lookups.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygate.llm import arrays
from tallygate.llm.viterbi import StreamingViterbi

MAX_CACHED_STEPS = 1 << 20
# Longer words are too rare to benefit from vectorization, so they are streamed individually.
_MAX_LOCKSTEP_WORD_LENGTH = 128
_END_OF_WORD = sys.maxunicode + 1
_ALPHABET_SIZE = _END_OF_WORD + 1
_ID_LIST_TYPE = pa.list_(pa.int32())


class LockstepViterbi:
    """Batch encoder that produces the same token IDs as ``viterbi``. Its cache resets when full."""

    def __init__(
        self,
        viterbi: StreamingViterbi,
        pieces_to_ids: Callable[[Iterable[str]], list[int]],
        remembered_steps: int = MAX_CACHED_STEPS,
    ) -> None:
        self._viterbi = viterbi
        self._ids_of = pieces_to_ids
        self._remembered_steps = remembered_steps
        self._forget()

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word."""
        if len(self._keys) > self._remembered_steps:
            self._forget()
        lengths = pc.utf8_length(words).to_numpy()
        utf32_bytes = (
            arrays.flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le")
        )
        symbols = np.insert(
            np.frombuffer(utf32_bytes, "<u4"), np.cumsum(lengths), _END_OF_WORD
        )
        word_offsets = arrays.group_offsets(lengths + 1)

        step_ids = np.zeros(len(symbols), np.int32)
        positions = word_offsets[:-1][lengths <= _MAX_LOCKSTEP_WORD_LENGTH]
        window_ids = np.zeros(len(positions), np.int64)
        while len(positions):
            current_symbols = symbols[positions]
            step_ids[positions] = current_steps = self._look_up(
                window_ids * _ALPHABET_SIZE + current_symbols
            )
            is_active = current_symbols != _END_OF_WORD
            positions = positions[is_active] + 1
            window_ids = self._window_after[current_steps[is_active]]

        long_word_indices = np.flatnonzero(lengths > _MAX_LOCKSTEP_WORD_LENGTH)
        streamed_ids = [
            self._ids_of(self._viterbi.pieces(word))
            for word in words.take(long_word_indices).to_pylist()
        ]
        step_ids[word_offsets[long_word_indices]] = len(self._committed) + np.arange(
            len(long_word_indices)
        )
        token_ids = pa.concat_arrays(
            [self._committed, pa.array(streamed_ids, _ID_LIST_TYPE)]
        ).take(step_ids)
        return arrays.to_list_array(
            token_ids.flatten(), np.diff(token_ids.offsets.to_numpy()[word_offsets])
        )

    def _forget(self) -> None:
        """Reset the cache to the empty window and step 0, which commits nothing and sorts last."""
        self._windows, self._window_numbers = [""], {"": 0}
        self._keys, self._step_of_key = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, np.int32
        )
        self._committed, self._window_after = pa.array([[]], _ID_LIST_TYPE), np.zeros(
            1, np.int64
        )

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the step ID for each (window, symbol) key, computing any uncached steps."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        missing_keys = unique_keys[
            self._keys[self._keys.searchsorted(unique_keys)] != unique_keys
        ]
        if len(missing_keys):
            self._learn(missing_keys)
        return self._step_of_key[self._keys.searchsorted(unique_keys)][inverse]

    def _learn(self, keys: np.ndarray) -> None:
        committed_ids, next_window_ids = zip(
            *map(self._step, keys.tolist()), strict=True
        )
        insert_positions = self._keys.searchsorted(keys)
        step_ids = len(self._keys) + np.arange(len(keys))
        self._keys = np.insert(self._keys, insert_positions, keys)
        self._step_of_key = np.insert(self._step_of_key, insert_positions, step_ids)
        self._committed = pa.concat_arrays(
            [self._committed, pa.array(committed_ids, _ID_LIST_TYPE)]
        )
        self._window_after = np.append(self._window_after, next_window_ids)

    def _step(self, key: int) -> tuple[list[int], int]:
        """Compute one step, returning its committed token IDs and the remaining window's ID."""
        window_id, symbol = divmod(key, _ALPHABET_SIZE)
        is_complete = symbol == _END_OF_WORD
        window = self._windows[window_id] + ("" if is_complete else chr(symbol))
        committed_pieces = list(self._viterbi.pieces(window, is_complete))
        next_window = window[sum(map(len, committed_pieces)) :]
        if next_window not in self._window_numbers:
            self._window_numbers[next_window] = len(self._windows)
            self._windows.append(next_window)
        return self._ids_of(committed_pieces), self._window_numbers[next_window]
