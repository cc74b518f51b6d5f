"""Streaming Viterbi segmentation into the pieces of a SentencePiece model.

Characters are read one at a time. A lattice node stays active only while a piece may still start
there, so active nodes lie within the maximum piece length. Each holds a backpointer. Whenever the
paths back from all active nodes converge, the pieces up to that node are final and are emitted.

In a unigram model the best path has the highest total score. A BPE model has no such score, but its
output is the unique path in which BPE reproduces every adjacent pair from that pair's characters
(Berglund and van der Merwe, NCMA 2023). Allowing only those transitions gives the exact BPE output.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

from tallygate.llm.piece_model import NORMAL, PieceModel

# A unigram model scores an unknown character this far below the minimum piece score.
UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 1 << 18


class _LatticeNode:
    """A character offset, with the last piece, backpointer and score of the best path to it."""

    __slots__ = ("at", "piece", "previous", "score")

    def __init__(
        self, pos: int, piece: str, previous: _LatticeNode | None, score: float
    ) -> None:
        self.at = pos
        self.piece = piece
        self.previous = previous
        self.score = score


class StreamingViterbi:
    """Segments normalised text of any length, buffering only the uncommitted suffix."""

    def __init__(self, model: PieceModel) -> None:
        self._scores = {
            text: score for text, score, kind in model.pieces if kind == NORMAL
        }
        self._unfinished = {
            text[:end] for text in self._scores for end in range(1, len(text))
        }
        self._unknown_score = min(self._scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._step = self._merged_step if model.is_bpe else self._likeliest_step
        self._may_follow = lru_cache(_MAX_CACHED_PAIRS)(self._survives_merging)

    def pieces(
        self, characters: Iterable[str], is_complete: bool = True
    ) -> Iterator[str]:
        """Yield each piece as soon as it is final. An unknown character becomes its own piece.

        If ``is_complete`` is false, the uncommitted suffix is omitted. The segmentation of that
        suffix does not depend on the preceding pieces.
        """
        prefixes, step = self._unfinished, self._step
        committed = latest = _LatticeNode(0, "", None, 0.0)
        active: list[tuple[_LatticeNode, str]] = []
        for pos, character in enumerate(characters, 1):
            candidates = [(start, text + character) for start, text in active]
            candidates.append((latest, character))
            latest = step(pos, candidates)
            active = [entry for entry in candidates if entry[1] in prefixes]
            if active and active[0][0] is committed:
                continue
            common_ancestor = latest
            for start, _ in active:
                while start is not common_ancestor:
                    if start.at > common_ancestor.at:
                        start = start.previous
                    else:
                        common_ancestor = common_ancestor.previous
            if common_ancestor is not committed:
                yield from _commit_path(common_ancestor)
                committed = common_ancestor
        if is_complete:
            yield from _commit_path(latest)

    def _likeliest_step(
        self, pos: int, candidates: list[tuple[_LatticeNode, str]]
    ) -> _LatticeNode:
        best = None
        for start, text in candidates:
            default_score = self._unknown_score if len(text) == 1 else -math.inf
            score = start.score + self._scores.get(text, default_score)
            if best is None or score > best.score:
                best = _LatticeNode(pos, text, start, score)
        return best

    def _merged_step(
        self, pos: int, candidates: list[tuple[_LatticeNode, str]]
    ) -> _LatticeNode:
        for start, text in candidates:
            # Exactly one transition is valid, so the last (a single character) needs no check.
            if (
                len(text) == 1
                or text in self._scores
                and self._may_follow(start.piece, text)
            ):
                return _LatticeNode(pos, text, start, 0.0)

    def _survives_merging(self, previous_piece: str, piece: str) -> bool:
        """Return whether BPE merges, best score first, rebuild two pieces from their characters."""
        symbols = list(previous_piece + piece)
        scores = self._scores
        while len(symbols) > 1:
            pair_scores = [
                scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(pair_scores)) == -math.inf:
                break
            index = pair_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([previous_piece, piece] if previous_piece else [piece])


def _commit_path(end: _LatticeNode) -> list[str]:
    """Return the pieces on the path to ``end`` and make that node the new lattice root."""
    pieces, node = [], end
    while node.previous is not None:
        pieces.append(node.piece)
        node = node.previous
    end.previous = None
    return pieces[::-1]
