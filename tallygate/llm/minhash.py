"""Shingle sets and one-permutation MinHash signatures for a batch of texts.

A single hash determines each shingle's bin and its rank within it (Li, Owen and Zhang, NIPS 2012).
Each empty bin then copies the first non-empty bin in its own probe sequence, following the optimal
densification scheme of Shrivastava (ICML 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallygate.llm import arrays

_WORD_BYTES = np.array(
    [byte not in arrays.ASCII_SPACE for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle ``hashes`` for each text, with per-text counts in ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build shingles of ``shingle_size`` ASCII-lowercased words. Shorter texts form one shingle."""
        word_hashes, word_counts = arrays.token_hashes(
            pc.ascii_lower(texts), _WORD_BYTES
        )
        text_indices = arrays.group_indices(word_counts)
        positions = arrays.positions_in_group(word_counts)
        remaining_words = word_counts[text_indices] - positions
        shingles = np.zeros(len(word_hashes), np.uint64)
        for offset in range(shingle_size):
            extended_shingles = arrays.mix64(shingles ^ np.roll(word_hashes, -offset))
            shingles = np.where(remaining_words > offset, extended_shingles, shingles)
        is_valid = (remaining_words >= shingle_size) | (positions == 0)
        shingles = shingles[is_valid]
        text_indices = text_indices[is_valid]
        for start, end in pairwise(
            arrays.group_offsets(arrays.run_lengths(text_indices)).tolist()
        ):
            shingles[start:end].sort()
        is_distinct = arrays.find_run_starts(shingles) | arrays.find_run_starts(
            text_indices
        )
        return cls(
            shingles[is_distinct],
            np.bincount(text_indices[is_distinct], minlength=len(word_counts)),
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each shingle set."""
        bounds = pairwise(arrays.group_offsets(self.sizes).tolist())
        return [xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in bounds]

    def signatures(self, num_bins: int) -> np.ndarray:
        """Return a MinHash signature of ``num_bins`` values for each set.

        Two signatures match in a bin with probability equal to the sets' Jaccard similarity.
        """
        bin_indices = arrays.group_indices(self.sizes) * num_bins + _hash_to_bin(
            self.hashes, num_bins
        )
        # Bins are contiguous ranges of the sorted hashes, so each bin's first hash is its minimum.
        is_min = arrays.find_run_starts(bin_indices)
        values = np.zeros(len(self.sizes) * num_bins, np.uint64)
        is_filled = np.zeros(len(values), bool)
        values[bin_indices[is_min]], is_filled[bin_indices[is_min]] = (
            self.hashes[is_min],
            True,
        )

        empty_bins = np.flatnonzero(~is_filled & np.repeat(self.sizes > 0, num_bins))
        for attempt in count():
            if not len(empty_bins):
                return values.reshape(-1, num_bins)
            probes = _hash_to_bin(
                arrays.mix64(np.arange(num_bins, dtype=np.uint64) + attempt * num_bins),
                num_bins,
            )
            source_bins = (
                empty_bins - empty_bins % num_bins + probes[empty_bins % num_bins]
            )
            is_hit = is_filled[source_bins]
            values[empty_bins[is_hit]] = values[source_bins[is_hit]]
            empty_bins = empty_bins[~is_hit]

    def buckets(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Return ``num_bands`` LSH keys per set, each hashing ``rows_per_band`` signature values."""
        signatures = self.signatures(num_bands * rows_per_band).reshape(
            -1, rows_per_band, num_bands
        )
        keys = arrays.mix64(np.arange(num_bands, dtype=np.uint64))
        for row in range(rows_per_band):
            keys = arrays.mix64(keys ^ signatures[:, row])
        return keys.view(np.int64)


def _hash_to_bin(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_bins) >> 32).astype(np.int64)
