"""Bitmap filter that prunes dissimilar pairs of sets using 1/12 of their size (after Sandes, Teodoro and Melo, 2020).

Each shingle flips one bit. A shared shingle flips the same bit in both bitmaps, so their Hamming distance is a lower
bound on the size of the sets' symmetric difference. The filter therefore has no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pregame.llm import batches
from pregame.llm.shingles import combine_hashes

SHINGLES_PER_WORD = 12


def build_bitmaps(shingle_lists: pa.ListArray, n_words: np.ndarray) -> np.ndarray:
    """Return the concatenated bitmaps of `shingle_lists`. `n_words` gives each bitmap's length in 64-bit words."""
    parent_indices = shingle_lists.value_parent_indices().to_numpy()
    offsets = batches.lengths_to_offsets(n_words)
    hashes = (
        combine_hashes(shingle_lists.flatten().to_numpy().view(np.uint64), np.uint64(0))
        >> 24
    ).view(np.int64)
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words,
        offsets[parent_indices] + (hashes >> 6) % n_words[parent_indices],
        1 << (hashes & 63),
    )
    return words.view(np.uint64)


@dataclass(frozen=True)
class Sketches:
    """Per-set shingle counts (`sizes`), non-recurring counts (`n_lone`) and bitmaps of recurring shingles (`words`)."""

    words: np.ndarray
    sizes: np.ndarray
    n_lone: np.ndarray

    def may_link(
        self, row: int, candidates: np.ndarray | slice, threshold_pct: int
    ) -> np.ndarray:
        """Return a mask of the `candidates` whose similarity to `row` could reach `threshold_pct`."""
        hamming_distance = np.bitwise_count(
            self.words[candidates] ^ self.words[row]
        ).sum(axis=1, dtype=np.int32)
        min_symmetric_diff = np.maximum(
            hamming_distance + self.n_lone[candidates] + self.n_lone[row],
            abs(self.sizes[candidates] - self.sizes[row]),
        )
        return (100 + threshold_pct) * min_symmetric_diff <= (100 - threshold_pct) * (
            self.sizes[candidates] + self.sizes[row]
        )
