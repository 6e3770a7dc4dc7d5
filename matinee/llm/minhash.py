"""Word n-gram sets, MinHash LSH banding, and vectorised exact set intersection counts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matinee.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    mix64,
    parent_indices,
    chunk_slices,
    concat_ranges,
)
from matinee.llm.texts import Words

# Enumerating one pair of sets that share an n-gram costs about as much as this many cells of a matrix product.
_CELLS_PER_PAIR = 256
_CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, hash_budget: int = 256
    ) -> "Banding":
        """Return the most selective banding that finds a pair at ``threshold`` with probability ``recall``.

        Uses the largest row count whose required bands fit ``hash_budget``, falling back to a single row.
        """
        if not 0 < threshold <= 1 or not 0 < recall < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )

        def make_banding(rows: int) -> "Banding":
            return cls(
                (
                    math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
                    if threshold < 1
                    else 1
                ),
                rows,
            )

        best = make_banding(1)
        while (
            candidate := make_banding(best.rows + 1)
        ).bands * candidate.rows <= hash_budget:
            best = candidate
        return best

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class NgramSets:
    """The distinct 64-bit hashes of each text's n-grams of ``size`` words.

    A shorter text yields one n-gram, and a text without words yields none. ``rows`` indexes the texts with n-grams.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts)
        self.rows = np.flatnonzero(words.counts)
        ngram_lengths = np.minimum(words.counts[self.rows], size)
        ngram_counts = words.counts[self.rows] - ngram_lengths + 1
        starts = concat_ranges(words.first[self.rows], ngram_counts)
        hashes = words.fingerprints(
            starts, starts + np.repeat(ngram_lengths, ngram_counts)
        )
        offsets = sizes_to_offsets(ngram_counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1]] = True
        self.hashes = hashes[is_first]
        self.sizes = np.add.reduceat(is_first, offsets[:-1], dtype=np.int64)
        self._starts = sizes_to_offsets(self.sizes)[:-1]

    def split(self) -> list[np.ndarray]:
        """Split the hashes into one array per set."""
        return np.split(self.hashes, self._starts[1:])

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the two halves of each set's 128-bit digest."""
        return tuple(
            np.add.reduceat(hashes, self._starts).view(np.int64)
            for hashes in (self.hashes, mix64(self.hashes))
        )

    def band_hashes(self, banding: Banding) -> np.ndarray:
        """Return a matrix with one hash per set and band. Each band uses a different seed."""
        values = (self.hashes ^ (self.hashes >> 32)).astype(np.uint32)
        permuted = np.empty_like(values)
        # The values are already random, so multiplying by an odd number permutes them well enough.
        factors = (
            mix64(
                np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        minhashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), self._starts)
            for factor in factors
        ]
        hashes = mix64(np.arange(1, banding.bands + 1, dtype=np.uint64))[:, None]
        for row in np.reshape(
            minhashes, (banding.rows, banding.bands, len(self.sizes))
        ):
            hashes = mix64(hashes + row)
        return hashes.T.view(np.int64)

    def overlaps(self, left: slice, right: slice) -> np.ndarray:
        """Return the matrix of intersection sizes between the ``left`` sets and the ``right`` sets.

        N-grams shared by many pairs are counted with a matrix product, and the rest by enumerating pairs.
        """
        unique_hashes, ngram_ids = np.unique(self.hashes, return_inverse=True)
        offsets = sizes_to_offsets(self.sizes)
        indexes = [
            _InvertedIndex(
                ngram_ids[offsets[side.start] : offsets[side.stop]],
                self.sizes[side],
                len(unique_hashes),
            )
            for side in (left, right)
        ]
        num_left, num_right = (index.set_count for index in indexes)
        pair_counts = indexes[0].counts * indexes[1].counts
        is_common = pair_counts * _CELLS_PER_PAIR > num_left * num_right
        overlaps = np.zeros((num_left, num_right), np.int64)
        common_ids = np.flatnonzero(is_common)
        rare_ids = np.flatnonzero(~is_common & (pair_counts > 0))
        for chunk in chunk_slices(
            np.full(len(common_ids), num_left + num_right), _CELLS_PER_BATCH
        ):
            overlaps += (
                indexes[0].matrix(common_ids[chunk]).T
                @ indexes[1].matrix(common_ids[chunk])
            ).astype(np.int64)
        for chunk in chunk_slices(pair_counts[rare_ids], _CELLS_PER_BATCH):
            ngram_positions, left_sets = indexes[0].holders(rare_ids[chunk])
            left_positions, right_sets = indexes[1].holders(
                rare_ids[chunk][ngram_positions]
            )
            overlaps += np.bincount(
                left_sets[left_positions] * num_right + right_sets,
                minlength=overlaps.size,
            ).reshape(overlaps.shape)
        return overlaps


class _InvertedIndex:
    """Maps each n-gram id to the sets that contain it."""

    def __init__(self, ngram_ids: np.ndarray, set_sizes: np.ndarray, ngram_count: int):
        self.set_count = len(set_sizes)
        self.counts = np.bincount(ngram_ids, minlength=ngram_count)
        self._starts = sizes_to_offsets(self.counts)
        self._sets = parent_indices(set_sizes)[np.argsort(ngram_ids)]

    def holders(self, ngram_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return postings as parallel arrays: an index into ``ngram_ids`` and a set that contains that n-gram."""
        counts = self.counts[ngram_ids]
        return (
            parent_indices(counts),
            self._sets[concat_ranges(self._starts[ngram_ids], counts)],
        )

    def matrix(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return a binary incidence matrix with one row per entry of ``ngram_ids`` and one column per set."""
        incidence = np.zeros((len(ngram_ids), self.set_count), np.float32)
        incidence[self.holders(ngram_ids)] = 1
        return incidence
