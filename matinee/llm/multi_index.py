"""Binary codes from a learned rotation, and an index that finds every code within a Hamming radius.

The rotation is iterative quantisation (Gong and Lazebnik, 2011). The index is multi-index hashing (Norouzi, Punjani
and Fleet, 2012): with m substrings, two codes that differ in at most m * d + t bits differ in at most d bits in one
of the first t + 1 substrings, or in fewer than d in one of the others.
"""

import math
from functools import cache

import numpy as np

from matinee.llm.arrays import sizes_to_offsets, concat_ranges

CODE_BITS = 64

_ROTATION_STEPS = 30


def learn_rotation(unit_vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Learn a projection of unit vectors onto ``CODE_BITS`` axes with low sign-quantisation error.

    The vectors are not centred, so the fraction of differing bits tracks the angle between the original vectors.
    """
    axes = np.linalg.eigh(unit_vectors.T @ unit_vectors).eigenvectors[:, -CODE_BITS:]
    projected = unit_vectors @ axes
    rotation = _nearest_orthogonal(
        np.random.default_rng(seed).normal(size=(axes.shape[1], CODE_BITS))
    )
    for _ in range(_ROTATION_STEPS):
        rotation = _nearest_orthogonal(projected.T @ np.sign(projected @ rotation))
    return axes @ rotation


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Pack the signs of each rotated vector into an unsigned 64-bit code."""
    return np.packbits(vectors @ rotation > 0, axis=1).view(np.uint64).ravel()


def hamming_radius_for_recall(cosines: np.ndarray, recall: float) -> np.ndarray:
    """Return the Hamming radius that covers a vector at each cosine similarity with probability ``recall``.

    Each bit differs with probability angle / pi (Charikar, 2002), so the distance is approximately binomial.
    """
    flip_probs = np.arccos(np.clip(cosines, -1, 1))[:, None] / np.pi
    distances = np.arange(CODE_BITS + 1)
    binomial_coeffs = np.array(
        [math.comb(CODE_BITS, distance) for distance in distances], np.float64
    )
    cdf = np.cumsum(
        binomial_coeffs
        * flip_probs**distances
        * (1 - flip_probs) ** (CODE_BITS - distances),
        axis=1,
    )
    return np.minimum((cdf < recall).sum(axis=1), CODE_BITS)


class MultiIndex:
    """One lookup table per code substring, mapping each substring value to the codes that have it."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        # The optimal substring length is roughly the logarithm of the number of codes.
        self._substring_type = np.dtype(np.uint16 if len(codes) > 2**16 else np.uint8)
        self._bits = 8 * self._substring_type.itemsize
        self._tables = [
            (
                np.argsort(values, kind="stable"),
                sizes_to_offsets(np.bincount(values, minlength=2**self._bits)),
            )
            for values in self._substrings(codes)
        ]

    def probe(
        self, query_codes: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probe the buckets that expand a search from ``radius - 1`` to ``radius``.

        Returns query indices, code indices and their Hamming distances. The probes for radii 0 to r together return
        every code within r bits, possibly with duplicates and more distant codes.
        """
        num_flips, table_index = divmod(radius, len(self._tables))
        postings, offsets = self._tables[table_index]
        buckets = self._substrings(query_codes)[table_index][:, None] ^ _bit_flip_masks(
            self._bits, num_flips
        )
        bucket_sizes = offsets[buckets + 1] - offsets[buckets]
        query_indices = np.repeat(np.arange(len(query_codes)), bucket_sizes.sum(axis=1))
        code_indices = postings[
            concat_ranges(offsets[buckets].ravel(), bucket_sizes.ravel())
        ]
        return (
            query_indices,
            code_indices,
            np.bitwise_count(query_codes[query_indices] ^ self._codes[code_indices]),
        )

    def _substrings(self, codes: np.ndarray) -> np.ndarray:
        return (
            codes.view(self._substring_type)
            .reshape(len(codes), CODE_BITS // self._bits)
            .T
        )


@cache
def _bit_flip_masks(bits: int, flipped: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(2**bits)) == flipped)


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
