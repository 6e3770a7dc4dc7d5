"""Byte- and word-level operations on batches of text, without allocating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from matinee.llm.arrays import mix64, parent_indices, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"

# Odd, so that it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` into binary values at the given element offsets, without copying it."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for a lookup table of 256 one-byte values, several times faster than indexing."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    table = np.zeros(256, bool)
    table[list(byte_set)] = True
    return translate(data, table)


class Words:
    """The words in a batch of texts, indexed consecutively across the whole batch.

    A word is a maximal run of bytes without ``separators``. Each byte in ``punctuation`` is a separate word.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, punctuation: bytes = b""
    ):
        self.data, self.text_edges = as_bytes(texts)
        is_word_byte = ~is_in_byte_set(self.data, separators + punctuation)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_edges] = False
        if punctuation:
            is_word_byte |= is_in_byte_set(self.data, punctuation)
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_edges)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def strings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return split_at_offsets(self.data, offsets).take(np.arange(0, 2 * len(self), 2))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and first word index of every sliding window of ``size`` words within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return parent_indices(counts), concat_ranges(self.first[:-1], counts)

    def fingerprints(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each word range ``[start, end)``. Hashes are stable across batches."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self._hashes() * np.full(len(self), _HASH_BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return (
            prefix_sums,
            np.full(len(self) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod(),
        )

    def _hashes(self) -> np.ndarray:
        """Hash each word in eight-byte blocks; most words fit in a single block."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        extra_block_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        offsets = 8 * concat_ranges(1, extra_block_counts)
        extra_blocks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(extra_blocks) + offsets.view(np.uint64))
        )
        return mix64(hashes)
