"""Encode text to token ids with a ``tokenizers`` vocabulary file, caching each distinct word's ids per worker."""

import os
import string
from functools import cache, lru_cache
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matinee.llm.arrays import sizes_to_offsets, chunk_slices
from matinee.llm.texts import WHITE_SPACE, as_bytes, split_at_offsets, is_in_byte_set

# Large enough to amortize the cost of re-indexing the word cache for each chunk.
CHUNK_BYTES = 4 * 2**20

_REMEMBERED_BYTES = 6 * 2**20
_ENCODE_BATCH_BYTES = 2**16

_PUNCTUATION = string.punctuation.encode()
_PROBE_TEXT = "It's 12.5 o'clock.\n\nNew  York \t of the\u00a0 end;\r\n  naïve, café! e.g. x_y(z) \u0301 東京 ?! \n"


class TokenEncoder:
    """Encodes texts in Spark tasks. The tokenizer adds no special tokens and treats any in the input as plain text.

    The vocabulary file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending the end id to each text. Nulls are treated as empty."""
        ids, offsets = _vocabulary(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """A tokenizer that caches token ids by word.

    Most tokenizers never merge a word with the following whitespace or punctuation, so texts can be split there.
    If splitting a probe text changes its pre-tokenization or token ids, whole texts are encoded instead.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_binary())
        self._ids = self._tokenize(self._words)
        data, offsets = as_bytes(pa.array([_PROBE_TEXT]))
        words = (
            split_at_offsets(data, _find_word_boundaries(data, offsets))
            .cast(pa.string())
            .to_pylist()
        )
        self._separable = self._ids_by_split(_PROBE_TEXT) == [
            ids for word in words for ids in self._ids_by_split(word)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = as_bytes(texts)
        offsets = (
            _find_word_boundaries(data, text_offsets)
            if self._separable
            else text_offsets
        )
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, split_at_offsets(data, offsets)]
        ).dictionary_encode()
        all_ids = pa.concat_arrays(
            [self._ids, self._tokenize(dict_encoded.dictionary[num_cached:])]
        )
        ids = all_ids.take(dict_encoded.indices[num_cached:])
        self._remember(
            dict_encoded.dictionary, all_ids, dict_encoded.indices[num_cached:]
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(offsets, text_offsets)],
        )

    def _ids_by_split(self, text: str) -> list[list[int]]:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        splits = groupby(zip(encoded.word_ids, encoded.ids), itemgetter(0))
        return [[token_id for _, token_id in split] for _, split in splits]

    def _remember(self, words: pa.Array, ids: pa.Array, word_indices: pa.Array) -> None:
        """Update the cache. If it exceeds the size limit, keep only the words repeated in the latest chunk."""
        if words.total_values_length > _REMEMBERED_BYTES:
            is_repeated = np.bincount(word_indices.to_numpy(), minlength=len(words)) > 1
            words = words.filter(is_repeated)
            ids = ids.filter(is_repeated)
        self._words, self._ids = words, ids

    def _tokenize(self, words: pa.Array) -> pa.LargeListArray:
        counts, ids = [], [np.empty(0, np.uint32)]
        for batch_slice in chunk_slices(
            np.diff(as_bytes(words)[1]), _ENCODE_BATCH_BYTES
        ):
            strings = (
                words[batch_slice]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                result.ids
                for result in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            counts.extend(map(len, encoded))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.array(counts, np.int64)), np.concatenate(ids)
        )


_vocabulary = lru_cache(maxsize=1)(_CachingTokenizer)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, ASCII whitespace after non-whitespace and ASCII punctuation after a letter."""
    is_boundary = np.append(is_in_byte_set(data, WHITE_SPACE + _PUNCTUATION), False)
    offsets = np.flatnonzero(is_boundary)
    suffix = (
        data.take(offsets - 2, mode="clip").astype(np.uint16) << 8 | data[offsets - 1]
    )
    is_space, is_letter = _build_suffix_tables()
    is_boundary[offsets] = np.where(
        is_in_byte_set(data[offsets], WHITE_SPACE), ~is_space[suffix], is_letter[suffix]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@cache
def _build_suffix_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for whether a two-byte suffix may end in whitespace or definitely ends in a letter."""
    is_space, is_letter = np.zeros((2, 256, 256), bool)
    for character in map(chr, range(0x3001)):
        *leading_bytes, last_byte = character.encode()
        index = leading_bytes[-1] if leading_bytes else slice(None), last_byte
        # Older Unicode versions classify the Mongolian vowel separator as whitespace.
        is_space[index] |= character.isspace() or character == "\u180e"
        is_letter[index] |= character.isalpha() and len(leading_bytes) < 2
    return is_space.ravel(), is_letter.ravel()
