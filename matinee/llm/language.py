"""Identify languages by cross-parsing (Ziv and Merhav, "A Measure of Relative Entropy between Individual
Sequences", 1993).

A text is greedily split into the longest phrases that occur in a language's exemplar text, which a suffix automaton
of that exemplar finds in one step per byte. Encoding a phrase costs the logarithm of the exemplar's length, so
the cost per byte estimates the cross-entropy. The language with the lowest cost is predicted.

Texts are lowercased before comparison, and runs of whitespace and non-letter ASCII are collapsed to single spaces.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from matinee.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    to_struct_array,
)
from matinee.llm.examples import sample_per_label
from matinee.llm.tasks import select_id_and_text, make_text_udf
from matinee.llm.texts import as_bytes, translate

UNDETERMINED = "und"

# Texts are split into lanes of this many bytes for vectorised parsing. Each lane starts a new phrase in every language.
LANE_BYTES = 256

# Cap on a language's cost per lane, in bits per byte above the best language. Without it, a short passage in an
# alphabet that the text's main language lacks would dominate the total.
_FOREIGN_BITS = 1.0

_LANES_PER_BATCH = 8192
_PASSAGE_CHARACTERS = 200
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)],
    np.uint8,
)
_PADDING, _UNSEEN = 0, 1


class SuffixAutomaton:
    """Matches substrings of an exemplar text, starting a new phrase whenever the next byte cannot extend the match."""

    def __init__(self, exemplar: bytes):
        alphabet = sorted(set(exemplar))
        num_symbols = len(alphabet) + 2
        self._symbols = np.full(256, _UNSEEN, np.uint8)
        self._symbols[[0, *alphabet]] = [_PADDING, *range(2, num_symbols)]
        transitions = _build_suffix_automaton(self._symbols[list(exemplar)].tolist())

        # State s < num_symbols means that symbol s has just started a phrase; the automaton's own states follow.
        table = np.tile(
            np.arange(num_symbols, dtype=np.int32), (num_symbols + len(transitions), 1)
        )
        sources = num_symbols + parent_indices(
            np.array([len(state) for state in transitions])
        )
        targets = np.array(
            [target for state in transitions for target in state.values()], np.int32
        )
        table[sources, [symbol for state in transitions for symbol in state]] = (
            num_symbols + targets
        )
        table[2:num_symbols] = table[table[num_symbols, 2:num_symbols]]
        table[:, _PADDING] = num_symbols
        self._next = (table * num_symbols).ravel()
        self._start = _UNSEEN * num_symbols
        self._root = num_symbols * num_symbols

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a zero-padded byte matrix."""
        states = np.full(lanes.shape[1], self._start, np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for symbols in translate(lanes, self._symbols).reshape(lanes.shape):
            states = self._next.take(states + symbols)
            phrase_counts += states < self._root
        return phrase_counts


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build each state's transitions with the online algorithm of Blumer et al. (1985). State 0 is the start state."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


@lru_cache(maxsize=1)
def _get_cached_automata(exemplars: tuple[bytes, ...]) -> list[SuffixAutomaton]:
    """Build and cache the automata on each worker, since they are hundreds of times larger than their exemplars."""
    return [SuffixAutomaton(exemplar) for exemplar in exemplars]


@dataclass(frozen=True)
class LanguageModel:
    """The fitted languages, in descending order of example count, and an exemplar text for each."""

    languages: tuple[str, ...]
    exemplars: tuple[bytes, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute the prediction columns of ``identify_language`` for one batch of texts."""
        if not self.languages:
            nulls = pa.nulls(len(texts), pa.float64())
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
                entropy=nulls,
            )
        data, offsets = _normalize(texts)
        lane_counts = -(-np.diff(offsets) // LANE_BYTES)
        row_indices = parent_indices(lane_counts)
        first_lanes = sizes_to_offsets(lane_counts)[:-1]
        lane_offsets = np.append(
            offsets[row_indices] + LANE_BYTES * concat_ranges(0, lane_counts), len(data)
        )
        lane_sizes = np.diff(lane_offsets)

        bits_per_phrase = np.log2([len(exemplar) + 1 for exemplar in self.exemplars])
        bits = self._phrases(data, lane_offsets) * bits_per_phrase
        excess_bits = bits - bits.min(axis=1, keepdims=True)
        predictions = np.add.reduceat(
            np.minimum(excess_bits, _FOREIGN_BITS * lane_sizes[:, None]), first_lanes
        ).argmin(axis=1)
        # Within a lane, each extra phrase reduces a language's likelihood by a factor of e.
        odds = np.exp(-excess_bits / bits_per_phrase.mean())
        pred_indices = (np.arange(len(row_indices)), predictions[row_indices])
        scores = np.add.reduceat(
            lane_sizes * odds[pred_indices] / odds.sum(axis=1), first_lanes
        ) / np.diff(offsets)
        has_letters = np.asarray(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letters, pa.array(self.languages).take(predictions), UNDETERMINED
            ),
            score=scores * has_letters,
            entropy=pa.array(
                np.add.reduceat(bits[pred_indices], first_lanes) / np.diff(offsets),
                mask=~has_letters,
            ),
        )

    def _phrases(self, data: np.ndarray, lane_offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each lane for each language."""
        lane_sizes = np.diff(lane_offsets)
        phrase_counts = np.zeros((len(lane_sizes), len(self.languages)), np.int64)
        for chunk in chunk_slices(np.ones_like(lane_sizes), _LANES_PER_BATCH):
            data_mask = np.arange(LANE_BYTES) < lane_sizes[chunk, None]
            lanes = np.zeros(data_mask.shape, np.uint8)
            lanes[data_mask] = data[
                lane_offsets[chunk.start] : lane_offsets[chunk.stop]
            ]
            lanes = np.ascontiguousarray(lanes.T)
            for language_index, automaton in enumerate(
                _get_cached_automata(self.exemplars)
            ):
                phrase_counts[chunk, language_index] = automaton.count_phrases(lanes)
        return phrase_counts


def fit_languages(
    examples: DataFrame, passages_per_language: int = 500
) -> LanguageModel:
    """Build an exemplar text for each ``lang`` value by sampling the ``text`` of its rows.

    The sample is bounded: an exemplar has at most ``passages_per_language`` passages of 200 characters, drawn from
    as many distinct documents as possible. At the default, a language's automaton uses about 20 MB per worker.
    Rows with a null id, a null language or no letters are ignored, and duplicate ids count once.
    """
    valid_examples = examples.selectExpr(
        "doc_id", "text", "CAST(lang AS string) AS lang"
    ).filter(r"text RLIKE '\\p{L}'")
    sample, label_counts = sample_per_label(
        valid_examples, valid_examples, "lang", passages_per_language
    )
    passages = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}"), 0)
    shuffled = sort_array(
        transform(passages, lambda text: struct(xxhash64(text), text.alias("text")))
    )
    round_robin_window = Window.partitionBy("label").orderBy("turn", "draw")
    selected = (
        sample.select(
            "label",
            "draw",
            posexplode(F.slice(shuffled["text"], 1, passages_per_language)),
        )
        .toDF("label", "draw", "turn", "passage")
        .withColumn("rank", row_number().over(round_robin_window))
        .filter(col("rank") <= passages_per_language)
        .toArrow()
        .sort_by("rank")
    )
    languages = sorted(
        label_counts, key=lambda language: (-label_counts[language], language)
    )
    texts = (
        " ".join(selected.filter(pc.field("label") == language)["passage"].to_pylist())
        for language in languages
    )
    return LanguageModel(
        tuple(languages),
        tuple(_normalize(pa.array([text]))[0].tobytes() for text in texts),
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and cross-``entropy`` in bits per byte.

    Texts are never truncated, and the score is the expected fraction of the text in the predicted language.
    A text that is null or has no letters gets ``und``, score 0 and null entropy, as does every text if the model has
    no languages. Ties go to the language with more examples, then to the first by name. Each row is classified by
    its text alone, even if its id is duplicated or null, and other columns are ignored.
    """
    predict_udf = make_text_udf(
        model.predict, "lang_pred string, score double, entropy double", 2**20
    )
    return (
        select_id_and_text(documents)
        .select("doc_id", predict_udf("text").alias("found"))
        .select("doc_id", "found.*")
    )


def _normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised bytes of all texts, with a space around every word, and the text offsets."""
    data, offsets = as_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.fill_null("")), "", " ")
    )
    data = translate(data, _LETTERS_ONLY)
    is_space = data == _SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
