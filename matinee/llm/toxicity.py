"""Score each document by its most toxic clause, using a weighted finite-state grammar.

``toxic_grammar`` distinguishes "you are an idiot" from "you are not an idiot" and "he said you are an idiot". Labeled
data is used to learn additional insults (words or stems in any language) and the weight of each pattern.
"""

import heapq
import math
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col

from matinee.llm import toxic_grammar
from matinee.llm.arrays import (
    run_start_mask,
    to_list_array,
    parent_indices,
    find_runs,
    to_struct_array,
)
from matinee.llm.examples import sample_per_label
from matinee.llm.minhash import Banding, NgramSets
from matinee.llm.tasks import select_id_and_text, map_texts, make_text_udf
from matinee.llm.texts import Words
from matinee.llm.toxic_grammar import MARKS, PRIOR_WEIGHTS, SEED_WORDS, TokenKind
from matinee.runtime import materialize

THRESHOLD = 0.5

_MARK_BYTES = "".join(MARKS).encode()
_SEPARATORS = bytes(
    code for code in range(128) if not chr(code).isalnum() and chr(code) != "'"
)
# Convert typographic apostrophes and quotes to ASCII, and replace other non-ASCII non-word characters with spaces.
_NORMALIZATION_RULES = {
    "[‘’]": "'",
    "[“”„«»]": '"',
    r"[^\x00-\x7F\p{L}\p{M}\p{N}]": " ",
}
_SEED_TOKEN_KINDS = {
    word: kind for kind, words in SEED_WORDS.items() for word in words.split()
} | MARKS

_STEM_LENGTHS = range(3, 9)
_FAMILY_PREFIX_LENGTH = 4
_CHUNK_BYTES = 2 * 2**20
_DEDUP_BANDING = Banding(bands=8, rows=6)
# Toxic texts a term must cover per clean text containing it. Significant terms need the square of this ratio.
_TOXIC_PER_CLEAN = 3
# Strict enough to expect less than one false positive per million terms unrelated to the label.
_SIGNIFICANCE = 1e-7
_PRIOR_VARIANCE = 9.0
_FITTING_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` and pattern ``weights``. An insult written as ``stem*`` matches any word with that prefix.

    The default model uses only the grammar's English seed words and prior weights.
    """

    insults: tuple[str, ...] = ()
    weights: dict[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 10_000,
    candidate_terms: int = 5000,
    min_support: int = 4,
) -> ToxicityModel:
    """Fit a toxicity model from ``labels``, which has the columns ``doc_id`` and ``toxic`` (1 or 0).

    Samples at most ``documents_per_label`` texts per label and drops near-duplicates. Insults are selected from the
    ``candidate_terms`` most discriminative words and stems: first statistically significant terms, then terms that
    cover at least ``min_support`` toxic texts not yet covered by an insult. Rows with an invalid or missing label, or
    with no words, are ignored. Returns the default model if there are no training examples.
    """
    labels = labels.selectExpr("doc_id", "CAST(toxic AS int) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    sample, totals = sample_per_label(documents, labels, "toxic", documents_per_label)
    sample = _drop_near_duplicates(materialize(sample))
    sizes = dict(sample.groupBy("label").count().collect())
    if not sizes:
        return ToxicityModel()
    # Weight each class to restore the label distribution from before sampling.
    scale = sum(sizes.values()) / sum(totals.values())
    class_weights = np.array(
        [
            scale * totals[label] / sizes[label] if label in sizes else 0
            for label in (0, 1)
        ]
    )
    insults = (
        _learn_insults(sample, sizes, class_weights, candidate_terms, min_support)
        if len(sizes) == 2
        else ()
    )
    return ToxicityModel(insults, _learn_weights(sample, class_weights, insults))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= 0.5), ``n_toxic_clauses`` and ``worst_clause``.

    A document's score is the highest toxicity probability among its matched clauses; ties go to the first clause.
    Texts with no match, including null and empty texts, get the intercept-only probability and a null
    ``worst_clause``. Each row is scored independently, even if its id is duplicated or null. Other columns are
    ignored.
    """
    return_type = (
        "score double, predicted int, n_toxic_clauses long, worst_clause string"
    )
    score_udf = make_text_udf(partial(_score_texts, model), return_type, _CHUNK_BYTES)
    return (
        select_id_and_text(documents)
        .select("doc_id", score_udf("text").alias("found"))
        .select("doc_id", "found.*")
    )


class _Tokens:
    """Dictionary-encoded lowercase words and punctuation for a batch of texts. A newline is appended to each text."""

    def __init__(self, texts: pa.Array):
        texts = pc.binary_join_element_wise(
            pc.utf8_lower(texts.fill_null("")), "\n", ""
        )
        for pattern, replacement in _NORMALIZATION_RULES.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        self.words = Words(texts, _SEPARATORS, _MARK_BYTES)
        dict_encoded = self.words.strings().dictionary_encode()
        self.vocabulary = pc.ascii_trim(dict_encoded.dictionary.cast(pa.string()), "'")
        self.numbers = dict_encoded.indices.to_numpy()

    def forms(self) -> list[pa.Array]:
        """Return the vocabulary and one array of stems per stem length, with nulls for words that are too short."""
        word_lengths = pc.utf8_length(self.vocabulary).to_numpy()
        stems = (
            pc.if_else(
                word_lengths >= length,
                pc.utf8_slice_codeunits(self.vocabulary, 0, length),
                None,
            )
            for length in _STEM_LENGTHS
        )
        return [
            self.vocabulary,
            *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
        ]

    def holdings(self, vocab_term_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term id) pairs, given a term id or null for each vocabulary word."""
        term_ids = vocab_term_ids.fill_null(-1).to_numpy()[self.numbers]
        pairs = np.sort((self.words.rows << 32 | term_ids)[term_ids >= 0])
        return np.divmod(pairs[run_start_mask(pairs)], 2**32)


class _Clauses:
    """The clauses matched by the grammar in a batch of texts, with per-clause pattern ``counts``."""

    def __init__(self, texts: pa.Array, insults: tuple[str, ...]):
        tokens = _Tokens(texts)
        seed_indices = (
            pc.index_in(tokens.vocabulary, pa.array(list(_SEED_TOKEN_KINDS)))
            .fill_null(-1)
            .to_numpy()
        )
        kinds = np.array([*_SEED_TOKEN_KINDS.values(), TokenKind.WORD], np.uint8)[
            seed_indices
        ]
        for form in tokens.forms() if insults else ():
            kinds[
                np.asarray(pc.is_in(form, pa.array(insults))) & (seed_indices < 0)
            ] = TokenKind.INSULT
        kinds = kinds[tokens.numbers]
        self._words = tokens.words

        # Skip texts with no abusive words, since they cannot produce a weighted arc.
        has_abuse = np.zeros(len(texts), bool)
        has_abuse[
            self._words.rows[
                (kinds == TokenKind.INSULT) | (kinds == TokenKind.VIOLENCE)
            ]
        ] = True
        token_indices = np.flatnonzero(has_abuse[self._words.rows])
        transducer = toxic_grammar.machine()
        arcs = transducer.run(kinds[token_indices])
        is_weighted = transducer.counts.any(axis=1)[arcs]

        ends = np.append(
            -1,
            np.flatnonzero(
                (kinds == TokenKind.CLAUSE_END) | (kinds == TokenKind.LINE_END)
            ),
        )
        clause_ids = np.searchsorted(ends, token_indices[is_weighted])
        run_starts, _ = find_runs(clause_ids)
        self._first = ends[clause_ids[run_starts] - 1] + 1
        self._last = ends[clause_ids[run_starts]] - 1
        self.rows = self._words.rows[self._first]
        self.counts = (
            np.add.reduceat(transducer.counts[arcs[is_weighted]], run_starts)
            + _intercept_features()
        )

    def spell(self, clause: int) -> bytes:
        """Return the normalized text of a clause."""
        words = self._words
        return words.data[
            words.starts[self._first[clause]] : words.ends[self._last[clause]]
        ].tobytes()


def _intercept_features() -> np.ndarray:
    return np.array([pattern == "clause" for pattern in PRIOR_WEIGHTS], np.int32)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _find_worst_clauses(rows: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the index of the highest-scoring clause in each row that has one. Ties go to the first clause."""
    order = np.lexsort((-log_odds, rows))
    return order[run_start_mask(rows[order])]


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.StructArray:
    clauses = _Clauses(texts, model.insults)
    weights = np.array([model.weights[pattern] for pattern in PRIOR_WEIGHTS])
    log_odds = (clauses.counts * weights).sum(axis=1)
    scores = np.full(len(texts), _sigmoid(model.weights["clause"]))
    worst_clauses = [None] * len(texts)
    for clause in _find_worst_clauses(clauses.rows, log_odds).tolist():
        row = clauses.rows[clause]
        scores[row], worst_clauses[row] = _sigmoid(log_odds[clause]), clauses.spell(
            clause
        )
    return to_struct_array(
        score=scores,
        predicted=(scores >= THRESHOLD).astype(np.int32),
        n_toxic_clauses=np.bincount(
            clauses.rows[_sigmoid(log_odds) >= THRESHOLD], minlength=len(texts)
        ),
        worst_clause=pa.array(worst_clauses, pa.binary()),
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep only the first text per LSH bucket, so rare words in a duplicated toxic text are not learned as insults."""

    def compute_band_hashes(batch: pa.RecordBatch) -> dict:
        ngram_sets = NgramSets(batch["text"], size=5)
        rows = np.repeat(ngram_sets.rows, _DEDUP_BANDING.bands)
        bands = ngram_sets.band_hashes(_DEDUP_BANDING).ravel()
        return {
            "label": batch["label"].take(rows),
            "draw": batch["draw"].take(rows),
            "band": bands,
        }

    retained_keys = (
        map_texts(sample, compute_band_hashes, "label int, draw long, band long")
        .selectExpr(
            "label",
            "draw",
            "draw = min(draw) OVER (PARTITION BY label, band) AS is_first",
        )
        .groupBy("label", "draw")
        .agg(bool_and("is_first").alias("is_first"))
        .filter("is_first")
    )
    return sample.join(broadcast(materialize(retained_keys)), ["label", "draw"], "semi")


def _learn_insults(
    sample: DataFrame,
    sizes: dict[int, int],
    class_weights: np.ndarray,
    candidate_terms: int,
    min_support: int,
) -> tuple[str, ...]:
    """Compute per-label document frequencies and select terms that cover the toxic texts, significant terms first."""

    def count_terms(batch: pa.RecordBatch) -> dict:
        tokens = _Tokens(batch["text"])
        is_toxic = batch["label"].to_numpy() == 1
        terms, toxic, clean = [], [], []
        for form in map(pc.dictionary_encode, tokens.forms()):
            rows, term_ids = tokens.holdings(form.indices)
            terms.append(form.dictionary)
            toxic.append(
                np.bincount(term_ids[is_toxic[rows]], minlength=len(form.dictionary))
            )
            clean.append(
                np.bincount(term_ids[~is_toxic[rows]], minlength=len(form.dictionary))
            )
        return {
            "term": pa.concat_arrays(terms),
            "toxic": np.concatenate(toxic),
            "clean": np.concatenate(clean),
        }

    candidates = (
        map_texts(
            sample, count_terms, "term string, toxic long, clean long", _CHUNK_BYTES
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn(
            "cost",
            col("clean")
            * float(_TOXIC_PER_CLEAN * class_weights[0] / class_weights[1]),
        )
        .filter(
            (col("toxic") - col("cost") >= min_support)
            & ~col("term").isin(list(_SEED_TOKEN_KINDS))
        )
        .orderBy(col("cost") - col("toxic"), "term")
        .limit(candidate_terms)
        .collect()
    )
    terms = [row["term"] for row in candidates]
    costs = [row["cost"] for row in candidates]
    seed_insults = SEED_WORDS[TokenKind.INSULT].split()
    search_terms = pa.array(terms + seed_insults)

    def is_significant(term: str, toxic: int, clean: int, cost: float) -> bool:
        log_p_bound = math.log(math.comb(toxic + clean, clean)) + toxic * math.log(
            sizes[1] / sum(sizes.values())
        )
        return toxic >= _TOXIC_PER_CLEAN * cost and log_p_bound < math.log(
            _SIGNIFICANCE
        )

    def build_bitmaps(texts: pa.Array) -> pa.Array:
        tokens = _Tokens(texts)
        has_term = np.zeros((len(texts), len(search_terms)), bool)
        for form in tokens.forms():
            has_term[tokens.holdings(pc.index_in(form, search_terms))] = True
        return pa.array([bits.tobytes() for bits in np.packbits(has_term, axis=1)])

    bitmaps = (
        sample.filter("label = 1")
        .select(make_text_udf(build_bitmaps, "binary")("text"))
        .toArrow()[0]
        .to_pylist()
    )
    has_term = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(bitmaps), -1)
    has_term = np.unpackbits(has_term.T, axis=0, count=len(search_terms)).view(bool)
    uncovered = ~has_term[len(terms) :].any(axis=0)
    significant = [
        term_id for term_id, row in enumerate(candidates) if is_significant(*row)
    ]
    insults = _greedy_set_cover(
        has_term, uncovered, significant, terms, costs, min_support=1
    )
    # Treat a significant word that adds no coverage as mere co-occurrence, unless it shares a prefix with an insult.
    prefixes = {insult[:_FAMILY_PREFIX_LENGTH] for insult in insults}
    insults += [
        terms[i]
        for i in significant
        if terms[i][:_FAMILY_PREFIX_LENGTH] in prefixes and not terms[i].endswith("*")
    ]
    return tuple(
        sorted(
            {
                *insults,
                *_greedy_set_cover(
                    has_term, uncovered, range(len(terms)), terms, costs, min_support
                ),
            }
        )
    )


def _greedy_set_cover(
    has_term: np.ndarray,
    uncovered: np.ndarray,
    term_ids: Iterable[int],
    terms: list[str],
    costs: list[float],
    min_support: int,
) -> list[str]:
    """Greedily select terms by new coverage minus cost, most specific first on ties. Updates ``uncovered`` in place."""

    def priority(term_id: int) -> tuple:
        gain = np.count_nonzero(has_term[term_id] & uncovered) - costs[term_id]
        return -gain, terms[term_id].endswith("*"), -len(terms[term_id]), term_id

    heap = sorted(map(priority, term_ids))
    selected = []
    while heap and -heap[0][0] >= min_support:
        term_id = heap[0][-1]
        if priority(term_id) == heap[0]:
            selected.append(terms[heapq.heappop(heap)[-1]])
            uncovered &= ~has_term[term_id]
        else:
            heapq.heapreplace(heap, priority(term_id))
    return selected


def _learn_weights(
    sample: DataFrame, class_weights: np.ndarray, insults: tuple[str, ...]
) -> dict[str, float]:
    """Fit a logistic regression on each text's highest-scoring clause, regularized towards the prior weights."""

    def extract_features(texts: pa.Array) -> pa.Array:
        clauses = _Clauses(texts, insults)
        unmatched = np.setdiff1d(np.arange(len(texts)), clauses.rows)
        intercept_only = np.column_stack(
            [unmatched, np.tile(_intercept_features(), (len(unmatched), 1))]
        )
        distinct = np.unique(
            np.vstack(
                [np.column_stack([clauses.rows, clauses.counts]), intercept_only]
            ),
            axis=0,
        )
        return to_list_array(
            len(texts),
            np.repeat(distinct[:, 0], len(PRIOR_WEIGHTS)),
            pa.array(distinct[:, 1:].ravel()),
        )

    patterns = make_text_udf(extract_features, "array<int>", _CHUNK_BYTES)(
        "text"
    ).alias("patterns")
    grouped_examples = (
        sample.select("label", patterns).groupBy("label", "patterns").count()
    )
    labels, flat_counts, frequencies = zip(*sorted(grouped_examples.collect()))
    labels = np.array(labels)
    counts = np.concatenate(flat_counts).reshape(-1, len(PRIOR_WEIGHTS))
    rows = parent_indices(
        np.array([len(flat) // len(PRIOR_WEIGHTS) for flat in flat_counts])
    )
    frequencies = frequencies * class_weights[labels]

    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = prior.copy()
    for _ in range(_FITTING_STEPS):
        features = counts[_find_worst_clauses(rows, counts @ weights)]
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (frequencies * (probs - labels))
            + (weights - prior) / _PRIOR_VARIANCE
        )
        hessian = (
            features.T * (frequencies * probs * (1 - probs)) @ features
            + np.eye(len(prior)) / _PRIOR_VARIANCE
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))
