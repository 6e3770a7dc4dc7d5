"""Tests for the language, quality and toxicity classifiers: component correctness and held-out predictions."""

import random
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import byte_cnn, language, quality, toxicity
from matinee.llm.examples import sample_per_label
from matinee.llm.transducers import Arc, CompiledTransducer, Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_words,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ba de ki lo mu na pe ri so tu",
    "bb": "bad ek il om un ap er is ot ub",
    "cc": "ça ñe ki ßo 日",
}


def make_df_with_edge_cases(spark, texts):
    """Build a DataFrame of ``texts`` with IDs from 0, plus edge-case texts, a duplicate row and a null ID."""
    edge_cases = [(-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return with_conflicting_columns(
        documents(
            spark, [*enumerate(texts), *edge_cases, edge_cases[3], (None, "word")]
        )
    )


def check_and_index_by_id(result_df, text_count):
    """Check the row count, the score range and that identical texts score equally, then return the rows by ID."""
    rows = result_df.collect()
    assert len(rows) == text_count + len(EDGE_CASE_TEXTS) + 2
    assert all(0 <= row.score <= 1 for row in rows)
    duplicate_scores = [row.score for row in rows if row.doc_id in (-4, None)]
    assert duplicate_scores == pytest.approx(duplicate_scores[:1] * 3, abs=1e-5)
    return {row.doc_id: row for row in rows}


def fit_model(fit_fn, spark, rows, label_col):
    """Fit a model on (ID, text, label) rows."""
    train_df = with_conflicting_columns(documents(spark, rows, f"{label_col} int"))
    return fit_fn(train_df, train_df)


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n}", "common") for n in range(500)] + [(-1, "same", "rare")] * 9
    df = documents(
        spark, [*rows, (-2, "no label", None), (None, "no id", "rare")], "kind string"
    )
    (sample_df, counts), (resampled_df, _) = (
        sample_per_label(df, df.repartition(n), "kind", 20) for n in (1, 5)
    )
    assert counts == {"common": 500, "rare": 1}
    assert (
        collect_sorted(sample_df) == collect_sorted(resampled_df)
        and len(collect_sorted(sample_df)) == 21
    )


def test_suffix_automaton_phrase_counts_match_greedy_parse():
    rng = random.Random(12)
    exemplar = bytes(rng.choices(b"abc", k=300))
    texts = [
        bytes(rng.choices(b"aaabbbcccz", k=rng.randrange(60))) for _ in range(200)
    ] + [exemplar[100:160]]

    def count_greedy_phrases(text):
        length = max(
            [1, *(size for size in range(len(text) + 1) if text[:size] in exemplar)]
        )
        return 1 + count_greedy_phrases(text[length:]) if text else 0

    byte_matrix = np.array(
        [list(text.ljust(60, b"\0")) for text in texts], np.uint8
    ).T.copy()
    assert language.SuffixAutomaton(exemplar).count_phrases(
        byte_matrix
    ).tolist() == list(map(count_greedy_phrases, texts))


def test_identifies_held_out_languages_despite_class_imbalance(spark):
    rng = random.Random(13)
    train_labels = ["aa"] * 200 + ["bb"] * 8 + ["cc"] * 8
    examples = [
        (n, " ".join(generate_words(rng, 60, SYLLABLES[lang])), lang)
        for n, lang in enumerate(train_labels, 10)
    ]
    examples += [(1, "no language", None), (2, None, "dd"), (3, "123", "dd")]
    model = language.fit_languages(
        with_conflicting_columns(documents(spark, examples, "lang string")), 100
    )
    assert (
        model.languages == ("aa", "bb", "cc")
        and len(model.exemplars[0]) <= 100 * 201 + 1
    )

    expected = list(SYLLABLES) * 30
    texts = [
        " ".join(generate_words(rng, 12, SYLLABLES[lang])).title() for lang in expected
    ]
    texts.append(
        " ".join(
            generate_words(rng, 50_000, SYLLABLES["aa"])
            + generate_words(rng, 400_000, SYLLABLES["cc"])
        )
    )
    results = check_and_index_by_id(
        language.identify_language(make_df_with_edge_cases(spark, texts), model),
        len(texts),
    )
    assert [results[doc_id].lang_pred for doc_id in range(len(texts))] == [
        *expected,
        "cc",
    ]
    assert {results[doc_id][1:] for doc_id in (-1, -2, -3, -5)} == {("und", 0.0, None)}


def test_language_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_df = documents(spark, [(1, "same", "x"), (2, "same", "w")], "lang string")
    for train_df, expected in ((tied_df, ("w", 0.5)), (tied_df.limit(0), ("und", 0.0))):
        result_df = language.identify_language(
            tied_df, language.fit_languages(train_df)
        )
        assert {row[1:3] for row in result_df.collect()} == {expected}
    assert (
        language.identify_language(
            documents(spark, []), language.LanguageModel((), ())
        ).collect()
        == []
    )


def test_chunks_overlap_and_cover_the_whole_text():
    text = "".join(f"{i:04}" for i in range(250))
    matrix, counts = byte_cnn.chunks(pa.array([None, "ab", text]))
    assert counts.tolist() == [1, 1, 5]
    assert [row.tobytes().rstrip(b"\xff") for row in matrix[:2]] == [b"", b"ab"]
    assert [row.tobytes().decode() for row in matrix[2:]] == [
        text[start:][:256] for start in (0, 240, 480, 720, 744)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(14)
    layers = [
        rng.normal(0, 0.2, layer.shape)
        for layer in astuple(byte_cnn.Network.untrained(rng))
    ]
    matrix, counts = byte_cnn.chunks(
        pa.array(["short", " ".join(generate_words(random.Random(1), 150))])
    )
    labels = np.array([0, 1])

    def compute_loss(index, delta):
        perturbed = [
            layer + delta if i == index else layer for i, layer in enumerate(layers)
        ]
        return -np.log(
            np.abs(
                1 - labels - byte_cnn.Network(*perturbed).probabilities(matrix, counts)
            )
        ).mean()

    for index, gradient in enumerate(
        astuple(byte_cnn.Network(*layers).gradients(matrix, counts, labels))
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(index, step) - compute_loss(index, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_quality_filter_drops_held_out_low_quality_text_regardless_of_position(spark):
    rng = random.Random(15)

    def make_text(is_high_quality, count=80):
        words = generate_words(rng, count)
        return " ".join(
            words
            if is_high_quality
            else rng.choice([words[:1] * count, [f"{word}$#" for word in words]])
        )

    examples = [(n, make_text(n % 3 > 0), int(n % 3 > 0)) for n in range(300)]
    network = fit_model(
        quality.fit_quality,
        spark,
        [*examples, (-1, "x", None), (-2, None, 0), (-3, "y", 7)],
        "quality",
    )
    expected = [0, 1] * 40 + [0, 1]
    texts = [
        *map(make_text, expected[:-2]),
        make_text(True, 2_000) + make_text(False, 200_000),
        make_text(False, 2_000) + make_text(True, 200_000),
    ]
    df = make_df_with_edge_cases(spark, texts)
    results = check_and_index_by_id(quality.score_quality(df, network), len(texts))
    assert [results[doc_id].predicted for doc_id in range(len(texts))] == expected
    assert results[-1].score == pytest.approx(results[-2].score)
    retained_rows = collect_sorted(quality.drop_low_quality(df, network))
    assert retained_rows == [
        row for row in collect_sorted(df) if results[row[0]].predicted
    ]


def test_untrained_quality_model_scores_one_half_and_accepts_documents(spark):
    network = fit_model(quality.fit_quality, spark, [], "quality")
    assert collect_sorted(
        quality.score_quality(documents(spark, [(1, "text")]), network)
    ) == [(1, 0.5, 1)]
    assert quality.drop_low_quality(documents(spark, []), network).collect() == []


def test_transducer_composition_chains_outputs_and_sums_weights():
    parity = Transducer(
        0, lambda state, bit: Arc(state ^ bit, state ^ bit, ("one",) * bit)
    )
    rising_edge = Transducer(
        0, lambda prev_bit, bit: Arc(bit, bit, ("rise",) * (bit > prev_bit))
    )
    transducer = CompiledTransducer(
        parity.compose(rising_edge), [0, 1], ["one", "rise"]
    )
    assert transducer.counts[transducer.run(np.array([1, 0, 1, 1]))].tolist() == [
        [1, 1],
        [0, 0],
        [1, 0],
        [1, 1],
    ]


def test_toxicity_grammar_scores_clauses_rather_than_words(spark):
    # The insults and threats are synthetic test data.
    toxic = [
        "You are an IDIOT.",
        "I will hurt you",
        "It is not late, you idiot!",
        "She said no. You are pathetic",
        "You are not stupid but you are a loser",
        'He left a " open\nyou moron',
        "Fine words. " * 100_000 + "What a fool",
    ]
    clean = [
        "You are not an idiot.",
        "You aren’t stupid",
        "He said you are an idiot",
        "The note read “Go away. You idiot.”",
        "I will never hurt you",
        "This will kill the process",
        "The frost can kill young plants. You should cover them",
        "An idiotproof design",
    ]
    texts = toxic + clean
    results = check_and_index_by_id(
        toxicity.score_toxicity(
            make_df_with_edge_cases(spark, texts), toxicity.ToxicityModel()
        ),
        len(texts),
    )
    assert [results[doc_id].predicted for doc_id in range(len(texts))] == [1] * len(
        toxic
    ) + [0] * len(clean)
    assert (
        results[0].score > results[6].score > results[-1].score == results[-2].score > 0
    )
    assert [results[doc_id][3:] for doc_id in (4, 6, -1)] == [
        (1, "you are a loser"),
        (1, "what a fool"),
        (0, None),
    ]


@pytest.mark.parametrize("negation_excuses", [True, False])
def test_toxicity_model_learns_new_insults_and_negation_weight(spark, negation_excuses):
    rng = random.Random(16)

    def make_example(doc_id):
        insult = f"zorg{rng.choice(['o', 'a', 'ish', 'ling'])}"
        phrase, label = (insult, 1) if doc_id % 5 == 0 else ("", 0)
        if doc_id % 50 == 1:
            phrase = f"not {insult}"
            label = int(not negation_excuses)
        return (
            doc_id,
            " ".join([*generate_words(rng, 20), phrase, *generate_words(rng, 20)]),
            label,
        )

    duplicate_text = " ".join(["bystander zorgo", *generate_words(rng, 300)])
    examples = [
        *map(make_example, range(1_000)),
        *((doc_id, f"{duplicate_text} {doc_id}", 1) for doc_id in range(1_000, 1_040)),
    ]
    model = fit_model(
        toxicity.fit_toxicity,
        spark,
        [*examples, (-1, "x", None), (-2, None, 1)],
        "toxic",
    )
    held_out = [*map(make_example, range(100)), (100, "a bystander", 0)]
    result_df = toxicity.score_toxicity(documents(spark, held_out, "toxic int"), model)
    assert dict(result_df.select("doc_id", "predicted").collect()) == {
        doc_id: label for doc_id, _, label in held_out
    }


def test_fit_toxicity_handles_empty_and_single_class_input(spark):
    assert (
        fit_model(toxicity.fit_toxicity, spark, [], "toxic") == toxicity.ToxicityModel()
    )
    model = fit_model(toxicity.fit_toxicity, spark, [(1, "kind words", 0)], "toxic")
    assert (
        model.insults == ()
        and model.weights["clause"] < toxicity.ToxicityModel().weights["clause"]
    )
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []
