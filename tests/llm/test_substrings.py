"""Tests for substring deduplication against a brute-force comparison of all windows."""

import random

import pytest

from matinee.llm import substrings
from tests.llm import brute_force
from tests.llm.brute_force import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    generate_words,
    with_conflicting_columns,
)


def make_overlapping_corpus(window):
    """Build a corpus with partially copied passages, periodic text, one very long document, and duplicate and null IDs."""
    rng, texts = random.Random(window), []
    for _ in range(200):
        words = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts) if texts else []
            start = rng.choice([0, rng.randrange(len(source) + 1)])
            copied = source[start : start + rng.randrange(4 * window)]
            periodic = rng.choices("xy", k=rng.randint(1, 3)) * rng.randrange(window)
            words += rng.choice(
                [
                    copied,
                    copied,
                    periodic,
                    generate_words(rng, rng.randrange(2 * window)),
                ]
            )
        texts.append(words)
    texts.append(generate_words(rng, 100_000) + texts[0] + texts[1])
    joined_texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        for words in texts
    ] + EDGE_CASE_TEXTS
    rows = list(
        zip(rng.sample(range(-100, 400), len(joined_texts)), joined_texts, strict=True)
    )
    return [*rows, rows[5], (rows[6][0], rows[7][1]), (None, rows[8][1])]


@pytest.mark.parametrize("window", [2, 7, 50])
def test_removed_words_match_brute_force(spark, window):
    rows = make_overlapping_corpus(window)
    results = substrings.strip_repeats(documents(spark, rows), window).collect()
    assert sum(row.n_removed > 0 for row in results) > 30
    assert sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in results
    ) == sort_rows(
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(retained_words),
            retained_words,
        )
        for (doc_id, text), retained_words in zip(
            rows, brute_force.remove_duplicate_spans(rows, window), strict=True
        )
    )


def test_shared_passage_is_one_span_until_a_third_document_diverges(spark):
    passage = " ".join(f"w{i}" for i in range(300))
    rows = [(5, f"one two {passage} end"), (8, f"{passage} other")]
    assert collect_sorted(substrings.find_repeated_spans(documents(spark, rows))) == [
        (8, 0, 300, 5, 2)
    ]
    rows.append((9, "own " + passage.partition(" w100")[0]))
    assert collect_sorted(substrings.find_repeated_spans(documents(spark, rows))) == [
        (8, 0, 100, 5, 2),
        (8, 51, 249, 5, 53),
        (9, 1, 100, 5, 2),
    ]


def test_many_edited_copies_do_not_emit_a_span_per_document_and_edit(spark):
    passage = [f"w{i}" for i in range(400)]
    edited_rows = [
        (i, " ".join([*passage[:i], "edit", *passage[i + 1 :]])) for i in range(50, 350)
    ]
    df = documents(spark, [(0, " ".join(passage)), *edited_rows])
    assert [
        row.n_removed for row in sorted(substrings.strip_repeats(df).collect())
    ] == [0] + [399] * len(edited_rows)
    assert (
        4 * substrings.find_covering_spans(df).count()
        < substrings.find_repeated_spans(df).count()
    )


def test_periodic_text_does_not_emit_a_span_per_repetition(spark):
    # The periodic texts are synthetic test data.
    rows = [
        (doc_id, f"head{doc_id} {'tick tock ' * 300}tail{doc_id}")
        for doc_id in range(21)
    ]
    df = documents(spark, rows)
    assert [
        row.n_removed for row in sorted(substrings.strip_repeats(df).collect())
    ] == [0] + [600] * 20
    assert (
        substrings.find_covering_spans(df).count()
        <= 20 * 2 * 600 // substrings.WINDOW_WORDS
    )


def test_single_word_run_matches_within_longer_run(spark):
    # The periodic texts are synthetic test data.
    stripped_df = substrings.strip_repeats(
        documents(spark, [(1, "tick " * 60), (2, "tick " * 50), (3, "tick " * 49)])
    )
    assert [row.n_removed for row in sorted(stripped_df.collect())] == [0, 50, 0]


@pytest.mark.parametrize("window", [3, 8, 50])
def test_periodic_text_deduplication_matches_brute_force(spark, window):
    # Synthetic periodic runs start and end at arbitrary offsets; earlier texts often cover only part of a period.
    rng, texts = random.Random(window), []
    for group in range(150):
        pattern = [
            f"{word}{group}"
            for word in rng.choices("abc", k=rng.randint(1, rng.choice([3, window])))
        ]
        for max_length in (window + 2, window + len(pattern), 3 * window, 6 * window):
            periodic = (pattern * 7 * window)[rng.randrange(len(pattern)) :][
                : rng.randint(window - 1, max_length)
            ]
            prefix, suffix = (
                rng.choices([*pattern, f"own{group}"], k=rng.randrange(3))
                for _ in range(2)
            )
            texts.append(" ".join((prefix + periodic + suffix) * rng.randint(1, 2)))
    rows = list(enumerate(texts))
    results = sorted(substrings.strip_repeats(documents(spark, rows), window).collect())
    assert [split_words(row.text) for row in results] == list(
        brute_force.remove_duplicate_spans(rows, window)
    )


def test_deduplication_preserves_columns_and_whitespace_and_drops_only_emptied_documents(
    spark,
):
    rows = [
        (1, "a b c a b c"),
        (2, " x\n\na  b\tc y\n"),
        (3, "a b c"),
        (4, None),
        (5, " "),
        (6, "a b  x"),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = substrings.remove_repeats(df, window=3)
    assert deduplicated_df.columns == df.columns
    extra_values = collect_sorted(df)[0][2:]
    assert collect_sorted(deduplicated_df) == [
        (*row, *extra_values) for row in (rows[0], (2, " x\n\ny\n"), *rows[3:])
    ]


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeats(documents(spark, [])).collect() == []
