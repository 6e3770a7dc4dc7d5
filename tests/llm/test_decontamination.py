"""Tests for suffix arrays and benchmark decontamination."""

import random

import numpy as np
import pytest

from matinee.llm import decontamination
from matinee.llm.suffix_array import SuffixArray
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan


def make_benchmark_df(spark, items, id_type="long"):
    return make_df(spark, items, f"item_id {id_type}, text string").repartition(2)


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_suffixes_are_sorted(alphabet):
    symbols = [*random.Random(3).choices(range(alphabet), k=300), alphabet]
    assert SuffixArray(np.array(symbols)).starts.tolist() == sorted(
        range(301), key=lambda start: symbols[start:]
    )


def test_contamination_matches_brute_force_on_repetitive_texts(spark):
    rng = random.Random(4)

    def make_text(word_limit):
        return "".join(
            rng.choices(["a ", "A-", "b, ", "É\n", "é_"], k=rng.randrange(word_limit))
        )

    items = [(i % 25, make_text(14) + "b a") for i in range(30)] + [
        (40, None),
        (41, "?"),
        (None, "word"),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_text(60) for _ in range(150)),
                "a " * 30_000 + "b a",
            ]
        )
    ]
    rows += [(9, make_text(60)), (None, "b a")]
    result_df = decontamination.measure_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, items),
        window=6,
        shard_bytes=1_000,
    )

    def expand_spans(row):
        positions = sorted(
            position
            for start, length in row.spans
            for position in range(start, start + length)
        )
        return (
            row.doc_id,
            row.n_words,
            row.n_hit,
            positions,
            row.item_ids,
            row.contaminated,
        )

    expected = brute_force.find_contamination(
        [text for _, text in rows], items, window=6
    )
    assert sort_rows(map(expand_spans, result_df.collect())) == sort_rows(
        (
            doc_id,
            word_count,
            len(positions),
            sorted(positions),
            item_ids,
            20 * len(positions) >= max(word_count, 1),
        )
        for (doc_id, _), (word_count, positions, item_ids) in zip(
            rows, expected, strict=True
        )
    )


def test_drops_documents_at_five_percent_overlap_without_matching_across_texts(spark):
    item = [f"q{i}" for i in range(20)]
    filler = generate_words(random.Random(5), 248)
    texts = [
        filler[:247] + item[:13],
        filler + item[:13],
        item[:12],
        item[12:],
        filler[:5] + item + item[:3],
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
        ).coalesce(1)
    )
    benchmark_df = make_benchmark_df(
        spark, [("first", " ".join(item).upper())], "string"
    )

    result_df = decontamination.measure_contamination(docs_df, benchmark_df).select(
        "doc_id", "longest_match", "item_ids", "contaminated"
    )
    assert collect_sorted(result_df) == [
        (0, 13, ["first"], True),
        (1, 13, ["first"], False),
        (2, 0, [], False),
        (3, 0, [], False),
        (4, 20, ["first"], True),
    ]
    assert (
        collect_sorted(decontamination.decontaminate(docs_df, benchmark_df))
        == collect_sorted(docs_df)[1:4]
    )


def test_finds_earliest_longest_match_for_each_item_suffix(spark):
    rng = random.Random(6)
    texts, items = (
        [rng.choices("abc", k=size) for _ in range(count)]
        for size, count in ((25, 30), (12, 5))
    )
    items[0][5] = "z"
    expected = []
    for item_id, item in enumerate(items):
        for start in range(len(item)):
            matches = [
                (-length, doc_id, position)
                for doc_id, words in enumerate(texts)
                for length in range(1, len(item) - start + 1)
                if (
                    position := "".join(words).find(
                        "".join(item[start : start + length])
                    )
                )
                >= 0
            ]
            expected += [
                (item_id, start, -best[0], *best[1:]) for best in sorted(matches)[:1]
            ]
    texts, items = (
        [(n, " ".join(words)) for n, words in enumerate(rows)]
        for rows in (texts, items)
    )
    result_df = decontamination.longest_matches(
        documents(spark, texts), make_benchmark_df(spark, items), shard_bytes=200
    )
    assert collect_sorted(result_df) == sort_rows(expected)


def test_handles_empty_inputs_and_does_not_shuffle_documents(spark):
    docs_df = make_df(spark, [(1, "some text")], "doc_id long, text string")
    empty_benchmark_df = make_benchmark_df(spark, [])
    result_df = decontamination.measure_contamination(docs_df, empty_benchmark_df)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_sorted(result_df) == [(1, 2, 0, 0, [], [], False)]
    assert decontamination.longest_matches(docs_df, empty_benchmark_df).collect() == []
    assert (
        decontamination.decontaminate(
            documents(spark, []), make_benchmark_df(spark, [(1, "text")])
        ).collect()
        == []
    )
