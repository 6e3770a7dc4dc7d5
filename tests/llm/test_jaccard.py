"""Tests for the Jaccard similarity join against a brute-force comparison of all n-gram sets."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import jaccard
from matinee.llm.components import find_connected_components
from matinee.llm.minhash import Banding, NgramSets
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df


def apply_random_edits(rng, words, edit_count):
    words = list(words)
    for position in rng.sample(range(len(words)), edit_count):
        words[position] = f"edit{rng.random()}"
    return words


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of many borderline near-duplicates, a long edit chain, exact duplicates, long texts and edge cases."""
    rng = random.Random(7)
    base_words = generate_words(rng, 120)
    chain = [generate_words(rng, 100)]
    long_doc = generate_words(rng, 60_000)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base_words, rng.randrange(4)) for _ in range(120)),
        *chain,
        long_doc,
        long_doc[100:],
    ]
    texts += [generate_words(rng, 40) + base_words[:60] for _ in range(40)] + [
        chain[3]
    ] * 5
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "word word",
        "a a a a a",
        "a a a a a a a",
    ]
    return list(zip(rng.sample(range(-100, 900), len(texts)), texts, strict=True))


def test_lsh_banding_meets_theoretical_and_empirical_recall():
    assert Banding.for_recall(0.8, 0.9999) == Banding(bands=31, rows=6)
    banding = Banding.for_recall(0.8, 0.9, hash_budget=40)
    rng = random.Random(8)
    word_lists = [[str(rng.random()) for _ in range(54)] for _ in range(2_000)]
    ngram_sets = NgramSets(
        pa.array(
            [" ".join(words[:count]) for words in word_lists for count in (44, 54)]
        ),
        5,
    )
    hashes = ngram_sets.band_hashes(banding)
    assert banding.recall(0.8) >= 0.9
    assert (hashes[0::2] == hashes[1::2]).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )


def test_overlaps_of_common_and_rare_ngrams_are_exact():
    rng = random.Random(9)
    texts = [generate_words(rng, 30) for _ in range(200)]
    overlaps = NgramSets(pa.array(map(" ".join, texts)), 1).overlaps(
        slice(0, 90), slice(90, 200)
    )
    assert overlaps.tolist() == [
        [len(set(left) & set(right)) for right in texts[90:]] for left in texts[:90]
    ]


@pytest.mark.parametrize("block_bytes", [2**21, 8_000], ids=["one tile", "many tiles"])
def test_clusters_and_edge_counts_match_brute_force(spark, corpus, block_bytes):
    result_df = jaccard.cluster_near_duplicates(
        documents(spark, corpus), jaccard.SimilarityConfig(block_bytes=block_bytes)
    )
    expected = brute_force.cluster_by_similarity(corpus)
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, *cluster_info) for doc_id, cluster_info in expected.items()
    )


def test_deduplication_preserves_clusters_with_larger_cores(spark, corpus):
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, corpus), jaccard.SimilarityConfig(block_bytes=8_000)
    )
    cluster_ids = {
        cluster_id
        for cluster_id, _ in brute_force.cluster_by_similarity(corpus).values()
    }
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        cluster_ids
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def assert_no_tiles(similarity, batches):
        if any(map(len, batches)):
            raise AssertionError("Sets were sent to a tile.")
        return []

    monkeypatch.setattr(jaccard, "_verify_tiles", assert_no_tiles)
    rng = random.Random(21)
    original = generate_words(rng, 300)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, 1)))
        for doc_id in range(3_000)
    ]
    assert {
        row[1:]
        for row in jaccard.cluster_near_duplicates(documents(spark, rows)).collect()
    } == {(0, 2_999)}


def test_clustering_uses_inclusive_threshold_and_handles_edge_cases(spark):
    words, other_words = ([f"{letter}{i}" for i in range(54)] for letter in "ab")
    at_threshold = [
        (1, " ".join(words)),
        (2, " ".join(words[:44])),
        (2, " ".join(words[:44])),
    ]
    below_threshold = [(3, " ".join(other_words)), (4, " ".join(other_words[:43]))]
    edge_cases = [
        (None, " ".join(words)),
        (5, None),
        (6, None),
        (7, "short"),
        (8, "short"),
        (8, "different"),
    ]
    df = with_conflicting_columns(
        documents(spark, at_threshold + below_threshold + edge_cases)
    )
    assert collect_sorted(jaccard.cluster_near_duplicates(df)) == [
        *[(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 0)],
        *[(7, 7, 1), (8, 7, 0), (8, 7, 1), (None, None, 0)],
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (4, "same text"),
        (2, "same  text"),
        (2, "same  text"),
        (3, "other"),
        (5, None),
        (None, "other"),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = jaccard.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted(deduplicated_df) == [
        (*row, *collect_sorted(df)[0][2:]) for row in rows[2:]
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_merge_across_tasks(spark):
    ids = np.random.default_rng(10).permutation(300).tolist()
    chains = [ids[:250], ids[250:]]
    edges_df = make_df(
        spark,
        [edge for chain in chains for edge in pairwise(chain)],
        "high long, low long",
    ).repartition(5)
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted(
        find_connected_components(edges_df, links_per_task=60)
    ) == sort_rows(expected)
