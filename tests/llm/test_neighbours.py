"""Tests for multi-index hashing against brute-force nearest neighbour search."""

import numpy as np
import pytest

from matinee.llm import multi_index
from matinee.llm.neighbours import nearest_neighbours
from tests.llm import brute_force
from tests.llm.support import collect_sorted, with_conflicting_columns
from tests.support import make_df


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>").repartition(3)
    )


@pytest.mark.parametrize("count", [3_000, 70_000], ids=["8 substrings", "4 substrings"])
def test_probes_return_all_codes_within_hamming_radius(count):
    rng = np.random.default_rng(17)
    bits = rng.random((count, 64)) < rng.random((count, 1)) / 2
    codes = np.packbits(bits, axis=1).view(np.uint64).ravel()
    index = multi_index.MultiIndex(codes)
    queries = codes[:5]
    distances = np.bitwise_count(queries[:, None] ^ codes)
    is_retrieved = np.zeros((5, count), bool)
    for radius in range(65):
        query_indices, code_indices, actual_distances = index.probe(queries, radius)
        is_retrieved[query_indices, code_indices] = True
        assert (
            actual_distances == distances[query_indices, code_indices]
        ).all() and is_retrieved[distances <= radius].all()
        assert radius > 8 or is_retrieved.mean() < 0.6


@pytest.mark.parametrize("length", [8, 64, 100])
def test_learned_rotation_has_lower_quantization_error_than_random(monkeypatch, length):
    rng = np.random.default_rng(18)
    points = np.repeat(rng.normal(size=(20, length)), 30, axis=0) + rng.normal(
        scale=0.3, size=(600, length)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    rotation = multi_index.learn_rotation(unit_vectors)
    monkeypatch.setattr(multi_index, "_ROTATION_STEPS", 0)
    assert np.linalg.svd(rotation, compute_uv=False) == pytest.approx(1)
    assert (
        np.abs(unit_vectors @ rotation).sum()
        > 1.02 * np.abs(unit_vectors @ multi_index.learn_rotation(unit_vectors)).sum()
    )


@pytest.mark.parametrize(("length", "spread"), [(64, 100.0), (24, 0.5), (200, 1.0)])
def test_recall_is_at_least_90_percent_and_scores_are_exact(spark, length, spread):
    rng = np.random.default_rng(19)
    points = np.tile(rng.normal(size=(30, length)), (100, 1)) + rng.normal(
        scale=spread, size=(3_000, length)
    )
    df = make_vectors_df(spark, list(enumerate(points.tolist())))
    results = sorted(
        nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), 5, sample_rows=1_000
        ).collect()
    )

    assert [row[:2] for row in results] == [
        (query, rank) for query in range(0, 3_000, 20) for rank in range(1, 6)
    ]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert [row.score for row in results] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in results], abs=1e-14
    )
    expected = brute_force.find_nearest_neighbours(
        range(3_000), points, range(0, 3_000, 20), 5
    )
    assert (
        np.mean([row.vec_id in dict(expected[row.query_id]) for row in results]) >= 0.9
    )


def test_ties_break_by_lowest_id_and_invalid_vectors_are_ignored(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 0.0]),
        *[(3, [1e300, 0.0])] * 2,
        (3, [0.0, 1.0]),
        (5, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, -np.inf],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    result_df = nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL"), 5
    )
    assert collect_sorted(result_df) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 5, -1.0),
    ]


def test_duplicate_vectors_return_lowest_ids(spark):
    df = make_vectors_df(spark, [(vec_id, [0.3, -0.7, 0.1]) for vec_id in range(2_000)])
    result_df = nearest_neighbours(df, df.filter("vec_id IN (1, 1999)"), 2)
    assert [row[:3] for row in collect_sorted(result_df)] == [
        (1, 1, 0),
        (1, 2, 2),
        (1999, 1, 0),
        (1999, 2, 1),
    ]


def test_empty_input_or_single_vector_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df, 3).collect() == []
