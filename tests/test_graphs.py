"""Tests for iterative and tiled algorithms, checked against reference implementations."""

import random
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matinee.operators import graphs
from matinee.operators.cooccurrence import mask_heavy_users, top_cooccurring_movies
from matinee.operators.journeys import top_viewing_paths
from matinee.operators.neighbours import nearest_neighbours, build_tiles
from matinee.plans import behaviour, behaviour_sql
from matinee.schemas import STARTED
from matinee.sources import inputs
from tests import odd_data
from tests.support import (
    assert_results_equal,
    make_df,
    collect_normalized_rows,
    run_sql,
)


def assert_page_rank(actual, nodes, edges):
    weights = np.array(
        [[edges.get((source, target), 0) for target in nodes] for source in nodes]
    )
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    assert [row[:3] for row in actual] == list(
        zip(nodes, weights.sum(axis=0), weights.sum(axis=1), strict=True)
    )
    assert [row[3] for row in actual] == pytest.approx(scores, abs=1e-8)


def test_flow_rank_solves_the_page_rank_equations(slicing_spark, odd_dir):
    events = [
        row for row in odd_data.tables()["movie_events"] if row["event_type"] == STARTED
    ]
    starts = sorted(
        {
            (row["user_id"], row["event_time"], row["event_id"], row["movie_id"])
            for row in events
        }
    )
    edges = Counter(
        (a[3], b[3]) for a, b in pairwise(starts) if a[0] == b[0] and a[3] != b[3]
    )
    actual = collect_normalized_rows(behaviour.movie_flow_rank(slicing_spark, odd_dir))
    assert_page_rank(actual, sorted({row[3] for row in starts}), edges)


def test_page_rank_handles_split_hub_and_dangling_and_isolated_nodes(spark):
    leaves = [f"leaf{i}" for i in range(9)]
    edges = {("hub", leaf): weight for weight, leaf in enumerate(leaves, 1)}
    edges |= {("leaf0", "hub"): 2, ("leaf1", "leaf2"): 1}
    nodes = ["alone", "hub", *leaves]
    rows = [(*edge, weight) for edge, weight in edges.items()] + [
        (None, node, 1) for node in nodes
    ]
    ranks_df = graphs.page_rank(
        make_df(spark, rows, "source string, target string, weight long"),
        edges_per_piece=2,
    )
    assert_page_rank(collect_normalized_rows(ranks_df), nodes, edges)


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(6)
    nodes = [f"{i:03}" for i in range(400)]
    rng.shuffle(nodes)
    components = [nodes[:200], sorted(nodes[200:330]), nodes[330:398], nodes[398:]]
    edges = [
        *pairwise(components[0]),
        *pairwise(components[1]),
        *((max(components[2]), node) for node in components[2]),
        components[3],
    ]
    edges_df = make_df(
        spark,
        [(max(edge), min(edge)) for edge in edges if edge[0] != edge[1]],
        "high string, low string",
    )
    expected = sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
    assert collect_normalized_rows(graphs.connected_components(edges_df)) == expected


@pytest.mark.parametrize(("entries_per_tile", "mask_bits"), [(80, 1), (10_000, 12)])
def test_cooccurrence_is_exact_with_stripes_and_skewed_movies_and_users(
    slicing_spark, entries_per_tile, mask_bits
):
    rng = random.Random(7)
    movies = [*odd_data.EDGE_CASE_IDS, *(f"m{i}" for i in range(80))]
    movies_by_user = {f"u{i}": {"a", *rng.sample(movies[:60], 2)} for i in range(200)}
    movies_by_user |= {"guest": set(movies), "solo": {"z"}} | {
        user: set(rng.sample(movies, 45)) for user in "xyz"
    }
    pair_counts = Counter(
        pair for watched in movies_by_user.values() for pair in permutations(watched, 2)
    )
    expected = []
    for movie in sorted(movies):
        ranked = sorted(
            (-count, other_movie)
            for (source_movie, other_movie), count in pair_counts.items()
            if source_movie == movie
        )
        expected += [
            (movie, rank, other_movie, -count)
            for rank, (count, other_movie) in enumerate(ranked[:5], 1)
        ]
    rows = [
        (user, movie) for user, watched in movies_by_user.items() for movie in watched
    ]
    watched_df = make_df(slicing_spark, rows, "user_id string, movie_id string")
    actual_df = top_cooccurring_movies(
        watched_df,
        5,
        movies_per_stripe=20,
        entries_per_tile=entries_per_tile,
        mask_bits=mask_bits,
    )
    assert (
        collect_normalized_rows(
            actual_df.select("movie_id", "place", "other_movie_id", "score")
        )
        == expected
    )


def test_masking_user_who_watched_every_movie_keeps_pair_count_linear(spark):
    def count_candidate_pairs(num_movies):
        user_id_expr = "explode(array('guest', string(id DIV 5))) AS user_id"
        _, unmasked_df = mask_heavy_users(
            spark.range(num_movies).selectExpr(user_id_expr, "string(id) AS movie_id")
        )
        return (
            unmasked_df.groupBy("user_id")
            .count()
            .selectExpr("sum(count * count)")
            .first()[0]
        )

    assert count_candidate_pairs(4_000) == 4 * count_candidate_pairs(1_000) == 4_000 * 5


@pytest.mark.parametrize("size", [3, 50])
def test_chunked_viewing_paths_match_reference_sql(slicing_spark, odd_dir, size):
    actual_df = top_viewing_paths(
        inputs.movie_events(slicing_spark, odd_dir), size, steps_per_piece=1
    )
    assert_results_equal(
        actual_df,
        run_sql(
            f"SELECT * FROM ({behaviour_sql.TOP_VIEWING_PATHS}) WHERE place <= {size}",
            odd_dir,
        ),
    )


def make_unit_vectors(spark, count, copies=0):
    """Return clustered 16-dimensional unit vectors, plus ``copies`` duplicates of the first, as a matrix and a DataFrame."""
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(count // 50, 16)), 50, axis=0) + rng.normal(
        scale=0.8, size=(count, 16)
    )
    vectors = np.vstack([vectors, np.tile(vectors[0], (copies, 1))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(f"{i:05}", vector.tolist()) for i, vector in enumerate(vectors)]
    return vectors, make_df(spark, rows, "movie_id string, vector array<double>")


def test_nearest_neighbours_covers_every_movie_with_high_recall(spark):
    vectors, vectors_df = make_unit_vectors(spark, 1_500, copies=500)
    neighbours_df = nearest_neighbours(vectors_df, 4, vectors_per_side=300)
    actual = collect_normalized_rows(
        neighbours_df.select("movie_id", "place", "neighbour_id", "similarity")
    )

    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    assert len({(row[0], row[2]) for row in actual}) == len(actual) == 4 * len(vectors)
    assert [row[3] for row in actual] == pytest.approx(
        [similarities[int(row[0]), int(row[2])] for row in actual]
    )
    top_k_thresholds = np.sort(similarities, axis=1)[:, -4]
    assert (
        np.mean(
            [
                row[3] >= top_k_thresholds[int(row[0])] - 1e-9
                for row in actual[: 4 * 1_500]
            ]
        )
        >= 0.95
    )


def test_splitting_oversized_cells_preserves_neighbours(spark):
    _, vectors_df = make_unit_vectors(spark, 50, copies=10)
    unsplit_df, split_df = (
        nearest_neighbours(vectors_df, 2, probes=3, vectors_per_side=tile_size)
        for tile_size in (100, 4)
    )
    assert [
        row[2]
        for row in collect_normalized_rows(
            split_df.select("movie_id", "place", "similarity")
        )
    ] == pytest.approx(
        [
            row[2]
            for row in collect_normalized_rows(
                unsplit_df.select("movie_id", "place", "similarity")
            )
        ]
    )


def test_scored_pair_count_grows_subquadratically(spark):
    def count_scored_pairs(num_vectors):
        grouped_tiles = build_tiles(
            make_unit_vectors(spark, num_vectors)[1], 10
        ).groupBy("cell", "members", "visitors")
        return (
            grouped_tiles.agg(
                expr("count_if(is_member) * count_if(NOT is_member) AS n")
            )
            .agg(F.sum("n"))
            .first()[0]
        )

    assert (
        count_scored_pairs(8_000) < 9 * count_scored_pairs(2_000) < 9 * 0.2 * 2_000**2
    )
