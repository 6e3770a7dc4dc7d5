"""Approximate nearest-neighbour search over unit vectors, using an inverted file (IVF) index.

K-means clusters n vectors into about 2 * sqrt(n) cells, and each vector is compared with the members of its few
nearest cells. A catalogue four times as large therefore needs about eight times as many comparisons.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    xxhash64,
)

from matinee.operators.ranking import top_per_group
from matinee.runtime import materialize

PROBED_CELLS = 12
VECTORS_PER_GROUP = 2_000

_TRAINING_PASSES = 8
_MAX_MATRIX_ENTRIES = 2**22


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    probes: int = PROBED_CELLS,
    vectors_per_side: int = VECTORS_PER_GROUP,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each ``movie_id`` by cosine ``similarity``, ranked in ``place``.

    ``vectors`` must be a materialized table with one unit-length ``vector`` per movie.
    """
    candidates = (
        build_tiles(vectors, k, probes, vectors_per_side)
        .groupBy("cell", "members", "visitors")
        .applyInPandas(
            _make_tile_scorer(k),
            "movie_id string, neighbour_id string, similarity double",
        )
    )
    return top_per_group(
        candidates, ["movie_id"], [desc("similarity"), "neighbour_id"], k
    )


def build_tiles(
    vectors: DataFrame,
    k: int,
    probes: int = PROBED_CELLS,
    vectors_per_side: int = VECTORS_PER_GROUP,
) -> DataFrame:
    """Pair every group of indexed vectors (``members``) with every group of queries (``visitors``) in each ``cell``.

    Each query probes more than ``k`` non-empty cells, so it always finds enough neighbours. Oversized cells are
    split into groups of about ``vectors_per_side`` vectors.
    """
    # Among duplicate vectors, only the first k + 1 ids can be returned as neighbours.
    members = materialize(
        top_per_group(vectors, ["vector"], ["movie_id"], k + 1).select(
            "movie_id", "vector"
        )
    )
    centroids = _train_centroids(members)
    members = materialize(
        members.withColumn(
            "cell", _nearest_cells(members, centroids, range(len(centroids)), 1)[0]
        )
    )
    member_groups = _groups_per_cell(members, vectors_per_side)
    probed_cell = explode(
        _nearest_cells(vectors, centroids, sorted(member_groups), max(probes, k + 1))
    )
    queries = materialize(
        vectors.select("movie_id", "vector", probed_cell.alias("cell"))
    )
    query_groups = _groups_per_cell(queries, vectors_per_side)

    def assign_tiles(
        df: DataFrame, side: str, side_groups: dict, other_side: str, other_groups: dict
    ) -> DataFrame:
        group_id = pmod(xxhash64("movie_id"), _cell_group_count(side_groups))
        return df.withColumns(
            {
                side: group_id,
                other_side: explode(
                    sequence(lit(0), _cell_group_count(other_groups) - 1)
                ),
            }
        )

    members = assign_tiles(
        members, "members", member_groups, "visitors", query_groups
    ).withColumn("is_member", lit(True))
    queries = assign_tiles(queries, "visitors", query_groups, "members", member_groups)
    return members.unionByName(queries.withColumn("is_member", lit(False)))


def _train_centroids(members: DataFrame) -> np.ndarray:
    """Fit k-means and return one centroid per cell, which is only a few megabytes even for a billion vectors."""
    count = members.count()
    if count < 2:
        return np.array([row.vector for row in members.collect()])
    kmeans = KMeans(
        k=2 * math.isqrt(count), initMode="random", maxIter=_TRAINING_PASSES, seed=0
    )
    return np.array(
        kmeans.fit(
            members.select(array_to_vector("vector").alias("features"))
        ).clusterCenters()
    )


def _groups_per_cell(df: DataFrame, vectors_per_side: int) -> dict[int, int]:
    return dict(df.groupBy("cell").agg(ceil(F.count("*") / vectors_per_side)).collect())


def _cell_group_count(group_counts: dict[int, int]) -> Column:
    split_cells = [
        lit(number)
        for entry in group_counts.items()
        if entry[1] > 1
        for number in entry
    ]
    return (
        coalesce(create_map(*split_cells)[col("cell")], lit(1))
        if split_cells
        else lit(1)
    )


def _nearest_cells(
    df: DataFrame, centroids: np.ndarray, cell_ids: range | list[int], count: int
) -> Column:
    """Return the ``count`` cells in ``cell_ids`` whose centroids are nearest to each row's vector."""
    broadcast_cells = df.sparkSession.sparkContext.broadcast(
        (np.array(cell_ids), centroids[list(cell_ids)])
    )

    @pandas_udf("array<int>")
    def find_nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cells, centres = broadcast_cells.value
        num_nearest = min(count, len(cells))
        for batch in batches:
            for chunk in np.array_split(
                np.stack(batch), 1 + len(batch) * len(cells) // _MAX_MATRIX_ENTRIES
            ):
                distances = (centres**2).sum(axis=1) - 2 * chunk @ centres.T
                yield pd.Series(
                    list(
                        cells[
                            np.argpartition(distances, num_nearest - 1)[:, :num_nearest]
                        ]
                    )
                )

    # Mark the UDF nondeterministic, or Spark would evaluate it a second time to filter out empty arrays.
    return find_nearest.asNondeterministic()("vector")


def _make_tile_scorer(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a function that finds each query's most similar members in a tile.

    It is a closure so that executors do not need this package installed.
    """

    def score_tile(tile: pd.DataFrame) -> pd.DataFrame:
        ids = tile.movie_id.to_numpy()
        vectors = np.stack(tile.vector)
        is_member = tile.is_member.to_numpy()
        similarities = vectors[~is_member] @ vectors[is_member].T
        # Keep the top k + 1, since one match may be the query itself.
        thresholds = (
            np.partition(similarities, -k - 1)[:, [-k - 1]]
            if is_member.sum() > k
            else -np.inf
        )
        query_idx, member_idx = np.nonzero(similarities >= thresholds)
        pairs = pd.DataFrame(
            {
                "movie_id": ids[~is_member][query_idx],
                "neighbour_id": ids[is_member][member_idx],
            }
        )
        return pairs.assign(similarity=similarities[query_idx, member_idx])[
            pairs.movie_id != pairs.neighbour_id
        ]

    return score_tile
