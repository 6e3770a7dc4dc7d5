"""Exact top-k movie co-occurrence by shared users, without materializing all movie pairs.

A self-join on user is quadratic in each user's movie count, and a shared account can cover nearly the whole
catalogue. These heavy users are therefore encoded in a per-movie bitmask and add ``bit_count(a & b)`` to a score.

The remaining users are counted with a tiled sparse matrix product. Each tile covers a block of movies. It receives
each relevant user's movie list once, counts co-occurrences one movie at a time and keeps only that movie's top
candidates. A movie with too many users for one tile is split by user, and its partial counts are summed afterwards.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from matinee.operators.ranking import top_per_group
from matinee.operators.skew import salted_join, join_with_hot_keys
from matinee.runtime import materialize, parallelism, run_concurrently

# Each user's movie list is split into hash stripes of the catalogue, so no list is much longer than this.
MOVIES_PER_STRIPE = 250_000

# Target number of list entries per tile, which takes a few hundred megabytes of memory.
ENTRIES_PER_TILE = 10_000_000

# Bounds the number of distinct masks. Heavy users beyond this limit are counted in the tiles as regular users.
MASK_BITS = 12

_SCORES_SCHEMA = "movie_id string, other_movie_id string, listed long, masked int"


@dataclass(frozen=True)
class _TileGrid:
    blocks: int
    stripes: int
    viewers_per_tile: int
    # Whether any user's list is replicated to so many blocks that the work should be spread across tasks.
    has_long_lists: bool


def top_cooccurring_movies(
    user_movies: DataFrame,
    top_k: int,
    movies_per_stripe: int = MOVIES_PER_STRIPE,
    entries_per_tile: int = ENTRIES_PER_TILE,
    mask_bits: int = MASK_BITS,
) -> DataFrame:
    """Return the ``top_k`` values of ``other_movie_id`` by ``score`` for each ``movie_id``, ranked in ``place``.

    ``user_movies`` must be materialized, with one row per ``user_id`` and ``movie_id``. The score is the number
    of users who watched both movies. Ties are broken by ascending id.
    """
    movies, regular_views = mask_heavy_users(user_movies, mask_bits)
    grid = _plan_tile_grid(movies, regular_views, movies_per_stripe, entries_per_tile)
    tile_scores = (
        _build_tile_lists(regular_views, grid, entries_per_tile)
        .repartition(parallelism(user_movies.sparkSession), "block", "stripe")
        .groupBy("block", "stripe")
        .applyInArrow(_make_tile_scorer(top_k), _SCORES_SCHEMA)
    )
    # A mask-only candidate may be missing its regular-user count, but only if its tile had ``top_k`` better pairs.
    scores = (
        tile_scores.union(_top_candidates_by_mask(movies, top_k))
        .groupBy("movie_id", "other_movie_id")
        .agg((F.sum("listed") + F.max("masked")).alias("score"))
    )
    return top_per_group(scores, ["movie_id"], [desc("score"), "other_movie_id"], top_k)


def mask_heavy_users(
    user_movies: DataFrame, mask_bits: int = MASK_BITS
) -> tuple[DataFrame, DataFrame]:
    """Return per-movie stats (heavy-user ``mask``, regular ``viewers`` count) and regular users' rows joined to them.

    A user is heavy if the square of their movie count exceeds the total row count.
    """
    counts = (
        user_movies.groupBy("user_id")
        .count()
        .filter(col("count") > math.isqrt(user_movies.count()))
    )
    heavy_ids = [
        row.user_id for row in counts.orderBy(desc("count"), "user_id").take(mask_bits)
    ]
    user_bit = coalesce(
        *(when(col("user_id") == user, 2**i) for i, user in enumerate(heavy_ids)),
        lit(0),
    )
    aggregates = bit_or(user_bit).alias("mask"), count_if(user_bit == 0).alias(
        "viewers"
    )
    movies = materialize(user_movies.groupBy("movie_id").agg(*aggregates))
    return movies, materialize(
        salted_join(user_movies.filter(user_bit == 0), movies, ["movie_id"])
    )


def _top_candidates_by_mask(movies: DataFrame, top_k: int) -> DataFrame:
    """Return each movie's top candidates by shared heavy users alone. Only the smallest ids per mask can qualify."""
    # Both the collected table and the broadcast hold at most ``top_k`` + 1 rows per mask.
    lowest = (
        top_per_group(movies.filter("mask != 0"), ["mask"], ["movie_id"], top_k + 1)
        .toArrow()
        .sort_by("movie_id")
    )
    ids = lowest["movie_id"].to_pylist()
    masks = lowest["mask"].to_numpy()
    candidates = []
    for mask in np.unique(masks).tolist():
        shared_counts = np.bitwise_count(masks & mask).astype(np.int8)
        top_indices = np.argsort(-shared_counts, kind="stable")[: top_k + 1]
        candidates += [
            (mask, ids[i], int(shared_counts[i]))
            for i in top_indices
            if shared_counts[i]
        ]
    candidates = movies.sparkSession.createDataFrame(
        candidates, "mask int, other_movie_id string, masked int"
    )
    pairs = movies.join(broadcast(candidates), "mask").filter(
        "movie_id != other_movie_id"
    )
    return pairs.selectExpr("movie_id", "other_movie_id", "0L AS listed", "masked")


def _plan_tile_grid(
    movies: DataFrame, views: DataFrame, movies_per_stripe: int, entries_per_tile: int
) -> _TileGrid:
    """Choose a grid whose tiles fit in memory. A list of n movies is replicated to at most n blocks."""
    spark = views.sparkSession
    user_loads = views.groupBy("user_id").agg(F.pow(count("*"), 2).alias("load"))
    (total_load, max_load), (movie_count, row_count) = run_concurrently(
        spark,
        user_loads.selectExpr("coalesce(sum(load), 1)", "zeroifnull(max(load))").first,
        movies.selectExpr("count(*)", "zeroifnull(sum(viewers))").first,
    )
    num_stripes = max(1, math.ceil(movie_count / movies_per_stripe))
    num_blocks = max(
        2 * parallelism(spark), math.ceil(total_load / num_stripes / entries_per_tile)
    )
    # The split threshold depends only on memory, so a larger cluster does not split more movies.
    viewers_per_tile = max(
        1, math.ceil(entries_per_tile * num_stripes * row_count / total_load)
    )
    has_long_lists = min(max_load, math.sqrt(max_load) * num_blocks) > entries_per_tile
    return _TileGrid(num_blocks, num_stripes, viewers_per_tile, has_long_lists)


def _build_tile_lists(
    views: DataFrame, grid: _TileGrid, entries_per_tile: int
) -> DataFrame:
    """For each user and tile, collect their movies in the stripe (``entries``) and those to score (``targets``)."""
    stripe = pmod(F.hash("movie_id"), lit(grid.stripes)).alias("stripe")
    if grid.has_long_lists:
        num_salts = least(
            ceil(F.pow(count("*"), 2) / entries_per_tile), lit(math.isqrt(grid.blocks))
        )
        views = salted_join(
            views,
            views.groupBy("user_id").agg(num_salts.cast("int").alias("ways")),
            ["user_id"],
        )
    else:
        views = views.withColumn("ways", lit(1))
    lists = views.groupBy("user_id", "ways", stripe).agg(
        collect_list(struct("movie_id", "mask")).alias("entries")
    )
    block = expr(
        f"pmod(shiftright(xxhash64(movie_id), 1) + pmod(xxhash64(user_id), parts), {grid.blocks})"
    )
    targets = (
        views.withColumn("parts", ceil(col("viewers") / grid.viewers_per_tile))
        .groupBy("user_id", "ways", block.alias("block"))
        .agg(collect_list(struct("movie_id", "mask", "parts")).alias("targets"))
        .withColumn("stripe", explode(sequence(lit(0), lit(grid.stripes - 1))))
    )
    tile_lists = join_with_hot_keys(
        targets, lists, ["user_id", "ways", "stripe"], lit(True), col("ways")
    )
    return tile_lists.select("block", "stripe", "targets", "entries")


def _make_tile_scorer(top_k: int) -> Callable[[pa.Table], pa.Table]:
    """Build the tile scoring function as a closure, so executors do not need this package installed."""

    def score_tile(tile: pa.Table) -> pa.Table:
        entries, entry_masks = pc.list_flatten(tile["entries"]).flatten()
        targets, target_masks, parts = pc.list_flatten(tile["targets"]).flatten()
        # Dictionary-encode the ids in sorted order, so breaking ties by code also breaks them by id.
        movie_ids = pa.chunked_array(entries.chunks + targets.chunks).unique().sort()
        codes = pc.index_in(entries, movie_ids).to_numpy()
        target_codes = pc.index_in(targets, movie_ids).to_numpy()
        masks = np.zeros(len(movie_ids), np.int32)
        masks[codes], masks[target_codes] = entry_masks, target_masks
        lengths = pc.list_value_length(tile["entries"]).to_numpy()
        end_offsets = np.cumsum(lengths)

        order = np.argsort(target_codes, kind="stable")
        movies, group_starts = np.unique(target_codes[order], return_index=True)
        audiences = np.split(
            pc.list_parent_indices(tile["targets"]).to_numpy()[order], group_starts[1:]
        )
        results = []
        for movie, users, is_unsplit in zip(
            movies, audiences, parts.to_numpy()[order[group_starts]] == 1, strict=True
        ):
            cum_lengths = np.cumsum(lengths[users])
            others = codes[
                np.arange(cum_lengths[-1])
                + np.repeat(end_offsets[users] - cum_lengths, lengths[users])
            ]
            others, regular_counts = np.unique(
                others[others != movie], return_counts=True
            )
            heavy_counts = np.bitwise_count(masks[others] & masks[movie]).astype(
                np.int32
            )
            top = np.argsort(-regular_counts - heavy_counts, kind="stable")[
                : top_k if is_unsplit else None
            ]
            results.append(
                (
                    np.full(len(top), movie),
                    others[top],
                    regular_counts[top],
                    heavy_counts[top],
                )
            )
        movies, others, regular_counts, heavy_counts = map(
            np.concatenate, zip(*results, strict=True)
        )
        pairs = {
            "movie_id": movie_ids.take(movies),
            "other_movie_id": movie_ids.take(others),
        }
        return pa.table(pairs | {"listed": regular_counts, "masked": heavy_counts})

    return score_tile
