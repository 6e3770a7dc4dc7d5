"""Approximate nearest neighbours by cosine, through multi-index hashing of learned binary codes.

Every task indexes the vectors that it reads, shard by shard, so they are never shuffled, and the queries pass each
shard in blocks. A query widens its Hamming radius bit by bit and ranks the codes inside by their exact cosine. It
stops at the radius that would hold anything nearer than its k-th neighbour with the wanted probability, so the radius
follows the data and no bucket or number of candidates is capped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    desc,
    greatest,
    pmod,
    row_number,
    xxhash64,
)

from matinee.llm import multi_index
from matinee.llm.arrays import concat_ranges, find_runs
from matinee.llm.tasks import QuerySet, buffer_batches, map_batches

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_PAIRS_PER_BLOCK = 2**21
_VALUES_PER_BATCH = 2**16


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_rows: int = 10_000,
    shard_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``query_id``, ``rank`` from 1, ``vec_id`` and the cosine as ``score``.

    Both inputs have an integer ``vec_id`` and an ``embedding``; other columns are ignored. Every vector is indexed,
    and only the rotation is learned from a sample, of at most ``sample_rows``. A true neighbour is found with a
    probability of about ``recall`` or more. Scores are exact in double precision, and ties go to the smaller id.

    A query is not its own neighbour, and gets all candidates if there are fewer than ``k``. Rows take no part if
    their id or vector is null, or the vector is zero, holds a null or non-finite number, or has not the commonest
    length. Rows that share an id count as one, at their best score.
    """
    if k < 1 or not 0 < recall < 1:
        raise ValueError("k must be positive and the recall lie in (0, 1).")
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count()
    commonest = lengths.orderBy(desc("count"), "length").first()
    if commonest is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    vectors, queries = (
        rows.filter(F.size("embedding") == commonest["length"])
        for rows in (vectors, queries)
    )

    drawn = vectors.filter(
        pmod(xxhash64("vec_id"), commonest["count"]) < sample_rows
    ).limit(sample_rows)
    sample = _Vectors(drawn.toArrow().sort_by("vec_id"), commonest["length"])
    rotation = multi_index.learn_rotation(sample.values / sample.norms[:, None])

    search = partial(
        _search_partition, QuerySet(queries), rotation, k, recall, shard_bytes
    )
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        map_batches(vectors, search, _RESULT_SCHEMA)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            row_number().over(nearest_first).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    # NaN is the greatest double, so it fails the test for the greatest magnitude too.
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_null = array_contains("embedding", float("nan")).isNotNull()
    return rows.filter(
        col("vec_id").isNotNull()
        & (magnitude > 0)
        & (magnitude < float("inf"))
        & has_no_null
    )


class _Vectors:
    """Vectors scaled by powers of two, which changes no cosine and keeps their squares from overflowing."""

    def __init__(self, rows: pa.Table, length: int):
        self.ids = rows["vec_id"].to_numpy()
        values = (
            rows["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, length)
        )
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.values, self.values))

    def cosines(
        self, rows: np.ndarray, others: "_Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        """The cosine of each of these ``rows`` with the matching one of the others."""
        dots = np.empty(len(rows))
        step = 1 + _VALUES_PER_BATCH // self.values.shape[1]
        for part in (slice(start, start + step) for start in range(0, len(rows), step)):
            pairs = self.values.take(rows[part], axis=0), others.values.take(
                other_rows[part], axis=0
            )
            np.einsum("ij,ij->i", *pairs, out=dots[part])
        return dots / (self.norms[rows] * others.norms[other_rows])


def _search_partition(
    queries: QuerySet,
    rotation: np.ndarray,
    k: int,
    recall: float,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    for rows in buffer_batches(batches, shard_bytes):
        shard = _Vectors(rows, len(rotation))
        index = multi_index.MultiIndex(multi_index.encode(shard.values, rotation))
        for block in queries.blocks(min(1 + _PAIRS_PER_BLOCK // len(rows), 4096)):
            asked = _Vectors(pa.table(block), len(rotation))
            yield _search(
                shard,
                index,
                asked,
                multi_index.encode(asked.values, rotation),
                k,
                recall,
            )


def _search(
    shard: _Vectors,
    index: multi_index.MultiIndex,
    asked: _Vectors,
    codes: np.ndarray,
    k: int,
    recall: float,
) -> dict:
    radii = np.full(len(codes), multi_index.CODE_BITS)
    kth_scores = np.full(len(codes), -np.inf)
    is_ranked = asked.ids[:, None] == shard.ids
    best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    # Codes that a probe returned before the radius reached them, by their distance.
    waiting = [[] for _ in range(multi_index.CODE_BITS + 1)]
    for radius in range(multi_index.CODE_BITS + 1):
        active = np.flatnonzero(radii >= radius)
        if not len(active):
            break
        queries, found, distances = index.probe(codes[active], radius)
        queries = active[queries]
        in_reach = np.flatnonzero((distances >= radius) & (distances <= radii[queries]))
        in_reach = in_reach[np.argsort(distances[in_reach], kind="stable")]
        pairs = queries[in_reach] * len(shard.ids) + found[in_reach]
        for start, size in zip(*find_runs(distances[in_reach])):
            waiting[distances[in_reach[start]]].append(pairs[start : start + size])

        due = []
        for pairs in waiting[radius]:
            due.append(
                pairs[
                    ~is_ranked.flat[pairs] & (radii[pairs // len(shard.ids)] >= radius)
                ]
            )
            is_ranked.flat[due[-1]] = True
        if due:
            queries, found = np.divmod(np.concatenate(due), len(shard.ids))
            scores = asked.cosines(queries, shard, found)
            better = scores >= kth_scores[queries]
            best = _select_top_k(
                k,
                *map(
                    np.concatenate,
                    zip(
                        best,
                        (queries[better], shard.ids[found[better]], scores[better]),
                    ),
                ),
            )
            starts, sizes = find_runs(best[0])
            kth_scores[best[0][starts[sizes == k]]] = best[2][
                starts[sizes == k] + k - 1
            ]
            radii = multi_index.hamming_radius_for_recall(kth_scores, recall)
    return {"query_id": asked.ids[best[0]], "vec_id": best[1], "score": best[2]}


def _select_top_k(
    k: int, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` best distinct ids, in order."""
    order = np.lexsort((-scores, ids, queries))
    order = order[find_runs(queries[order], ids[order])[0]]
    order = order[np.lexsort((-scores[order], queries[order]))]
    order = order[concat_ranges(0, find_runs(queries[order])[1]) < k]
    return queries[order], ids[order], scores[order]
