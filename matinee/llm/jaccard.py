"""Find near-duplicate documents by the Jaccard similarity of their word n-gram sets, using MinHash LSH.

1. Compute each set's digest and band hashes in one pass over the texts. Deduplicate identical sets, keeping a count.
2. Shuffle on the band hashes and connect each set to the first set in its bucket, rather than to every member. Each
   connected component is a candidate *cluster*, so a set is verified in one place however many bands it shares.
3. Compare the full n-gram sets within each cluster exactly. Large clusters are partitioned into blocks, and a pair of
   blocks forms a *tile* containing only those of their sets that share a bucket. Each tile returns neighbor counts
   and a spanning forest, so pairs are never materialized as rows.
4. The connected components of those forests are the near-duplicate clusters, identified by ``class_id``.

A very large group of near duplicates would still take quadratic time. To avoid this, each set in a large cluster is
first compared with the most representative set, the *pivot*. Sets close to it form a *core* that needs no pairwise
comparison: Jaccard distance is a metric, so sets within half the maximum distance of the pivot all match each other.
When only cluster assignments are needed, every set that matches the pivot joins the core.

Bucket sizes and neighbor counts are not capped. Words are split on ASCII whitespace and compared without normalization.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from matinee.llm.arrays import sizes_to_offsets
from matinee.llm.components import find_connected_components, label_local_components
from matinee.llm.minhash import Banding, NgramSets
from matinee.llm.tasks import (
    groups,
    select_id_and_text,
    map_batches,
    map_texts,
    aggregate_for_skew_join,
    make_text_udf,
    with_safe_column_names,
)
from matinee.runtime import materialize, parallelism

_TILE_KEYS = ["cluster", "low_block", "high_block"]
_VERIFIED_COLUMNS = ["number", "doc_id", "partners", "low"]
_SETS_PER_BLOCK = 1024
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose ``ngram_words``-gram sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below the threshold never match. ``block_bytes`` bounds the text size on each side of a tile.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    block_bytes: int = 2**21


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of other matching documents) for each input row.

    ``class_id`` is the smallest id in the connected component. A text shorter than one n-gram matches only texts with
    the same words. Rows with a null id, null text or no words match nothing and form singleton clusters.
    Rows with the same id and text count as one document; different texts with the same id are counted separately and
    share a cluster. Other columns are ignored.
    """
    return _assign_clusters(
        select_id_and_text(documents),
        similarity,
        core_similarity=(1 + similarity.threshold) / 2,
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_near_duplicates`` cluster, with all columns unchanged.

    If several rows share that id, only one is kept. Rows with a null id are always kept.
    """
    clusters = _assign_clusters(
        select_id_and_text(documents), similarity, similarity.threshold
    ).filter("doc_id IS NOT NULL")
    dedup_status = clusters.groupBy("doc_id").agg(
        bool_and(expr("doc_id = class_id")).alias("stays"), count("*")
    )
    dedup_status = materialize(
        dedup_status.toDF("doc_id", "stays", "rows").filter("NOT stays OR rows > 1")
    )
    aliased_docs, input_cols = with_safe_column_names(
        documents, doc_id=col("doc_id").cast("long"), rank=xxhash64("text")
    )
    deduplicated = aliased_docs.join(
        dedup_status.hint("shuffle_hash"), "doc_id", "anti"
    ).select(*input_cols)
    if not dedup_status.filter("stays").isEmpty():
        duplicate_id_rows = aliased_docs.join(
            dedup_status.filter("stays"), "doc_id", "semi"
        )
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("doc_id")
            .agg(min_by(struct(*input_cols), "rank").alias("row"))
            .select("row.*")
        )
    return deduplicated.toDF(*documents.columns)


def _assign_clusters(
    documents: DataFrame, similarity: SimilarityConfig, core_similarity: float
) -> DataFrame:
    signatures = _compute_signatures(documents, similarity)
    members = signatures.filter(
        "doc_id IS NOT NULL AND set_id IS NOT NULL"
    ).dropDuplicates(["set_id", "doc_id"])
    sets = materialize(
        members.groupBy("set_id").agg(
            F.min(struct("doc_id", "variant", "n_bytes")).alias("first"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        )
        # The generated surrogate key is stable once this table is materialized.
        .select(
            monotonically_increasing_id().alias("number"),
            "set_id",
            "first.*",
            "copies",
            "bands",
        )
    )
    verified = materialize(
        _verify_candidates(documents, sets, similarity, core_similarity)
    )

    neighbor_counts = verified.groupBy("number").agg(
        F.sum("partners").alias("partners")
    )
    set_stats = sets.join(neighbor_counts, "number", "left").selectExpr(
        "set_id", "doc_id AS first_id", "copies - 1 + coalesce(partners, 0) AS n_links"
    )
    set_ids = signatures.select(
        "doc_id", when(col("doc_id").isNotNull(), col("set_id")).alias("set_id")
    )
    doc_stats = materialize(set_ids.join(set_stats, "set_id", "left").drop("set_id"))
    edges = (
        verified.select("doc_id", "low")
        .union(doc_stats.select("doc_id", "first_id"))
        .toDF("high", "low")
    )
    components = find_connected_components(edges.filter("high != low")).toDF(
        "doc_id", "class_id"
    )
    return doc_stats.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _compute_signatures(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each row's ``set_id`` digest and LSH ``bands``. Both are null for texts with no words."""
    banding = Banding.for_recall(similarity.threshold, similarity.recall)

    def hash_batch(batch: pa.RecordBatch) -> dict:
        sets = NgramSets(batch["text"], similarity.ngram_words)
        set_indices = np.full(len(batch), -1)
        set_indices[sets.rows] = np.arange(len(sets.rows))
        set_indices = pa.array(set_indices, mask=set_indices < 0)
        set_ids = pa.array(
            [digest.tobytes() for digest in np.column_stack(sets.digests())],
            pa.binary(),
        )
        offsets = sizes_to_offsets(np.full(len(sets.rows), banding.bands)).astype(
            np.int32
        )
        bands = pa.ListArray.from_arrays(offsets, sets.band_hashes(banding).ravel())
        passthrough_cols = {
            name: batch[name] for name in ("doc_id", "variant", "n_bytes")
        }
        return passthrough_cols | {
            "set_id": set_ids.take(set_indices),
            "bands": bands.take(set_indices),
        }

    # The variant hash distinguishes rows with the same id when joining sets back to their texts.
    texts = documents.withColumns(
        {"variant": F.hash("text"), "n_bytes": octet_length("text")}
    )
    schema = "doc_id long, variant int, n_bytes int, set_id binary, bands array<long>"
    return materialize(map_texts(texts, hash_batch, schema))


def _verify_candidates(
    documents: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    core_similarity: float,
) -> DataFrame:
    """Return each matched set's neighbor count (``partners``) and a connected document id (``low``) per tile or core."""
    buckets = sets.select("number", explode("bands").alias("band"))
    shared_buckets = aggregate_for_skew_join(
        buckets, "band", F.min("number").alias("low"), count("*").alias("sets")
    ).filter("sets > 1")
    candidates = materialize(buckets.join(shared_buckets.hint("shuffle_hash"), "band"))
    components = find_connected_components(
        candidates.selectExpr("number AS high", "low").filter("high > low").distinct()
    )
    clustered = (
        candidates.groupBy("number")
        .agg(F.sum("sets").alias("typicality"))
        .join(components.toDF("number", "cluster"), "number", "left")
        .withColumn("cluster", coalesce("cluster", "number"))
        .join(sets.drop("bands", "set_id"), "number")
    )
    texts = documents.withColumn("variant", F.hash("text")).join(
        clustered.hint("shuffle_hash"), ["doc_id", "variant"]
    )
    members = materialize(texts.dropDuplicates(["number"]))

    block_assignments = _assign_blocks(members, similarity, core_similarity)
    block = col("block")
    other_block = col("other")
    tiles = (
        members.select("number", "cluster", "doc_id", "copies", "text")
        .join(_find_candidate_blocks(block_assignments, candidates), "number")
        .withColumn("other", explode("others"))
        .withColumns(
            {
                "low_block": least(block, other_block),
                "high_block": greatest(block, other_block),
            }
        )
        .drop("others", "other")
        .repartition(parallelism(documents.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    tile_matches = map_batches(
        tiles,
        partial(_verify_tiles, similarity),
        ", ".join(f"{name} long" for name in _VERIFIED_COLUMNS),
    )
    return tile_matches.union(
        block_assignments.filter("block < 0").selectExpr(
            "number", "doc_id", "core_copies - copies", "pivot_id"
        )
    )


def _assign_blocks(
    members: DataFrame, similarity: SimilarityConfig, core_similarity: float
) -> DataFrame:
    """Assign each set to a ``block`` within its cluster. Core sets get negative block ids."""

    def count_blocks(condition: Column) -> Column:
        # Applying a minimum size to every text also bounds the number of sets per block.
        weight = when(
            condition,
            greatest("n_bytes", lit(similarity.block_bytes // _SETS_PER_BLOCK)),
        )
        return least(ceil(F.sum(weight) / similarity.block_bytes), count(weight))

    pivot = max_by("number", struct("typicality", "copies", "doc_id")).alias("number")
    large_clusters = aggregate_for_skew_join(
        members, "cluster", pivot, count_blocks(lit(True)).alias("blocks")
    ).filter("blocks > 1")
    pivots = members.join(large_clusters, "number", "semi").selectExpr(
        "cluster", "doc_id AS pivot_id", "text AS pivot_text"
    )
    pivot_similarity = make_text_udf(
        partial(_compute_jaccard, similarity.ngram_words), "double"
    )("text", "pivot_text")
    core_members = (
        members.join(pivots, "cluster")
        .filter(pivot_similarity >= core_similarity)
        .select("number", "pivot_id")
    )
    set_metadata = materialize(
        members.drop("text", "typicality").join(core_members, "number", "left")
    )

    in_core = col("pivot_id").isNotNull()
    doc_hash = xxhash64("doc_id", "variant")
    cluster_stats = aggregate_for_skew_join(
        set_metadata,
        "cluster",
        count_blocks(in_core).alias("core_blocks"),
        count_blocks(~in_core).alias("other_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
    )
    block = when(in_core, -1 - pmod(doc_hash, col("core_blocks"))).otherwise(
        pmod(doc_hash, col("other_blocks"))
    )
    return materialize(
        set_metadata.join(cluster_stats, "cluster").withColumn("block", block)
    )


def _find_candidate_blocks(
    block_assignments: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each set's ``block`` and the blocks it shares a bucket with (``others``), excluding core-to-core pairs."""
    block = col("block")
    buckets = candidates.join(
        block_assignments.filter("core_blocks > 0").select("number", "block"), "number"
    )
    non_core_blocks = collect_set(when(block >= 0, block)).alias("others")
    candidate_blocks = (
        buckets.join(
            aggregate_for_skew_join(
                buckets, "band", non_core_blocks, bool_or(block < 0).alias("has_core")
            ),
            "band",
        )
        .groupBy("number")
        .agg(array_distinct(flatten(collect_set("others"))), bool_or("has_core"))
        .toDF("number", "others", "has_core")
    )
    core_blocks_expr = (
        "if(has_core AND block >= 0, sequence(-core_blocks, -1L), array())"
    )
    return block_assignments.join(candidate_blocks, "number", "left").selectExpr(
        "number",
        "block",
        f"coalesce(concat(others, {core_blocks_expr}), array(block)) AS others",
    )


def _compute_jaccard(ngram_words: int, texts: pa.Array, others: pa.Array) -> pa.Array:
    """Compute the row-wise Jaccard similarity of ``texts`` and ``others``. Every text must have at least one word."""
    encoded_others = others.dictionary_encode()
    left_sets, right_sets = (
        NgramSets(column, ngram_words).split()
        for column in (texts, encoded_others.dictionary)
    )
    pairs = zip(
        left_sets, (right_sets[index] for index in encoded_others.indices.to_pylist())
    )
    sizes = (
        (len(np.intersect1d(left, right, assume_unique=True)), len(left) + len(right))
        for left, right in pairs
    )
    return pa.array(
        [intersection / (total - intersection) for intersection, total in sizes]
    )


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    results = []
    for _, tile_batches in groups(batches, *_TILE_KEYS):
        results.append(_verify_tile(similarity, pa.concat_batches(list(tile_batches))))
        if len(results) == 1024:
            yield _results_to_columns(results)
            results = []
    if results:
        yield _results_to_columns(results)


def _results_to_columns(results: list[np.ndarray]) -> dict:
    return dict(zip(_VERIFIED_COLUMNS, np.hstack(results)))


def _verify_tile(similarity: SimilarityConfig, tile: pa.RecordBatch) -> np.ndarray:
    set_keys, doc_ids, blocks, copies = (
        tile[name].to_numpy() for name in ("number", "doc_id", "block", "copies")
    )
    order = np.argsort(blocks)
    set_keys = set_keys[order]
    doc_ids = doc_ids[order]
    copies = copies[order]
    sets = NgramSets(tile["text"].take(order), similarity.ngram_words)

    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left = slice(0, np.count_nonzero(blocks[order] == low_block))
    right = slice(np.count_nonzero(blocks[order] < high_block), len(order))
    intersection_sizes = sets.overlaps(left, right)
    union_sizes = sets.sizes[left, None] + sets.sizes[right] - intersection_sizes
    src, dst = np.nonzero(
        intersection_sizes >= similarity.threshold * union_sizes - _EPSILON
    )
    dst += right.start
    src, dst = src[src < dst], dst[src < dst]

    neighbor_counts = np.bincount(src, copies[dst], len(order)) + np.bincount(
        dst, copies[src], len(order)
    )
    root_ids = doc_ids[label_local_components(len(order), src, dst)]
    return np.stack([set_keys, doc_ids, neighbor_counts.astype(np.int64), root_ids])[
        :, neighbor_counts > 0
    ]
