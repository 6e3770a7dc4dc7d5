"""Deduplicate exact substrings across documents by compacting the corpus's De Bruijn graph.

Every k-mer (k consecutive words) is an edge from the node of its first k - 1 words to the node of its last k - 1, and
a document is a walk along these edges. A node is a *junction* if walks enter or leave it by different edges, or begin
or end there. The graph does not branch between two junctions, so all walks that share one edge of such a *path*
share the entire path, and the path can represent all its k-mers (Minkin, Pham and Medvedev, "TwoPaCo", 2017).

1. Consecutive nodes with the same minimizer form a *segment*. If all segments of a minimizer have the same edges, no
   walks merge or diverge there. This prunes most nodes, even inside duplicated text, at about one row per 15 words.
2. The remaining segments are expanded into nodes, each only in the first document that contains it. Grouping by node
   finds the junctions, and a join finds the *branch points*: visits whose edges differ from the junction's first
   visit. A walk around a short cycle has a branch point on every iteration, so an iteration is skipped when
   identical ones around it cover its words.
3. Between consecutive branch points a walk follows a single earlier occurrence, so those paths compact into one span,
   however many other documents branch off in between. A join on one of its edges gives the source position.
4. Every span and source is joined to its text to compute a cryptographic digest of its words. A span is removed only
   if a smaller ``doc_id`` has the same digest, so rolling hash collisions can never cause an incorrect removal.

Aggregations are combined map-side, and adaptive query execution splits skewed join keys. Collected lists are always
bounded by the length of one document. Words are delimited by ASCII whitespace and compared without normalisation.
"""

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
)

from matinee.llm.arrays import (
    sizes_to_offsets,
    coverage_mask,
    parent_indices,
    concat_ranges,
    find_runs,
    to_struct_array,
    flatten_struct_lists,
)
from matinee.llm.tasks import (
    select_id_and_text,
    map_texts,
    aggregate_for_skew_join,
    make_text_udf,
    with_safe_column_names,
)
from matinee.llm.texts import Words, as_bytes, split_at_offsets
from matinee.runtime import materialize

WINDOW_WORDS = 50

# The variant column is a hash of the text that distinguishes rows with the same doc_id.
_SPAN_SCHEMA = "doc_id long, variant int, start int, length int"
_VISIT_SCHEMA = f"{_SPAN_SCHEMA}, node long, edges long"


def find_repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find every occurrence of a path that also appears in a document with a smaller id.

    Returns ``doc_id``, ``start`` and ``length`` in words, and the path's first occurrence as ``source_doc_id`` and
    ``source_start``. Spans are at least ``window`` words long, and spans of consecutive paths overlap.
    """
    keyed_docs = _add_text_hash(select_id_and_text(documents))
    node_words = window - 1
    visits = _filter_junction_visits(
        _expand_segments(
            keyed_docs, _find_branching_segments(keyed_docs, node_words), node_words
        )
    )
    return (
        _verify_spans(keyed_docs, _build_walk_spans(visits, node_words))
        .drop("variant")
        .distinct()
    )


def find_covering_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find the spans that ``strip_repeats`` removes, each with an earlier occurrence of the same words.

    The result has the same schema and covers the same words as ``find_repeated_spans``, but has far fewer rows
    when paths are short.
    """
    return (
        _find_repeats(_add_text_hash(select_id_and_text(documents)), window)
        .drop("variant")
        .distinct()
    )


def strip_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` before removal and ``n_removed``.
    Matching uses the original input, and repeats within one document are kept. Each word is removed along with its
    trailing whitespace; everything else is preserved. Texts that are null, empty or shorter than the window are
    unchanged. Rows with the same id are not deduplicated against each other, rows with a null id are neither modified
    nor used as a source, and other columns are ignored.
    """
    return _add_stripped_text(
        _add_text_hash(select_id_and_text(documents)), window
    ).select("doc_id", "rest.*")


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Replace each document's text with the output of ``strip_repeats``, preserving all other columns.

    Documents whose words are all removed are dropped; documents that had no words are kept.
    """
    renamed_docs, safe_names = with_safe_column_names(
        documents, doc_id=col("doc_id").cast("long"), text=col("text").cast("string")
    )
    text_col = safe_names[[name.lower() for name in documents.columns].index("text")]
    stripped = _add_stripped_text(
        _add_text_hash(renamed_docs.drop(text_col)), window
    ).filter("rest.n_removed < greatest(rest.n_words, 1)")
    return (
        stripped.withColumn(text_col, col("rest.text"))
        .select(*safe_names)
        .toDF(*documents.columns)
    )


def _add_text_hash(documents: DataFrame) -> DataFrame:
    return documents.withColumn("variant", F.hash("text"))


def _add_stripped_text(keyed_docs: DataFrame, window: int) -> DataFrame:
    # Mark the UDF nondeterministic so that a downstream filter does not re-evaluate it in a second Python worker.
    strip_udf = make_text_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    return _join_spans(
        keyed_docs, _find_repeats(keyed_docs, window), "left"
    ).withColumn("rest", strip_udf("text", "spans"))


def _find_repeats(keyed_docs: DataFrame, window: int) -> DataFrame:
    node_words = window - 1
    segments = _find_branching_segments(keyed_docs, node_words)
    first_doc_ids = segments.groupBy("node", "edges").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_segments = segments.join(
        first_doc_ids.hint("shuffle_hash"), ["node", "edges", "doc_id"], "semi"
    )
    branch_spans = _find_spans_at_branches(
        _expand_segments(keyed_docs, first_segments, node_words), node_words
    )
    return _verify_spans(
        keyed_docs, _build_walk_spans(segments, node_words).unionByName(branch_spans)
    )


def _find_branching_segments(keyed_docs: DataFrame, node_words: int) -> DataFrame:
    """Find the segments in which walks may merge or diverge."""
    if node_words < 1:
        raise ValueError("A window has at least two words.")
    texts = keyed_docs.select("doc_id", "variant", "text").filter("doc_id IS NOT NULL")
    return materialize(
        _filter_junction_visits(
            materialize(
                map_texts(
                    texts,
                    partial(_extract_minimizer_segments, node_words),
                    _VISIT_SCHEMA,
                )
            )
        )
    )


def _expand_segments(
    keyed_docs: DataFrame, segments: DataFrame, node_words: int
) -> DataFrame:
    output_schema = f"{_VISIT_SCHEMA}, entering long, leaving long, first int, last int"
    return map_texts(
        _join_spans(keyed_docs, segments),
        partial(_extract_node_visits, node_words),
        output_schema,
    )


def _build_walk_spans(visits: DataFrame, node_words: int) -> DataFrame:
    """Build spans covering each visit and the gap to the document's next visit, keeping those with at least one edge."""
    last_node = col("start") + col("length") - node_words
    next_node = lead("start").over(
        Window.partitionBy("doc_id", "variant").orderBy("start")
    )
    span_to_next = struct(
        last_node.alias("start"), (next_node - last_node + node_words).alias("length")
    )
    spans = visits.withColumn("spans", array(struct("start", "length"), span_to_next))
    return spans.select(
        "doc_id",
        "variant",
        inline(F.filter("spans", lambda span: span["length"] > node_words)),
    )


def _find_spans_at_branches(nodes: DataFrame, node_words: int) -> DataFrame:
    """Find spans within a segment that begin or end at a branch point and share an edge with an earlier document.

    Returns both these spans and the corresponding source spans.
    """
    position_cols = "doc_id", "variant", "start"
    first_edges = F.min(struct(*position_cols, "edges"))["edges"].alias("first_edges")
    junctions = aggregate_for_skew_join(
        nodes, "node", first_edges, (F.min("edges") < F.max("edges")).alias("branches")
    )
    branch_points = nodes.join(
        junctions.filter("branches").hint("shuffle_hash"), "node"
    ).filter("edges != first_edges")

    start = col("start")
    doc_window = Window.partitionBy("doc_id", "variant").orderBy("start")
    # A span between two branch points is assigned to the first of them.
    left_bound = when(lag("start").over(doc_window) >= col("first"), start).otherwise(
        col("first")
    )
    right_bound = least(lead("start").over(doc_window), "last")
    sides = (
        struct(
            col(edge).alias("edge"),
            begin.alias("begin"),
            (end - begin + node_words).alias("length"),
        )
        for edge, begin, end in (
            ("entering", left_bound, start),
            ("leaving", start, right_bound),
        )
    )
    spans = branch_points.withColumn("sides", array(*sides))
    spans = spans.select(
        *position_cols,
        inline(F.filter("sides", lambda side: side["length"] > node_words)),
    )

    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    edges = nodes.withColumnRenamed("leaving", "edge")
    sources = aggregate_for_skew_join(
        edges, "edge", F.min(struct(*position_cols)).alias("source"), is_shared
    ).filter("is_shared")
    # The join key is the first edge of a span that begins at the branch point, or the last edge of one that ends there.
    source_begin = col("source.start") - greatest(start - 1 - col("begin"), lit(0))
    span_position = struct("doc_id", "variant", col("begin").alias("start"))
    matched_spans = spans.join(sources.hint("shuffle_hash"), "edge").filter(
        "source.doc_id < doc_id"
    )
    return matched_spans.select(
        inline(array(span_position, col("source").withField("start", source_begin))),
        "length",
    )


def _verify_spans(keyed_docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep the ``spans`` whose digest matches a span in a document with a smaller id, and add the first occurrence."""
    hashed_spans = map_texts(
        _join_spans(keyed_docs, spans), _hash_spans, f"{_SPAN_SCHEMA}, path binary"
    )
    # An exact decimal sorts by doc_id and then by start and, unlike a struct, supports hash aggregation.
    sort_key = col("doc_id").cast("decimal(19)") * 2**31 + col("start")
    sources = (
        hashed_spans.groupBy("path", "length")
        .agg(
            F.min("doc_id").alias("source_doc_id"),
            min_by("start", sort_key).alias("source_start"),
            F.max("doc_id").alias("last_doc_id"),
        )
        .filter("source_doc_id < last_doc_id")
        .select("path", "source_doc_id", "source_start")
    )
    return (
        hashed_spans.join(sources, "path").filter("doc_id > source_doc_id").drop("path")
    )


def _filter_junction_visits(visits: DataFrame) -> DataFrame:
    """Keep visits to nodes that have multiple distinct ``edges`` values, or where several walks begin or end."""
    is_junction = expr("min(edges) < max(edges) OR sum(edges & 1) > 1").alias(
        "branches"
    )
    junctions = aggregate_for_skew_join(visits, "node", is_junction).filter("branches")
    return visits.join(junctions.hint("shuffle_hash"), "node", "semi")


def _join_spans(
    keyed_docs: DataFrame, spans: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each document to an array of its ``spans``.

    Spark infers no not-null filter for null-safe join keys, so all these joins in a plan reuse one shuffle of the texts.
    """
    spans_by_doc = spans.groupBy("doc_id", "variant").agg(
        collect_set(struct("start", "length"))
    )
    join_condition = expr("doc_id <=> span_doc_id AND variant <=> span_variant")
    joined = keyed_docs.join(
        spans_by_doc.toDF("span_doc_id", "span_variant", "spans").hint("shuffle_hash"),
        join_condition,
        how,
    )
    return joined.drop("span_doc_id", "span_variant")


def _extract_minimizer_segments(node_words: int, batch: pa.RecordBatch) -> dict:
    """Return one visit per run of nodes with the same minimizer, using the minimizer as the node id."""
    words = Words(batch["text"])
    rows, starts = words.windows(node_words)
    minimizer_words = max(1, 2 * node_words // 5)
    rolling_min = words.fingerprints(
        slice(None, -minimizer_words), slice(minimizer_words, None)
    )
    width = 1
    target_width = node_words - minimizer_words + 1
    while width < target_width:
        step = min(width, target_width - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    minimizers = rolling_min[starts]
    run_starts, run_lengths = find_runs(rows, minimizers)
    return _visits(
        batch,
        words,
        rows[run_starts],
        starts[run_starts],
        run_lengths + node_words - 1,
        minimizers[run_starts],
    )


def _extract_node_visits(node_words: int, batch: pa.RecordBatch) -> dict:
    """Return the node visits within each document's spans, with their incoming and outgoing edges.

    Skipped cycle iterations split a span into contiguous runs. ``first`` and ``last`` are the positions of the first
    and last nodes in the visit's run.
    """
    words = Words(batch["text"])
    rows, span_starts, lengths = flatten_struct_lists(batch["spans"])
    node_counts = lengths - node_words + 1
    rows = np.repeat(rows, node_counts)
    positions = concat_ranges(span_starts, node_counts)
    spans = parent_indices(node_counts)
    starts = words.first[rows] + positions
    keep_mask = _first_or_last_visit_mask(
        _edges(words, rows, starts, node_words), spans, positions // (node_words + 1)
    )
    rows = rows[keep_mask]
    positions = positions[keep_mask]
    spans = spans[keep_mask]
    starts = starts[keep_mask]
    run_starts, run_lengths = find_runs(spans, positions - np.arange(len(positions)))
    ends = starts + node_words
    return _visits(
        batch, words, rows, starts, ends - starts, words.fingerprints(starts, ends)
    ) | {
        "entering": words.fingerprints(
            np.maximum(starts - 1, words.first[rows]), ends
        ).view(np.int64),
        "leaving": words.fingerprints(
            starts, np.minimum(ends + 1, words.first[rows + 1])
        ).view(np.int64),
        "first": np.repeat(positions[run_starts], run_lengths),
        "last": np.repeat(positions[run_starts] + run_lengths - 1, run_lengths),
    }


def _first_or_last_visit_mask(
    edges: np.ndarray, spans: np.ndarray, blocks: np.ndarray
) -> np.ndarray:
    """Mark the first and last visit for each ``edges`` value in each window-sized block of a span.

    The visits in between have the same k-mers and cover no additional words, so they cannot affect what is removed.
    A full cycle iteration is kept on either side, including a branch point from which that run's spans are found.
    """
    order = np.argsort(edges, kind="stable")
    run_starts, run_lengths = find_runs(edges[order], spans[order], blocks[order])
    mask = np.zeros(len(edges), bool)
    mask[order[run_starts]] = mask[order[run_starts + run_lengths - 1]] = True
    return mask


def _visits(
    batch: pa.RecordBatch,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    nodes: np.ndarray,
) -> dict:
    """Build the position, ``node`` and ``edges`` columns for visits to ``nodes``."""
    span_columns = _places(batch, rows, starts - words.first[rows], lengths)
    return span_columns | {
        "node": nodes.view(np.int64),
        "edges": _edges(words, rows, starts, lengths).view(np.int64),
    }


def _edges(
    words: Words, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Hash each visit's k-mers, from its incoming edge through its outgoing edge."""
    doc_starts = words.first[rows]
    doc_ends = words.first[rows + 1]
    at_doc_start = starts == doc_starts
    at_doc_end = starts + lengths == doc_ends
    edge_hashes = words.fingerprints(
        np.maximum(starts - 1, doc_starts), np.minimum(starts + lengths + 1, doc_ends)
    )
    # Bit 0 flags a document boundary. When a single word repeats, only bit 1 distinguishes the start from the end.
    return ((edge_hashes ^ at_doc_start) << 1) | at_doc_start | at_doc_end


def _hash_spans(batch: pa.RecordBatch) -> dict:
    """Return one row per span, with a digest of its words in ``path``."""
    words = Words(batch["text"])
    rows, starts, lengths = flatten_struct_lists(batch["spans"])
    starts = words.first[rows] + starts
    ends = starts + lengths
    empty, space = pa.array([b"", b" "], pa.large_binary())
    delimited_words, offsets = as_bytes(
        pc.binary_join_element_wise(words.strings(), empty, space)
    )
    span_buffers = (
        delimited_words.data[start:end]
        for start, end in zip(offsets[starts].tolist(), offsets[ends].tolist())
    )
    digests = pa.array(
        [blake2b(buffer, digest_size=16).digest() for buffer in span_buffers],
        pa.binary(),
    )
    return _places(batch, rows, starts - words.first[rows], ends - starts) | {
        "path": digests
    }


def _places(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    return {name: batch[name].take(rows) for name in ("doc_id", "variant")} | {
        "start": starts,
        "length": lengths,
    }


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words(texts)
    rows, starts, lengths = flatten_struct_lists(spans)
    starts = words.first[rows] + starts
    removed_words = np.flatnonzero(coverage_mask(len(words), starts, starts + lengths))
    removed_word_rows = words.rows[removed_words]
    next_starts = np.append(words.starts, len(words.data))[removed_words + 1]
    removed_bytes = (
        np.minimum(next_starts, words.text_edges[removed_word_rows + 1])
        - words.starts[removed_words]
    )
    n_removed = np.bincount(removed_word_rows, minlength=len(texts))
    remaining = np.delete(
        words.data, concat_ranges(words.starts[removed_words], removed_bytes)
    )
    remaining = split_at_offsets(
        remaining,
        words.text_edges - sizes_to_offsets(removed_bytes)[sizes_to_offsets(n_removed)],
    ).view(pa.large_string())
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), remaining, None),
        n_words=words.counts,
        n_removed=n_removed,
    )
