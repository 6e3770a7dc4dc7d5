"""Detect benchmark contamination in training documents and filter out contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard and binary-searches it for every
suffix of every benchmark item. This finds the longest verbatim matches and their positions exactly, without hashing
or shuffling the corpus. The benchmark has ``item_id`` and ``text`` columns and is read in batches.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from matinee.llm.arrays import (
    sizes_to_offsets,
    coverage_mask,
    to_list_array,
    parent_indices,
    concat_ranges,
    find_runs,
    to_struct_array,
)
from matinee.llm.suffix_array import Matches, SuffixArray
from matinee.llm.tasks import (
    CHUNK_BYTES,
    QuerySet,
    select_id_and_text,
    map_texts,
    iter_row_chunks,
    make_text_udf,
)
from matinee.llm.texts import Words

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are covered by a match.
WORDS_PER_HIT = 20
SHARD_BYTES = 4 * 2**20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_ITEMS_PER_BLOCK = 4096
_NO_WORD = -1


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    A match qualifies if it spans at least ``window`` words or a whole item, and every word it covers is a hit. Returns
    ``doc_id``, ``n_words``, ``n_hit``, ``longest_match`` (in words), ``spans`` (``start`` and ``length`` of each
    run of hits), the sorted matching ``item_ids``, and ``contaminated``.

    Null and empty texts have no words and never match. Rows are evaluated independently, even with duplicate or
    null ids. Item ids are deduplicated; items with a null id count toward hits but are omitted from ``item_ids``.
    If the benchmark is empty, no document is contaminated. Other columns are ignored.
    """
    report = _contamination_column(benchmark, window, words_per_hit, shard_bytes)
    return (
        select_id_and_text(documents)
        .select("doc_id", report.alias("report"))
        .select("doc_id", "report.*")
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated, leaving all columns unchanged."""
    return documents.filter(
        ~_contamination_column(benchmark, window, words_per_hit, shard_bytes)[
            "contaminated"
        ]
    )


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find the longest corpus match starting at each word of each benchmark item.

    Returns ``item_id``, ``item_start``, ``length``, and the first occurrence as ``doc_id`` and ``doc_start``. Offsets
    and lengths are in words. Unmatched words produce no row, and documents with a null id are skipped.
    """
    items = _build_benchmark_query_set(benchmark)

    def find_shard_matches(batch: pa.RecordBatch) -> dict:
        batch = batch.sort_by("doc_id")
        shard = _TokenizedShard(batch["text"])
        matches = pa.concat_arrays(
            [
                shard.longest_matches(item_batch)
                for item_batch in _iter_item_batches(items)
            ]
        )
        columns = {
            field.name: values for field, values in zip(matches.type, matches.flatten())
        }
        return {**columns, "doc_id": batch["doc_id"].take(columns["row"])}

    schema = f"item_id {_get_item_id_type(benchmark)}, item_start long, length long, doc_id long, doc_start long"
    if benchmark.isEmpty():
        return documents.sparkSession.createDataFrame([], schema)
    return (
        map_texts(
            select_id_and_text(documents).filter("doc_id IS NOT NULL"),
            find_shard_matches,
            schema,
            shard_bytes,
        )
        .groupBy("item_id", "item_start")
        .agg(
            F.min(
                struct((-col("length")).alias("shortness"), "doc_id", "doc_start")
            ).alias("best")
        )
        .selectExpr(
            "item_id",
            "item_start",
            "-best.shortness AS length",
            "best.doc_id",
            "best.doc_start",
        )
    )


def _get_item_id_type(benchmark: DataFrame) -> str:
    return benchmark.select("item_id").dtypes[0][1]


def _build_benchmark_query_set(benchmark: DataFrame) -> QuerySet:
    return QuerySet(
        benchmark.selectExpr("item_id AS item_id", "CAST(text AS string) AS text")
    )


def _iter_item_batches(items: QuerySet) -> Iterator[pa.RecordBatch]:
    return iter_row_chunks(items.blocks(_ITEMS_PER_BLOCK), CHUNK_BYTES)


def _contamination_column(
    benchmark: DataFrame, window: int, words_per_hit: int, shard_bytes: int
) -> Column:
    schema = (
        "n_words long, n_hit long, longest_match long, spans array<struct<start: long, length: long>>,"
        f" item_ids array<{_get_item_id_type(benchmark)}>, contaminated boolean"
    )
    measure_shard = partial(
        _measure_shard_contamination,
        _build_benchmark_query_set(benchmark),
        window,
        words_per_hit,
    )
    return make_text_udf(measure_shard, schema, shard_bytes)(col("text").cast("string"))


def _measure_shard_contamination(
    items: QuerySet, window: int, words_per_hit: int, texts: pa.Array
) -> pa.StructArray:
    shard = _TokenizedShard(texts)
    # Length of the longest qualifying match at each suffix array entry.
    match_lengths = np.zeros(len(shard.rows), np.int64)
    match_tables = []
    for item_batch in _iter_item_batches(items):
        token_ids, item_rows, item_starts, item_sizes = shard.spell(item_batch["text"])
        min_lengths = np.where(item_starts == 0, np.minimum(item_sizes, window), window)
        for length, patterns, low, high in shard.suffixes.search(token_ids):
            qualifies = min_lengths[patterns] <= length
            for start, end in set(
                zip(low[qualifies].tolist(), high[qualifies].tolist())
            ):
                np.maximum(
                    match_lengths[start:end], length, out=match_lengths[start:end]
                )
            if (is_new := min_lengths[patterns] == length).any():
                item_ids = item_batch["item_id"].take(item_rows[patterns[is_new]])
                match_tables.append(
                    shard.holders(
                        Matches(length, patterns[is_new], low[is_new], high[is_new]),
                        item_ids,
                    )
                )

    positions = shard.suffixes.starts[match_lengths > 0]
    lengths = match_lengths[match_lengths > 0]
    longest_match = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_match, shard.rows[positions], lengths)
    hit_positions = np.flatnonzero(
        coverage_mask(len(match_lengths), positions, positions + lengths)
    )
    n_hit = np.bincount(shard.rows[hit_positions], minlength=len(texts))
    run_starts, span_lengths = find_runs(hit_positions - np.arange(len(hit_positions)))
    span_rows = shard.rows[hit_positions[run_starts]]
    return to_struct_array(
        n_words=shard.word_counts,
        n_hit=n_hit,
        longest_match=longest_match,
        spans=to_list_array(
            len(texts),
            span_rows,
            to_struct_array(
                start=hit_positions[run_starts] - shard.first[span_rows],
                length=span_lengths,
            ),
        ),
        item_ids=_group_item_ids_by_row(len(texts), match_tables),
        contaminated=(n_hit > 0) & (words_per_hit * n_hit >= shard.word_counts),
    )


def _group_item_ids_by_row(
    row_count: int, match_tables: list[pa.Table]
) -> pa.ListArray:
    if not match_tables:
        return pa.array([[]] * row_count)
    pairs = (
        pa.concat_tables(match_tables)
        .drop_null()
        .group_by(["row", "item_id"], use_threads=False)
        .aggregate([])
    )
    pairs = pairs.sort_by([("row", "ascending"), ("item_id", "ascending")])
    return to_list_array(
        row_count, pairs["row"].to_numpy(), pairs["item_id"].combine_chunks()
    )


class _TokenizedShard:
    """A suffix array over a shard's token ids. Unique terminators prevent matches from crossing document boundaries."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.ascii_lower(texts), _SEPARATORS)
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        terminators = len(encoded.dictionary) + np.arange(len(texts))
        self.suffixes = SuffixArray(
            np.insert(encoded.indices.to_numpy(), words.first[1:], terminators)
        )
        self.word_counts = words.counts
        self.rows = parent_indices(words.counts + 1)
        self.first = sizes_to_offsets(words.counts + 1)

    def spell(
        self, items: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode items with the shard's vocabulary; return each token's id, item row, word offset and item length."""
        words = Words(pc.ascii_lower(items), _SEPARATORS)
        token_ids = (
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        rows = parent_indices(words.counts + 1)
        return (
            np.insert(token_ids, words.first[1:], _NO_WORD),
            rows,
            concat_ranges(0, words.counts + 1),
            words.counts[rows],
        )

    def holders(self, matches: Matches, item_ids: pa.Array) -> pa.Table:
        """Pair each match's ``item_id`` with the ``row`` of every document that contains the match."""
        low, sizes, positions = self._places(matches)
        rows = pa.table({"low": np.repeat(low, sizes), "row": self.rows[positions]})
        items = pa.table({"low": matches.low, "item_id": item_ids})
        rows, items = (
            table.group_by(table.column_names, use_threads=False).aggregate([])
            for table in (rows, items)
        )
        return rows.join(items, "low", join_type="inner", use_threads=False).select(
            ["row", "item_id"]
        )

    def longest_matches(self, items: pa.RecordBatch) -> pa.StructArray:
        """Return the longest match for each item suffix, with the ``row`` and word offset of its first occurrence."""
        token_ids, item_rows, item_starts, _ = self.spell(items["text"])
        lengths, first_positions = np.zeros((2, len(token_ids)), np.int64)
        for matches in self.suffixes.search(token_ids):
            low, sizes, positions = self._places(matches)
            min_positions = np.minimum.reduceat(positions, sizes_to_offsets(sizes)[:-1])
            lengths[matches.patterns] = matches.length
            first_positions[matches.patterns] = min_positions[
                np.searchsorted(low, matches.low)
            ]
        matched = np.flatnonzero(lengths)
        rows = self.rows[first_positions[matched]]
        return to_struct_array(
            item_id=items["item_id"].take(item_rows[matched]),
            item_start=item_starts[matched],
            length=lengths[matched],
            row=rows,
            doc_start=first_positions[matched] - self.first[rows],
        )

    def _places(self, matches: Matches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct suffix array ranges (disjoint for equal-length matches) and their token positions."""
        low, first_indices = np.unique(matches.low, return_index=True)
        sizes = matches.high[first_indices] - low
        return low, sizes, self.suffixes.starts[concat_ranges(low, sizes)]
