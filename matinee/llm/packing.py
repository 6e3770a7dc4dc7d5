"""Pack tokenised documents into training sequences with little padding and no unnecessary splits.

Each task packs its own pieces with best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). Nearly full bins are finalised immediately. Underfull bins go through a merge tree, in which each node packs
its children's bins as items. The tree only sees bin ids and sizes; tokens in full bins are never shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from matinee.llm import tokens
from matinee.llm.arrays import parent_indices, concat_ranges
from matinee.llm.tasks import (
    buffer_batches,
    select_id_and_text,
    map_batches,
    map_texts,
    iter_row_chunks,
    ship_package,
    with_safe_column_names,
)
from matinee.llm.texts import split_at_offsets
from matinee.runtime import materialize

SEQUENCE_TOKENS = 4096

# The high bits of a bin id hold the partition id of the task that created it.
_TASK_SHIFT = 32
_BUFFERED_BYTES = 32 * 2**20

_PIECE_SCHEMA = "doc_id long, piece int, start long, size long, ids binary"
_PLACEMENT_SCHEMA = "bin long, offset long, is_open boolean"


@dataclass(frozen=True)
class MergeTreeConfig:
    """Configuration for merging underfull bins.

    A bin is final once its fill ratio reaches ``full_share``. A node has ``fan_in`` children and forwards its
    ``carry`` emptiest bins. The rest are finalised too, which bounds each node's input however poorly the pieces pack.
    """

    full_share: float = 0.99
    fan_in: int = 64
    carry: int = 1024

    def __post_init__(self):
        if self.fan_in < 2 or self.carry < 1 or not 0.5 < self.full_share <= 1:
            raise ValueError(
                "fan_in must be at least 2, carry at least 1 and full_share above one half."
            )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of ``capacity`` tokens only if it is longer.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields only the end id. Every row is encoded,
    even if its ``doc_id`` is duplicated or null, and other columns are ignored.
    """
    encode = partial(
        _tokenize_batch,
        tokens.TokenEncoder(documents.sparkSession, tokenizer_path, end_id),
        capacity,
    )
    return map_texts(
        select_id_and_text(documents), encode, _PIECE_SCHEMA, tokens.CHUNK_BYTES
    ).withColumnRenamed("size", "length")


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tree: MergeTreeConfig = MergeTreeConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` so that each sequence's total ``length`` fits ``capacity``.

    Every row is placed once, including duplicates, and rows of equal length are placed in input order. A null length
    counts as 0; one that is negative or over ``capacity`` is an error. Other columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are replaced. At most one sequence is half full or less, and empty input
    yields no sequences. Input that is sorted by length packs better after a ``repartition``.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    items, _ = with_safe_column_names(
        pieces, size=coalesce(col("length").cast("long"), lit(0))
    )
    schema = StructType([*items.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    placements = items.mapInArrow(partial(_pack_partition, capacity, tree), schema)
    return (
        _merge_underfull(placements, capacity, tree)
        .drop("size")
        .toDF(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    tree: MergeTreeConfig = MergeTreeConfig(),
) -> DataFrame:
    """Tokenise and pack documents, combining ``tokenize_into_pieces`` and ``pack``.

    Each task runs both steps in one Python worker; chaining the two would need the memory of a second worker.
    """
    encode = partial(
        _tokenize_batch,
        tokens.TokenEncoder(documents.sparkSession, tokenizer_path, end_id),
        capacity,
    )

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            pa.record_batch(encode(chunk))
            for chunk in iter_row_chunks(batches, tokens.CHUNK_BYTES)
        )
        return _pack_partition(capacity, tree, pieces)

    placements = map_batches(
        select_id_and_text(documents),
        encode_and_pack,
        f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}",
    )
    return _merge_underfull(placements, capacity, tree).withColumnsRenamed(
        {"size": "length", "bin": "sequence_id"}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, largest first, to the fullest bin they fit in. Returns each item's bin and offset."""
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"Lengths must lie between 0 and {capacity}.")
    bins = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit_index = bisect_left(free_sizes, size)
        if best_fit_index == len(free_sizes):
            free_size = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[best_fit_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_index], bins_by_free_size[free_size]
        bins[item], offsets[item] = bin_id, capacity - free_size
        if free_size - size not in bins_by_free_size:
            insort(free_sizes, free_size - size)
        bins_by_free_size.setdefault(free_size - size, []).append(bin_id)
    return bins, offsets


def _tokenize_batch(
    encoder: tokens.TokenEncoder, capacity: int, batch: pa.RecordBatch
) -> dict:
    token_ids, doc_offsets = encoder.encode(batch["text"])
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    row_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    piece_offsets = np.append(
        doc_offsets[row_indices] + piece_indices * capacity, len(token_ids)
    )
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "size": np.diff(piece_offsets),
        "ids": split_at_offsets(token_ids.astype("<u4", copy=False), piece_offsets),
    }


def _assign_bins(
    sizes: np.ndarray, capacity: int, tree: MergeTreeConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's bin and offset, and whether that bin stays open for the next merge level."""
    bins, offsets = best_fit_decreasing(sizes, capacity)
    bin_sizes = np.bincount(bins, weights=sizes)
    is_open = bin_sizes < tree.full_share * capacity
    is_open[np.argsort(bin_sizes, kind="stable")[tree.carry :]] = False
    return bins, offsets, is_open[bins]


def _pack_partition(
    capacity: int, tree: MergeTreeConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_bin_id = TaskContext.get().partitionId() << _TASK_SHIFT
    for items in buffer_batches(batches, _BUFFERED_BYTES):
        bins, offsets, is_open = _assign_bins(items["size"].to_numpy(), capacity, tree)
        for name, values in (
            ("bin", bins + next_bin_id),
            ("offset", offsets),
            ("is_open", is_open),
        ):
            items = items.append_column(name, pa.array(values))
        next_bin_id += int(bins.max()) + 1
        yield from items.to_batches()


def _merge_underfull(
    placements: DataFrame, capacity: int, tree: MergeTreeConfig
) -> DataFrame:
    placements = materialize(placements)
    underfull = placements.filter("is_open")
    moves = _merge_bins(
        underfull.groupBy("bin").agg(F.sum("size").alias("size")), capacity, tree
    )
    return (
        placements.filter("NOT is_open")
        .unionByName(_apply_bin_moves(underfull, moves))
        .drop("is_open")
    )


def _merge_bins(
    bins: DataFrame, capacity: int, tree: MergeTreeConfig, tasks_per_child: int = 1
) -> DataFrame:
    """Merge bins level by level. Returns each input bin as ``item``, with its final ``bin`` and ``offset``."""

    def pack_node(items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        merged_bins, offsets, is_open = _assign_bins(
            items["size"].to_numpy(), capacity, tree
        )
        # A merged bin reuses the id of its first item, so ids stay unique.
        bin_ids = items["item"].take(
            np.unique(merged_bins, return_index=True)[1][merged_bins]
        )
        return pa.table(
            [*items.columns, bin_ids, offsets, is_open],
            [*items.column_names, "bin", "offset", "is_open"],
        )

    tasks_per_node = tasks_per_child * tree.fan_in
    moves = materialize(
        bins.selectExpr(
            f"shiftright(bin, {_TASK_SHIFT}) DIV {tasks_per_node} AS node",
            "bin AS item",
            "size",
        )
        .groupBy("node")
        .applyInArrow(
            pack_node, f"node long, item long, size long, {_PLACEMENT_SCHEMA}"
        )
    )
    if moves.filter("node > 0").isEmpty():
        return moves
    underfull = moves.filter("is_open").groupBy("bin").agg(F.sum("size").alias("size"))
    return _apply_bin_moves(
        moves, _merge_bins(underfull, capacity, tree, tasks_per_node)
    )


def _apply_bin_moves(placements: DataFrame, moves: DataFrame) -> DataFrame:
    """Remap the bin and offset of rows whose bin was merged, leaving other rows unchanged."""
    targets = moves.selectExpr("item AS bin", "bin AS target", "offset AS shift")
    return (
        placements.join(targets, "bin", "left")
        .withColumns(
            {
                "bin": coalesce("target", "bin"),
                "offset": expr("offset + coalesce(shift, 0)"),
            }
        )
        .drop("target", "shift")
    )
