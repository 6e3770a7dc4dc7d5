"""Store a tokenised corpus as compressed shards with random access to individual documents.

A store is a directory of ``seekable`` files, range-partitioned by ``doc_id``, and a Parquet ``manifest`` that
lists them. Each task attempt writes to a unique file name and Spark commits the manifest, so readers never
see orphaned files from failed attempts.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from matinee.llm import seekable, tokens
from matinee.llm.arrays import sizes_to_offsets, chunk_slices
from matinee.llm.tasks import (
    create_file,
    groups,
    select_id_and_text,
    map_batches,
    map_texts,
    open_file,
    qualify_path,
)
from matinee.llm.texts import split_at_offsets
from matinee.runtime import parallelism

# Caps the size of the manifest and the list of shard boundaries. Beyond this limit, shards get larger instead.
MAX_SHARDS = 2**18

_MANIFEST_SCHEMA = (
    "shard long, file string, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_SAMPLES_PER_SHARD = 32
_TOKENS_PER_BATCH = 2**21
# Null ids sort first.
_MIN_DOC_ID = -(2**63)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_documents: int = 200_000,
    level: int = 1,
) -> None:
    """Tokenise every text, append ``eos_token_id`` and write a new store at ``path`` in ascending ``doc_id`` order.

    Documents are tokenised and compressed map-side at the given Zstandard ``level``, so only frames are shuffled.
    Writes roughly one file per ``shard_documents`` documents, and at least one per task.

    A null or empty text is stored as just the EOS token. Rows with a null id come first, and rows with duplicate ids
    are all stored, in an order determined by their tokens. Empty input produces an empty store. Other columns are
    ignored.
    """
    documents, path = select_id_and_text(documents), qualify_path(
        documents.sparkSession, path
    )
    encoder = tokens.TokenEncoder(documents.sparkSession, tokenizer_path, eos_token_id)
    shard_boundaries = _sample_shard_boundaries(
        documents.select("doc_id"), shard_documents
    )

    def encode_and_compress(batch: pa.RecordBatch) -> dict:
        frames = seekable.compress_frames(*encoder.encode(batch["text"]), level)
        return {
            "shard": _assign_shards(batch["doc_id"], shard_boundaries),
            "doc_id": batch["doc_id"],
            **frames,
        }

    sorted_frames = (
        map_texts(
            documents,
            encode_and_compress,
            f"shard int, doc_id long, {seekable.FRAME_SCHEMA}",
            tokens.CHUNK_BYTES,
        )
        .repartitionById(len(shard_boundaries) + 1, "shard")
        .sortWithinPartitions("doc_id", "plain_bytes", "checksum")
    )
    map_batches(
        sorted_frames, partial(_write_shard, path), _MANIFEST_SCHEMA
    ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every stored document as ``doc_id``, ``start`` (its token offset in the store), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A checksum mismatch in any frame fails the job.
    """
    path = qualify_path(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(f"{path}/{shard['file']}", shard["start"])

    manifest = _read_manifest(spark, path)
    return map_batches(
        manifest.repartitionById(max(manifest.count(), 1), "number"),
        read_shards,
        _DOCUMENT_SCHEMA,
    )


def read_documents(requested_ids: DataFrame, path: str) -> DataFrame:
    """Like ``read_token_files``, but decompress only the documents whose ``doc_id`` is in ``requested_ids``.

    Files whose id range contains no requested id are not opened. Null, unknown and duplicate ids are ignored.
    """
    path = qualify_path(requested_ids.sparkSession, path)
    manifest = (
        _read_manifest(requested_ids.sparkSession, path).orderBy("number").toArrow()
    )
    shard_boundaries = manifest["last_doc_id"].fill_null(_MIN_DOC_ID).to_numpy()
    files = manifest["file"].to_pylist()
    starts = manifest["start"].to_pylist()

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            {
                "shard": _assign_shards(batch["doc_id"], shard_boundaries),
                "doc_id": batch["doc_id"],
            }
            for batch in batches
        )

    def fetch_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (shard,), shard_batches in groups(batches, "shard"):
            doc_ids = pa.concat_arrays([batch["doc_id"] for batch in shard_batches])
            yield from _read_shard(f"{path}/{files[shard]}", starts[shard], doc_ids)

    distinct_ids = (
        requested_ids.select(col("doc_id").cast("long").alias("doc_id"))
        .dropna()
        .distinct()
    )
    routed_ids = map_batches(
        distinct_ids, route_to_shards, "shard int, doc_id long"
    ).filter(col("shard") < len(files))
    return map_batches(
        routed_ids.repartition("shard").sortWithinPartitions("shard"),
        fetch_documents,
        _DOCUMENT_SCHEMA,
    )


def _sample_shard_boundaries(doc_ids: DataFrame, shard_documents: int) -> np.ndarray:
    """Sample the id column to choose an inclusive upper bound for every shard except the last."""
    n_documents = doc_ids.count()
    n_shards = min(
        max(-(-n_documents // shard_documents), parallelism(doc_ids.sparkSession)),
        MAX_SHARDS,
    )
    fraction = min(1.0, n_shards * _SAMPLES_PER_SHARD / max(n_documents, 1))
    sample = np.sort(
        doc_ids.sample(fraction, seed=0)
        .toArrow()["doc_id"]
        .fill_null(_MIN_DOC_ID)
        .to_numpy()
    )
    return (
        np.unique(sample[np.arange(1, n_shards) * len(sample) // n_shards])
        if len(sample)
        else sample
    )


def _assign_shards(doc_ids: pa.Array, shard_boundaries: np.ndarray) -> np.ndarray:
    return np.searchsorted(shard_boundaries, doc_ids.fill_null(_MIN_DOC_ID).to_numpy())


def _write_shard(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for (shard,), shard_batches in groups(batches, "shard"):
        entry = {
            "shard": shard,
            "file": f"tokens-{shard:06}-{uuid.uuid4().hex}.zst",
            "n_documents": 0,
            "n_tokens": 0,
        }
        with create_file(f"{path}/{entry['file']}") as target:
            writer = seekable.Writer(target)
            for batch in shard_batches:
                writer.append(batch)
                entry["last_doc_id"] = batch["doc_id"][-1].as_py()
                entry["n_documents"] += len(batch)
                entry["n_tokens"] += pc.sum(
                    pc.divide(batch["plain_bytes"], batch["id_bytes"])
                ).as_py()
            writer.finish()
        yield {name: [value] for name, value in entry.items()}


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest (at most ``MAX_SHARDS`` rows), adding each file's index ``number`` and token offset ``start``."""
    shard_window = Window.orderBy("shard")
    token_offset = F.sum("n_tokens").over(shard_window) - col("n_tokens")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return manifest.withColumns(
        {"number": row_number().over(shard_window) - 1, "start": token_offset}
    )


def _read_shard(
    shard_path: str, token_offset: int, doc_ids: pa.Array | None = None
) -> Iterator[dict]:
    with open_file(shard_path) as source:
        reader = seekable.Reader(source)
        token_counts = reader.token_counts
        starts = token_offset + sizes_to_offsets(token_counts)
        selected_indices = (
            np.arange(len(token_counts))
            if doc_ids is None
            else np.flatnonzero(pc.is_in(reader.doc_ids, doc_ids))
        )
        for chunk in chunk_slices(token_counts[selected_indices], _TOKENS_PER_BATCH):
            frame_indices = selected_indices[chunk]
            token_ids = np.concatenate(
                list(reader.documents(frame_indices)), dtype="<u4"
            )
            yield {
                "doc_id": reader.doc_ids.take(frame_indices),
                "start": starts[frame_indices],
                "n_tokens": token_counts[frame_indices],
                "ids": split_at_offsets(
                    token_ids, sizes_to_offsets(token_counts[frame_indices])
                ),
            }
