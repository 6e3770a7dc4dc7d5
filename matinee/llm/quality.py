"""Score document quality with a byte-level convolutional network applied to the full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from matinee.llm import byte_cnn
from matinee.llm.arrays import sizes_to_offsets, concat_ranges
from matinee.llm.byte_cnn import CHUNK_BYTES, Network
from matinee.llm.examples import sample_per_label
from matinee.llm.tasks import select_id_and_text, make_text_udf
from matinee.llm.texts import as_bytes, split_at_offsets

THRESHOLD = 0.5


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 4000,
    chunks_per_document: int = 16,
    steps: int = 500,
) -> Network:
    """Train a classifier on ``labels``, which has ``doc_id`` and ``quality`` (1 for good texts, 0 for bad ones).

    The sample is bounded: at most ``documents_per_label`` documents per label, and ``chunks_per_document``
    evenly spaced chunks of each, which is 33 MB at the defaults. Rows with an invalid or null label or without text
    are ignored. With no training examples, every text scores 0.5.
    """

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks, chunk_counts = byte_cnn.chunks(texts)
        sample_counts = np.minimum(chunk_counts, chunks_per_document)
        chunk_indices = (
            concat_ranges(0, sample_counts)
            * np.repeat(chunk_counts, sample_counts)
            // np.repeat(sample_counts, sample_counts)
        )
        return split_at_offsets(
            chunks[
                np.repeat(sizes_to_offsets(chunk_counts)[:-1], sample_counts)
                + chunk_indices
            ].ravel(),
            CHUNK_BYTES * sizes_to_offsets(sample_counts),
        )

    labels = labels.selectExpr("doc_id", "CAST(quality AS int) AS quality").filter(
        "quality IN (0, 1)"
    )
    sample, label_counts = sample_per_label(
        documents, labels, "quality", documents_per_label
    )
    chunked = sample.select(
        "draw", "label", make_text_udf(sample_chunks, "binary")("text").alias("chunks")
    )
    chunked = chunked.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
    data, offsets = as_bytes(chunked["chunks"].combine_chunks())
    targets = chunked["label"].to_numpy()
    # Weight the examples to restore the class proportions from before sampling.
    weights = (
        np.array([label_counts.get(label, 0) for label in (0, 1)])[targets]
        / np.bincount(targets)[targets]
    )
    return byte_cnn.train(
        data.reshape(-1, CHUNK_BYTES),
        np.diff(offsets) // CHUNK_BYTES,
        targets,
        weights,
        steps,
    )


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` (probability that it is good) and ``predicted`` (1 if score >= 0.5).

    Texts are never truncated, and a null text is treated as empty. Each row is scored by its text
    alone, even if its id is duplicated or null, and other columns are ignored.
    """
    scored = select_id_and_text(documents).select(
        "doc_id", _score_column(network).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(
    documents: DataFrame, network: Network, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``threshold``, with all columns unchanged."""
    return documents.filter(_score_column(network) >= threshold)


def _score_column(network: Network) -> Column:
    score_udf = make_text_udf(
        lambda texts: pa.array(network.probabilities(*byte_cnn.chunks(texts))), "double"
    )
    return score_udf(col("text").cast("string"))
