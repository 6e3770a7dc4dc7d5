"""Bounded, deterministic stratified sampling of labeled documents for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from matinee.llm.tasks import select_id_and_text
from matinee.runtime import parallelism

# Capped because per-label counts are collected to the driver and each label's sampled ids are broadcast.
MAX_LABELS = 1000

_RANDOM_RANGE = 2**53


def sample_per_label(
    documents: DataFrame, labels: DataFrame, label_col: str, documents_per_label: int
) -> tuple[DataFrame, dict]:
    """Return up to ``documents_per_label`` documents per label, and each label's distinct id count in ``labels``.

    The sample has ``label``, ``text`` and ``draw`` columns. Rows are ranked by ``draw``, a hash of the id, so the
    result is independent of row order and partitioning. Ids are sampled before the join, so only sampled texts are
    shuffled. Rows with a missing id, label or text are dropped, and duplicate ids keep the minimum text.
    """
    labeled_ids = labels.select(
        col("doc_id").cast("long").alias("doc_id"), col(label_col).alias("label")
    ).dropna()
    labeled_ids = labeled_ids.withColumn(
        "draw", pmod(xxhash64("doc_id"), _RANDOM_RANGE)
    )
    label_counts = dict(
        labeled_ids.groupBy("label")
        .agg(count_distinct("doc_id"))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values.")
    # Pre-filter to slightly more than the sample size so the window function has few rows to sort.
    fractions = {
        value: (1.1 * documents_per_label + 20) / count
        for value, count in label_counts.items()
    }
    fraction = coalesce(
        *(
            when(col("label") == value, fraction)
            for value, fraction in fractions.items()
        ),
        lit(0.0),
    )
    sampled_ids = (
        labeled_ids.filter(col("draw") < fraction * _RANDOM_RANGE)
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(col("rank") <= documents_per_label)
    )
    sample = (
        select_id_and_text(documents)
        .filter("text != ''")
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("label", "draw")
        .agg(F.min("text").alias("text"))
    )
    return sample.repartition(parallelism(documents.sparkSession), "draw"), label_counts
