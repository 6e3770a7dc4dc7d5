"""Named queries for the corpus operators. Each takes a Spark session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Vocabulary files are read from the directory set by
the ``TOKENIZER_DIR`` environment variable. Large outputs are reported as checksums.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
)

from matinee.llm import (
    decontamination,
    jaccard,
    language,
    neighbours,
    packing,
    quality,
    substrings,
    token_files,
    toxicity,
    url_filter,
)
from matinee.runtime import ensure_parallelism, new_work_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 2

# Host, path and verdict of each rule.
URL_RULES = [
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return ensure_parallelism(df) if name == "documents" else df


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 4096-token training sequences, with the CRC-32 of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        documents, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    # Pieces are cheap to shuffle without their token ids, and repartitioning gives every task a mix of lengths.
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
        .repartition("doc_id", "piece")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a digest of the matched item ids, and a contamination flag."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.measure_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = language.fit_languages(documents.filter(~held_out))
    return language.identify_language(documents, model).select(
        "doc_id", held_out, "lang_pred", "score", "entropy"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, returning word counts and a digest of the remaining text."""
    normalized_text = btrim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " "), lit(" ")
    )
    deduplicated = substrings.strip_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, where a link is a 5-gram Jaccard similarity of at least 0.8."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def token_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files in the shared directory, then read back their locations and CRC-32s."""
    documents = read_table(spark, data_dir, "documents")
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(
        documents, path, tokenizer_path(STORAGE_TOKENIZER), STORAGE_END_ID
    )
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    network = quality.fit_quality(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality.score_quality(documents, network).select(
        "doc_id", held_out, "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out, "score", "predicted", "n_toxic_clauses"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours, by cosine, of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


NAMED_QUERIES = (
    url_verdicts,
    document_languages,
    quality_scores,
    toxicity_scores,
    near_duplicate_classes,
    repeated_passages,
    benchmark_contamination,
    nearest_embeddings,
    packed_sequences,
    token_file_roundtrip,
)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
