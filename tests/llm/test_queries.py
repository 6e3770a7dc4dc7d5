"""Tests for the named queries on sample tables and for the pipeline on synthetic cases."""

import hashlib
import random
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from matinee.llm import queries
from matinee.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    vocabulary_path,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: pd.read_parquet(f"{sample_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def texts(table):
    return table("documents").set_index("doc_id").text.sort_index().to_dict()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_packing_overhead_is_at_most_one_percent(spark, sample_dir, texts):
    results = queries.packed_sequences(spark, sample_dir).collect()
    encoded = brute_force.encode_texts(
        vocabulary_path("word_bpe_49k.json"), texts.values(), 1
    )
    assert sort_rows(row[:5] for row in results) == sort_rows(
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            crc32(ids[start : start + 4096]),
        )
        for doc_id, ids in zip(texts, encoded, strict=True)
        for start in range(0, len(ids), 4096)
    )
    assert (
        len({row.sequence_id for row in results})
        <= 1.01 * sum(map(len, encoded)) / 4096
    )


def test_token_files_contain_all_documents_in_order(spark, sample_dir, texts):
    encoded = brute_force.encode_texts(
        vocabulary_path("byte_bpe_50k.json"), texts.values(), 2
    )
    offsets = np.cumsum([0, *map(len, encoded[:-1])]).tolist()
    expected = zip(texts, offsets, map(len, encoded), map(crc32, encoded), strict=True)
    assert collect_sorted(queries.token_file_roundtrip(spark, sample_dir)) == sort_rows(
        expected
    )


def test_contamination_matches_brute_force(spark, sample_dir, table, texts):
    matches = brute_force.find_contamination(
        texts.values(), table("benchmark").itertuples(index=False)
    )
    results = collect_sorted(
        queries.benchmark_contamination(spark, sample_dir).drop("longest_match")
    )
    assert any(row[-1] for row in results)
    assert results == sort_rows(
        (
            doc_id,
            size,
            len(positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            20 * len(positions) >= max(size, 1),
        )
        for doc_id, (size, positions, item_ids) in zip(texts, matches, strict=True)
    )


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    word_counts = (len(brute_force.split_words(text)) for text in texts.values())
    assert collect_sorted(queries.repeated_passages(spark, sample_dir)) == sort_rows(
        (doc_id, count, count - len(retained_words), sha256(" ".join(retained_words)))
        for doc_id, count, retained_words in zip(
            texts,
            word_counts,
            brute_force.remove_duplicate_spans(texts.items()),
            strict=True,
        )
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    expected = (
        (doc_id, *cluster_info)
        for doc_id, cluster_info in brute_force.cluster_by_similarity(
            texts.items()
        ).items()
    )
    assert collect_sorted(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == sort_rows(expected)


def test_cli_url_verdicts_match_brute_force(spark, sample_dir, table, tmp_path):
    main(["url_verdicts", sample_dir, str(tmp_path / "verdicts")], spark)
    pages = table("pages").itertuples()
    expected = (
        (page.page_id, *brute_force.evaluate_url(page.url, queries.URL_RULES))
        for page in pages
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "verdicts"))) == sort_rows(
        expected
    )


def test_nearest_embeddings_meet_recall_target(spark, sample_dir, table):
    pdf = table("embeddings")
    expected = brute_force.find_nearest_neighbours(
        pdf.vec_id, list(pdf.embedding), pdf.vec_id[pdf.vec_id % 50 == 0], 5
    )
    results = queries.nearest_embeddings(spark, sample_dir).collect()
    assert len(results) == 5 * len(expected)
    assert (
        np.mean([row.vec_id in dict(expected[row.query_id]) for row in results]) >= 0.9
    )


@pytest.mark.parametrize(
    ("query", "fold", "folds", "source", "label", "prediction", "accuracy"),
    [
        (queries.document_languages, 2, 4, "documents", "lang", "lang_pred", 0.99),
        (queries.quality_scores, 1, 3, "labels", "quality", "predicted", 0.97),
        (queries.toxicity_scores, 0, 5, "labels", "toxic", "predicted", 0.94),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark,
    sample_dir,
    table,
    texts,
    query,
    fold,
    folds,
    source,
    label,
    prediction,
    accuracy,
):
    result_pdf = query(spark, sample_dir).toPandas().sort_values("doc_id")
    assert list(result_pdf.doc_id) == list(texts)
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in texts
    ]
    held_out_pdf = result_pdf[result_pdf.held_out].merge(table(source), on="doc_id")
    assert (held_out_pdf[prediction] == held_out_pdf[label]).mean() >= accuracy


def test_each_pipeline_stage_handles_its_synthetic_case(spark, sample_dir, table):
    labelled_pdf = table("documents").merge(table("labels")).query("lang == 'en'")
    words = " ".join(labelled_pdf.text[labelled_pdf.quality == 1]).split()
    rng = random.Random(20)
    first, second, third = (rng.choices(words, k=300) for _ in range(3))
    synthetic_docs = [
        first,
        max(labelled_pdf.text[labelled_pdf.quality == 0], key=len).split(),
        [*first, "again"],
        second + first[:60],
        third + max(table("benchmark").text, key=len).split(),
    ]
    rows = [(doc_id, " ".join(text), 0) for doc_id, text in enumerate(synthetic_docs)]
    rows += [
        rows[0],
        (None, None, None),
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 100)),
    ]
    docs_df, stage_outputs = (
        with_conflicting_columns(documents(spark, rows, "n_chars long")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, sample_dir)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = spark.createDataFrame(collect_sorted(result_df), result_df.schema)
        stage_outputs.append(
            {
                row[0]: row[1:3]
                for row in collect_sorted(docs_df)
                if row[0] in range(100)
            }
        )

    assert [sorted(output) for output in stage_outputs] == [
        [0, 2, 3, 4],
        [0, 3, 4],
        [0, 3, 4],
        [0, 3],
    ]
    remaining_text = " ".join(second) + " "
    assert stage_outputs[-1] == {
        0: (rows[0][1], len(rows[0][1])),
        3: (remaining_text, len(remaining_text)),
    }
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, sample_dir)
    assert collect_sorted(packed_df.select("doc_id")) == collect_sorted(
        docs_df.select("doc_id")
    )


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
