"""Tests for word-level tokenization, sequence packing and token files."""

import io
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer, pre_tokenizers

from matinee.llm import packing, seekable, token_files, tokens
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    sort_rows,
    generate_words,
    vocabulary_path,
    with_conflicting_columns,
)
from tests.support import make_df

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_by_word(spark, path, texts):
    ids, offsets = tokens.TokenEncoder(spark, path, end_id=7).encode(
        pa.array(texts, pa.string())
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def corpus():
    """Return edge-case, typical and very long texts with unordered, negative, duplicate and null IDs."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, rng.randint(1, 40))) for _ in range(60)),
        "long text " * 50_000,
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    return [*rows, rows[20], (rows[21][0], "another text"), (None, "no id")]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_word_level_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    rng = random.Random(2)
    path = vocabulary_path(name)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0\u2003\u2028\u3000'.,!<=_1²éè\u0301\u0338ßΣ日sa",
        "ll",
        "  ",
    ]
    for _ in range(4):
        texts = [
            *EDGE_CASE_TEXTS,
            *(
                "".join(rng.choices(fragments, k=rng.randrange(25)))
                for _ in range(1_000)
            ),
        ]
        assert encode_by_word(spark, path, texts) == brute_force.encode_texts(
            path, texts, 7
        )


def test_non_splittable_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    path = str(tmp_path / "spaced.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    assert encode_by_word(spark, path, EDGE_CASE_TEXTS) == brute_force.encode_texts(
        path, EDGE_CASE_TEXTS, 7
    )


def check_and_get_sequence_lengths(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sorted lengths."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row["offset"], row["length"] or 0)):
        assert row["offset"] == lengths[row["sequence_id"]]
        lengths[row["sequence_id"]] += row["length"] or 0
    assert max(lengths.values()) <= capacity
    return sorted(lengths.values())


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = packing.best_fit_decreasing(np.array([1, 7, 5, 4, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1, 0], [9, 0, 0, 5, 7])
    with pytest.raises(ValueError):
        packing.best_fit_decreasing(np.array([11]), 10)


def test_packing_splits_only_oversized_documents_and_preserves_chunks(spark, corpus):
    path = vocabulary_path("word_bpe_49k.json")
    capacity = 64
    packed_df = packing.pack_documents(
        with_conflicting_columns(documents(spark, corpus)), path, 1, capacity
    )
    expected = [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            as_bytes(ids[start : start + capacity]),
        )
        for (doc_id, _), ids in zip(
            corpus,
            brute_force.encode_texts(path, [text for _, text in corpus], 1),
            strict=True,
        )
        for start in range(0, len(ids), capacity)
    ]
    packed_rows = packed_df.collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    lengths = check_and_get_sequence_lengths(packed_rows, capacity)
    assert len(lengths) <= sum(lengths) / capacity + 4

    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == lengths
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_merge_tree_combines_underfilled_bins_across_partitions(spark):
    chunks_df = spark.range(0, 16, 1, 16).selectExpr("id", "25 AS length")
    packed_rows = packing.pack(
        chunks_df, 100, packing.MergeTreeConfig(fan_in=2)
    ).collect()
    assert sorted(row.id for row in packed_rows) == list(range(16))
    assert check_and_get_sequence_lengths(packed_rows, 100) == [100] * 4


def test_merge_tree_retains_bins_beyond_carry_limit_with_at_most_one_half_empty(spark):
    chunks_df = spark.range(0, 240, 1, 6).selectExpr(
        "if(id % 40 < 3, 45, 60) AS length"
    )
    lengths = check_and_get_sequence_lengths(
        packing.pack(
            chunks_df, 100, packing.MergeTreeConfig(fan_in=3, carry=2)
        ).collect(),
        100,
    )
    assert lengths == [60] * 222 + [90] * 9


def test_packing_preserves_extra_columns_and_handles_null_lengths_and_empty_input(
    spark,
):
    chunks_df = with_conflicting_columns(
        make_df(
            spark, [(3, 9), (3, 9), (None, 9), (0, 9)], "length int, sequence_id long"
        )
    )
    packed_df = packing.pack(chunks_df, capacity=6)
    assert packed_df.columns == [
        *chunks_df.drop("sequence_id").columns,
        "sequence_id",
        "offset",
    ]
    assert [row[:-2] for row in collect_sorted(packed_df)] == collect_sorted(
        chunks_df.drop("sequence_id")
    )
    assert check_and_get_sequence_lengths(packed_df.collect(), 6) == [6]
    assert (
        packing.pack_documents(
            documents(spark, []), vocabulary_path("word_bpe_49k.json"), 1
        ).collect()
        == []
    )


def test_token_files_round_trip_in_order_and_support_lookup_by_id(
    spark, corpus, tmp_path
):
    path = vocabulary_path("byte_bpe_50k.json")
    store_path = str(tmp_path / "store")
    token_files.write_token_files(
        with_conflicting_columns(documents(spark, corpus)),
        store_path,
        path,
        2,
        shard_documents=7,
    )
    stored_rows = sorted(
        token_files.read_token_files(spark, store_path).collect(),
        key=lambda row: row.start,
    )

    encoded_texts = brute_force.encode_texts(path, [text for _, text in corpus], 2)
    expected = [
        (doc_id, len(ids), as_bytes(ids))
        for (doc_id, _), ids in zip(corpus, encoded_texts, strict=True)
    ]
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids) for row in stored_rows
    ) == sort_rows(expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in corpus[:-1]),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()

    requested_ids = [corpus[3][0], corpus[20][0], corpus[20][0], -999, 999, None]
    actual_df = token_files.read_documents(
        make_df(spark, [(doc_id,) for doc_id in requested_ids], "doc_id long"),
        store_path,
    )
    assert collect_sorted(actual_df) == sort_rows(
        tuple(row) for row in stored_rows if row.doc_id in requested_ids[:2]
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    store_path = str(tmp_path / "store")
    token_files.write_token_files(
        documents(spark, []), store_path, vocabulary_path("byte_bpe_50k.json"), 2
    )
    assert token_files.read_token_files(spark, store_path).collect() == []
    assert (
        token_files.read_documents(spark.range(3).toDF("doc_id"), store_path).collect()
        == []
    )


@pytest.fixture
def three_frames():
    """Return the bytes and frame sizes of a three-document file. The second document needs 4-byte token IDs."""
    frames = seekable.compress_frames(
        np.array([1, 2, 70_000, 4, 5, 6], np.uint32), np.array([0, 2, 3, 6]), level=1
    )
    sink = pa.BufferOutputStream()
    writer = seekable.Writer(sink)
    writer.append(pa.record_batch({"doc_id": [10, 11, 12], **frames}))
    writer.finish()
    return bytearray(sink.getvalue()), [len(frame) for frame in frames["frame"]]


def test_standard_zstd_decoder_reads_seekable_file(three_frames):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(three_frames[0]), read_across_frames=True)
        .read()
    )
    assert decompressed == bytes([1, 0, 2, 0]) + as_bytes([70_000]) + bytes(
        [4, 0, 5, 0, 6, 0]
    )


def test_reader_detects_corruption_and_decompresses_only_requested_frames(three_frames):
    # Simulate corruption by flipping a bit in the second frame.
    content, frame_sizes = three_frames
    content[frame_sizes[0] + frame_sizes[1] - 1] ^= 1
    reader = seekable.Reader(pa.BufferReader(content))
    assert [ids.tolist() for ids in reader.documents(np.array([0, 2]))] == [
        [1, 2],
        [4, 5, 6],
    ]
    with pytest.raises(seekable.CorruptFileError, match="checksum"):
        list(reader.documents(np.array([1])))
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(seekable.CorruptFileError, match="seek table"):
            seekable.Reader(pa.BufferReader(truncated))
