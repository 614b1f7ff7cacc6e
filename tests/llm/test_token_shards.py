"""Tests for wavelet matrices against Python lists and token shards against the tokenizers library."""

import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from longshot.llm import queries
from longshot.llm.token_shards import LibraryEncoder, TokenCorpus, TokenShard, arrow_uri
from longshot.llm.vocabularies import read_vocabulary, vocabulary_file
from longshot.llm.wavelet import WaveletMatrix
from longshot.session import settings_changed
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    documents,
    edge_case_rows,
    generate_prose,
    records,
    read_table_rows,
    with_conflicting_columns,
)

END_TOKEN_ID = queries.END_ID
FRAGMENTS = [*"ab'sé1 \n\t\x1c\u0085  　.日😀", "<|endoftext|>", "  "]


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer_path():
    return vocabulary_file(queries.BPE_TOKENIZER)


@pytest.fixture(scope="module")
def expected(tokenizer_path):
    return load_reference_encoder(tokenizer_path)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return LibraryEncoder(read_vocabulary(tokenizer_path))


def assert_matrix_matches_list(ids):
    matrix = WaveletMatrix.of(np.array(ids, np.uint32))
    assert matrix.decode().tolist() == ids
    assert [matrix.access(i) for i in range(len(ids))] == ids
    start = len(ids) // 3
    end = len(ids) - len(ids) // 4
    for token in {*ids, 77_777}:
        assert matrix.count(token) == ids.count(token)
        assert matrix.count(token, start, end) == ids[start:end].count(token)
        assert matrix.occurrences(token).tolist() == [
            n for n, t in enumerate(ids) if t == token
        ]
    with pytest.raises(IndexError):
        matrix.access(len(ids))


@settings(deadline=None)
@given(st.lists(st.integers(0, 6) | st.integers(0, 70_000), max_size=60))
def test_short_sequences(ids):
    assert_matrix_matches_list(ids)


@pytest.mark.parametrize("length", [511, 512, 513, 3000])
def test_sequences_spanning_multiple_rank_blocks(length):
    assert_matrix_matches_list(
        (np.random.default_rng(0).zipf(1.5, length) % 500).tolist()
    )
    assert_matrix_matches_list([9] * length + [4] * length)


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, expected, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == list(map(expected, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = vocabulary_file("word_bpe_49k.json")
    ids = LibraryEncoder(read_vocabulary(path)).encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.to_lists().to_pylist() == list(
        map(load_reference_encoder(path), EDGE_CASE_TEXTS)
    )


def test_handles_edge_case_rows_across_many_shards(
    spark, tmp_path, tokenizer_path, expected
):
    rows = edge_case_rows() + [(n, generate_prose(n)) for n in range(200, 100, -1)]
    corpus = TokenCorpus(spark, str(tmp_path / "a corpus"))
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        corpus.write(
            with_conflicting_columns(documents(spark, rows)),
            tokenizer_path,
            END_TOKEN_ID,
            1000,
        )
    assert corpus.manifest().count() > 16

    actual = sorted(records(corpus.documents()), key=lambda row: row["start"])
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in actual]
    doc_ids = [row["doc_id"] for row in actual]
    assert sorted_rows(list(zip(doc_ids, ids))) == sorted_rows(
        [(n, [*expected(text), END_TOKEN_ID]) for n, text in rows]
    )
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row["start"] for row in actual] == [0, *np.cumsum(list(map(len, ids)))[:-1]]

    (target_token,) = expected(" that")
    counts = Counter(token for doc_tokens in ids for token in doc_tokens)
    assert dict(sorted_rows(corpus.counts([target_token, END_TOKEN_ID, 60_000]))) == {
        token: counts[token] for token in (target_token, END_TOKEN_ID, 60_000)
    }
    expected_occurrences = [
        (row["doc_id"], offset, row["start"] + offset)
        for row, doc_tokens in zip(actual, ids)
        for offset, token in enumerate(doc_tokens)
        if token == target_token
    ]
    assert sorted_rows(corpus.occurrences(target_token)) == sorted_rows(
        expected_occurrences
    )


def test_shard_is_compressed_and_loads_without_spark(
    spark, tmp_path, tokenizer_path, expected
):
    text = generate_prose(0, 50_000)
    corpus = TokenCorpus(spark, str(tmp_path))
    corpus.write(documents(spark, [text]), tokenizer_path, END_TOKEN_ID)
    (file,), ids = (tmp_path / "shards").iterdir(), expected(text)
    tokens = TokenShard.load(str(file)).tokens
    entropy = sum(count * np.log2(len(ids) / count) for count in Counter(ids).values())
    assert 8 * sum(plane.words.nbytes for plane in tokens.planes) < 1.02 * entropy
    assert file.stat().st_size < 0.6 * np.array(ids, np.uint16).nbytes
    assert tokens.access(12_345) == ids[12_345]

    original_bytes = file.read_bytes()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus.write(documents(spark, ["other"]), tokenizer_path, END_TOKEN_ID)
    assert file.read_bytes() == original_bytes


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(
    tmp_path, monkeypatch
):
    def simulate_disk_full(stream, **arrays):
        stream.write(b"half a file")
        raise OSError("no space left")

    tokens = WaveletMatrix.of(np.array([5, 7, 2], np.uint32))
    shard = TokenShard(pa.array([1]), np.array([0, 3]), tokens)
    file = tmp_path / "shard.npz"
    shard.save(file.as_uri())
    monkeypatch.setattr(np, "savez", simulate_disk_full)
    with pytest.raises(OSError, match="no space left"):
        shard.save(file.as_uri())
    assert list(tmp_path.iterdir()) == [file]
    assert TokenShard.load(file.as_uri()).tokens.decode().tolist() == [5, 7, 2]


def test_converts_hadoop_uri_schemes_to_arrow():
    assert arrow_uri("s3a://lake/s3a:tokens") == "s3://lake/s3a:tokens"
    for uri in ("hdfs://host:8020/tokens", "file:/lake/tokens", "/lake/tokens"):
        assert arrow_uri(uri) == uri


def test_empty_table(spark, tmp_path, tokenizer_path):
    corpus = TokenCorpus(spark, str(tmp_path))
    corpus.write(documents(spark, []), tokenizer_path, END_TOKEN_ID)
    assert corpus.documents().count() == 0


def test_query_matches_reference_tokenizer(spark, sample_dir, expected):
    rows, start = [], 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*expected(row["text"]), END_TOKEN_ID]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        rows.append((row["doc_id"], start, len(ids), checksum))
        start += len(ids)
    result = queries.wavelet_token_shards(spark, sample_dir)
    assert result.dtypes == [
        (n, "bigint") for n in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert sorted_rows(result) == sorted_rows(rows)
