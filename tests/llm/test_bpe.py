"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from longshot.llm import bpe, queries
from longshot.llm.arrays import Ragged
from longshot.llm.texts import all_characters
from longshot.llm.vocabularies import (
    SPLIT_PATTERN,
    WordCache,
    parse_ranks,
    read_vocabulary,
    vocabulary_file,
)
from tests.llm.support import (
    sorted_rows,
    documents,
    create_df,
    edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ab'sltdé1 \n\t\r\x0b\x1c\x00\u0085    　.!日😀", max_size=40
)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def load_reference_encoder(rank_file):
    ranks = parse_ranks(rank_file)
    codec = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return codec.encode_ordinary


@pytest.fixture(scope="module")
def rank_path():
    return vocabulary_file(queries.BPE_RANKS)


@pytest.fixture(scope="module")
def expected(rank_path):
    return load_reference_encoder(read_vocabulary(rank_path))


@pytest.fixture(scope="module")
def codec(rank_path):
    return bpe.ByteBpe(read_vocabulary(rank_path))


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_token_ids_match_tiktoken(codec, expected, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == list(map(expected, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # With these merges, the token ids distinguish letters, digits, spaces and other characters.
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [left + right for left in (b"a", b"1", b"!") for right in tokens]
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    codec = bpe.ByteBpe(rank_file)
    expected = load_reference_encoder(rank_file)
    characters = all_characters()
    for start in range(0, len(characters), 2**16):
        text = "".join(f"a{c}1{c}!{c} " for c in characters[start : start + 2**16])
        assert np.array_equal(
            codec.encode(pa.array([text])).values, expected(text)
        ), hex(start)


def test_encodes_pieces_at_and_beyond_bucket_boundaries(codec, expected):
    rng = random.Random(0)
    lengths = [width + delta for width in bpe.BUCKET_WIDTHS for delta in (-1, 0, 1)] + [
        20_000
    ]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", "etaon")
    ]
    assert codec.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(expected, texts)
    )


def test_ties_merge_leftmost_pair_and_whole_tokens_skip_merging():
    tokens = [bytes([byte]) for byte in range(256)] + [b"aa", b"xyz"]
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    ids = bpe.ByteBpe(rank_file).encode(pa.array(["aaa", "xyz", "xyzz"]))
    assert ids.to_lists().to_pylist() == [[256, ord("a")], [257], list(b"xyzz")]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_cache_overflow_and_hash_collisions_do_not_affect_output(
    monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            "longshot.llm.vocabularies.span_hashes",
            lambda _, starts, ends: ends - starts,
        )

    def encode_as_bytes(words):
        return Ragged(words.values.astype("uint32"), words.offsets)

    cache = WordCache(capacity=8)
    rng = random.Random(0)
    for _ in range(200):
        text = "".join(rng.choices("ab ", k=rng.randint(0, 30)))
        assert (
            bytes(cache.texts(pa.array([text]), encode_as_bytes)[0].tolist())
            == text.encode()
        )


def test_edge_case_rows_round_trip(spark, rank_path, expected):
    rows = edge_case_rows()
    encoded_df = bpe.encode(with_conflicting_columns(documents(spark, rows)), rank_path)
    expected_rows = [(doc_id, expected(text or "")) for doc_id, text in rows]
    assert sorted_rows(encoded_df) == sorted_rows(
        [(doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected_rows]
    )
    assert sorted_rows(
        encoded_df.select("doc_id", bpe.unpack_token_ids(F.col("ids")))
    ) == sorted_rows(expected_rows)
    assert sorted_rows(bpe.decode(encoded_df, rank_path)) == sorted_rows(
        [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )


def test_unknown_and_null_ids_decode_to_empty_bytes(spark, rank_path, expected):
    rows = [(1, pack_token_ids([*expected("hi"), 50256, 2**32 - 1])), (2, None)]
    decoded_df = bpe.decode(
        create_df(spark, rows, "doc_id long, ids binary"), rank_path
    )
    assert sorted_rows(decoded_df) == [(1, b"hi"), (2, b"")]


def test_invalid_utf8_is_read_as_replacement_characters(spark, rank_path):
    docs_df = create_df(spark, [(1, b"a\xffb")], "doc_id int, text binary")
    docs_df = docs_df.withColumn("text", F.col("text").cast("string"))
    assert (
        bpe.encode(docs_df, rank_path, decode_again=True).first().decoded
        == "a�b".encode()
    )


def test_empty_table(spark, rank_path):
    assert bpe.encode(documents(spark, []), rank_path).count() == 0


def test_query_matches_tiktoken(spark, sample_dir, expected):
    def build_expected_row(row):
        ids = expected(row["text"])
        text_bytes = row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (pack_token_ids(ids), text_bytes)),
        )

    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
    )
    assert sorted_rows(result_df) == sorted_rows(
        list(map(build_expected_row, read_table_rows(sample_dir, "documents")))
    )
