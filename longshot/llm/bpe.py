"""Byte-level BPE encoding and decoding using a ``.tiktoken`` rank file.

The pre-tokenized pieces of each batch are bucketed by length into padded matrices. Each iteration
merges the leftmost lowest-rank pair in every row, shifts the remaining IDs left, and removes
finished rows. No shuffle is needed, and each worker encodes a distinct word only once.

Token IDs are stored as one binary value per document, packed as little-endian 32-bit integers, so
a trainer can read them without parsing. ``unpack_token_ids`` converts them to an array.
"""

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.llm.arrays import HashTable, Ragged, lengths_to_offsets, concat_ranges
from longshot.llm.documents import select_keyed_text
from longshot.llm.tasks import WorkerCache, map_blocks
from longshot.llm.texts import all_characters, code_points
from longshot.llm.vocabularies import (
    SPLIT_PATTERN,
    WordCache,
    parse_ranks,
    read_vocabulary,
)

# Matrix width per bucket. Merging a row is quadratic in its length, so longer pieces use a heap.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_RANK = 2**31 - 1


def _stand_ins() -> np.ndarray:
    """Map each code point to an ASCII character of the same tiktoken class for ``SPLIT_PATTERN``.

    Regex libraries follow different Unicode versions, so they disagree on which new characters are
    letters or digits. tiktoken drops text that its pattern does not match, so encoding every
    character reveals the members of each of its classes.
    """
    characters = all_characters()
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    ascii_lookup = np.full(len(characters), ord("!"), np.uint8)
    for pattern, replacement in ((r"\p{L}", "A"), (r"\p{N}", "0"), (r"\s", "\t")):
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(matcher.encode_ordinary(characters)).decode()
        ascii_lookup[code_points(pa.array([matched_chars])).values] = ord(replacement)
    ascii_lookup[:128] = np.arange(128)
    return ascii_lookup


class ByteBpe:
    """Byte-level BPE tokenizer that merges two tokens if their concatenation is also a token."""

    def __init__(self, rank_file: bytes):
        self._ranks = ranks = parse_ranks(rank_file)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._stand_ins = _stand_ins()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._merges = HashTable(2 * len(merges))
        self._merges.put(
            np.fromiter(merges, np.int64), np.fromiter(merges.values(), np.int32)
        )
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 2)]
        )
        self._cache = WordCache(capacity=2**19)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token IDs."""
        return self._cache.texts(texts, self._encode_words)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token IDs to bytes."""
        tokens = self._tokens.take(np.minimum(ids.values, len(self._tokens) - 1))
        return Ragged.of_binary(tokens).joined(ids.offsets).to_binary()

    def _encode_words(self, words: Ragged) -> Ragged:
        points = code_points(words.to_binary().cast(pa.string()))
        ascii_words = Ragged(
            self._stand_ins.take(points.values), points.offsets
        ).to_binary()
        splits = [self._split(word.decode()) for word in ascii_words.to_pylist()]
        char_offsets = lengths_to_offsets(
            [len(piece) for word in splits for piece in word]
        )
        byte_offsets = np.flatnonzero(np.append(words.values & 0xC0 != 0x80, True))
        utf8 = words.values.tobytes()
        pieces = [
            utf8[start:end]
            for start, end in pairwise(byte_offsets[char_offsets].tolist())
        ]
        return self._encode_pieces(pieces).joined(
            lengths_to_offsets([len(word) for word in splits])
        )

    def _encode_pieces(self, pieces: list[bytes]) -> Ragged:
        piece_bytes = Ragged.of_binary(pa.array(pieces, pa.binary()))
        starts = piece_bytes.offsets[:-1]
        lengths = piece_bytes.lengths
        ids = np.full(len(piece_bytes.values), _NO_RANK, np.uint32)
        # A piece in the vocabulary becomes a single token, even if merging would not produce it.
        ids[starts] = [self._ranks.get(piece, _NO_RANK) for piece in pieces]
        buckets = np.where(
            ids[starts] == _NO_RANK, np.searchsorted(BUCKET_WIDTHS, lengths), -1
        )

        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[rows], lengths[rows])
            mask = np.arange(width + 1) < lengths[rows, None]
            matrix = np.full(mask.shape, _NO_RANK, np.int32)
            matrix[mask] = self._byte_ids[piece_bytes.values[positions]]
            ids[positions] = self._merge_rows(matrix)[mask]
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[row])
            ids[starts[row] : starts[row] + len(merged)] = merged
        return Ragged(ids, piece_bytes.offsets).where(ids != _NO_RANK)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._merges.get((left.astype(np.int64) << 32 | right).ravel())
        return np.where(ranks < 0, _NO_RANK, ranks).reshape(left.shape)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. The last column is padding, so every ID has neighbours."""
        merged = np.full_like(ids, _NO_RANK)
        active_rows = np.arange(len(ids))
        ranks = self._rank(ids, np.roll(ids, -1, axis=1))
        while active_rows.size:
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_RANK
            merged[active_rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
            active_rows, ids, ranks, merge_pos, min_ranks = (
                array[can_merge]
                for array in (active_rows, ids, ranks, merge_pos, min_ranks)
            )

            shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            rows = np.arange(len(merge_pos))
            ids[rows, merge_pos] = min_ranks
            ranks[rows, merge_pos] = self._rank(min_ranks, ids[rows, merge_pos + 1])
            ranks[rows, merge_pos - 1] = self._rank(ids[rows, merge_pos - 1], min_ranks)
        return merged

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece in O(n log n) using a heap, in the same order as ``_merge_rows``."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_pair(middle: int) -> None:
            if middle in start_by_end and middle in end_by_start:
                start = start_by_end[middle]
                end = end_by_start[middle]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for middle in range(1, len(piece)):
            push_pair(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_pair(start)
                push_pair(end)
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]


def encode(docs: DataFrame, rank_path: str, decode_again: bool = False) -> DataFrame:
    """Tokenize each full text without special tokens, returning ``doc_id``, ``n_tokens``, ``ids``.

    ``decode_again`` adds a ``decoded`` column with the round-tripped bytes. Null or empty texts
    produce no tokens. Null ``doc_id`` values and duplicate rows are preserved, empty input returns
    no rows, and other columns are ignored. When pairs tie in rank, the leftmost is merged first.
    """
    codec = WorkerCache(docs.sparkSession, ByteBpe, read_vocabulary(rank_path))

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = codec.get().encode(batch["text"])
        columns = {"n_tokens": ids.lengths, "ids": ids.to_binary()}
        return (
            columns | {"decoded": codec.get().decode(ids)} if decode_again else columns
        )

    schema = (
        "doc_id long, n_tokens long, ids binary" + ", decoded binary" * decode_again
    )
    return map_blocks(select_keyed_text(docs).drop("digest"), encode_batch, schema)


def decode(encoded_df: DataFrame, rank_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    Null ``ids`` and out-of-vocabulary IDs, such as those of special tokens, produce no bytes.
    """
    codec = WorkerCache(encoded_df.sparkSession, ByteBpe, read_vocabulary(rank_path))

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "decoded": codec.get().decode(Ragged.of_binary(batch["ids"], np.uint32))
        }

    ids_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
    return map_blocks(ids_df, decode_batch, "doc_id long, decoded binary")


def unpack_token_ids(ids: Column) -> Column:
    """Convert packed binary token IDs to an array of longs."""
    big_endian_hex = F.regexp_replace(F.hex(ids), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_ids = F.regexp_extract_all(big_endian_hex, F.lit(".{8}"), 0)
    return F.transform(hex_ids, lambda hex_id: F.conv(hex_id, 16, 10).cast("long"))
