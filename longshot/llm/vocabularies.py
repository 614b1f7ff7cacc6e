"""Loaders for public vocabulary files, and a cache that avoids re-tokenising repeated words."""

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from longshot.llm.arrays import HashTable, Ragged, numbered
from longshot.llm.texts import is_space, span_hashes

# Pre-tokenisation regex that GPT-2-style byte-level tokenisers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 64 * 2**20

# Encodes rows of bytes as rows of 32-bit token ids.
Encode = Callable[[Ragged], Ragged]


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file after checking that it is small enough to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file into a token-to-rank mapping. Ranks are also the token ids."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def is_split_boundary(utf8: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether splitting before each position leaves ``SPLIT_PATTERN`` matches unchanged.

    This is true where whitespace follows non-whitespace. Characters in the blocks containing other
    Unicode spaces (lead bytes C2 and E1 to E3) are conservatively treated as whitespace.
    """
    current, prev1, prev2, prev3 = (
        utf8.take(positions - lag, mode="clip") for lag in range(4)
    )
    return (
        is_space(current)
        & (prev1 > 0x20)
        & (prev2 != 0xC2)
        & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )


class _ChunkedBinaryStore:
    """Append-only storage for binary values, backed by fixed-size buffers."""

    def __init__(self, max_rows: int, max_bytes: int):
        self._data = np.empty(max_bytes, np.uint8)
        self._offsets = np.zeros(max_rows + 1, np.int32)
        self.rows = 0

    def fits(self, batch: Ragged) -> bool:
        free_bytes = len(self._data) - int(self._offsets[self.rows])
        return (
            self.rows + len(batch) < len(self._offsets)
            and batch.values.nbytes <= free_bytes
        )

    def append(self, batch: Ragged) -> None:
        offsets = self._offsets[self.rows] + batch.offsets * batch.values.itemsize
        self._data[offsets[0] : offsets[-1]] = batch.values.view(np.uint8)
        self._offsets[self.rows : self.rows + len(offsets)] = offsets
        self.rows += len(batch)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.rows, buffers).take(indices)


class WordCache:
    """Caches one ``encode`` function's token ids for up to ``capacity`` words; clears when full.

    Hits are verified byte for byte, so hash collisions cannot affect results. Memory use is at most
    80 bytes per word of capacity. The cache does not store its encoder, because the reference cycle
    would keep both alive in a worker long after the job ends.
    """

    def __init__(self, capacity: int = 2**21):
        self._capacity = capacity
        self._clear()

    def _clear(self) -> None:
        self._table = HashTable(self._capacity)
        self._words = _ChunkedBinaryStore(self._capacity, 16 * self._capacity)
        self._ids = _ChunkedBinaryStore(self._capacity, 32 * self._capacity)

    def words(self, words: Ragged, encode: Encode) -> Ragged:
        """Return the token ids of each word, encoding only cache misses."""
        distinct_words, inverse_indices = numbered(words.to_binary())
        word_bytes = Ragged.of_binary(distinct_words)
        keys = span_hashes(
            word_bytes.values, word_bytes.offsets[:-1], word_bytes.offsets[1:]
        )
        cache_rows = self._table.get(keys)
        is_hit = cache_rows >= 0
        bytes_match = pc.equal(
            self._words.take(cache_rows[is_hit]), distinct_words.filter(is_hit)
        )
        is_hit[np.flatnonzero(is_hit)] = bytes_match.to_numpy(zero_copy_only=False)

        new_words = Ragged.of_binary(distinct_words.filter(~is_hit))
        new_ids = encode(new_words) if len(new_words) else Ragged.of_rows([], np.uint32)
        ids = pa.concat_arrays(
            [self._ids.take(cache_rows[is_hit]), new_ids.to_binary()]
        )
        self._remember(keys[~is_hit], new_words, new_ids)
        order = (
            np.where(is_hit, np.cumsum(is_hit), is_hit.sum() + np.cumsum(~is_hit)) - 1
        )
        return Ragged.of_binary(ids.take(order[inverse_indices]), np.uint32)

    def texts(self, texts: pa.Array, encode: Encode) -> Ragged:
        """Return the token ids of each text. The tokeniser must split by ``SPLIT_PATTERN``."""
        utf8 = Ragged.of_binary(texts)
        is_boundary = np.append(is_space(utf8.values), False)
        space_positions = np.flatnonzero(is_boundary)
        is_boundary[space_positions] = is_split_boundary(utf8.values, space_positions)
        is_boundary[utf8.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self.words(Ragged(utf8.values, word_offsets), encode)
        return ids.joined(np.searchsorted(word_offsets, utf8.offsets))

    def _remember(self, keys: np.ndarray, words: Ragged, ids: Ragged) -> None:
        if self._words.fits(words) and self._ids.fits(ids):
            self._table.put(keys, self._words.rows + np.arange(len(words)))
            self._words.append(words)
            self._ids.append(ids)
        else:
            self._clear()
