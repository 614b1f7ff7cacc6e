"""Vectorised word tokenisation that avoids creating a Python object per word."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from longshot.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
)

# Kana and Han, which are written without spaces.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class Spans(NamedTuple):
    """Index ranges into a block's values, with offsets that group the ranges by row."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def runs(
    mask: np.ndarray, offsets: np.ndarray, singletons: np.ndarray | None = None
) -> Spans:
    """Find each row's maximal runs in ``mask``. Values marked in ``singletons`` form runs of one."""
    mergeable = mask if singletons is None else mask & ~singletons
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mergeable[:-1] & mergeable[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Spans(starts, ends, np.searchsorted(starts, offsets))


def is_space(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (utf8 == 0x20) | ((utf8 >= 0x09) & (utf8 <= 0x0D))


def code_points(texts: pa.Array) -> Ragged:
    """Return the code points of each text. Nulls produce empty rows."""
    decoded = Ragged.of_binary(texts).values.tobytes().decode()
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return Ragged(
        np.frombuffer(decoded.encode("utf-32-le"), np.uint32),
        lengths_to_offsets(lengths),
    )


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit hash of each ``values[start:end]``."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), len(values) + 1))

    sums = compute_powers(GOLDEN_RATIO_64)
    sums[0] = 0
    sums[1:] *= values.astype(np.uint64)
    np.cumsum(sums, out=sums)
    hashes = (sums[ends] - sums[starts]) * compute_powers(
        pow(GOLDEN_RATIO_64, -1, 2**64)
    )[starts]
    hashes += (ends - starts).astype(np.uint64)
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64
    return (hashes ^ (hashes >> 32)).view(np.int64)


def ngram_hashes(rows: Ragged, n: int) -> Ragged:
    """Return the hash of every n-gram in each row."""
    counts = np.maximum(rows.lengths - n + 1, 0)
    starts = concat_ranges(rows.offsets[:-1], counts)
    return Ragged(
        span_hashes(rows.values, starts, starts + n), lengths_to_offsets(counts)
    )


def all_characters() -> str:
    """Return every Unicode code point in order, with surrogates replaced by NUL."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    points[0xD800:0xE000] = 0
    return points.tobytes().decode("utf-32-le")


def character_classes(patterns: Sequence[str]) -> np.ndarray:
    """Map each code point to the 1-based index of the last matching pattern, or 0 if none match."""
    characters = all_characters()
    classes = np.zeros(len(characters), np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"(?V1){pattern}+", characters):
            classes[match.start() : match.end()] = class_id
    return classes


class TermTokenizer:
    """Extracts terms: lowercased runs of letters, marks and digits, or one Kana or Han character."""

    def __init__(self, alphabet: str = r"[\p{L}\p{M}\p{N}]"):
        lowercased = code_points(pc.utf8_lower(pa.array([all_characters()]))).values
        self._folded = lowercased * character_classes([alphabet])

    def fold(self, texts: pa.Array) -> Ragged:
        """Return lowercased code points, replacing those outside the alphabet with 0."""
        points = code_points(texts)
        return Ragged(self._folded.take(points.values), points.offsets)

    def locate(self, texts: pa.Array) -> tuple[Ragged, Spans]:
        """Return the case-folded texts and the spans of their terms."""
        folded = self.fold(texts)
        is_cjk = (folded.values >= _CJK_CODE_POINTS.start) & (
            folded.values < _CJK_CODE_POINTS.stop
        )
        return folded, runs(folded.values != 0, folded.offsets, is_cjk)

    def hashes(self, texts: pa.Array) -> Ragged:
        """Return the term hashes of each text."""
        folded, spans = self.locate(texts)
        return Ragged(
            span_hashes(folded.values, spans.starts, spans.ends), spans.offsets
        )
