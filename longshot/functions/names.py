"""Normalization and fuzzy matching of team names."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Angstrom sign is the highest code point that decomposes into an ASCII letter.
_LAST_DECOMPOSABLE = 0x212B


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each character whose NFD decomposition starts with an ASCII letter to that letter."""
    characters = map(chr, range(0x80, _LAST_DECOMPOSABLE + 1))
    bases = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    return {
        character: base
        for character, base in bases.items()
        if re.match("[A-Za-z]", base)
    }


def fold(name: Column) -> Column:
    """Strip accents, lowercase and keep only a-z and 0-9: '1. FC Köln' becomes '1fckoln'."""
    base_letters = _build_base_letter_map()
    unaccented = F.translate(
        name, "".join(base_letters), "".join(base_letters.values())
    )
    return F.lower(F.regexp_replace(unaccented, "[^A-Za-z0-9]+", ""))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams; empty for text shorter than three characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))")))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets; 0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return intersection_size / F.greatest(
        F.size(left) + F.size(right) - intersection_size, F.lit(1)
    )
