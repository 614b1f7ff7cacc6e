"""A size-bounded Bloom filter for prefiltering a scan before an exact join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap at 2**22 words (32 MB). Excess keys cause more false positives, but never false negatives.
MAX_ADDRESS_BITS = 22
_WORDS_PER_KEY = 8
# A key's high bits select a word, and its four lowest 6-bit groups select bits within that word.
_SHIFTS = (0, 6, 12, 18)


class BloomFilter:
    """A Bloom filter over ``keys``, a single-column DataFrame of well-distributed 64-bit hashes."""

    def __init__(self, keys: DataFrame):
        self._bits = min(
            (_WORDS_PER_KEY * keys.count() + 1).bit_length(), MAX_ADDRESS_BITS
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(key >> {shift} & 63))" for shift in _SHIFTS
        )
        nonzero_words = (
            keys.toDF("key")
            .groupBy(F.shiftrightunsigned("key", 64 - self._bits).alias("address"))
            .agg(F.bit_or(F.expr(bitmask_sql)).alias("word"))
            .toArrow()
        )
        words = np.zeros(1 << self._bits, np.int64)
        words[nonzero_words["address"].to_numpy()] = nonzero_words["word"].to_numpy()
        self._words = keys.sparkSession.sparkContext.broadcast(words)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        words = self._words.value.take(
            (keys.view(np.uint64) >> (64 - self._bits)).view(np.int64)
        )
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _SHIFTS:
            all_bits_set &= words >> (keys >> shift & 63)
        return all_bits_set.astype(bool)
