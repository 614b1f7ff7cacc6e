"""Exact set-similarity join that avoids an all-pairs comparison.

With tokens sorted by ascending frequency, two sufficiently similar sets must share two tokens in
their prefixes (the extended prefix filter of Wang, Li and Feng, SIGMOD 2012). Sets are joined only
on such pairs of rare tokens, so common words like 'United' generate no candidates by themselves.
Two sets are compared in the join stage, and only on their first shared token pair, so candidate
pairs are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.names import jaccard
from longshot.operators.keyed import join_lookup, never_broadcast
from longshot.session import materialize

# Prevents floating-point error from rounding up a bound that is mathematically an integer.
_EPSILON = 1e-9


def jaccard_similarity_join(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return all (``left``, ``right``, ``similarity``) with a Jaccard index >= ``threshold``.

    Both inputs must have a unique ``id`` and an array of distinct ``tokens``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    token_sets = materialize(
        _encode_tokens_by_frequency(
            left.withColumn("is_left", F.lit(True)).unionByName(
                right.withColumn("is_left", F.lit(False))
            )
        )
    )

    def with_signatures(df: DataFrame, side: str) -> DataFrame:
        signatures = F.inline(_signatures(F.col("tokens"), threshold))
        return df.select(
            F.col("id").alias(side),
            F.col("tokens").alias(f"{side}_tokens"),
            F.col("sketch").alias(f"{side}_sketch"),
            signatures.alias("signature", f"{side}_room", f"{side}_end"),
        )

    left_tokens = F.col("left_tokens")
    right_tokens = F.col("right_tokens")
    total_size = F.size(left_tokens) + F.size(right_tokens)
    min_overlap = total_size * (threshold / (1 + threshold)) - _EPSILON
    # Each bit set in only one sketch implies at least one token unique to that set.
    hamming_dist = F.bit_count(F.col("left_sketch").bitwiseXOR(F.col("right_sketch")))
    can_match = (
        F.least("left_room", "right_room", (total_size - hamming_dist) / 2)
        >= min_overlap
    )
    shared = F.array_intersect(
        F.slice(left_tokens, 1, "left_end"), F.slice(right_tokens, 1, "right_end")
    )
    is_first = F.size(shared) == F.when(F.col("signature") < 0, 1).otherwise(2)
    similarity = F.when(
        can_match, F.when(is_first, jaccard(left_tokens, right_tokens))
    ).alias("similarity")
    left_df = token_sets.where("is_left")
    right_df = token_sets.where(~F.col("is_left"))
    pairs = with_signatures(left_df, "left").join(
        never_broadcast(with_signatures(right_df, "right")), "signature"
    )
    return pairs.select("left", "right", similarity).where(
        F.col("similarity") >= threshold
    )


def _encode_tokens_by_frequency(token_sets: DataFrame) -> DataFrame:
    """Encode tokens as integer IDs, rarest first, and hash each to one bit of a 64-bit ``sketch``."""
    exploded = token_sets.select("is_left", "id", F.explode("tokens").alias("token"))
    token_counts = exploded.groupBy("token").count()
    vocabulary = materialize(
        token_counts.withColumn("number", F.monotonically_increasing_id())
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "number")))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("token"), F.lit(64))
    )
    return (
        join_lookup(exploded, vocabulary, ["token"])
        .groupBy("is_left", "id")
        .agg(sorted_tokens["number"].alias("tokens"), F.bit_or(bit).alias("sketch"))
    )


def _signatures(tokens: Column, threshold: float) -> Column:
    """Hash each token pair that could be the first two tokens shared with a similar set.

    Each signature includes ``room``, the maximum possible overlap in that case, and ``end``, the
    length of the prefix in which no other token may be shared. Sets small enough to match on one
    shared token also get single-token signatures; only those have negative hashes.
    """
    size = F.size(tokens)
    min_overlap = F.ceil(size * threshold - _EPSILON).cast("int")
    prefix = F.slice(tokens, 1, size - min_overlap + 2)

    def build_signature(
        max_overlap: Column, end: Column, *shared_tokens: Column
    ) -> Column:
        hashed = F.shiftrightunsigned(F.xxhash64(*shared_tokens), 1)
        signature = hashed if len(shared_tokens) > 1 else F.bitwise_not(hashed)
        return F.struct(
            signature.alias("signature"), max_overlap.alias("room"), end.alias("end")
        )

    def build_pair_signatures(second: Column, index: Column) -> Column:
        max_overlap = size - index + 1
        preceding = F.slice(tokens, 1, index)
        return F.transform(
            preceding,
            lambda first: build_signature(max_overlap, index + 1, first, second),
        )

    pairs = F.flatten(F.transform(prefix, build_pair_signatures))
    singles = F.transform(tokens, lambda token: build_signature(F.lit(1), size, token))
    return F.when(min_overlap <= 1, F.concat(pairs, singles)).otherwise(pairs)
