"""Operators for keyed DataFrames: deduplication, lookup joins and upserts."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from longshot.functions.times import timestamp_literal
from longshot.operators.reshape import with_computed
from longshot.schemas import struct_of
from longshot.session import materialize

# Broadcast as 8-byte hashes, this many keys take 16 MB regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000
# Size limit for broadcasting unhashed keys, as estimated by ``key_bytes``.
MAX_BROADCAST_BYTES = 32 * 2**20
# Larger key sets use a Bloom filter of at most this many 64-bit words.
MAX_FILTER_WORDS = 2_000_000
_KEYS_PER_WORD, _BITS_PER_KEY = 6, 4


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Reverse keys listed from coarse to fine so that they sort faster.

    Spark compares a prefix of the first key and reads full rows only on a tie. A low-cardinality
    leading key such as season would make nearly every comparison a tie.
    """
    return list(keys)[::-1]


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill, for a join side with about one row per match.

    Spark estimates table size from file size, and names compress so well that it would otherwise
    broadcast a million of these rows.
    """
    return df.hint("merge")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    ``aggregates`` are computed over all rows of a key and add or replace columns by name. Using an
    aggregation instead of a window reduces a hot key before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*order_keys_for_sort(keys))
        .agg(latest, *(expr.alias(name) for name, expr in aggregates.items()))
        .select(*keys, "_latest.*", *aggregates)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, using null-safe equality.

    Adaptive execution splits a skewed key across tasks only if both sides are shuffled solely
    for the join, which is not the case when an aggregation before or after it groups by the
    same columns. The null-safe comparison gives the join its own shuffle. Spark can still
    broadcast a small lookup.
    """
    renames = {key: f"_lookup_{key}" for key in order_keys_for_sort(keys)}
    condition = reduce(
        operator.and_,
        (F.equal_null(key, lookup_key) for key, lookup_key in renames.items()),
    )
    return df.join(lookup.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )


def split_by_size(
    df: DataFrame, keys: Sequence[str], most_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``most_rows`` rows and larger groups (None if absent)."""
    group_sizes = df.groupBy(*keys).count()
    large_groups = materialize(group_sizes.where(F.col("count") > most_rows))
    if large_groups.isEmpty():
        return df, None
    return join_lookup(df, large_groups, keys, "anti"), materialize(
        join_lookup(df, large_groups, keys, "semi")
    )


@dataclass(frozen=True)
class KeySet:
    """Approximate membership filter for stored rows, built from a batch's keys and row count.

    The stored rows are never shuffled, and the broadcast size is bounded. The false positive rate
    rises as the number of keys grows beyond that bound.
    """

    keys: DataFrame
    size: int

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is in the set, plus any false positives from hash collisions."""
        return self._join(rows, "semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``matching`` filters out."""
        return self._join(rows, "anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        key_hash = F.xxhash64(*self.keys.columns)
        hash_col = F.col("_key_hash")
        hashes = self.keys.select(key_hash.alias("_key_hash"))
        if self.size <= MAX_BROADCAST_KEYS:
            return rows.join(F.broadcast(hashes), key_hash == hash_col, how)

        def build_bit_mask(index: int) -> Column:
            position = F.shiftright(hash_col, 6 * index).bitwiseAND(63).cast("int")
            return F.call_function("shiftleft", F.lit(1).cast("long"), position)

        n_words = min(self.size // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        word_index = F.pmod(F.shiftright(hash_col, 6 * _BITS_PER_KEY), F.lit(n_words))
        mask = reduce(
            lambda acc, bit: acc.bitwiseOR(bit),
            map(build_bit_mask, range(_BITS_PER_KEY)),
        )
        bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & mask.bitwiseAND(
            F.col("_bits")
        ).eqNullSafe(mask)
        probe_df = with_computed(rows, _key_hash=key_hash)
        return probe_df.join(F.broadcast(bloom_filter), might_contain, how).drop(
            "_key_hash"
        )


def prune_matching_rows(
    first: DataFrame,
    second: DataFrame,
    keys: Sequence[str],
    ignored_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Drop most keys whose rows are equal in both DataFrames, apart from ``ignored_cols``.

    The inputs must share a schema, and each is read twice. Only two hashes per row are shuffled,
    so full rows need joining only where they may differ. A change is missed with probability 2^-64.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    compared_cols = [F.col(name) for name in first.columns if name not in ignored_cols]
    # Spark's hash skips nulls, so include a null flag for each column.
    digest = F.xxhash64(*compared_cols, *map(F.isnull, compared_cols)).alias("digest")
    has_key = reduce(operator.and_, map(F.isnotnull, keys))

    def hash_rows(rows: DataFrame, side: int) -> DataFrame:
        return rows.select(
            key_hash, digest, F.when(has_key, side).otherwise(0).alias("side")
        )

    is_match = (F.min("digest") == F.max("digest")) & (F.bit_or("side") == 3)
    # Keys are nearly unique within a task, so map-side aggregation would only waste memory.
    by_key = (
        hash_rows(first, 1)
        .union(hash_rows(second, 2))
        .repartition("_key")
        .groupBy("_key")
    )
    hashes = materialize(
        by_key.agg(is_match.alias("agree")).where(~F.col("agree")).select("_key")
    )
    mismatched_keys = KeySet(hashes, hashes.count())

    def prune(rows: DataFrame) -> DataFrame:
        return mismatched_keys.matching(rows.select("*", key_hash)).drop("_key")

    return prune(first), prune(second)


def key_bytes(keys: Sequence[str]) -> Column:
    """Return an upper bound on the in-memory size of a row's key, in bytes."""
    key_string = F.concat_ws("", *(F.col(key).cast("string") for key in keys))
    return F.octet_length(key_string) + 16 * (len(keys) + 1)


def without_keys(
    rows: DataFrame, keys: DataFrame, n_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Compute the exact anti join of ``rows`` and ``keys``, whose ``key_bytes`` sum to ``n_bytes``.

    The result has two parts: rows that need no shuffle, and a small shuffled remainder.
    """
    if n_bytes <= MAX_BROADCAST_BYTES:
        return join_lookup(rows, F.broadcast(keys), keys.columns, "anti"), rows.limit(0)
    key_set = KeySet(keys, keys.count())
    false_positives = join_lookup(
        key_set.matching(rows), never_broadcast(keys), keys.columns, "anti"
    )
    return key_set.others(rows), false_positives


def replace_keys(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the ``stored`` rows whose key is in ``batch``, then append the batch."""
    unmatched = stored.join(batch, order_keys_for_sort(keys), "anti")
    return unmatched.unionByName(batch.select(*stored.columns))


def with_audit_timestamps(batch: DataFrame, run_time: datetime) -> DataFrame:
    """Set ``inserted_at`` and ``updated_at`` to ``run_time`` on every row of the batch."""
    return batch.withColumns(
        dict.fromkeys(("inserted_at", "updated_at"), timestamp_literal(run_time))
    )


def side_by_side(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``, packing the non-key columns of ``stored`` in a struct per side.

    ``old`` is null for keys only in ``batch``, and ``new`` is null for keys only in ``stored``.
    """
    values = F.struct(*(name for name in stored.columns if name not in keys))
    return stored.select(*keys, values.alias("old")).join(
        batch.select(*keys, values.alias("new")), order_keys_for_sort(keys), "full"
    )


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert a batch with one row per key into ``stored``.

    A batch row replaces the entire stored row, nulls included. Only ``inserted_at`` is preserved.
    """
    inserted_at = F.coalesce("old.inserted_at", "new.inserted_at")
    row = F.coalesce("new", "old").withField("inserted_at", inserted_at)
    return (
        side_by_side(stored, batch, keys)
        .select(*keys, row.alias("row"))
        .select(*keys, "row.*")
    )


def feed_metadata_schema(version: StructType) -> StructType:
    """Return the schema of the metadata columns, which are null until ``upsert_newer`` sets them.

    ``_version`` identifies the feed record that a row reflects, and ``_from_feed`` indicates
    whether the feed also inserted the row.
    """
    return struct_of(_version=version, _from_feed=BooleanType())


def upsert_newer(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert from a feed whose batches may arrive out of order or be redelivered.

    A batch row always replaces a row from another source, but replaces a row from the same feed
    only if its ``order_by`` values are greater. A key inserted by the feed keeps the earliest
    ``inserted_at`` of all its batches, even if the earliest batch arrives last.
    """
    versioned = batch.withColumns(
        {"_version": F.struct(*order_by), "_from_feed": F.lit(True)}
    )
    old, new = F.col("old"), F.col("new")
    from_feed = old.isNull() | old["_from_feed"]
    inserted_at = F.least(old["inserted_at"], F.when(from_feed, new["inserted_at"]))
    row = (
        F.coalesce(F.when(old["_version"] >= new["_version"], old), new, old)
        .withField("inserted_at", inserted_at)
        .withField("_from_feed", from_feed)
    )
    joined = side_by_side(stored, versioned, keys)
    return joined.select(*keys, row.alias("row")).select(*keys, "row.*")
