"""Size-balanced sharding by histogram sort (Kalé and Krishnan, 1993), using built-in SQL functions.

Each pass computes the exact number of bytes below a set of probe keys, across all partitions. A
splitter within tolerance of its target is accepted. For the others, the next pass probes only the
key interval that contains the target. These passes read only keys and sizes, so the full rows are
shuffled just once.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from math import ceil
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from longshot.llm.documents import temp_column_name
from longshot.session import materialize_iteration

# Bytes per row in addition to its text.
ROW_OVERHEAD = 16
# Caps the number of splitters, and with it the histogram size (16 probes per splitter per pass).
MAX_RANGES = 2**17
# With at most this many unresolved intervals, a pass can afford 256 probes per interval.
_SMALL_INTERVAL_COUNT = 1024


class _Bin(NamedTuple):
    """A histogram bin covering the keys from ``low`` to ``high``, inclusive."""

    low: str
    high: str
    size: int
    rows: int


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus ``ROW_OVERHEAD``."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD


def _sort_key(df: DataFrame, keys: Sequence[Column | str]) -> Column:
    """Encode ``keys`` as one sortable string, nulls first. Non-integer keys sort as strings."""
    parts = []
    for key, field in zip(keys, df.select(*keys).schema):
        key = F.col(key) if isinstance(key, str) else key
        if isinstance(field.dataType, IntegralType):
            hex_key = F.lpad(
                F.hex(key.cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0"
            )
        else:
            hex_key = F.hex(key.cast("string"))
        parts.append(F.coalesce(F.concat(hex_key, F.lit(".")), F.lit("-")))
    return F.concat(*parts)


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array that is sent to Spark as a single literal, regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def _bisect_right(bounds: Sequence[str], key: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``key``, using binary search."""
    bounds_array = _array_literal(bounds, "string")
    steps = F.lit([2**bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def _refine_histogram(sizes: DataFrame, intervals: list[_Bin]) -> list[_Bin]:
    """Split each interval into finer bins on the first digits after its common key prefix."""
    n_digits = 2 if len(intervals) <= _SMALL_INTERVAL_COUNT else 1
    lows, highs, *_ = zip(*intervals)
    prefix_lengths = [
        len(commonprefix(bounds)) + n_digits for bounds in zip(lows, highs)
    ]
    key = F.col("key")
    interval_index = F.col("stretch")
    with_interval = sizes.withColumn("stretch", _bisect_right(lows, key) - 1)
    histogram = (
        with_interval.where(
            key <= F.get(_array_literal(highs, "string"), interval_index)
        )
        .groupBy(
            interval_index,
            F.left(key, F.get(_array_literal(prefix_lengths, "int"), interval_index)),
        )
        .agg(F.min(key), F.max(key), F.sum("size"), F.count("*"))
    )
    return [_Bin(*row[2:]) for row in histogram.collect()]


def _find_splitters(
    sizes: DataFrame, bins: list[_Bin], n_ranges: int, tolerance: float
) -> tuple[list[str], list[int]]:
    """Return the lower-bound key of each range and the number of rows below that key."""
    bytes_per_range = sum(bin_.size for bin_ in bins) / n_ranges
    while True:
        byte_offsets = [0, *accumulate(bin_.size for bin_ in bins)]
        split_indices, bins_to_refine = [0], set()
        for target in (
            bytes_per_range * range_index for range_index in range(1, n_ranges)
        ):
            bin_index = min(bisect_right(byte_offsets, target), len(bins)) - 1
            split_indices.append(
                min(
                    bin_index,
                    bin_index + 1,
                    key=lambda i: abs(byte_offsets[i] - target),
                )
            )
            within_tolerance = (
                abs(byte_offsets[split_indices[-1]] - target)
                <= tolerance * bytes_per_range
            )
            if not within_tolerance and bins[bin_index].low != bins[bin_index].high:
                bins_to_refine.add(bins[bin_index])
        if not bins_to_refine:
            lows = [*(bin_.low for bin_ in bins), "~"]
            row_offsets = [0, *accumulate(bin_.rows for bin_ in bins)]
            return [lows[i] for i in split_indices], [
                row_offsets[i] for i in split_indices
            ]
        bins = sorted(
            {*bins} - bins_to_refine
            | {*_refine_histogram(sizes, sorted(bins_to_refine))}
        )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    keys: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
    tolerance: float = 0.001,
    task_bytes: int = 2**30,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (gapless, zero-based index in the shard).

    Shards are contiguous ranges of ``keys``, and slots are in key order. Each boundary is within
    ``tolerance`` (a fraction of the shard size) of its ideal position, or otherwise at the nearest
    point between two keys. ``size`` defaults to ``text_size``. A shard larger than ``task_bytes``
    is sorted as several ranges, using exact row counts to keep its slots gapless.

    Null keys sort first, and null or negative sizes count as 0. Rows that tie on all keys,
    including duplicates, get adjacent slots in the same shard, so end ``keys`` with a unique id to
    spread a hot key across shards. A very long text or too few rows leave some shards empty, and
    empty input returns no rows. Existing ``size``, ``shard`` and ``slot`` columns are overwritten;
    all others are preserved.
    """
    if not 1 <= n_shards <= MAX_RANGES:
        raise ValueError(f"n_shards must be from 1 to {MAX_RANGES}")
    key_col = temp_column_name("key")
    range_col = temp_column_name("range")
    size = F.greatest((text_size() if size is None else size).cast("long"), F.lit(0))
    keyed = df.withColumns({key_col: _sort_key(df, keys), "size": size})
    sizes = materialize_iteration(keyed.select(F.col(key_col).alias("key"), "size"))

    full_range = [_Bin("", "~", 0, 0)]
    bins = sorted(_refine_histogram(sizes, full_range)) or full_range
    ranges_needed = ceil(sum(bin_.size for bin_ in bins) / n_shards / task_bytes)
    ranges_per_shard = max(1, min(ranges_needed, MAX_RANGES // n_shards))
    splitters, row_offsets = _find_splitters(
        sizes, bins, n_shards * ranges_per_shard, tolerance
    )
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    index_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    shard_columns = {
        "shard": F.floor(F.col(range_col) / ranges_per_shard).cast("int"),
        "slot": F.get(_array_literal(slot_offsets, "long"), F.col(range_col))
        + index_in_range,
    }
    with_range = keyed.withColumn(
        range_col, _bisect_right(splitters, F.col(key_col)) - 1
    )
    # Hash partitioning so few ranges would cause skew: several in some tasks and none in others.
    return (
        with_range.repartitionById(len(splitters), range_col)
        .withColumns(shard_columns)
        .drop(key_col, range_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
