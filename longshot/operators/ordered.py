"""Skew-tolerant running aggregates and lag/lead lookups over ordered groups.

A window function processes each group in a single task. Here, large groups are first
range-partitioned into *slices* at sampled boundaries, as in a sample sort. The window runs within
each slice, and one summary row per slice supplies the contribution of the other slices. Boundaries
only affect load balancing: results are always exact. With no large groups, a plain window is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from longshot.operators.keyed import order_keys_for_sort
from longshot.operators.reshape import with_computed
from longshot.session import materialize, rows_per_task

# Maximum number of slice boundaries across all groups, which also bounds every broadcast here.
MAX_CUTS = 8192
# Expected number of sampled boundaries per ``rows_per_task`` rows; groups with fewer are not split.
_MIN_BOUNDARIES = 4

# Index of a split group and of a slice within it; both are null for unsplit groups.
_GROUP, _SLICE = "_group", "_slice"


@dataclass(frozen=True)
class Scan:
    """A cumulative computation (prefix scan) over an ordered group.

    ``within`` computes it over the window of one slice. ``summary`` aggregates a slice, given
    each row's sort key and ``within`` result. ``carried`` aggregates the summaries of the preceding
    slices, and ``combine`` merges that with the ``within`` result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def _rows_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _rows_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_scan(
    aggregate: Callable, combine: Callable, value: Column, backwards: bool
) -> Scan:
    return Scan(
        within=lambda window: aggregate(value).over(_rows_through_current(window)),
        summary=lambda sort_key, local: aggregate(value),
        carried=lambda summary, window: aggregate(summary).over(
            _rows_before_current(window)
        ),
        combine=combine,
        backwards=backwards,
    )


def running_sum(value: Column, backwards: bool = False) -> Scan:
    """Build an inclusive running sum, in reverse order if ``backwards``."""
    return _running_scan(F.sum, lambda a, b: F.coalesce(a + b, a, b), value, backwards)


def running_min(value: Column, backwards: bool = False) -> Scan:
    """Build an inclusive running minimum that ignores nulls, in reverse order if ``backwards``."""
    return _running_scan(F.min, F.least, value, backwards)


def running_max(value: Column, backwards: bool = False) -> Scan:
    """Build an inclusive running maximum that ignores nulls, in reverse order if ``backwards``."""
    return _running_scan(F.max, F.greatest, value, backwards)


def previous(value: Column) -> Scan:
    """Build a scan for the last non-null value before each row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _rows_before_current(window)
        ),
        summary=lambda sort_key, local: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        carried=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _rows_before_current(window)
        ),
        combine=lambda carry, local: F.coalesce(local, carry),
    )


def following(value: Column) -> Scan:
    """Build a scan for the first non-null value after each row."""
    return replace(
        previous(value),
        summary=lambda sort_key, local: F.min_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        backwards=True,
    )


def recent(column: str, count: int) -> Scan:
    """Build a scan that collects the last ``count`` non-null values before each row, latest first."""

    def take_latest(*arrays: Column) -> Column:
        return F.slice(F.concat(*arrays), 1, count)

    def within(window: WindowSpec) -> Column:
        lags = (F.expr(f"lag(`{column}`, {n + 1}) IGNORE NULLS") for n in range(count))
        return F.array_compact(F.array(*(lag.over(window) for lag in lags)))

    def summary(sort_key: Column, local: Column) -> Column:
        return F.max_by(take_latest(F.array_compact(F.array(column)), local), sort_key)

    def carried(tail: Column, window: WindowSpec) -> Column:
        return take_latest(
            F.flatten(
                F.reverse(F.collect_list(tail).over(_rows_before_current(window)))
            )
        )

    def combine(carry: Column, local: Column) -> Column:
        return F.coalesce(take_latest(local, carry), local)

    return Scan(within, summary, carried, combine)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows that support scans. Created by ``ordered_groups``."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @property
    def rows(self) -> DataFrame:
        """The rows, with one column for each scan applied so far."""
        return self._rows.drop(_GROUP, _SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows for subsequent scans."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one new column per scan. All scans in a single call share a shuffle."""
        partition_cols = order_keys_for_sort(self.keys) + (
            [_GROUP, _SLICE] if self.is_cut else []
        )
        df = self._rows.withColumns(
            {
                name: scan.within(_window(partition_cols, self.order, scan.backwards))
                for name, scan in scans.items()
            }
        )
        return replace(self, _rows=self._carry_over(df, scans) if self.is_cut else df)

    def _carry_over(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = (
            df.where(F.isnotnull(_GROUP))
            .groupBy(_GROUP, _SLICE)
            .agg(
                *(
                    scan.summary(sort_key, F.col(name)).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        carry = F.struct(
            *(
                scan.carried(
                    F.col(name), _window([_GROUP], [_SLICE], scan.backwards)
                ).alias(name)
                for name, scan in scans.items()
            )
        )
        carry_by_slice = summaries.select(_GROUP, _SLICE, carry.alias("_carried"))
        combined = {
            name: scan.combine(F.col("_carried")[name], F.col(name))
            for name, scan in scans.items()
        }
        joined = df.join(F.broadcast(carry_by_slice), [_GROUP, _SLICE], "left")
        return joined.withColumns(combined).drop("_carried")


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Group ``df`` by ``keys``, ordering each group by ``order`` ascending with nulls first.

    ``order`` should be unique within a group. The key and order columns are read once to detect
    large groups, so materialize ``df`` first if it is expensive to compute.
    """
    key_exprs = {"_key": F.struct(*keys), "_position": F.struct(*order)}
    keyed = df.withColumns(key_exprs)
    sampled = _sample_boundaries(keyed.select(*key_exprs))
    split_groups = [(*group, index) for index, group in enumerate(sampled.collect())]
    if not split_groups:
        return OrderedGroups(df, keys, order, is_cut=False)

    schema = StructType([*sampled.schema, StructField(_GROUP, IntegerType())])
    lookup = materialize(df.sparkSession.createDataFrame(split_groups, schema))
    max_boundaries = max(len(boundaries) for _, boundaries, _ in split_groups)
    indexed = _assign_slice_index(
        keyed.join(F.broadcast(lookup), "_key", "left"), max_boundaries
    )
    sliced = with_computed(indexed, _slice=F.col("_passed")).select(
        *df.columns, _GROUP, _SLICE
    )
    return OrderedGroups(sliced, keys, order, is_cut=True)


def _window(
    partition_cols: Sequence[str], order: Sequence[str], backwards: bool
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *(map(F.desc, order) if backwards else order)
    )


def _sample_boundaries(places: DataFrame) -> DataFrame:
    """Sample sorted slice boundaries for each large group, at most ``MAX_CUTS`` in total."""
    fraction = min(0.5, _MIN_BOUNDARIES / rows_per_task(places.sparkSession))
    row_hash = F.shiftrightunsigned(F.xxhash64(*places.columns), 1)
    return (
        places.where(row_hash < int(fraction * 2**63))
        .orderBy(row_hash)
        .limit(MAX_CUTS)
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
        .where(F.size("_cuts") >= _MIN_BOUNDARIES)
    )


def _assign_slice_index(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Count the boundaries at or before each row by binary search; null for unsplit groups."""
    df = df.withColumn("_passed", F.when(F.isnotnull("_cuts"), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_idx = F.col("_passed") + 2**bit
        can_advance = F.try_element_at("_cuts", probe_idx) <= F.col("_position")
        df = df.withColumn(
            "_passed", F.when(can_advance, probe_idx).otherwise(F.col("_passed"))
        )
    return df
