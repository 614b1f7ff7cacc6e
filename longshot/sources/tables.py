"""Parquet tables with atomic overwrites and merges.

A keyed table is partitioned by a hash of its key. A merge reads only the partitions containing its
keys and rewrites only those in which a row changes. A key always maps to the same partition, so it
stays unique regardless of updates to other columns.
"""

import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longshot.functions.labels import season_start
from longshot.operators.keyed import (
    KeySet,
    key_bytes,
    side_by_side,
    prune_matching_rows,
    without_keys,
)
from longshot.operators.reshape import conform
from longshot.session import empty_frame, estimated_bytes, is_small, materialize
from longshot.sources.files import Folder
from longshot.sources.names import CatalogEntry
from longshot.sources.versions import (
    BUCKET_COLUMN,
    DEFAULT_RETENTION,
    CommitConflictError,
    Result,
    TableVersion,
    VersionedTable,
)

# Target bucket size. At four times this size, the table is fully rewritten with more buckets.
BUCKET_BYTES = 32 * 2**20
MAX_BUCKETS = 2**14
# A merge compacts the partitions it rewrites once they average more than this many files.
MAX_BUCKET_FILES = 16

# For example, bucket 3 of period 2025 has partition ID 202500003.
_BUCKET_IDS_PER_PERIOD = 100_000
# Approximate row size in Parquet, used only to choose the bucket count.
_ROW_BYTES = 40
_CATALOG_LOCK = threading.Lock()

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
# Receives the existing rows matched by a merge and the full table as it will be after the commit.
PreviewCallback = Callable[[DataFrame, DataFrame], None]


def _metadata_columns(schema: StructType) -> list[str]:
    return [name for name in schema.names if name.startswith("_")]


class Table(VersionedTable):
    """A table that is overwritten in full, schema included. It can also read a ``KeyedTable``.

    If ``name`` is given, that catalog entry is updated after every write. Superseded data written
    by this process is deleted on its first write after the ``retention`` period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retention: timedelta = DEFAULT_RETENTION,
        name: CatalogEntry | None = None,
    ):
        super().__init__(spark, path, retention)
        self.name = name

    def read(self) -> DataFrame:
        """Read the current snapshot. Once superseded, it is readable for the retention period."""
        version = self._on_current(lambda version: version)
        if not version.number:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        df = self._scan(version.schema, version.locations(self.folder.path).values())
        return df.drop(*_metadata_columns(version.schema)) if version.buckets else df

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._change(lambda version: self._commit(version, df))

    def give_name(self) -> None:
        """Point the catalog entry to the current version. No-op without an entry or a commit."""

        def sync_catalog(version: TableVersion) -> None:
            if version.number:
                self.name.show(
                    self.folder.qualified, version, _metadata_columns(version.schema)
                )
            if self.version_number() != version.number:
                raise CommitConflictError(self.folder.path)

        if self.name is not None:
            with _CATALOG_LOCK:
                self._on_current(sync_catalog)

    def _change(self, operation: Callable[[TableVersion], Result]) -> Result:
        result = self._on_current(operation)
        self.give_name()
        self._free_quietly()
        return result

    def _scan(self, schema: StructType, paths: Collection[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


def list_table_names(
    folder: Folder, exclude: Collection[str] = (), max_depth: int = 2
) -> Iterator[str]:
    """Yield the relative paths of tables up to ``max_depth`` levels below ``folder``."""
    for name in folder.names():
        if name not in exclude and folder.is_folder(name):
            table = Table(folder.spark, folder.child(name))
            if table.exists():
                yield name
            elif max_depth > 1:
                yield from (
                    f"{name}/{subpath}"
                    for subpath in list_table_names(table.folder, (), max_depth - 1)
                )


@dataclass(frozen=True)
class TableLayout:
    """The schema, primary key and partitioning of a ``KeyedTable``.

    Rows are hashed on ``hashed_by`` (all key columns by default) into at least ``min_buckets``
    buckets. If ``period_column`` is part of the key, each period has its own buckets, so a daily
    merge skips historical partitions; ``period_of`` maps that column to a small, fixed integer range.

    Columns prefixed with '_' are metadata visible only to merges. Partitions are sorted by
    ``clustered_by``, so filtered scans can skip most rows using Parquet statistics.
    """

    schema: StructType
    keys: Sequence[str]
    period_column: str = "season"
    period_of: Callable[[Column], Column] = season_start
    hashed_by: Sequence[str] = ()
    clustered_by: Sequence[str] = ()

    @property
    def min_buckets(self) -> int:
        """The minimum number of buckets per period, or per table if it has no periods."""
        return 1 if self.period_column in self.keys else 8

    def period(self) -> Column:
        """Return each row's period, or 0 if the table has no periods."""
        has_periods = self.period_column in self.keys
        return self.period_of(F.col(self.period_column)) if has_periods else F.lit(0)

    def bucket(self, buckets: int) -> Column:
        """Return each row's partition ID for the given number of hash buckets."""
        hash_columns = (
            F.col(key).cast(self.schema[key].dataType)
            for key in self.hashed_by or self.keys
        )
        bucket_index = F.pmod(F.xxhash64(*hash_columns), F.lit(buckets))
        return (
            self.period().cast("long") * _BUCKET_IDS_PER_PERIOD + bucket_index
        ).alias(BUCKET_COLUMN)

    def buckets_for(self, period_bytes: int) -> int:
        """Return a power-of-two bucket count targeting about ``BUCKET_BYTES`` per bucket."""
        target_buckets = (1 << (period_bytes // BUCKET_BYTES).bit_length()) // 2
        return min(max(target_buckets, self.min_buckets), MAX_BUCKETS)

    def with_bookkeeping(self, df: DataFrame) -> DataFrame:
        """Add any missing metadata columns to ``df`` as nulls."""
        missing_columns = (
            name for name in _metadata_columns(self.schema) if name not in df.columns
        )
        null_columns = {
            name: F.lit(None).cast(self.schema[name].dataType)
            for name in missing_columns
        }
        return df.withColumns(null_columns) if null_columns else df

    def complete(self, df: DataFrame) -> DataFrame:
        """Add missing metadata columns, validate against the schema and apply its column order."""
        return conform(self.with_bookkeeping(df), self.schema)


class KeyedTable(Table):
    """A table with a declared schema and one row per key, updated by merges.

    Until the first write, reads return ``seed`` if given, so an existing table can be adopted
    without copying it first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        seed: DataFrame | None = None,
        retention: timedelta = DEFAULT_RETENTION,
        name: CatalogEntry | None = None,
    ):
        super().__init__(spark, path, retention, name)
        self.layout = layout
        self._seed = seed

    def create(self) -> None:
        """Create the table if missing, empty or from its seed, and update its catalog entry."""

        def create_if_missing(version: TableVersion) -> None:
            if not version.number:
                seed_df = self._rows(version)
                self._write(
                    version, seed_df, self.layout.buckets_for(estimated_bytes(seed_df))
                )

        self._change(create_if_missing)

    def read(self) -> DataFrame:
        """Read the current snapshot without metadata columns."""
        return self._on_current(self._visible)

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Like ``read``, but scan only the partitions that the rows of ``df`` map to.

        If ``df`` lacks a hash column, scan all partitions of its periods.
        """
        layout = self.layout

        def read_partitions(version: TableVersion) -> DataFrame:
            if not version.number:
                return self._visible(version)
            if set(layout.hashed_by or layout.keys) <= set(df.columns):
                return self._visible(
                    version,
                    _count_rows_by_partition(df, layout.bucket(version.buckets)),
                )
            periods = _count_rows_by_partition(df, layout.period())
            partition_ids = [
                bucket
                for bucket in version.copies
                if bucket // _BUCKET_IDS_PER_PERIOD in periods
            ]
            return self._visible(version, partition_ids)

        return self._on_current(read_partitions)

    def extract(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` and materialize the result so it outlives the retention period."""
        return self._on_current(
            lambda version: materialize(transform(self._visible(version)))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.rewrite(lambda _: df)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the table, overwrite it with the result and return the result."""

        def overwrite(version: TableVersion) -> DataFrame:
            df = materialize(transform(self._visible(version)))
            max_period_rows = max(
                _count_rows_by_partition(df, self.layout.period()).values(), default=0
            )
            self._write(
                version, df, self.layout.buckets_for(_ROW_BYTES * max_period_rows)
            )
            return df

        return self._change(overwrite)

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose key is not in the table yet. ``df`` is evaluated several times."""

        def append_new_rows(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return existing_df.unionByName(
                incoming_df.join(existing_df, list(self.layout.keys), "anti")
            )

        self.merge(self.layout.complete(df), append_new_rows, are_stored=True)

    def drop_keys(self, keys: DataFrame) -> None:
        """Delete rows matching ``keys``, which must include the partitioning columns."""
        self.merge(
            keys.distinct(),
            lambda existing_df, deletes_df: existing_df.join(
                deletes_df, keys.columns, "anti"
            ),
        )

    def merge(
        self,
        changes_df: DataFrame,
        combine: MergeFunction,
        before_commit: PreviewCallback | None = None,
        are_stored: bool = False,
        made_from: DataFrame | None = None,
        ignored_columns: Sequence[str] | None = None,
    ) -> None:
        """Merge ``changes_df`` into the table. An existing table is untouched if no row changes.

        ``combine(existing_df, changes_df)`` receives a subset of the existing rows, including all
        that match a change on its available key columns, and returns their replacement.
        ``before_commit`` is called while readers still see the old rows. A missing table is
        created. The changes are read several times, so they are materialized unless ``are_stored``.

        A small new table is written in one pass, with no count to choose its buckets. Spark cannot
        estimate the size of changes produced by a join, so pass their source as ``made_from``.

        Pass ``ignored_columns`` if the changes are full rows and one that differs from the existing
        row only in these columns is a no-op. Such rows are then filtered out before the shuffle.
        """
        layout = self.layout
        source_df = changes_df if made_from is None else made_from
        changes_df = layout.with_bookkeeping(changes_df)
        materialize_changes = cache(
            lambda: changes_df if are_stored else materialize(changes_df)
        )

        def run_merge(version: TableVersion) -> None:
            if version.number and ignored_columns is not None:
                pruned_df = self._news(version, materialize_changes(), ignored_columns)
                self._merge(version, pruned_df, combine, before_commit)
            elif (
                version.number
                or before_commit
                or not all(map(is_small, (source_df, self._rows(version))))
            ):
                self._merge(version, materialize_changes(), combine, before_commit)
            else:
                self._write(
                    version,
                    combine(self._rows(version), changes_df),
                    layout.min_buckets,
                )

        self._change(run_merge)

    def _news(
        self, version: TableVersion, df: DataFrame, ignored_columns: Sequence[str]
    ) -> DataFrame:
        """Filter out most unchanged rows, unless ``df`` is small relative to the existing data."""
        partition_counts = _count_rows_by_partition(
            df, self.layout.bucket(max(version.buckets, 1))
        )
        existing_df = self._rows(version, partition_counts)
        if 4 * sum(partition_counts.values()) <= existing_df.count():
            return df
        return prune_matching_rows(df, existing_df, self.layout.keys, ignored_columns)[
            0
        ]

    def _merge(
        self,
        version: TableVersion,
        changes_df: DataFrame,
        combine: MergeFunction,
        before_commit: PreviewCallback | None,
    ) -> None:
        layout = self.layout
        buckets = max(version.buckets, 1)
        partition_counts = _count_rows_by_partition(changes_df, layout.bucket(buckets))
        if version.number and not partition_counts:
            return
        keys_df = changes_df.select(
            *(key for key in layout.keys if key in changes_df.columns)
        )
        change_keys = KeySet(keys_df, sum(partition_counts.values()))
        existing_df = self._rows(version, partition_counts)
        matched_df = change_keys.matching(existing_df)
        merged_df = layout.complete(combine(matched_df, changes_df))
        if version.number:
            # Rows may be redelivered unchanged, so materialize only those that differ.
            diff_df = materialize(self._differences(matched_df, merged_df))
            key_bytes_by_partition = _count_rows_by_partition(
                diff_df, layout.bucket(buckets), key_bytes(layout.keys)
            )
            if not key_bytes_by_partition:
                return
            merged_df, keys_df = (
                layout.complete(diff_df.where("stays")),
                diff_df[[*layout.keys]],
            )
            exclude_changed_keys = partial(
                without_keys, keys=keys_df, n_bytes=sum(key_bytes_by_partition.values())
            )

        def build_full_table() -> DataFrame:
            unchanged_dfs = (
                exclude_changed_keys(existing_df)
                if version.number
                else [change_keys.others(existing_df)]
            )
            df = reduce(DataFrame.union, unchanged_dfs, merged_df)
            other_partitions = version.copies.keys() - partition_counts
            return (
                df.union(self._rows(version, other_partitions))
                if other_partitions
                else df
            )

        if before_commit:
            before_commit(matched_df, build_full_table())
        avg_existing_bytes = estimated_bytes(existing_df) // max(
            len(partition_counts), 1
        )
        max_incoming_bytes = _ROW_BYTES * max(partition_counts.values(), default=0)
        target_buckets = layout.buckets_for(
            buckets * max(avg_existing_bytes, max_incoming_bytes)
        )
        if target_buckets >= 4 * version.buckets:
            self._write(version, build_full_table(), target_buckets)
            return
        affected_df = self._rows(version, key_bytes_by_partition)
        unshuffled_df, shuffled_df = exclude_changed_keys(affected_df)
        if _needs_compaction(affected_df, len(key_bytes_by_partition)):
            self._write(
                version,
                merged_df.union(shuffled_df).union(unshuffled_df),
                buckets,
                key_bytes_by_partition,
            )
        else:
            self._write(
                version,
                merged_df.union(shuffled_df),
                buckets,
                key_bytes_by_partition,
                unshuffled_df,
            )

    def _differences(self, matched_df: DataFrame, merged_df: DataFrame) -> DataFrame:
        """Return inserted, updated and deleted keys with their new values (deletes: ``stays`` is false)."""
        old = F.col("old")
        new = F.col("new")
        keys = self.layout.keys
        diff_df = side_by_side(matched_df, merged_df, keys).where(~old.eqNullSafe(new))
        return diff_df.select(*keys, "new.*", new.isNotNull().alias("stays"))

    def _rows(
        self, version: TableVersion, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), or the entire seed before the first write."""
        if not version.number and self._seed is not None:
            return self.layout.complete(self._seed)
        locations = version.locations(self.folder.path)
        selected_ids = (
            locations.keys()
            if partition_ids is None
            else sorted(locations.keys() & partition_ids)
        )
        return self._scan(
            self.layout.schema, [locations[bucket] for bucket in selected_ids]
        )

    def _visible(
        self, version: TableVersion, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        return self._rows(version, partition_ids).drop(
            *_metadata_columns(self.layout.schema)
        )

    def _write(
        self,
        base_version: TableVersion,
        df: DataFrame,
        buckets: int,
        partition_ids: Collection[int] | None = None,
        unshuffled_df: DataFrame | None = None,
    ) -> None:
        """Commit ``df`` plus ``unshuffled_df``, which is read by partition and needs no shuffle."""

        def assign_buckets(input_df: DataFrame) -> DataFrame:
            input_df = self.layout.complete(input_df).select(
                "*", self.layout.bucket(buckets)
            )
            if partition_ids is None:
                return input_df
            return input_df.where(
                f"{BUCKET_COLUMN} IN ({', '.join(map(str, partition_ids))})"
            )

        # Rebalancing writes one file per small partition and splits large ones across tasks.
        output_df = assign_buckets(df).hint("rebalance", BUCKET_COLUMN)
        if unshuffled_df is not None:
            output_df = output_df.union(assign_buckets(unshuffled_df))
        sorted_df = output_df.sortWithinPartitions(
            BUCKET_COLUMN, *self.layout.clustered_by
        )
        self._commit(base_version, sorted_df, buckets, partition_ids)


def _needs_compaction(scan_df: DataFrame, num_partitions: int) -> bool:
    """Return whether the partitions are too small to justify another file, or have too many files."""
    is_undersized = estimated_bytes(scan_df) < num_partitions * BUCKET_BYTES // 64
    return (
        is_undersized or len(scan_df.inputFiles()) > num_partitions * MAX_BUCKET_FILES
    )


def _count_rows_by_partition(
    df: DataFrame, partition_expr: Column, weight: Column | int = 1
) -> dict[int, int]:
    return dict(
        df.groupBy(partition_expr.alias(BUCKET_COLUMN))
        .agg(F.sum(F.lit(weight)))
        .collect()
    )
