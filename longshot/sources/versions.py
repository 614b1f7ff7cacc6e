"""Atomic commits to partitioned Parquet tables, with optimistic concurrency control.

Spark cannot overwrite files it is reading, and an interrupted overwrite loses data. Changed
partitions are therefore written to a hidden staging directory, then renamed to the next version::

    odds/v00000001/_bucket=0/    superseded
    odds/v00000001/_bucket=1/    current
    odds/v00000002/_bucket=0/    current

Readers use the latest version of each partition. On a file system with atomic renames, only one
writer can commit a given version number; the others retry on top of that commit.
"""

import json
import logging
import re
import time
import uuid
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from longshot.retries import retry_with_backoff
from longshot.sources.files import Folder

BUCKET_COLUMN = "_bucket"
# How long a snapshot stays readable after a later write supersedes it.
DEFAULT_RETENTION = timedelta(hours=6)
# One writer succeeds in each conflict, so at least this many concurrent writers can all commit.
MAX_ATTEMPTS = 200

_METADATA_FILE = "_about.json"
_VERSION = re.compile(r"v(\d+)")
_UNFINISHED = re.compile(r"\.v(\d+)-[0-9a-f]{32}")
# Write IDs (staging directory names) committed by this process, by table. It deletes no others.
_WRITTEN: dict[str, set[str]] = defaultdict(set)

Result = TypeVar("Result")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version number 0 means the table does not exist.

    ``since`` is the version of the last full write. ``buckets`` is the number of hash buckets, or
    0 if unpartitioned. ``copies`` maps each partition to the version that holds its data.
    """

    number: int = 0
    since: int = 0
    buckets: int = 0
    schema: StructType | None = None
    copies: Mapping[int, int] = field(default_factory=dict)

    def locations(self, table_path: str) -> dict[int, str]:
        """Return the path of each partition. An unpartitioned table is treated as partition 0."""
        if self.number and not self.buckets:
            return {0: f"{table_path}/{_name(self.number)}"}
        bucket_versions = sorted(self.copies.items())
        return {
            bucket: f"{table_path}/{_name(number)}/{BUCKET_COLUMN}={bucket}"
            for bucket, number in bucket_versions
        }


class CommitConflictError(Exception):
    """Another writer has committed first."""


def _name(number: int) -> str:
    return f"v{number:08d}"


class VersionedTable:
    """Base class implementing the versioned directory layout shared by all tables."""

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = DEFAULT_RETENTION
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.retention = retention

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version_number() > 0

    def version_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(self._numbers(), default=0)

    def current_folders(self) -> list[str]:
        """Return the current snapshot's Parquet directories, which other engines can read."""
        return self._on_current(
            lambda version: [*version.locations(self.folder.path).values()]
        )

    def superseded(self, min_age: timedelta | None = None) -> list[str]:
        """List directories superseded at least ``min_age`` ago (default: the retention period).

        Readers that started within that period cannot need them. Includes staging directories
        left by killed processes, once a retry has committed.
        """
        return list(map(self.folder.child, self._superseded(min_age)))

    def free(self, min_age: timedelta | None = None) -> list[str]:
        """Delete the ``superseded`` directories written by this process and return their paths."""
        own_write_ids = _WRITTEN[self.folder.path]
        deleted_paths = []
        for path in self._superseded(min_age):
            version_match = _VERSION.match(path)
            if (
                version_match
                and (write_id := self._about(int(version_match[1]))["write"])
                in own_write_ids
            ):
                self.folder.remove(path)
                deleted_paths.append(self.folder.child(path))
                if path == version_match[0]:
                    own_write_ids.discard(write_id)
        return deleted_paths

    def _numbers(self) -> list[int]:
        version_matches = filter(None, map(_VERSION.fullmatch, self.folder.names()))
        return sorted(int(match[1]) for match in version_matches)

    def _about(self, number: int) -> dict:
        return json.loads(self.folder.read_text(_name(number), _METADATA_FILE))

    def _buckets_in(self, directory: str) -> set[int]:
        partition_specs = (name.partition("=") for name in self.folder.names(directory))
        return {
            int(value)
            for column, _, value in partition_specs
            if column == BUCKET_COLUMN
        }

    def _version(self, version_numbers: list[int]) -> TableVersion:
        """Build the snapshot as of the last version in ``version_numbers``."""
        if not version_numbers:
            return TableVersion()
        metadata = self._about(version_numbers[-1])
        bucket_versions = {}
        for number in version_numbers:
            if metadata["buckets"] and number >= metadata["since"]:
                bucket_versions |= dict.fromkeys(
                    self._buckets_in(_name(number)), number
                )
        schema = StructType.fromJson(metadata["schema"])
        return TableVersion(
            version_numbers[-1],
            metadata["since"],
            metadata["buckets"],
            schema,
            bucket_versions,
        )

    def _superseded(self, min_age: timedelta | None) -> list[str]:
        cutoff = (
            time.time()
            - (self.retention if min_age is None else min_age).total_seconds()
        )
        version_numbers = self._numbers()
        old_versions = version_numbers[
            : bisect_right(
                version_numbers, cutoff, key=lambda n: self._about(n)["time"]
            )
        ]
        cutoff_version = self._version(old_versions)
        paths = []
        for number in old_versions[:-1]:
            buckets = self._buckets_in(_name(number))
            stale_buckets = sorted(
                bucket
                for bucket in buckets
                if cutoff_version.copies.get(bucket) != number
            )
            if len(stale_buckets) == len(buckets):
                paths.append(_name(number))
            else:
                paths += [
                    f"{_name(number)}/{BUCKET_COLUMN}={bucket}"
                    for bucket in stale_buckets
                ]
        staging_matches = filter(None, map(_UNFINISHED.fullmatch, self.folder.names()))
        return paths + [
            match[0]
            for match in staging_matches
            if int(match[1]) <= cutoff_version.number
        ]

    def _on_current(self, operation: Callable[[TableVersion], Result]) -> Result:
        """Run ``operation`` on the current version, retrying on commit conflicts."""

        def run_attempt() -> Result:
            version_numbers = self._numbers()
            latest_number = max(version_numbers, default=0)
            try:
                version = self._version(version_numbers)
                if self.version_number() == latest_number:
                    return operation(version)
            except Exception:
                # After a concurrent commit, the files being read may have been deleted.
                if self.version_number() == latest_number:
                    raise
            raise CommitConflictError(self.folder.path)

        return retry_with_backoff(run_attempt, MAX_ATTEMPTS, CommitConflictError)

    def _commit(
        self,
        base_version: TableVersion,
        df: DataFrame,
        buckets: int = 0,
        partition_ids: Collection[int] | None = None,
    ) -> None:
        """Commit ``df`` on top of ``base_version``, replacing the table or only ``partition_ids``."""
        version_dir = _name(base_version.number + 1)
        staging_dir = f".{version_dir}-{uuid.uuid4().hex}"
        metadata = {
            "write": staging_dir,
            "since": (
                base_version.number + 1 if partition_ids is None else base_version.since
            ),
            "buckets": buckets,
            "schema": (df.drop(BUCKET_COLUMN) if buckets else df).schema.jsonValue(),
        }
        try:
            df.write.parquet(
                self.folder.child(staging_dir),
                partitionBy=BUCKET_COLUMN if buckets else None,
            )
            for empty_bucket in (
                set(partition_ids) - self._buckets_in(staging_dir)
                if partition_ids
                else ()
            ):
                self.folder.make_folder(staging_dir, f"{BUCKET_COLUMN}={empty_bucket}")
            self.folder.write_text(
                json.dumps(metadata | {"time": time.time()}),
                staging_dir,
                _METADATA_FILE,
            )
            renamed = (
                self.version_number() == base_version.number
                and self.folder.rename(staging_dir, version_dir)
            )
            # If the destination already exists, Hadoop moves the source directory inside it.
            if not renamed or self.folder.has(version_dir, staging_dir):
                self.folder.remove(version_dir, staging_dir)
                raise OSError(f"cannot add a version to {self.folder.path}")
        except BaseException:
            self.folder.remove(staging_dir)
            raise
        _WRITTEN[self.folder.path].add(staging_dir)

    def _free_quietly(self) -> None:
        try:
            self.free()
        except Py4JJavaError as error:
            log.warning(
                "old copies stay until the next write: %s", error.java_exception
            )
