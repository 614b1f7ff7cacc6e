"""Spark session setup and helpers for configuration, checkpointing and concurrent actions."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROWS_PER_TASK = "spark.longshot.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000
ENTRIES_PER_TASK = "spark.longshot.entriesPerTask"
DEFAULT_ENTRIES_PER_TASK = 1_000_000
ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"
_SMALL_BYTES = 16 * 2**20

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep the last value of a duplicate JSON key; otherwise Spark rejects the document.
    ALLOW_DUPLICATE_JSON_KEYS: "true",
    # A landed row can reach 1 MB, so the default batch size of 4,096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Redact the decryption key, a 32-byte literal, from printed query plans.
    "spark.sql.redaction.string.regex": "0x[0-9A-F]{64}|X'[0-9A-F]{64}'",
    # Micro-batches and loops reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site triples the cost of building an expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overlaid with ``settings``."""
    builder = SparkSession.builder.appName("longshot")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure an existing session to keep the last value of a duplicate JSON key.

    Spark has no per-expression option for this and treats such documents as malformed by default.
    """
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS, "true")


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def entries_per_task(spark: SparkSession) -> int:
    """The size above which a sparse matrix is solved over the cluster rather than in a task.

    It is larger than ``rows_per_task`` because the cluster pays for a shuffle in every step.
    """
    return int(spark.conf.get(ENTRIES_PER_TASK, str(DEFAULT_ENTRIES_PER_TASK)))


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which all executors can access.

    It must be configured through ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/longshot-{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_iteration(frame: DataFrame) -> DataFrame:
    """Materialize the state of an iterative self-join by writing it to Parquet and reading it back.

    A checkpoint inherits its plan's size estimate, which each self-join squares until planning
    takes longer than execution. Reading from Parquet resets the estimate to the actual size.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, but far too high after a join."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(frame: DataFrame) -> bool:
    """Return whether the estimated size makes a shuffle cheaper than running an extra job."""
    return estimated_bytes(frame) <= _SMALL_BYTES


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure in argument order, if any.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
