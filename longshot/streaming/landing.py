"""Read landing directories as streams and start the queries that consume them."""

import math
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from longshot.schemas import INPUT_TABLES
from longshot.session import run_concurrently, scratch_folder, settings_changed
from longshot.sources.dataset import READ_OPTIONS, Dataset
from longshot.sources.warehouse import STREAMS, Warehouse

# State grows without bound when there is no watermark, so store it on disk, not on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config on start, so two queries must not modify it concurrently.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Landing:
    """Landing directories for incoming files, keyed by table name.

    ``files_per_batch`` limits each table's micro-batch size. With a trigger ``interval`` such as
    '5 minutes', jobs keep running; otherwise they process the available files and stop. Stateful
    jobs keep the shuffle partition count that the session had when they first started.
    """

    spark: SparkSession
    folders: Mapping[str, str]
    files_per_batch: Mapping[str, int] = field(default_factory=dict)
    interval: str | None = None
    file_format: str = "parquet"

    @classmethod
    def of(
        cls,
        dataset: Dataset,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> "Landing":
        """Use the tables of ``dataset`` as sources. Each must be a directory that receives files."""
        file_limits = (
            dict.fromkeys(INPUT_TABLES, files_per_batch) if files_per_batch else {}
        )
        paths = {name: dataset.path(name) for name in INPUT_TABLES}
        return cls(
            dataset.spark, paths, file_limits, interval, file_format=dataset.file_format
        )

    @classmethod
    def replay(cls, dataset: Dataset, *table_names: str, batches: int = 3) -> "Landing":
        """Prepare existing tables for replay in roughly ``batches`` micro-batches.

        A Parquet table with enough files is streamed in place. Any other table is first copied to
        shared scratch space as several files, range-partitioned by sequence number.
        """

        def prepare_source(name: str) -> tuple[str, int]:
            df, path = dataset.table(name), dataset.path(name)
            num_files = len(df.inputFiles())
            num_partitions = max(1, df.rdd.getNumPartitions())
            if num_files < max(batches, 2) or dataset.file_format != "parquet":
                path = scratch_folder(dataset.spark, "landing")
                num_files = batches * num_partitions
                df.repartitionByRange(num_files, df.columns[0]).write.parquet(path)
            return path, math.ceil(num_files / batches)

        paths, file_limits = zip(
            *run_concurrently(*(partial(prepare_source, name) for name in table_names))
        )
        return cls(
            dataset.spark,
            dict(zip(table_names, paths)),
            dict(zip(table_names, file_limits)),
        )

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        # By default Spark ignores a file that is moved in a week after it was written.
        reader = reader.option("maxFileAge", "36500d")
        if name in self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch[name])
        return reader.load(
            self.folders[name], self.file_format, **READ_OPTIONS[self.file_format]
        )

    def start(
        self,
        job_name: str,
        stream_df: DataFrame,
        warehouse: Warehouse,
        process_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of new or updated rows to ``process_batch``.

        The checkpoint is stored in the warehouse under ``job_name``, so a restart resumes the
        query. Any in-flight batch is then processed again.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", warehouse.path(f"{STREAMS}/{job_name}"))
            .foreachBatch(lambda batch_df, _: process_batch(batch_df))
            .trigger(**trigger)
            .start()
        )

    def start_stateful(
        self,
        job_name: str,
        stream_df: DataFrame,
        warehouse: Warehouse,
        process_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Start a streaming aggregation with RocksDB state. Session settings take precedence."""
        with _QUERY_START_LOCK:
            state_config = {
                key: self.spark.conf.get(key, value)
                for key, value in _ROCKSDB_STATE_CONFIG.items()
            }
            with settings_changed(self.spark, state_config):
                return self.start(job_name, stream_df, warehouse, process_batch)
