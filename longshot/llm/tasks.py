"""Utilities for running vectorised code over a DataFrame in size-bounded Arrow blocks."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**20
BLOCK_ROWS = 4096
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few blocks, unless the session already configures a size.

    Each task holds several off-heap copies of a batch, so Spark's default costs an executor
    hundreds of megabytes. This setting does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 3 * BLOCK_BYTES)


class WorkerCache:
    """An object built lazily once per Python worker and reused across the tasks of a job.

    ``source`` is broadcast, so it must be plain data of bounded size.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., Any], *source: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["source"])
        return state["built"]


def bounded_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices that each cost at most ``budget``, excluding their last row."""
    preceding_costs = np.cumsum(costs, dtype=np.int64) - costs
    starts = np.flatnonzero(np.diff(preceding_costs // budget, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(costs)]))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks of at most ``BLOCK_ROWS`` whole rows and about ``BLOCK_BYTES`` of text."""
    text_types = (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())
    for batch in batches:
        costs = np.full(batch.num_rows, BLOCK_BYTES // BLOCK_ROWS)
        for column in batch.columns:
            if column.type in text_types:
                costs += pc.binary_length(column).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in bounded_slices(costs, BLOCK_BYTES)
        )


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each block and return a DataFrame with the schema ``schema_ddl``.

    Output columns that ``func`` does not return are passed through from the input block.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            output = func(block)
            arrays = [
                output[name] if name in output else block[name]
                for name in arrow_schema.names
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # Workers are reused, so their memory pools would otherwise retain the peak allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(map_partition, schema)
