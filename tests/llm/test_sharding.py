"""Tests for histogram-sort sharding against the cumulative sizes of a sorted list."""

import random
import re
import zlib
from collections import Counter
from itertools import accumulate
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from longshot.llm import queries, sharding
from tests.llm.support import (
    sorted_rows,
    documents,
    create_df,
    edge_case_rows,
    get_physical_plan,
    records,
    read_table_rows,
    with_conflicting_columns,
)


def validate_and_sort_shards(sharded_df, n_shards, tolerance=0.001):
    """Assert that slots are contiguous and shards are balanced, then return rows sorted by shard and slot."""
    rows = sorted(records(sharded_df), key=lambda row: (row["shard"], row["slot"]))
    counts = Counter(row["shard"] for row in rows)
    assert [(row["shard"], row["slot"]) for row in rows] == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    cumulative_sizes = [0, *accumulate(row["size"] for row in rows)]
    target_size = cumulative_sizes[-1] / n_shards
    for shard, boundary in enumerate(
        accumulate(counts[shard] for shard in range(n_shards)), 1
    ):
        min_error = min(abs(size - shard * target_size) for size in cumulative_sizes)
        assert (
            abs(cumulative_sizes[boundary] - shard * target_size)
            <= max(tolerance * target_size, min_error) + 1e-6
        )
    return rows


@pytest.mark.parametrize(
    ("tolerance", "task_bytes"), [(0, 2**30), (0.05, 2**30), (0, 5000)]
)
def test_handles_extreme_dense_and_skewed_keys(spark, tolerance, task_bytes):
    rng = random.Random(0)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-500, 1500),
        *(rng.getrandbits(62) for _ in range(500)),
    ]
    sources = ["hot"] * 6 + ["", "h", "hot!", "é", None]
    rows = [(rng.choice(sources), n, int(rng.paretovariate(2) * 50)) for n in ids]
    df = create_df(spark, rows, "source string, id long, bytes long")
    keys, size = ["source", "id"], F.col("bytes")
    result = sharding.assign_shards(df, 7, keys, size, tolerance, task_bytes)
    actual = list(
        map(itemgetter(*keys, "size"), validate_and_sort_shards(result, 7, tolerance))
    )
    assert actual == sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )


@pytest.mark.parametrize("n_shards", [1, 40])
def test_handles_edge_case_rows(spark, n_shards):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result = sharding.assign_shards(docs, n_shards)
    rows = validate_and_sort_shards(result, n_shards, tolerance=0.1)
    assert all(row["size"] == len((row["text"] or "").encode()) + 16 for row in rows)
    assert len({row["shard"] for row in rows if row["doc_id"] == 50}) == 1
    overwritten_columns = ("size", "shard", "slot")
    assert sorted_rows(result.drop(*overwritten_columns)) == sorted_rows(
        docs.drop(*overwritten_columns)
    )


def test_handles_empty_table_and_null_sizes(spark):
    assert sharding.assign_shards(documents(spark, []), 40).count() == 0
    null_size_df = sharding.assign_shards(
        documents(spark, ["a", "b"]), 3, size=F.lit(None)
    )
    assert len(validate_and_sort_shards(null_size_df, 3)) == 2


@pytest.mark.parametrize(("task_bytes", "n_tasks"), [(2**30, 10), (1000, 20)])
def test_each_range_is_sorted_in_separate_partition(spark, task_bytes, n_tasks):
    docs = documents(spark, [(n, "text") for n in range(1000)])
    result = sharding.assign_shards(docs, 10, task_bytes=task_bytes)
    rows = records(result.withColumn("task", F.spark_partition_id()))
    assert Counter(row["task"] for row in rows) == dict.fromkeys(
        range(n_tasks), 1000 // n_tasks
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    docs = documents(spark, [(n, "text") for n in range(99, -1, -1)])
    sharding.write_shards(sharding.assign_shards(docs, 4), str(tmp_path / "out"))
    shard_df = spark.read.parquet(str(tmp_path / "out" / "shard=2"))
    assert [row.doc_id for row in shard_df.collect()] == list(range(50, 75))


def test_query_balances_bytes_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    result = queries.histogram_shards(spark, sample_dir)
    assert get_physical_plan(result).count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int>"
    )
    actual = [
        tuple(row.values())[:4]
        for row in validate_and_sort_shards(result, queries.N_SHARDS)
    ]
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    assert sorted_rows(actual) == sorted_rows(
        [(n, len(t) + 16, zlib.crc32(t), "bytes") for n, t in texts.items()]
    )
