"""Tests for versioned tables, the shared checkpoint directory and concurrent execution."""

from collections import defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from longshot import retries
from longshot.operators import keyed
from longshot.operators.keyed import replace_keys
from longshot.schemas import INT, TEXT, struct_of
from longshot.session import CHECKPOINT_DIR, run_concurrently, shared_folder
from longshot.sources import tables, versions
from longshot.sources.files import Folder
from longshot.sources.tables import KeyedTable, TableLayout, Table
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import frame_of

STORED_ROWS = [
    ("a", "2023-2024", 1),
    ("b", "2024-2025", 1),
    ("c", "2025-2026", 1),
    ("d", "", 1),
]
LAYOUT = TableLayout(struct_of(id=TEXT, season=TEXT, value=INT), ["id"])
upsert_by_id = partial(replace_keys, keys=["id"])


@pytest.fixture
def rows(spark):
    return partial(frame_of, spark, "id string, season string, value int")


@pytest.fixture
def table(spark, tmp_path, rows):
    return KeyedTable(spark, str(tmp_path / "a table"), LAYOUT, seed=rows(STORED_ROWS))


def list_parquet_dirs(table):
    return {str(file.parent) for file in Path(table.folder.path).rglob("*.parquet")}


def generate_rows(spark, count):
    return spark.range(count).selectExpr(
        "string(id) id", "'2025-2026' season", "1 value"
    )


def test_seeded_table_is_written_only_when_created_or_changed(table):
    assert not table.exists() and collect_sorted_tuples(table.read()) == STORED_ROWS
    table.create()
    table.create()
    assert (
        table.version_number() == 1
        and collect_sorted_tuples(table.read()) == STORED_ROWS
    )


@pytest.mark.parametrize("broadcast_keys", [0, keyed.MAX_BROADCAST_KEYS])
def test_key_stays_unique_when_season_changes(
    table, rows, monkeypatch, large_tables, broadcast_keys
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", broadcast_keys)
    table.create()
    dirs_before = set(table.current_folders())
    snapshot_df = table.read()
    table.merge(rows([("b", "2025-2026", 2)]), upsert_by_id)
    assert collect_sorted_tuples(table.read()) == [
        STORED_ROWS[0],
        ("b", "2025-2026", 2),
        *STORED_ROWS[2:],
    ]
    assert len(dirs_before - {*table.current_folders()}) == 1
    assert collect_sorted_tuples(snapshot_df) == STORED_ROWS
    partition_df = table.read_parts_of(rows(STORED_ROWS[:1]))
    assert (
        STORED_ROWS[0] in collect_sorted_tuples(partition_df)
        and len(partition_df.inputFiles()) == 1
    )


def test_merge_rewrites_only_changed_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), LAYOUT, seed=generate_rows(spark, 50_000))
    table.create()
    dirs_before = set(table.current_folders())
    source_df = generate_rows(spark, 50_000).withColumn(
        "value", F.when(F.col("id") == "777", 2).otherwise(1)
    )
    for _ in range(2):
        table.merge(source_df, upsert_by_id)

    (new_dir,) = set(table.current_folders()) - dirs_before
    assert table.version_number() == 2 and len(dirs_before) == LAYOUT.min_buckets
    assert pq.read_table(new_dir).num_rows < 1.1 * 50_000 / LAYOUT.min_buckets
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(source_df)


@pytest.mark.parametrize("broadcast_bytes", [0, keyed.MAX_BROADCAST_BYTES])
def test_full_reload_materializes_only_changed_rows(
    spark, tmp_path, rows, monkeypatch, broadcast_bytes
):
    table = KeyedTable(spark, str(tmp_path), LAYOUT, seed=generate_rows(spark, 1000))
    table.create()
    materialized_dfs = []
    materialize = tables.materialize

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(tables, "materialize", spy_materialize)
    source_df = upsert_by_id(
        generate_rows(spark, 1000), rows([("777", "2025-2026", None), ("new", "", 1)])
    )
    table.merge(source_df, upsert_by_id, are_stored=True)
    assert [collect_sorted_tuples(df, "id") for df in materialized_dfs] == [
        [("777",), ("new",)]
    ]
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(source_df)


def test_keys_with_colliding_hashes_are_updated_independently(spark, tmp_path, rows):
    # Spark's hash skips nulls, so these two keys collide.
    colliding_rows = [("a", None, 1), (None, "a", 1)]
    layout = TableLayout(LAYOUT.schema, ["id", "season"], period_column="none")
    table = KeyedTable(spark, str(tmp_path), layout, seed=rows(colliding_rows))
    table.create()

    def upsert(target_df, updates_df):
        return keyed.join_lookup(target_df, updates_df, layout.keys, "anti").union(
            updates_df
        )

    table.merge(rows([("a", None, 2)]), upsert)
    assert set(collect_sorted_tuples(table.read())) == {
        ("a", None, 2),
        colliding_rows[1],
    }


def test_merge_prunes_partitions_by_key(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), LAYOUT, seed=generate_rows(spark, 1000))
    table.create()
    source_df = rows([("777", "1999-2000", 2)])
    (target_file,) = table.read_parts_of(source_df).inputFiles()
    for file in tmp_path.rglob("*.parquet"):
        if not target_file.endswith(str(file.relative_to(tmp_path))):
            file.write_text("deliberately corrupted for the test")
    table.merge(source_df, upsert_by_id)
    assert ("777", "1999-2000", 2) in collect_sorted_tuples(
        table.read_parts_of(source_df)
    )


def test_merge_skips_other_periods_when_key_includes_period(spark, tmp_path, rows):
    layout = TableLayout(LAYOUT.schema, ["season", "id"])
    table = KeyedTable(spark, str(tmp_path), layout, seed=rows(STORED_ROWS))
    table.create()
    table.drop_keys(rows(STORED_ROWS[2:3]).drop("value"))
    assert collect_sorted_tuples(table.read()) == [*STORED_ROWS[:2], STORED_ROWS[3]]
    assert [path for path in table.current_folders() if "/v00000002/" in path] == [
        f"{tmp_path}/v00000002/_bucket=202500000"
    ]
    assert (
        collect_sorted_tuples(
            table.read_parts_of(rows(STORED_ROWS[:1]).select("season"))
        )
        == STORED_ROWS[:1]
    )


def test_bucket_count_grows_with_table_size(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 2000)
    table.create()
    table.merge(generate_rows(spark, 2000), upsert_by_id)
    assert len(table.current_folders()) == 32
    table.merge(generate_rows(spark, 1).withColumn("value", F.lit(2)), upsert_by_id)
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        (1, 2003),
        (2, 1),
    ]


def test_buckets_are_sized_for_largest_period(
    spark, tmp_path, monkeypatch, large_tables
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 10_000)
    year_expr = "if(id < 20, 2000 + id, 2025)"
    skewed_df = spark.range(2020).selectExpr(
        "string(id) id", f"string({year_expr}) season", "1 value"
    )
    table = KeyedTable(
        spark, str(tmp_path), TableLayout(LAYOUT.schema, ["season", "id"])
    )
    table.merge(skewed_df, upsert_by_id)
    assert (
        max(pq.read_table(folder).num_rows for folder in table.current_folders()) < 300
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(skewed_df)


def test_large_merge_passes_only_matched_rows_to_combine(table, rows, large_tables):
    def combine(target_df, updates_df):
        assert collect_sorted_tuples(target_df, "id") == [("b",)]
        return upsert_by_id(target_df, updates_df)

    for value in (2, 3):
        table.merge(rows([("b", "2025-2026", value)]), combine)
    assert collect_sorted_tuples(table.read()) == [
        STORED_ROWS[0],
        ("b", "2025-2026", 3),
        *STORED_ROWS[2:],
    ]


@pytest.mark.parametrize("size, copies", [(1, 0), (10**9, 1)])
def test_first_merge_is_materialized_only_when_large(
    spark, table, rows, monkeypatch, size, copies
):
    materialized_dfs = []
    monkeypatch.setattr(
        tables, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    table.merge(
        rows([("b", "2025-2026", 2)]), upsert_by_id, made_from=spark.range(size)
    )
    assert collect_sorted_tuples(table.read()) == [
        STORED_ROWS[0],
        ("b", "2025-2026", 2),
        *STORED_ROWS[2:],
    ]
    assert len(materialized_dfs) == copies


def test_empty_merge_is_noop(table, rows):
    table.create()
    table.merge(rows([]), upsert_by_id)
    assert table.version_number() == 1


def test_failed_write_rolls_back_and_can_be_retried(table, rows):
    def fail_during_write(target_df, updates_df):
        return upsert_by_id(target_df, updates_df).withColumn(
            "value", F.raise_error("stopped").cast("int")
        )

    def fail_before_commit(replaced_df, new_df):
        assert collect_sorted_tuples(replaced_df, "value") == [(1,)]
        assert collect_sorted_tuples(new_df, "value") == [(1,), (1,), (1,), (2,)]
        assert collect_sorted_tuples(table.read()) == STORED_ROWS
        raise InterruptedError

    table.create()
    source_df = rows([("c", "2025-2026", 2)])
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(source_df, fail_during_write)
    with pytest.raises(InterruptedError):
        table.merge(source_df, upsert_by_id, fail_before_commit)
    assert collect_sorted_tuples(table.read()) == STORED_ROWS and list_parquet_dirs(
        table
    ) == {*table.current_folders()}
    table.merge(source_df, upsert_by_id)
    assert collect_sorted_tuples(table.read(), "value") == [(1,), (1,), (1,), (2,)]


@pytest.mark.parametrize("moment", ["write_text", "rename"])
def test_merge_retries_after_write_conflict(table, rows, monkeypatch, moment):
    def inject_conflicting_write(*args):
        monkeypatch.undo()
        table.merge(
            rows([("c", "2025-2026", 3), ("other", "2025-2026", 3)]), upsert_by_id
        )
        return getattr(Folder, moment)(*args)

    def sum_values(target_df, updates_df):
        grouped = target_df.union(updates_df).groupBy("id", "season")
        return grouped.agg(F.sum("value").cast("int").alias("value"))

    table.create()
    monkeypatch.setattr(Folder, moment, inject_conflicting_write)
    table.merge(rows([("c", "2025-2026", 10)]), sum_values)
    assert dict(collect_sorted_tuples(table.read(), "id", "value")) == dict(
        a=1, b=1, c=13, d=1, other=3
    )
    assert len(table.folder.names()) == 3 and not list(
        Path(table.folder.path).rglob(".v*")
    )


def test_concurrent_writers_do_not_lose_rows(spark, tmp_path, rows):
    def upsert_row(row):
        KeyedTable(spark, str(tmp_path), LAYOUT).merge(rows([row]), upsert_by_id)

    run_concurrently(*(partial(upsert_row, row) for row in STORED_ROWS))
    assert (
        collect_sorted_tuples(KeyedTable(spark, str(tmp_path), LAYOUT).read())
        == STORED_ROWS
    )


def test_process_deletes_own_stale_versions_and_only_lists_those_of_other_processes(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), retention=timedelta())
    table.replace(spark.range(1, numPartitions=1))
    (first_version_dir,) = table.current_folders()
    orphaned_dir = tmp_path / f".v00000002-{'0' * 32}"
    orphaned_dir.mkdir()
    assert table.superseded() == []
    monkeypatch.setattr(versions, "_WRITTEN", defaultdict(set))
    for batch in range(1, 15):
        table.replace(spark.range(batch, numPartitions=1))
        assert table.superseded() == [first_version_dir, str(orphaned_dir)]
    assert table.read().count() == 14 and len(list_parquet_dirs(table)) == 2


def test_repeated_merges_preserve_rows_without_accumulating_files(table, rows):
    table.retention = timedelta()
    new_rows = [(f"new {i}", "2025-2026", i) for i in range(6)]
    for row in new_rows:
        table.merge(rows([row]), upsert_by_id)
    assert collect_sorted_tuples(table.read()) == STORED_ROWS + new_rows
    assert list_parquet_dirs(table) == {*table.current_folders()}
    assert len(table.read().inputFiles()) == len(table.current_folders())


def test_retries_back_off_and_stop_at_max_attempts(monkeypatch):
    delays = []
    monkeypatch.setattr(retries, "time", SimpleNamespace(sleep=delays.append))
    with pytest.raises(ZeroDivisionError):
        retries.retry_with_backoff(lambda: 1 / 0, 5)
    with pytest.raises(ZeroDivisionError):
        retries.retry_with_backoff(lambda: 1 / 0, 5, KeyError)
    assert len(delays) == 4 and delays == sorted(delays)


def test_replace_overwrites_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame_of(spark, "old int", [(1,)]))
    table.replace(frame_of(spark, "new string", []))
    assert table.read().columns == ["new"] and table.read().isEmpty()


def test_insert_new_and_drop_keys_are_idempotent(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), LAYOUT)
    for batch in (
        STORED_ROWS[:2],
        STORED_ROWS[1:3],
        STORED_ROWS,
        [(id_, "", 0) for id_, *_ in STORED_ROWS],
    ):
        table.insert_new(rows(batch))
    assert (
        collect_sorted_tuples(table.read()) == STORED_ROWS
        and table.version_number() == 3
    )
    for _ in range(2):
        table.drop_keys(rows(STORED_ROWS[1:]).select("id"))
    assert (
        table.version_number() == 4
        and collect_sorted_tuples(table.read()) == STORED_ROWS[:1]
    )


def make_fake_session(master, **settings):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_requires_checkpoint_dir():
    assert (
        shared_folder(make_fake_session("yarn", **{CHECKPOINT_DIR: "hdfs:///work/"}))
        == "hdfs:///work"
    )
    for master in ("yarn", "local[2]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
            shared_folder(make_fake_session(master))


def test_concurrent_steps_all_finish_before_a_failure_is_raised(spark):
    results = []
    assert run_concurrently(lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: results.append(spark.range(3).count()))
    assert results == [3]
