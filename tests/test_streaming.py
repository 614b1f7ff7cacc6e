"""Tests for streaming jobs under crashes, replayed batches, restarts and empty batches."""

import os
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from longshot import cli
from longshot.defaults import RUN_TIME, SITE
from longshot.sources.dataset import Dataset
from longshot.sources.warehouse import Warehouse
from longshot.streaming import loads, monitors
from longshot.streaming.landing import Landing
from tests.support.compare import (
    assert_query_schema,
    assert_same_rows,
    collect_sorted_tuples,
)
from tests.support.tables import (
    batch_record,
    run_reference_query,
    fixture,
    odds,
    read_rows,
    write_table,
)


def monitor(name):
    return lambda warehouse: monitors.get_monitor_table(warehouse, name)


# Query name -> (landing tables, function that starts the job, function that returns its sink table).
JOBS = {
    "stream_load_fixtures": (
        ["fixture_responses"],
        lambda landing, w: loads.load_fixtures(landing, w.seed.team_aliases, w),
        lambda warehouse: warehouse.fixtures,
    ),
    "stream_upsert_odds": (
        ["odds_batches"],
        loads.upsert_odds,
        lambda warehouse: warehouse.odds,
    ),
    "stream_extract_odds": (
        ["listing_pages", "payloads"],
        lambda landing, warehouse: loads.extract_odds(landing, warehouse, SITE),
        loads.records_table,
    ),
    "stream_round_totals": (
        ["odds_batches"],
        loads.keep_round_totals,
        loads.round_totals_table,
    ),
    "stream_decode_health": (
        ["payloads"],
        lambda landing, warehouse: monitors.monitor_decode_health(
            landing, warehouse, SITE.secret
        ),
        monitor("decode_health"),
    ),
    "stream_uncaptured_links": (
        ["listing_pages", "payloads"],
        lambda landing, warehouse: monitors.monitor_uncaptured_links(
            landing, warehouse, SITE.base_url
        ),
        monitor("uncaptured_links"),
    ),
    "stream_price_alerts": (
        ["odds_batches"],
        monitors.watch_prices,
        monitor("price_alerts"),
    ),
    "stream_capture_visits": (
        ["payloads"],
        monitors.watch_visits,
        monitor("capture_slots"),
    ),
}


def test_round_totals_retract_moved_match_without_changing_other_seasons(
    spark, dataset
):
    seasons = ["2023-2024", "2024-2025", "2025-2026"]
    upset = {"prices": (4.0, 3.5, 1.75), "score": (1, 0)}
    data = dataset(
        fixtures=[fixture("A", "B", season=season) for season in seasons],
        historical_odds=[
            odds(season, "A", "B", season=season, **upset) for season in seasons[:2]
        ],
        odds_batches=[
            batch_record(
                seq, RUN_TIME, seasons[1], "A", "B", season=season, score=(2, 0)
            )
            for seq, season in enumerate(seasons[::2])
        ],
    )
    warehouse = Warehouse.trial(data)
    landing_dir = f"{data.folder}/landed"
    data.odds_batches.write.parquet(landing_dir)
    loads.keep_round_totals(
        Landing(spark, {"odds_batches": landing_dir}), warehouse
    ).awaitTermination()
    totals_df = loads.round_totals_table(warehouse).read()
    expected = [(seasons[0], 1, 0), (seasons[2], 0, 1)]
    assert (
        collect_sorted_tuples(totals_df, "season", "surprises", "favourite_wins")
        == expected
    )


def test_restarted_stream_rewrites_one_bucket_per_record_and_removes_stale_files(
    spark, small_dir, tmp_path
):
    seed = Dataset(spark, small_dir)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", seed, retention=timedelta())
    warehouse.odds.create()
    for seq in range(4):
        dirs_before = set(warehouse.odds.current_folders())
        record = batch_record(seq, RUN_TIME, "moving", "A", "B", season=f"202{seq}")
        write_table(
            tmp_path / f"odds_batches.parquet/{seq}.parquet", "odds_batches", [record]
        )
        loads.upsert_odds(
            Landing.of(Dataset(spark, str(tmp_path))), warehouse
        ).awaitTermination()
        assert len(set(warehouse.odds.current_folders()) - dirs_before) == 1
        assert len(list((tmp_path / "warehouse").rglob("*.parquet"))) == len(
            dirs_before
        )
    assert collect_sorted_tuples(
        warehouse.odds.read().where("id = 'moving'"), "season"
    ) == [("2023",)]


def test_replay_delivers_all_rows_across_micro_batches(spark, small_dir):
    data, batch_sizes = Dataset(spark, small_dir), []
    landing = Landing.replay(data, "payloads", batches=4)
    stream = landing.stream("payloads")
    warehouse = Warehouse.trial(data)
    query = landing.start(
        "count",
        stream,
        warehouse,
        lambda batch_df: batch_sizes.append(batch_df.count()),
    )
    query.awaitTermination()
    assert len(batch_sizes) == 4 and sum(batch_sizes) == data.payloads.count()


def test_state_store_uses_session_shuffle_partitions_and_excludes_documents(
    spark, small_dir
):
    data = Dataset(spark, small_dir)
    landing = Landing.replay(data, "listing_pages", "payloads", batches=1)
    warehouse = Warehouse.trial(data)
    query = loads.extract_odds(landing, warehouse, SITE)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    state_df = spark.read.format("statestore").load(
        warehouse.path("streams/extract_odds")
    )
    assert 0 < state_df.select(F.max(F.length(F.to_json("value")))).first()[0] < 1000


def test_cli_outputs_visits_instead_of_capture_slots(spark, small_dir, tmp_path):
    payloads = read_rows(small_dir, "payloads")
    write_table(tmp_path / "payloads.parquet/0.parquet", "payloads", payloads)
    path_args = ["--data", str(tmp_path), "--warehouse", f"{tmp_path}/warehouse"]
    for command in ("stream", "monitor"):
        cli.main(
            [command, "capture-visits", *path_args, "--output", f"{tmp_path}/{command}"]
        )
        visits_df = spark.read.parquet(f"{tmp_path}/{command}")
        assert_query_schema("stream_capture_visits", visits_df)
        assert_same_rows(
            visits_df, run_reference_query(small_dir, "stream_capture_visits")
        )


def test_cli_processes_landing_directory_backlog(spark, small_dir, tmp_path):
    records = read_rows(small_dir, "odds_batches")
    for part in range(2):
        write_table(
            tmp_path / f"odds_batches.parquet/{part}.parquet",
            "odds_batches",
            records[part::2],
        )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    path_args = ["--data", str(tmp_path), "--warehouse", warehouse.folder]
    cli.main(["stream", "price-alerts", *path_args, "--files-per-batch", "1"])
    alerts_table = monitors.get_monitor_table(warehouse, "price_alerts")
    assert alerts_table.version_number() == 2
    assert_same_rows(
        alerts_table.read(), run_reference_query(small_dir, "stream_price_alerts")
    )
