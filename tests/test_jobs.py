"""Tests for the batch jobs and CLI: quarantine, idempotency and recovery from interruptions."""

import json
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from longshot import catalog, cli
from longshot.defaults import NEXT_SECRET, REPLAYED_AT, RUN_TIME, SITE
from longshot.ingest import payloads
from longshot.plans import leagues
from longshot.plans.leagues import run_leagues
from longshot.plans.odds import load_odds, upsert_batches, upsert_batches_guarded
from longshot.plans.replay import replay_quarantine
from longshot.settings import Bookmaker, OddsSite, Secret
from longshot.sources import warehouse as names
from longshot.sources.dataset import Dataset
from longshot.sources.tables import KeyedTable
from longshot.sources.warehouse import Warehouse
from tests.support import landed
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import (
    batch_record,
    run_reference_query,
    frame_of,
    odds,
    write_dataset,
)

ONE_DAY = timedelta(days=1)
PRICED_ODDS_DOCUMENT = landed.odds_document(landed.market())
DOCUMENTS = {
    "complete": (PRICED_ODDS_DOCUMENT, landed.score_document()),
    "noscore": (PRICED_ODDS_DOCUMENT, {"d": {"homeResult": "2"}}),
    "sentinel": (
        landed.odds_document(landed.market() | {"odds": [1]}),
        landed.score_document(),
    ),
    "otherbookie": (
        landed.odds_document(landed.market(bookie_id="3")),
        landed.score_document(),
    ),
    "nomarket": ({"d": {}}, landed.score_document()),
    "notjson": (PRICED_ODDS_DOCUMENT, "<html>"),
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Build one day of raw data with one example of each defect and no existing rows."""
    captures = [
        (id_, *pair)
        for id_, docs in DOCUMENTS.items()
        for pair in zip(landed.FEED_URLS, docs)
    ]
    captures += [
        ("abroad", "odds", PRICED_ODDS_DOCUMENT),
        ("abroad", "score", landed.score_document()),
    ]
    fixtures = [
        landed.feed_element("FC Alpha", "Beta", goals=(2, 1)),
        landed.feed_element(7, "Beta"),
    ]
    data_dir = write_dataset(
        tmp_path_factory.mktemp("landed"),
        leagues=[
            {
                "league_key": key,
                "league": key,
                "competition": competition,
                "country": "x",
            }
            for key, competition in (("epl", "premier-league"), ("laliga", "laliga"))
        ],
        team_aliases=[{"alias": "FC Alpha", "team": "Alpha"}],
        fixture_responses=[
            landed.response(1, fixtures),
            landed.response(2, [], body="<cut"),
        ],
        listing_pages=[
            landed.page(1, "".join(map(landed.block, [*DOCUMENTS, "unvisited"]))),
            landed.page(2, landed.block("abroad"), competition="laliga"),
        ],
        payloads=[
            *(landed.payload(seq, *capture) for seq, capture in enumerate(captures)),
            landed.payload(99, "complete", "odds", "", body="Blocked"),
        ],
    )
    return Dataset(spark, data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_known_envelope_decodes_only_with_correct_secret(spark):
    # Encrypted with the dummy example secret; the padding is intentionally omitted.
    body = (
        "aG9ldE9SQmVmU3FXYXcvdjN4d0UvYmVGYUQwZDdoVUVteUNNRzBXQ1ZBOTlJT0U2NjdzWVFyREg0SVorUmQ4WTow"
        "MDAxMDIwMzA0MDUwNjA3MDgwOTBhMGIwYzBkMGUwZg"
    )
    bodies_df = frame_of(spark, "body string", [(body,)])
    decoded_df, failed_df = (
        payloads.decode(bodies_df, secret) for secret in (SITE.secret, Secret("a", "b"))
    )
    assert collect_sorted_tuples(decoded_df, "plaintext") == [
        ('{"d":{"homeResult":"2","awayResult":"1"}}',)
    ]
    assert collect_sorted_tuples(failed_df, "plaintext", "reason") == [
        (None, "decryption_failed")
    ]


def test_every_decode_failure_has_reason(spark, awkward_dir):
    decoded_df = catalog.queries()["decode_payloads"](spark, awkward_dir)
    reasons = set(collect_sorted_tuples(decoded_df, "decoded", "reason"))
    assert {reason for is_decoded, reason in reasons if is_decoded} == {None}
    assert len(reasons) > 4 and all(
        reason for is_decoded, reason in reasons if not is_decoded
    )


def test_load_odds_is_idempotent_and_records_quarantine_reasons(data, warehouse):
    for _ in range(2):
        load_odds(data, warehouse, RUN_TIME, SITE)
    assert collect_sorted_tuples(
        warehouse.odds.read(), "id", "home_win_opening", "home_score"
    ) == [
        ("abroad", 4.0, 2),
        ("complete", 4.0, 2),
        ("noscore", 4.0, None),
        ("sentinel", None, None),
    ]
    undecodable_df = warehouse.table(names.UNDECODABLE_PAYLOADS).read()
    assert collect_sorted_tuples(undecodable_df, "seq", "reason", "body") == [
        (99, "bad_envelope", "Blocked")
    ]
    drop_reasons = collect_sorted_tuples(
        warehouse.table(names.DROPPED_MATCHES).read(), "reason"
    )
    assert drop_reasons == [
        ("no_bookmaker",),
        ("no_market",),
        ("no_odds_document",),
        ("not_json",),
    ]


def test_load_odds_uses_configured_bookmaker(data, warehouse):
    load_odds(
        data,
        warehouse,
        RUN_TIME,
        OddsSite(SITE.base_url, SITE.secret, Bookmaker("3", "b")),
    )
    assert collect_sorted_tuples(warehouse.odds.read(), "id", "bookie") == [
        ("otherbookie", "b"),
        ("sentinel", "b"),
    ]


@pytest.fixture
def three_leagues(dataset):
    """Build three leagues, each listing one unique match and one match shared by all."""
    keys = ["one", "three", "two"]
    feed_documents = list(zip(landed.FEED_URLS, DOCUMENTS["complete"]))
    captures = [(id_, *pair) for id_ in (*keys, "all") for pair in feed_documents]
    return dataset(
        leagues=[
            dict(league_key=key, league=key, competition=key, country="x")
            for key in keys
        ],
        listing_pages=[
            landed.page(
                index,
                landed.block(key) + landed.block("all", home=key),
                competition=key,
            )
            for index, key in enumerate(keys)
        ],
        payloads=[
            landed.payload(seq, *capture) for seq, capture in enumerate(captures)
        ],
    )


def assert_store_matches_warehouse(store, warehouse, expected_ids):
    published_df = store.read(names.ODDS_TABLE)
    assert [id_ for (id_,) in collect_sorted_tuples(published_df, "id")] == expected_ids
    assert collect_sorted_tuples(published_df) == collect_sorted_tuples(
        warehouse.odds.read()
    )


def test_keyring_skips_wrong_key_that_yields_valid_padding(spark):
    plaintexts = [f"made-up message {number}" for number in range(1500)]
    key = NEXT_SECRET.key()
    bodies_df = frame_of(
        spark,
        "body string",
        [(landed.encrypt_envelope(text, key=key),) for text in plaintexts],
    )
    assert ("not_utf8",) in collect_sorted_tuples(
        payloads.decode(bodies_df, SITE.secret), "reason"
    )
    for keyring in (
        [SITE.secret, NEXT_SECRET],
        [Secret("a", "b"), NEXT_SECRET, SITE.secret],
    ):
        decoded = collect_sorted_tuples(
            payloads.decode(bodies_df, keyring), "plaintext", "reason"
        )
        assert decoded == [(text, None) for text in sorted(plaintexts)]


@pytest.fixture
def rekeyed(dataset):
    """Build raw data in which some payloads are encrypted with the rotated dummy secret."""

    def make_rekeyed_payload(seq, id_, kind, document):
        body = landed.encrypt_envelope(json.dumps(document), key=NEXT_SECRET.key())
        return landed.payload(seq, id_, kind, "", body=body)

    ids = ["corrected", "outdated", "same"]
    default_score = landed.score_document()
    return dataset(
        listing_pages=[landed.page(1, "".join(map(landed.block, [*ids, "new"])))],
        payloads=[
            *(
                landed.payload(10 + n, id_, "odds", PRICED_ODDS_DOCUMENT)
                for n, id_ in enumerate(ids)
            ),
            *(
                landed.payload(20 + n, id_, "score", default_score)
                for n, id_ in enumerate([*ids, "new"])
            ),
            make_rekeyed_payload(
                1, "outdated", "score", landed.score_document("0", "0")
            ),
            make_rekeyed_payload(
                30, "corrected", "score", landed.score_document("3", "1")
            ),
            make_rekeyed_payload(31, "same", "odds", PRICED_ODDS_DOCUMENT),
            make_rekeyed_payload(32, "new", "odds", PRICED_ODDS_DOCUMENT),
            landed.payload(99, "same", "odds", "", body="Blocked"),
        ],
    )


def test_replay_updates_only_changed_rows_and_recovers_from_interruption(
    rekeyed, warehouse, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    replay = partial(replay_quarantine, rekeyed, warehouse, REPLAYED_AT, SITE)
    load_odds(rekeyed, warehouse, RUN_TIME, SITE)
    assert replay([Secret("not", "it")]) == 0 and warehouse.odds.version_number() == 1
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "drop_keys", raise_interrupted)
        replay([NEXT_SECRET])
    assert [replay([NEXT_SECRET]) for _ in range(2)] == [4, 0]

    assert warehouse.odds.version_number() == 2
    assert collect_sorted_tuples(
        warehouse.odds.read(), "id", "home_score", "inserted_at", "updated_at"
    ) == [
        ("corrected", 3, RUN_TIME, REPLAYED_AT),
        ("new", 2, REPLAYED_AT, REPLAYED_AT),
        ("outdated", 2, RUN_TIME, RUN_TIME),
        ("same", 2, RUN_TIME, RUN_TIME),
    ]
    quarantined_df = warehouse.table(names.UNDECODABLE_PAYLOADS).read()
    assert collect_sorted_tuples(quarantined_df, "seq", "reason") == [
        (99, "bad_envelope")
    ]
    assert warehouse.table(names.DROPPED_MATCHES).read().isEmpty()


@pytest.mark.parametrize("replays", [True, False])
def test_load_with_both_secrets_recovers_payloads_with_or_without_replay(
    rekeyed, warehouse, replays
):
    load_odds(rekeyed, warehouse, RUN_TIME, SITE)
    if replays:
        replay_quarantine(rekeyed, warehouse, REPLAYED_AT, SITE, NEXT_SECRET)
    load_odds(rekeyed, warehouse, REPLAYED_AT + ONE_DAY, SITE.with_secrets(NEXT_SECRET))
    scores = dict(collect_sorted_tuples(warehouse.odds.read(), "id", "home_score"))
    assert scores == dict(corrected=3, new=2, outdated=2, same=2)
    assert collect_sorted_tuples(
        warehouse.table(names.UNDECODABLE_PAYLOADS).read(), "seq"
    ) == [(99,)]
    assert warehouse.table(names.DROPPED_MATCHES).read().isEmpty()


@pytest.mark.parametrize(
    ("job", "name"),
    [(upsert_batches, "upsert_odds"), (upsert_batches_guarded, "upsert_odds_guarded")],
)
def test_batch_upsert_is_idempotent(spark, awkward_dir, large_tables, job, name):
    edge_case_data = Dataset(spark, awkward_dir)
    trial_warehouse = Warehouse.trial(edge_case_data)
    for _ in range(2):
        job(edge_case_data.odds_batches, trial_warehouse)
    assert_same_rows(
        trial_warehouse.odds.read(), run_reference_query(awkward_dir, name)
    )


def test_late_batch_keeps_newer_values_and_backdates_inserted_at(dataset):
    trial_warehouse = Warehouse.trial(
        dataset(historical_odds=[odds("known", "A", "B", inserted_at=RUN_TIME)])
    )
    for batch_at, goals in ((RUN_TIME, 2), (RUN_TIME - ONE_DAY, 1)):
        records = [
            batch_record(goals, batch_at, id_, "A", "B", score=(goals, 0))
            for id_ in ("known", "new")
        ]
        upsert_batches(dataset(odds_batches=records).odds_batches, trial_warehouse)
    assert collect_sorted_tuples(
        trial_warehouse.odds.read(), "id", "home_score", "inserted_at", "updated_at"
    ) == [
        ("known", 2, RUN_TIME, RUN_TIME),
        ("new", 2, RUN_TIME - ONE_DAY, RUN_TIME),
    ]


@pytest.fixture
def site_options(data, warehouse, monkeypatch):
    # Use the dummy example secret.
    monkeypatch.setenv(cli.SITE_PASSWORD, SITE.secret.password)
    monkeypatch.setenv(cli.SITE_SALT, SITE.secret.salt)
    site_args = [
        "--base-url",
        SITE.base_url,
        "--bookmaker",
        "16=book-a",
        "--run-time",
        "2026-03-02",
    ]
    return ["--data", data.folder, "--warehouse", warehouse.folder, *site_args]


def test_reports_read_warehouse_with_given_thresholds(
    spark, warehouse, tmp_path, site_options
):
    def run_surprise_report(*options):
        cli.main(["report", "flag_matches", "--warehouse", warehouse.folder, *options])
        return collect_sorted_tuples(
            warehouse.table("reports/flag_matches").read().where("surprise = 1"), "id"
        )

    cli.main(["run-leagues", "laliga", *site_options])
    assert run_surprise_report() == [("abroad",)]
    cli.main(["daily-run", *site_options])
    version = warehouse.odds.version_number()
    assert run_surprise_report() == [("abroad",), ("complete",)]
    assert run_surprise_report("--surprise-price", "4.5") == []

    output_path = f"{tmp_path}/standings"
    cli.main(
        [
            "query",
            "league_standings",
            "--warehouse",
            warehouse.folder,
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(output_path), "club", "points") == [
        ("Alpha", 3),
        ("Beta", 0),
    ]
    assert warehouse.odds.version_number() == version


def test_cli_reads_secrets_from_environment(
    rekeyed, tmp_path, site_options, monkeypatch, capsys
):
    options = [*site_options, "--data", rekeyed.folder]
    cli.main(["load-odds", *options])
    monkeypatch.setenv(cli.NEW_PASSWORD, NEXT_SECRET.password)
    monkeypatch.setenv(cli.NEW_SALT, NEXT_SECRET.salt)
    for command in ("replay-quarantine", "load-odds", "replay-quarantine"):
        cli.main([command, *options])
    assert "recovered 4 payloads\nrecovered 0 payloads" in capsys.readouterr().out

    monkeypatch.setenv(cli.SITE_PASSWORD, NEXT_SECRET.password)
    cli.main(["query", "best_prices", *options, "--output", f"{tmp_path}/prices"])
    urls = pq.read_table(tmp_path / "prices")["match_url"].to_pylist()
    assert sorted(urls) == [SITE.base_url + landed.href(id_) for id_ in ("new", "same")]


def test_cli_runs_schedule_and_table_maintenance(
    spark, rekeyed, tmp_path, site_options, monkeypatch
):
    monkeypatch.setenv(f"{cli.SITE_PASSWORD}_2", NEXT_SECRET.password)
    monkeypatch.setenv(f"{cli.SITE_SALT}_2", NEXT_SECRET.salt)
    options = [
        *site_options,
        "--data",
        rekeyed.folder,
        "--publish-to",
        f"{tmp_path}/served",
    ]
    options += ["--database", "by_command", "--retention", "0"]

    def run_and_read_output(*command):
        cli.main([*command, *options, "--output", f"{tmp_path}/{command[0]}"])
        return spark.read.parquet(f"{tmp_path}/{command[0]}")

    run_log_df = run_and_read_output(
        "run-schedule", "--first-day", "2026-07-01", "--last-day", "2026-07-01"
    )
    assert (datetime(2026, 6, 30, 23), 4) in collect_sorted_tuples(
        run_log_df, "run_time", "added"
    )
    assert ("id", 4) in collect_sorted_tuples(
        run_and_read_output("profile", names.ODDS_TABLE), "column_name", "filled"
    )
    assert run_and_read_output("reconcile", "--repair").isEmpty()
    cli.main(["repair-matches", *options])
    assert spark.table("by_command.quarantine__unrepaired_odds").count() == 4


def test_cli_init_creates_deployment_idempotently(spark, tmp_path):
    for _ in range(2):
        cli.main(
            [
                "init",
                "--data",
                f"{tmp_path}/data",
                "--warehouse",
                f"{tmp_path}/warehouse",
            ]
        )
    seed_data = Dataset(spark, f"{tmp_path}/data")
    aliases = dict(collect_sorted_tuples(seed_data.team_aliases))
    assert (
        seed_data.leagues.count() == 5
        and aliases
        and not aliases.keys() & aliases.values()
    )
    assert Warehouse(spark, f"{tmp_path}/warehouse").odds.version_number() == 1


def test_cli_reports_usage_errors_and_lists_queries(spark, capsys):
    with pytest.raises(SystemExit, match="load-fixtures needs --data"):
        cli.main(["load-fixtures"])
    with pytest.raises(SystemExit, match="one of these names"):
        cli.main(["query", "unheard_of"])
    with pytest.raises(SystemExit, match=cli.SITE_PASSWORD):
        cli.main(["query", "best_prices", "--data", "unread"])
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.queries())
