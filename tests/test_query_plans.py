"""Tests for physical plan properties that only matter at scale."""

import re
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from longshot import catalog
from longshot.defaults import SITE
from longshot.operators import keyed, overlaps
from longshot.operators.keyed import join_lookup
from longshot.operators.ordered import ordered_groups, running_sum
from longshot.quality.names import suggest_aliases
from longshot.session import settings_changed
from longshot.streaming.monitors import filter_captured_links
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import run_reference_query, fixture, odds

QUERIES = catalog.queries()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, small_dir):
    full_plan_conf = {
        "spark.sql.debug.maxToStringFields": "999",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings_changed(spark, full_plan_conf):
        yield lambda name: get_physical_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("fair_probabilities", 0),
        ("threshold_sweep", 1),
        ("price_calibration", 1),
        ("club_form", 1),
        ("favourite_streaks", 1),
        ("flat_stake_returns", 1),
        ("resolve_repeated_pairings", 1),
        ("best_prices", 1),
        ("consensus_surprises", 1),
        ("decode_payloads", 1),
        ("extract_odds", 2),
    ],
)
def test_shuffle_count(plan, name, shuffles):
    plan_text = plan(name)
    assert plan_text.count("Exchange hashpartitioning") == shuffles
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan_text
    )


@pytest.mark.parametrize(
    ("name", "decryptions", "json_parses", "python_calls"),
    [
        ("extract_fixtures", 0, 1, 0),
        ("decode_payloads_lenient", 1, 0, 0),
        ("all_bookmaker_prices", 1, 1, 0),
        ("consensus_surprises", 1, 2, 0),
        ("enumerate_listing_pages", 0, 0, 1),
        ("extract_odds", 1, 2, 1),
    ],
)
def test_expensive_expressions_are_not_duplicated_in_filters(
    plan, name, decryptions, json_parses, python_calls
):
    counts = [
        plan(name).count(step)
        for step in ("aesDecrypt", "parseJson", "ArrowEvalPython")
    ]
    assert counts == [decryptions, json_parses, python_calls]


@pytest.mark.parametrize(
    "name",
    ["sum_per_round", "odds_coverage", "swapped_side_odds", "surprises_by_rest_days"],
)
def test_base_tables_are_not_broadcast_even_when_small(plan, name):
    assert "Broadcast" not in plan(name)


@pytest.mark.parametrize("name", ["next_fixtures", "biggest_surprises"])
def test_top_n_queries_apply_partial_limit_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .*Partial", plan(name))


def test_explain_does_not_leak_decryption_key(spark, small_dir, capsys):
    QUERIES["decode_payloads"](spark, small_dir).explain(extended=True)
    output = capsys.readouterr().out
    assert "aesDecrypt" in output and SITE.secret.key().hex() not in output.lower()


def test_skewed_key_is_split_when_joining_rows_to_their_aggregate(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings_changed(spark, skew_join_conf):
        key = F.when(F.col("id") % 2 == 1, F.col("id"))
        df = spark.range(0, 100_000, 1, 8).select(
            key.alias("key"), F.rand(1).alias("value")
        )
        totals_df = df.groupBy("key").agg(F.sum("value").alias("total"))
        shares_df = (
            join_lookup(df, totals_df, ["key"])
            .groupBy("key")
            .agg(F.max(F.try_divide("value", "total")))
        )
        shares_df.toArrow()
        assert "skew=true" in get_physical_plan(shares_df)


def test_slice_lookup_expression_count_is_bounded(spark, tiny_tasks):
    df = spark.range(20_000).withColumn("key", F.col("id") < 0)
    totals_df = (
        ordered_groups(df, ["key"], ["id"]).scan(total=running_sum(F.col("id"))).rows
    )
    assert get_physical_plan(totals_df).count("element_at") <= 2 * 13


def test_semi_and_anti_joins_deduplicate_right_side_keys(spark, small_dir, monkeypatch):
    def get_right_node_name(query_df):
        node = query_df._jdf.queryExecution().optimizedPlan()
        while not re.match("Join Left(Semi|Anti)", node.simpleString(9)):
            node = node.children().head()
        return node.right().nodeName()

    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    df = spark.range(9).select((F.col("id") % 3).cast("string").alias("match_url"))
    assert get_right_node_name(keyed.KeySet(df, 9).matching(df)) == "Aggregate"
    assert get_right_node_name(filter_captured_links(df, df)) == "Aggregate"
    assert (
        get_right_node_name(QUERIES["unmatched_odds"](spark, small_dir)) == "Aggregate"
    )


def test_alias_suggestions_avoid_join_explosion_on_hot_keys(spark):
    num_clubs = 30_000

    def build_schedule(prefix, time_column):
        """Match each club with a placeholder on three days, and odd IDs with a unique opponent."""
        day = F.col("day")
        df = spark.range(num_clubs).withColumn("day", F.explode(F.lit([1, 2, 3, 4])))
        return df.where((day < 4) | (F.col("id") % 2 == 1)).select(
            F.lit("2025-2026").alias("season"),
            F.when(day < 4, "To be decided").otherwise(F.hex("id")).alias("home_team"),
            F.concat(F.lit(prefix), "id").alias("away_team"),
            F.make_date(F.lit(2025), F.lit(8), day)
            .cast("timestamp_ntz")
            .alias(time_column),
        )

    aliases_df = suggest_aliases(
        build_schedule("site ", "closing_time"), build_schedule("feed ", "date")
    )
    assert set(collect_sorted_tuples(aliases_df)) == {
        (f"feed {n}", f"site {n * (n % 2)}", 3 + n % 2, 3 * num_clubs + n % 2)
        for n in range(num_clubs)
    }


@pytest.mark.parametrize("few_names", [0, 2])
def test_alias_votes_are_exact_regardless_of_hot_key_threshold(
    dataset, monkeypatch, few_names
):
    monkeypatch.setattr(overlaps, "FEW_NAMES", few_names)
    rng = Random(few_names)

    def generate_matches(prefix):
        for i in range(150):
            day = datetime(2025, 8, int(rng.paretovariate(0.7)) % 28 + 1)
            yield i, rng.choice("XY"), f"{prefix} {rng.randrange(40)}", day

    data = dataset(
        fixtures=[
            fixture(home, away, n, date=day)
            for n, home, away, day in generate_matches("feed")
        ],
        historical_odds=[
            odds(str(n), *pair, closing_time=day)
            for n, *pair, day in generate_matches("site")
        ],
    )
    aliases_df = suggest_aliases(data.odds, data.fixtures)
    assert_same_rows(
        aliases_df, run_reference_query(data.folder, "suggest_team_aliases")
    )
