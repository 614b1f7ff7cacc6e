"""Tests for the ML models: holdout accuracy, target leakage and edge cases."""

from datetime import datetime
from random import Random
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F

from longshot.defaults import GOALS_KNOWN_UNTIL, RUNNING_SEASON
from longshot.functions.times import timestamp_literal
from longshot.ingest.batches import clean_batches
from longshot.models import anomalies, forecasts, goals, name_links, profiles, queries
from longshot.schemas import CLOSING, GOALS, OPENING, PRICES, SCORES, TEAMS
from longshot.sources.dataset import Dataset
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.tables import run_reference_query, fixture, odds, read_rows


def as_pandas(df):
    return df.toArrow().to_pandas()


def priced_matches(data_dir):
    return [
        row
        for row in run_reference_query(data_dir, "judged_odds")
        if row["opening_chances"]
    ]


def with_altered_outcomes(odds_df):
    is_current_season = F.col("season") >= RUNNING_SEASON
    altered_prices = {
        name: F.when(is_current_season, F.col(name) * 2).otherwise(F.col(name))
        for name in CLOSING
    }
    altered_score = F.when(is_current_season, 0).otherwise(F.col("home_score"))
    return odds_df.withColumns({**altered_prices, "home_score": altered_score})


def test_surprise_forecasts_cover_current_season(spark, data_dir):
    forecast_df = queries.predict_surprises(spark, data_dir)
    expected = [
        row | {"surprise": row["outcome"] and row["surprise"]}
        for row in priced_matches(data_dir)
        if row["season"] >= RUNNING_SEASON
    ]
    assert_same_rows(forecast_df.drop("probability"), expected)
    assert as_pandas(forecast_df).probability.between(0, 1).all()


def test_surprise_forecasts_beat_base_rate_without_target_leakage(spark, sample_dir):
    odds_df = Dataset(spark, sample_dir).odds
    forecast_df = forecasts.predict_surprises(odds_df, RUNNING_SEASON)
    held_out = as_pandas(forecast_df).dropna()

    def log_loss(probability):
        return -np.log(
            np.where(held_out.surprise == 1, probability, 1 - probability)
        ).mean()

    assert log_loss(held_out.probability) < 0.9 * log_loss(held_out.surprise.mean())
    perturbed_df = forecasts.predict_surprises(
        with_altered_outcomes(odds_df), RUNNING_SEASON
    )
    assert_same_rows(
        perturbed_df.select("id", "probability"),
        collect_rows(forecast_df),
        tolerance=1e-4,
    )


def test_price_forecasts_cover_current_season(spark, data_dir):
    forecast_df = queries.predict_closing_prices(spark, data_dir)
    expected = [
        {"id": row["id"], "outcome": outcome, "opening_price": opening}
        | {
            "closing_price": (
                closing if row["outcome"] and row["closing_chances"] else None
            )
        }
        for row in priced_matches(data_dir)
        if row["season"] >= RUNNING_SEASON
        for outcome, opening, closing in zip(
            ("home", "draw", "away"), row["opening"], row["closing"]
        )
    ]
    assert_same_rows(forecast_df.drop("predicted_price"), expected)
    assert (
        as_pandas(forecast_df)
        .predicted_price.between(1, np.inf, inclusive="neither")
        .all()
    )


def test_price_forecasts_beat_opening_price_without_target_leakage(spark, sample_dir):
    odds_df = Dataset(spark, sample_dir).odds
    forecast_df = forecasts.predict_closing_prices(odds_df, RUNNING_SEASON)
    held_out = as_pandas(forecast_df).dropna()

    def mean_abs_log_error(price):
        return np.abs(np.log(price / held_out.closing_price)).mean()

    assert mean_abs_log_error(held_out.predicted_price) < 0.98 * mean_abs_log_error(
        held_out.opening_price
    )
    perturbed_df = forecasts.predict_closing_prices(
        with_altered_outcomes(odds_df), RUNNING_SEASON
    )
    assert_same_rows(
        perturbed_df.drop("closing_price"), collect_rows(forecast_df), tolerance=1e-6
    )


def test_price_model_trains_on_extreme_price_moves(dataset):
    opening = (2.0, 4.0, 4.0)
    closing = (1.1, 16.0, 32.0)
    training_rows = [
        odds(f"m{n}", "A", "B", opening, (1, 0), closing, season="2020-2021")
        for n in range(5)
    ]
    data = dataset(historical_odds=[*training_rows, odds("new", "A", "B", opening)])
    forecast_df = forecasts.predict_closing_prices(data.odds, RUNNING_SEASON)
    assert sorted(as_pandas(forecast_df).predicted_price) == pytest.approx(
        closing, rel=1e-3
    )


def test_goal_forecasts_cover_all_fixtures_from_cutoff(spark, data_dir):
    forecast_df = queries.predict_goals(spark, data_dir)
    prediction_columns = [f"expected_{name}" for name in GOALS]
    expected = [
        row
        for row in read_rows(data_dir, "fixtures")
        if row["date"] >= GOALS_KNOWN_UNTIL
    ]
    assert_same_rows(forecast_df.drop(*prediction_columns), expected)
    predictions = as_pandas(forecast_df)[prediction_columns].to_numpy()
    assert np.isfinite(predictions).all() and (predictions > 0).all()


def test_goal_forecasts_beat_mean_without_target_leakage(spark, sample_dir):
    fixtures_df = Dataset(spark, sample_dir).fixtures
    forecast_df = goals.expected_goals(fixtures_df, GOALS_KNOWN_UNTIL)
    held_out = as_pandas(forecast_df).dropna()
    actual_goals = held_out[list(GOALS)].to_numpy()

    def poisson_deviance(rate):
        return (
            actual_goals * np.log(np.maximum(actual_goals, 1) / rate)
            - actual_goals
            + rate
        ).mean()

    predicted_goals = held_out[[f"expected_{name}" for name in GOALS]].to_numpy()
    assert poisson_deviance(predicted_goals) < 0.99 * poisson_deviance(
        actual_goals.mean(axis=0)
    )
    known_goals = F.when(
        F.col("date") < timestamp_literal(GOALS_KNOWN_UNTIL), F.col("home_goals")
    )
    masked_df = goals.expected_goals(
        fixtures_df.withColumn("home_goals", known_goals), GOALS_KNOWN_UNTIL
    )
    assert_same_rows(masked_df.drop("home_goals"), collect_rows(forecast_df))


@pytest.mark.parametrize("past_matches", [0, 1])
def test_forecasts_require_at_least_one_training_row(spark, dataset, past_matches):
    past_fields = {"season": "2020-2021", "date": datetime(2020, 1, 1)}
    data = dataset(
        historical_odds=[odds("new", "A", "B", (1.5, 4.0, 6.0))]
        + [odds("old", "A", "B", score=(0, 0), **past_fields)] * past_matches,
        fixtures=[fixture("C", "D", date=GOALS_KNOWN_UNTIL, league="Unseen")]
        + [fixture("A", "B", goals=(0, 0), **past_fields)] * past_matches,
    )
    for query, column, row_count in (
        (queries.predict_surprises, "probability", 1),
        (queries.predict_closing_prices, "predicted_price", 3),
        (queries.predict_goals, "expected_home_goals", 1),
    ):
        predictions = as_pandas(query(spark, data.folder))[column]
        assert (
            len(predictions) == row_count * past_matches
            and predictions.between(0.001, 10).all()
        )


def test_club_season_features_match_reference(spark, data_dir):
    clustered_df = queries.cluster_club_seasons(spark, data_dir)
    assert_same_rows(
        clustered_df.drop("cluster"),
        run_reference_query(data_dir, "club_season_traits"),
    )


def test_profile_clusters_are_compact_and_converged(spark, sample_dir):
    seasons = as_pandas(queries.cluster_club_seasons(spark, sample_dir))
    features = seasons[list(profiles.PROFILE_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(seasons.cluster).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == seasons.cluster).mean() >= 0.95
    assert (
        distances[seasons.index, seasons.cluster].sum()
        <= 0.35 * (scaled.to_numpy() ** 2).sum()
    )


def swap_column_pairs(row, *pairs):
    return row | {
        name: row[other] for pair in pairs for name, other in (pair, pair[::-1])
    }


# Synthetic faults to inject into rows that appear valid.
FAULT_INJECTORS = {
    "impossible_price": lambda row: row | {"draw_opening": 1.0},
    "typing_slip": lambda row: row
    | {"home_win_closing": row["home_win_closing"] * 100},
    "abnormal_margin": lambda row: row | {name: row[name] * 0.8 for name in OPENING},
    "swapped_prices": lambda row: swap_column_pairs(row, CLOSING[::2]),
    "swapped_sides": lambda row: swap_column_pairs(
        row, TEAMS, SCORES, OPENING[::2], CLOSING[::2]
    ),
}


def test_detects_injected_faults_with_few_false_positives(dataset, sample_dir):
    rows_by_id = {row["id"]: row for row in read_rows(sample_dir, "historical_odds")}
    eligible_ids = [
        id_
        for id_, row in rows_by_id.items()
        if all(1.3 < (row[name] or 0) < 10 for name in PRICES)
        and row["home_win_opening"] < 1.8
    ]
    faults_by_id = dict(
        zip(
            Random(1).sample(eligible_ids, 20 * len(FAULT_INJECTORS)),
            list(FAULT_INJECTORS) * 20,
        )
    )
    rows_by_id |= {
        id_: FAULT_INJECTORS[fault](rows_by_id[id_])
        for id_, fault in faults_by_id.items()
    }
    data = dataset(historical_odds=rows_by_id.values())

    flagged_df = anomalies.suspicious_prices(
        data.odds, clean_batches(data.odds_batches)
    )
    reasons = dict(collect_sorted_tuples(flagged_df, "id", "reason"))
    for fault in FAULT_INJECTORS:
        assert (
            sum(
                reasons.get(id_) == fault == injected
                for id_, injected in faults_by_id.items()
            )
            >= 16
        ), fault
    assert len(reasons.keys() - faults_by_id.keys()) < 0.02 * len(rows_by_id)


def test_anomaly_scores_are_stable_across_peer_group_sizes(dataset):
    def compute_scores(group_size):
        common = [
            odds(f"c{n}", None, None, (2.0, 3.5, 3.5 + n / 1000)) for n in range(200)
        ]
        rare = [
            odds(f"r{n}", None, None, (1.1, 14.0, 30.0 + n / 100))
            for n in range(group_size - 1)
        ]
        data = dataset(
            historical_odds=[*common, *rare, odds("odd", None, None, (1.1, 4.0, 5.0))]
        )
        flagged_df = anomalies.suspicious_prices(
            data.odds, clean_batches(data.odds_batches)
        )
        return dict(collect_sorted_tuples(flagged_df, "id", "score"))

    smaller_group_scores = compute_scores(19)
    larger_group_scores = compute_scores(20)
    assert smaller_group_scores.keys() == {
        "odd"
    } and smaller_group_scores == pytest.approx(larger_group_scores, rel=0.02)


def test_suspicious_prices_list_each_record_once(spark, data_dir):
    flagged = collect_sorted_tuples(
        queries.detect_suspicious_prices(spark, data_dir), "id", "seq", "reason"
    )
    impossible_price_keys = {
        (row["id"], row.get("seq"))
        for name in ("stored_odds", "clean_odds_batches")
        for row in run_reference_query(data_dir, name)
        if any(
            row[price] is not None and (row[price] <= 1 or row[price] == np.inf)
            for price in PRICES
        )
    }
    assert len({row[:2] for row in flagged}) == len(flagged)
    assert {
        row[:2] for row in flagged if row[2] == "impossible_price"
    } == impossible_price_keys


def test_recovers_held_out_aliases(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    fixtures_df = name_links.feed_fixtures(data.fixtures, data.fixture_responses)
    feed_names = {
        name for teams in collect_sorted_tuples(fixtures_df, *TEAMS) for name in teams
    }
    held_out = dict(
        [
            pair
            for pair in collect_sorted_tuples(data.team_aliases)
            if pair[0] in feed_names
        ][::2]
    )
    training_aliases_df = data.team_aliases.where(~F.col("alias").isin(list(held_out)))

    learned_aliases = dict(
        collect_sorted_tuples(
            name_links.learn_name_links(fixtures_df, data.odds, training_aliases_df),
            "alias",
            "team",
        )
    )
    recovered = [
        alias for alias, team in held_out.items() if learned_aliases.get(alias) == team
    ]
    assert len(held_out) >= 5 and len(recovered) >= 0.9 * len(held_out)

    def get_join_keys(table, aliases):
        rows = read_rows(sample_dir, table)
        return [
            (r["season"], *(aliases.get(r[team], r[team]) for team in TEAMS))
            for r in rows
        ]

    def count_unmatched(aliases):
        fixture_keys = set(get_join_keys("fixtures", aliases))
        return sum(
            None not in key and key not in fixture_keys
            for key in get_join_keys("historical_odds", aliases)
        )

    assert count_unmatched(learned_aliases) <= 0.1 * count_unmatched(
        dict(collect_sorted_tuples(data.team_aliases))
    )
    assert all(
        home != away for _, home, away in get_join_keys("fixtures", learned_aliases)
    )


@pytest.mark.parametrize("few_names", [1, 16])
def test_links_rare_names_in_ambiguous_block(dataset, monkeypatch, few_names):
    monkeypatch.setattr("longshot.operators.overlaps.FEW_NAMES", few_names)
    shared_matches = [("Rovers", "Wanderers", 1), ("Wanderers", "Rovers", 2)]
    shared_matches += [(club, "To be decided", 3) for club in ("Rovers", "Wanderers")]

    def generate_schedule(rare_name):
        for home, away, day in [*shared_matches, (rare_name, "To be decided", 3)]:
            yield home, away, datetime(2025, 8, day)

    data = dataset(
        fixtures=[
            fixture(h, a, date=day)
            for h, a, day in generate_schedule("Littleborough Athletic FC")
        ],
        historical_odds=[
            odds(h + a, h, a, closing_time=day)
            for h, a, day in generate_schedule("Littleborough Athletic")
        ],
    )
    links_df = name_links.learn_name_links(data.fixtures, data.odds, data.team_aliases)
    assert collect_sorted_tuples(links_df, "alias", "team", "schedule") == [
        ("Littleborough Athletic FC", "Littleborough Athletic", 1.0)
    ]


def test_candidate_selection_is_consistent_across_block_sizes(spark):
    block_sizes = [(1, 1), (1, 16), (17, 1), (2, 2), (16, 16), (17, 17)]
    occurrences = [
        (block_id, bool(on_site), uuid4().hex)
        for block_id, side_sizes in enumerate(block_sizes)
        for on_site, size in enumerate(side_sizes)
        for _ in range(size)
    ]
    df = spark.createDataFrame(
        occurrences, "meeting long, on_site boolean, name string"
    )
    names_df = df.selectExpr(
        "name", "int(on_site) in_odds", "int(not on_site) in_fixtures"
    )
    candidates_df = name_links._build_candidate_pairs(df, names_df).join(
        df, F.col("name") == F.col("odds_name")
    )
    assert collect_sorted_tuples(candidates_df.groupBy("meeting").count()) == [
        (0, 1),
        (1, 16),
        (2, 17),
    ]


def test_learned_links_extend_known_aliases(spark, data_dir):
    links = collect_sorted_tuples(
        queries.learn_team_name_links(spark, data_dir), "alias", "team"
    )
    assert len(dict(links)) == len(links)
    assert set(links) >= set(
        collect_sorted_tuples(Dataset(spark, data_dir).team_aliases)
    )
