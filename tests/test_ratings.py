"""Test the rating models against single-machine reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from operator import itemgetter
from random import Random

import numpy as np
import pytest

from longshot.analytics.prices import fair_probabilities
from longshot.models import elo, queries
from longshot.schemas import GOALS, TEAMS
from tests.support.by_hand import group_rows, season_key
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import run_reference_query, fixture, odds, read_rows

get_teams = itemgetter(*TEAMS)


def reference_elo_ratings(data_dir):
    games = [
        row
        for row in sorted(read_rows(data_dir, "fixtures"), key=itemgetter("date"))
        if None not in itemgetter(*GOALS)(row) and len(set(get_teams(row))) == 2
    ]
    for league, league_games in group_rows(games, itemgetter("league")).items():
        ratings = defaultdict(lambda: 1500.0)
        for simultaneous_games in group_rows(league_games, itemgetter("date")).values():
            prior_ratings = ratings.copy()
            for game in simultaneous_games:
                home, away = get_teams(game)
                expected = 1 / (
                    1 + 10 ** ((prior_ratings[away] - prior_ratings[home] - 60) / 400)
                )
                score = (1 + np.sign(game["home_goals"] - game["away_goals"])) / 2
                ratings[home] += 20 * (score - expected)
                ratings[away] -= 20 * (score - expected)
        for club, match_count in Counter(
            club for game in league_games for club in get_teams(game)
        ).items():
            yield {
                "league": league,
                "club": club,
                "matches": match_count,
                "rating": ratings[club],
            }


def test_elo_ratings(spark, data_dir):
    assert_same_rows(
        queries.club_elo_ratings(spark, data_dir), reference_elo_ratings(data_dir)
    )


def test_elo_ratings_when_leagues_exceed_task_size(spark, awkward_dir, tiny_tasks):
    assert_same_rows(
        queries.club_elo_ratings(spark, awkward_dir), reference_elo_ratings(awkward_dir)
    )


def test_elo_uses_shorter_periods_when_a_year_connects_all_clubs(dataset, tiny_tasks):
    rng = Random(1)
    clubs = [f"Club {n}" for n in range(400)]
    games = []
    for month in (9, 10, 11):
        rng.shuffle(clubs)
        games += [
            fixture(
                home, away, month, (rng.randrange(3), 1), date=datetime(2025, month, 3)
            )
            for home, away in zip(clubs[::2], clubs[1::2])
        ]
    data = dataset(fixtures=games)
    pooled_df, periods = elo._choose_partitioning(data.fixtures)
    assert len(periods) == 3 and pooled_df.select("pool").distinct().count() == len(
        games
    )
    assert_same_rows(elo.elo_ratings(data.fixtures), reference_elo_ratings(data.folder))


def test_elo_does_not_overflow_on_extreme_rating_gap(dataset):
    losses = [fixture("A", "B", n, (0, 1)) for n in range(10_000)]
    final_win = fixture("A", "B", "Final", (1, 0), date=datetime(2026, 1, 1))
    data = dataset(fixtures=[*losses, final_win])
    points_lost = len(losses) * 20 / (1 + 10 ** (-60 / 400)) - 20
    ratings = dict(
        collect_sorted_tuples(elo.elo_ratings(data.fixtures), "club", "rating")
    )
    assert ratings == pytest.approx({"A": 1500 - points_lost, "B": 1500 + points_lost})


def test_elo_aggregates_simultaneous_matches_into_one_row_per_pairing(
    dataset, monkeypatch
):
    games = [
        fixture("A", "B", n, (n % 3, 1), date=datetime(2025, 1, 1 + n % 2))
        for n in range(50)
    ]
    data, row_counts = dataset(fixtures=games), []
    map_in_arrow = type(data.fixtures).mapInArrow

    def spy_map_in_arrow(df, *args):
        row_counts.append(df.count())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(data.fixtures), "mapInArrow", spy_map_in_arrow)
    assert_same_rows(elo.elo_ratings(data.fixtures), reference_elo_ratings(data.folder))
    assert row_counts == [2]


def test_elo_orders_matches_with_subsecond_precision(dataset):
    dates = [
        datetime(2025, 1, 1, 0, 0, 0, micros) for micros in (500_000, 0, 250_000, 50)
    ]
    dates.append(datetime(999, 1, 1))
    data = dataset(
        fixtures=[fixture("A", "B", n, (n % 3, 1), date=d) for n, d in enumerate(dates)]
    )
    assert_same_rows(elo.elo_ratings(data.fixtures), reference_elo_ratings(data.folder))


def get_matches_with_distinct_teams(data_dir):
    return [
        row
        for row in run_reference_query(data_dir, "judged_odds")
        if len({*get_teams(row)} - {None}) == 2
    ]


def test_market_ratings(spark, data_dir):
    priced_matches = [
        row
        for row in get_matches_with_distinct_teams(data_dir)
        if all(row["usable_opening"][::2])
    ]
    expected = []
    for rows in group_rows(priced_matches, season_key).values():
        match_counts = Counter(club for row in rows for club in get_teams(row))
        design_matrix = [
            [1, *((r["home_team"] == c) - (r["away_team"] == c) for c in match_counts)]
            for r in rows
        ]
        log_price_ratios = [
            math.log(row["away_win_opening"] / row["home_win_opening"]) for row in rows
        ]
        ridge = np.eye(len(match_counts) + 1)[1:]
        solution = np.linalg.lstsq(
            np.vstack([design_matrix, ridge]),
            log_price_ratios + [0] * len(match_counts),
        )[0]
        advantage, *strengths = np.exp(solution)
        expected += [
            rows[0]
            | dict(club=club, matches=n, strength=strength, home_advantage=advantage)
            for (club, n), strength in zip(match_counts.items(), strengths)
        ]
    assert_same_rows(queries.market_club_ratings(spark, data_dir), expected)


def test_giant_killer_rank(spark, data_dir):
    edges = [
        (row["fallen_giant"], *({*get_teams(row)} - {row["fallen_giant"]}))
        for row in get_matches_with_distinct_teams(data_dir)
        if row["fallen_giant"] is not None
    ]
    clubs = sorted({club for edge in edges for club in edge})
    adjacency = np.zeros((len(clubs), len(clubs)))
    for edge in edges:
        adjacency[tuple(map(clubs.index, edge))] += 1
    transitions = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(clubs)) - 0.85 * transitions.T, np.full(len(clubs), 0.15)
    )
    expected = [
        dict(zip(("club", "kills", "falls", "score"), row))
        for row in zip(clubs, adjacency.sum(axis=0), adjacency.sum(axis=1), scores)
    ]
    assert_same_rows(
        queries.giant_killer_rank(spark, data_dir), expected, tolerance=1e-8
    )


def test_fair_probabilities_sum_to_one_for_extreme_prices(dataset):
    prices = [1.0000001, 1.001, 1.3, 3.0, 50.0, 1e6, 3e38]
    markets = [
        (home, draw, away) for home in prices for draw in prices for away in prices
    ]
    data = dataset(
        historical_odds=[odds(str(market), "A", "B", market) for market in markets]
    )
    probabilities = collect_sorted_tuples(
        fair_probabilities(data.odds), "p_home", "p_draw", "p_away"
    )
    assert [sum(market) for market in probabilities] == pytest.approx(
        [1] * len(markets), abs=1e-12
    )
