"""Test exact tail probabilities and season simulations against brute-force enumeration."""

from collections import Counter
from fractions import Fraction
from itertools import product
from math import comb, prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from longshot.models import queries
from longshot.models.projections import project_season
from longshot.operators.tails import tail_probabilities
from longshot.session import ROWS_PER_TASK, settings_changed
from longshot.sources.dataset import Dataset
from tests.support.by_hand import group_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import run_reference_query, fixture

POINTS = {"home": (3, 0), "draw": (1, 1), "away": (0, 3)}


def reference_significance(data_dir):
    trials = []
    for row in run_reference_query(data_dir, "judged_odds"):
        teams = {side: row[f"{side}_team"] for side in ("home", "away")}
        if (
            row["outcome"]
            and row["opening_chances"]
            and len(set(teams.values()) - {None}) == 2
        ):
            for side, loss_index in (("home", 2), ("away", 0)):
                upset_indices = (
                    [loss_index, 1] if row["favourite"] == side else [loss_index]
                )
                if prob := sum(
                    row["opening_chances"][i]
                    for i in upset_indices
                    if row["opening"][i] >= 4
                ):
                    is_upset = row["fallen_giant"] == teams[side]
                    trials.append(((row["competition"], teams[side]), prob, is_upset))
    rows = []
    for (competition, club), club_trials in group_rows(
        trials, lambda trial: trial[0]
    ).items():
        pmf = np.ones(1)
        upset_count = sum(is_upset for *_, is_upset in club_trials)
        for _, prob, _ in club_trials:
            pmf = np.append(pmf * (1 - prob), 0) + np.append(0, pmf * prob)
        rows.append(
            dict(
                competition=competition,
                club=club,
                at_risk=len(club_trials),
                falls=upset_count,
            )
            | dict(
                expected_falls=sum(prob for _, prob, _ in club_trials),
                p_value=pmf[upset_count:].sum(),
            )
        )
    rows.sort(key=lambda row: row["p_value"])
    scaled_p_values = [
        row["p_value"] * len(rows) / rank for rank, row in enumerate(rows, 1)
    ]
    return [
        row | {"q_value": min(scaled_p_values[index:])}
        for index, row in enumerate(rows)
    ]


def test_significance_matches_reference(spark, data_dir):
    actual_df = queries.fallen_giant_significance(spark, data_dir)
    assert_same_rows(actual_df, reference_significance(data_dir))


def test_significance_with_clubs_and_ranks_split_across_tasks(
    spark, small_dir, tiny_tasks
):
    actual_df = queries.fallen_giant_significance(spark, small_dir)
    assert_same_rows(actual_df, reference_significance(small_dir))


def test_extreme_tail_probability_is_exact_for_many_trials(spark):
    trials_df = spark.range(4000).withColumns(
        {"group": F.lit(0), "chance": F.lit(0.5), "hit": F.col("id") < 2600}
    )
    exact = Fraction(sum(comb(4000, hits) for hits in range(2600, 4001)), 2**4000)
    assert tail_probabilities(
        trials_df, ["group"]
    ).first().p_value / exact == pytest.approx(1, rel=1e-12)


@pytest.mark.parametrize(
    "rows_per_task", ["1000", "4"], ids=["in a task", "over the cluster"]
)
def test_simulated_standings_approximate_exact_enumeration(
    spark, dataset, rows_per_task
):
    played = {
        "AB": (2, 0),
        "AC": (1, 0),
        "AD": (1, 0),
        "BC": (1, 1),
        "CD": (3, 0),
        "EC": (0, 1),
    }
    # Outcome weights (home win, draw, away win), derived from the results above.
    remaining = dict(
        BA=(1, 2, 1), CA=(2, 1, 1), CB=(3, 1, 1), DC=(2, 2, 2), DE=(1, 1, 1)
    )
    points = Counter(A=9, B=1, C=7, D=0, E=0)
    mean_points = Counter()
    first_place_probs = Counter()
    last_place_probs = Counter()
    for outcomes in product(range(3), repeat=len(remaining)):
        prob = prod(
            weights[i] / sum(weights)
            for i, weights in zip(outcomes, remaining.values())
        )
        final_points = points.copy()
        for clubs, outcome in zip(remaining, outcomes):
            final_points.update(dict(zip(clubs, list(POINTS.values())[outcome])))
        mean_points.update({club: prob * total for club, total in final_points.items()})
        for place_probs, agg_fn in ((first_place_probs, max), (last_place_probs, min)):
            tied_clubs = [
                club
                for club in final_points
                if final_points[club] == agg_fn(final_points.values())
            ]
            place_probs.update(dict.fromkeys(tied_clubs, prob / len(tied_clubs)))
    expected = [
        ("Regular Season", club, points[club], "".join(remaining).count(club))
        + (mean_points[club], first_place_probs[club], last_place_probs[club])
        for club in points
    ]
    expected += [("Done", "A", 3, 0, 3, 1, 0), ("Done", "B", 0, 0, 0, 0, 1)]

    rows = [fixture(*clubs, goals=goals) for clubs, goals in played.items()]
    rows += [fixture(*clubs, 2, (1, None)) for clubs in remaining]
    rows += [
        fixture("A", "B", "Done - 1", (1, 0)),
        fixture("A", "Z", "Final"),
        fixture("Z", "Z"),
    ]
    rows += [fixture("Y", "A", season="2024-2025")]
    with settings_changed(spark, {ROWS_PER_TASK: rows_per_task}):
        actual = project_season(dataset(fixtures=rows).fixtures, "2025-2026")
    actual = sorted(tuple(row.values()) for row in collect_rows(actual.drop("league")))
    for actual_row, expected_row in zip(actual, sorted(expected), strict=True):
        assert actual_row[:5] == pytest.approx(expected_row[:5])
        assert actual_row[5:] == pytest.approx(expected_row[5:], abs=0.015)
        assert [prob == 0 for prob in actual_row[5:]] == [
            prob == 0 for prob in expected_row[5:]
        ]


def test_probabilities_are_independent_of_partitioning(spark, small_dir, monkeypatch):
    fixtures_df = Dataset(spark, small_dir).fixtures
    baseline = collect_rows(project_season(fixtures_df, "2025-2026", runs=600))
    assert any(0 < row["first_chance"] < 1 for row in baseline)
    monkeypatch.setattr("longshot.models.projections._DRAWS_PER_TASK", 5000)
    for rows_per_task in ("100000", "4"):
        with settings_changed(spark, {ROWS_PER_TASK: rows_per_task}):
            assert_same_rows(
                project_season(fixtures_df, "2025-2026", runs=600), baseline
            )


def test_projections_use_latest_standings_and_probabilities_sum_to_one(spark, data_dir):
    actual_df = queries.simulate_season_outcomes(spark, data_dir)
    standings = sorted(
        run_reference_query(data_dir, "league_standings"), key=lambda row: row["round"]
    )
    key_columns = ["league", "stage", "club"]
    latest = {
        tuple(map(row.get, key_columns)): row
        for row in standings
        if row["season"] == "2025-2026"
    }
    assert_same_rows(actual_df.select(*key_columns, "points"), latest.values())
    for clubs in group_rows(
        collect_rows(actual_df), lambda row: (row["league"], row["stage"])
    ).values():
        for name in ("first_chance", "last_chance"):
            assert sum(club[name] for club in clubs) == pytest.approx(1)
