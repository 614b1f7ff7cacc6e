"""Test that standings match whether a league stage is computed in one task or across many."""

from itertools import permutations

from longshot.analytics.clubs import league_standings
from longshot.session import ROWS_PER_TASK, settings_changed
from tests.support.compare import assert_same_rows
from tests.support.tables import run_reference_query, fixture
from tests.test_query_plans import get_physical_plan


def test_only_large_league_stages_are_materialized_and_reshuffled(spark, dataset):
    large_stage = [
        fixture(home, away, i % 7 + 1, goals=(i % 3, i % 2), league="Large")
        for i, (home, away) in enumerate(permutations("ABCDE", 2))
    ]
    data = dataset(
        fixtures=[
            *large_stage,
            fixture("X", "Y", 1, goals=(1, 1)),
            fixture("Y", "Z", 3),
        ]
    )
    expected = run_reference_query(data.folder, "league_standings")

    standings_df = league_standings(data.fixtures)
    plan = get_physical_plan(standings_df)
    assert plan.count("Exchange") == 1 and "ExistingRDD" not in plan
    assert_same_rows(standings_df, expected)
    with settings_changed(spark, {ROWS_PER_TASK: "12"}):
        assert_same_rows(league_standings(data.fixtures), expected)
