"""Test every query that has an exact result against sample, edge-case and empty datasets.

Expected rows come from the query's SQL definition, or from a Python reference implementation when
the query cannot be expressed in SQL.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from longshot import catalog
from longshot.definitions import render_definition, has_definition
from tests.support import by_hand
from tests.support.compare import (
    assert_query_schema,
    assert_same_rows,
    assert_same_table,
)
from tests.support.tables import run_sql

QUERIES = catalog.queries()
# Columns whose exact values are unspecified; other tests check their properties.
UNCHECKED_COLUMNS = {"decode_payloads": ["reason"]}
SPLITTING_QUERIES = [
    "bookmaker_margins",
    "build_repaired_matches",
    "club_form",
    "club_pools",
    "favourite_streaks",
    "fixture_change_log",
    "flat_stake_returns",
    "league_standings",
    "odds_version_history",
    "prices_before_kickoff",
    "reconcile_scores",
    "resolve_repeated_pairings",
    "stream_capture_visits",
    "surprises_by_rest_days",
]


def is_exact(name):
    return has_definition(name) or hasattr(by_hand, name)


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    unchecked_columns = UNCHECKED_COLUMNS.get(name, [])
    assert_query_schema(name, result_df)
    if has_definition(name):
        assert_same_table(result_df, run_sql(data_dir, render_definition(name)))
    else:
        assert_same_rows(
            result_df.drop(*unchecked_columns), getattr(by_hand, name)(data_dir)
        )


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks concurrently, since a query on small data uses only one core."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result
    ]
    data_dirs = {
        case["data"]: request.getfixturevalue(f"{case['data']}_dir") for case in cases
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            check, spark, case["name"], data_dirs[case["data"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", list(filter(is_exact, QUERIES)))
def test_result(checks, name, data):
    checks[name, data].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if not is_exact(name)])
def test_approximate_query_schema(spark, name, empty_dir):
    assert_query_schema(name, QUERIES[name](spark, empty_dir))


@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_result_when_skewed_groups_are_split(spark, name, awkward_dir, tiny_tasks):
    check(spark, name, awkward_dir)
