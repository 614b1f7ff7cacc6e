"""Test the staging and fact tables of a small league against manually computed results."""

import time

import pyarrow.parquet as pq
import pytest

from longshot.facts import queries
from longshot.facts.matches import build_flagged_matches
from longshot.settings import Rules
from longshot.sources.dataset import Dataset
from longshot.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import fixture, odds

OLD, NEW = "2024-2025", "2025-2026"
MATCHES = [
    ("upset at exactly 4", OLD, 1, "A", "B", (4.0, 3.5, 1.75), (2, 1)),
    ("surprise draw", OLD, 1, "C", "D", (1.5, 4.0, 6.0), (1, 1)),
    ("gap of exactly 0.5", OLD, 2, "A", "C", (2.0, 3.25, 2.5), (1, 0)),
    ("gap too small", OLD, 2, "B", "D", (2.25, 3.25, 2.5), (1, 0)),
    ("no giant to fall", OLD, 3, "D", "A", (2.5, 4.0, 2.5), (0, 0)),
    ("away upset", OLD, 3, "B", "C", (1.5, 3.75, 5.0), (0, 1)),
    ("no fixture", OLD, None, "X", "A", (1.5, 3.75, 5.0), (3, 0)),
    ("away favourite wins", NEW, 1, "A", "B", (3.0, 3.25, 2.0), (0, 2)),
    ("unplayed", NEW, 2, "B", "A", (4.5, 4.0, 1.5), (None, None)),
]


def test_match_flags_handle_edge_cases(dataset):
    data = dataset(
        historical_odds=[
            odds("gap short as floats", "A", "B", (1.6, 3.5, 2.1), (1, 0)),
            odds("not a number", "A", "B", (float("nan"), 3.5, 9.0), (1, 0)),
            odds("ten beats two", "A", "B", (1.25, 5.0, 9.0), (10, 2)),
        ]
    )

    def collect_flags(**options):
        matches_df = build_flagged_matches(data.odds, data.fixtures, **options)
        return [
            row[1:]
            for row in collect_sorted_tuples(
                matches_df, "id", "surprise", "favourite_won"
            )
        ]

    assert collect_flags() == [(0, 0), (0, 0), (0, 1)]
    assert collect_flags(text_scores=True) == [(0, 0), (0, 0), (1, 0)]
    assert collect_flags(rules=Rules(surprise_price=1.5, favourite_gap=0.4)) == [
        (1, 1),
        (0, 0),
        (0, 1),
    ]
