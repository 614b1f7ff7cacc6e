"""Test sketch estimates and fuzzy name matching against exact results."""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from longshot.analytics.prices import QUANTILES
from longshot.analytics.queries import approx_price_quantiles
from longshot.quality import captures, queries
from longshot.schemas import OPENING, OUTCOMES, TEAMS
from longshot.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.tables import read_rows


def test_quantiles_are_observed_prices_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "historical_odds"):
        for outcome, column in zip(OUTCOMES, OPENING):
            if 1 < (row[column] or 0) < float("inf"):
                groups[row["competition"], outcome].append(row[column])
                groups[None, outcome].append(row[column])

    for row in collect_rows(approx_price_quantiles(spark, data_dir)):
        prices = sorted(groups.pop((row["competition"], row["outcome"])))
        assert row["prices"] == len(prices)
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(prices, row[name]) + 1, bisect_right(prices, row[name]) + 1
            )
            rank_error = min(abs(rank - quantile * len(prices)) for rank in ranks)
            assert rank_error <= len(prices) / 500 + 1
    assert not groups


def test_captured_match_estimates_are_within_five_percent(spark, data_dir):
    daily_urls = {
        (row["captured_at"].date(), row["match_url"])
        for row in read_rows(data_dir, "payloads")
    }
    actual = collect_rows(queries.approx_captured_matches(spark, data_dir))
    assert sorted(row["day"] for row in actual) == sorted(
        {day for day, _ in daily_urls}
    )
    for row in actual:
        for name, window_days in (
            ("urls_day", 1),
            ("urls_week", 7),
            ("urls_to_date", 10**6),
        ):
            exact = len(
                {
                    url
                    for day, url in daily_urls
                    if 0 <= (row["day"] - day).days < window_days
                }
            )
            assert abs(row[name] - exact) <= max(2, exact / 20)


def test_incremental_payloads_merge_into_stored_sketches(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for day, start_id in (
        ("2026-02-01", 0),
        ("2026-02-09", 150_000),
        ("2026-02-01", 100_000),
    ):
        payloads_df = spark.range(start_id, start_id + 200_000).select(
            F.col("id").cast("string").alias("match_url"),
            F.lit(day).cast("timestamp_ntz").alias("captured_at"),
        )
        sketches_df = captures.update_sketches(payloads_df, warehouse)
    estimates = [
        n
        for _, *counts in collect_sorted_tuples(captures.captured_matches(sketches_df))
        for n in counts
    ]
    exact = [300_000, 300_000, 300_000, 200_000, 200_000, 350_000]
    assert all(
        abs(actual / expected - 1) < 0.05
        for actual, expected in zip(estimates, exact, strict=True)
    )


def assert_hot_urls(report_df, counts):
    total = counts.total()
    actual = collect_rows(report_df)
    assert {row["match_url"] for row in actual} >= {
        u for u, n in counts.items() if n >= total / 100
    }
    for row in actual:
        assert row["total_rows"] == total and counts[row["match_url"]] >= total / 200
        assert abs(row["estimated_rows"] - counts[row["match_url"]]) <= total / 200


def test_hot_url_estimates_are_within_error_bound(spark, data_dir):
    counts = Counter(row["match_url"] for row in read_rows(data_dir, "payloads"))
    assert_hot_urls(queries.approx_hot_match_urls(spark, data_dir), counts)


def test_detects_hot_urls_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    url = F.when(bucket < 330, "a third").when(bucket < 340, "just hot")
    url = url.when(bucket < 344, "not hot")
    payloads_df = spark.range(0, 300_000, 1, 16).select(
        url.otherwise(F.col("id").cast("string")).alias("match_url")
    )
    assert_hot_urls(
        captures.hot_match_urls(payloads_df),
        Counter(payloads_df.toArrow()[0].to_pylist()),
    )


def test_similar_names_returns_all_pairs_meeting_jaccard_threshold(spark, data_dir):
    def extract_trigrams(name):
        normalized = re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", name).lower())
        return {normalized[start : start + 3] for start in range(len(normalized) - 2)}

    fixture_names, odds_names = (
        {row[team] for row in read_rows(data_dir, table) for team in TEAMS} - {None}
        for table in ("fixtures", "historical_odds")
    )
    pairs = [
        {
            "fixture_name": left,
            "odds_name": right,
            "similarity": len(a & b) / len(a | b),
        }
        for left in fixture_names - odds_names
        for right in odds_names
        if (a := extract_trigrams(left)) and (b := extract_trigrams(right))
    ]
    expected = [pair for pair in pairs if pair["similarity"] >= 0.6]
    assert_same_rows(queries.approx_similar_team_names(spark, data_dir), expected)
