"""Surprise analytics: frequency, size, affected clubs, timing and threshold sensitivity."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.functions.matches import (
    select_by_favourite,
    has_result,
    is_surprise,
    outcome,
    outcome_price,
    surprise_probability,
    winning_favourite_gap,
)
from longshot.functions.prices import are_valid_prices
from longshot.operators.keyed import join_lookup, never_broadcast
from longshot.operators.ordered import ordered_groups, previous
from longshot.operators.ranking import top_per_group
from longshot.quality.matching import with_nearest_fixture
from longshot.schemas import OPENING, OUTCOMES, PAIRING_KEY, SCORES, TEAMS, WIN_PRICES
from longshot.settings import DEFAULT_RULES, Rules

SURPRISE_PRICE_THRESHOLDS = tuple(halves / 2 for halves in range(4, 21))
FAVOURITE_GAP_THRESHOLDS = tuple(quarters / 4 for quarters in range(1, 13))
FULL_REST_DAYS = 14


def surprise_rollup(odds: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare observed and expected surprises by competition, by season, by both and overall.

    A null competition or season marks a total over that dimension. The cube runs on pre-aggregated
    groups, so each match is aggregated once instead of four times.
    """
    surprise_counts = {
        f"{name}_surprises": F.count_if((F.col("outcome") == name) & F.col("surprise"))
        for name in OUTCOMES
    }
    measures = {
        "matches": F.count("*"),
        **surprise_counts,
        "expected_surprises": F.sum("expected"),
    }
    total_surprises = reduce(operator.add, map(F.col, surprise_counts))
    return (
        odds.where(has_result() & are_valid_prices(*OPENING))
        .withColumns(
            {
                "outcome": outcome(),
                "surprise": is_surprise(rules.surprise_price),
                "expected": surprise_probability(rules.surprise_price),
            }
        )
        .groupBy("competition", "season")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube("competition", "season")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "competition",
            "season",
            "matches",
            *surprise_counts,
            (total_surprises / F.col("matches")).alias("surprise_rate"),
            "expected_surprises",
        )
    )


def threshold_sweep(
    odds: DataFrame,
    surprise_prices: Sequence[float] = SURPRISE_PRICE_THRESHOLDS,
    favourite_gaps: Sequence[float] = FAVOURITE_GAP_THRESHOLDS,
) -> DataFrame:
    """Count each competition's surprises and favourite wins at every candidate threshold.

    All thresholds are evaluated in a single pass, without duplicating match rows per threshold.
    """
    candidates = [("surprise", float(price)) for price in surprise_prices]
    candidates += [("favourite", float(gap)) for gap in favourite_gaps]
    measures, thresholds = (F.lit(list(values)) for values in zip(*candidates))
    hit_counts = F.array(
        *(F.count_if(F.col(measure) >= threshold) for measure, threshold in candidates)
    )
    return (
        odds.where(has_result())
        .withColumns(
            {"surprise": outcome_price(), "favourite": winning_favourite_gap()}
        )
        .groupBy("competition")
        .agg(F.count("*").alias("matches"), hit_counts.alias("hits"))
        .select("competition", "matches", F.posexplode("hits").alias("trial", "hits"))
        .select(
            "competition",
            F.get(measures, "trial").alias("measure"),
            F.get(thresholds, "trial").alias("threshold"),
            "matches",
            "hits",
            (F.col("hits") / F.col("matches")).alias("hit_rate"),
        )
    )


def most_upset_clubs(surprises: DataFrame, count: int = 10) -> DataFrame:
    """Return the clubs upset most often in each season, across competitions, including ties."""
    upset_counts = (
        surprises.where(F.isnotnull("fallen_giant"))
        .groupBy("season", "competition", F.col("fallen_giant").alias("club"))
        .agg(
            F.count("*").alias("falls"),
            F.count_if(F.col("fallen_giant") == F.col("home")).alias("home_falls"),
            F.min("round").alias("first_round"),
            F.max("round").alias("last_round"),
        )
    )
    return top_per_group(upset_counts, ["season"], [F.desc("falls")], count)


def biggest_surprises(
    odds: DataFrame, count: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``count`` highest-priced surprises in each competition, across all seasons."""
    surprises = odds.select(
        "competition",
        "id",
        *PAIRING_KEY,
        *SCORES,
        outcome().alias("outcome"),
        outcome_price().alias("price"),
    ).where(are_valid_prices("price") & (F.col("price") >= rules.surprise_price))
    top_surprises = top_per_group(
        surprises, ["competition"], [F.desc("price"), "id"], count
    )
    return top_surprises.select("competition", "position", *surprises.columns[1:])


def cumulative_season_surprises(round_counts: DataFrame) -> DataFrame:
    """Compare each season's running total of surprises with earlier seasons at the same round.

    Window partitions hold the rounds of one season or the seasons of one round, never match rows.
    """
    running_window = Window.partitionBy("competition", "season").orderBy("round")
    prior_seasons_window = (
        Window.partitionBy("competition", "round")
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        round_counts.groupBy("competition", "season", "round")
        .agg(F.sum("surprises").alias("surprises"))
        .withColumn("cumulative", F.sum("surprises").over(running_window))
        .drop("surprises")
        .withColumns(
            {
                "earlier_seasons": F.count("*").over(prior_seasons_window),
                "earlier_mean": F.avg("cumulative").over(prior_seasons_window),
                "previous_cumulative": F.last("cumulative").over(prior_seasons_window),
            }
        )
    )


def rest_days(fixtures: DataFrame) -> DataFrame:
    """Compute calendar days since the club's previous kick-off, per season, club and kick-off."""
    kickoffs = fixtures.select(
        "season", "date", F.explode(F.array(*TEAMS)).alias("club")
    )
    timeline = ordered_groups(kickoffs.distinct(), ["season", "club"], ["date"])
    return timeline.scan(before=previous(F.col("date"))).rows.select(
        "season", "club", "date", F.datediff("date", "before").alias("rest_days")
    )


def surprises_by_rest_days(
    odds: DataFrame, fixtures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the surprise rate by favourite side and rest days, capped at ``FULL_REST_DAYS``."""
    favourite_matches = (
        odds.where(has_result() & are_valid_prices(*WIN_PRICES))
        .select(
            "id",
            *PAIRING_KEY,
            "closing_time",
            select_by_favourite("home", "away").alias("favourite_side"),
            is_surprise(rules.surprise_price).alias("surprise"),
        )
        .where(F.isnotnull("favourite_side"))
    )
    favourite_club = F.when(F.col("favourite_side") == "home", F.col("home_team"))
    matches_with_dates = with_nearest_fixture(favourite_matches, fixtures).withColumn(
        "club", favourite_club.otherwise(F.col("away_team"))
    )
    rest_days_col = F.col("rest_days")
    return (
        join_lookup(
            matches_with_dates,
            never_broadcast(rest_days(fixtures)),
            ["season", "club", "date"],
            "inner",
        )
        .withColumn(
            "rest_days",
            F.when(rest_days_col > FULL_REST_DAYS, FULL_REST_DAYS).otherwise(
                rest_days_col
            ),
        )
        .groupBy("favourite_side", "rest_days")
        .agg(F.count("*").alias("matches"), F.count_if("surprise").alias("surprises"))
        .withColumn("surprise_rate", F.col("surprises") / F.col("matches"))
    )
