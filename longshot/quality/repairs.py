"""Reconcile the fixture feed and the odds site's prices into one canonical row per match.

An equi-join of the two sources requires identical team names on the same sides. This module
matches records to fixtures by normalized name and time instead. Home and away may be swapped, and
one matching team is enough if the match was played.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.matches import (
    as_flag,
    fallen_giant,
    favourite_won,
    has_result,
    is_surprise,
)
from longshot.functions.names import fold
from longshot.functions.prices import known
from longshot.operators.keyed import join_lookup, latest_per_key, never_broadcast
from longshot.operators.nearest import nearest_join
from longshot.operators.reshape import stack_columns
from longshot.schemas import CLOSING, FIXTURE_KEY, GOALS, OPENING, PRICES, SCORES, TEAMS
from longshot.session import run_concurrently, materialize
from longshot.settings import DEFAULT_RULES, Rules

# Maximum time between a record's last price change and its fixture's kick-off.
MAX_DISTANCE = timedelta(hours=24)

_FOLDED_NAME_COLUMNS = ("home", "away")
# Join key placeholder for the side that need not match. No team name normalizes to this value.
_WILDCARD = "*"
_OTHER_SIDE = {
    name: opposite
    for group in (OPENING, CLOSING, SCORES)
    for name, opposite in zip(group, reversed(group))
}


def _folded_team_names() -> list[Column]:
    return [
        fold(F.col(team)).alias(side) for side, team in zip(_FOLDED_NAME_COLUMNS, TEAMS)
    ]


def _best_fixtures(records: DataFrame, schedule: DataFrame, sides: int) -> DataFrame:
    """Return each record's best fixture among those matching on at least ``sides`` team names.

    Each way of matching gets its own join key for the nearest-fixture lookup. This keeps the cost
    linear rather than quadratic under skew, such as one club playing a third of all matches.
    """

    def with_join_keys(df: DataFrame) -> DataFrame:
        if sides == 1:
            home, away = map(F.col, _FOLDED_NAME_COLUMNS)
            other_columns = (
                name for name in df.columns if name not in _FOLDED_NAME_COLUMNS
            )
            df = df.select(
                *other_columns,
                stack_columns(home=[home, _WILDCARD], away=[_WILDCARD, away]),
            )
        return df.where((F.col("home") != "") & (F.col("away") != ""))

    home, away = map(F.col, _FOLDED_NAME_COLUMNS)
    orientations = stack_columns(
        swapped=[False, True], home=[home, away], away=[away, home]
    )
    keyed_records = with_join_keys(
        records.select("id", "season", "closing_time", "updated_at", orientations)
    )
    join_keys = ["season", *_FOLDED_NAME_COLUMNS]
    time_columns = ("closing_time", "date")
    nearest = nearest_join(
        keyed_records,
        with_join_keys(schedule),
        join_keys,
        *time_columns,
        "id",
        earlier_wins=False,
    )
    distance = F.abs(F.col("date") - F.col("closing_time"))
    columns = [*FIXTURE_KEY, "date", *GOALS, "swapped", "updated_at"]
    best_fixture = F.min_by(
        F.struct(*columns), F.struct(distance, "swapped", *FIXTURE_KEY)
    )
    matched = (
        nearest.where(distance <= MAX_DISTANCE)
        .groupBy("id")
        .agg(best_fixture.alias("best"))
    )
    return matched.select("id", "best.*", F.lit(sides).alias("sides"))


def match_odds_to_fixtures(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return the matching fixture for each odds ``id``, omitting unmatched records.

    Candidates are the season's fixtures within ``MAX_DISTANCE`` of the closing time whose names
    match on both ``sides``, as given or ``swapped``; one side is enough for a record with a result.
    They are ranked by most matching sides, nearest time, unswapped first, then lowest fixture key.
    """
    dated_odds = odds.dropna(subset=["closing_time"])
    played = has_result().alias("played")
    records, schedule = run_concurrently(
        lambda: materialize(
            dated_odds.select(
                "id",
                "season",
                "closing_time",
                "updated_at",
                played,
                *_folded_team_names(),
            )
        ),
        lambda: materialize(
            fixtures.select(*FIXTURE_KEY, "date", *GOALS, *_folded_team_names())
        ),
    )
    fully_matched = materialize(_best_fixtures(records, schedule, sides=2))
    unmatched = materialize(
        records.where("played").join(never_broadcast(fully_matched), "id", "anti")
    )
    return fully_matched.union(
        materialize(_best_fixtures(unmatched, schedule, sides=1))
    )


def repaired_matches(
    odds: DataFrame, matched_odds: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate the output of ``match_odds_to_fixtures`` to one repaired row per fixture.

    Prices and score come from the record with the most matching sides, then the latest update;
    ``merged_ids`` counts all of the fixture's records. Teams, round and date come from the fixture,
    as does the score if the record has none. Home and away prices and scores are exchanged for
    swapped records, and the flags are computed from the repaired values.
    """
    order_columns = ["sides", "updated_at", "id"]
    deduplicated = latest_per_key(
        matched_odds, FIXTURE_KEY, order_columns, merged_ids=F.count("*")
    )
    records = odds.select(
        "id", "competition", *(known(p).alias(p) for p in PRICES), *SCORES
    )
    aligned_columns = {
        name: F.when(F.col("swapped"), F.col(opposite)).otherwise(F.col(name))
        for name, opposite in _OTHER_SIDE.items()
    }
    filled_scores = {
        score: F.when(has_result(), F.col(score)).otherwise(F.col(goals))
        for score, goals in zip(SCORES, GOALS)
    }
    repaired = (
        deduplicated.join(never_broadcast(records), "id")
        .withColumns(aligned_columns)
        .withColumns(filled_scores)
    )
    return repaired.select(
        *(
            "id",
            "competition",
            "season",
            "round",
            "date",
            *TEAMS,
            "swapped",
            "merged_ids",
        ),
        *PRICES,
        *SCORES,
        as_flag(is_surprise(rules.surprise_price)).alias("surprise"),
        fallen_giant(rules.surprise_price).alias("fallen_giant"),
        as_flag(favourite_won(rules.favourite_gap)).alias("favourite_won"),
    )


def unrepaired_odds(
    odds: DataFrame, matched_odds: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return records missing from ``matches``, with a ``reason`` and ``kept_id`` for duplicates."""
    records = odds.select("id", "competition", "season", *TEAMS, "closing_time")
    canonical_ids = never_broadcast(
        matches.select(F.col("id").alias("kept_id"), *FIXTURE_KEY)
    )
    id_mapping = join_lookup(
        matched_odds.select("id", *FIXTURE_KEY), canonical_ids, FIXTURE_KEY
    ).select("id", "kept_id")
    reason = (
        F.when(F.isnotnull("kept_id"), "duplicate")
        .when(F.isnull("closing_time"), "no_closing_time")
        .otherwise("no_fixture")
    )
    joined = records.join(never_broadcast(id_mapping), "id", "left")
    return joined.where(~F.equal_null("id", "kept_id")).withColumn("reason", reason)
