"""Join quality checks for odds and fixtures, whose only join keys are team names and season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.matches import has_result, is_surprise, outcome
from longshot.functions.prices import are_valid_prices
from longshot.functions.times import timestamp_literal
from longshot.operators.keyed import join_lookup, order_keys_for_sort, never_broadcast
from longshot.operators.nearest import nearest_join
from longshot.operators.reshape import stack_columns
from longshot.schemas import GOALS, OPENING, PAIRING_KEY, SCORES, SENTINEL_TIME, TEAMS
from longshot.settings import DEFAULT_RULES, Rules


def unmatched_odds(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return the odds rows that have no matching fixture, with the ``reason``.

    A team name is known if it appears in any fixture of that season, in any league.
    """
    names = fixtures.select(
        "season", F.explode(F.array(*TEAMS)).alias("name")
    ).distinct()
    unmatched = join_lookup(
        odds,
        never_broadcast(fixtures.select(*PAIRING_KEY).distinct()),
        PAIRING_KEY,
        "anti",
    )
    for team in TEAMS:
        known_teams = names.select(
            "season", F.col("name").alias(team), F.lit(1).alias(f"{team}_seen")
        )
        unmatched = join_lookup(unmatched, known_teams, ["season", team])
    home_unknown, away_unknown = (F.isnull(f"{team}_seen") for team in TEAMS)
    reason = (
        F.when(F.isnull("home_team") | F.isnull("away_team"), "missing_team")
        .when(home_unknown & away_unknown, "both_unknown")
        .when(home_unknown, "home_unknown")
        .when(away_unknown, "away_unknown")
        .otherwise("no_pairing")
    )
    return unmatched.select("id", "competition", *PAIRING_KEY, reason.alias("reason"))


def odds_coverage(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Count played fixtures with odds, and with analysis-ready odds, per league and season."""
    is_ready = F.coalesce(has_result() & are_valid_prices(*OPENING), F.lit(False))
    pairings = odds.groupBy(*PAIRING_KEY).agg(F.bool_or(is_ready).alias("is_ready"))
    played = has_result(GOALS)
    ready = F.col("is_ready").eqNullSafe(True)
    return (
        join_lookup(fixtures, never_broadcast(pairings), PAIRING_KEY)
        .groupBy("league", "season")
        .agg(
            F.count("*").alias("scheduled"),
            F.count_if(played).alias("played"),
            F.count_if(played & F.isnotnull("is_ready")).alias("covered"),
            F.count_if(played & ready).alias("ready"),
            F.try_divide(F.count_if(played & ready), F.count_if(played)).alias(
                "ready_share"
            ),
            F.min(F.when(played & ~ready, F.col("date"))).alias("first_gap"),
        )
    )


def with_nearest_fixture(
    odds: DataFrame, fixtures: DataFrame, *columns: str
) -> DataFrame:
    """Join each odds row on the pairing key to the fixture nearest to its ``closing_time``.

    Adds that fixture's ``date``, ``round`` and ``columns``, and the number of ``candidates``.
    Ties go to the earlier date, then the smaller round label. Unmatched rows are dropped.
    """
    candidates = fixtures.select(*PAIRING_KEY, "date", "round", *columns)
    return nearest_join(
        odds, candidates, PAIRING_KEY, "closing_time", "date", left_id="id"
    )


def score_disagreements(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return the matches whose result differs between the two sources, with a ``verdict``."""
    odds_scores = odds.select(
        "id", "competition", *PAIRING_KEY, "closing_time", *SCORES
    )
    has_odds_result = has_result(SCORES)
    has_fixture_result = has_result(GOALS)
    verdict = (
        F.when(~has_odds_result, F.when(has_fixture_result, "odds_missing"))
        .when(~has_fixture_result, "fixture_missing")
        .when(outcome(SCORES) != outcome(GOALS), "outcome_differs")
        .when(F.array(*SCORES) != F.array(*GOALS), "score_differs")
    )
    return (
        with_nearest_fixture(odds_scores, fixtures, *GOALS)
        .select(
            "id", "competition", "season", *SCORES, *GOALS, verdict.alias("verdict")
        )
        .where(F.isnotnull("verdict"))
    )


def _with_match_day(matches: DataFrame, time_column: str) -> DataFrame:
    dated = matches.dropna(subset=[*TEAMS, time_column]).where(
        F.col(time_column) != timestamp_literal(SENTINEL_TIME)
    )
    return dated.withColumn("day", F.col(time_column).cast("date"))


def duplicate_records(odds: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the duplicate ids of matches listed more than once, each with the id to keep.

    Rows are duplicates if they share teams, season and closing day. The row to keep is the most
    recently updated, preferring rows with a result. A duplicate flagged ``is_surprise`` is
    double-counted in the per-round tables.
    """
    match_key = [*PAIRING_KEY, "day"]
    dated = _with_match_day(odds, "closing_time")
    preferred_id = F.max_by("id", F.struct(has_result(), "updated_at", "id"))
    match_counts = dated.groupBy(*order_keys_for_sort(match_key)).agg(
        preferred_id.alias("kept_id"), F.count("*").alias("copies")
    )
    return (
        join_lookup(
            never_broadcast(dated),
            match_counts.where(F.col("copies") > 1),
            match_key,
            "inner",
        )
        .where(F.col("id") != F.col("kept_id"))
        .withColumn("is_surprise", is_surprise(rules.surprise_price).eqNullSafe(True))
        .select("id", "kept_id", "copies", "competition", *match_key, "is_surprise")
    )


def swapped_sides(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return odds rows that match a fixture on their closing day only with home and away swapped.

    Such a row joins to the return leg and so counts in the wrong round; ``round`` is the label
    of the correct fixture.
    """
    home, away = map(F.col, TEAMS)
    orientations = stack_columns(
        home_team=[home, away], away_team=[away, home], as_scheduled=[True, False]
    )
    match_key = [*PAIRING_KEY, "day"]
    only_reversed = (
        _with_match_day(fixtures, "date")
        .select("season", "day", "round", orientations)
        .groupBy(*order_keys_for_sort(match_key))
        .agg(
            F.min("round").alias("round"),
            F.bool_or("as_scheduled").alias("as_scheduled"),
        )
        .where(~F.col("as_scheduled"))
    )
    dated = never_broadcast(_with_match_day(odds, "closing_time"))
    swapped = join_lookup(dated, only_reversed, match_key, "inner")
    return swapped.select("id", "competition", *match_key, "round")
