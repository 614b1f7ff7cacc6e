"""Club analytics: upcoming fixtures, league standings, form and win streaks as favourite."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longshot.functions.labels import round_number, round_stage
from longshot.functions.matches import (
    select_by_favourite,
    select_by_outcome,
    has_result,
    has_distinct_teams,
    outcome,
    price_gap,
)
from longshot.functions.numbers import array_sum
from longshot.functions.prices import are_valid_prices
from longshot.functions.times import timestamp_literal
from longshot.operators.keyed import join_lookup
from longshot.operators.ordered import ordered_groups, recent, running_sum
from longshot.operators.ranking import top_per_group, with_position
from longshot.operators.reshape import stack_columns, with_computed
from longshot.schemas import FIXTURE_KEY, GOALS, TEAMS, WIN_PRICES
from longshot.session import rows_per_task, materialize_iteration
from longshot.settings import DEFAULT_RULES, Rules

_STAGE_KEY = ("league", "season", "stage")
_GOAL_COLUMNS = ("goals_for", "goals_against")
_STAT_COLUMNS = ("played", *_GOAL_COLUMNS, "points")
_RANKING_COLUMNS = ("points", "goal_difference", "goals_for")


def next_fixtures(fixtures: DataFrame, as_of: datetime, count: int = 50) -> DataFrame:
    """Return the first ``count`` fixtures after ``as_of`` for each league and season."""
    upcoming = fixtures.where(F.col("date") > timestamp_literal(as_of))
    return top_per_group(
        upcoming, ["league", "season"], ["date", *TEAMS, "round"], count
    ).select("league", "season", "position", "date", "weekday", "round", *TEAMS)


def explode_club_appearances(fixtures: DataFrame) -> DataFrame:
    """Explode each fixture between distinct clubs into one row per club.

    Adds ``side``, ``club`` and ``tally``. The tally is null for unplayed matches; otherwise it is a
    struct of ``played`` (1), ``goals_for``, ``goals_against`` and ``points``.
    """
    home_goals, away_goals = (F.col(name).cast("long") for name in GOALS)
    stacked_sides = stack_columns(
        side=["home", "away"],
        club=[F.col(team) for team in TEAMS],
        goals_for=[home_goals, away_goals],
        goals_against=[away_goals, home_goals],
    )
    points = select_by_outcome(3, 1, 0, scores=_GOAL_COLUMNS)
    match_stats = F.struct(
        F.lit(1).alias("played"), *_GOAL_COLUMNS, points.alias("points")
    )
    return (
        fixtures.where(has_distinct_teams())
        .select("*", stacked_sides)
        .withColumn("tally", F.when(has_result(GOALS), match_stats))
        .drop(*_GOAL_COLUMNS)
    )


def league_standings(fixtures: DataFrame) -> DataFrame:
    """Compute the standings after each numbered round, per league, season and stage.

    Totals carry forward for clubs that do not play in a round. Clubs tied on points, goal
    difference and goals scored share a position. A league stage that fits in one task is shuffled
    once. For larger ones, arrays and windows scale with the number of rounds, never of clubs.
    """
    round_label = F.col("round")
    valid_fixtures = fixtures.where(has_distinct_teams())
    round_fixtures = with_computed(
        valid_fixtures, stage=round_stage(round_label), round=round_number(round_label)
    )
    round_fixtures = round_fixtures.where(F.isnotnull("round"))
    max_rows = 2 * F.sum("count") * F.count("*")
    stages = round_fixtures.groupBy(*_STAGE_KEY, "round").count().groupBy(*_STAGE_KEY)
    stages = stages.agg(
        F.collect_list("round").alias("rounds"), max_rows.alias("most_rows")
    )
    # Materialize this small table for accurate size statistics, so joins do not shuffle fixtures.
    large_stages = materialize_iteration(
        stages.where(F.col("most_rows") > rows_per_task(fixtures.sparkSession))
    )
    if large_stages.isEmpty():
        return _compute_small_standings(round_fixtures)
    club_stats = _aggregate_club_stats(
        join_lookup(round_fixtures, large_stages, _STAGE_KEY, "semi")
    )
    standings = _compute_running_totals(
        join_lookup(club_stats, large_stages, _STAGE_KEY, "inner")
    )
    ranked = with_position(
        standings, [*_STAGE_KEY, "round"], _RANKING_COLUMNS, "club"
    ).drop("goal_difference")
    return _compute_small_standings(
        join_lookup(round_fixtures, large_stages, _STAGE_KEY, "anti")
    ).unionByName(ranked)


def _compute_small_standings(fixtures: DataFrame) -> DataFrame:
    # Use a hash as the leading sort key so the sorts below rarely need to compare strings.
    stage_keys = ["stage_hash", *_STAGE_KEY]
    partitioned = fixtures.withColumn(
        "stage_hash", F.xxhash64(*_STAGE_KEY)
    ).repartition("stage_hash")
    round_arrays = F.collect_set(F.sort_array(F.map_keys("tallies"))).over(
        Window.partitionBy(*stage_keys)
    )
    club_stats = _aggregate_club_stats(partitioned, stage_keys).withColumn(
        "rounds", F.array_distinct(F.flatten(round_arrays))
    )
    standings = _compute_running_totals(club_stats, stage_keys).withColumn(
        "round_hash", F.xxhash64(stage_keys[0], "round")
    )
    rank_window = Window.partitionBy("round_hash", *stage_keys, "round").orderBy(
        *map(F.desc, _RANKING_COLUMNS)
    )
    ranked = standings.withColumn("position", F.rank().over(rank_window))
    return ranked.drop("stage_hash", "round_hash", "goal_difference")


def _aggregate_club_stats(
    fixtures: DataFrame, stage_keys: Sequence[str] = _STAGE_KEY
) -> DataFrame:
    """Return one row per stage and club with ``tallies``, a map from round to the club's stats."""
    return (
        explode_club_appearances(fixtures)
        .groupBy(*stage_keys, "club", "round")
        .agg(
            F.struct(
                *(F.sum(f"tally.{name}").alias(name) for name in _STAT_COLUMNS)
            ).alias("tally")
        )
        .groupBy(*stage_keys, "club")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("round", "tally"))).alias(
                "tallies"
            )
        )
    )


def _compute_running_totals(
    club_stats: DataFrame, stage_keys: Sequence[str] = _STAGE_KEY
) -> DataFrame:
    """Compute running totals of each club's ``tallies`` over all of its stage's ``rounds``."""
    running_window = Window.partitionBy("club_hash", *stage_keys, "club").orderBy(
        "round"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = (
        F.coalesce(F.sum(f"tally.{name}").over(running_window), F.lit(0))
        for name in _STAT_COLUMNS
    )
    round_stats = F.try_element_at("tallies", "round").alias("tally")
    return (
        club_stats.withColumn("club_hash", F.xxhash64(*stage_keys, "club"))
        .withColumn("round", F.explode("rounds"))
        .select("club_hash", *stage_keys, "round", "club", round_stats)
        .withColumns(dict(zip(_STAT_COLUMNS, totals)))
        .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
        .drop("club_hash", "tally")
    )


def club_form(fixtures: DataFrame, num_matches: int = 5) -> DataFrame:
    """Compute both clubs' totals over their last ``num_matches`` results before each fixture.

    A club's timeline has a lookup row for each fixture and a result row (``tells``) for each played
    match. Lookup rows sort first on equal timestamps, so a fixture's form never includes its own
    result or a simultaneous one.
    """
    match_stats = F.col("tally")
    is_result_row = F.col("tells")
    result_row_flags = F.when(match_stats.isNull(), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    timeline = (
        explode_club_appearances(fixtures)
        .withColumn("tells", F.explode(result_row_flags))
        .select(
            *FIXTURE_KEY,
            "side",
            "club",
            "date",
            is_result_row,
            F.when(is_result_row, match_stats).alias("tally"),
        )
    )
    club_groups = ordered_groups(timeline, ["club"], ["date", "tells", *FIXTURE_KEY])
    return (
        club_groups.scan(form=recent("tally", num_matches))
        .rows.where(~is_result_row)
        .select(
            *FIXTURE_KEY,
            "side",
            "club",
            F.size("form").alias("form_matches"),
            array_sum(F.col("form.points")).cast("int").alias("form_points"),
            *(array_sum(F.col(f"form.{name}")).alias(name) for name in _GOAL_COLUMNS),
        )
    )


def favourite_streaks(odds: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each club's record as clear favourite, with its longest and current win streaks.

    A running count of non-wins serves as the streak id (gaps and islands): each group is one
    non-win and the wins that follow it.
    """
    favourite_matches = (
        odds.dropna(subset=[*TEAMS, "closing_time"])
        .where(
            has_result()
            & are_valid_prices(*WIN_PRICES)
            & (price_gap() >= rules.favourite_gap)
        )
        .select(
            select_by_favourite(*map(F.col, TEAMS)).alias("club"),
            "closing_time",
            "id",
            (select_by_favourite("home", "away") == outcome()).alias("won"),
        )
    )
    won_at = F.when(F.col("won"), F.col("closing_time"))
    streaks = (
        ordered_groups(favourite_matches, ["club"], ["closing_time", "id"])
        .scan(run=running_sum((~F.col("won")).cast("int")))
        .rows.groupBy("club", "run")
        .agg(
            F.count("*").alias("matches"),
            F.count_if("won").alias("wins"),
            F.min(won_at).alias("streak_start"),
            F.max(won_at).alias("streak_end"),
        )
    )
    longest_then_earliest = F.struct("wins", -F.col("run"))
    return streaks.groupBy("club").agg(
        F.sum("matches").alias("matches"),
        F.sum("wins").alias("wins"),
        F.max("wins").alias("longest_streak"),
        F.max_by("streak_start", longest_then_earliest).alias("streak_start"),
        F.max_by("streak_end", longest_then_earliest).alias("streak_end"),
        F.max_by("wins", "run").alias("current_streak"),
    )
