"""Suggestions for missing team aliases, based on schedules and name similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.names import fold, trigrams
from longshot.operators.keyed import join_lookup, never_broadcast
from longshot.operators.overlaps import HotKeyOverlaps, overlaps
from longshot.operators.reshape import stack_columns
from longshot.operators.similarity import jaccard_similarity_join
from longshot.schemas import PAIRING_KEY, TEAMS
from longshot.session import run_concurrently, materialize

# Join key that still identifies a match when two sources spell one of its teams differently.
MEETING_KEY = ("season", "day", "side", "opponent")


def meetings(matches: DataFrame, time_column: str) -> DataFrame:
    """Unpivot each match into one row per team, with its ``name`` and ``MEETING_KEY`` columns."""
    home, away = map(F.col, TEAMS)
    sides = stack_columns(
        side=["home", "away"], opponent=[away, home], name=[home, away]
    )
    dated = matches.dropna(subset=[*TEAMS, time_column])
    return dated.select("season", F.col(time_column).cast("date").alias("day"), sides)


def suggest_aliases(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """For each fixture team name, suggest the odds team name it most often corresponds to.

    An unmatched fixture and an unmatched odds row that share a day and one team count as one
    vote that their other teams are the same.

    Name pairs are not expanded for hot keys, where a placeholder date or team can match any
    number of names. Among teams with votes only from hot keys, only the top candidate can win.
    """
    aliases, teams = run_concurrently(
        lambda: _count_unmatched_names(fixtures, odds, "date", "alias"),
        lambda: _count_unmatched_names(odds, fixtures, "closing_time", "team"),
    )
    name_overlaps = overlaps(aliases, teams)
    votes = name_overlaps.including(
        *([_best_hot_key_matches(name_overlaps.crowds)] if name_overlaps.crowds else [])
    )
    top_candidates = votes.groupBy("left").agg(
        _top_candidate("overlap"), F.max("overlap")
    )

    meeting_counts = teams.groupBy("meeting").agg(F.sum("team_rows").alias("present"))
    all_votes = F.sum(F.col("alias_rows") * F.col("present")).alias("all_votes")
    totals = (
        join_lookup(aliases, meeting_counts, ["meeting"], "inner")
        .groupBy("alias")
        .agg(all_votes)
    )
    return top_candidates.toDF("alias", "team", "votes").join(totals, "alias")


def _best_hot_key_matches(hot_overlaps: HotKeyOverlaps) -> DataFrame:
    representatives = hot_overlaps.right.groupBy("right_profile").agg(
        F.min("right").alias("right")
    )
    candidates = join_lookup(hot_overlaps.between, representatives, ["right_profile"])
    top_candidates = candidates.groupBy("left_profile").agg(_top_candidate("in_crowds"))
    return join_lookup(hot_overlaps.left, top_candidates, ["left_profile"], "inner")


def _count_unmatched_names(
    df: DataFrame, other_df: DataFrame, time_column: str, name_column: str
) -> DataFrame:
    """Count the rows of ``df`` that have no match in ``other_df``, per name and meeting key."""
    other_keys = never_broadcast(other_df.select(*PAIRING_KEY).distinct())
    unmatched = meetings(join_lookup(df, other_keys, PAIRING_KEY, "anti"), time_column)
    grouped = unmatched.groupBy(
        F.col("name").alias(name_column), F.struct(*MEETING_KEY).alias("meeting")
    )
    return materialize(grouped.agg(F.count("*").alias(f"{name_column}_rows")))


def _top_candidate(count_column: str) -> Column:
    return F.min_by("right", F.struct(-F.col(count_column), "right")).alias("right")


def team_names(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return each team ``name`` with its occurrence counts, ``in_odds`` and ``in_fixtures``."""

    def explode_names(matches: DataFrame, is_odds: bool) -> DataFrame:
        name = F.explode(F.array(*TEAMS)).alias("name")
        return matches.select(name, F.lit(is_odds).alias("odds"))

    return (
        explode_names(odds, True)
        .union(explode_names(fixtures, False))
        .dropna()
        .groupBy("name")
        .agg(
            F.count_if("odds").alias("in_odds"),
            F.count_if(~F.col("odds")).alias("in_fixtures"),
        )
    )


def find_similar_names(
    fixture_names: DataFrame, odds_names: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``name`` pairs whose trigram Jaccard similarity is at least ``threshold``.

    Names are normalised first, and spellings with the same normalised form are compared once.
    """

    def normalise_names(names: DataFrame, side: str, name_column: str) -> DataFrame:
        return names.select(
            F.col("name").alias(name_column), fold(F.col("name")).alias(side)
        )

    def to_trigram_sets(names: DataFrame, side: str) -> DataFrame:
        distinct_names = names.select(F.col(side).alias("id")).distinct()
        return distinct_names.withColumn("tokens", trigrams(F.col("id")))

    left = normalise_names(fixture_names, "left", "fixture_name")
    right = normalise_names(odds_names, "right", "odds_name")
    pairs = jaccard_similarity_join(
        to_trigram_sets(left, "left"), to_trigram_sets(right, "right"), threshold
    )
    name_pairs = pairs.join(left, "left").join(right, "right")
    return name_pairs.select("fixture_name", "odds_name", "similarity")


def similar_team_names(
    odds: DataFrame, fixtures: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Find similar odds team names for the fixture teams that appear in no odds row."""
    names = materialize(team_names(odds, fixtures))
    in_odds = F.col("in_odds") > 0
    return find_similar_names(names.where(~in_odds), names.where(in_odds), threshold)
