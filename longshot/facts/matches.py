"""Match-level transformations and aggregations shared by all staging and fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.labels import round_number
from longshot.functions.matches import as_flag, fallen_giant, favourite_won, is_surprise
from longshot.operators.keyed import join_lookup, order_keys_for_sort, never_broadcast
from longshot.schemas import PAIRING_KEY, SCORES
from longshot.settings import DEFAULT_RULES, Rules

LABEL_KEY = ("competition", "season", "round_label")
MEASURES = ("matches", "surprises", "favourite_wins")


def flag_results(
    odds: DataFrame, rules: Rules = DEFAULT_RULES, text_scores: bool = False
) -> DataFrame:
    """Derive ``surprise``, ``fallen_giant`` and ``favourite_won`` for each odds row.

    ``text_scores`` compares scores lexicographically, so 2 beats 10. Use it only to reconcile
    with tables from a database that stored scores in text columns.
    """
    if text_scores:
        odds = odds.withColumns({name: F.col(name).cast("string") for name in SCORES})
    return odds.select(
        "id",
        "competition",
        *PAIRING_KEY,
        as_flag(is_surprise(rules.surprise_price)).alias("surprise"),
        fallen_giant(rules.surprise_price).alias("fallen_giant"),
        as_flag(favourite_won(rules.favourite_gap)).alias("favourite_won"),
    )


def join_rounds(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Left join odds to fixtures on teams and season to add ``round_label`` and ``round``.

    A pairing that repeats within a season counts in each of its rounds, and an unmatched row
    is kept once with a null label. Placeholder pairings can cause many-to-many fan-out, so use
    ``aggregate_match_counts`` when only totals are needed.
    """
    labels_df = fixtures.select(*PAIRING_KEY, F.col("round").alias("round_label"))
    joined_df = odds.join(
        never_broadcast(labels_df), order_keys_for_sort(PAIRING_KEY), "left"
    )
    return joined_df.withColumn("round", round_number(F.col("round_label")))


def build_flagged_matches(
    odds: DataFrame,
    fixtures: DataFrame,
    rules: Rules = DEFAULT_RULES,
    text_scores: bool = False,
) -> DataFrame:
    """Flag odds rows and join them to their rounds. Flagging first avoids shuffling prices."""
    return join_rounds(flag_results(odds, rules, text_scores), fixtures)


def aggregate_match_counts(
    odds: DataFrame,
    fixtures: DataFrame,
    rules: Rules = DEFAULT_RULES,
    text_scores: bool = False,
) -> DataFrame:
    """Like ``build_flagged_matches``, but pre-aggregate to ``MEASURES`` before the join.

    At most four rows per pairing and competition reach the join: one for non-surprises, and
    one each for surprises where ``fallen_giant`` is the home team, the away team or null.
    """
    group_keys = [
        *order_keys_for_sort(PAIRING_KEY),
        "competition",
        "surprise",
        "fallen_giant",
    ]
    grouped = flag_results(odds, rules, text_scores).groupBy(*group_keys)
    return join_rounds(
        grouped.agg(
            F.count("*").alias("matches"),
            F.sum("surprise").alias("surprises"),
            F.sum("favourite_won").alias("favourite_wins"),
        ),
        fixtures,
    )


def aggregate_by_label(counts_df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Sum ``MEASURES`` from ``aggregate_match_counts`` by ``LABEL_KEY`` and any ``extra_keys``."""
    totals_df = counts_df.groupBy(*LABEL_KEY, *extra_keys).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return totals_df.withColumn("round", round_number(F.col("round_label")))


def aggregate_with_surprise_details(counts_df: DataFrame) -> DataFrame:
    """Aggregate by round label, breaking out surprises by ``home``, ``away`` and ``fallen_giant``.

    Non-surprises still collapse into one row per label, so the result is much smaller than
    the match-level data but has enough detail for every staging table.
    """
    is_surprise_row = F.col("surprise") == 1
    team_cols = (
        F.when(is_surprise_row, F.col(f"{side}_team")).alias(side)
        for side in ("home", "away")
    )
    return aggregate_by_label(counts_df, *team_cols, "fallen_giant")


def filter_numbered_rounds(df: DataFrame) -> DataFrame:
    """Drop unmatched odds and unnumbered rounds, such as cup rounds."""
    return df.where(F.isnotnull("round"))


def round_totals(totals_df: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_label`` output by competition, season and round number."""
    return (
        filter_numbered_rounds(totals_df)
        .groupBy("competition", "season", "round")
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
    )


def with_round_surprises(matches_df: DataFrame) -> DataFrame:
    """Add ``round_surprises``, the surprise count for each match's round label.

    Joining to the totals instead of using a window lets a skewed round be spread across tasks.
    Only surprise rows are read a second time to compute the totals.
    """
    grouped_surprises = matches_df.where(F.col("surprise") == 1).groupBy(*LABEL_KEY)
    totals_df = grouped_surprises.agg(F.count("*").alias("round_surprises"))
    return join_lookup(matches_df, totals_df, LABEL_KEY).fillna(0, "round_surprises")
