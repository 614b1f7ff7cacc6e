"""Significance tests for whether a club is upset more often than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.matches import (
    select_by_favourite,
    fallen_giant,
    has_result,
    has_distinct_teams,
)
from longshot.functions.prices import implied_probabilities, are_valid_prices
from longshot.operators.reshape import stack_columns
from longshot.operators.tails import tail_probabilities, with_q_values
from longshot.schemas import OPENING, TEAMS
from longshot.settings import DEFAULT_RULES, Rules

_CLUB_KEY = ["competition", "club"]


def fall_significance(odds: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each club's probability of at least its observed ``falls`` under the opening prices.

    A club's risk in a match is the implied probability of the outcomes that would make it the
    fallen giant. ``at_risk`` counts matches with non-zero risk and ``expected_falls`` sums the
    risk. ``p_value`` is exact, and ``q_value`` corrects for multiple testing across all clubs.
    """
    home_upset_prob, draw_upset_prob, away_upset_prob = (
        F.when(F.col(price) >= rules.surprise_price, prob).otherwise(0.0)
        for price, prob in zip(OPENING, implied_probabilities(OPENING))
    )

    def compute_risk(side: str, loss_prob: Column) -> Column:
        return loss_prob + F.when(
            select_by_favourite("home", "away") == side, draw_upset_prob
        ).otherwise(0.0)

    sides = stack_columns(
        club=[F.col(team) for team in TEAMS],
        chance=[
            compute_risk("home", away_upset_prob),
            compute_risk("away", home_upset_prob),
        ],
    )
    trials = (
        odds.where(has_distinct_teams() & has_result() & are_valid_prices(*OPENING))
        .select(
            "id",
            "competition",
            fallen_giant(rules.surprise_price).alias("giant"),
            sides,
        )
        .where(F.col("chance") > 0)
        .withColumn("hit", F.col("giant") == F.col("club"))
    )
    renames = {"trials": "at_risk", "hits": "falls", "expected": "expected_falls"}
    return with_q_values(
        tail_probabilities(trials, _CLUB_KEY), _CLUB_KEY
    ).withColumnsRenamed(renames)
