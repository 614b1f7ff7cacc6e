"""Column expressions that derive results, favourites and surprises from an odds row.

Favourites and surprises are determined by opening prices only. Conditions evaluate to null,
not false, when a required score or price is missing; ``as_flag`` converts that null to 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from longshot.functions.prices import implied_probabilities, known
from longshot.schemas import OPENING, OUTCOMES, SCORES, WIN_PRICES


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def has_result(scores: Sequence[str] = SCORES) -> Column:
    """Return whether both scores are non-null."""
    home_score, away_score = map(F.col, scores)
    return home_score.isNotNull() & away_score.isNotNull()


def has_distinct_teams() -> Column:
    """Return whether the home and away teams differ; null if either is missing."""
    return F.col("home_team") != F.col("away_team")


def select_by_outcome(home, draw, away, scores: Sequence[str] = SCORES) -> Column:
    """Select ``home``, ``draw`` or ``away`` by match outcome; null if there is no result."""
    home_score, away_score = map(F.col, scores)
    return (
        F.when(home_score > away_score, home)
        .when(home_score == away_score, draw)
        .when(home_score < away_score, away)
    )


def outcome(scores: Sequence[str] = SCORES) -> Column:
    """Return the match outcome: 'home', 'draw' or 'away'."""
    return select_by_outcome(*OUTCOMES, scores=scores)


def outcome_price() -> Column:
    """Return the opening price of the actual outcome."""
    return select_by_outcome(*map(known, OPENING))


def select_by_favourite(home, away) -> Column:
    """Select the value for the side with the strictly lower opening win price."""
    home_price, away_price = map(known, WIN_PRICES)
    return F.when(home_price < away_price, home).when(home_price > away_price, away)


def price_gap() -> Column:
    """Return the absolute difference between the two win prices.

    Prices are stored and subtracted as 32-bit floats, so the gap between 1.60 and 2.10 is
    slightly less than 0.5.
    """
    home_price, away_price = map(known, WIN_PRICES)
    return F.abs(home_price - away_price)


def winning_favourite_gap() -> Column:
    """Return ``price_gap`` if the lower-priced side won, otherwise null."""
    return F.when(select_by_favourite("home", "away") == outcome(), price_gap())


def is_surprise(surprise_price: float) -> Column:
    """Return whether the actual outcome's opening price was at least ``surprise_price``."""
    return outcome_price() >= surprise_price


def surprise_probability(surprise_price: float) -> Column:
    """Return the implied probability of a surprise, given three valid opening prices."""
    home, draw, away = (
        F.when(F.col(price) >= surprise_price, probability).otherwise(0.0)
        for price, probability in zip(OPENING, implied_probabilities(OPENING))
    )
    return home + draw + away


def favourite_won(favourite_gap: float) -> Column:
    """Return whether the winner was priced at least ``favourite_gap`` below its opponent."""
    return winning_favourite_gap() >= favourite_gap


def fallen_giant(surprise_price: float) -> Column:
    """Return the team upset by a surprise: the loser or, in a draw, the favourite (if any)."""
    home = F.col("home_team")
    away = F.col("away_team")
    return F.when(
        is_surprise(surprise_price),
        select_by_outcome(away, select_by_favourite(home, away), home),
    )
