"""Estimate club strengths and home advantage from market prices."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.matches import has_distinct_teams
from longshot.functions.prices import are_valid_prices
from longshot.operators.keyed import join_lookup
from longshot.operators.linear import solve_systems
from longshot.operators.reshape import stack_columns
from longshot.schemas import WIN_PRICES
from longshot.session import materialize

SEASON_KEY = ("competition", "season")

# Club variables are prefixed so that no club name collides with the home advantage variable.
_ADVANTAGE = "advantage"
_CLUB_PREFIX = "club:"


def home_edge(win_prices: Sequence[str]) -> Column:
    """Return ln(away price / home price), which is positive when the home side is favoured."""
    home_price, away_price = win_prices
    return F.ln(F.try_divide(away_price, home_price))


def market_ratings(
    odds: DataFrame, win_prices: Sequence[str] = WIN_PRICES
) -> DataFrame:
    """Return ``matches``, ``strength`` and ``home_advantage`` per competition, season and club.

    A ridge regression models ``home_edge`` as the home advantage plus the home club's rating
    minus the away club's. Strength and advantage are reported as multiplicative factors. Matches
    are aggregated into sparse normal equations first, so repeated pairings add no solver cost.
    """
    signed_variables = [
        (F.lit(_ADVANTAGE), 1.0),
        (F.concat(F.lit(_CLUB_PREFIX), "home_team"), 1.0),
        (F.concat(F.lit(_CLUB_PREFIX), "away_team"), -1.0),
    ]
    terms = list(product(signed_variables, repeat=2))
    contributions = stack_columns(
        row=[row for (row, _), _ in terms],
        column=[column for _, (column, _) in terms],
        value=[row_sign * column_sign for (_, row_sign), (_, column_sign) in terms],
        target=[F.col("edge") * row_sign for (_, row_sign), _ in terms],
    )
    is_club = F.col("row") != _ADVANTAGE
    ridge_penalty = (is_club & (F.col("row") == F.col("column"))).cast("int")
    equations = (
        odds.where(has_distinct_teams() & are_valid_prices(*win_prices))
        .withColumn("edge", home_edge(win_prices))
        .select(*SEASON_KEY, contributions)
        .groupBy(*SEASON_KEY, "row", "column")
        .agg(
            (F.sum("value") + ridge_penalty).alias("value"),
            F.sum("target").alias("target"),
        )
    )
    solutions = materialize(solve_systems(equations, SEASON_KEY))
    clubs = solutions.where(is_club).select(
        *SEASON_KEY,
        F.substr("row", F.lit(len(_CLUB_PREFIX) + 1)).alias("club"),
        (F.col("value") - 1).cast("long").alias("matches"),
        F.exp("solution").alias("strength"),
    )
    advantages = solutions.where(~is_club).select(
        *SEASON_KEY, F.exp("solution").alias("home_advantage")
    )
    return join_lookup(clubs, advantages, SEASON_KEY)
