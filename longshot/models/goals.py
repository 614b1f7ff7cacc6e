"""Expected goals model based on each club's attack and defence factors."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.functions.times import timestamp_literal
from longshot.operators.keyed import join_lookup
from longshot.operators.reshape import stack_columns
from longshot.schemas import FIXTURE_KEY, GOALS, TEAMS
from longshot.session import materialize

_SIDES = ("home", "away")
# Keeps expected goals positive even if the training data contains no goals.
_MIN_RATE = 0.01


def expected_goals(
    fixtures: DataFrame,
    cutoff: datetime,
    half_life_days: float = 365.0,
    prior_goals: float = 10.0,
    passes: int = 2,
) -> DataFrame:
    """Predict expected goals for fixtures at or after ``cutoff``, training on earlier fixtures.

    Goals are modelled as Poisson with rate = side mean x league level x attack x opposing defence.
    Each factor is the ratio of observed to expected goals, smoothed towards 1 by a pseudo-count of
    ``prior_goals``, so an unseen club or league is treated as average. Match weights decay with a
    half-life of ``half_life_days``. Each pass after the first adjusts for opponent strength.
    """
    is_historical = F.col("date") < timestamp_literal(cutoff)
    train_df = fixtures.where(
        is_historical & (F.col("home_goals") >= 0) & (F.col("away_goals") >= 0)
    )
    max_date, *means = train_df.agg(
        F.max(F.to_date("date")), *map(F.avg, GOALS)
    ).first()
    side_rates = {
        f"{side}_rate": F.lit(max(mean or 0.0, _MIN_RATE))
        for side, mean in zip(_SIDES, means)
    }

    def estimate_factor(observed: Column, expected: Column) -> Column:
        weight = F.col("weight")
        return (F.sum(weight * observed) + prior_goals) / (
            F.sum(weight * expected) + prior_goals
        )

    half_lives = F.datediff(F.lit(max_date).cast("date"), "date") / half_life_days
    train_df = train_df.withColumns(
        {"weight": F.pow(F.lit(0.5), half_lives), **side_rates}
    )
    home_goals, away_goals = (F.col(name).cast("double") for name in GOALS)
    level = estimate_factor(
        home_goals + away_goals, F.col("home_rate") + F.col("away_rate")
    )
    league_levels = materialize(train_df.groupBy("league").agg(level.alias("level")))

    club_factors = None
    for _ in range(passes):
        sides = stack_columns(
            club=[F.col(team) for team in TEAMS],
            scored=[home_goals, away_goals],
            conceded=[away_goals, home_goals],
            to_score=[
                _expected_side_goals(side) / F.col(f"{side}_attack") for side in _SIDES
            ],
            to_concede=[
                _expected_side_goals(_opposite_side(side)) / F.col(f"{side}_defence")
                for side in _SIDES
            ],
        )
        club_factors = materialize(
            _with_factors(train_df, league_levels, club_factors)
            .select("weight", sides)
            .groupBy("club")
            .agg(
                estimate_factor(F.col("scored"), F.col("to_score")).alias("attack"),
                estimate_factor(F.col("conceded"), F.col("to_concede")).alias(
                    "defence"
                ),
            )
        )

    forecast_df = fixtures.where(
        ~is_historical & F.lit(max_date is not None)
    ).withColumns(side_rates)
    return _with_factors(forecast_df, league_levels, club_factors).select(
        *FIXTURE_KEY,
        "league",
        *(
            _expected_side_goals(side).alias(f"expected_{side}_goals")
            for side in _SIDES
        ),
        *GOALS,
    )


def _opposite_side(side: str) -> str:
    return "away" if side == "home" else "home"


def _expected_side_goals(side: str) -> Column:
    matchup_factor = F.col(f"{side}_attack") * F.col(f"{_opposite_side(side)}_defence")
    return F.col(f"{side}_rate") * F.col("level") * matchup_factor


def _with_factors(
    matches: DataFrame, league_levels: DataFrame, club_factors: DataFrame | None
) -> DataFrame:
    """Join the league level and both clubs' attack and defence factors, defaulting to 1."""
    matches = join_lookup(matches, league_levels, ["league"]).fillna(1.0, "level")
    for side in _SIDES:
        team_col = f"{side}_team"
        factor_cols = [f"{side}_attack", f"{side}_defence"]
        if club_factors is None:
            matches = matches.withColumns(dict.fromkeys(factor_cols, F.lit(1.0)))
        else:
            matches = join_lookup(
                matches, club_factors.toDF(team_col, *factor_cols), [team_col]
            ).fillna(1.0, factor_cols)
    return matches
