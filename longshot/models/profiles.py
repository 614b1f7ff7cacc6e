"""Cluster club seasons into profiles such as reliable or upset-prone favourites and outsiders."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.matches import (
    as_flag,
    fallen_giant,
    has_result,
    has_distinct_teams,
    outcome,
)
from longshot.functions.prices import implied_probabilities, are_valid_prices
from longshot.models.features import as_vector
from longshot.operators.reshape import stack_columns
from longshot.schemas import OPENING, TEAMS
from longshot.session import materialize
from longshot.settings import DEFAULT_RULES, Rules

PROFILE_FEATURES = ("mean_chance", "win_rate", "fall_rate")

# A standard deviation this small is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12


def club_seasons(
    odds: DataFrame, *, min_matches: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` per club season with at least ``min_matches`` priced results."""
    home_prob, _, away_prob = implied_probabilities(OPENING)
    sides = stack_columns(
        side=["home", "away"],
        club=[F.col(team) for team in TEAMS],
        chance=[home_prob, away_prob],
    )
    return (
        odds.where(has_distinct_teams() & has_result() & are_valid_prices(*OPENING))
        .withColumns({"result": outcome(), "giant": fallen_giant(rules.surprise_price)})
        .select("competition", "season", "result", "giant", sides)
        .groupBy("competition", "season", "club")
        .agg(
            F.count("*").alias("matches"),
            F.avg("chance").alias("mean_chance"),
            F.avg(as_flag(F.col("side") == F.col("result"))).alias("win_rate"),
            F.avg(as_flag(F.col("club") == F.col("giant"))).alias("fall_rate"),
        )
        .where(F.col("matches") >= min_matches)
        .drop("matches")
    )


def with_profiles(seasons: DataFrame, n_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the standardised features."""
    seasons = materialize(seasons)
    moments = seasons.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in PROFILE_FEATURES)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(PROFILE_FEATURES, moments)
        if stddev and stddev > _MIN_SPREAD
    ]
    if not scaled_features:
        return seasons.withColumn("cluster", F.lit(0))

    features_df = seasons.select("*", as_vector(scaled_features))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="cluster",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
