"""Detect schedule anomalies that distort the per-round and per-club tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.labels import round_number
from longshot.schemas import TEAMS

_SEASON_KEY = ["league", "season"]


def audit_schedules(fixtures: DataFrame) -> DataFrame:
    """Report size, repeated pairings, missing return legs and double bookings per league season."""
    return (
        _audit_pairings(fixtures)
        .join(_audit_clubs(fixtures), _SEASON_KEY)
        .select(
            *_SEASON_KEY,
            "matches",
            "clubs",
            "max_round",
            "unnumbered",
            "repeated_pairings",
            "missing_returns",
            "double_bookings",
        )
    )


def _audit_pairings(fixtures: DataFrame) -> DataFrame:
    """Compute pairing metrics per league season, grouping both legs to avoid a self-join."""
    home, away = map(F.col, TEAMS)
    pairing_counts = (
        fixtures.withColumn("number", round_number(F.col("round")))
        .groupBy(*_SEASON_KEY, F.least(home, away), F.greatest(home, away))
        .agg(
            F.count("*").alias("matches"),
            F.count("number").alias("numbered"),
            F.max("number").alias("max_round"),
            F.count_if(home < away).alias("there"),
            F.count_if(home > away).alias("back"),
            F.count_if(home == away).alias("itself"),
        )
    )
    repeat_counts = (F.count_if(F.col(leg) > 1) for leg in ("there", "back", "itself"))
    return pairing_counts.groupBy(*_SEASON_KEY).agg(
        F.sum("matches").alias("matches"),
        F.max("max_round").alias("max_round"),
        (F.sum("matches") - F.sum("numbered")).alias("unnumbered"),
        sum(repeat_counts).alias("repeated_pairings"),
        F.count_if((F.col("there") > 0) != (F.col("back") > 0)).alias(
            "missing_returns"
        ),
    )


def _audit_clubs(fixtures: DataFrame) -> DataFrame:
    return (
        fixtures.select(*_SEASON_KEY, "round", F.explode(F.array(*TEAMS)).alias("club"))
        .groupBy(*_SEASON_KEY, "club", "round")
        .count()
        .groupBy(*_SEASON_KEY)
        .agg(
            F.count_distinct("club").alias("clubs"),
            F.count_if(F.col("count") > 1).alias("double_bookings"),
        )
    )
