"""Club graphs, with edges built from fixtures or from giant killings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.matches import fallen_giant, has_distinct_teams
from longshot.operators.components import connected_components
from longshot.operators.keyed import join_lookup
from longshot.operators.pagerank import page_rank
from longshot.operators.reshape import stack_columns
from longshot.schemas import TEAMS
from longshot.session import materialize
from longshot.settings import DEFAULT_RULES, Rules


def giant_killer_rank(
    odds: DataFrame, rules: Rules = DEFAULT_RULES, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on edges from fallen giants to opponents, and count ``kills`` and ``falls``."""
    home, away = map(F.col, TEAMS)
    edges = materialize(
        odds.where(has_distinct_teams())
        .withColumn("source", fallen_giant(rules.surprise_price))
        .where(F.isnotnull("source"))
        .groupBy(
            "source",
            F.when(F.col("source") == home, away).otherwise(home).alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    endpoints = stack_columns(node=[F.col("source"), F.col("target")], fell=[1, 0])
    node_stats = (
        edges.select("weight", endpoints)
        .groupBy("node")
        .agg(
            F.sum(F.col("weight") * (1 - F.col("fell"))).alias("kills"),
            F.sum(F.col("weight") * F.col("fell")).alias("falls"),
        )
    )
    return node_stats.join(page_rank(edges, damping), "node").withColumnRenamed(
        "node", "club"
    )


def club_pools(fixtures: DataFrame) -> DataFrame:
    """Assign each club to a pool, which is a connected component of the fixture graph.

    A pool is named after its first club in code point order.
    """
    edges = materialize(
        fixtures.select(
            F.least(*TEAMS).alias("source"),
            F.greatest(*TEAMS).alias("target"),
            "league",
        ).distinct()
    )
    components = connected_components(edges)
    club_leagues = edges.select(
        F.explode(F.array("source", "target")).alias("node"), "league"
    )
    pools = (
        join_lookup(club_leagues.distinct(), components, ["node"])
        .groupBy("component")
        .agg(
            F.min("node").alias("pool"),
            F.count_distinct("node").alias("pool_clubs"),
            F.count_distinct("league").alias("pool_leagues"),
        )
    )
    assignments = join_lookup(components, pools, ["component"])
    return assignments.withColumnRenamed("node", "club").drop("component")
