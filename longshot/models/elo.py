"""Elo ratings of club strength, computed from match results only."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.matches import select_by_outcome, has_result, has_distinct_teams
from longshot.operators.components import connected_components
from longshot.operators.keyed import join_lookup, split_by_size
from longshot.operators.reshape import union_all
from longshot.schemas import GOALS, TEAMS
from longshot.session import rows_per_task, materialize_iteration

_GAINS_SCHEMA = "league string, club string, matches long, gain double"
# Launching the jobs for one extra period costs about as much as replaying this many full tasks.
_PERIOD_OVERHEAD = 10
# Each period materializes its clubs' rating gains; the tables are merged once there are this many.
_PERIODS_PER_TOTAL = 16


@dataclass(frozen=True)
class EloRules:
    """Elo parameters: initial rating, K-factor, home advantage and rating gap for 10:1 odds."""

    start: float = 1500.0
    stake: float = 20.0
    home_advantage: float = 60.0
    scale: float = 400.0


STANDARD_ELO = EloRules()


def elo_ratings(fixtures: DataFrame, rules: EloRules = STANDARD_ELO) -> DataFrame:
    """Compute the final ``rating`` and number of ``matches`` for each club in each league.

    A rating depends on all earlier connected matches, so these must be replayed in order. A league
    that fits within ``rows_per_task`` is replayed in one pass. Larger leagues are processed period
    by period, with each period partitioned into pools (connected components of the match graph).
    """
    games = fixtures.where(has_result(GOALS) & has_distinct_teams()).select(
        "league",
        "date",
        *TEAMS,
        select_by_outcome(1.0, 0.5, 0.0, scores=GOALS).alias("score"),
    )
    small_df, large_df = split_by_size(
        games, ["league"], rows_per_task(games.sparkSession)
    )
    initial_gains = {f"{team}_gain": F.lit(0.0) for team in TEAMS}
    gains = _replay(
        small_df.withColumns({"pool": F.col("league"), **initial_gains}), rules
    )
    if large_df is not None:
        gains = gains.unionByName(
            _replay_by_period(*_choose_partitioning(large_df), rules)
        )
    return gains.withColumn("rating", rules.start + F.col("gain")).drop("gain")


def _choose_partitioning(games: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the games with ``period`` and ``pool`` columns, and the sorted list of periods.

    Periods run sequentially, and each costs the size of its largest pool plus a fixed overhead.
    Years are evaluated first, then replaced by the finest of months, weeks or days whose total
    overhead is below the yearly cost, if any. A single club's matches can never run in parallel.
    """
    overhead = _PERIOD_OVERHEAD * rows_per_task(games.sparkSession)
    # Start years in July: groups are redrawn in summer, and spanning two draws would link them all.
    year = F.trunc(F.add_months("date", -6), "year")
    finer_periods = [
        F.trunc("date", "month"),
        F.trunc("date", "week"),
        F.to_date("date"),
    ]
    days = games.select(F.to_date("date").alias("date")).distinct()
    years, *finer_starts = days.agg(
        *(F.collect_set(F.unix_date(p)) for p in (year, *finer_periods))
    ).first()

    yearly_df = _assign_pools(games.withColumn("period", F.unix_date(year)))
    max_pool_sizes = (
        yearly_df.groupBy("period", "pool").count().groupBy("period").max("count")
    )
    yearly_cost = sum(overhead + size for _, size in max_pool_sizes.collect())
    for period, starts in reversed(list(zip(finer_periods, finer_starts))):
        if len(years) < len(starts) < yearly_cost / overhead:
            return _assign_pools(
                games.withColumn("period", F.unix_date(period))
            ), sorted(starts)
    return yearly_df, sorted(years)


def _assign_pools(games: DataFrame) -> DataFrame:
    period = F.col("period").cast("string")
    source, target = (F.to_json(F.array("league", period, team)) for team in TEAMS)
    edges = games.withColumns({"source": source, "target": target})
    pools = connected_components(edges).toDF("source", "pool")
    pooled_games = join_lookup(edges, pools, ["source"]).drop("source", "target")
    return materialize_iteration(pooled_games.sortWithinPartitions("period"))


def _replay_by_period(
    games: DataFrame, periods: list[int], rules: EloRules
) -> DataFrame:
    def sum_gains(dfs: list[DataFrame]) -> DataFrame:
        by_club = union_all(games.sparkSession, dfs, _GAINS_SCHEMA).groupBy(
            "league", "club"
        )
        return by_club.agg(
            F.sum("matches").alias("matches"), F.sum("gain").alias("gain")
        )

    gain_dfs = []
    for period in periods:
        period_df = games.where(F.col("period") == period)
        gains = sum_gains(gain_dfs).drop("matches")
        for team in TEAMS:
            period_df = join_lookup(
                period_df, gains.toDF("league", team, f"{team}_gain"), ["league", team]
            )
        gain_dfs.append(materialize_iteration(_replay(period_df.fillna(0.0), rules)))
        if len(gain_dfs) == _PERIODS_PER_TOTAL:
            gain_dfs = [materialize_iteration(sum_gains(gain_dfs))]
    return sum_gains(gain_dfs)


def _group_simultaneous_games(games: DataFrame) -> DataFrame:
    """Aggregate to one row per pairing and kick-off time; these matches share initial ratings."""
    initial_diff = (F.col("home_team_gain") - F.col("away_team_gain")).alias(
        "head_start"
    )
    return games.groupBy("pool", "league", "date", *TEAMS, initial_diff).agg(
        F.count("*").alias("matches"), F.sum("score").alias("score")
    )


def _replay(games: DataFrame, rules: EloRules) -> DataFrame:
    """Compute each club's rating change over ``games``, starting from the rows' prior gains.

    Each task streams its pools chronologically and holds only one pool's clubs in memory.
    """
    k_factor = rules.stake
    home_advantage = rules.home_advantage
    # Evaluate 1 / (1 + 10^(-diff / scale)) with tanh, so no rating difference can overflow.
    steepness = math.log(10) / (2 * rules.scale)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (_, league), pool_rows in groupby(rows, itemgetter(0, 1)):
            gains, match_counts = Counter(), Counter()
            for _, simultaneous_games in groupby(pool_rows, itemgetter(2)):
                deltas = Counter()
                for (
                    *_,
                    home,
                    away,
                    initial_diff,
                    n_matches,
                    score,
                ) in simultaneous_games:
                    diff = initial_diff + gains[home] - gains[away] + home_advantage
                    delta = k_factor * (
                        score - n_matches * (1 + math.tanh(diff * steepness)) / 2
                    )
                    deltas[home] += delta
                    deltas[away] -= delta
                    match_counts[home] += n_matches
                    match_counts[away] += n_matches
                gains.update(deltas)
            yield pa.record_batch(
                {
                    "league": [league] * len(match_counts),
                    "club": list(match_counts),
                    "matches": list(match_counts.values()),
                    "gain": [gains[club] for club in match_counts],
                }
            )

    grouped_df = _group_simultaneous_games(games)
    sorted_df = grouped_df.repartition("pool").sortWithinPartitions(*grouped_df.columns)
    return sorted_df.mapInArrow(replay_partition, _GAINS_SCHEMA)
