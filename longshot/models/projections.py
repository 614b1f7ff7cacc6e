"""Season projections: exact expected points and Monte Carlo estimates of first and last place."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longshot.functions.labels import round_number, round_stage
from longshot.functions.matches import has_distinct_teams, outcome
from longshot.operators.keyed import join_lookup, split_by_size
from longshot.operators.reshape import stack_columns
from longshot.schemas import FIXTURE_KEY, GOALS, OUTCOMES, TEAMS
from longshot.session import materialize, rows_per_task

_STAGE_KEY = ["league", "stage"]
_CLUB_KEY = [*_STAGE_KEY, "club"]
_FINISHES_SCHEMA = "league string, stage string, club string, firsts long, lasts long"
_DRAWS_AT_ONCE, _DRAWS_PER_TASK = 2**15, 2**25
# For large stages, runs are split into blocks and each club's fixtures are salted across tasks.
_RUNS_PER_BLOCK, _SALTS = 250, 4
# Spark's XXH64 seed and the five XXH64 primes.
_HASH_SEED = 42
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def project_season(fixtures: DataFrame, season: str, runs: int = 20_000) -> DataFrame:
    """Return ``points``, ``remaining`` fixtures and projections per league, stage and club.

    An outcome's probability is proportional to its add-one smoothed count in the home club's home
    results and the away club's away results. Ties on points are broken randomly. ``first_chance``
    and ``last_chance`` have a standard error of at most ``0.5 / sqrt(runs)``. Outcomes are sampled
    by hashing the fixture and run, so the results do not depend on partitioning.
    """
    round_label = F.col("round")
    matches = fixtures.where(
        (F.col("season") == season)
        & round_number(round_label).isNotNull()
        & has_distinct_teams()
    ).select(
        "league",
        round_stage(round_label).alias("stage"),
        *TEAMS,
        F.xxhash64(*FIXTURE_KEY).alias("ticket"),
        outcome(GOALS).alias("result"),
    )
    entries = materialize(_build_simulation_entries(materialize(matches)))
    clubs = entries.groupBy(*_CLUB_KEY).agg(
        F.sum("points").alias("points"),
        F.count("ticket").alias("remaining"),
        F.sum(F.col("points") + 3 * F.col("win") + F.col("draw")).alias(
            "expected_points"
        ),
    )

    small_stages, large_stages = split_by_size(
        entries, _STAGE_KEY, rows_per_task(fixtures.sparkSession)
    )
    finishes = _simulate_in_tasks(small_stages, runs)
    if large_stages is not None:
        finishes = finishes.union(_simulate_on_cluster(large_stages, runs))
    prob_exprs = {
        f"{place}_chance": F.sum(f"{place}s") / runs for place in ("first", "last")
    }
    finish_probs = finishes.groupBy(*_CLUB_KEY).agg(
        *(expr.alias(name) for name, expr in prob_exprs.items())
    )
    return clubs.join(finish_probs, _CLUB_KEY, "left").fillna(0, list(prob_exprs))


def _build_simulation_entries(matches: DataFrame) -> DataFrame:
    """For each club, build one ``points`` row and a row of probabilities per remaining fixture."""
    side, result = F.col("side"), F.col("result")
    sides = {"side": ["home", "away"], "club": [F.col(team) for team in TEAMS]}
    club_stats = matches.select(*_STAGE_KEY, result, stack_columns(**sides)).groupBy(
        *_CLUB_KEY, side
    )
    club_stats = club_stats.agg(
        F.struct(*(F.count_if(result == name).alias(name) for name in OUTCOMES)).alias(
            "seen"
        ),
        (3 * F.count_if(result == side) + F.count_if(result == "draw")).alias("points"),
    )

    remaining = matches.where(result.isNull())
    for name, team in zip(sides["side"], TEAMS):
        side_stats = (
            club_stats.where(side == name)
            .select(*_CLUB_KEY, "seen")
            .toDF(*_STAGE_KEY, team, f"{name}_seen")
        )
        remaining = join_lookup(remaining, side_stats, [*_STAGE_KEY, team])
    weights = [
        1 + F.col("home_seen")[name] + F.col("away_seen")[name] for name in OUTCOMES
    ]
    home_prob, draw_prob, away_prob = (weight / sum(weights) for weight in weights)
    stacked_sides = stack_columns(**sides, win=[home_prob, away_prob])
    fixture_entries = remaining.select(
        *_STAGE_KEY, "ticket", draw_prob.alias("draw"), stacked_sides
    )
    current_points = club_stats.groupBy(*_CLUB_KEY).agg(F.sum("points").alias("points"))
    entries = fixture_entries.unionByName(current_points, allowMissingColumns=True)
    return entries.fillna(0, ["points", "win", "draw"])


def _hash_seeds(seeds: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return the 53 high bits of Spark's ``xxhash64(seed, run)`` for each pair of long inputs."""

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> (64 - shift)

    def hash_long(state: np.ndarray, values: np.ndarray) -> np.ndarray:
        lanes = rotate_left(values.view(np.uint64) * _PRIMES[1], 31) * _PRIMES[0]
        state = (
            rotate_left((state + _PRIMES[4] + 8) ^ lanes, 27) * _PRIMES[0] + _PRIMES[3]
        )
        state = (state ^ state >> 33) * _PRIMES[1]
        state = (state ^ state >> 29) * _PRIMES[2]
        return state ^ state >> 32

    return (
        hash_long(hash_long(np.array([_HASH_SEED], np.uint64), seeds)[:, None], runs)
        >> 11
    )


def _repartition_by_block(
    entries: DataFrame, n_blocks: Column, *keys: str
) -> DataFrame:
    """Replicate each row for every ``block`` of runs and repartition by block and ``keys``."""
    replicated = entries.withColumn("blocks", n_blocks).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    # The data is small but compute-heavy, so the partition count must not be derived from its size.
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replicated.withColumn("seed", F.xxhash64(*_CLUB_KEY)).repartition(
        n_partitions, "block", *keys
    )


def _simulate_in_tasks(entries: DataFrame, runs: int) -> DataFrame:
    """Count each club's first and last places with NumPy, one stage and block of runs at a time."""

    def simulate(stage: pa.Table) -> pa.Table:
        stage = stage.sort_by("club")
        win_prob, draw_prob, points, club_seeds, fixture_seeds = (
            stage[name].fill_null(0).to_numpy()
            for name in ("win", "draw", "points", "seed", "ticket")
        )
        club_offsets = np.flatnonzero(
            np.append(True, club_seeds[1:] != club_seeds[:-1])
        )
        block_runs = np.arange(
            stage["block"][0].as_py(), runs, stage["blocks"][0].as_py()
        )
        firsts, lasts = np.zeros((2, len(club_offsets)), np.int64)
        is_home = (stage["side"].to_numpy() == "home")[:, None]
        batch_size = max(1, _DRAWS_AT_ONCE // len(stage))
        for run_batch in np.split(
            block_runs, range(batch_size, len(block_runs), batch_size)
        ):
            samples = _hash_seeds(fixture_seeds, run_batch) / 2.0**53
            samples = np.where(is_home, samples, 1 - samples)
            entry_points = (
                2 * (samples < win_prob[:, None])
                + (samples < (win_prob + draw_prob)[:, None])
                + points[:, None]
            )
            totals = (
                np.add.reduceat(entry_points, club_offsets)
                + _hash_seeds(club_seeds[club_offsets], run_batch) / 2.0**54
            )
            firsts += np.bincount(totals.argmax(axis=0), minlength=len(club_offsets))
            lasts += np.bincount(totals.argmin(axis=0), minlength=len(club_offsets))
        clubs = stage.take(club_offsets)
        return pa.table(
            {name: clubs[name] for name in _CLUB_KEY}
            | {"firsts": firsts, "lasts": lasts}
        )

    n_blocks = F.ceil(
        F.count("*").over(Window.partitionBy(*_STAGE_KEY)) * runs / _DRAWS_PER_TASK
    )
    partitioned = _repartition_by_block(entries, n_blocks, *_STAGE_KEY)
    return partitioned.groupBy("block", *_STAGE_KEY).applyInArrow(
        simulate, _FINISHES_SCHEMA
    )


def _simulate_on_cluster(entries: DataFrame, runs: int) -> DataFrame:
    """Simulate stages too large for one task, with the same samples as ``_simulate_in_tasks``."""

    def sample_uniform(seed_col: str) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(seed_col, F.col("run").cast("long")), 11)
            / 2.0**53
        )

    sample = F.when(F.col("side") == "home", sample_uniform("ticket")).otherwise(
        1 - sample_uniform("ticket")
    )
    match_points = F.when(sample < F.col("win"), 3).when(
        sample < F.col("win") + F.col("draw"), 1
    )
    # Add a random fraction of a point to break ties.
    rank_score = F.col("total") + sample_uniform("seed") / 2
    finishes = stack_columns(
        club=[F.col("first"), F.col("last")], firsts=[1, 0], lasts=[0, 1]
    )
    salted = entries.withColumn("salt", F.pmod("ticket", F.lit(_SALTS)))
    return (
        _repartition_by_block(
            salted, F.lit(-(-runs // _RUNS_PER_BLOCK)), *_CLUB_KEY, "salt"
        )
        .sortWithinPartitions("block", *_CLUB_KEY)
        .withColumn("run", F.explode(F.sequence("block", F.lit(runs - 1), "blocks")))
        .groupBy("run", "seed", *_CLUB_KEY)
        .agg(F.sum(F.col("points") + match_points.otherwise(0)).alias("total"))
        .groupBy("run", *_STAGE_KEY)
        .agg(
            F.max_by("club", rank_score).alias("first"),
            F.min_by("club", rank_score).alias("last"),
        )
        .select(*_STAGE_KEY, finishes)
    )
