"""Exact Poisson binomial tail probabilities and false discovery rate correction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.operators.keyed import join_lookup
from longshot.operators.ordered import ordered_groups, running_min, running_sum
from longshot.session import materialize, rows_per_task

_MAX_TRIALS_PER_CHUNK = 512


def tail_probabilities(trials: DataFrame, keys: list[str]) -> DataFrame:
    """Return each group's ``trials``, ``hits``, ``expected`` hits and ``p_value``, P(X >= hits).

    Each row is an independent Bernoulli trial with a unique ``id``, a success probability
    (``chance``) and an outcome (``hit``). A group's probability mass function (PMF) is the
    convolution of its trials' PMFs. Large groups use a tree aggregation. Probabilities that
    underflow are trimmed, so row size grows only with the square root of the number of trials.
    """
    fan_in = max(2, min(_MAX_TRIALS_PER_CHUNK, rows_per_task(trials.sparkSession)))
    totals = materialize(
        trials.groupBy(*keys).agg(
            F.count("*").alias("trials"),
            F.count_if("hit").alias("hits"),
            F.sum("chance").alias("expected"),
        )
    )
    arrow_type = pa.struct({"fewest": pa.int64(), "chances": pa.list_(pa.float64())})

    @F.arrow_udf("fewest long, chances array<double>")
    def convolve_pmfs(groups: pa.Array) -> pa.Array:
        results = []
        for parts in groups:
            min_hits, pmf = 0, np.ones(1)
            for part in parts.as_py():
                pmf = np.convolve(pmf, part["chances"])
                first, last = np.flatnonzero(pmf)[[0, -1]]
                min_hits = min_hits + part["fewest"] + first
                pmf = pmf[first : last + 1]
            results.append({"fewest": min_hits, "chances": pmf})
        return pa.array(results, arrow_type)

    prob = F.col("chance")
    trial_pmf = F.struct(
        F.lit(0).alias("fewest"), F.array(1 - prob, prob).alias("chances")
    )
    pmfs = join_lookup(trials, totals, keys).select(
        *keys,
        F.pmod(F.xxhash64("id"), "trials").alias("branch"),
        trial_pmf.alias("spread")
    )
    num_branches = max(totals.agg(F.max("trials")).first()[0] or 0, 2)
    while num_branches > 1:
        grouped = pmfs.groupBy(*keys, F.floor(F.col("branch") / fan_in).alias("branch"))
        pmfs = grouped.agg(
            convolve_pmfs(F.sort_array(F.collect_list("spread"))).alias("spread")
        )
        num_branches = -(-num_branches // fan_in)

    tail_start = F.col("hits") - F.col("spread.fewest")
    tail = F.aggregate(
        F.filter("spread.chances", lambda _, i: i >= tail_start), F.lit(0.0), F.try_add
    )
    p_value = F.when(tail_start <= 0, 1.0).otherwise(F.least(tail, F.lit(1.0)))
    return totals.join(pmfs, keys).select(*totals.columns, p_value.alias("p_value"))


def with_q_values(tests: DataFrame, keys: list[str]) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` to rows with a ``p_value`` and unique ``keys``."""
    tests = materialize(tests.withColumn("_all", F.lit(0)))
    ranked = ordered_groups(tests, ["_all"], ["p_value", *keys]).scan(
        _rank=running_sum(F.lit(1))
    )
    scaled = F.col("p_value") * tests.count() / F.col("_rank")
    return ranked.scan(q_value=running_min(scaled, backwards=True)).rows.drop(
        "_all", "_rank"
    )
