"""PageRank iterated to convergence on a graph with many connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.operators.components import connected_components
from longshot.operators.keyed import join_lookup, split_by_size
from longshot.session import entries_per_task, materialize

_TOLERANCE = 1e-10
_STEPS_PER_CHECKPOINT = 8


def page_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute a ``score`` per ``node`` from (source, target, weight) edges, normalized to mean 1.

    Dangling nodes distribute their score across all nodes. That only rescales the solution, so it
    is deferred to the final normalization and components can be solved independently. Those with
    at most ``entries_per_task`` edges run in a single task; larger ones use distributed iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    components = connected_components(edges).withColumnRenamed("node", "source")
    transitions = join_lookup(
        edges, out_weights.join(components, "source"), ["source"]
    ).select(
        "component",
        "source",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
    )
    max_edges = entries_per_task(edges.sparkSession)
    small, large = split_by_size(materialize(transitions), ["component"], max_edges)
    scores = _solve_in_tasks(small)
    if large is not None:
        scores = scores.unionByName(_solve_on_cluster(large))
    scores = materialize(scores)
    mean = scores.agg(F.avg("score")).first()[0]
    return scores.withColumn("score", F.col("score") / F.lit(mean))


def _solve_in_tasks(transitions: DataFrame) -> DataFrame:
    def solve(component: pa.Table) -> pa.Table:
        endpoints = pa.chunked_array(
            [*component["source"].chunks, *component["target"].chunks]
        )
        nodes = endpoints.combine_chunks().dictionary_encode()
        source, target = nodes.indices.to_numpy().reshape(2, -1)
        weight = component["share"].to_numpy()
        prev_score = np.zeros(len(nodes.dictionary))
        score = np.ones(len(nodes.dictionary))
        while (1 - prev_score / score).max() > _TOLERANCE:
            prev_score = score
            score = 1 + np.bincount(target, score[source] * weight, len(score))
        return pa.table({"node": nodes.dictionary, "score": score})

    return transitions.groupBy("component").applyInArrow(
        solve, "node string, score double"
    )


def _solve_on_cluster(transitions: DataFrame) -> DataFrame:
    nodes = transitions.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    base_scores = materialize(nodes.withColumn("score", F.lit(1.0)))

    def propagate_scores(scores: DataFrame) -> DataFrame:
        joined = join_lookup(
            transitions, scores.withColumnRenamed("node", "source"), ["source"]
        )
        contributions = base_scores.union(
            joined.select("target", F.col("score") * F.col("share"))
        )
        return contributions.groupBy("node").agg(F.sum("score").alias("score"))

    scores, delta = base_scores, 1.0
    while delta > _TOLERANCE:
        prev_scores = scores.withColumnRenamed("score", "before")
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = propagate_scores(scores)
        scores = materialize(scores)
        max_change = F.max(1 - F.col("before") / F.col("score"))
        delta = (
            scores.join(prev_scores, "node").agg(max_change).first()[0]
            / _STEPS_PER_CHECKPOINT
        )
    return scores
