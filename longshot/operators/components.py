"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.operators.keyed import join_lookup
from longshot.operators.reshape import stack_columns
from longshot.session import materialize, rows_per_task, materialize_iteration

_ENDPOINTS = ("source", "target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an undirected graph.

    ``edges`` has string columns ``source`` and ``target``. A component is named after one of its
    nodes. Each iteration merges every node into the member of its neighbourhood with the lowest
    hash, which shrinks even a long chain by a constant factor. Once the remaining edges fit within
    ``rows_per_task``, a single task resolves them with union-find.
    """
    max_edges = rows_per_task(edges.sparkSession)
    leader_mappings = []
    while not leader_mappings or edges.count() > max_edges:
        leader_mappings.append(
            materialize(_elect_leaders(edges, salt=len(leader_mappings)))
        )
        edges = materialize_iteration(_contract_edges(edges, leader_mappings[-1]))

    components = _union_find_in_task(edges)
    for leaders in reversed(leader_mappings):
        joined = join_lookup(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"]
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return materialize(components)


def _elect_leaders(edges: DataFrame, salt: int) -> DataFrame:
    def build_sort_key(node: Column) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(salt)).alias("hash"), node.alias("leader")
        )

    endpoints = [F.col(endpoint) for endpoint in _ENDPOINTS]
    return (
        edges.select(
            F.least(*map(build_sort_key, endpoints)).alias("ticket"),
            stack_columns(node=endpoints),
        )
        .groupBy("node")
        .agg(F.min("ticket")["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in _ENDPOINTS:
        joined = join_lookup(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.withColumn(endpoint, F.col("leader")).select(*_ENDPOINTS)
    non_loop_edges = edges.where(F.col("source") != F.col("target"))
    return (
        non_loop_edges.select(F.least(*_ENDPOINTS), F.greatest(*_ENDPOINTS))
        .toDF(*_ENDPOINTS)
        .distinct()
    )


def _union_find_in_task(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: str) -> str:
            while parents.setdefault(node, node) != node:
                parents[node] = node = parents[parents[node]]
            return node

        for batch in batches:
            for source, target in zip(*batch.to_pydict().values()):
                parents[find_root(source)] = find_root(target)
        if parents:
            yield pa.record_batch(
                {"node": list(parents), "component": list(map(find_root, parents))}
            )

    return edges.coalesce(1).mapInArrow(union_find, "node string, component string")
