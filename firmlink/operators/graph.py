"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

import sys
from collections.abc import Hashable, Iterable, Iterator
from itertools import batched

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.operators.skew import lookup_join
from firmlink.scratch import Measured, measure, store

_BATCHES_PER_MERGE = 32

# Pickle by value: union-find runs on executors, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` and its component's `leader`, given edges between the ids `one` and `other`.

    Edges are first merged locally within each partition, in chunks. Only nodes that appear in several local
    components connect them, so the remaining graph is small if most components fit within one partition.
    """
    local_components = (
        edges.select("one", "other")
        .where("one <> other")
        .mapInPandas(_merge_local_components, _component_schema(edges))
    )
    nodes = store(
        local_components.groupBy("node").agg(F.collect_set("leader").alias("leaders"))
    )
    cross_edges = nodes.where("size(leaders) > 1").selectExpr(
        "array_min(leaders) AS one", "explode(leaders) AS other"
    )
    components = nodes.selectExpr("node", "array_min(leaders) AS leader")
    return (
        components
        if cross_edges.isEmpty()
        else _replace_with_leaders(
            components, "leader", measure(_components_by_contraction(cross_edges))
        )
    )


def resolve_chain_roots(edges: DataFrame) -> DataFrame:
    """Return each node's root (`reached`) and its distance (`hops`), given acyclic edges from `node` to `reached`.

    Uses pointer jumping, so the distance covered doubles with each iteration.
    """
    chains = measure(
        edges.selectExpr("node", "reached", "1 AS hops", "true AS is_open")
    )
    while not (open_chains := chains.frame.where("is_open")).isEmpty():
        successors = chains.narrowed(
            "true", "node AS reached", "struct(reached, hops, is_open) AS onward"
        )
        advanced = lookup_join(
            open_chains, successors, ["reached"], spread_by=["node"]
        ).selectExpr(
            "node",
            "coalesce(onward.reached, reached) AS reached",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.is_open, false) AS is_open",
        )
        num_partitions = settings.shuffle_partitions(edges.sparkSession)
        chains = measure(
            chains.frame.where("NOT is_open").union(advanced).coalesce(num_partitions),
            store,
        )
    return chains.frame.drop("is_open")


def _components_by_contraction(input_edges: DataFrame) -> DataFrame:
    """Compute connected components by join-based randomized contraction.

    Each iteration draws a new random order and merges every node into the first among itself and its neighbours.
    This removes a steady fraction of the nodes regardless of the graph's shape (Bögeholz et al. 2020).
    """
    edges = measure(_normalize_edges(input_edges))
    leader_maps = []
    while True:
        leader_maps.append(measure(_pick_leaders(edges.frame, seed=len(leader_maps))))
        relabelled = _replace_with_leaders(
            _replace_with_leaders(edges.frame, "one", leader_maps[-1]),
            "other",
            leader_maps[-1],
        )
        edges = measure(_normalize_edges(relabelled), store)
        if edges.rows <= settings.max_single_task_edges(input_edges.sparkSession):
            break
    components = edges.frame.coalesce(1).mapInPandas(
        _union_find, _component_schema(input_edges)
    )
    for leader_map in reversed(leader_maps):
        components = _replace_with_leaders(
            leader_map.frame, "leader", measure(components)
        )
    return components


def _component_schema(edges: DataFrame) -> str:
    id_type = edges.schema["one"].dataType.simpleString()
    return f"node {id_type}, leader {id_type}"


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return undirected.where("one <> other").distinct()


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint_sql = (
        f"IF(xxhash64({seed}, one) < xxhash64({seed}, other), one, other) AS first_end"
    )
    endpoints = edges.selectExpr("explode(array(one, other)) AS node", min_endpoint_sql)
    return endpoints.groupBy("node").agg(
        F.expr(f"min_by(first_end, xxhash64({seed}, first_end)) AS leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: Measured) -> DataFrame:
    """Replace each node in `column` with its leader, leaving nodes without one unchanged."""
    lookup = leaders.narrowed(
        "node <> leader", f"node AS {column}", "leader AS replacement"
    )
    joined = lookup_join(df, lookup, [column], spread_by=df.columns)
    return joined.withColumn(column, F.coalesce("replacement", column)).select(
        *df.columns
    )


def _merge_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        yield from _union_find(chunk)


def _union_find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on edges that fit in one task's memory, which avoids many small Spark jobs."""
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for src, dst in zip(batch["one"], batch["other"]):
            parent[find_root(src)] = find_root(dst)
    if parent:
        yield pd.DataFrame(
            {"node": list(parent), "leader": [find_root(node) for node in parent]}
        )
