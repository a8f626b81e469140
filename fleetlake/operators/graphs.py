"""Shortest paths and connected components over bounded-size blocks of edges.

Routes and roadworks are long chains, so traversing one edge per shuffle would take as many
iterations as the longest chain has edges. Instead, each task solves its block locally, and
iterations only exchange results between blocks. A task holds at most about ``block_edges`` edges,
and all but small graphs are distributed across the session's cores.
"""

import heapq
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.scratch import materialize

BLOCK_EDGES = 500_000

# Processing this many edges in one task is faster than starting another iteration.
_SMALL_GRAPH_EDGES = 20_000


def shortest_paths(
    edges: DataFrame, origins: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each ``node`` reachable from ``origins.node`` and its minimum ``cost``.

    ``edges`` are directed from ``source`` to ``target`` and must have a non-negative ``cost``.
    """
    edges, block_count = _partition_edges(edges, block_edges)
    entry_nodes = edges.select(
        F.col("block").alias("entered"), F.col("source").alias("node")
    )
    costs = origins.select(
        "node", F.lit(0.0).alias("cost"), F.lit(True).alias("improved")
    )
    while True:
        candidates = (
            costs.where("improved")
            .join(entry_nodes.distinct(), "node")
            .repartitionById(block_count, "entered")
            .groupBy("entered")
            .cogroup(edges.repartitionById(block_count, "block").groupBy("block"))
            .applyInPandas(_explore_block, "node bigint, offer double")
        )
        current_cost = F.min("cost")
        candidate_cost = F.min("offer")
        costs = materialize(
            costs.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.least(current_cost, candidate_cost).alias("cost"),
                F.coalesce(candidate_cost < current_cost, current_cost.isNull()).alias(
                    "improved"
                ),
            )
        )
        if block_count == 1 or costs.where("improved").isEmpty():
            return costs.drop("improved")


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return each ``node`` in ``edges`` and its ``component``, the smallest connected node id.

    Each block contracts its own components. A node assigned different roots in different blocks
    connects those roots, so the algorithm recurses on the much smaller graph of roots.
    """
    edges, block_count = _partition_edges(edges, block_edges)
    local_components = (
        edges.repartitionById(block_count, "block")
        .groupBy("block")
        .applyInPandas(_contract_block, "node bigint, component bigint")
    )
    if block_count == 1:
        return local_components
    local_components = materialize(local_components)
    roots = local_components.groupBy("node").agg(F.min("component").alias("root"))
    root_edges = (
        local_components.join(roots, "node")
        .where(F.col("component") != F.col("root"))
        .select(F.col("component").alias("source"), F.col("root").alias("target"))
        .distinct()
    )
    merged = connected_components(root_edges, block_edges).withColumnRenamed(
        "node", "root"
    )
    return materialize(
        roots.join(merged, "root", "left").select(
            "node", F.coalesce("component", "root").alias("component")
        )
    )


def _partition_edges(edges: DataFrame, block_edges: int) -> tuple[DataFrame, int]:
    """Range-partition edges by node and add a ``block`` id, keeping chains mostly co-located."""
    edges = materialize(edges)
    edge_count = edges.count()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    parallelism = min(cores, math.ceil(edge_count / _SMALL_GRAPH_EDGES))
    block_count = max(math.ceil(edge_count / block_edges), parallelism)
    if block_count <= 1:
        return edges.withColumn("block", F.lit(0)), 1
    partitioned = edges.repartitionByRange(block_count, "source", "target")
    return (
        materialize(partitioned.withColumn("block", F.spark_partition_id())),
        block_count,
    )


def _explore_block(starts: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra within one block, starting from the nodes whose cost improved."""
    adjacency = defaultdict(list)
    for source, target, cost in zip(edges["source"], edges["target"], edges["cost"]):
        adjacency[source].append((target, cost))
    frontier = sorted(zip(starts["cost"], starts["node"]))
    settled = {}
    while frontier:
        path_cost, node = heapq.heappop(frontier)
        if node not in settled:
            settled[node] = path_cost
            for target, cost in adjacency[node]:
                heapq.heappush(frontier, (path_cost + cost, target))
    return pd.DataFrame({"node": list(settled), "offer": list(settled.values())})


def _contract_block(edges: pd.DataFrame) -> pd.DataFrame:
    """Run union-find within one block, using each component's smallest node id as its root."""
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for source, target in zip(edges["source"], edges["target"]):
        min_root, max_root = sorted((find_root(source), find_root(target)))
        parent[max_root] = min_root
    return pd.DataFrame(
        {"node": list(parent), "component": [find_root(node) for node in parent]}
    )
