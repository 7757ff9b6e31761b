"""Connected components by iterative graph contraction.

Each iteration merges every node into the highest-ranked node among itself and its neighbours. The
edges between merged nodes form the next, smaller graph. Ranks are re-randomized every iteration,
so a chain of any length roughly halves each time (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Overhead would dominate the final iterations, so the graph
is solved in a single task once its edge count is low enough.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup
from ordermart.sources.scratch import Scratch, materialize

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` and its `component`, given a two-column DataFrame of undirected edges.

    A component's ID is one of its node IDs. Self-loops and edges with a null endpoint are ignored.
    No task holds more than `max_task_edges` edges, so node degree is unbounded.
    """
    with Scratch(edges.sparkSession) as scratch:
        graph = scratch.materialize(_normalize_edges(edges))
        mappings = []
        while graph.count() > max_task_edges:
            mappings.append(
                scratch.materialize(_choose_merge_targets(graph, seed=len(mappings)))
            )
            graph = scratch.materialize(_contract_graph(graph, mappings[-1]))

        # Apply the mappings in reverse so each join is only as large as that iteration's graph.
        components = _solve_in_single_task(graph)
        for mapping in reversed(mappings):
            joined = lookup(
                mapping, components.toDF("component", "final"), "component", "left"
            )
            components = joined.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize(components)


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-memory graph's sorted nodes and, for each, its component's smallest node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, len(src))
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return nodes, nodes[roots]


def _solve_in_single_task(graph: DataFrame) -> DataFrame:
    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            low, high = pa.Table.from_batches(batch_list).columns
            result = local_components(low.to_numpy(), high.to_numpy())
            yield pa.record_batch(
                [pa.array(ids, low.type) for ids in result], ["node", "component"]
            )

    return graph.coalesce(1).mapInArrow(
        solve_partition, graph.toDF("node", "component").schema
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    node_cols = edges.columns
    ordered = edges.select(
        F.least(*node_cols).alias("low"), F.greatest(*node_cols).alias("high")
    )
    return ordered.filter(F.col("low") != F.col("high")).distinct()


def _choose_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    node_cols = graph.columns
    ranks = [
        F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("id"))
        for name in node_cols
    ]
    candidates = graph.select(
        F.explode(F.array(*node_cols)).alias("node"), F.greatest(*ranks).alias("to")
    )
    return candidates.groupBy("node").agg(F.max("to")["id"].alias("component"))


def _contract_graph(graph: DataFrame, targets: DataFrame) -> DataFrame:
    node_cols = graph.columns
    for name in node_cols:
        graph = lookup(graph, targets.toDF(name, f"merged_{name}"), name)
    return _normalize_edges(graph.drop(*node_cols))
