"""Connected components by randomised contraction (after Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from millrace.operators.skew import salted_lookup_join
from millrace.sources.scratch import materialise

EDGES_PER_TASK = 250_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each node linked to another node in `edges` (node, neighbour: bigint).

    In each iteration, every task finds its local components and labels each with its lowest-hashing
    node. Edges are then relabelled and self-loops are dropped. This shrinks any graph by a constant
    factor, so even a long chain needs only O(log n) iterations. Each iteration is materialised to
    truncate the lineage, so losing an executor means recomputing one iteration rather than all of them.
    """
    mappings = []
    while True:
        edges = materialise(_canonicalise_edges(edges), "edges")
        num_tasks = max(1, ceil(edges.count() / edges_per_task))
        mappings.append(
            materialise(
                _choose_component_labels(edges, num_tasks, seed=len(mappings)),
                "renaming",
            )
        )
        if num_tasks == 1:
            break
        edges = _relabel_edges(edges, mappings[-1])

    components = mappings.pop()
    while mappings:
        components = materialise(
            _compose_mappings(mappings.pop(), components), "components"
        )
    return components


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return ordered.where("node != neighbour").distinct()


def _choose_component_labels(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    # Range partitioning co-locates a node's edges but can still split those of a high-degree node.
    candidates = edges.repartitionByRange(num_tasks, "node", "neighbour").mapInPandas(
        partial(_propose_component_labels, seed=seed),
        "node bigint, component bigint, draw bigint",
    )
    return candidates.groupBy("node").agg(
        min_by("component", "draw").alias("component")
    )


def _propose_component_labels(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    endpoints = np.concatenate(
        [np.empty(0, np.int64), *(batch.to_numpy().ravel() for batch in batches)]
    )
    hashes, first_indices, node_indices = np.unique(
        pd.util.hash_array(pd.util.hash_array(endpoints) + seed).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    roots = find_component_labels(len(nodes), node_indices[0::2], node_indices[1::2])
    yield pd.DataFrame(
        {"node": nodes, "component": nodes[roots], "draw": hashes[roots]}
    )


def find_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the lowest index in its component, given edges (src, dst)."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src][unmerged]
        dst = roots[dst][unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    def relabel_and_swap(pairs: DataFrame) -> DataFrame:
        labelled = salted_lookup_join(pairs, mapping, "node", pairs.columns)
        return labelled.selectExpr("neighbour AS node", "component AS neighbour")

    return relabel_and_swap(materialise(relabel_and_swap(edges).distinct(), "edges"))


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    next_mapping = next_mapping.selectExpr("node AS component", "component AS final")
    joined = salted_lookup_join(mapping, next_mapping, "component", ["node"], "left")
    return joined.select("node", coalesce("final", "component").alias("component"))
