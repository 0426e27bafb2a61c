"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the lowest random rank. The graph shrinks by
a constant factor on average, so even a long chain takes a logarithmic number of iterations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from playledger.sources.workspace import Scratch

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes 0, 1, ... with the lowest node ID in their component. The graph must fit in one task."""
    # Union-find: attach each edge's higher root to its lower root, then apply path compression.
    root = np.arange(n_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def _rank(node_col: str, seed: int) -> Column:
    return xxhash64(node_col, lit(seed))


def _to_star_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Rewrite each component within an Arrow batch as a star centred on its lowest-ranked node.

    This needs no shuffle and lets nodes connected within a batch merge in a single iteration.
    """

    def build_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = pd.concat([batch["a"], batch["b"]], ignore_index=True)
            rank_order = np.concatenate([batch["a_rank"], batch["b_rank"]]).argsort()
            nodes = pd.Index(endpoints[rank_order].unique())
            src, dst = np.split(nodes.get_indexer(endpoints), 2)
            yield pd.DataFrame(
                {
                    "a": nodes,
                    "b": nodes[local_connected_components(src, dst, len(nodes))],
                }
            )

    ranked = edges.select(
        "a", "b", _rank("a", seed).alias("a_rank"), _rank("b", seed).alias("b_rank")
    )
    return ranked.mapInPandas(build_stars, edges.select("a", "b").schema).where(
        "a <> b"
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-ranked node among itself and its neighbours."""
    min_endpoint = least(
        *(
            struct(_rank(endpoint, seed), col(endpoint).alias("name"))
            for endpoint in ("a", "b")
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("choice")
    )
    return candidates.groupBy("node").agg(F.min("choice")["name"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its component, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    undirected = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return undirected.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that an edge (a, b) links to another node.

    A component is identified by one of its nodes. Each iteration is materialized in the shared directory,
    which truncates the lineage and lets Spark split skewed joins on high-degree nodes. Only the final
    result is retained there.
    """
    with Scratch(edges.sparkSession) as scratch:
        mappings = []
        stars = scratch.store(_to_star_edges(edges, 0))
        while not mappings or not stars.isEmpty():
            mappings.append(scratch.store(_find_min_neighbours(stars, len(mappings))))
            old_stars, stars = stars, scratch.store(
                _to_star_edges(_contract_edges(stars, mappings[-1]), len(mappings))
            )
            scratch.drop(old_stars)

        components = mappings.pop()
        for mapping in reversed(mappings):
            joined = mapping.join(
                components.toDF("component", "final"), "component", "left"
            )
            components = joined.select(
                "node", coalesce("final", "component").alias("component")
            )
        return scratch.result(components)
