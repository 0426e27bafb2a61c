"""Compare connected components with a pure-Python reference implementation."""

import random
from collections import defaultdict

from playledger.operators.components import connected_components
from tests.support import configured


def compute_expected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


def test_long_chains_hubs_and_random_edges_across_many_batches(spark):
    rng = random.Random(1)
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(300)]
    edges += [("hub", f"spoke{i}") for i in range(200)]
    edges += [(f"é{rng.randrange(300)}", f"é{rng.randrange(300)}") for _ in range(150)]
    edges += [("alone", "alone"), ("", "😀"), ("😀", ""), *rng.sample(edges, 20)]
    rng.shuffle(edges)

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
        rows = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        ).collect()

    nodes_by_component = defaultdict(set)
    for row in rows:
        nodes_by_component[row.component].add(row.node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == compute_expected_components(edges)
    assert len(rows) == sum(map(len, nodes_by_component.values()))
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()
