"""Connected components by randomised contraction.

In each pass every node merges into the member of its neighbourhood with the smallest hash, which
removes a constant fraction of the nodes in expectation, so even long chains need only a logarithmic
number of passes (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from itertools import count

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.joins import join_lookup
from lastro.session import materialize, materialize_and_measure

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative of its ``component``, ignoring self-loops.

    Nodes are strings. Contraction repeats until the remaining edge count fits in a single task.
    """
    merges = []
    for seed in count():
        edges, num_edges = materialize_and_measure(
            _normalize_edges(edges), F.count("*")
        )
        if num_edges <= edges_per_task:
            break
        merges.append(materialize(_select_merge_targets(edges, seed)))
        for endpoint, other in ("ab", "ba"):
            targets = merges[-1].withColumnRenamed("node", endpoint)
            edges = join_lookup(edges, targets, endpoint, [other]).select(
                F.col("target").alias(endpoint), other
            )

    labels = _label_small_graph(edges)
    for merge_targets in reversed(merges):
        labelled = join_lookup(
            merge_targets,
            labels.withColumnRenamed("node", "target"),
            "target",
            ["node"],
            "left",
        )
        labels = labelled.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("target"))
    )


def _label_small_graph(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(batches):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        if nodes := list(parent):
            yield pyarrow.record_batch(
                {"node": nodes, "component": [find_root(node) for node in nodes]}
            )

    return edges.coalesce(1).mapInArrow(union_find, "node string, component string")
