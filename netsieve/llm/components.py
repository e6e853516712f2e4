"""Connected components of the near-duplicate graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.llm.frames import salted_join
from netsieve.llm.steps import Step


def component_roots(links: DataFrame) -> DataFrame:
    """Given links (a, b), map each non-root ``node`` to ``root``, its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The iteration count
    is logarithmic in the component size. Neighbours are only ever aggregated to their minimum,
    so no task collects an entire component.
    """
    edges = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    step = Step(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(step.rows):
        # Each operation reads its edges three times, so checkpoint instead of nesting the plans.
        for star_operation in (_large_star, _small_star):
            previous = step
            step = Step(star_operation(step.rows))
            previous.discard()
    return step.rows


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_neighbours, "root", spread_by="node", how="left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = salted_join(edges, _min_neighbours(edges), "node", spread_by="root")
    child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        child_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("n") > 1)).count() == 0


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one link per node, preserving connectivity, so no task emits all pairs."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parent[non_roots]]
