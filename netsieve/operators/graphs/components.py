"""Connected components of hosts linked by shared segments.

The graph is bipartite: hosts connect to segments rather than to each other, so a segment of n hosts
has n edges. A hub, a large segment or a growing component may account for most edges, so edge
endpoints are looked up with skew-aware joins.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.operators.graphs import in_task, sizing
from netsieve.operators.skew import join_lookup, join_stored_lookup
from netsieve.session import save_step


def connected_components(memberships: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``host`` of each graph with ``island``, the smallest host name in its component.

    ``memberships`` has the keys, ``host`` and ``segment``. A null segment creates no edge.
    """

    def solve_with_joins(large_graphs: DataFrame) -> DataFrame:
        hosts, _, edges = build_indexed_graph(large_graphs, keys)
        labelled = save_step(label_components(hosts, spanning_forest(edges)))
        component_names = labelled.groupBy("component").agg(
            F.min("host").alias("island")
        )
        return join_lookup(labelled, component_names, ["component"]).select(
            *keys, "host", "island"
        )

    df = memberships.select(*keys, "host", "segment")
    return sizing.solve_by_size(
        df, keys, in_task.islands, solve_with_joins, "host string, island string"
    )


class Graph(NamedTuple):
    """Hosts with even ``vertex`` IDs, segments with odd IDs, and edges from ``a`` to ``b``."""

    hosts: DataFrame
    segments: DataFrame
    edges: DataFrame


def build_indexed_graph(memberships: DataFrame, keys: Sequence[str]) -> Graph:
    """Build a bipartite graph with an edge from each host to each of its segments.

    Any extra columns of ``memberships`` are kept on the edges.
    """

    def assign_vertex_ids(col_name: str, parity: int) -> DataFrame:
        vertices = memberships.select(*keys, col_name).dropna().distinct()
        return save_step(
            vertices.withColumn("vertex", F.monotonically_increasing_id() * 2 + parity)
        )

    hosts = assign_vertex_ids("host", 0)
    segments = assign_vertex_ids("segment", 1)
    edges = join_stored_lookup(
        memberships, hosts.withColumnRenamed("vertex", "a"), [*keys, "host"]
    )
    edges = join_stored_lookup(
        edges, segments.withColumnRenamed("vertex", "b"), [*keys, "segment"]
    )
    return Graph(hosts, segments, save_step(edges.drop(*keys, "host", "segment")))


def label_components(
    vertices: DataFrame, forest: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add each ``vertex``'s root in the spanning forest as ``output_col``."""
    roots = forest.select("vertex", F.col("root").alias(output_col))
    return vertices.join(roots, "vertex", "left").withColumn(
        output_col, F.coalesce(output_col, "vertex")
    )


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), return one row per ``vertex`` that is not its component's ``root``.

    The ``a`` and ``b`` columns of the result are the edges of a spanning forest. The graph is
    contracted until it fits in one task, which takes a number of rounds logarithmic in its size.
    """
    active_edges = edges.select(F.col("a").alias("u"), F.col("b").alias("v"), "a", "b")
    contractions = []
    while active_edges.count() > sizing.MAX_TASK_EDGES:
        contractions.append(
            save_step(_merge_into_leaders(active_edges, seed=len(contractions)))
        )
        active_edges = save_step(_contract_edges(active_edges, contractions[-1]))

    forest = sizing.solve_in_one_task(
        active_edges, in_task.merge_edges, "vertex long, root long, a long, b long"
    )
    for merges in reversed(contractions):
        final_roots = forest.select(
            F.col("vertex").alias("root"), F.col("root").alias("final")
        )
        resolved = join_stored_lookup(merges, final_roots, ["root"], "left").withColumn(
            "root", F.coalesce("final", "root")
        )
        forest = save_step(forest.unionByName(resolved.drop("final")))
    return forest


def _merge_into_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick about half the vertices as leaders by hash and merge followers into adjacent leaders."""

    def is_leader(vertex: str) -> Column:
        return F.xxhash64(vertex, F.lit(seed)) > 0

    follower = F.when(is_leader("u"), F.col("v")).otherwise(F.col("u"))
    leader = F.when(is_leader("u"), F.col("u")).otherwise(F.col("v"))
    return (
        edges.filter(is_leader("u") != is_leader("v"))
        .groupBy(follower.alias("vertex"))
        .agg(F.min(F.struct(leader.alias("root"), "a", "b")).alias("choice"))
        .select("vertex", "choice.*")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("u", "v"):
        new_roots = merges.select(F.col("vertex").alias(endpoint), "root")
        edges = join_stored_lookup(edges, new_roots, [endpoint], "left")
        edges = edges.withColumn(endpoint, F.coalesce("root", endpoint)).drop("root")
    return (
        edges.filter(F.col("u") != F.col("v"))
        .groupBy(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .agg(F.min(F.struct("a", "b")).alias("edge"))
        .select("u", "v", "edge.*")
    )
