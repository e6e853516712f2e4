"""Find articulation points: hosts or segments whose removal splits a connected component.

Large graphs use Tarjan and Vishkin, "An efficient parallel biconnectivity algorithm" (1985).
It avoids depth-first search, so the number of iterations is logarithmic even for long chains.
"""

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions.ipv4 import power_of_two
from netsieve.operators.graphs import chains, in_task, sizing
from netsieve.operators.graphs.components import (
    label_components,
    build_indexed_graph,
    spanning_forest,
)
from netsieve.operators.ordered import Ordering
from netsieve.operators.skew import join_lookup
from netsieve.session import save_step


def find_cut_points(
    memberships: DataFrame, keys: Sequence[str], of: Literal["host", "segment"] = "host"
) -> DataFrame:
    """Return the host or segment articulation points with n_pieces, n_cut_off and island_size.

    ``memberships`` has the key columns, ``host`` and a non-null ``segment``. Sizes are host
    counts, and ``n_cut_off`` excludes the largest remaining component.
    """
    subcomponents = sizing.solve_by_size(
        memberships.select(*keys, "host", "segment"),
        keys,
        partial(in_task.split_pieces, at_hosts=of == "host"),
        lambda large_graphs: _components_after_removal(large_graphs, keys, of),
        f"{of} string, n_hosts long, island_size long",
    )
    # Any hosts outside the subtrees that a vertex disconnects form one additional component.
    n_other_hosts = F.col("island_size") - (1 if of == "host" else 0)
    remainder = n_other_hosts - F.sum("n_hosts")
    return (
        subcomponents.filter(F.col("n_hosts") > 0)
        .groupBy(*keys, of, "island_size")
        .agg(
            (F.count("*") + (remainder > 0).cast("long")).alias("n_pieces"),
            (n_other_hosts - F.greatest(F.max("n_hosts"), remainder)).alias(
                "n_cut_off"
            ),
        )
        .filter(F.col("n_pieces") > 1)
        .select(*keys, of, "n_pieces", "n_cut_off", "island_size")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("vertex", "other"))


def _alias_for_join(tree: DataFrame, join_key: str, *columns: str) -> DataFrame:
    """Select ``vertex`` aliased as ``join_key``, and ``columns`` prefixed with that name."""
    renamed = [F.col(name).alias(f"{join_key}_{name}") for name in columns]
    return tree.select(F.col("vertex").alias(join_key), *renamed)


def _components_after_removal(
    memberships: DataFrame, keys: Sequence[str], of: str
) -> DataFrame:
    hosts, segments, edges = build_indexed_graph(memberships, keys)
    tree = save_step(_rooted_tree(spanning_forest(edges)))
    arcs = save_step(
        _symmetrize_edges(edges)
        .join(tree, "vertex")
        .join(_alias_for_join(tree, "other", "entry"), "other")
    )
    tree = save_step(_with_subtree_totals(tree, arcs))

    # Each vertex represents the tree edge to its parent. Two tree edges share a cycle if a cross
    # edge connects their subtrees, or if an edge from the child's subtree leaves the parent's.
    cross_edges = arcs.filter(F.col("other_entry") > F.col("exit")).select(
        "vertex", "other"
    )
    exits_subtree = (F.col("low") < F.col("parent_entry")) | (
        F.col("high") > F.col("parent_exit")
    )
    parent_edges = tree.join(
        _alias_for_join(tree, "parent", "entry", "exit"), "parent"
    ).filter(exits_subtree)
    auxiliary_edges = save_step(
        cross_edges.union(parent_edges.select("vertex", "parent")).toDF("a", "b")
    )
    tree = save_step(label_components(tree, spanning_forest(auxiliary_edges), "block"))

    component_sizes = tree.filter(F.isnull("parent")).select(
        "component", F.col("n_hosts").alias("island_size")
    )
    subcomponents = (
        join_lookup(
            tree.dropna(subset="parent"),
            _alias_for_join(tree, "parent", "block"),
            ["parent"],
        )
        .filter(F.col("block") != F.col("parent_block"))
        .groupBy("component", F.col("parent").alias("vertex"), "block")
        .agg(F.sum("n_hosts").alias("n_hosts"))
        .join(hosts if of == "host" else segments, "vertex")
    )
    return join_lookup(subcomponents, component_sizes, ["component"]).select(
        *keys, of, "n_hosts", "island_size"
    )


def _rooted_tree(forest: DataFrame) -> DataFrame:
    """Return each vertex's parent and its entry and exit positions in an Euler tour of its tree."""
    neighbour_order = Ordering(["vertex"], ["other"])
    arcs = save_step(label_components(_symmetrize_edges(forest), forest))
    is_root = F.col("vertex") == F.col("component")
    last_neighbours = (
        arcs.filter(~is_root).groupBy("vertex").agg(F.max("other").alias("last"))
    )
    # In the tour, the arc to a neighbour directly follows the arc from the previous neighbour.
    lagged_arcs = neighbour_order.previous(
        neighbour_order.prepare(arcs), "before", F.col("other")
    )
    previous_neighbour = F.coalesce("before", "last")
    euler_tour = join_lookup(lagged_arcs, last_neighbours, ["vertex"], "left").select(
        "component",
        "vertex",
        "other",
        F.concat("vertex", F.lit(">"), "other").alias("link"),
        F.concat(previous_neighbour, F.lit(">"), "vertex").alias("behind"),
    )
    source = F.col("vertex")
    target = F.col("other")
    pos = F.col("position")
    visits = F.stack(
        F.lit(2), target, source, pos + 1, source, F.lit(None).cast("long"), pos
    )
    first_source = F.min_by("source", F.when(F.isnotnull("source"), pos))
    return (
        chains.positions(euler_tour)
        .select("component", visits.alias("vertex", "source", "position"))
        .groupBy("component", "vertex")
        .agg(
            F.when(~is_root, first_source).alias("parent"),
            F.min(pos).alias("entry"),
            F.max(pos).alias("exit"),
        )
    )


def _with_subtree_totals(tree: DataFrame, arcs: DataFrame) -> DataFrame:
    """Add each subtree's host count and the lowest and highest entry positions its edges reach.

    A subtree covers the tour positions from entry to exit. As in a segment tree, aggregates are
    computed over aligned spans of width 1, 2, 4, ..., and any range needs at most two per width.
    """
    n_levels = (tree.agg(F.max("exit")).first()[0] + 1).bit_length()
    level = F.explode(F.sequence(F.lit(0), F.lit(n_levels - 1))).alias("level")
    aggregates = [
        F.sum("n_hosts").alias("n_hosts"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]

    def to_span_index(pos: Column) -> Column:
        return F.call_function("shiftright", pos, F.col("level"))

    span_totals = (
        arcs.groupBy("component", "entry", (1 - F.col("vertex") % 2).alias("n_hosts"))
        .agg(F.min("other_entry").alias("low"), F.max("other_entry").alias("high"))
        .select("*", level)
        .groupBy("component", "level", to_span_index(F.col("entry")).alias("span"))
        .agg(*aggregates)
    )
    start = to_span_index(F.col("entry") + power_of_two(F.col("level")) - 1)
    end = to_span_index(F.col("exit") + 1)
    boundary_spans = F.array(
        F.when(start % 2 == 1, start), F.when(end % 2 == 1, end - 1)
    )
    subtree_spans = (
        tree.select("*", level)
        .filter(start < end)
        .withColumn("span", F.explode(boundary_spans))
        .filter(F.isnotnull("span"))
    )
    return (
        subtree_spans.join(save_step(span_totals), ["component", "level", "span"])
        .groupBy(tree.columns)
        .agg(*aggregates)
    )
