"""Single-source shortest paths in graphs of hosts connected by shared segments.

A large graph is first reduced by contracting low-degree vertices, as in a contraction hierarchy
(Geisberger et al., 2008). Networks are mostly chains, rings and trees, which contract in a
logarithmic number of iterations, so long paths do not require one Spark job per hop.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.operators.graphs import in_task, sizing
from netsieve.operators.graphs.components import build_indexed_graph
from netsieve.operators.skew import join_lookup
from netsieve.session import save_step

# Contracting a vertex of at most this degree adds no more arcs than it removes.
_MAX_BYPASSED_DEGREE = 3

# Contraction stops once an iteration retains more than this fraction of the arcs.
_MAX_REMAINING_SHARE = 0.97

# Search frontiers are compacted into one DataFrame when their count exceeds this limit.
_MAX_FRONTIERS = 32


def shortest_paths(
    ports: DataFrame, roots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``total_cost`` and ``hops`` for each host reachable from its graph's ``root``.

    ``ports`` has the key columns, ``host``, a ``segment`` name and the positive egress ``cost``
    from the host to that segment. Ties on cost are broken by the lowest hop count.
    """
    sources = roots.withColumnRenamed("root", "host")
    return sizing.solve_by_size(
        ports.select(*keys, "host", "segment", "cost").unionByName(
            sources, allowMissingColumns=True
        ),
        keys,
        in_task.least_costs,
        lambda large_graphs: _shortest_paths_with_joins(large_graphs, keys),
        "host string, total_cost long, hops long",
    )


def _path(total_cost: Column, hops: Column) -> Column:
    return F.struct(
        total_cost.cast("long").alias("total_cost"), hops.cast("long").alias("hops")
    )


def _concat_paths(first: str, second: str) -> Column:
    """Sum the costs and hops of two paths, returning null if the cost overflows 64 bits."""
    total = F.try_add(f"{first}.total_cost", f"{second}.total_cost")
    return F.when(
        total.isNotNull(), _path(total, F.col(first)["hops"] + F.col(second)["hops"])
    )


def _min_cost_arcs(arcs: DataFrame) -> DataFrame:
    return save_step(arcs.groupBy("vertex", "target").agg(F.min("step").alias("step")))


def _shortest_paths_with_joins(ports: DataFrame, keys: Sequence[str]) -> DataFrame:
    hosts, _, edges = build_indexed_graph(ports, keys)
    zero_cost = _path(F.lit(0), F.lit(0))
    egress_cost = _path(F.col("cost"), F.lit(1))
    weighted_arcs = edges.select("a", "b", egress_cost).union(
        edges.select("b", "a", zero_cost)
    )
    roots = hosts.join(ports.filter(F.isnull("segment")), [*keys, "host"], "left_semi")
    roots = save_step(roots.select("vertex", zero_cost.alias("path")))

    arcs = _min_cost_arcs(weighted_arcs.toDF("vertex", "target", "step"))
    removed_arcs = []
    n_arcs = arcs.count()
    n_previous_arcs = float("inf")
    while sizing.MAX_TASK_EDGES < n_arcs <= n_previous_arcs * _MAX_REMAINING_SHARE:
        arcs, inbound = _contract_vertices(
            arcs, _contractible_vertices(arcs, roots, seed=len(removed_arcs))
        )
        removed_arcs.append(inbound)
        n_arcs, n_previous_arcs = arcs.count(), n_arcs

    best_paths = (
        _search_in_task(arcs, roots)
        if n_arcs <= sizing.MAX_TASK_EDGES
        else _run_bellman_ford(arcs, roots)
    )
    for inbound in reversed(removed_arcs):
        best_paths = save_step(
            best_paths.unionByName(_expand_frontier(inbound, best_paths))
        )
    return hosts.join(best_paths, "vertex").select(*keys, "host", "path.*")


def _contractible_vertices(arcs: DataFrame, roots: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree, non-root vertices using hash-based priorities."""

    def priority(vertex: str) -> Column:
        return F.struct(
            F.xxhash64(vertex, F.lit(seed)).alias("draw"), F.col(vertex).alias("tie")
        )

    degrees = arcs.groupBy("vertex").count()
    low_degree = degrees.filter(F.col("count") <= _MAX_BYPASSED_DEGREE).select("vertex")
    candidates = save_step(low_degree.join(roots, "vertex", "left_anti"))
    conflicts = arcs.filter(priority("target") < priority("vertex")).join(
        candidates.toDF("target"), "target"
    )
    return save_step(candidates.join(conflicts, "vertex", "left_anti"))


def _contract_vertices(
    arcs: DataFrame, vertices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the graph with ``vertices`` replaced by shortcuts, and their inbound arcs."""
    inbound = save_step(arcs.join(vertices.toDF("target"), "target", "left_semi"))
    remaining_arcs = arcs.join(vertices, "vertex", "left_anti").join(
        vertices.toDF("target"), "target", "left_anti"
    )
    first_arcs = inbound.select(
        F.col("vertex").alias("source"),
        F.col("target").alias("vertex"),
        F.col("step").alias("first"),
    )
    shortcuts = (
        arcs.join(first_arcs, "vertex")
        .filter(F.col("source") != F.col("target"))
        .select(
            F.col("source").alias("vertex"),
            "target",
            _concat_paths("first", "step").alias("step"),
        )
    )
    return _min_cost_arcs(remaining_arcs.unionByName(shortcuts)), inbound


def _expand_frontier(arcs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Extend the ``frontier`` paths by one arc and return the shortest per target vertex."""
    return (
        join_lookup(arcs, frontier, ["vertex"])
        .groupBy(F.col("target").alias("vertex"))
        .agg(F.min(_concat_paths("path", "step")).alias("path"))
        .filter(F.isnotnull("path"))
    )


def _search_in_task(arcs: DataFrame, roots: DataFrame) -> DataFrame:
    source_arcs = roots.select(F.lit(None).cast("long"), "vertex", "path.*")
    all_arcs = arcs.select("vertex", "target", "step.*").union(source_arcs)
    paths = sizing.solve_in_one_task(
        all_arcs, in_task.shortest_paths, "vertex long, total long, hops long"
    )
    return paths.select("vertex", _path(F.col("total"), F.col("hops")).alias("path"))


def _run_bellman_ford(arcs: DataFrame, roots: DataFrame) -> DataFrame:
    """Run Bellman-Ford on a large, dense core, recording only improved vertices per iteration."""

    def select_shortest(paths: DataFrame) -> DataFrame:
        return paths.groupBy("vertex").agg(F.min("path").alias("path"))

    frontier, frontiers = roots, [roots]
    while not frontier.isEmpty():
        candidates = save_step(_expand_frontier(arcs, frontier))
        known_paths = join_lookup(
            reduce(DataFrame.union, frontiers), candidates[["vertex"]], ["vertex"]
        )
        best_known = select_shortest(known_paths).withColumnRenamed("path", "known")
        is_shorter = F.isnull("known") | (F.col("path") < F.col("known"))
        frontier = save_step(
            candidates.join(best_known, "vertex", "left")
            .filter(is_shorter)
            .drop("known")
        )
        frontiers.append(frontier)
        if len(frontiers) > _MAX_FRONTIERS:
            frontiers = [save_step(select_shortest(reduce(DataFrame.union, frontiers)))]
    return select_shortest(reduce(DataFrame.union, frontiers))
