"""Resolve the transitive ancestors of each inventory group, handling any depth and cycles."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.session import save_step
from netsieve.small_tables import create_small_df

# Up to this many groups yield at most 250,000 ancestor rows and are traversed on the driver.
MAX_LOCAL_GROUPS = 500

_SCHEMA = "group_name string, ancestor string, turn array<int>, distance bigint"

Parents = Mapping[str, Sequence[str | None]]


def resolve_ancestors(groups: DataFrame) -> DataFrame:
    """Return one row per ``group_name`` and ``ancestor``, including the group itself.

    Unknown parents are skipped. ``turn`` holds the parent list indices along the first path to the
    ancestor, so sorting by it gives depth-first order. ``distance`` is the shortest path length.
    """
    sample = groups.select("group_name", "parents").take(MAX_LOCAL_GROUPS + 1)
    if len(sample) > MAX_LOCAL_GROUPS:
        return _traverse_with_joins(groups)
    parents = {row.group_name: row.parents or () for row in sample}
    rows = [row for group in parents for row in _traverse_ancestors(group, parents)]
    return create_small_df(groups.sparkSession, rows, _SCHEMA)


def _traverse_ancestors(
    group: str, parents: Parents
) -> Iterator[tuple[str, str, list[int], int]]:
    distances, queue = {group: 0}, [group]
    for child in queue:
        for parent in parents[child]:
            if parent in parents and parent not in distances:
                distances[parent] = distances[child] + 1
                queue.append(parent)
    stack = [(group, [])]
    while stack:
        ancestor, path = stack.pop()
        if ancestor in distances:
            yield group, ancestor, path, distances.pop(ancestor)
            stack += reversed(
                [(name, [*path, pos]) for pos, name in enumerate(parents[ancestor])]
            )


def _traverse_with_joins(groups: DataFrame) -> DataFrame:
    """Extend paths by one parent per iteration, keeping the best per ancestor until convergence."""
    known_groups = groups.select(F.col("group_name").alias("parent"))
    edges = save_step(
        groups.select(
            F.col("group_name").alias("ancestor"),
            F.posexplode("parents").alias("pos", "parent"),
        ).join(known_groups, "parent", "left_semi")
    )
    initial_paths = paths = groups.select(
        "group_name",
        F.col("group_name").alias("ancestor"),
        F.array().cast("array<int>").alias("turn"),
        F.array("group_name").alias("visited"),
        F.lit(0).cast("long").alias("distance"),
    )
    is_unvisited = ~F.array_contains("visited", F.col("parent"))
    while True:
        extended_paths = paths.join(edges, "ancestor").select(
            "group_name",
            F.col("parent").alias("ancestor"),
            F.when(is_unvisited, F.array_append("turn", F.col("pos"))).alias("turn"),
            F.array_append("visited", F.col("parent")).alias("visited"),
            (F.col("distance") + 1).alias("distance"),
        )
        best_paths = save_step(
            initial_paths.unionByName(extended_paths)
            .groupBy("group_name", "ancestor")
            .agg(
                F.min("turn").alias("turn"),
                F.min_by("visited", "turn").alias("visited"),
                F.min("distance").alias("distance"),
            )
        )
        if best_paths.exceptAll(paths).isEmpty():
            return best_paths.drop("visited")
        paths = best_paths
