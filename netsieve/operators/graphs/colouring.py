"""Greedy graph colouring: each host gets the lowest colour not already used on its segments.

Host pairs are never materialized. Each segment only tracks the ranges of colours in use on it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.operators.graphs import in_task, sizing
from netsieve.operators.ordered import Ordering
from netsieve.operators.skew import join_lookup, join_salted
from netsieve.session import save_step

_RESULT = "host string, colour long"


def greedy_colouring(memberships: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign a ``colour``, starting at 1, to each ``host`` of each graph.

    ``memberships`` has distinct rows of the keys, ``host`` and ``segment``, and is read several
    times. A host's priority depends only on its own segments, so its colour is the same in small
    and large graphs and is unaffected by changes to other connected components.
    """
    prioritized = save_step(
        _with_priorities(memberships, keys).withColumn("edge", F.lit(None).cast("long"))
    )
    return sizing.solve_by_size(
        prioritized,
        keys,
        in_task.least_free_colours,
        lambda df: _colour_with_joins(df, keys),
        _RESULT,
    )


def _with_priorities(memberships: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each host's priority as ``turn``: by batch size, batch hash, then number of segments.

    Hosts are batched by their largest segment. Large batches and hosts on many segments are
    coloured first, which tends to use fewer colours. Breaking ties by hash keeps the dependency
    chains between batches short.
    """
    host_key = [*keys, "host"]
    segment_key = [*keys, "segment"]
    batches = memberships.groupBy(segment_key).agg(
        F.array(-F.count("*"), F.xxhash64(*segment_key)).alias("team")
    )
    priority = F.array_append(F.min("team"), -F.count("*")).alias("turn")
    priorities = (
        join_salted(memberships, batches, segment_key).groupBy(host_key).agg(priority)
    )
    return join_salted(memberships, priorities, host_key).select(
        *keys, "host", "turn", "segment"
    )


def _colour_with_joins(pending: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Colour a large graph iteratively, processing independent batches of hosts in parallel."""
    host_key = [*keys, "host"]
    segment_key = [*keys, "segment"]
    boundaries = pending.select(*segment_key, "edge").limit(0)
    coloured = []
    pending = save_step(_with_bounded_batches(pending, keys))
    while n_pending := pending.count():
        n_buckets = 2 * n_pending // sizing.MAX_TASK_EDGES + 1
        bucket = F.pmod(F.xxhash64("team"), n_buckets)
        active = save_step(_ready_batches(pending, keys).withColumn("bundle", bucket))
        active_boundaries = join_lookup(
            boundaries, active.select(*segment_key, "bundle").distinct(), segment_key
        )
        task_input = active.unionByName(active_boundaries, allowMissingColumns=True)
        assignments = sizing.solve_in_tasks(
            task_input.select(*keys, "bundle", "host", "turn", "segment", "edge"),
            [*keys, "bundle"],
            in_task.least_free_colours,
            _RESULT,
        )
        coloured.append(save_step(assignments.drop("bundle")))
        endpoints = F.explode(F.array("colour", F.col("colour") + 1)).alias("edge")
        new_boundaries = join_lookup(active, coloured[-1], host_key).select(
            *segment_key, endpoints
        )
        # Merge adjacent colour ranges: a shared boundary appears twice and cancels out.
        counts = (
            boundaries.unionByName(new_boundaries).groupBy(boundaries.columns).count()
        )
        boundaries = save_step(counts.filter(F.col("count") % 2 == 1).drop("count"))
        pending = save_step(join_lookup(pending, coloured[-1], host_key, "left_anti"))
    return reduce(DataFrame.union, coloured)


def _with_bounded_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each host's batch as ``team``, splitting batches too large for a task in host order."""
    host_key = [*keys, "host"]
    ordering = Ordering(["team"], ["turn", "host"])
    hosts = ordering.prepare(
        df.select(*host_key, "turn", F.slice("turn", 1, 2).alias("team"))
    )
    with_offsets = ordering.sum_before(hosts, "n_rows", -F.col("turn")[2])
    batch = F.array_append("team", F.floor(F.col("n_rows") / sizing.MAX_TASK_EDGES))
    return join_lookup(
        df, with_offsets.select(*host_key, batch.alias("team")), host_key
    )


def _ready_batches(pending: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of batches in which no host has a neighbour in an earlier pending batch."""
    segment_key = [*keys, "segment"]
    first_batches = pending.groupBy(segment_key).agg(F.min("team").alias("first"))
    blocked = join_lookup(pending, first_batches, segment_key).filter(
        F.col("team") > F.col("first")
    )
    return join_lookup(
        pending, blocked.select("team").distinct(), ["team"], "left_anti"
    )
