"""List ranking for linked lists of any length, with work linear in the number of links.

Some links are sampled by hash as markers. Every link finds its preceding marker in a few rounds of
pointer jumping. The markers form a much shorter list, which is then ranked recursively.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.operators.graphs import in_task, sizing
from netsieve.session import save_step

_LINKS_PER_MARKER = 8


def positions(links: DataFrame) -> DataFrame:
    """Replace ``behind`` with ``position``, the zero-based index of each link in its list.

    ``link`` is each row's unique name, and ``behind`` is the name of its predecessor, if any.
    """
    return _resolve_positions(
        links.withColumn("position", F.isnotnull("behind").cast("long")), seed=0
    )


def _resolve_positions(links: DataFrame, seed: int) -> DataFrame:
    """Convert positions relative to the ``behind`` link into offsets from the head of the list."""
    links = save_step(links)
    if links.count() <= sizing.MAX_TASK_EDGES:
        return _resolve_in_task(links)

    def is_marker(col_name: str) -> Column:
        return F.xxhash64(col_name, F.lit(seed)) % _LINKS_PER_MARKER == 0

    is_pending = F.isnotnull("behind") & ~is_marker("behind")
    while not (pending := links.filter(is_pending)).isEmpty():
        links = save_step(
            links.filter(~is_pending).unionByName(_jump_pointers(pending, links))
        )
    markers = _resolve_positions(links.filter(is_marker("link")), seed + 1)
    offsets = markers.select(
        F.col("link").alias("behind"), F.col("position").alias("start")
    )
    ranked = links.join(offsets, "behind").withColumn(
        "position", F.col("start") + F.col("position")
    )
    return (
        links.filter(F.isnull("behind"))
        .unionByName(ranked.drop("start"))
        .drop("behind")
    )


def _jump_pointers(pending: DataFrame, links: DataFrame) -> DataFrame:
    """Point each pending link at its predecessor's predecessor and sum their offsets."""
    predecessors = links.select("link", F.struct("behind", "position")).toDF(
        "behind", "it"
    )
    updates = {
        "behind": F.col("it.behind"),
        "position": F.col("position") + F.col("it.position"),
    }
    return pending.join(predecessors, "behind").withColumns(updates).drop("it")


def _resolve_in_task(links: DataFrame) -> DataFrame:
    edges = links.select("behind", "link", "position", F.lit(0).alias("hops"))
    ranked = sizing.solve_in_one_task(
        edges, in_task.shortest_paths, "link string, position long, hops long"
    )
    return links.drop("behind", "position").join(ranked.drop("hops"), "link")
