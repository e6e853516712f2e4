"""The live layer-3 topology, in which devices are linked by the active subnets they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.functions import interfaces
from netsieve.functions.ipv4 import Subnet
from netsieve.operators import skew
from netsieve.operators.graphs import components
from netsieve.operators.graphs.colouring import greedy_colouring
from netsieve.operators.graphs.cut_points import find_cut_points
from netsieve.session import materialize

SEGMENT = ["network", "segment"]

# The hosts of a large subnet are hashed into buckets of roughly this size.
HOSTS_PER_HAND = 500


def memberships(table: DataFrame) -> DataFrame:
    """Return the distinct subnets (``segment``) of each host, materialized for reuse.

    The segment is null for interfaces that are not up, have no subnet or are host routes.
    """
    subnet = Subnet.from_columns()
    segment = F.when(F.col("is_up") & (subnet.length < 32), subnet.text)
    parsed = table.select(
        "network",
        "host",
        interfaces.is_up().alias("is_up"),
        *Subnet.parse(F.col("primary_network")).columns(),
    )
    return materialize(
        parsed.select("network", "host", segment.alias("segment")).distinct()
    )


def shared_segments(members: DataFrame) -> DataFrame:
    """Return the memberships of multi-host subnets, with the host count as ``n_hosts``."""
    host_counts = members.dropna().groupBy(SEGMENT).agg(F.count("*").alias("n_hosts"))
    return skew.join_salted(members, host_counts.filter(F.col("n_hosts") > 1), SEGMENT)


def links(members: DataFrame) -> DataFrame:
    """Return one row per pair of hosts that share a subnet.

    The output is quadratic in a subnet's host count, so nothing else builds on it. Each pair of
    buckets in a large subnet gets its own join key, which spreads the self-join over many tasks.
    """
    shared = materialize(shared_segments(members))
    n_rows = shared.agg(F.sum("n_hosts")).first()[0] or 0
    n_buckets = F.ceil(F.col("n_hosts") / HOSTS_PER_HAND)
    join_keys = [*SEGMENT, "hand_a", "hand_b"]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return shared.select(
            *SEGMENT,
            F.col("host").alias(f"host_{suffix}"),
            F.pmod(F.xxhash64("host"), n_buckets).alias(f"hand_{suffix}"),
            F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias(
                f"hand_{other_suffix}"
            ),
        ).repartition(skew.task_count(members.sparkSession, n_rows), *join_keys)

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), join_keys)
        .filter(F.col("host_a") < F.col("host_b"))
        .groupBy("network", "host_a", "host_b")
        .agg(F.count("*").alias("n_subnets"), F.min("segment").alias("first_subnet"))
    )


def find_connected_components(members: DataFrame) -> DataFrame:
    """Return each host's component (``island``), its size and whether it is the network's largest."""
    host_components = materialize(components.connected_components(members, ["network"]))
    sizes = host_components.groupBy("network", "island").agg(
        F.count("*").alias("island_size")
    )
    largest = F.min_by("island", F.struct(-F.col("island_size"), "island"))
    component_stats = skew.join_lookup(
        sizes, sizes.groupBy("network").agg(largest.alias("main")), ["network"]
    )
    return skew.join_lookup(
        host_components, component_stats, ["network", "island"]
    ).select(
        "network",
        "host",
        "island",
        "island_size",
        (F.col("island") == F.col("main")).alias("is_main"),
    )


def _drop_single_host_subnets(members: DataFrame) -> DataFrame:
    """Remove single-host subnets, such as a hub's thousands of customer lines, from the graph."""
    return materialize(shared_segments(members).drop("n_hosts"))


def single_points_of_failure(members: DataFrame) -> DataFrame:
    """Return the hosts whose failure would split their connected component."""
    return find_cut_points(_drop_single_host_subnets(members), ["network"])


def critical_subnets(members: DataFrame) -> DataFrame:
    """Return the subnets whose failure would split their connected component."""
    cut_segments = find_cut_points(
        _drop_single_host_subnets(members), ["network"], of="segment"
    )
    return cut_segments.withColumnRenamed("segment", "subnet")


def assign_waves(devices: DataFrame, members: DataFrame) -> DataFrame:
    """Add a ``wave`` column by greedy colouring, so no two ``devices`` on a subnet share a wave."""
    join_keys = ["network", "host"]
    selected_members = skew.join_salted(
        members.dropna(), devices.select(join_keys), join_keys, "left_semi"
    )
    colours = materialize(
        greedy_colouring(
            _drop_single_host_subnets(materialize(selected_members)), ["network"]
        )
    )
    with_waves = devices.join(
        colours.withColumnRenamed("colour", "wave").hint("merge"), join_keys, "left"
    )
    return with_waves.fillna(1, "wave")
