"""Derive the live topology from interface readings, and find single points of failure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.operators import topology
from netsieve.sources.fleet import Fleet, Source


def _load_memberships(spark: SparkSession, source: Source) -> DataFrame:
    state_df = Fleet(spark, source).interface_state(
        "active", "admin_up", "primary_network"
    )
    return topology.memberships(state_df)


def l3_segments(spark: SparkSession, source: Source) -> DataFrame:
    """List the hosts on each active shared subnet. Output size is linear in the number of hosts."""
    segments_df = topology.shared_segments(_load_memberships(spark, source))
    return segments_df.select(
        "network", F.col("segment").alias("subnet"), "host", "n_hosts"
    )


def l3_links(spark: SparkSession, source: Source) -> DataFrame:
    """List all pairs of devices that share an active subnet."""
    return topology.links(_load_memberships(spark, source))


def topology_islands(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the connected components of each network to identify disconnected devices."""
    return topology.find_connected_components(_load_memberships(spark, source))


def single_points_of_failure(spark: SparkSession, source: Source) -> DataFrame:
    """Find devices whose failure would split the topology, and count the hosts each disconnects."""
    return topology.single_points_of_failure(_load_memberships(spark, source))


def critical_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find subnets that need a redundant link because their failure would split the topology."""
    return topology.critical_subnets(_load_memberships(spark, source))
