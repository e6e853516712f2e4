"""Analyze IP address usage from interface readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.operators import address_sketches, addressing
from netsieve.operators.audit import (
    INTERFACE_KEY,
    LOOPBACK_PREFIX,
    LOOPBACK_SUPERNET,
    POLICY_PROPERTIES,
    find_violations,
)
from netsieve.session import materialize
from netsieve.sources.fleet import Fleet, Source
from netsieve.sources.results import Results


def duplicate_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Find addresses assigned to multiple interfaces in the same network."""
    state = Fleet(spark, source).interface_state("active", "admin_up", "all_prefixes")
    return addressing.find_duplicate_addresses(state)


def subnet_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find subnets nested in another subnet of the same network, which suggests a wrong netmask."""
    state = Fleet(spark, source).interface_state("primary_network")
    return addressing.find_nested_subnets(state)


def supernet_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the utilization of each policy's supernet per network."""
    fleet = Fleet(spark, source)
    return addressing.utilization(
        fleet.interface_state("primary_network"), fleet.policies
    )


def free_address_ranges(
    spark: SparkSession, source: Source, *, supernet: str = LOOPBACK_SUPERNET
) -> DataFrame:
    """List each network's unused ranges in a supernet, for new or renumbered interfaces."""
    state = Fleet(spark, source).interface_state("all_prefixes")
    return addressing.free_ranges(state, supernet)


def loopback_renumbering(
    spark: SparkSession, source: Source, *, supernet: str = LOOPBACK_SUPERNET
) -> DataFrame:
    """Propose a free host address in the supernet for each loopback outside it.

    Excludes the supernet's first and last addresses and any address in use or reserved by a design
    in the same network. Designs are only considered when a table directory is provided.
    """
    fleet = Fleet(spark, source)
    state = materialize(fleet.interface_state("primary_address", *POLICY_PROPERTIES))
    to_renumber = find_violations(state, LOOPBACK_PREFIX, supernet).filter(
        ~F.col("in_supernet")
    )
    primary_prefixes = F.array("primary_address", "primary_network")
    assigned_prefixes = F.concat(
        F.coalesce("all_prefixes", F.array()), primary_prefixes
    )
    reserved_prefixes = state.select("network", assigned_prefixes.alias("all_prefixes"))
    if fleet.locations.tables:
        reserved_prefixes = reserved_prefixes.union(
            addressing.designed_prefixes(fleet.designs)
        )
    free_ranges = addressing.assignable_ranges(reserved_prefixes, supernet)
    return addressing.allocate_addresses(
        to_renumber.select(*INTERFACE_KEY, "primary_network"), free_ranges
    )


def management_subnet_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Match each management address to a subnet in its network to find stale inventory entries."""
    fleet = Fleet(spark, source)
    return addressing.locate_management_addresses(
        fleet.hosts, fleet.interface_state("all_prefixes")
    )


def approx_address_counts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct address and subnet counts per network, weekly and overall (null week).

    Overwrites ``weekly_address_sketches``, which ``address_sketches.estimate_range_counts`` can
    query for any range of weeks without rescanning the readings.
    """
    sketches = address_sketches.build_weekly_sketches(Fleet(spark, source).readings)
    stored_sketches = (
        Results(spark, out_dir).table("weekly_address_sketches").replace(sketches)
    )
    return address_sketches.estimate_weekly_counts(stored_sketches).unionByName(
        address_sketches.estimate_range_counts(stored_sketches),
        allowMissingColumns=True,
    )
