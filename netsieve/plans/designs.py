"""Run field-level validation and cross-field consistency checks on approved designs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from netsieve.operators import addressing, designs, ospf
from netsieve.sources.fleet import Fleet, Source


def validate_designs(spark: SparkSession, source: Source) -> DataFrame:
    """Find rule violations in approved designs, since rendering does not validate values."""
    fleet = Fleet(spark, source)
    return designs.rule_violations(fleet.designs, fleet.rule_book())


def check_private_address(spark: SparkSession, source: Source) -> DataFrame:
    """Find interface addresses in designs that are malformed or not private."""
    return designs.non_private_addresses(Fleet(spark, source).designs)


def description_peer_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the peer in a 'link to PEER' description shares the interface's subnet."""
    return designs.check_described_peers(Fleet(spark, source).designs)


def undefined_key_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Find interfaces whose authentication key chain is undefined or has no usable key."""
    return designs.unusable_key_chains(Fleet(spark, source).designs)


def key_hygiene(
    spark: SparkSession,
    source: Source,
    *,
    weak_algorithms: Sequence[str] = designs.WEAK_ALGORITHMS
) -> DataFrame:
    """Find weak algorithms, conflicting key IDs and reused secrets without exposing the secrets."""
    return designs.key_problems(Fleet(spark, source).designs, weak_algorithms)


def ospf_interfaces(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each interface's effective OSPF settings from the interface and OSPF design sections."""
    return ospf.effective_interfaces(Fleet(spark, source).designs)


def ospf_segment_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find subnets whose routers differ in settings that must match between OSPF neighbours."""
    return ospf.segment_mismatches(ospf_interfaces(spark, source))


def ospf_designated_routers(spark: SparkSession, source: Source) -> DataFrame:
    """Determine each shared segment's designated and backup routers, or that none is eligible."""
    return ospf.designated_routers(Fleet(spark, source).designs)


def designed_links_down(spark: SparkSession, source: Source) -> DataFrame:
    """Find designed OSPF segment endpoints not confirmed by the current state, with the reason."""
    fleet = Fleet(spark, source)
    return ospf.unconfirmed_endpoints(fleet.designs, fleet.readings)


def ospf_key_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find subnets whose authenticating routers have no common key, preventing some adjacencies."""
    return ospf.key_mismatches(Fleet(spark, source).designs)


def ospf_area_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find interfaces whose area conflicts with the area the OSPF section assigns to their address."""
    return ospf.area_conflicts(Fleet(spark, source).designs)


def ospf_dangling_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find OSPF entries that reference a missing or disabled interface or address."""
    return ospf.dangling_references(Fleet(spark, source).designs)


def duplicate_router_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find routers in the same network that share an OSPF router ID."""
    return ospf.shared_router_ids(Fleet(spark, source).table("device_intent"))


def area_route_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimal set of summary prefixes that exactly covers each OSPF area's subnets."""
    return addressing.summarize_subnets(
        ospf_interfaces(spark, source), ["network", "area"]
    )


def ospf_area_partitions(spark: SparkSession, source: Source) -> DataFrame:
    """Find OSPF areas that are partitioned or disconnected from the backbone in the design."""
    return ospf.area_components(ospf_interfaces(spark, source))


def ospf_path_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute designed OSPF shortest-path costs from a backbone router to its network's devices."""
    return ospf.path_costs(Fleet(spark, source).designs)
