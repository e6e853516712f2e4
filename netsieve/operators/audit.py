"""Audit queries and addressing policy checks for interface DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.functions import interfaces, ipv4
from netsieve.functions.arrays import length_of, evaluate_once
from netsieve.functions.ipv4 import Subnet
from netsieve.operators import inventory, totals
from netsieve.operators.selection import Selector, filter_by_selector
from netsieve.operators.skew import latest
from netsieve.small_tables import collect_small_table, create_small_df

INTERFACE_KEY = ["network", "host", "interface"]
READING_ORDER = ["polled_at", "reading_id"]

# Interface properties required to evaluate a policy.
POLICY_PROPERTIES = ("active", "admin_up", "all_prefixes", "primary_network")

# Columns that describe a policy violation.
VIOLATION_COLUMNS = ("primary_network", "in_supernet", "is_up")

# The design rule for loopbacks, and the two policies that snapshots are audited against.
LOOPBACK_PREFIX = "Loopback"
LOOPBACK_SUPERNET = "172.16.0.0/16"
STANDARD_POLICIES = {"Gig": "10.0.0.0/29", "Loop": "172.16.0.0/24"}


def current_state(readings: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``columns`` from the latest reading of each interface.

    Downstream filters on network, host or interface are pushed down to the scan.
    """
    # Readings are sorted by key. A leading hash reduces most comparisons to a single number.
    hashed = readings.withColumn("_hash", F.xxhash64(*INTERFACE_KEY))
    return latest(hashed, ["_hash", *INTERFACE_KEY], READING_ORDER, columns).drop(
        "_hash"
    )


def resolve_properties(properties: Sequence[str] | None) -> list[str]:
    """Resolve property names case-insensitively (default: all). Unknown names raise ValueError."""
    names = list(
        dict.fromkeys(name.lower() for name in properties or interfaces.PROPERTIES)
    )
    if unknown := [name for name in names if name not in interfaces.PROPERTIES]:
        raise ValueError(
            f"unknown properties {unknown}; choose from {interfaces.PROPERTIES}"
        )
    return names


def filter_interfaces(
    df: DataFrame, devices: Selector = None, names: Selector = None
) -> DataFrame:
    """Return the interfaces whose host and name match the selectors."""
    return filter_by_selector(
        filter_by_selector(df, "interface", names), "host", devices
    )


def _filter_violations(df: DataFrame) -> DataFrame:
    violations = df.filter(interfaces.violates_policy(F.col("in_supernet")))
    return violations.withColumn("is_up", interfaces.is_up())


def find_violations(df: DataFrame, prefix: str, supernet: str) -> DataFrame:
    """Return the interfaces that violate one policy, with ``in_supernet`` and ``is_up`` flags."""
    in_scope = df.filter(interfaces.has_prefix(prefix))
    return _filter_violations(
        in_scope.withColumn("in_supernet", interfaces.in_supernet(supernet))
    )


def policy_table(spark: SparkSession, supernets: Mapping[str, str]) -> DataFrame:
    """Build policies from a map of name prefix to supernet. Invalid supernets raise ValueError."""
    rows = [
        (prefix, str(ipv4.parse_network(cidr))) for prefix, cidr in supernets.items()
    ]
    return create_small_df(spark, rows, "prefix string, supernet string")


def _policy_error() -> Column:
    supernet = F.col("supernet")
    return (
        F.when(F.isnull("prefix"), "no prefix")
        .when(supernet.isNull(), "no supernet")
        .when(~ipv4.is_cidr(supernet), "supernet is not a CIDR")
        .when(Subnet.of_cidr(supernet).text != supernet, "supernet has host bits set")
    )


def invalid_policies(policies: DataFrame) -> DataFrame:
    """Return the policies that fail validation, with the ``reason``."""
    return policies.withColumn("reason", _policy_error()).filter(F.isnotnull("reason"))


def with_policies(df: DataFrame, policies: DataFrame) -> DataFrame:
    """Join each interface to every valid policy that matches its name by prefix.

    Adds ``in_supernet``. Each name is truncated to every distinct prefix length to form the keys of
    a broadcast hash join, so only matching pairs are produced and ``df`` is not shuffled.
    """
    valid_policies = policies.filter(_policy_error().isNull()).select(
        "*", *Subnet.of_cidr(F.col("supernet")).columns("_policy_")
    )
    rows = collect_small_table(valid_policies, "policies")
    lengths = F.lit(sorted({len(row.prefix) for row in rows})).cast("array<int>")
    length = F.col("_length")
    name = F.col("interface")
    in_supernet = Subnet.from_columns("_own_").within(Subnet.from_columns("_policy_"))
    return (
        df.select(
            "*", evaluate_once(*Subnet.parse(F.col("primary_network")).columns("_own_"))
        )
        .withColumn("_length", F.explode(lengths))
        .filter(length <= F.length(name))
        .withColumn("prefix", F.left(name, length))
        .join(
            F.broadcast(
                create_small_df(policies.sparkSession, rows, valid_policies.schema)
            ),
            "prefix",
        )
        .select(*df.columns, *policies.columns, in_supernet.alias("in_supernet"))
    )


def find_policy_violations(df: DataFrame, policies: DataFrame) -> DataFrame:
    """Return one row per valid policy and interface that violates it."""
    return _filter_violations(with_policies(df, policies))


def mtu_summary(df: DataFrame, expected_mtu: int) -> DataFrame:
    """Compare the MTUs of up interfaces with ``expected_mtu``, per device and interface type."""
    mtu = F.col("mtu")
    return (
        df.filter(interfaces.is_up())
        .groupBy("network", "host", interfaces.interface_type().alias("interface_type"))
        .agg(
            F.count_if(interfaces.has_mtu(expected_mtu)).alias("n_equal"),
            F.count_if(mtu != expected_mtu).alias("n_different"),
            F.count_if(mtu.isNull()).alias("n_unknown"),
            F.sort_array(F.collect_set(F.when(mtu != expected_mtu, mtu))).alias(
                "other_mtus"
            ),
        )
    )


def filter_multi_prefix_interfaces(df: DataFrame) -> DataFrame:
    """Return the interfaces that are exempt from policies, with their secondary prefixes."""
    secondaries = F.array_except(
        "all_prefixes", F.array("primary_address", F.lit(None))
    )
    return df.filter(~interfaces.has_single_prefix()).select(
        *INTERFACE_KEY,
        "primary_address",
        length_of(F.col("all_prefixes")).alias("n_prefixes"),
        F.sort_array(secondaries).alias("secondaries"),
        interfaces.is_up().alias("is_up"),
    )


def count_public(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count interfaces with a public address per group, identifying the interface if it is unique.

    Without grouping columns, the result is a single row for the whole DataFrame.
    """
    is_public = F.col("_public")
    exactly_one = F.count_if(is_public) == 1

    def get_unique_public_value(name: str) -> Column:
        return F.when(exactly_one, F.max(F.when(is_public, F.col(name))))

    return (
        df.withColumn("_public", interfaces.has_public_address())
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_interfaces"),
            F.count_if(is_public).alias("n_public"),
            exactly_one.alias("exactly_one"),
            get_unique_public_value("interface").alias("public_interface"),
            get_unique_public_value("primary_address").alias("public_address"),
        )
    )


def summarize_capacity(df: DataFrame, hosts: DataFrame) -> DataFrame:
    """Sum interface counts and up bandwidth by role and interface type, with all subtotals."""
    bandwidth = F.col("bandwidth")
    has_usable_bandwidth = (
        interfaces.is_up() & (bandwidth >= 0) & (bandwidth < float("inf"))
    )
    # Pre-aggregate per host so that hosts with many interfaces do not skew the join and the cube.
    per_host = df.groupBy(
        "host", interfaces.interface_type().alias("interface_type")
    ).agg(
        F.count("*").alias("n_interfaces"),
        F.count_if(interfaces.is_up()).alias("n_up"),
        F.sum(F.when(has_usable_bandwidth, bandwidth)).alias("up_bandwidth"),
    )
    return totals.cube(
        inventory.with_role(per_host, hosts),
        ["device_role", "interface_type"],
        F.sum("n_interfaces").alias("n_interfaces"),
        F.count_distinct("host").alias("n_hosts"),
        F.sum("n_up").alias("n_up"),
        F.sum("up_bandwidth").alias("up_bandwidth"),
    ).fillna(0)


def build_scorecard(
    hosts: DataFrame, invalid: DataFrame, violations: DataFrame
) -> DataFrame:
    """Count inventory hosts in ``invalid`` and ``violations`` at site, network and fleet level."""
    flags = (
        invalid.select("host", F.lit(True).alias("is_invalid"))
        .unionByName(violations.select("host", F.lit(False).alias("is_invalid")))
        .groupBy("host")
        .agg(
            F.max("is_invalid").alias("is_invalid"),
            (~F.min("is_invalid")).alias("is_offending"),
        )
    )
    host_sites = hosts.select("host", "network", F.lower(F.trim("site")).alias("site"))
    n_compliant = F.count("host") - F.count("is_invalid")
    return totals.rollup(
        host_sites.join(flags, "host", "left"),
        ["network", "site"],
        F.count("host").alias("n_hosts"),
        F.count_if("is_invalid").alias("n_invalid"),
        F.count_if("is_offending").alias("n_offending"),
        n_compliant.alias("n_compliant"),
        F.try_divide(n_compliant, F.count("host")).alias("compliant_share"),
    )
