"""Audit each interface's current state (its latest reading) and history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.functions import interfaces, ipv4
from netsieve.operators import audit, history, inventory
from netsieve.operators.audit import (
    INTERFACE_KEY,
    LOOPBACK_PREFIX,
    LOOPBACK_SUPERNET,
    VIOLATION_COLUMNS,
)
from netsieve.operators.selection import Selector
from netsieve.operators.skew import join_lookup
from netsieve.sources.fleet import Fleet, Source
from netsieve.sources.results import Results
from netsieve.sources.run_history import RunHistory


def _state(
    spark: SparkSession, source: Source, *columns: str, **selectors: Selector
) -> DataFrame:
    return Fleet(spark, source).interface_state(*columns, **selectors)


def l3_design_check(
    spark: SparkSession,
    source: Source,
    *,
    prefix: str = LOOPBACK_PREFIX,
    supernet: str = LOOPBACK_SUPERNET,
    devices: Selector = None,
    names: Selector = None,
) -> DataFrame:
    """Find interfaces matching a name prefix that are outside their supernet or are not up.

    ``devices`` and ``names`` filter the interfaces as in ``select_interfaces``.
    Raises ValueError if the supernet is malformed or has host bits set.
    """
    columns = "reading_id", *audit.POLICY_PROPERTIES
    state = _state(spark, source, *columns, devices=devices, names=names)
    return audit.find_violations(state, prefix, supernet).select(
        *INTERFACE_KEY, "reading_id", *VIOLATION_COLUMNS
    )


def interface_conditions(
    spark: SparkSession,
    source: Source,
    *,
    prefix: str = LOOPBACK_PREFIX,
    supernet: str = LOOPBACK_SUPERNET,
    mtu: int = interfaces.DEFAULT_MTU,
) -> DataFrame:
    """Flag the design conditions each interface meets, for filtering or explaining audit results."""
    state = _state(spark, source, "mtu", "primary_address", *audit.POLICY_PROPERTIES)
    return state.select(
        *INTERFACE_KEY,
        interfaces.has_prefix(prefix).alias("has_prefix"),
        interfaces.is_up().alias("is_up"),
        interfaces.in_supernet(supernet).alias("in_supernet"),
        interfaces.has_mtu(mtu).alias("has_mtu"),
        interfaces.has_single_prefix().alias("has_single_prefix"),
        interfaces.has_public_address().alias("has_public_address"),
    )


def audit_policies(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    devices: Selector = None,
    names: Selector = None,
) -> DataFrame:
    """Check every interface against all addressing policies in one pass.

    ``devices`` and ``names`` filter the interfaces as in ``select_interfaces``.
    Overwrites the tables ``invalid_policies`` and ``policy_offenders`` (partitioned by policy).
    """
    fleet = Fleet(spark, source)
    results = Results(spark, out_dir)
    results.table("invalid_policies").replace(audit.invalid_policies(fleet.policies))
    state = fleet.interface_state(
        *audit.POLICY_PROPERTIES, devices=devices, names=names
    )
    violations = audit.find_policy_violations(state, fleet.policies).select(
        "policy_id", *INTERFACE_KEY, *VIOLATION_COLUMNS
    )
    rebalanced = violations.hint("rebalance", "policy_id")
    stored_violations = results.table("policy_offenders").replace(
        rebalanced, ["policy_id"]
    )
    # An empty-string partition value is read back as null.
    return stored_violations.fillna("", "policy_id")


def group_policy_audit(
    spark: SparkSession, source: Source, *, group: str = "managed"
) -> DataFrame:
    """Check the hosts in an inventory group and its subgroups against all policies.

    Members are passed as a DataFrame selector, so there is no limit on group size.
    """
    fleet = Fleet(spark, source)
    members = inventory.memberships(fleet.hosts, fleet.groups).filter(
        F.col("group_name") == group
    )
    state = fleet.interface_state(*audit.POLICY_PROPERTIES, devices=members)
    return audit.find_policy_violations(state, fleet.policies).select(
        "policy_id", *INTERFACE_KEY, *VIOLATION_COLUMNS
    )


def select_interfaces(
    spark: SparkSession,
    source: Source,
    *,
    devices: Selector = ".*[-_]r[0-9]+",
    names: Selector = "(loopback|tunnel)[0-9]+",
    properties: Sequence[str] = ("active", "mtu", "primary_address", "description"),
) -> DataFrame:
    """Return the requested properties of interfaces matching the device and name selectors.

    A selector is a regex or a list of names; an empty one matches everything. It can also be a
    DataFrame with a ``host`` or ``interface`` column, which matches only the names it contains.
    """
    return _state(
        spark,
        source,
        *audit.resolve_properties(properties),
        devices=devices,
        names=names,
    )


def mtu_audit(
    spark: SparkSession, source: Source, *, expected: int = interfaces.DEFAULT_MTU
) -> DataFrame:
    """Count operational interfaces with and without the expected MTU, per device and type."""
    return audit.mtu_summary(
        _state(spark, source, "active", "admin_up", "mtu"), expected
    )


def multi_prefix_interfaces(spark: SparkSession, source: Source) -> DataFrame:
    """List interfaces with multiple prefixes, which are excluded from policy checks."""
    state = _state(
        spark, source, "active", "admin_up", "all_prefixes", "primary_address"
    )
    return audit.filter_multi_prefix_interfaces(state)


def public_ipv4_interfaces(spark: SparkSession, source: Source) -> DataFrame:
    """List interfaces with a globally routable primary address, including device role and site."""
    fleet = Fleet(spark, source)
    address = ipv4.address_part(F.col("primary_address")).alias("address")
    public_interfaces = fleet.interface_state("primary_address").filter(
        interfaces.has_public_address()
    )
    host_lookup = fleet.hosts.select("host", "device_role", "site")
    enriched = join_lookup(public_interfaces, host_lookup, ["host"], "left")
    return enriched.select(*INTERFACE_KEY, address, "device_role", "site")


def one_public_ipv4(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("network", "host"),
    devices: Selector = None,
    names: Selector = None,
) -> DataFrame:
    """Check whether each group (by default, each device) has exactly one public interface.

    An empty ``by`` aggregates over the whole fleet. ``devices`` and ``names`` filter the interfaces
    as in ``select_interfaces``.
    """
    state = _state(spark, source, "primary_address", devices=devices, names=names)
    return audit.count_public(state, by or ())


def capacity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count interfaces and sum operational bandwidth by role and type, with all subtotals."""
    fleet = Fleet(spark, source)
    state = fleet.interface_state("active", "admin_up", "bandwidth")
    return audit.summarize_capacity(state, fleet.hosts)


def offender_episodes(
    spark: SparkSession,
    source: Source,
    *,
    prefix: str = LOOPBACK_PREFIX,
    supernet: str = LOOPBACK_SUPERNET,
) -> DataFrame:
    """Find the start and end times of each interface's addressing policy violations."""
    return history.find_violation_episodes(
        Fleet(spark, source).readings, prefix, supernet
    )


def interface_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each interface's uptime as a fraction of its enabled time, plus outage metrics.

    Readings are time-weighted rather than counted because devices report more often around failures.
    """
    return history.compute_availability(Fleet(spark, source).readings)


def interface_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge readings into an SCD Type 2 history of each interface's settings and return it.

    A late-arriving reading can split an existing version, so the settings of all readings are stored
    by day in ``settings_log``. Each interface's rows in ``interface_history`` are rebuilt from its
    earliest new reading onward, without scanning earlier days of the log.
    """
    versions = RunHistory(
        Results(spark, out_dir),
        "interface_history",
        "settings_log",
        history.READINGS,
        history.SETTINGS,
        history.VERSION_COLUMNS,
    ).merge(Fleet(spark, source).readings)
    scd_columns = ["version", "valid_from", "valid_to"]
    return versions.select(
        *INTERFACE_KEY, *scd_columns, *history.SETTINGS, "n_readings"
    )
