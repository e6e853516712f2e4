"""Predicates on a table of interfaces, whether it comes from readings or from config text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsieve.functions import ipv4
from netsieve.functions.arrays import length_of
from netsieve.functions.ipv4 import Subnet

# The layer-3 properties of an interface, and the interface types that reports distinguish.
PROPERTIES = (
    "active",
    "admin_up",
    "all_prefixes",
    "bandwidth",
    "description",
    "mtu",
    "primary_address",
    "primary_network",
    "speed",
)
TYPES = ("Loopback", "FastEthernet", "GigabitEthernet", "TenGigabitEthernet", "Tunnel")
DEFAULT_MTU = 1500


def has_prefix(prefix: str | Column) -> Column:
    """Check whether the interface name starts with a literal, case-sensitive prefix."""
    return F.col("interface").startswith(prefix)


def interface_type() -> Column:
    """Return the entry of ``TYPES`` that the interface name starts with, or 'other'."""
    return F.coalesce(
        *[F.when(has_prefix(name), name) for name in TYPES], F.lit("other")
    )


def is_up() -> Column:
    """Check whether the interface is administratively and operationally up; false for null."""
    return F.col("active").eqNullSafe(True) & F.col("admin_up").eqNullSafe(True)


def is_down() -> Column:
    """Check whether the interface is administratively up but operationally down; false for null."""
    return F.col("admin_up").eqNullSafe(True) & F.col("active").eqNullSafe(False)


def in_supernet(supernet: str) -> Column:
    """Check whether the primary network is contained in ``supernet``, a CIDR without host bits."""
    network = F.col("primary_network")
    return ipv4.is_cidr(network) & Subnet.of_cidr(network).within(
        Subnet.literal(supernet)
    )


def has_mtu(mtu: int = DEFAULT_MTU) -> Column:
    """Check whether the interface has the given MTU; false for null."""
    return F.col("mtu").eqNullSafe(mtu)


def has_single_prefix() -> Column:
    """Check whether the interface has at most one prefix."""
    return length_of(F.col("all_prefixes")) <= 1


def has_public_address() -> Column:
    """Check whether the primary address is a CIDR whose address is globally routable."""
    return ipv4.is_public(ipv4.cidr_address(F.col("primary_address")))


def violates_policy(is_in_range: Column) -> Column:
    """Check whether an interface covered by a policy is outside its address range or is not up.

    Interfaces with multiple prefixes are exempt.
    """
    return has_single_prefix() & ~(is_up() & is_in_range)
