"""IPv4 address, mask and subnet expressions based on 64-bit integer arithmetic."""

import ipaddress
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsieve.functions.arrays import let

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_MASK_OCTET = r"(?:255|254|252|248|240|224|192|128|0)"

ADDRESS = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
CIDR = rf"{ADDRESS}/(?:3[0-2]|[12]?[0-9])"
NETMASK = (
    rf"(?:255\.255\.255\.{_MASK_OCTET}|255\.255\.{_MASK_OCTET}\.0"
    rf"|255\.{_MASK_OCTET}\.0\.0|{_MASK_OCTET}\.0\.0\.0)"
)

LAST_ADDRESS = 2**32 - 1

# Longest prefixes first: they are the most common, and lookups use a linear scan.
_MASKS = [ipaddress.IPv4Network((0, length)) for length in range(32, -1, -1)]

# Special-purpose ranges that are not globally reachable, the two anycast addresses within them
# that are, and the carrier-grade NAT range, which is neither private nor public.
PRIVATE_RANGES = (
    "0.0.0.0/8",
    "10.0.0.0/8",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.0.0.0/24",
    "192.0.2.0/24",
    "192.168.0.0/16",
    "198.18.0.0/15",
    "198.51.100.0/24",
    "203.0.113.0/24",
    "240.0.0.0/4",
)
PUBLIC_EXCEPTIONS = ("192.0.0.9/32", "192.0.0.10/32")
SHARED_RANGE = "100.64.0.0/10"


def _matches(text: Column, pattern: str) -> Column:
    return text.isNotNull() & text.rlike(rf"\A{pattern}\z")


def is_address(text: Column) -> Column:
    """Check whether ``text`` is a dotted quad without leading zeros or padding."""
    return _matches(text, ADDRESS)


def is_cidr(text: Column) -> Column:
    """Check whether ``text`` is in CIDR notation. Host bits may be set."""
    return _matches(text, CIDR)


def mask_length(text: Column) -> Column:
    """Return the prefix length of a contiguous netmask, or null if it is invalid."""
    masks = ",".join(f"{mask.netmask}:{mask.prefixlen}" for mask in _MASKS)
    return F.str_to_map(F.lit(masks)).cast("map<string, int>")[text]


def is_netmask(text: Column) -> Column:
    """Check whether ``text`` is a netmask: contiguous ones followed by zeros."""
    return mask_length(text).isNotNull()


def is_host_mask(text: Column) -> Column:
    """Check whether ``text`` is a host (wildcard) mask: contiguous zeros followed by ones."""
    masks = ",".join(str(mask.hostmask) for mask in _MASKS)
    return F.array_contains(F.split(F.lit(masks), ","), text).eqNullSafe(True)


def _to_number_unchecked(text: Column) -> Column:
    """Convert an already validated address, with or without a prefix length, to an integer."""
    first_half = F.substring_index(text, ".", 2)
    second_half = F.substring_index(text, ".", -2)
    parts = [(text, 1), (first_half, -1), (second_half, 1), (address_part(text), -1)]
    octets = [
        F.substring_index(part, ".", side).try_cast("long") for part, side in parts
    ]
    return reduce(lambda acc, octet: F.shiftleft(acc, 8).bitwiseOR(octet), octets)


def to_number(text: Column) -> Column:
    """Convert an address to an integer, or null if it is invalid."""
    return F.when(is_address(text), _to_number_unchecked(text))


def to_text(number: Column) -> Column:
    """Format an integer as a dotted quad."""
    a, b, c, d = (F.shiftright(number, bits).bitwiseAND(255) for bits in (24, 16, 8, 0))
    dot = F.lit(".")
    return F.concat(a, dot, b, dot, c, dot, d)


def id_to_number(text: Column) -> Column:
    """Convert an OSPF area or router id in dotted-quad or decimal notation to an integer."""
    decimal = text.try_cast("long")
    return F.when(
        _matches(text, "[0-9]+"), F.when(decimal <= LAST_ADDRESS, decimal)
    ).otherwise(to_number(text))


def address_part(cidr: Column) -> Column:
    """Return the part of a CIDR before the slash."""
    return F.substring_index(cidr, "/", 1)


def cidr_address(text: Column) -> Column:
    """Return the address of a CIDR as an integer, including host bits, or null if it is invalid."""
    return F.when(is_cidr(text), _to_number_unchecked(text))


def to_cidr(address: Column, mask: Column) -> Column:
    """Format an address and a netmask as ``address/length``, or null if either is invalid."""
    return F.when(is_address(address), F.concat(address, F.lit("/"), mask_length(mask)))


def _is_reserved(number: Column, ranges: Iterable[str]) -> Column:
    """Check whether an address is in ``ranges`` but not in ``PUBLIC_EXCEPTIONS``; null for null."""

    def in_any_range(address: Column, cidrs: Iterable[str]) -> Column:
        networks = map(ipaddress.IPv4Network, cidrs)
        return reduce(
            or_, (address.between(int(net[0]), int(net[-1])) for net in networks)
        )

    return let(
        number,
        lambda ip: in_any_range(ip, ranges) & ~in_any_range(ip, PUBLIC_EXCEPTIONS),
    )


def is_private(number: Column) -> Column:
    """Check whether an address is in a private range; false for null."""
    return _is_reserved(number, PRIVATE_RANGES).eqNullSafe(True)


def is_public(number: Column) -> Column:
    """Check whether an address is globally routable, including multicast; false for null."""
    return _is_reserved(number, (*PRIVATE_RANGES, SHARED_RANGE)).eqNullSafe(False)


def parse_network(cidr: str) -> ipaddress.IPv4Network:
    """Parse a CIDR string. Raises ValueError if it is malformed or has host bits set."""
    if not isinstance(cidr, str) or not re.fullmatch(CIDR, cidr):
        raise ValueError(f"{cidr!r} is not a CIDR")
    return ipaddress.IPv4Network(cidr)


def power_of_two(exponent: Column) -> Column:
    """Return ``2 ** exponent`` as an exact 64-bit integer."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent.cast("int"))


@dataclass(frozen=True)
class Subnet:
    """A subnet as two column expressions: its integer network address and its prefix length."""

    base: Column
    length: Column

    @classmethod
    def around(cls, address: Column, length: Column) -> "Subnet":
        """Return the subnet with the given prefix length that contains an address."""
        return cls(address.bitwiseAND(-power_of_two(32 - length)), length)

    @classmethod
    def of_cidr(cls, cidr: Column) -> "Subnet":
        """Build a subnet without validation. The input must be a valid CIDR or null."""
        length = F.substring_index(cidr, "/", -1).try_cast("byte").cast("int")
        return cls.around(_to_number_unchecked(cidr), length)

    @classmethod
    def parse(cls, text: Column) -> "Subnet":
        """Parse a CIDR into a subnet. Both fields are null for invalid input."""
        is_valid = is_cidr(text)
        subnet = cls.of_cidr(text)
        return cls(F.when(is_valid, subnet.base), F.when(is_valid, subnet.length))

    @classmethod
    def literal(cls, cidr: str) -> "Subnet":
        """Build a literal subnet. Raises ValueError if the CIDR is malformed or has host bits set."""
        network = parse_network(cidr)
        return cls(F.lit(int(network[0])).cast("long"), F.lit(network.prefixlen))

    @classmethod
    def from_columns(cls, prefix: str = "") -> "Subnet":
        """Build a subnet from the columns produced by ``columns``."""
        return cls(F.col(f"{prefix}base"), F.col(f"{prefix}length"))

    def columns(self, prefix: str = "") -> list[Column]:
        """Return both fields, aliased as ``base`` and ``length`` with an optional prefix."""
        return [self.base.alias(f"{prefix}base"), self.length.alias(f"{prefix}length")]

    @property
    def key(self) -> Column:
        """An integer key that uniquely identifies the subnet."""
        return self.base * 64 + self.length

    @property
    def size(self) -> Column:
        """The number of addresses, including the network and broadcast addresses."""
        return power_of_two(32 - self.length)

    @property
    def end(self) -> Column:
        """The first address after the subnet (exclusive upper bound)."""
        return self.base + self.size

    @property
    def text(self) -> Column:
        """The subnet in CIDR notation."""
        return F.concat(to_text(self.base), F.lit("/"), self.length)

    def within(self, other: "Subnet") -> Column:
        """Check whether ``other`` contains or equals this subnet; false if either is null."""
        same_network = Subnet.around(self.base, other.length).base == other.base
        return F.coalesce((self.length >= other.length) & same_network, F.lit(False))
