"""Parse layer-3 properties from the interface blocks of a configuration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import config_text, ipv4
from netsieve.functions.arrays import evaluate_once
from netsieve.functions.config_text import LINE_END
from netsieve.functions.interface_blocks import name_of
from netsieve.functions.interfaces import DEFAULT_MTU, has_prefix
from netsieve.functions.ipv4 import Subnet

# Default line speeds in bit/s for the interface types that have one.
DEFAULT_SPEEDS = {
    "FastEthernet": 1e8,
    "GigabitEthernet": 1e9,
    "TenGigabitEthernet": 1e10,
}

_ADDRESS_LINE = rf"ip +address +({ipv4.ADDRESS} +{ipv4.NETMASK})"
_NUMBER = "([0-9]{1,9})"

# Patterns for the setting lines in a block body, each with one capture group for the value.
_SETTING_LINES = {
    "description": r"description +([^ \n][^\n]*+)",
    "address": _ADDRESS_LINE,
    "switch": "((?:no +)?shutdown)",
    "mtu": f"mtu +{_NUMBER}",
    "speed": f"speed +{_NUMBER}",
    "bandwidth": f"bandwidth +{_NUMBER}",
}

# A repeated capture group retains its last match, so a single match parses the whole block.
_WHOLE_BLOCK = (
    rf"\A(?:\n ++(?:{'|'.join(_SETTING_LINES.values())}){LINE_END}|\n[^\n]*+)*+"
)


def _to_cidr(address_and_mask: Column) -> Column:
    prefix_length = ipv4.mask_length(F.substring_index(address_and_mask, " ", -1))
    return F.concat(
        F.substring_index(address_and_mask, " ", 1), F.lit("/"), prefix_length
    )


def read_blocks(blocks: DataFrame) -> DataFrame:
    """Replace the ``block`` column with ``interface`` and its nine parsed properties.

    If a setting is repeated, its last valid line is used. Invalid lines are ignored.
    """
    block = F.col("block")
    passthrough_columns = blocks.drop("block").columns
    replacement = "\n".join(f"${index + 1}" for index in range(len(_SETTING_LINES)))
    values = F.split(F.regexp_replace(block, _WHOLE_BLOCK, replacement), "\n")
    settings = [
        F.nullif(F.col("_values")[pos], F.lit("")).alias(f"_{name}")
        for pos, name in enumerate(_SETTING_LINES)
    ]
    primary = F.col("primary_address")
    return (
        blocks.select(
            "*",
            evaluate_once(name_of(block).alias("interface"), values.alias("_values")),
        )
        .select("*", *settings)
        .select(
            "*", evaluate_once(_to_cidr(F.col("_address")).alias("primary_address"))
        )
        .select("*", *Subnet.of_cidr(primary).columns("_"))
        .select(*passthrough_columns, "interface", *_parse_properties(block))
    )


def _parse_properties(block: Column) -> list[Column]:
    enabled = ~F.col("_switch").eqNullSafe("shutdown")
    primary = F.col("primary_address")
    primary_array = F.when(primary.isNull(), F.array()).otherwise(F.array(primary))
    secondaries = config_text.all_matches(
        block, rf"\n +{_ADDRESS_LINE} +secondary{LINE_END}"
    )
    all_prefixes = F.concat(primary_array, F.transform(secondaries, _to_cidr))
    speed = F.coalesce(
        F.col("_speed").cast("long") * 1e6,
        *[
            F.when(has_prefix(interface_type), bps)
            for interface_type, bps in DEFAULT_SPEEDS.items()
        ],
    )
    properties = {
        "active": enabled,
        "admin_up": enabled,
        "all_prefixes": F.when(block.contains(" secondary"), all_prefixes).otherwise(
            primary_array
        ),
        "bandwidth": F.coalesce(F.col("_bandwidth").cast("long") * 1e3, speed),
        "description": F.rtrim("_description"),
        "mtu": F.coalesce(F.col("_mtu").cast("long"), F.lit(DEFAULT_MTU)),
        "primary_address": primary,
        "primary_network": Subnet.from_columns("_").text,
        "speed": speed,
    }
    return [value.alias(name) for name, value in properties.items()]
