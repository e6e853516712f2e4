"""Config checks for missing lines, broken references, unreachable routes and frequent lines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import config_text, ipv4
from netsieve.functions.config_text import LINE_END, WORD, words_pattern
from netsieve.functions.interface_blocks import interface_blocks
from netsieve.functions.ipv4 import Subnet
from netsieve.operators.configs import DEVICE_KEY, SECRET_KEYWORDS, current_configs
from netsieve.operators.interface_table import read_blocks
from netsieve.session import materialize


class RequiredLine(NamedTuple):
    """A line required in blocks with the given header, or at the top level if the header is ''."""

    block: str
    line: str
    only_if_block_exists: bool = False


# Standard lines from the device layout that every running config should contain.
BASELINE = (
    RequiredLine("", "service sequence-numbers"),
    RequiredLine("", "no ip domain lookup"),
    RequiredLine("", "ip ssh version 2"),
    RequiredLine("", "ip scp server enable"),
    RequiredLine("line vty 0 4", "logging synchronous"),
    RequiredLine("line vty 0 4", "transport input ssh"),
    RequiredLine(
        "router ospf 1", "passive-interface default", only_if_block_exists=True
    ),
    RequiredLine("router ospf 1", "maximum-paths 16", only_if_block_exists=True),
)

# Patterns per object kind: the header that defines an object and the body lines that reference it.
_DEFINITIONS = {
    "route-map": rf"route-map +({WORD})",
    "access-list": rf"(?:access-list|ip +access-list +(?:standard|extended)) +({WORD})",
    "key-chain": rf"key +chain +({WORD})",
}
_USES = {
    "route-map": [
        rf"(?:ip +policy|redistribute(?: [^\n]*)?) +route-map +({WORD}){LINE_END}"
    ],
    "access-list": [
        rf"(?:ip +access-group|access-class) +({WORD})",
        r"match +ip +address ++(?!prefix-list(?![^ \n]))([^\n]++)",
    ],
    "key-chain": [rf"ip +ospf +authentication +key-chain +({WORD}){LINE_END}"],
}


def missing_lines(
    files: DataFrame, required: Sequence[RequiredLine] = BASELINE
) -> DataFrame:
    """Return the required lines missing from each current config, matching word for word."""
    text = F.col("text")

    def flag_if_missing(requirement: RequiredLine) -> Column:
        line_pattern = words_pattern(requirement.line) + LINE_END
        if requirement.block:
            blocks = F.array_join(
                config_text.extract_blocks(text, words_pattern(requirement.block)), ""
            )
            absent_block_pattern = r"|\A\z" if requirement.only_if_block_exists else ""
            is_satisfied = blocks.rlike(rf"\n +{line_pattern}{absent_block_pattern}")
        else:
            is_satisfied = config_text.with_leading_newlines(text).rlike(
                rf"\n{line_pattern}"
            )
        missing_line = F.struct(
            F.lit(requirement.block).alias("block"),
            F.lit(requirement.line).alias("line"),
        )
        return F.when(~is_satisfied, missing_line)

    missing = F.array(*map(flag_if_missing, required)).alias("gaps")
    return current_configs(files, missing).select(
        *DEVICE_KEY, F.inline(F.array_compact("gaps"))
    )


def find_broken_references(files: DataFrame) -> DataFrame:
    """Return undefined or unused route maps, access lists and key chains in each current config."""
    # Strip indented lines before the first header, since they belong to no block.
    text = F.regexp_replace(
        config_text.with_leading_newlines(F.col("text")), r"\A(?:\n [^\n]*+)++", ""
    )

    def extract_names(kind: str, pattern: str, is_use: bool) -> Column:
        names = F.array_join(config_text.all_matches(text, pattern), " ")
        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(is_use).alias("is_use"),
            names.alias("names"),
        )

    matches = F.array(
        *[
            extract_names(kind, rf"\n{header}", False)
            for kind, header in _DEFINITIONS.items()
        ],
        *[
            extract_names(kind, rf"\n +{line}", True)
            for kind, lines in _USES.items()
            for line in lines
        ],
    )
    n_uses = F.count_if("is_use")
    problem = F.when(n_uses == 0, "unused").when(F.bool_and("is_use"), "undefined")
    return (
        current_configs(files, matches.alias("found"))
        .select(*DEVICE_KEY, F.inline("found"))
        .select(
            *DEVICE_KEY,
            "kind",
            "is_use",
            F.explode(F.split("names", " ")).alias("name"),
        )
        .filter(F.col("name") != "")
        .groupBy(*DEVICE_KEY, "kind", "name")
        .agg(problem.alias("problem"), n_uses.alias("n_uses"))
        .filter(F.isnotnull("problem"))
    )


def find_unreachable_static_routes(files: DataFrame) -> DataFrame:
    """Return static routes whose next hop is not in an enabled subnet of the same device."""
    text = F.col("text")
    # An outgoing interface may precede the next hop, with or without a space in its name.
    interface = r"(?:[A-Za-z][^ \n]*+ +(?:[0-9][^ \n]*+ +)??)?"
    route = rf"\nip +route +({ipv4.ADDRESS} +{ipv4.NETMASK} +{interface}{ipv4.ADDRESS})(?![^ \n])"
    routes = config_text.all_matches(
        config_text.with_leading_newlines(text), route
    ).alias("routes")
    configs = current_configs(files, routes, interface_blocks(text).alias("blocks"))
    devices = materialize(configs.filter(F.size("routes") > 0))
    connected_subnets = materialize(
        devices.select(*DEVICE_KEY, F.explode("blocks").alias("block"))
        .transform(read_blocks)
        .select(*DEVICE_KEY, "admin_up", F.explode("all_prefixes").alias("prefix"))
        .groupBy(*DEVICE_KEY, *Subnet.of_cidr(F.col("prefix")).columns())
        .agg(F.max("admin_up").alias("admin_up"))
    )
    # Mask the next hop to each prefix length on its device, so containment becomes an equi-join.
    prefix_lengths = connected_subnets.select(*DEVICE_KEY, "length").distinct()
    tokens = F.split("route", " +")
    problem = F.when(F.count("admin_up") == 0, "not_connected").when(
        ~F.max("admin_up"), "shut_down"
    )
    return (
        devices.select(*DEVICE_KEY, F.explode("routes").alias("route"))
        .select(
            *DEVICE_KEY,
            ipv4.to_cidr(tokens[0], tokens[1]).alias("destination"),
            F.element_at(tokens, -1).alias("next_hop"),
        )
        .join(prefix_lengths, DEVICE_KEY, "left")
        .withColumn(
            "base",
            Subnet.around(ipv4.to_number(F.col("next_hop")), F.col("length")).base,
        )
        .join(connected_subnets, [*DEVICE_KEY, "base", "length"], "left")
        .groupBy(*DEVICE_KEY, "destination", "next_hop")
        .agg(problem.alias("problem"))
        .filter(F.isnotnull("problem"))
    )


def find_frequent_lines(files: DataFrame, min_share: float) -> DataFrame:
    """Return the lines found in at least ``min_share`` of the current configs, with exact counts.

    Comments and lines with credentials are excluded.
    """
    ignore_pattern = rf"\n(?:!|(?:{'|'.join(SECRET_KEYWORDS)})(?![^ \n]))[^\n]*+"
    filtered_text = F.regexp_replace(
        config_text.normalize_whitespace(F.col("text")), ignore_pattern, ""
    )
    # Every text starts with a newline, so the count for the empty line is the number of configs.
    counts = (
        current_configs(files, filtered_text.alias("kept"))
        .select(F.explode(F.array_distinct(F.split("kept", "\n"))).alias("line"))
        .groupBy("line")
        .agg(F.count("*").alias("n_configs"))
    )
    # Neither use of counts filters on the line alone. That predicate would be pushed down, and the
    # subquery and the main query would no longer share one scan of the texts.
    total_configs = counts.agg(F.max("n_configs")).scalar()
    return counts.filter(
        F.when(F.col("line") != "", F.col("n_configs")) / total_configs >= min_share
    )
