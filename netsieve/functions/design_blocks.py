"""Parse configuration text into typed design sections: the inverse of ``render``.

Values are extracted as written, so that validation can check them. If a command is repeated, its
last occurrence is used. ``find_unrendered_lines`` reports the lines that map to no design field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsieve.functions import config_text, ipv4, render
from netsieve.functions.arrays import let
from netsieve.functions.config_text import LINE_END, WORD, words_pattern
from netsieve.functions.interface_blocks import (
    INTERFACE_HEAD,
    interface_blocks,
    name_of,
)
from netsieve.functions.render import OSPF_HEAD

_REST_OF_LINE = r"[^ \n](?:[^\n]*[^ \n])?"
_INTEGER = "-?[0-9]++"


def _line_pattern(command: str, value_pattern: str = _REST_OF_LINE) -> str:
    return rf"\n ++{words_pattern(command)} +({value_pattern}){LINE_END}"


def _extract_name(block: Column, command: str) -> Column:
    return F.regexp_extract(
        block, rf"\A\n{words_pattern(command)} +({_REST_OF_LINE})", 1
    )


def _extract_text(
    block: Column, command: str, value_pattern: str = _REST_OF_LINE
) -> Column:
    return config_text.last_match(block, _line_pattern(command, value_pattern))


def _extract_number(block: Column, command: str) -> Column:
    return _extract_text(block, command, _INTEGER).try_cast("long")


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _parse_interface(block: Column) -> Column:
    address = _extract_text(block, "ip address", f"{WORD} +{WORD}")
    shutdown_command = config_text.last_match(
        block, rf"\n +((?:no +)?shutdown){LINE_END}"
    )
    ospf = _named_struct(
        area=_extract_text(block, "ip ospf 1 area"),
        net_type=_extract_text(block, "ip ospf network"),
        cost=_extract_number(block, "ip ospf cost"),
        priority=_extract_number(block, "ip ospf priority"),
        key_chain=_extract_text(block, "ip ospf authentication key-chain"),
    )
    return _named_struct(
        name=_extract_name(block, "interface"),
        ipv4=F.substring_index(address, " ", 1),
        mask=F.substring_index(address, " ", -1),
        mtu=_extract_number(block, "mtu"),
        description=_extract_text(block, "description"),
        enabled=~shutdown_command.eqNullSafe("shutdown"),
        ospf_config=F.when(block.rlike(r"\n +ip +ospf "), ospf),
    )


def interfaces_section(text: Column) -> Column:
    """Parse one struct per interface. An interface is enabled unless it is shut down."""
    return F.transform(interface_blocks(text), _parse_interface)


def _parse_network_ranges(block: Column) -> Column:
    """Parse the network statements that cover more than one address, most specific first."""

    def parse_statement(statement: Column) -> Column:
        words = F.split(statement, " +")
        return _named_struct(
            wildcard=ipv4.to_number(words[1]),
            address=ipv4.to_number(words[0]),
            area=words[3],
            line=F.concat(F.lit("network "), F.array_join(words, " ")),
        )

    range_pattern = rf"{ipv4.ADDRESS} +(?!0\.0\.0\.0 ){ipv4.ADDRESS} +area +{WORD}"
    return F.sort_array(
        F.transform(
            config_text.all_matches(block, _line_pattern("network", range_pattern)),
            parse_statement,
        )
    )


def _covers_address(statement: Column, address: Column) -> Column:
    diff_bits = ipv4.to_number(address).bitwiseXOR(statement["address"])
    return diff_bits.bitwiseOR(statement["wildcard"]) == statement["wildcard"]


def _extract_ospf_addresses(block: Column, addresses: Column) -> Column:
    """Return a block's host entries, followed by the other ``addresses`` that its ranges cover."""

    def parse_host_entry(statement: Column) -> Column:
        return _named_struct(
            ip=F.substring_index(statement, " ", 1),
            area=F.substring_index(statement, " ", -1),
        )

    def append_range_matches(hosts: Column, ranges: Column) -> Column:
        def assign_area(address: Column) -> Column:
            most_specific = F.get(
                F.filter(ranges, lambda r: _covers_address(r, address)), 0
            )
            return _named_struct(ip=address, area=most_specific["area"])

        nets = F.transform(F.array_except(addresses, hosts["ip"]), assign_area)
        covered = F.filter(nets, lambda net: net["area"].isNotNull())
        return F.when(F.size(ranges) > 0, F.concat(hosts, covered)).otherwise(hosts)

    host_pattern = f"{WORD} +{words_pattern('0.0.0.0 area')} +{WORD}"
    host_entries = F.transform(
        config_text.all_matches(block, _line_pattern("network", host_pattern)),
        parse_host_entry,
    )
    return let(
        host_entries,
        lambda hosts: let(
            _parse_network_ranges(block),
            lambda ranges: append_range_matches(hosts, ranges),
        ),
    )


def _extract_ospf_block(text: Column) -> Column:
    return F.array_join(config_text.extract_blocks(text, words_pattern(OSPF_HEAD)), "")


def ospf_section(text: Column) -> Column:
    """Parse the OSPF process, or return null if the text has none.

    A design lists host addresses, so a network range expands to the interface addresses it covers.
    """

    def parse_block(block: Column) -> Column:
        non_passive_names = config_text.all_matches(
            block, _line_pattern("no passive-interface")
        )
        section = _named_struct(
            rid=_extract_text(block, "router-id"),
            ref_band=_extract_number(block, "auto-cost reference-bandwidth"),
            no_passives=F.transform(
                non_passive_names, lambda name: _named_struct(name=name)
            ),
            ttl_sec_all=block.rlike(_line_pattern("ttl-security", "all-interfaces")),
            nets=_extract_ospf_addresses(block, interfaces_section(text)["ipv4"]),
        )
        return F.when(block != "", section)

    return let(_extract_ospf_block(text), parse_block)


def _parse_key(lines: Column) -> Column:
    return _named_struct(
        keyid=_extract_number(lines, "key"),
        key_string=_extract_text(lines, "key-string"),
        crypto_algorithm=_extract_text(lines, "cryptographic-algorithm"),
    )


def _parse_keychain(block: Column) -> Column:
    keys = config_text.all_matches(block, r"(\n +key [^\n]*+(?:\n(?! +key )[^\n]*+)*+)")
    return _named_struct(
        chainname=_extract_name(block, "key chain"),
        description=_extract_text(block, "description"),
        keys=F.transform(keys, _parse_key),
    )


def keychains_section(text: Column) -> Column:
    """Parse one struct per key chain block, or return null if the text has none."""
    blocks = config_text.extract_blocks(text, f"key +chain +{_REST_OF_LINE}")
    return let(
        blocks,
        lambda matches: F.when(
            F.size(matches) > 0, F.transform(matches, _parse_keychain)
        ),
    )


def _extract_design_lines(text: Column) -> Column:
    """Extract interface, OSPF and key chain block headers, and their lines as 'HEADER > LINE'."""

    def flatten_block(block: Column) -> Column:
        lines = F.array_remove(
            F.split(config_text.normalize_whitespace(block), "\n"), ""
        )
        interface_header = F.concat(F.lit("interface "), name_of(block))
        header = F.when(block.startswith("\ninterface"), interface_header).otherwise(
            lines[0]
        )

        def prefix_lines(prefix: Column) -> Column:
            return F.transform(
                lines,
                lambda line, pos: F.concat_ws(" > ", prefix, F.when(pos > 0, line)),
            )

        return let(header, prefix_lines)

    header_pattern = rf"(?:{INTERFACE_HEAD}|(?:router +ospf|key +chain) +[^ \n][^\n]*+)"
    without_comments = F.regexp_replace(text, r"\n +![^\n]*+", "")
    return F.flatten(
        F.transform(
            config_text.extract_blocks(without_comments, header_pattern), flatten_block
        )
    )


def find_unrendered_lines(text: Column) -> Column:
    """Return the interface, OSPF and key chain lines that rendering the design would not reproduce.

    The design is read from the columns interfaces, ospf and keychains. A network range statement
    counts as preserved if it was expanded to an entry for an interface address.
    """
    rendered = F.concat_ws(
        "\n",
        render.interfaces_text(F.col("interfaces")),
        render.ospf_text(F.col("ospf")),
        render.keychains_text(F.col("keychains")),
    )

    def is_resolved(statement: Column) -> Column:
        return F.exists(
            "ospf.nets",
            lambda net: _covers_address(statement, net.ip)
            & (net.area == statement.area),
        )

    resolved = F.filter(_parse_network_ranges(_extract_ospf_block(text)), is_resolved)[
        "line"
    ]
    resolved_lines = F.transform(
        resolved, lambda line: F.concat(F.lit(f"{OSPF_HEAD} > "), line)
    )
    return F.array_except(
        _extract_design_lines(text),
        F.concat(_extract_design_lines(rendered), resolved_lines),
    )
