"""Render device configurations from typed design sections using native string expressions.

Values are rendered verbatim. Lines that depend on a null value are omitted.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Static lines of the device configuration template.
SERVICES = """\
service timestamps debug datetime msec localtime show-timezone year
service timestamps log datetime msec localtime show-timezone year
service sequence-numbers"""
TERMINAL_LINES = """\
line con 0
 logging synchronous
 history size 100
line vty 0 4
 logging synchronous
 history size 100
 transport input ssh"""
OSPF_HEAD = "router ospf 1"
DEFAULT_REFERENCE_BANDWIDTH = 10000

REPLACEABLE_BLOCKS = (
    "services",
    "login",
    "interfaces",
    "ospf",
    "keychains",
    "bgp",
    "alias",
)

Text = Column | str


def _render_line(*parts: Text) -> Column:
    return F.rtrim(F.concat(*map(F.lit, parts)))


def _join_lines(*parts: Text) -> Column:
    return F.concat_ws("\n", *map(F.lit, parts))


def _render_interface(interface: Column) -> Column:
    ospf = interface["ospf_config"]
    enabled = interface["enabled"]
    block = _join_lines(
        _render_line("interface ", interface["name"]),
        _render_line(" description ", interface["description"]),
        _render_line(" ip address ", interface["ipv4"], " ", interface["mask"]),
        _render_line(" mtu ", interface["mtu"]),
        F.when(enabled, " no shutdown").when(~enabled, " shutdown"),
        _render_line(" ip ospf 1 area ", ospf["area"]),
        _render_line(" ip ospf network ", ospf["net_type"]),
        _render_line(" ip ospf cost ", ospf["cost"]),
        _render_line(" ip ospf priority ", ospf["priority"]),
        _render_line(" ip ospf authentication key-chain ", ospf["key_chain"]),
        "!",
    )
    return F.when(interface["name"].isNotNull(), block)


def interfaces_text(interfaces: Column) -> Column:
    """Render one block per named interface in list order, or '' if there are none."""
    return _join_lines(F.transform(interfaces, _render_interface))


def ospf_text(ospf: Column) -> Column:
    """Render the OSPF process block, or '' if the section is null."""
    bandwidth = F.coalesce(ospf["ref_band"], F.lit(DEFAULT_REFERENCE_BANDWIDTH))
    block = _join_lines(
        OSPF_HEAD,
        " no shutdown",
        _render_line(" auto-cost reference-bandwidth ", bandwidth),
        _render_line(" router-id ", ospf["rid"]),
        " ispf",
        " maximum-paths 16",
        " passive-interface default",
        F.when(ospf["ttl_sec_all"], " ttl-security all-interfaces"),
        F.transform(
            ospf["no_passives"],
            lambda x: _render_line(" no passive-interface ", x["name"]),
        ),
        F.transform(
            ospf["nets"],
            lambda net: _render_line(
                " network ", net["ip"], " 0.0.0.0 area ", net["area"]
            ),
        ),
    )
    return F.when(ospf.isNotNull(), block).otherwise("")


def _render_key(key: Column) -> Column:
    block = _join_lines(
        _render_line(" key ", key["keyid"]),
        _render_line("  key-string ", key["key_string"]),
        _render_line("    cryptographic-algorithm ", key["crypto_algorithm"]),
    )
    return F.when(key["keyid"].isNotNull(), block)


def _render_keychain(chain: Column) -> Column:
    block = _join_lines(
        _render_line("key chain ", chain["chainname"]),
        _render_line(" description ", chain["description"]),
        F.transform(chain["keys"], _render_key),
        "!",
    )
    return F.when(chain["chainname"].isNotNull(), block)


def keychains_text(keychains: Column) -> Column:
    """Render a separator and one block per named key chain, or '' if the section is null."""
    return F.when(
        keychains.isNotNull(),
        _join_lines("!", F.transform(keychains, _render_keychain)),
    ).otherwise("")


def check_block_names(names: Iterable[str]) -> None:
    """Raise ValueError if any name is not in ``REPLACEABLE_BLOCKS``."""
    if unknown := [name for name in names if name not in REPLACEABLE_BLOCKS]:
        raise ValueError(f"unknown blocks {unknown}; choose from {REPLACEABLE_BLOCKS}")


def device_config(
    blocks: Mapping[str, Text] | None = None, device_overrides: Column | None = None
) -> Column:
    """Render a full configuration from the host, domain, interfaces, ospf and keychains columns.

    ``blocks`` overrides any of ``REPLACEABLE_BLOCKS`` with a literal or a string column. The
    login, bgp and alias blocks are empty by default, so no credentials are hardcoded.
    ``device_overrides`` is a per-device map column of block name to text, and takes precedence.
    """
    check_block_names(blocks or ())
    resolved_blocks = {
        "services": SERVICES,
        "login": "",
        "interfaces": interfaces_text(F.col("interfaces")),
        "ospf": ospf_text(F.col("ospf")),
        "keychains": keychains_text(F.col("keychains")),
        "bgp": "",
        "alias": "",
        **(blocks or {}),
    }
    if device_overrides is not None:
        resolved_blocks = {
            name: F.coalesce(device_overrides[name], F.lit(text))
            for name, text in resolved_blocks.items()
        }
    sections = [
        F.concat(F.lit("hostname "), "host"),
        resolved_blocks["services"],
        "no ip domain lookup",
        F.when(F.col("domain") != "", F.concat(F.lit("ip domain name "), "domain")),
        resolved_blocks["login"],
        "crypto key generate rsa modulus 2048",
        "ip ssh version 2",
        "ip scp server enable",
        resolved_blocks["interfaces"],
        resolved_blocks["ospf"],
        resolved_blocks["keychains"],
        resolved_blocks["bgp"],
        resolved_blocks["alias"],
        TERMINAL_LINES,
    ]
    terminated_sections = F.transform(
        F.array(*map(F.lit, sections)),
        lambda section: _join_lines(F.when(section != "", section), "!"),
    )
    return _join_lines("!", terminated_sections)
