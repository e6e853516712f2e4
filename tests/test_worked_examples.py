"""Edge cases for each job, tested on small inputs with hand-computed expected results."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pytest

from netsieve.plans import (
    addressing,
    audit,
    designs,
    ingestion,
    inventory,
    rendering,
    snapshots,
    submissions,
    topology,
    validation,
)
from tests.support.examples import (
    config,
    design,
    device,
    file_rows,
    design_interface,
    reading,
    submission,
)
from tests.support.tables import assert_same_rows, at, write_tables

HOST_MASK = "255.255.255.255"
# This key, like all credentials here, is dummy test data.
KEY = {"keyid": 0, "key_string": "made-up", "crypto_algorithm": "MD5"}


class Example(NamedTuple):
    """A job, its input tables, and the expected output rows for the selected ``columns``."""

    job: Callable
    columns: str
    expected: list[tuple]
    tables: dict[str, list[dict]]


def example(job: Callable, columns: str, *expected: tuple, **tables: list[dict]):
    test_id = (
        job.func.__name__ + " with options"
        if isinstance(job, partial)
        else job.__name__
    )
    return pytest.param(Example(job, columns, list(expected), tables), id=test_id)


LOOPBACK_READINGS = [
    reading("r1", "Loopback0", "172.16.0.0/16"),
    reading("r1", "Loopback1", "172.16.0.1/12"),
    reading("r1", "Loopback2", "172.16.0.2/32", active=None),
    reading("r1", "Loopback3", "10.0.0.1/32", None, active=False),
    reading("r1", "Loopback4", "10.0.0.1/32"),
    reading("r1", "Loopback4", "172.16.0.4/32"),
    reading("r1", "loopback5", "10.0.0.1/32"),
    reading("r2", "Loopback6"),
]
ADDRESS_READINGS = [
    reading("r1", "Vlan1", "10.0.0.1/8"),
    reading("r1", "Vlan2", "10.1.1.1/16", "10.1.1.1/16"),
    reading("r2", "Vlan2", "10.1.1.1/16", admin_up=False),
    reading("r3", "Vlan3", "10.1.2.1/24"),
    reading("r4", "Vlan3", "10.1.2.2/24"),
    reading("r9", "Vlan3", "10.1.2.1/24", network="far"),
]
TRIANGLE_DESIGNS = [
    design(
        "a",
        design_interface("e1", "10.0.1.1", area="0"),
        design_interface("e2", "10.0.2.1", area="0", cost=9),
    ),
    design(
        "b",
        design_interface("e1", "10.0.1.2", area="0"),
        design_interface("e3", "10.0.3.1", area="0"),
    ),
    design(
        "c",
        design_interface("e2", "10.0.2.2", area="0"),
        design_interface("e 3", "10.0.3.2", area="0"),
    ),
]
STATIC_ROUTES_CONFIG = """\
interface Vlan1
 ip address 10.0.1.1 255.255.255.0
interface Vlan2
 ip address 10.0.2.1 255.255.255.0
 shutdown
ip route 1.0.0.0 255.0.0.0 10.0.1.9
ip route 2.0.0.0 255.0.0.0 10.0.2.9 200
ip route 3.0.0.0 255.0.0.0 Vlan1 10.0.3.9
ip route 4.0.0.0 255.0.0.0 GigabitEthernet 0/1.5 10.0.4.9 name far
ip route 5.0.0.0 255.0.0.0 Vlan1 10.0.1.9
ip route 6.0.0.0 255.0.0.0 Null0 250
"""
# The key strings are dummy test data.
KEYS = [
    {"keyid": 1, "key_string": "made-up-1", "crypto_algorithm": "MD5"},
    {"keyid": 1, "key_string": "made-up-2"},
]

AUDIT_EXAMPLES = [
    example(
        audit.l3_design_check,
        "interface in_supernet is_up",
        ("Loopback1", False, True),
        ("Loopback2", True, False),
        ("Loopback6", False, True),
        interface_readings=LOOPBACK_READINGS,
    ),
    example(
        partial(audit.l3_design_check, devices=["R1"], names=".*[16]"),
        "interface",
        ("Loopback1",),
        interface_readings=LOOPBACK_READINGS,
    ),
    example(
        partial(audit.audit_policies, devices="r2"),
        "policy_id interface",
        ("any", "Loopback6"),
        ("same", "Loopback6"),
        interface_readings=LOOPBACK_READINGS,
        address_policies=[
            {"policy_id": "any", "prefix": "", "supernet": "0.0.0.0/0"},
            {"policy_id": "same", "prefix": "", "supernet": "0.0.0.0/0"},
            {"policy_id": "no wildcard", "prefix": "L%", "supernet": "0.0.0.0/0"},
            {"policy_id": "host bits", "prefix": "L", "supernet": "10.0.0.1/8"},
        ],
    ),
    example(
        partial(audit.one_public_ipv4, names="e[0-9]"),
        "host n_interfaces n_public exactly_one public_address",
        ("r1", 2, 1, True, "192.0.0.9/24"),
        ("r2", 2, 2, False, None),
        interface_readings=[
            reading("r1", "e1", "192.0.0.9/24", active=False),
            reading("r1", "e2", "100.64.0.1/24", "192.0.0.10/24"),
            reading("r1", "unselected", "192.0.0.10/24"),
            reading("r2", "e1", "224.0.0.1/24"),
            reading("r2", "e2", "224.0.0.1/24"),
        ],
    ),
    example(
        audit.multi_prefix_interfaces,
        "interface n_prefixes secondaries is_up",
        ("Loopback3", 2, [], False),
        interface_readings=LOOPBACK_READINGS,
    ),
    example(
        audit.mtu_audit,
        "interface_type n_equal n_different n_unknown other_mtus",
        ("Tunnel", 1, 3, 1, [900, 9000]),
        ("other", 1, 0, 0, []),
        interface_readings=[
            *(
                reading("r1", f"Tunnel{n}", mtu=mtu)
                for n, mtu in enumerate([1500, 9000, 900, 900])
            ),
            reading("r1", "Tunnel8"),
            reading("r1", "Tunnel9", mtu=1, active=None),
            reading("r1", "tunnel0", mtu=1500),
        ],
    ),
    example(
        audit.capacity_rollup,
        "device_role interface_type n_interfaces n_hosts n_up up_bandwidth",
        *(
            (role, interface_type, 3, 1, 2, 5)
            for role in ["core"]
            for interface_type in ("Tunnel", None)
        ),
        *(
            (role, interface_type, 1, 1, 1, 0)
            for role in ["unknown"]
            for interface_type in ("Tunnel", None)
        ),
        *((None, interface_type, 4, 2, 3, 5) for interface_type in ("Tunnel", None)),
        inventory_hosts=[device("r1", device_role="core")],
        interface_readings=[
            reading("r1", "Tunnel0", bandwidth=5.0),
            reading("r1", "Tunnel1", bandwidth=-1.0),
            reading("r1", "Tunnel2", bandwidth=7.0, active=False),
            reading("r2", "Tunnel0", bandwidth=float("nan")),
        ],
    ),
    example(
        audit.offender_episodes,
        "episode_no opened_at closed_at n_readings",
        (1, at(days=1), at(days=3), 2),
        (2, at(days=4), None, 1),
        interface_readings=[
            reading(
                "r1",
                "Loopback0",
                "172.16.0.1/32",
                polled_at=at(days=day),
                active=day in (0, 3),
            )
            for day in (4, 3, 2, 1, 0)
        ]
        * 2,
    ),
]

ADDRESSING_EXAMPLES = [
    example(
        addressing.subnet_overlaps,
        "network subnet parent n_enclosing n_interfaces n_parent_interfaces",
        ("lab", "10.1.0.0/16", "10.0.0.0/8", 1, 2, 1),
        ("lab", "10.1.2.0/24", "10.1.0.0/16", 2, 2, 2),
        interface_readings=ADDRESS_READINGS,
    ),
    example(
        addressing.duplicate_addresses,
        "address host n_interfaces n_hosts n_up",
        ("10.1.1.1", "r1", 2, 2, 1),
        ("10.1.1.1", "r2", 2, 2, 1),
        interface_readings=ADDRESS_READINGS,
    ),
    example(
        addressing.supernet_utilization,
        "network n_subnets n_used used_share",
        ("lab", 2, 65536, 1.0),
        ("far", 1, 256, 1 / 256),
        interface_readings=ADDRESS_READINGS,
        address_policies=[
            {"policy_id": policy_id, "supernet": "10.1.0.0/16"} for policy_id in "ab"
        ],
    ),
    example(
        addressing.free_address_ranges,
        "first_address last_address n_addresses",
        ("172.16.0.0", "172.16.0.3", 4),
        ("172.16.0.9", "172.16.255.255", 65527),
        interface_readings=[
            reading(
                "r1", "e1", "172.16.0.1/12", "172.16.0.5/30", "172.16.0.8/32", "junk"
            )
        ],
    ),
    example(
        addressing.loopback_renumbering,
        "host proposed_address",
        ("r1", "172.16.0.4/32"),
        ("r2", "172.16.0.6/32"),
        interface_readings=[
            reading("r1", "Loopback0", "10.0.0.1/32"),
            reading("r2", "Loopback0"),
            reading("r3", "Vlan1", "172.16.0.1/12", "172.16.0.3/32"),
        ],
        device_intent=[
            design(
                "r4",
                design_interface("Loopback0", "172.16.0.2", HOST_MASK),
                design_interface("e", "172.16.0.5", None),
            ),
            design(
                "r5",
                design_interface("Loopback0", "172.16.0.4", HOST_MASK),
                network="far",
            ),
        ],
    ),
    example(
        partial(addressing.loopback_renumbering, supernet="172.16.0.0/30"),
        "interface proposed_address",
        ("Loopback0", "172.16.0.1/32"),
        ("Loopback1", "172.16.0.2/32"),
        ("Loopback2", None),
        interface_readings=[reading("r1", f"Loopback{n}") for n in range(3)],
    ),
    example(
        addressing.management_subnet_lookup,
        "host subnet status",
        ("r1", "10.1.0.0/16", "own"),
        ("r2", "10.1.2.0/24", "other_host"),
        ("r3", "10.0.0.0/8", "unassigned"),
        ("r4", None, "no_subnet"),
        interface_readings=ADDRESS_READINGS,
        inventory_hosts=[
            device("r1", hostname="10.1.1.1"),
            device("r2", hostname="10.1.2.1"),
            device("r3", hostname="10.9.9.9"),
            device("r4", hostname="10.1.2.2", network=None),
            device("r5", hostname="r5.lab.test"),
        ],
    ),
    example(
        topology.topology_islands,
        "host island island_size is_main",
        *[("r1", "r1", 1, False), ("r2", "r2", 1, False), ("r9", "r9", 1, True)],
        *[("r3", "r3", 2, True), ("r4", "r3", 2, True)],
        interface_readings=ADDRESS_READINGS,
    ),
]

CONFIG_EXAMPLES = [
    example(
        snapshots.static_route_check,
        "destination next_hop problem",
        ("2.0.0.0/8", "10.0.2.9", "shut_down"),
        ("3.0.0.0/8", "10.0.3.9", "not_connected"),
        ("4.0.0.0/8", "10.0.4.9", "not_connected"),
        config_files=[config("r1", STATIC_ROUTES_CONFIG)],
    ),
    example(
        snapshots.snapshot_diff,
        "snapshot previous_snapshot interface change changed_fields",
        ("a", "b", "e2", "changed", ["admin_up", "mtu"]),
        ("a", "b", "e3", "removed", []),
        ("a", "b", "e4", "added", []),
        config_files=[
            config("r1", "interface replaced\n", "a", day=0),
            config("r1", "interface e1\ninterface e2\ninterface e3\n", "b", day=1),
            config("r1", "interface shadowed\n", "a", day=2),
            config(
                "r1",
                "interface e 1\n mtu 1500\ninterface e2\n mtu 9\n shutdown\ninterface e4\n",
                "a",
                day=2,
            ),
        ],
    ),
    example(
        snapshots.baseline_compliance,
        "block line",
        ("", "ip ssh version 2"),
        ("", "ip scp server enable"),
        ("line vty 0 4", "transport input ssh"),
        config_files=[
            config(
                "r1",
                "service  sequence-numbers \r\nno ip domain lookup\n ip ssh version 2\n"
                "line vty 0 4\n logging synchronous\n transport input ssh telnet\n",
            )
        ],
    ),
    example(
        snapshots.config_reference_check,
        "kind name problem n_uses",
        ("route-map", "OUT", "unused", 0),
        ("access-list", "20", "undefined", 2),
        config_files=[
            config(
                "r1",
                "route-map OUT permit 1\n match ip address 10 20\n match ip address prefix-list P\n"
                "line vty 0 4\n access-class 20 in\naccess-list 10 permit any\n",
            )
        ],
    ),
    example(
        rendering.remediation_lines,
        "block line action",
        ("interface e1", "no shutdown", "add"),
        ("interface e1", "MTU 9", "remove"),
        ("router ospf 1", "", "remove"),
        device_intent=[design("r1", design_interface("e 1", "10.0.0.1"), ospf=None)],
        config_files=[
            config(
                "r1",
                "interface e1\n ip  address 10.0.0.1 255.255.255.0\n MTU 9\n MTU 9\n"
                "router ospf 1\nrouter ospf 10\n ispf\n",
            )
        ],
    ),
    example(
        rendering.intent_snapshot_drift,
        "interface field intended actual",
        ("e1", "primary_address", "10.0.0.1/24", None),
        ("e2", "presence", "absent", "present"),
        device_intent=[
            design(
                "r1",
                design_interface("e 1", "10.0.0.1"),
                design_interface("e1", "10.0.0.2"),
            )
        ],
        config_files=[config("r1", "interface e1\n mtu 1500\ninterface e2\n")],
    ),
    example(
        rendering.predeploy_audit,
        "interface effect designed_network running_network",
        ("Loopback0", "introduced", "10.0.0.0/24", None),
        ("Loopback1", "cleared", None, None),
        device_intent=[design("r1", design_interface("Loopback 0", "10.0.0.1"))],
        config_files=[config("r1", "interface Loopback1\n")],
    ),
    example(
        designs.check_private_address,
        "pos reason",
        (1, "not_private"),
        (2, "not_private"),
        (3, "malformed"),
        device_intent=[
            design(
                "r1",
                *(
                    design_interface("a", ip)
                    for ip in ("192.0.0.8", "192.0.0.9", "100.64.0.1", "::1")
                ),
            )
        ],
    ),
    example(
        designs.description_peer_check,
        "pos subnet status",
        (0, "10.0.0.0/24", "confirmed"),
        (1, "10.0.1.0/24", "not_shared"),
        (2, None, "no_address"),
        (3, None, "self"),
        (4, None, "unknown_peer"),
        device_intent=[
            design(
                "r1",
                design_interface("a", "10.0.0.1") | {"description": " link  to r2"},
                design_interface("b", "10.0.1.1") | {"description": "link to r2"},
                *(
                    design_interface("c", None) | {"description": f"link to r{n}"}
                    for n in (2, 1, 3)
                ),
                design_interface("d", None) | {"description": "Link to r2"},
            ),
            design(
                "r2",
                design_interface("a", "10.0.0.2"),
                design_interface("b", "10.0.1.2", "255.255.255.128"),
            ),
            design("r3", network="elsewhere"),
        ],
    ),
    example(
        snapshots.frequent_config_lines,
        "line n_configs",
        ("ip cef", 2),
        ("IP cef", 1),
        config_files=[
            config("r1", "outdated"),
            config("r1", "ip cef\n  ip  cef\n! note\nusername made-up", day=1),
            config("r2", "ip cef \r\nIP cef\n\n key-string made-up", day=1),
        ],
    ),
    example(
        audit.interface_availability,
        "up_seconds down_seconds n_outages longest_outage_seconds availability",
        (60, 20, 2, 15, 0.75),
        interface_readings=[
            reading(
                "r1",
                "Vlan1",
                polled_at=at(seconds=second),
                active=active,
                admin_up=enabled,
            )
            for second, active, enabled in [
                (0, True, True),
                (60, False, True),
                (65, False, False),
                (100, False, True),
                (115, True, True),
            ]
        ],
    ),
    example(
        audit.interface_conditions,
        "has_prefix is_up in_supernet has_mtu has_single_prefix has_public_address",
        (True, True, True, True, True, False),
        (False, False, False, False, False, True),
        interface_readings=[
            reading("r1", "Loopback0", "172.16.0.1/32", mtu=1500),
            reading("r1", "loopback1", "224.0.0.1/4", None, active=None),
        ],
    ),
    example(
        inventory.inventory_coverage,
        "host has_design has_config last_polled_at status",
        ("r1", True, True, at(days=2), "complete"),
        ("r2", False, False, None, "incomplete"),
        ("R1", True, False, None, "unmanaged"),
        inventory_hosts=[device("r1"), device("r2")],
        device_intent=[design("r1"), design("R1")],
        config_files=[config("r2", ""), config("R1", "", day=1)],
        interface_readings=[
            reading("r1", "a", polled_at=at(days=day)) for day in (2, 1)
        ],
    ),
    example(
        topology.l3_segments,
        "subnet host n_hosts",
        ("10.0.0.0/24", "r1", 2),
        ("10.0.0.0/24", "r2", 2),
        interface_readings=[
            *(
                reading(host, name, "10.0.0.0/24")
                for host in ("r1", "r2")
                for name in "ab"
            ),
            reading("r3", "a", "10.0.0.0/24", active=False),
            reading("r4", "a", "10.0.0.0/24", network="elsewhere"),
        ],
    ),
    example(
        snapshots.live_state_drift,
        "interface field configured reported",
        ("Vlan1", "mtu", "1500", "9000"),
        ("Vlan2", "presence", "present", "absent"),
        config_files=[
            config(host, "interface Vlan 1\ninterface Vlan2\n") for host in ("r1", "r2")
        ],
        interface_readings=[reading("r1", "Vlan1", mtu=9000), reading("r3", "Vlan1")],
    ),
    example(
        designs.ospf_area_conflicts,
        "pos net_pos interface_area net_area",
        (0, 1, "0.0.0.0", "0.0.1.0"),
        device_intent=[
            design(
                "r1",
                design_interface("a", "10.0.0.1", area="0"),
                ospf={
                    "nets": [
                        {"ip": "10.0.0.1", "area": area}
                        for area in ("0.0.0.0", "256", "x")
                    ]
                },
            )
        ],
    ),
    example(
        designs.ospf_dangling_references,
        "kind pos target problem",
        ("no_passive", 2, "vlan1", "missing"),
        ("net", 0, "10.0.0.2", "disabled"),
        device_intent=[
            design(
                "r1",
                design_interface("Vlan 1", "10.0.0.1") | {"enabled": None},
                design_interface("Vlan2", "10.0.0.2") | {"enabled": False},
                ospf={
                    "no_passives": [{"name": "Vlan1"}, None, {"name": "vlan1"}],
                    "nets": [{"ip": "10.0.0.2"}, {"ip": "10.0.0.1"}],
                },
            )
        ],
    ),
    example(
        designs.ospf_key_mismatches,
        "subnet n_hosts n_agreeing",
        ("10.0.0.0/24", 3, 2),
        device_intent=[
            design(
                f"r{n}",
                design_interface("a", f"10.0.0.{n}", area="0", key_chain="k"),
                keychains=[{"chainname": "k", "keys": [KEY | {"keyid": n // 3}]}],
            )
            for n in (1, 2, 3)
        ],
    ),
    example(
        designs.ospf_segment_mismatches,
        "attribute found n_hosts",
        ("mtu", ("10000", "1500"), 2),
        ("authenticated", ("false", "true"), 2),
        device_intent=[
            design(
                "r1",
                design_interface("a", "10.0.0.1", area="0", net_type="BroadCast")
                | {"mtu": 10000},
            ),
            design(
                "r2", design_interface("a", "10.0.0.2", area="0.0.0.0", key_chain="k")
            ),
            design(
                "r3", design_interface("a", "10.0.0.3", area="1"), network="elsewhere"
            ),
        ],
    ),
    example(
        audit.public_ipv4_interfaces,
        "host address site",
        ("r1", "192.0.0.9", "North"),
        ("r2", "224.0.0.1", None),
        inventory_hosts=[device("r1", site="North")],
        interface_readings=[
            reading("r1", "a", "192.0.0.9/8", active=False),
            *(reading("r1", "b", cidr) for cidr in ("224.0.0.2/4", "100.64.0.1/10")),
            reading("r2", "a", "224.0.0.1/4"),
            reading("r2", "b", "224.0.0.1"),
        ],
    ),
    example(
        rendering.render_keychains,
        "host text",
        (
            "r1",
            "!\nkey chain k\n key 0\n  key-string made-up\n    cryptographic-algorithm MD5\n!",
        ),
        ("r2", "!\nkey chain k\n description d\n!"),
        ("r3", "!"),
        ("r4", ""),
        device_intent=[
            design(
                "r1", keychains=[{"chainname": "k", "keys": [{"key_string": "x"}, KEY]}]
            ),
            design("r2", keychains=[{"chainname": "k", "description": "d "}]),
            design("r3", keychains=[None, {"keys": [KEY]}]),
            design("r4"),
        ],
    ),
    example(
        designs.undefined_key_chains,
        "host key_chain problem",
        ("r1", "K", "undefined"),
        ("r1", "bare", "no_keys"),
        ("r2", "k", "undefined"),
        device_intent=[
            design(
                "r1",
                *(
                    design_interface("a", None, key_chain=name)
                    for name in ("k", "K", "bare")
                ),
                keychains=[
                    {"chainname": "k", "keys": [KEY]},
                    {"chainname": "bare", "keys": [{}]},
                ],
            ),
            design("r2", design_interface("a", None, key_chain="k")),
        ],
    ),
    example(
        rendering.rollout_waves,
        "host wave n_add n_remove",
        *[
            ("a", 2, 0, 1),
            ("b", 1, 0, 1),
            ("c", 2, 0, 1),
            ("d", 3, 0, 1),
            ("e", 1, 0, 1),
        ],
        device_intent=[design(host, ospf=None) for host in "abcdef"],
        config_files=[config(host, "interface stray\n") for host in "abcde"],
        interface_readings=[
            reading(host, f"Vlan{n}", f"10.0.{n}.0/24")
            for n, hosts in enumerate(["ab", "bcd", "bf", "ef"])
            for host in hosts
        ],
    ),
]

DESIGN_EXAMPLES = [
    example(
        designs.ospf_interfaces,
        "pos subnet area net_type mtu cost passive",
        (0, "10.0.0.0/24", "0.0.0.0", "point-to-point", 1500, 1, False),
        (1, "10.0.1.0/24", "0.0.1.0", "broadcast", 1500, 1, True),
        device_intent=[
            design(
                "r1",
                design_interface(
                    "e 1", "10.0.0.1", area="0", cost=0, net_type="Point-To-Point"
                ),
                design_interface("E2", "10.0.1.1", area="x"),
                design_interface("e3", "10.0.2.1"),
                design_interface("e4", "10.0.3.1", "0.0.0.255", area="0"),
                ospf={
                    "no_passives": [{"name": "e1"}, {"name": "e2"}],
                    "nets": [
                        {"ip": "10.0.1.1", "area": area} for area in ("bad", "256", "7")
                    ],
                },
            )
        ],
    ),
    example(
        designs.ospf_designated_routers,
        "subnet n_hosts n_eligible designated backup",
        ("10.0.0.0/24", 5, 3, "c", "b"),
        ("10.0.1.0/24", 2, 0, None, None),
        device_intent=[
            design(
                "a",
                *(
                    design_interface("e", "10.0.0.1", area="0", priority=priority)
                    for priority in (1, 9)
                ),
                rid="9",
            ),
            design("b", design_interface("e", "10.0.0.2", area="0"), rid="0.0.0.10"),
            design(
                "c", design_interface("e", "10.0.0.3", area="0", priority=2), rid="1"
            ),
            design(
                "d",
                *(
                    design_interface("e", f"10.0.{n}.4", area="0", priority=200)
                    for n in (0, 1)
                ),
            ),
            design(
                "e",
                design_interface("e", "10.0.0.5", area="0", priority=0),
                design_interface("e", "10.0.1.5", area="0", priority=256),
                rid="2",
            ),
        ],
    ),
    example(
        designs.designed_links_down,
        "subnet host problem n_hosts n_confirmed",
        ("10.0.1.0/24", "a", "host_missing", 2, 0),
        ("10.0.1.0/24", "b", "wrong_subnet", 2, 0),
        ("10.0.2.0/24", "a", "host_missing", 2, 0),
        ("10.0.2.0/24", "c", "interface_missing", 2, 0),
        ("10.0.3.0/24", "b", "down", 2, 1),
        device_intent=TRIANGLE_DESIGNS,
        interface_readings=[
            reading("b", "e1", "10.0.1.2/25"),
            reading("b", "e3", "10.0.3.1/24"),
            reading("b", "e 3", "10.0.3.1/24", admin_up=None, active=False),
            reading("c", "e3", "10.0.3.2/24"),
        ],
    ),
    example(
        designs.duplicate_router_ids,
        "host rid n_hosts first_host",
        ("a", "0.0.1.0", 2, "B"),
        ("B", "0.0.1.0", 2, "B"),
        device_intent=[
            *[
                design("a", rid="256"),
                design("B", rid="0.0.1.0"),
                design("c", rid=" 256"),
            ],
            design("d", rid="256", network="far"),
        ],
    ),
    example(
        designs.key_hygiene,
        "host key_pos problem",
        *[
            ("a", 0, "weak_algorithm"),
            ("a", 0, "duplicate_id"),
            ("a", 1, "duplicate_id"),
        ],
        *[("a", 1, "shared_secret"), ("b", 0, "shared_secret")],
        device_intent=[
            design("a", keychains=[{"chainname": "x", "keys": KEYS}]),
            design("b", keychains=[{"chainname": "y", "keys": KEYS[1:]}]),
        ],
    ),
    example(
        submissions.promotion_impact,
        "host submitted root cost_before cost_after effect",
        ("a", False, "a", 0, 0, "same"),
        ("b", True, "a", 1, None, "lost"),
        ("c", False, "a", 2, 9, "dearer"),
        device_intent=TRIANGLE_DESIGNS,
        section_docs=[
            submission(1, '{"interfaces": []}', host="b"),
            submission(2, '{"interfaces": 7}', host="c"),
            submission(3, '{"interfaces": []}', host="new"),
        ],
    ),
]

FILE_EXAMPLES = [
    example(
        ingestion.match_host_documents,
        "file_path host status",
        ("yml/a_b/a_b_x.yml", "a_b", "empty"),
        ("yml/a_b/a_b_y.yml", "a_b", "missing"),
        ("yml/a_b/A_b_y.yml", None, "unclaimed"),
        inventory_hosts=[device("a_b", conf_sections=["x", "y", "y", None])],
        intent_files=file_rows(
            {f"yml/a_b/{name}.yml": None for name in ("a_b", "a_b_x", "A_b_y")}
        ),
    ),
    example(
        inventory.inherit_host_fields,
        "host port platform site conf_sections inherited",
        ("r1", 22, "", "deep", [], ["conf_sections", "port", "site"]),
        ("r2", 22, "ios", None, ["ospf"], ["conf_sections", "platform", "port"]),
        inventory_files=file_rows(
            {
                "x/hosts.yaml": "r1: {platform: '', groups: [unknown, a, b]}\nr2:",
                "x/groups.yaml": "a: {groups: [c]}\nb: {data: {site: near, conf_sections: []}}\n"
                "c: {groups: [a], data: {site: deep}}\ndefaults: {port: 1}",
                "x/defaults.yaml": "{port: 22, platform: ios, data: {conf_sections: [ospf]}}",
            }
        ),
    ),
    example(
        partial(validation.check_devices, devices="R[1-3]", names=None),
        "host n_lint_errors n_lint_warnings n_findings n_interfaces n_design_offences status",
        ("r1", 0, 1, 0, 6, 2, "PASSED"),
        ("r2", 1, 0, 0, 1, 1, "FAILED"),
        ("r3", 0, 0, 1, 0, 0, "FAILED"),
        inventory_hosts=[
            *map(device, ["r1", "r2", "r4"]),
            device("r3", conf_sections=["ospf"]),
        ],
        intent_files=file_rows({"yml/r1/x.yml": "a: 1\n", "yml/r2/x.yml": "---\na: 1"}),
        interface_readings=LOOPBACK_READINGS,
    ),
]


@pytest.mark.parametrize(
    "job",
    [
        *AUDIT_EXAMPLES,
        *ADDRESSING_EXAMPLES,
        *CONFIG_EXAMPLES,
        *DESIGN_EXAMPLES,
        *FILE_EXAMPLES,
    ],
)
def test_job_returns_expected_rows(spark, job, rule_tables, tmp_path, side_by_side):
    def check_example(case: Example) -> None:
        tables_dir = write_tables(
            tmp_path / str(id(case)), **rule_tables, **case.tables
        )
        assert_same_rows(
            case.job(spark, tables_dir).select(case.columns.split()), case.expected
        )

    side_by_side(check_example)
