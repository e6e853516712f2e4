"""Brute-force reference implementations of the graph jobs, over every pair of neighbours."""

import ipaddress
import re
from collections import defaultdict
from itertools import product

from netsieve.plans import designs_sql, topology_sql
from tests.support.tables import read_rows, run_sql

BACKBONE_AREA = "0.0.0.0"


def group_rows(rows, *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def pieces(hosts: set, segments: list[set]) -> list[set]:
    """Return the connected components of ``hosts``, where hosts sharing a segment are adjacent."""
    components = [{host} for host in hosts]
    for segment in segments:
        if overlapping := [
            component for component in components if component & segment
        ]:
            components = [
                component for component in components if not component & segment
            ] + [set().union(*overlapping)]
    return components


def cut_points(segments: list[set]):
    """Find articulation points by removing each host and checking whether its component splits."""
    for component in pieces(set().union(*segments), segments):
        for host in component:
            sizes = sorted(map(len, pieces(component - {host}, segments)))
            if len(sizes) > 1:
                yield host, len(sizes), sum(sizes[:-1]), len(component)


def cut_segments(segments: dict[str, set]):
    """Find bridges by removing each segment and checking whether its component splits."""
    for component in pieces(set().union(*segments.values()), list(segments.values())):
        component_segments = {
            name: hosts for name, hosts in segments.items() if hosts & component
        }
        for name in component_segments:
            remaining = [
                hosts for other, hosts in component_segments.items() if other != name
            ]
            sizes = sorted(map(len, pieces(component, remaining)))
            if len(sizes) > 1:
                yield name, len(sizes), sum(sizes[:-1]), len(component)


def _group_hosts_by_subnet(rows) -> list[set]:
    return [
        {row["host"] for row in members}
        for members in group_rows(rows, "subnet").values()
    ]


def _load_ospf_interfaces(folder: str) -> list[dict]:
    return run_sql(folder, designs_sql.OSPF_INTERFACES).to_pylist()


def single_points_of_failure(folder: str):
    members = run_sql(folder, topology_sql.L3_SEGMENTS).to_pylist()
    for network, rows in group_rows(members, "network").items():
        yield from (
            network + point for point in cut_points(_group_hosts_by_subnet(rows))
        )


def critical_links(folder: str):
    members = run_sql(folder, topology_sql.L3_SEGMENTS).to_pylist()
    for network, rows in group_rows(members, "network").items():
        subnets = [subnet for (subnet,) in group_rows(rows, "subnet")]
        segments = dict(zip(subnets, _group_hosts_by_subnet(rows), strict=True))
        yield from (network + link for link in cut_segments(segments))


def ospf_area_partitions(folder: str):
    ports = _load_ospf_interfaces(folder)
    backbone_hosts = {port["host"] for port in ports if port["area"] == BACKBONE_AREA}
    for area, rows in group_rows(ports, "network", "area").items():
        active_ports = [row for row in rows if not row["passive"]]
        components = pieces(
            {row["host"] for row in rows}, _group_hosts_by_subnet(active_ports)
        )
        for component in components:
            yield *area, min(component), len(component), len(components), bool(
                component & backbone_hosts
            )


def shortest_path_costs(root, edges: list[tuple]) -> dict:
    """Return (cost, hops) per reachable node using Bellman-Ford on (source, target, cost) edges."""
    distances, previous = {root: (0, 0)}, None
    while distances != previous:
        previous = dict(distances)
        for source, target, cost in edges:
            if source in distances:
                candidate = distances[source][0] + cost, distances[source][1] + 1
                distances[target] = min(candidate, distances.get(target, candidate))
    return distances


def ospf_path_costs(folder: str):
    active_ports = group_rows(
        [port for port in _load_ospf_interfaces(folder) if not port["passive"]],
        "network",
    )
    for network, devices in group_rows(
        read_rows(folder, "device_intent"), "network"
    ).items():
        ports = active_ports[network]
        root = min(
            (port["host"] for port in ports if port["area"] == BACKBONE_AREA),
            default=None,
        )
        edges = [
            (source["host"], target["host"], source["cost"])
            for segment in group_rows(ports, "subnet", "area").values()
            for source, target in product(segment, segment)
        ]
        distances = shortest_path_costs(root, edges)
        for device in devices:
            yield *network, device["host"], root, *distances.get(
                device["host"], (None, None)
            )


def area_route_summaries(folder: str):
    for area, rows in group_rows(
        _load_ospf_interfaces(folder), "network", "area"
    ).items():
        subnets = {ipaddress.IPv4Network(row["subnet"]) for row in rows}
        for summary in ipaddress.collapse_addresses(subnets):
            n_subnets = sum(subnet.subnet_of(summary) for subnet in subnets)
            yield *area, str(summary), n_subnets, summary.num_addresses


def _router_id(design: dict) -> int | None:
    text = (design["ospf"] or {}).get("rid") or ""
    try:
        return int(
            ipaddress.IPv4Address(int(text) if re.fullmatch("[0-9]+", text) else text)
        )
    except ValueError:
        return None


def ospf_designated_routers(folder: str):
    designs = {row["host"]: row for row in read_rows(folder, "device_intent")}
    ports = [
        port
        for port in _load_ospf_interfaces(folder)
        if not (port["passive"] or port["subnet"].endswith("/32"))
        and port["net_type"] in ("broadcast", "non broadcast")
    ]
    for segment, rows in group_rows(ports, "network", "subnet", "area").items():
        ports_by_host, candidates = group_rows(rows, "host"), []
        for (host,), host_ports in ports_by_host.items():
            interface = designs[host]["interfaces"][
                min(port["pos"] for port in host_ports)
            ]
            priority = (interface["ospf_config"] or {}).get("priority")
            rid = _router_id(designs[host])
            if rid is not None and priority in (None, *range(1, 256)):
                candidates.append((-(priority or 1), -rid, host))
        ranked_hosts = [host for _, _, host in sorted(candidates)] + [None, None]
        if len(ports_by_host) > 1:
            yield *segment, len(ports_by_host), len(candidates), *ranked_hosts[:2]


def _diagnose_endpoint(endpoint: dict, reading: dict | None) -> str | None:
    if reading is None:
        return "interface_missing"
    for column, problem in (("admin_up", "shutdown"), ("active", "down")):
        if reading[column] is False:
            return problem
    if None in (reading["admin_up"], reading["active"]):
        return "unknown"
    subnet = ipaddress.IPv4Network(endpoint["subnet"])
    address, _, prefix_len = (reading["primary_network"] or "").partition("/")
    try:
        matches_subnet = ipaddress.IPv4Address(address) in subnet and prefix_len == str(
            subnet.prefixlen
        )
    except ValueError:
        matches_subnet = False
    return None if matches_subnet else "wrong_subnet"


def designed_links_down(folder: str):
    latest_readings = defaultdict(dict)
    readings = read_rows(folder, "interface_readings")
    for row in sorted(
        readings, key=lambda record: (record["polled_at"], record["reading_id"])
    ):
        latest_readings[row["network"], row["host"]][
            row["interface"].replace(" ", "")
        ] = row
    for (network, subnet), endpoints in group_rows(
        _load_ospf_interfaces(folder), "network", "subnet"
    ).items():
        statuses = []
        for endpoint in endpoints:
            host_readings = latest_readings[network, endpoint["host"]]
            reading = host_readings.get(
                endpoint["name"] and endpoint["name"].replace(" ", "")
            )
            problem = (
                _diagnose_endpoint(endpoint, reading)
                if host_readings
                else "host_missing"
            )
            reading_id = reading and reading["reading_id"]
            statuses.append(
                (
                    endpoint["host"],
                    endpoint["pos"],
                    endpoint["name"],
                    problem,
                    reading_id,
                )
            )
        host_counts = len({endpoint[0] for endpoint in statuses}), len(
            {endpoint[0] for endpoint in statuses if not endpoint[3]}
        )
        if host_counts[0] > 1 and not subnet.endswith("/32"):
            yield from (
                (network, subnet, *endpoint, *host_counts)
                for endpoint in statuses
                if endpoint[3]
            )
