"""What a task does with one graph that has been counted and found small."""

import heapq
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterator

Membership = tuple[str, Hashable | None]

# A vertex is its kind and its name, since a host and a segment may be named alike.
_HOST, _SEGMENT = range(2)

_MAX_COST = 2**63 - 1


def _find_root(parents: dict, vertex: Hashable) -> Hashable:
    while (parent := parents.get(vertex, vertex)) != vertex:
        parents[vertex] = vertex = parents.get(parent, parent)
    return vertex


def merge_edges(edges: list[tuple]) -> Iterator[tuple]:
    """Union-find over (u, v, *rest): each vertex but the least, that least, and one edge's rest."""
    parents, merged_by = {}, {}
    for u, v, *rest in edges:
        keeper, absorbed = sorted((_find_root(parents, u), _find_root(parents, v)))
        if keeper != absorbed:
            parents[absorbed], merged_by[absorbed] = keeper, rest
    return (
        (vertex, _find_root(parents, vertex), *rest)
        for vertex, rest in merged_by.items()
    )


def islands(members: list[Membership]) -> Iterator[tuple[str, str]]:
    """Each host with the least host that it can reach."""
    first_on = {}
    edges = [
        (host, first_on.setdefault(on, host)) for host, on in members if on is not None
    ]
    least = dict(merge_edges(edges))
    return ((host, least.get(host, host)) for host in {host for host, _ in members})


def split_pieces(
    members: list[Membership], at_hosts: bool
) -> Iterator[tuple[str, int, int]]:
    """(name, hosts in piece, hosts in island) per subtree that hangs on one host, or one segment.

    This is the low-point search for cut vertices, on the graph of hosts and their segments.
    """
    neighbours = defaultdict(list)
    for host, segment in members:
        neighbours[_HOST, host].append((_SEGMENT, segment))
        neighbours[_SEGMENT, segment].append((_HOST, host))
    # Per vertex: when it was entered, the earliest entry that its subtree reaches, and its hosts.
    entered, low, n_hosts = {}, {}, {}

    def enter(vertex: tuple) -> tuple:
        entered[vertex] = low[vertex] = len(entered)
        n_hosts[vertex] = int(vertex[0] == _HOST)
        return vertex, iter(neighbours[vertex])

    wanted_kind = _HOST if at_hosts else _SEGMENT
    for start in neighbours:
        if start in entered:
            continue
        pieces, stack = [], [enter(start)]
        while stack:
            vertex, unseen = stack[-1]
            other = next(unseen, None)
            if other in entered:
                low[vertex] = min(low[vertex], entered[other])
            elif other is not None:
                stack.append(enter(other))
            else:
                stack.pop()
                if stack:
                    parent = kind, name = stack[-1][0]
                    low[parent] = min(low[parent], low[vertex])
                    n_hosts[parent] += n_hosts[vertex]
                    if kind == wanted_kind and low[vertex] >= entered[parent]:
                        pieces.append((name, n_hosts[vertex]))
        yield from ((name, size, n_hosts[start]) for name, size in pieces)


def shortest_paths(arcs: list[tuple]) -> Iterator[tuple]:
    """Dijkstra over (source, target, cost, hops), starting with the arcs whose source is null."""
    leaving = defaultdict(list)
    for source, target, cost, hops in arcs:
        leaving[source].append((cost, hops, target))
    reached, queue = set(), sorted(leaving[None])
    while queue:
        total, steps, vertex = heapq.heappop(queue)
        if vertex not in reached and total <= _MAX_COST:
            reached.add(vertex)
            yield vertex, total, steps
            for cost, hops, target in leaving[vertex]:
                heapq.heappush(queue, (total + cost, steps + hops, target))


def least_costs(
    ports: list[tuple[str, str | None, int | None]],
) -> Iterator[tuple[str, int, int]]:
    """Each host's cost and hops over (host, segment, cost), from the host whose segment is null."""
    arcs = []
    for host, segment, cost in ports:
        if segment is None:
            arcs.append((None, (_HOST, host), 0, 0))
        else:
            arcs.append(((_HOST, host), (_SEGMENT, segment), cost, 1))
            arcs.append(((_SEGMENT, segment), (_HOST, host), 0, 0))
    return (
        (name, *path) for (kind, name), *path in shortest_paths(arcs) if kind == _HOST
    )


def least_free_colours(members: list[tuple]) -> Iterator[tuple]:
    """Give each host of (host, turn, segment, null) the least colour that its segments do not use.

    Hosts choose by turn and then by name. Rows (null, null, segment, edge) tell the colours in use
    already: runs of them start at one edge and end before the next.
    """
    segments_of = defaultdict(list)
    edges_of = defaultdict(list)

    def toggle(edges: list[int], edge: int) -> None:
        place = bisect_left(edges, edge)
        is_there = edges[place : place + 1] == [edge]
        edges[place : place + is_there] = [] if is_there else [edge]

    def next_free(edges: list[int], colour: int) -> int:
        place = bisect_right(edges, colour)
        return edges[place] if place % 2 else colour

    for host, turn, segment, edge in members:
        if host is None:
            toggle(edges_of[segment], edge)
        else:
            segments_of[*turn, host].append(edges_of[segment])
    for (*_, host), segments in sorted(segments_of.items()):
        colour = 1
        while (free := max(next_free(edges, colour) for edges in segments)) > colour:
            colour = free
        for edges in segments:
            toggle(edges, colour)
            toggle(edges, colour + 1)
        yield host, colour
