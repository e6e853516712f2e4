"""DuckDB SQL equivalents of ``topology`` jobs."""

from netsieve.plans.common_sql import CURRENT_STATE, cidr

_MEMBERS = f"""{CURRENT_STATE},
members AS (
    SELECT DISTINCT network, {cidr("base", "length")} AS subnet, host
    FROM state WHERE is_up AND length < 32
)"""

L3_SEGMENTS = f"""
WITH {_MEMBERS}
SELECT *, count(*) OVER (PARTITION BY network, subnet) AS n_hosts FROM members QUALIFY n_hosts > 1
"""

L3_LINKS = f"""
WITH {_MEMBERS}
SELECT network, a.host AS host_a, b.host AS host_b, count(*) AS n_subnets,
    min(subnet) AS first_subnet
FROM members a JOIN members b USING (network, subnet) WHERE a.host < b.host GROUP BY ALL
"""

TOPOLOGY_ISLANDS = f"""
WITH RECURSIVE {_MEMBERS},
steps AS MATERIALIZED (
    SELECT DISTINCT network, a.host, b.host AS next_host
    FROM members a JOIN members b USING (network, subnet)
),
reach AS (
    SELECT DISTINCT network, host AS origin, host FROM state
    UNION
    SELECT network, origin, next_host FROM reach JOIN steps USING (network, host)
    WHERE origin < next_host
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY network, island) AS island_size
    FROM (SELECT network, host, min(origin) AS island FROM reach GROUP BY ALL)
)
SELECT *, rank() OVER (PARTITION BY network ORDER BY island_size DESC, island) = 1 AS is_main
FROM sized
"""
