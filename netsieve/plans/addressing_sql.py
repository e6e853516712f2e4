"""DuckDB reference queries for the non-approximate ``addressing`` jobs, with default arguments."""

from netsieve.plans.common_sql import (
    CURRENT_STATE,
    IN_LOOPBACK_SUPERNET,
    block_size,
    cidr,
    cidr_address,
    cidr_base,
    cidr_length,
    to_dotted_quad,
    mask_length,
    number,
)

_HELD = f"""{CURRENT_STATE},
held AS (
    SELECT network, host, interface, is_up, {cidr_address("prefix")} AS address,
        {cidr_base("prefix")} AS base, {cidr_length("prefix")} AS length
    FROM (SELECT network, host, interface, is_up, unnest(all_prefixes) AS prefix FROM state)
    WHERE length IS NOT NULL
)"""

_SUBNETS = f"""{CURRENT_STATE},
subnets AS (
    SELECT network, base, length, base + {block_size("length")} AS beyond,
        {cidr("base", "length")} AS subnet, count(*) AS n_interfaces
    FROM state WHERE length IS NOT NULL GROUP BY ALL
)"""

DUPLICATE_ADDRESSES = f"""
WITH {_HELD}
SELECT network, {to_dotted_quad("holders.address")} AS address, host, interface,
    count(*) OVER same AS n_interfaces, count(DISTINCT host) OVER same AS n_hosts,
    count(*) FILTER (is_up) OVER same AS n_up
FROM (SELECT DISTINCT network, host, interface, is_up, address FROM held) holders
WINDOW same AS (PARTITION BY network, holders.address)
QUALIFY n_interfaces > 1
"""

SUBNET_OVERLAPS = f"""
WITH {_SUBNETS}
SELECT small.network, small.subnet, arg_max(wide.subnet, wide.length) AS parent,
    count(*) AS n_enclosing, small.n_interfaces,
    arg_max(wide.n_interfaces, wide.length) AS n_parent_interfaces
FROM subnets small JOIN subnets wide ON small.network = wide.network
    AND wide.length < small.length AND wide.base <= small.base AND small.beyond <= wide.beyond
GROUP BY ALL
"""

SUPERNET_UTILIZATION = f"""
WITH {_SUBNETS},
supernets AS (
    SELECT DISTINCT supernet, {cidr_base("supernet")} AS start,
        {block_size(cidr_length("supernet"))} AS size
    FROM address_policies WHERE {cidr_base("supernet")} = {cidr_address("supernet")}
),
inside AS (
    SELECT network, supernet, base, beyond, max(beyond) OVER (
        PARTITION BY network, supernet ORDER BY base, length
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM subnets JOIN supernets ON base >= start AND beyond <= start + size
)
SELECT network, supernet, count(base) AS n_subnets,
    sum(greatest(beyond - greatest(base, reached), 0))::BIGINT AS n_used,
    n_used / size AS used_share
FROM (SELECT DISTINCT network, supernet, size FROM state, supernets)
    LEFT JOIN inside USING (network, supernet)
GROUP BY network, supernet, size
"""

_UNUSED = f"""{_HELD},
unused AS (
    SELECT network, unnest(range({number("'172.16.0.0'")}, {number("'172.17.0.0'")})) AS address
    FROM (SELECT DISTINCT network FROM state)
    EXCEPT
    SELECT network, unnest(range(base, base + {block_size("length")}))
    FROM (SELECT DISTINCT network, base, length FROM held WHERE {IN_LOOPBACK_SUPERNET})
)"""

FREE_ADDRESS_RANGES = f"""
WITH {_UNUSED}
SELECT network, {to_dotted_quad("min(address)")} AS first_address,
    {to_dotted_quad("max(address)")} AS last_address, count(*) AS n_addresses
FROM (
    SELECT *, address - row_number() OVER (PARTITION BY network ORDER BY address) AS run
    FROM unused)
GROUP BY network, run
"""

LOOPBACK_RENUMBERING = f"""
WITH {_UNUSED},
claims AS (
    SELECT network, unnest(list_concat(all_prefixes, [primary_address, primary_network])) AS prefix
    FROM state
    UNION
    SELECT network, it.ipv4 || '/' || coalesce({mask_length("it.mask")}, 32)
    FROM (SELECT network, unnest(interfaces) AS it FROM device_intent)
),
assignable AS (
    SELECT * FROM unused WHERE address % 65536 NOT IN (0, 65535)
    EXCEPT
    SELECT network, {number("split_part(prefix, '/', 1)")} FROM claims
    EXCEPT
    SELECT network, unnest(range(base, base + {block_size("length")}))
    FROM (SELECT *, {cidr_base("prefix")} AS base, {cidr_length("prefix")} AS length FROM claims)
    WHERE {IN_LOOPBACK_SUPERNET}
)
SELECT network, host, interface, primary_network, {to_dotted_quad("address")} || '/32' AS proposed_address
FROM (
    SELECT *, row_number() OVER (PARTITION BY network ORDER BY host, interface) AS turn FROM state
    WHERE starts_with(interface, 'Loopback') AND n_prefixes <= 1 AND NOT {IN_LOOPBACK_SUPERNET}
) LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY network ORDER BY address) AS turn FROM assignable
) USING (network, turn)
"""

MANAGEMENT_SUBNET_LOOKUP = f"""
WITH {_HELD},
managed AS (
    SELECT host, hostname, network, {number("hostname")} AS wanted
    FROM inventory_hosts WHERE wanted IS NOT NULL
)
SELECT managed.host, hostname, arg_max({cidr("base", "length")}, length) AS subnet,
    CASE WHEN bool_or(address = wanted AND held.host = managed.host) THEN 'own'
        WHEN bool_or(address = wanted) THEN 'other_host'
        WHEN count(length) > 0 THEN 'unassigned' ELSE 'no_subnet' END AS status
FROM managed LEFT JOIN held
    ON held.network = managed.network AND wanted >= base AND wanted < base + {block_size("length")}
GROUP BY ALL
"""
