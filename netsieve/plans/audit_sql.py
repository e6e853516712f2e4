"""DuckDB reference queries for the ``audit`` jobs, with default arguments."""

from netsieve.plans.common_sql import (
    CURRENT_STATE,
    INTERFACE_TYPE,
    IN_LOOPBACK_SUPERNET,
    IS_PUBLIC,
    READINGS,
    VALID_POLICIES,
    is_subnet_of,
)
from netsieve.plans.inventory_sql import GROUP_MEMBERS

L3_DESIGN_CHECK = f"""
WITH {CURRENT_STATE}
SELECT network, host, interface, reading_id, primary_network,
    {IN_LOOPBACK_SUPERNET} AS in_supernet, is_up
FROM state
WHERE starts_with(interface, 'Loopback') AND n_prefixes <= 1 AND NOT (in_supernet AND is_up)
"""

INTERFACE_CONDITIONS = f"""
WITH {CURRENT_STATE}
SELECT network, host, interface, starts_with(interface, 'Loopback') AS has_prefix, is_up,
    {IN_LOOPBACK_SUPERNET} AS in_supernet, coalesce(mtu = 1500, false) AS has_mtu,
    n_prefixes <= 1 AS has_single_prefix, {IS_PUBLIC} AS has_public_address
FROM state
"""

AUDIT_POLICIES = f"""
WITH {CURRENT_STATE}, {VALID_POLICIES}
SELECT policy_id, network, host, interface, primary_network,
    {is_subnet_of("supernet")} AS in_supernet, is_up
FROM state JOIN policies ON starts_with(interface, prefix)
WHERE n_prefixes <= 1 AND NOT (in_supernet AND is_up)
"""

GROUP_POLICY_AUDIT = f"""
SELECT * FROM ({AUDIT_POLICIES})
WHERE lower(host) IN (SELECT lower(host) FROM ({GROUP_MEMBERS}) WHERE group_name = 'managed')
"""

SELECT_INTERFACES = f"""
WITH {CURRENT_STATE}
SELECT network, host, interface, active, mtu, primary_address, description
FROM state
WHERE regexp_full_match(host, '.*[-_]r[0-9]+', 'i')
    AND regexp_full_match(interface, '(loopback|tunnel)[0-9]+', 'i')
"""

MTU_AUDIT = f"""
WITH {CURRENT_STATE}
SELECT network, host, {INTERFACE_TYPE} AS interface_type,
    count(*) FILTER (mtu = 1500) AS n_equal,
    count(*) FILTER (mtu <> 1500) AS n_different,
    count(*) FILTER (mtu IS NULL) AS n_unknown,
    coalesce(list_sort(list(DISTINCT mtu) FILTER (mtu <> 1500)), []) AS other_mtus
FROM state WHERE is_up GROUP BY ALL
"""

MULTI_PREFIX_INTERFACES = f"""
WITH {CURRENT_STATE}
SELECT network, host, interface, primary_address, n_prefixes,
    list_sort(list_distinct(
        list_filter(all_prefixes, lambda it: it IS DISTINCT FROM primary_address))) AS secondaries,
    is_up
FROM state WHERE n_prefixes > 1
"""

PUBLIC_IPV4_INTERFACES = f"""
WITH {CURRENT_STATE}
SELECT state.network, host, interface, split_part(primary_address, '/', 1) AS address,
    device_role, site
FROM state LEFT JOIN inventory_hosts USING (host) WHERE {IS_PUBLIC}
"""

ONE_PUBLIC_IPV4 = f"""
WITH {CURRENT_STATE}
SELECT network, host, count(*) AS n_interfaces, count(*) FILTER (is_public) AS n_public,
    n_public = 1 AS exactly_one,
    CASE WHEN n_public = 1 THEN min(interface) FILTER (is_public) END AS public_interface,
    CASE WHEN n_public = 1 THEN min(primary_address) FILTER (is_public) END AS public_address
FROM (SELECT *, {IS_PUBLIC} AS is_public FROM state) GROUP BY network, host
"""

CAPACITY_ROLLUP = f"""
WITH {CURRENT_STATE}
SELECT device_role, interface_type, count(*) AS n_interfaces, count(DISTINCT host) AS n_hosts,
    count(*) FILTER (is_up) AS n_up,
    coalesce(sum(bandwidth) FILTER (is_up AND isfinite(bandwidth) AND bandwidth >= 0), 0)
        AS up_bandwidth
FROM (
    SELECT host, is_up, bandwidth, coalesce(device_role, 'unknown') AS device_role,
        {INTERFACE_TYPE} AS interface_type
    FROM state LEFT JOIN inventory_hosts USING (host))
GROUP BY CUBE (device_role, interface_type)
"""


def _state_runs_cte(state_expr: str) -> str:
    return f"""{READINGS},
    marked AS (
        SELECT *, {state_expr} AS state, {state_expr} IS DISTINCT FROM lag({state_expr}) OVER in_order AS starts
        FROM readings
        WINDOW in_order AS (PARTITION BY network, host, interface ORDER BY polled_at, reading_id)
    ),
    runs AS (
        SELECT network, host, interface, run, state, min(polled_at) AS since,
            lead(min(polled_at)) OVER (PARTITION BY network, host, interface ORDER BY run) AS ended,
            count(*) AS n_readings
        FROM (
            SELECT *, count(*) FILTER (starts) OVER (
                PARTITION BY network, host, interface ORDER BY polled_at, reading_id) AS run
            FROM marked)
        GROUP BY network, host, interface, run, state
    )"""


OFFENDER_EPISODES = f"""
WITH {_state_runs_cte(f"(n_prefixes <= 1 AND NOT (is_up AND {IN_LOOPBACK_SUPERNET}))")}
SELECT network, host, interface,
    row_number() OVER (PARTITION BY network, host, interface ORDER BY run) AS episode_no,
    since AS opened_at, ended AS closed_at, n_readings
FROM runs WHERE state AND starts_with(interface, 'Loopback')
"""

INTERFACE_HISTORY = f"""
WITH {_state_runs_cte("struct_pack(admin_up, primary_address, mtu, description)")}
SELECT network, host, interface, run AS version, since AS valid_from, ended AS valid_to,
    state.admin_up, state.primary_address, state.mtu, state.description, n_readings
FROM runs
"""

INTERFACE_AVAILABILITY = f"""
WITH {_state_runs_cte("(CASE WHEN is_up THEN 'up' WHEN is_down THEN 'down' ELSE 'other' END)")},
spans AS (
    SELECT *,
        epoch_us(coalesce(ended, (SELECT max(polled_at) FROM readings))) - epoch_us(since) AS micros
    FROM runs
)
SELECT network, host, interface,
    coalesce(sum(micros) FILTER (state = 'up') // 1000000, 0)::BIGINT AS up_seconds,
    coalesce(sum(micros) FILTER (state = 'down') // 1000000, 0)::BIGINT AS down_seconds,
    count(*) FILTER (state = 'down') AS n_outages,
    coalesce(max(micros) FILTER (state = 'down') // 1000000, 0) AS longest_outage_seconds,
    coalesce(sum(micros) FILTER (state = 'up'), 0)
        / nullif(sum(micros) FILTER (state <> 'other'), 0) AS availability
FROM spans GROUP BY ALL
"""
