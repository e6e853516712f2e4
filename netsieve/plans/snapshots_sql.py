"""DuckDB SQL equivalents of the exact-result ``snapshots`` jobs, using their default arguments."""

from netsieve.plans.common_sql import (
    CONFIGURED_INTERFACES,
    CONFIG_FILES,
    CURRENT_STATE,
    cidr_base,
    cidr_length,
    network_address,
    is_subnet_of,
    mask_length,
    number,
)

SNAPSHOT_STORE = f"""
WITH {CONFIG_FILES}
SELECT config_id, network, snapshot, uploaded_at, file_name, host,
    coalesce(length(text), 0) AS n_chars
FROM stored
"""

L3_ANALYSIS = f"""
WITH {CONFIGURED_INTERFACES},
policies(prefix, supernet) AS (VALUES ('Gig', '10.0.0.0/29'), ('Loop', '172.16.0.0/24'))
SELECT config_id, network, snapshot, host, interface, prefix, supernet, primary_network,
    {is_subnet_of("supernet")} AS in_supernet, admin_up AS is_up
FROM stored JOIN configured USING (config_id) JOIN policies ON starts_with(interface, prefix)
WHERE len(all_prefixes) <= 1 AND NOT (in_supernet AND is_up)
"""

SNAPSHOT_SCAN = f"""
WITH {CONFIG_FILES}
SELECT network, host, config_id, snapshot, file_name, n_files,
    CASE WHEN text <> '' THEN len(string_split(text, chr(10))) - ends_with(text, chr(10))::INT
        ELSE 0 END AS n_lines,
    CASE WHEN declared IS NULL THEN 'file_name' ELSE 'hostname' END AS named_by
FROM current_configs
"""

INTERFACE_PROPERTIES = f"""
WITH {CONFIGURED_INTERFACES}
SELECT config_id, host, configured.* EXCLUDE (config_id, base, length)
FROM files JOIN configured USING (config_id)
"""

_COMPARED = (
    "admin_up all_prefixes bandwidth description mtu primary_address speed".split()
)
_DIFFERING = ", ".join(
    f"CASE WHEN newer.{name} IS DISTINCT FROM older.{name} THEN '{name}' END"
    for name in _COMPARED
)

SNAPSHOT_DIFF = f"""
WITH {CONFIGURED_INTERFACES},
steps AS (
    SELECT network, snapshot,
        lag(snapshot) OVER (PARTITION BY network ORDER BY uploaded_at, snapshot)
            AS previous_snapshot
    FROM (SELECT DISTINCT network, snapshot, uploaded_at FROM stored)
    QUALIFY previous_snapshot IS NOT NULL
),
contents AS (
    SELECT network, snapshot AS taken, host, configured.*
    FROM (
        SELECT network, snapshot, host, max(config_id) AS config_id FROM stored GROUP BY ALL
    ) JOIN configured USING (config_id)
),
newer AS (SELECT * FROM steps JOIN contents USING (network) WHERE taken = snapshot),
older AS (SELECT * FROM steps JOIN contents USING (network) WHERE taken = previous_snapshot)
SELECT network, snapshot, previous_snapshot, host, interface,
    CASE WHEN older.taken IS NULL THEN 'added' WHEN newer.taken IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    list_filter([{_DIFFERING}], lambda it: it || older.taken || newer.taken IS NOT NULL)
        AS changed_fields
FROM newer FULL JOIN older USING (network, snapshot, previous_snapshot, host, interface)
WHERE change <> 'changed' OR len(changed_fields) > 0
"""

BASELINE_COMPLIANCE = f"""
WITH {CONFIG_FILES},
required(block, line) AS (VALUES
    ('', 'service sequence-numbers'), ('', 'no ip domain lookup'), ('', 'ip ssh version 2'),
    ('', 'ip scp server enable'),
    ('line vty 0 4', 'logging synchronous'), ('line vty 0 4', 'transport input ssh'),
    ('router ospf 1', 'passive-interface default'), ('router ospf 1', 'maximum-paths 16')
)
SELECT network, host, block, r.line
FROM current_configs c, required r
WHERE NOT EXISTS (
        SELECT 1 FROM lines l
        WHERE l.config_id = c.config_id AND words = string_split(r.line, ' ')
            AND CASE WHEN indented THEN head = string_split(block, ' ') ELSE block = '' END)
    AND (block <> 'router ospf 1'
        OR config_id IN (SELECT config_id FROM lines WHERE head = ['router', 'ospf', '1']))
"""

CONFIG_REFERENCE_CHECK = f"""
WITH {CONFIG_FILES},
mentions AS (
    SELECT config_id, indented, unnest(CASE
        WHEN NOT indented THEN CASE
            WHEN words[1] IN ('route-map', 'access-list') THEN [words[:2]]
            WHEN words[:2] = ['ip', 'access-list'] AND words[3] IN ('standard', 'extended')
                THEN [['access-list', words[4]]]
            WHEN words[:2] = ['key', 'chain'] THEN [['key-chain', words[3]]] END
        WHEN words[:-2] = ['ip', 'policy', 'route-map'] THEN [words[-2:]]
        WHEN words[1] = 'redistribute' AND words[-2] = 'route-map' THEN [words[-2:]]
        WHEN words[:2] = ['ip', 'access-group'] THEN [['access-list', words[3]]]
        WHEN words[1] = 'access-class' THEN [['access-list', words[2]]]
        WHEN words[:3] = ['match', 'ip', 'address'] AND words[4] <> 'prefix-list'
            THEN list_transform(words[4:], lambda word: ['access-list', word])
        WHEN words[:-2] = ['ip', 'ospf', 'authentication', 'key-chain'] THEN [words[-2:]]
    END) AS it
    FROM lines WHERE head IS NOT NULL
)
SELECT network, host, it[1] AS kind, it[2] AS name,
    CASE WHEN bool_and(indented) THEN 'undefined' ELSE 'unused' END AS problem,
    count(*) FILTER (indented) AS n_uses
FROM current_configs JOIN mentions USING (config_id) WHERE it[2] IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT indented) = 1
"""

STATIC_ROUTE_CHECK = f"""
WITH {CONFIGURED_INTERFACES},
routes AS (
    SELECT config_id, network, host, words[3] || '/' || {mask_length("words[4]")} AS destination,
        CASE WHEN NOT regexp_matches(words[5], '^[A-Za-z]') THEN words[5]
            WHEN {number("words[6]")} IS NOT NULL THEN words[6]
            WHEN regexp_matches(words[6], '^[0-9]') THEN words[7] END AS next_hop,
        {number("next_hop")} AS hop
    FROM current_configs JOIN lines USING (config_id)
    WHERE NOT indented AND words[:2] = ['ip', 'route'] AND {number("words[3]")} IS NOT NULL
        AND destination IS NOT NULL AND hop IS NOT NULL
),
connected AS (
    SELECT config_id, admin_up, {cidr_base("prefix")} AS base, {cidr_length("prefix")} AS length
    FROM (SELECT config_id, admin_up, unnest(all_prefixes) AS prefix FROM configured)
)
SELECT network, host, destination, next_hop,
    CASE WHEN count(base) = 0 THEN 'not_connected' ELSE 'shut_down' END AS problem
FROM routes r LEFT JOIN connected c
    ON c.config_id = r.config_id AND base = {network_address("hop", "length")}
GROUP BY ALL HAVING count(*) FILTER (admin_up) = 0
"""

_SETTINGS = "[primary_address, mtu::TEXT, admin_up::TEXT, description]"

LIVE_STATE_DRIFT = f"""
WITH {CONFIGURED_INTERFACES}, {CURRENT_STATE},
paired AS (
    SELECT * FROM (
        SELECT network, host, interface, {_SETTINGS} AS wanted
        FROM current_configs JOIN configured USING (config_id)
    ) FULL JOIN (
        SELECT network, host, interface, {_SETTINGS} AS found FROM state
    ) USING (network, host, interface)
),
compared AS (
    SELECT network, host, interface,
        unnest(['primary_address', 'mtu', 'admin_up', 'description']) AS field,
        unnest(wanted) AS configured, unnest(found) AS reported
    FROM paired WHERE wanted IS NOT NULL AND found IS NOT NULL
    UNION ALL
    SELECT network, host, interface, 'presence', if(wanted IS NULL, 'absent', 'present'),
        if(found IS NULL, 'absent', 'present')
    FROM paired
)
SELECT * FROM compared SEMI JOIN current_configs USING (network, host)
    SEMI JOIN state USING (network, host)
WHERE configured IS DISTINCT FROM reported
"""

FREQUENT_CONFIG_LINES = f"""
WITH {CONFIG_FILES}
SELECT array_to_string(words, ' ') AS line, count(DISTINCT config_id) AS n_configs
FROM current_configs JOIN lines USING (config_id)
WHERE NOT starts_with(words[1], '!') AND words[1] NOT IN ('username', 'key-string')
GROUP BY words HAVING n_configs * 50 >= (SELECT count(*) FROM current_configs)
"""
