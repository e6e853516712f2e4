"""DuckDB SQL equivalents of the ``designs`` jobs, using their default arguments."""

from netsieve.plans.common_sql import (
    cidr,
    to_dotted_quad,
    unnest_cte,
    network_address,
    id_to_number,
    is_private,
    mask_length,
    number,
)

_DESIGNED = f"""{unnest_cte("listed", "interfaces")}, {unnest_cte("nets", "ospf.nets")},
{unnest_cte("talking", "ospf.no_passives")}, {unnest_cte("chains", "keychains")},
designed AS (
    SELECT *, {cidr(network_address("address", "length"), "length")} AS subnet
    FROM (
        SELECT *, {number("it.ipv4")} AS address, {mask_length("it.mask")} AS length,
            {id_to_number("it.ospf_config.area")} AS own_area
        FROM listed)
),
chain_keys AS (
    SELECT network, host, pos AS chain_pos, it.chainname, unnest(it.keys) AS entry,
        (generate_subscripts(it.keys, 1) - 1)::INT AS key_pos
    FROM chains
)"""

_PORTS = f"""{_DESIGNED},
net_areas AS (
    SELECT host, it.ip, arg_min({id_to_number("it.area")}, pos) AS net_area FROM nets GROUP BY ALL
),
ports AS (
    SELECT network, d.host, pos, it.name, subnet, {to_dotted_quad("coalesce(own_area, net_area)")} AS area,
        coalesce(lower(it.ospf_config.net_type), 'broadcast') AS net_type,
        coalesce(it.mtu, 1500) AS mtu,
        CASE WHEN it.ospf_config.cost >= 1 THEN it.ospf_config.cost ELSE 1 END AS cost,
        NOT EXISTS (
            SELECT 1 FROM talking t
            WHERE t.host = d.host AND replace(t.it.name, ' ', '') = replace(d.it.name, ' ', '')
        ) AS passive,
        it.ospf_config.key_chain
    FROM designed d LEFT JOIN net_areas n ON n.host = d.host AND ip = it.ipv4
    WHERE it.enabled AND subnet IS NOT NULL AND area IS NOT NULL
)"""

CHECK_PRIVATE_ADDRESS = f"""
WITH {_DESIGNED}
SELECT host, pos, it.name, it.ipv4,
    CASE WHEN address IS NULL THEN 'malformed' ELSE 'not_private' END AS reason
FROM designed WHERE it.ipv4 IS NOT NULL AND (address IS NULL OR NOT {is_private("it.ipv4")})
"""

DESCRIPTION_PEER_CHECK = f"""
WITH {_DESIGNED},
claims AS (
    SELECT *, list_filter(string_split(it.description, ' '), lambda word: word <> '') AS words,
        words[3] AS peer
    FROM designed WHERE len(words) = 3 AND words[:2] = ['link', 'to']
)
SELECT host, pos, peer, subnet,
    CASE WHEN peer = host THEN 'self'
        WHEN NOT EXISTS (
            SELECT 1 FROM device_intent p WHERE p.network = c.network AND p.host = c.peer
        ) THEN 'unknown_peer'
        WHEN subnet IS NULL THEN 'no_address'
        WHEN EXISTS (
            SELECT 1 FROM designed p WHERE p.host = c.peer AND p.subnet = c.subnet
        ) THEN 'confirmed'
        ELSE 'not_shared' END AS status
FROM claims c
"""

UNDEFINED_KEY_CHAINS = f"""
WITH {_DESIGNED},
uses AS (SELECT host, pos, it.name, it.ospf_config.key_chain FROM designed)
SELECT *,
    CASE WHEN EXISTS (SELECT 1 FROM chains c WHERE c.host = u.host AND c.it.chainname = key_chain)
        THEN 'no_keys' ELSE 'undefined' END AS problem
FROM uses u
WHERE key_chain IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM chain_keys k
    WHERE k.host = u.host AND chainname = key_chain
        AND entry.keyid IS NOT NULL AND entry.key_string IS NOT NULL)
"""

KEY_HYGIENE = f"""
WITH {_DESIGNED},
judged AS (
    SELECT *, [
        CASE WHEN lower(entry.crypto_algorithm) IN ('md5', 'hmac-sha-1') THEN 'weak_algorithm' END,
        CASE WHEN count(entry.keyid) OVER (PARTITION BY host, chain_pos, entry.keyid) > 1
            THEN 'duplicate_id' END,
        CASE WHEN count(entry.key_string) OVER (PARTITION BY host, chain_pos, entry.key_string) > 1
            THEN 'repeated_secret' END,
        CASE WHEN count(DISTINCT chainname) OVER (PARTITION BY network, entry.key_string) > 1
            AND entry.key_string IS NOT NULL THEN 'shared_secret' END
    ] AS problems
    FROM chain_keys
)
SELECT * FROM (
    SELECT host, chain_pos, key_pos, unnest(problems) AS problem, chainname, entry.keyid
    FROM judged)
WHERE problem IS NOT NULL
"""

OSPF_INTERFACES = f"WITH {_PORTS} SELECT * FROM ports"

OSPF_SEGMENT_MISMATCHES = f"""
WITH {_PORTS}
SELECT network, subnet, attribute, list_sort(list(DISTINCT setting)) AS found,
    count(DISTINCT host) AS n_hosts
FROM (
    SELECT *, unnest(['area', 'mtu', 'net_type', 'passive', 'authenticated']) AS attribute,
        unnest([area, mtu::TEXT, net_type, passive::TEXT, (key_chain IS NOT NULL)::TEXT]) AS setting
    FROM ports WHERE subnet NOT LIKE '%/32')
GROUP BY network, subnet, attribute HAVING n_hosts > 1 AND len(found) > 1
"""

OSPF_KEY_MISMATCHES = f"""
WITH {_PORTS},
signing AS (SELECT * FROM ports WHERE NOT passive AND key_chain NOTNULL AND subnet NOT LIKE '%/32'),
holders AS (
    SELECT s.network, subnet, count(DISTINCT s.host) AS n_holders
    FROM signing s JOIN chain_keys k ON k.host = s.host AND chainname = key_chain
    WHERE entry.keyid IS NOT NULL AND entry.key_string IS NOT NULL
    GROUP BY s.network, subnet, entry.keyid, entry.key_string, lower(entry.crypto_algorithm)
)
SELECT network, subnet, count(DISTINCT host) AS n_hosts, coalesce(max(n_holders), 0) AS n_agreeing
FROM signing LEFT JOIN holders USING (network, subnet)
GROUP BY network, subnet HAVING n_hosts > 1 AND n_agreeing < n_hosts
"""

OSPF_AREA_CONFLICTS = f"""
WITH {_DESIGNED},
entries AS (SELECT host, pos AS net_pos, it.ip, {id_to_number("it.area")} AS area FROM nets)
SELECT host, pos, net_pos, it.name, it.ipv4, {to_dotted_quad("own_area")} AS interface_area,
    {to_dotted_quad("area")} AS net_area
FROM designed JOIN entries USING (host) WHERE ip = it.ipv4 AND own_area <> area
"""

OSPF_DANGLING_REFERENCES = f"""
WITH {_DESIGNED},
entries AS (
    SELECT host, 'no_passive' AS kind, pos, it.name AS target FROM talking
    UNION ALL
    SELECT host, 'net', pos, it.ip FROM nets
)
SELECT e.host, kind, e.pos, target,
    CASE WHEN count(d.pos) = 0 THEN 'missing' ELSE 'disabled' END AS problem
FROM entries e LEFT JOIN designed d ON d.host = e.host AND CASE kind
    WHEN 'net' THEN it.ipv4 = target ELSE replace(it.name, ' ', '') = replace(target, ' ', '') END
WHERE target IS NOT NULL
GROUP BY ALL HAVING count(d.pos) = count(*) FILTER (NOT it.enabled)
"""

DUPLICATE_ROUTER_IDS = f"""
SELECT network, host, {to_dotted_quad("id")} AS rid, count(*) OVER same AS n_hosts,
    min(host) OVER same AS first_host
FROM (SELECT *, {id_to_number("ospf.rid")} AS id FROM device_intent) WHERE id IS NOT NULL
WINDOW same AS (PARTITION BY network, id)
QUALIFY n_hosts > 1
"""
