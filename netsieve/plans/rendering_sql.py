"""DuckDB SQL equivalents of the non-YAML ``rendering`` jobs, using their default arguments."""

from netsieve.plans.common_sql import (
    CONFIGURED_INTERFACES,
    CONFIG_FILES,
    IN_LOOPBACK_SUPERNET,
    configured_interfaces_cte,
    unnest_cte,
    mask_length,
    number,
    text_lines_cte,
)
from netsieve.plans.inventory_sql import EFFECTIVE_VARS

_INTERFACE_LINES = """flatten(list_transform(interfaces,
    lambda it: CASE WHEN it.name IS NOT NULL THEN [
    'interface ' || it.name, ' description ' || it.description,
    ' ip address ' || it.ipv4 || ' ' || it.mask, ' mtu ' || it.mtu,
    CASE it.enabled WHEN true THEN ' no shutdown' WHEN false THEN ' shutdown' END,
    ' ip ospf 1 area ' || it.ospf_config.area, ' ip ospf network ' || it.ospf_config.net_type,
    ' ip ospf cost ' || it.ospf_config.cost, ' ip ospf priority ' || it.ospf_config.priority,
    ' ip ospf authentication key-chain ' || it.ospf_config.key_chain, '!'] END))"""

_OSPF_LINES = """CASE WHEN ospf IS NOT NULL THEN list_concat(
    ['router ospf 1', ' no shutdown',
        ' auto-cost reference-bandwidth ' || coalesce(ospf.ref_band, 10000),
        ' router-id ' || ospf.rid, ' ispf', ' maximum-paths 16', ' passive-interface default',
        CASE WHEN ospf.ttl_sec_all THEN ' ttl-security all-interfaces' END],
    list_transform(ospf.no_passives, lambda it: ' no passive-interface ' || it.name),
    list_transform(ospf.nets, lambda it: ' network ' || it.ip || ' 0.0.0.0 area ' || it.area)
) END"""

_KEYCHAIN_LINES = """CASE WHEN keychains IS NOT NULL THEN list_concat(['!'], flatten(
    list_transform(keychains, lambda it: CASE WHEN it.chainname IS NOT NULL THEN list_concat(
        ['key chain ' || it.chainname, ' description ' || it.description],
        flatten(list_transform(it.keys, lambda entry: CASE WHEN entry.keyid IS NOT NULL THEN [
            ' key ' || entry.keyid, '  key-string ' || entry.key_string,
            '    cryptographic-algorithm ' || entry.crypto_algorithm] END)),
        ['!']) END))) END"""


def _join_lines_sql(lines: str) -> str:
    trimmed = f"list_transform({lines}, lambda line: rtrim(line, ' '))"
    return f"coalesce(array_to_string({trimmed}, chr(10)), '')"


RENDER_INTERFACES = (
    f"SELECT host, {_join_lines_sql(_INTERFACE_LINES)} AS text FROM device_intent"
)

RENDER_OSPF = f"SELECT host, {_join_lines_sql(_OSPF_LINES)} AS text FROM device_intent"

RENDER_KEYCHAINS = (
    f"SELECT host, {_join_lines_sql(_KEYCHAIN_LINES)} AS text FROM device_intent"
)

RENDER_DEVICE_CONFIG = f"""
WITH RECURSIVE {EFFECTIVE_VARS}
SELECT host, concat_ws(chr(10), '!', 'hostname ' || host, '!',
    'service timestamps debug datetime msec localtime show-timezone year',
    'service timestamps log datetime msec localtime show-timezone year',
    'service sequence-numbers', '!', 'no ip domain lookup', '!',
    'ip domain name ' || nullif(var_value, ''), '!', '!',
    'crypto key generate rsa modulus 2048', '!', 'ip ssh version 2', '!',
    'ip scp server enable', '!',
    nullif({_join_lines_sql(_INTERFACE_LINES)}, ''), '!', nullif({_join_lines_sql(_OSPF_LINES)}, ''), '!',
    nullif({_join_lines_sql(_KEYCHAIN_LINES)}, ''), '!', '!', '!',
    'line con 0', ' logging synchronous', ' history size 100', 'line vty 0 4',
    ' logging synchronous', ' history size 100', ' transport input ssh', '!') AS config
FROM device_intent LEFT JOIN (SELECT * FROM effective WHERE var_name = 'domain') USING (host)
"""

_OFFENDS = f"""starts_with(interface, 'Loopback') AND len(all_prefixes) <= 1
    AND NOT (admin_up AND {IN_LOOPBACK_SUPERNET})"""

PREDEPLOY_AUDIT = f"""
WITH {CONFIGURED_INTERFACES}, {text_lines_cte("rendered", f"({RENDER_INTERFACES})", "host")},
{configured_interfaces_cte("planned", "rendered", "host")},
designed AS (SELECT host, interface, primary_network, {_OFFENDS} AS offends FROM planned),
running AS (
    SELECT host, interface, primary_network, {_OFFENDS} AS offends
    FROM device_intent JOIN current_configs USING (network, host) JOIN configured USING (config_id)
)
SELECT host, interface,
    CASE WHEN d.offends AND r.offends THEN 'remains' WHEN d.offends THEN 'introduced'
        ELSE 'cleared' END AS effect,
    d.primary_network AS designed_network, r.primary_network AS running_network
FROM designed d FULL JOIN running r USING (host, interface) WHERE d.offends OR r.offends
"""

_RENDERED = f"""(
    SELECT host, {_join_lines_sql(_INTERFACE_LINES)} || chr(10) || {_join_lines_sql(_OSPF_LINES)} AS text
    FROM device_intent)"""

REMEDIATION_LINES = f"""
WITH {CONFIG_FILES}, {text_lines_cte("rendered", _RENDERED, "host")},
devices AS (SELECT host, config_id FROM device_intent JOIN current_configs USING (network, host)),
sides AS (
    SELECT host, head, indented, words, 'add' AS action FROM devices JOIN rendered USING (host)
    UNION ALL
    SELECT host, head, indented, words, 'remove' FROM devices JOIN lines USING (config_id)
)
SELECT host,
    CASE head[1] WHEN 'router' THEN 'router ospf 1'
        ELSE 'interface ' || array_to_string(head[2:], '') END AS block,
    coalesce(CASE WHEN indented THEN array_to_string(words, ' ') END, '') AS line,
    min(action) AS action
FROM sides WHERE head = ['router', 'ospf', '1'] OR head[1] = 'interface' AND len(head) > 1
GROUP BY ALL HAVING count(DISTINCT sides.action) = 1
"""

INTENT_SNAPSHOT_DRIFT = f"""
WITH {CONFIGURED_INTERFACES},
devices AS (SELECT * FROM device_intent JOIN current_configs USING (network, host)),
{unnest_cte("listed", "interfaces", "devices")},
designed AS (
    SELECT host, replace(it.name, ' ', '') AS interface, [
        CASE WHEN {number("it.ipv4")} >= 0 THEN it.ipv4 || '/' || {mask_length("it.mask")} END,
        coalesce(it.mtu, 1500)::TEXT, coalesce(it.enabled, true)::TEXT,
        nullif(trim(it.description, ' '), '')] AS wanted
    FROM listed WHERE it.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host, interface ORDER BY pos) = 1
),
running AS (
    SELECT host, interface, [primary_address, mtu::TEXT, admin_up::TEXT, description] AS found
    FROM devices JOIN configured USING (config_id)
),
compared AS (
    SELECT host, interface, unnest(['primary_address', 'mtu', 'admin_up', 'description']) AS field,
        unnest(wanted) AS intended, unnest(found) AS actual
    FROM designed JOIN running USING (host, interface)
    UNION ALL
    SELECT host, interface, 'presence', if(wanted IS NULL, 'absent', 'present'),
        if(found IS NULL, 'absent', 'present')
    FROM designed FULL JOIN running USING (host, interface)
)
SELECT * FROM compared WHERE intended IS DISTINCT FROM actual
"""
