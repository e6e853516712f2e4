"""DuckDB SQL equivalents of the ``inventory`` jobs that do not parse YAML."""

from netsieve.plans.common_sql import CONFIG_FILES

# All acyclic paths from each host through its ancestor groups. Ordered by list positions, the
# first path to a group is the one a depth-first search would take.
ROUTES = """
links AS (
    SELECT group_name, unnest(parents) AS parent, generate_subscripts(parents, 1) AS pos
    FROM inventory_groups
),
routes AS (
    SELECT host, group_name, [pos] AS positions, [group_name] AS visited
    FROM (
        SELECT host, unnest(group_names) AS group_name, generate_subscripts(group_names, 1) AS pos
        FROM inventory_hosts)
    UNION ALL
    SELECT host, parent, positions || [pos], visited || [parent]
    FROM routes JOIN links USING (group_name) WHERE NOT list_contains(visited, parent)
)"""

EFFECTIVE_VARS = f"""{ROUTES},
layers AS (
    SELECT host, [0] AS positions, NULL AS source_group, vars FROM inventory_hosts
    UNION ALL
    SELECT host, positions, group_name, vars FROM routes JOIN inventory_groups USING (group_name)
    UNION ALL
    SELECT host, NULL, 'defaults', (SELECT vars FROM inventory_groups WHERE group_name = 'defaults')
    FROM inventory_hosts
),
effective AS (
    SELECT host, it.key AS var_name, it.value AS var_value, source_group
    FROM (SELECT *, unnest(map_entries(vars)) AS it FROM layers) WHERE it.value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host, it.key ORDER BY positions NULLS LAST) = 1
)"""

RESOLVE_INVENTORY = f"WITH RECURSIVE {EFFECTIVE_VARS} SELECT * FROM effective"

GROUP_MEMBERS = f"""
WITH RECURSIVE {ROUTES}
SELECT group_name, host, min(len(positions)) AS depth
FROM routes JOIN inventory_groups USING (group_name) GROUP BY ALL
"""

INVENTORY_COVERAGE = f"""
WITH {CONFIG_FILES},
polled AS (SELECT host, max(polled_at) AS last_polled_at FROM interface_readings GROUP BY host),
flags AS (
    SELECT host, i.host IS NOT NULL AS in_inventory, d.host IS NOT NULL AS has_design,
        c.host IS NOT NULL AS has_config, last_polled_at
    FROM inventory_hosts i FULL JOIN device_intent d USING (host)
        FULL JOIN (SELECT DISTINCT host FROM current_configs) c USING (host)
        FULL JOIN polled USING (host)
)
SELECT *, CASE WHEN NOT in_inventory THEN 'unmanaged'
    WHEN has_design AND has_config AND last_polled_at IS NOT NULL THEN 'complete'
    ELSE 'incomplete' END AS status
FROM flags
"""
