"""DuckDB SQL queries for the final results of the streaming jobs in ``changes``."""

from netsieve.plans.common_sql import CONFIG_FILES

STREAM_CONFIG_CHANGES = f"""
WITH {CONFIG_FILES},
contents AS (
    SELECT network, host, uploaded_at, config_id,
        coalesce(list(rtrim(line, ' ') ORDER BY pos)
            FILTER (len(words) > 0 AND NOT starts_with(line, '!')), []) AS content
    FROM files LEFT JOIN lines USING (config_id) GROUP BY ALL
),
compared AS (
    SELECT *, row_number() OVER in_order AS place, content <> lag(content) OVER in_order AS changed
    FROM contents WINDOW in_order AS (PARTITION BY network, host ORDER BY uploaded_at, config_id)
)
SELECT network, host, count(*) AS n_files, count(DISTINCT content) AS n_versions,
    count(*) FILTER (changed) AS n_changes, max(uploaded_at) FILTER (changed) AS last_changed_at,
    arg_max(config_id, place) AS last_config_id
FROM compared GROUP BY ALL
"""

STREAM_CHANGE_OUTAGES = """
SELECT DISTINCT submission_id, reading_id, host, section, interface,
    (epoch_us(polled_at) - epoch_us(submitted_at)) // 1000000 AS lag_seconds
FROM section_docs JOIN interface_readings USING (host)
WHERE admin_up AND NOT active AND epoch_us(polled_at) - epoch_us(submitted_at) BETWEEN 0 AND 1800e6
"""
