"""DuckDB SQL queries for the final results of the streaming jobs in ``readings``."""

from netsieve.plans.common_sql import (
    CURRENT_STATE,
    READINGS,
    VALID_POLICIES,
    is_subnet_of,
)

_IS_TIMELY = "epoch_us(received_at) - epoch_us(polled_at) <= 86400e6"

STREAM_INTERFACE_STATE = f"""
WITH {CURRENT_STATE}
SELECT network, host, interface, reading_id, polled_at, active, admin_up, primary_address, mtu,
    first_polled_at, last_up_at
FROM state JOIN (
    SELECT network, host, interface, min(polled_at) AS first_polled_at,
        max(polled_at) FILTER (is_up) AS last_up_at
    FROM readings GROUP BY ALL
) USING (network, host, interface)
"""

STREAM_POLICY_AUDIT = f"""
WITH {READINGS}, {VALID_POLICIES},
checked AS (
    SELECT *, n_prefixes <= 1 AND NOT (is_up AND {is_subnet_of("supernet")}) AS offends
    FROM readings JOIN policies ON starts_with(interface, prefix) WHERE {_IS_TIMELY}
)
SELECT make_timestamp(epoch_us(polled_at))::DATE AS day, network, policy_id, count(*) AS n_checked,
    count(*) FILTER (offends) AS n_offending, count(*) FILTER (offends AND NOT is_up) AS n_not_up
FROM checked GROUP BY ALL
"""

STREAM_LINK_FLAPS = f"""
WITH {READINGS},
paused AS (
    SELECT *, epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER (
        PARTITION BY network, host, interface ORDER BY polled_at) AS pause
    FROM readings WHERE is_down AND {_IS_TIMELY}
)
SELECT network, host, interface, min(polled_at) AS started_at, max(polled_at) AS ended_at,
    count(*) AS n_down
FROM (
    SELECT *, count(*) FILTER (pause > 1200e6) OVER (
        PARTITION BY network, host, interface ORDER BY polled_at) AS burst
    FROM paused)
GROUP BY network, host, interface, burst HAVING n_down >= 3
"""
