"""DuckDB SQL equivalents of the queries in `dewline.plans.sprinklers`."""

from dewline.plans.inputs_sql import LOG_CTES

_HUMIDITY_TRANSITION_CTES = f"""{LOG_CTES}, instants AS (
    SELECT sensor_id, ts, arg_max(value, id) AS value
    FROM typed WHERE type = 'humidity' GROUP BY ALL
), steps AS (
    SELECT *, lag(value) OVER w AS previous, lead(ts) OVER w AS until FROM instants
    WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)
)"""

_MANUAL_REQUEST_CTES = """
presses AS (
    SELECT DISTINCT request_id, r.ts, sensor_id, topic, r.command, 'manual' AS origin, session_id
    FROM manual_requests r JOIN status USING (sensor_id) WHERE r.command IN ('ON', 'OFF')
), permitted AS (
    SELECT presses.* FROM presses LEFT JOIN dashboard_sessions USING (session_id)
    WHERE types IS NULL OR list_contains(types, 'humidity')
)"""

_CONTROL_PASS_TEMPLATE = f"""
WITH {LOG_CTES}, {_MANUAL_REQUEST_CTES}, sent AS (
    SELECT sensor_id, 'auto' AS origin, topic, command FROM status WHERE command IS NOT NULL
    UNION ALL
    SELECT sensor_id, origin, topic, arg_max(command, (ts, request_id))
    FROM {{pending}} GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY origin))::INT AS step,
       origin = max(origin) OVER (PARTITION BY sensor_id) AS is_final
FROM sent
"""

SPRINKLER_SENSORS = "SELECT * FROM sensors WHERE type = 'humidity'"

COMMAND_TOPIC = f"WITH {LOG_CTES} SELECT sensor_id, topic FROM status"

SPRINKLER_STATUS = f"""
WITH {LOG_CTES}
SELECT sensor_id, latitude, longitude, value, printf('%.2f %%', value) AS value_text FROM status
"""

AUTO_COMMANDS = f"""
WITH {LOG_CTES} SELECT sensor_id, topic, command, 'auto' AS origin FROM status WHERE command IS NOT NULL
"""

UNATTENDED_VALVES = f"""
WITH {LOG_CTES}
SELECT sensor_id, topic, value, ts AS last_seen,
       date_diff('second', ts, TIMESTAMP '2025-06-08') AS silent_seconds
FROM status WHERE command = 'ON' AND silent_seconds > 1800
"""

MANUAL_COMMANDS = f"WITH {LOG_CTES}, {_MANUAL_REQUEST_CTES} SELECT * EXCLUDE (session_id) FROM permitted"

COMMAND_LOG = _CONTROL_PASS_TEMPLATE.format(pending="permitted")

COMMAND_OUTBOX = AUTO_COMMANDS

CONTROL_IRRIGATION = _CONTROL_PASS_TEMPLATE.format(pending="presses")

MEAN_HUMIDITY_COMMANDS = f"""
WITH {LOG_CTES}
SELECT sensor_id, topic, CASE WHEN avg(value) OVER () < 30 THEN 'ON' ELSE 'OFF' END AS command,
       avg(value) OVER () AS mean_humidity
FROM status QUALIFY mean_humidity IS NOT NULL
"""

SESSION_COMMAND_CONFLICTS = f"""
WITH {LOG_CTES}
SELECT sensor_id, value, count(*) FILTER (value < coalesce(threshold, 30)) AS n_on,
       count(*) FILTER (value >= coalesce(threshold, 30)) AS n_off
FROM status JOIN dashboard_sessions ON types IS NULL OR list_contains(types, 'humidity')
GROUP BY ALL HAVING n_on > 0 AND n_off > 0
"""

THRESHOLD_SWEEP = f"""
WITH {_HUMIDITY_TRANSITION_CTES}
SELECT t::INT AS threshold, count(*) FILTER (until IS NULL AND value < t) AS n_on,
       count(*) FILTER (until IS NULL AND value >= t) AS n_off,
       count(*) FILTER ((value < t) <> (previous < t)) AS n_switches
FROM range(101) thresholds(t) LEFT JOIN steps ON true GROUP BY t
"""

WATERING_EPISODES = f"""
WITH {_HUMIDITY_TRANSITION_CTES}, runs AS (
    SELECT *, count(*) FILTER (value >= 30) OVER (PARTITION BY sensor_id ORDER BY ts) AS run
    FROM steps
)
SELECT sensor_id, min(ts) AS started_at, last(until ORDER BY ts) AS ended_at,
       count(*) AS n_readings, min(value) AS min_value
FROM runs WHERE value < 30 GROUP BY sensor_id, run
"""

DAILY_WATERING_TIME = f"""
WITH {_HUMIDITY_TRANSITION_CTES}, days AS (
    SELECT sensor_id, ts, least(until, TIMESTAMP '2025-06-08') AS closes,
           unnest(range(ts::DATE::TIMESTAMP, closes, INTERVAL 1 DAY)) AS midnight
    FROM steps WHERE value < 30 AND ts < TIMESTAMP '2025-06-08'
)
SELECT sensor_id, midnight::DATE AS day,
       sum(epoch_us(least(closes, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(ts, midnight)))
           / 1e6 AS open_seconds
FROM days GROUP BY ALL
"""

WATERING_RESPONSE = f"""
WITH episodes AS (
    SELECT *, date_diff('second', started_at, coalesce(ended_at, TIMESTAMP '2025-06-08')) AS lasted
    FROM ({WATERING_EPISODES})
)
SELECT sensor_id, count(*) FILTER (lasted <= 6 * 3600) AS n_recovered,
       count(*) FILTER (lasted > 6 * 3600) AS n_in_vain, max(lasted) AS longest_seconds
FROM episodes WHERE ended_at IS NOT NULL OR lasted > 6 * 3600 GROUP BY sensor_id
"""

# Readings within the deadband don't change the valve state, so they can be filtered out.
DEADBAND_SWEEP = f"""
WITH {_HUMIDITY_TRANSITION_CTES}, widths AS (
    SELECT *, unnest(range(11))::INT AS deadband FROM instants
), openings AS (
    SELECT * FROM widths WHERE value < 30 OR value >= 30 + deadband
    QUALIFY value < 30
        AND lag(value, 1, 30) OVER (PARTITION BY deadband, sensor_id ORDER BY ts) >= 30
)
SELECT deadband, count(sensor_id) AS n_openings
FROM (SELECT DISTINCT deadband FROM widths) LEFT JOIN openings USING (deadband) GROUP BY deadband
"""

PEAK_OPEN_VALVES = f"""
WITH {_HUMIDITY_TRANSITION_CTES}, changes AS (
    SELECT ts, (value < 30)::INT - coalesce(previous < 30, false)::INT AS change FROM steps
    UNION ALL SELECT date_trunc('hour', ts), 0 FROM steps
), levels AS (
    SELECT ts, (sum(sum(change)) OVER (ORDER BY ts))::BIGINT AS n FROM changes GROUP BY ts
)
SELECT date_trunc('hour', ts) AS hour_start, arg_min(n, ts) AS open_at_start, max(n) AS peak_open,
       first(ts ORDER BY n DESC, ts) AS peak_at
FROM levels GROUP BY 1
"""

MANUAL_OVERRIDE_EFFECTS = f"""
WITH {_HUMIDITY_TRANSITION_CTES}, {_MANUAL_REQUEST_CTES}
SELECT request_id, p.sensor_id, command, b.value AS value_before,
       CASE WHEN b.value < 30 THEN 'ON' WHEN b.value >= 30 THEN 'OFF' END AS rule_command,
       rule_command <> command AS overridden, CASE WHEN a.ts > p.ts THEN a.value END AS value_after
FROM presses p
ASOF LEFT JOIN instants b ON b.sensor_id = p.sensor_id AND b.ts <= p.ts
ASOF LEFT JOIN instants a ON a.sensor_id = p.sensor_id AND a.ts <= p.ts + INTERVAL 1 HOUR
"""
