"""DuckDB reference SQL that computes the final results of `dewline.plans.live` in one batch."""

from dewline.plans.inputs_sql import FEED_CTES, LOG_CTES, STATS_AGGREGATES
from dewline.plans.panels_sql import ROLLING_MEAN

STREAM_COLLECT_MESSAGES = f"""
WITH {FEED_CTES} SELECT a.*, type, latitude, longitude FROM added a JOIN registry s ON sensor_id = s.id
"""

STREAM_MESSAGES_TO_COMMANDS = f"""
WITH {FEED_CTES}
SELECT id AS sensor_id, 'arrosage/commande/' || id AS topic,
       CASE WHEN latest_value < 30 THEN 'ON' ELSE 'OFF' END AS command, last_seen AS ts,
       latest_value AS value
FROM collected WHERE type = 'humidity' AND n_measurements > 0
"""

STREAM_INGEST_HEALTH = f"""
WITH {FEED_CTES}
SELECT time_bucket(INTERVAL 10 MINUTE, coalesce(ts, TIMESTAMP '2025-06-09')) AS window_start,
       CASE WHEN subscribed THEN coalesce(reason, 'accepted') ELSE 'unsubscribed' END AS outcome,
       count(*) AS n_messages, coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes
FROM judged GROUP BY ALL
"""

STREAM_REPEATED_MESSAGES = """
SELECT seq, ts, topic,
       min(seq) OVER (PARTITION BY topic, payload, date_trunc('minute', ts)) AS original_seq
FROM sensor_messages WHERE ts IS NOT NULL AND topic IS NOT NULL AND payload IS NOT NULL
QUALIFY seq > original_seq
"""

STREAM_COMMANDS = f"""
WITH {LOG_CTES} SELECT sensor_id, topic, command, ts, value FROM status WHERE command IS NOT NULL
"""

STREAM_VALVE_CHANGES = f"""
WITH {LOG_CTES}, decisions AS (
    SELECT id, sensor_id, ts, value, 'arrosage/commande/' || sensor_id AS topic,
           CASE WHEN value < 30 THEN 'ON' ELSE 'OFF' END AS command
    FROM typed WHERE type = 'humidity'
    QUALIFY ts = max(ts) OVER (PARTITION BY sensor_id ORDER BY id)
)
SELECT * FROM decisions
QUALIFY command IS DISTINCT FROM lag(command) OVER (PARTITION BY sensor_id ORDER BY id)
"""

STREAM_REQUEST_FEEDBACK = """
SELECT request_id, r.sensor_id, command, r.ts AS requested_at, min(m.ts) AS reply_ts,
       arg_min(value, (m.ts, id)) AS reply_value
FROM manual_requests r LEFT JOIN measurements m
    ON m.sensor_id = r.sensor_id AND m.ts > r.ts AND m.ts <= r.ts + INTERVAL 30 MINUTE
WHERE r.sensor_id IS NOT NULL AND command IN ('ON', 'OFF') GROUP BY ALL
"""

STREAM_TYPE_STATS = (
    f"WITH {LOG_CTES} SELECT type, {STATS_AGGREGATES} FROM typed GROUP BY type"
)

STREAM_WINDOW_STATS = f"""
WITH {LOG_CTES}, windows AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM typed
)
SELECT type, window_start, {STATS_AGGREGATES} FROM windows GROUP BY ALL
"""

STREAM_ROLLING_MEAN = ROLLING_MEAN

STREAM_ACTIVITY_SPELLS = """
WITH gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts), ts) AS gap
    FROM measurements WHERE sensor_id IS NOT NULL
), spells AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY sensor_id ORDER BY ts) AS spell
    FROM gaps
)
SELECT sensor_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS n_readings,
       date_diff('second', max(ts), (SELECT max(ts) FROM measurements)) > 1800 AS fell_silent
FROM spells GROUP BY sensor_id, spell
"""
