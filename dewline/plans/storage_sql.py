"""DuckDB SQL equivalents of the queries in `dewline.plans.storage`."""

from dewline.plans.inputs_sql import FEED_CTES, STATS_AGGREGATES

CREATE_STORE = """
SELECT 'reopened' AS stage, 'sensors' AS table_name, count(*) AS n_rows,
       count(DISTINCT id) AS n_sensor_ids FROM sensors
UNION ALL SELECT 'reopened', 'measurements', count(*), count(DISTINCT sensor_id) FROM measurements
UNION ALL SELECT 'created', unnest(['sensors', 'measurements']), 0, 0
"""

SCAN_SENSORS = "SELECT * FROM sensors"

SCAN_MEASUREMENTS = "SELECT * FROM measurements"

PARSE_TIMESTAMP = r"""
SELECT DISTINCT id, "timestamp",
       CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:[0-5]\d(\.\d{1,6})?')
                 AND "timestamp"[1:4] > '0000' AND "timestamp"[12:13] < '24'
            THEN try_cast("timestamp" AS TIMESTAMP) END AS ts
FROM measurement_dumps
"""

IMPORT_MEASUREMENT_DUMPS = f"""
SELECT DISTINCT id, sensor_id, ts, value
FROM measurement_dumps JOIN ({PARSE_TIMESTAMP}) USING (id) WHERE ts IS NOT NULL
"""

UPSERT_SENSORS = f"""
WITH {FEED_CTES}
SELECT r.*, CASE WHEN s.id IS NULL THEN 'inserted'
                 WHEN s.latitude = r.latitude AND s.longitude = r.longitude THEN 'unchanged'
                 ELSE 'moved' END AS outcome
FROM registry r LEFT JOIN sensors s ON s.id = r.id
"""

APPEND_MEASUREMENTS = f"WITH {FEED_CTES} SELECT * FROM full_log"

COLLECT_MESSAGES = f"WITH {FEED_CTES} SELECT * EXCLUDE (latest_value) FROM collected"

RUN_FULL_CYCLE = f"""
WITH {FEED_CTES}, kept AS (
    SELECT * FROM collected WHERE last_seen >= TIMESTAMP '2025-06-08 23:30:00'
), stats AS (
    SELECT type, {STATS_AGGREGATES} FROM full_log JOIN kept ON sensor_id = kept.id GROUP BY type
), counts AS (
    SELECT type, count(*) AS n_sensors,
           count(*) FILTER (id NOT IN (SELECT id FROM sensors)) AS n_new,
           count(*) FILTER (type = 'humidity' AND latest_value < 30) AS n_on,
           count(*) FILTER (type = 'humidity' AND latest_value >= 30) AS n_off
    FROM kept GROUP BY type
)
SELECT type, n_sensors, n_new, n_measurements, mean_value, min_value, max_value, n_on, n_off
FROM counts JOIN stats USING (type)
"""

COMPACT_MEASUREMENT_LOG = """
SELECT ts::DATE AS day, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors,
       min(id) AS min_id, max(id) AS max_id, sum(value) AS sum_value
FROM measurements GROUP BY 1
"""

MERGE_HOURLY_ROLLUP = f"""
SELECT sensor_id, date_trunc('hour', ts) AS hour_start, {STATS_AGGREGATES},
       arg_max(value, (ts, id)) AS latest_value
FROM measurements WHERE sensor_id IS NOT NULL GROUP BY 1, 2
"""
