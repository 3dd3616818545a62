"""DuckDB reference SQL for the queries in `dewline.plans.panels`."""

from dewline.plans.inputs_sql import LOG_CTES, STATS_AGGREGATES

_VISIBLE_SENSORS_CTE = """
visible AS (
    SELECT session_id, s.*, sensor_ids IS NULL AS takes_all, list_position(sensor_ids, id) AS turn
    FROM dashboard_sessions JOIN sensors s ON types IS NULL OR list_contains(types, type)
)"""

SENSOR_TYPES = """
SELECT type, (row_number() OVER (ORDER BY min(first_seq), type))::INT AS list_rank,
       count(*) AS n_sensors
FROM sensors GROUP BY type
"""

FILTER_SENSORS_BY_TYPE = (
    "SELECT * FROM sensors WHERE type IN ('humidity', 'temperature')"
)

MAP_POINTS = f"SELECT id, type, latitude, longitude FROM ({FILTER_SENSORS_BY_TYPE})"

SENSOR_CENTROID = """
SELECT avg(latitude) AS latitude, avg(longitude) AS longitude FROM sensors HAVING count(*) > 0
"""

MAP_CENTER = """
SELECT id AS center_id, latitude, longitude FROM sensors ORDER BY first_seq, id LIMIT 1
"""

MAP_CENTERS = f"""
WITH {_VISIBLE_SENSORS_CTE}, firsts AS (
    SELECT * FROM visible WHERE takes_all OR turn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY turn, first_seq, id) = 1
)
SELECT session_id, f.id AS center_id, coalesce(f.latitude, avg(v.latitude)) AS latitude,
       coalesce(f.longitude, avg(v.longitude)) AS longitude
FROM visible v LEFT JOIN firsts f USING (session_id)
GROUP BY session_id, f.id, f.latitude, f.longitude
"""

SELECTED_SENSORS = f"""
WITH {_VISIBLE_SENSORS_CTE} SELECT session_id, id, type, latitude, longitude FROM visible WHERE turn IS NOT NULL
"""

SELECTED_MEASUREMENTS = f"""
SELECT * FROM measurements WHERE sensor_id IN (SELECT id FROM ({SELECTED_SENSORS}))
"""

MEASUREMENT_COUNT = f"WITH {LOG_CTES} SELECT count(*) AS n FROM typed"

MEASUREMENT_COUNTS = f"""
WITH {_VISIBLE_SENSORS_CTE}, chosen AS (
    SELECT session_id, id, n FROM visible
    LEFT JOIN (SELECT sensor_id, count(*) AS n FROM measurements GROUP BY 1) ON sensor_id = id
    WHERE takes_all OR turn IS NOT NULL
)
SELECT session_id, count(id) AS n_sensors, count(id) - count(n) AS n_without_data,
       coalesce(sum(n), 0)::BIGINT AS n_measurements
FROM dashboard_sessions LEFT JOIN chosen USING (session_id) GROUP BY session_id
"""

SENSOR_HISTORY = "SELECT * FROM measurements WHERE sensor_id = 'bench-probe-01'"

MEASUREMENTS_BY_TYPE = f"WITH {LOG_CTES} SELECT * FROM typed"

TYPE_STATS = f"""
WITH {LOG_CTES}
SELECT type, {STATS_AGGREGATES}, replace(printf('%.2f', mean_value), '-nan', 'nan') AS mean_text,
       printf('%.2f', min_value) AS min_text, printf('%.2f', max_value) AS max_text
FROM typed GROUP BY type
"""

TYPES_WITHOUT_DATA = f"""
WITH {LOG_CTES}
SELECT type, count(*) AS n_sensors FROM sensors WHERE type NOT IN (SELECT type FROM typed)
GROUP BY type
"""

ROLLING_MEAN = """
SELECT *, CASE WHEN count(*) OVER w = 5 THEN avg(value) OVER w END AS rolling
FROM measurements WHERE sensor_id IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY id ROWS 4 PRECEDING)
"""

SENSOR_SERIES = f"""
SELECT m.*, type, latitude, longitude FROM ({ROLLING_MEAN}) m JOIN sensors s ON sensor_id = s.id
"""

LATEST_READINGS = f"WITH {LOG_CTES} SELECT * FROM latest"

FORMAT_VALUE = "SELECT id, value, printf('%.2f', value) AS value_text FROM measurements"

REFRESH_DASHBOARD = f"""
WITH {LOG_CTES}, charts AS (
    SELECT sensor_id, count(*) AS n, arg_max(value, (ts, id)) AS latest_value,
           last(rolling ORDER BY id) AS last_rolling
    FROM ({ROLLING_MEAN}) GROUP BY sensor_id
), stats AS (
    SELECT type, {STATS_AGGREGATES} FROM typed GROUP BY type
)
SELECT id, type, s.latitude, s.longitude, coalesce(n, 0) AS n_measurements, latest_value,
       last_rolling, command, mean_value AS type_mean, min_value AS type_min, max_value AS type_max,
       row_number() OVER (ORDER BY first_seq, id) = 1 AS is_center
FROM sensors s LEFT JOIN stats USING (type)
LEFT JOIN charts ON charts.sensor_id = id LEFT JOIN status ON status.sensor_id = id
"""
