"""DuckDB SQL equivalents of `dewline.plans.terrain`, using brute-force pairwise comparison."""

from dewline.plans.inputs_sql import LOG_CTES

_NEARBY_SENSOR_CTES = f"""{LOG_CTES}, located AS (
    SELECT s.id, type, latitude, longitude, ts, value
    FROM sensors s LEFT JOIN latest ON sensor_id = s.id
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
), near AS MATERIALIZED (
    SELECT a.id AS sensor_id, b.*,
           2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE a.type = 'humidity'
)"""

MAP_TILES = f"""
WITH {LOG_CTES}, zoomed AS (
    SELECT s.*, value, unnest(range(15))::INT AS zoom
    FROM sensors s LEFT JOIN status ON sensor_id = s.id
    WHERE abs(s.latitude) <= 85 AND abs(s.longitude) <= 180
)
SELECT zoom, least(floor(2 ** zoom * (longitude + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
       count(*) AS n_sensors, count(*) FILTER (type = 'humidity') AS n_sprinklers,
       count(*) FILTER (value < 30) AS n_dry, avg(value) AS mean_humidity
FROM zoomed GROUP BY ALL
"""

NEAREST_THERMOMETER = f"""
WITH {_NEARBY_SENSOR_CTES}, best AS (
    SELECT * FROM near WHERE type = 'temperature' AND value IS NOT NULL AND distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY distance_m, id) = 1
)
SELECT sensor_id, id AS thermometer_id, distance_m, best.value AS temperature
FROM status LEFT JOIN best USING (sensor_id)
"""

HUMIDITY_TEMPERATURE_CORRELATION = """
WITH hours AS (
    SELECT sensor_id, type, latitude, longitude, date_trunc('hour', ts) AS hour,
           arg_max(value, (ts, m.id)) AS value
    FROM measurements m JOIN sensors s ON sensor_id = s.id
    WHERE isfinite(value) AND (latitude <> 0 OR longitude <> 0) GROUP BY ALL
)
SELECT h.sensor_id AS humidity_id, t.sensor_id AS temperature_id, count(*) AS n_hours,
       CASE WHEN count(DISTINCT h.value) > 1 AND count(DISTINCT t.value) > 1
            THEN corr(h.value, t.value) END AS correlation
FROM hours h JOIN hours t USING (latitude, longitude, hour)
WHERE h.type = 'humidity' AND t.type = 'temperature' GROUP BY ALL HAVING count(*) >= 12
"""

ESTIMATE_SILENT_SPRINKLERS = f"""
WITH {_NEARBY_SENSOR_CTES}, helpers AS (
    SELECT sensor_id, value, 1 / pow(greatest(distance_m, 1), 2) AS weight FROM near
    WHERE type = 'humidity' AND ts >= TIMESTAMP '2025-06-07 23:30:00' AND distance_m <= 500
)
SELECT sensor_id, count(weight) AS n_neighbours, sum(weight * h.value) / sum(weight) AS estimate
FROM status LEFT JOIN helpers h USING (sensor_id)
WHERE ts IS NULL OR ts < TIMESTAMP '2025-06-07 23:30:00' GROUP BY sensor_id
"""

IRRIGATION_ZONES = f"""
WITH RECURSIVE {_NEARBY_SENSOR_CTES}, reached(sensor_id, origin) AS (
    SELECT sensor_id, sensor_id FROM status
    UNION
    SELECT id, origin FROM reached JOIN near USING (sensor_id)
    WHERE type = 'humidity' AND distance_m <= 200 AND origin < id
), members AS (
    SELECT sensor_id, min(origin) AS zone_id FROM reached GROUP BY sensor_id
)
SELECT sensor_id, zone_id, count(*) OVER w AS zone_size, avg(value) OVER w AS zone_humidity,
       CASE WHEN round(zone_humidity, 6) < 30 THEN 'ON' WHEN zone_humidity IS NOT NULL THEN 'OFF'
       END AS command
FROM members JOIN status USING (sensor_id) WINDOW w AS (PARTITION BY zone_id)
"""
