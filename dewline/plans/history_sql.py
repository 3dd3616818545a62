"""DuckDB reference SQL that computes the exact results of `dewline.plans.history`."""

from dewline.plans.inputs_sql import LOG_CTES

STUCK_SENSORS = """
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY id)
              - row_number() OVER (PARTITION BY sensor_id, value ORDER BY id) AS run
    FROM measurements WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, min(id) AS first_id, max(id) AS last_id, value, count(*) AS n_readings,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM runs GROUP BY sensor_id, value, run HAVING count(*) >= 10
"""

READING_SPIKES = """
SELECT *, quantile_disc(value, 0.5) OVER w AS recent_median,
       max(value) OVER w - min(value) OVER w AS recent_range
FROM measurements WHERE sensor_id IS NOT NULL AND isfinite(value)
WINDOW w AS (PARTITION BY sensor_id ORDER BY id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 5 AND recent_range > 0 AND abs(value - recent_median) > 5 * recent_range
"""

TYPE_STATS_BY_PERIOD = f"""
WITH {LOG_CTES}, periods AS (
    SELECT *, 'hour' AS grain, date_trunc('hour', ts) AS period_start FROM typed
    UNION ALL SELECT *, 'day', ts::DATE::TIMESTAMP FROM typed
)
SELECT type, grain, period_start, count(*) AS n_measurements,
       count(DISTINCT sensor_id) AS n_sensors, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value,
       (quantile_disc(value, 0.5) - quantile_disc(-value, 0.5)) / 2 AS median_value
FROM periods GROUP BY ALL
"""

RESAMPLE_SERIES = """
WITH offers AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) + to_minutes(unnest([0, 15, 30])) AS grid_ts
    FROM measurements WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, grid_ts, arg_max(value, (ts, id)) AS value, max(ts) AS reading_ts
FROM offers WHERE ts BETWEEN grid_ts - INTERVAL 30 MINUTE AND grid_ts GROUP BY ALL
"""

DOWNSAMPLE_CHARTS = f"""
WITH {LOG_CTES}, sliced AS (
    SELECT *, 50 * (epoch_us(ts) - min(epoch_us(ts)) OVER w)::HUGEINT
              // (max(epoch_us(ts)) OVER w - min(epoch_us(ts)) OVER w + 1) AS slice_no
    FROM typed WINDOW w AS (PARTITION BY sensor_id)
)
SELECT id, sensor_id, slice_no::INT AS slice_no, ts, value FROM sliced
WINDOW w AS (PARTITION BY sensor_id, slice_no)
QUALIFY 1 IN (row_number() OVER (w ORDER BY ts, id),
              row_number() OVER (w ORDER BY ts DESC, id DESC),
              row_number() OVER (w ORDER BY value, id), row_number() OVER (w ORDER BY -value, id))
"""

APPROX_CHATTY_SENSORS = """
SELECT sensor_id, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM measurements WHERE sensor_id IS NOT NULL GROUP BY 1 QUALIFY n_estimate * 1000 >= n_total
"""
