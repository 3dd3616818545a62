"""DuckDB reference SQL for the queries in `dewline.plans.retirement`."""

from dewline.plans.inputs_sql import FEED_CTES

_GAPS_CTE = """
gaps AS (
    SELECT sensor_id, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS silent_from,
           ts AS silent_until, date_diff('second', silent_from, silent_until) AS gap_seconds
    FROM measurements WHERE sensor_id IS NOT NULL
)"""

MEASURED_SENSOR_IDS = (
    "SELECT DISTINCT sensor_id FROM measurements WHERE sensor_id IS NOT NULL"
)

LAST_SEEN = """
SELECT sensor_id, max(ts) AS last_seen FROM measurements WHERE sensor_id IS NOT NULL GROUP BY 1
"""

IS_STALE = f"""
SELECT sensor_id, last_seen < TIMESTAMP '2025-06-07 23:30:00' AS is_stale FROM ({LAST_SEEN})
"""

SENSORS_WITHOUT_DATA = (
    f"SELECT id, type FROM sensors WHERE id NOT IN ({MEASURED_SENSOR_IDS})"
)

INACTIVE_SENSORS = f"""
SELECT id, type, last_seen FROM sensors JOIN ({LAST_SEEN}) ON sensor_id = id
WHERE last_seen < TIMESTAMP '2025-06-07 23:30:00'
"""

PRUNE_UNMEASURED_SENSORS = f"SELECT * FROM sensors WHERE id IN ({MEASURED_SENSOR_IDS})"

PRUNE_INACTIVE_SENSORS = (
    f"SELECT * FROM sensors ANTI JOIN ({INACTIVE_SENSORS}) USING (id)"
)

CLEANUP_REGISTRY = f"({PRUNE_UNMEASURED_SENSORS}) INTERSECT ({PRUNE_INACTIVE_SENSORS})"

# A sensor is absent from the registry (is_out) after a cleanup that finds it stale or not yet
# registered. This counts as a deletion unless it was already absent and has sent no readings since.
REPLAY_WITH_CLEANUPS = f"""
WITH {FEED_CTES}, history AS (
    SELECT sensor_id AS id, count(*) AS n, max(ts) AS seen FROM measurements GROUP BY 1
), checks AS (
    SELECT s.id, started_at, count(r.seq) AS n_sent, count(known.id) > 0 AS was_known,
           coalesce(date_diff('second', greatest(max(r.ts), max(seen)), started_at) > 1800, true)
               OR (NOT was_known AND n_sent = 0) AS is_out
    FROM registry s JOIN (SELECT DISTINCT started_at FROM cleanup_runs) ON true
    LEFT JOIN history USING (id) LEFT JOIN readings r ON sensor_id = s.id AND r.ts < started_at
    LEFT JOIN sensors known ON known.id = s.id GROUP BY s.id, started_at
), deletions AS (
    SELECT id, started_at, is_out,
           is_out AND (n_sent > lag(n_sent, 1, 0) OVER w OR lag(NOT is_out, 1, was_known) OVER w)
               AS deletes
    FROM checks WINDOW w AS (PARTITION BY id ORDER BY started_at)
), fates AS (
    SELECT id, max(started_at) FILTER (is_out) AS out_at, count(*) FILTER (deletes) AS times_removed
    FROM registry LEFT JOIN deletions USING (id) GROUP BY id
), standing AS (
    SELECT s.*, (-1, 0) AS turn FROM sensors s JOIN fates USING (id) WHERE out_at IS NULL
    UNION ALL
    SELECT id, type, latitude, longitude, seq,
           ((SELECT count(*) FROM cleanup_runs WHERE started_at <= ts), seq)
    FROM readings JOIN fates ON sensor_id = id WHERE out_at IS NULL OR ts >= out_at
)
SELECT id, arg_min(type, turn) AS type, arg_max(latitude, turn) AS latitude,
       arg_max(longitude, turn) AS longitude, arg_min(first_seq, turn) AS first_seq,
       coalesce(n, 0) + (SELECT count(*) FROM readings WHERE sensor_id = id) AS n_measurements,
       times_removed
FROM standing JOIN fates USING (id) LEFT JOIN history USING (id) GROUP BY id, n, times_removed
"""

SENSORS_AFTER_LAST_CLEANUP = f"""
WITH {FEED_CTES}
SELECT id, latitude, longitude, n_measurements, last_seen FROM collected
WHERE NOT EXISTS (
    SELECT 1 FROM cleanup_runs
    WHERE last_seen IS NULL OR date_diff('second', last_seen, started_at) > 1800)
"""

ORPHAN_MEASUREMENTS = """
SELECT sensor_id, count(*) AS n_measurements, min(ts) AS first_seen, max(ts) AS last_seen
FROM measurements WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT id FROM sensors)
GROUP BY sensor_id
"""

CLEANUP_PERIOD_SWEEP = f"""
WITH {_GAPS_CTE}, silences AS (
    SELECT type, date_diff('second', max(silent_until), TIMESTAMP '2025-06-08') AS present,
           max(gap_seconds) AS longest, unnest([5, 15, 30, 60, 120, 360, 1440]) AS period_minutes
    FROM sensors LEFT JOIN gaps ON sensor_id = id GROUP BY id, type
)
SELECT type, period_minutes, count(*) FILTER (present IS NULL) AS n_unmeasured,
       count(*) FILTER (present > period_minutes * 60) AS n_inactive,
       count(*) FILTER (present <= period_minutes * 60) AS n_kept,
       count(*) FILTER (longest > period_minutes * 60) AS n_came_back
FROM silences GROUP BY ALL
"""

SENSOR_OUTAGES = f"WITH {_GAPS_CTE} SELECT * FROM gaps WHERE gap_seconds > 1800"

# A sensor counts as active from each reading until the next, or for 30 minutes if the reading is
# its last or is followed by an outage.
SENSOR_AVAILABILITY = """
WITH successions AS (
    SELECT sensor_id, ts, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS next_ts
    FROM measurements WHERE sensor_id IS NOT NULL
), days AS (
    SELECT sensor_id, ts,
           least(CASE WHEN date_diff('second', ts, next_ts) <= 1800 THEN next_ts
                      ELSE ts + INTERVAL 30 MINUTE END, TIMESTAMP '2025-06-08') AS until,
           unnest(range(ts::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight
    FROM successions WHERE ts < TIMESTAMP '2025-06-08'
), active AS (
    SELECT sensor_id, midnight, sum(
        epoch_us(least(until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(ts, midnight))
    ) / 1e6 AS seconds
    FROM days GROUP BY ALL
), calendar AS (
    SELECT sensor_id, unnest(range(min(midnight), TIMESTAMP '2025-06-08', INTERVAL 1 DAY)) midnight
    FROM active GROUP BY sensor_id
)
SELECT sensor_id, midnight::DATE AS day, coalesce(seconds, 0) AS active_seconds
FROM calendar LEFT JOIN active USING (sensor_id, midnight)
"""
