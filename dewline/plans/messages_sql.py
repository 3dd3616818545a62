"""DuckDB reference SQL for the queries in `dewline.plans.messages`."""

from dewline.plans.inputs_sql import FEED_CTES

TOPIC_FILTER = (
    f"WITH {FEED_CTES} SELECT seq, ts, topic, payload FROM texts WHERE subscribed"
)

STAMP_ARRIVAL = (
    "SELECT seq, coalesce(ts, TIMESTAMP '2025-06-09') AS ts FROM sensor_messages"
)

PARSE_PAYLOAD = f"""
WITH {FEED_CTES}
SELECT seq,
       coalesce(max(kind) FILTER (key = 'sensor_id'), 'null') AS sensor_id_kind,
       coalesce(max(kind) FILTER (key = 'type'), 'null') AS type_kind,
       coalesce(max(kind) FILTER (key = 'value'), 'null') AS value_kind,
       coalesce(max(kind) FILTER (key = 'latitude'), 'null') AS latitude_kind,
       coalesce(max(kind) FILTER (key = 'longitude'), 'null') AS longitude_kind
FROM objects LEFT JOIN entries USING (seq) GROUP BY seq
"""

COERCE_NUMBER = f"WITH {FEED_CTES} SELECT seq, value, latitude, longitude FROM judged"

VALIDATE_READINGS = f"WITH {FEED_CTES} SELECT * FROM readings"

REJECTED_MESSAGES = f"""
WITH {FEED_CTES}
SELECT seq, ts, topic, payload, reason FROM judged WHERE subscribed AND reason IS NOT NULL
"""

INGEST_LOG = f"""
WITH {FEED_CTES}
SELECT seq, '[' || replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '] ✅ '
            || sensor_id || ' (' || type || ') → ' || value AS line
FROM readings
"""

PAYLOAD_KEY_PROFILE = f"""
WITH {FEED_CTES}
SELECT key AS json_key, kind, count(*) AS n_messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM entries JOIN texts USING (seq) WHERE subscribed GROUP BY ALL
"""

TYPE_CONFLICTS = f"""
WITH {FEED_CTES}
SELECT sensor_id, r.type AS sent_type, s.type AS registered_type, count(*) AS n_conflicting,
       min(seq) AS first_conflict_seq,
       (sum(count(*)) OVER (PARTITION BY sensor_id))::BIGINT AS n_readings
FROM readings r JOIN registry s ON sensor_id = s.id
GROUP BY 1, 2, 3 QUALIFY sent_type <> registered_type
"""

POSITION_HISTORY = f"""
WITH {FEED_CTES}, moves AS (
    SELECT *, CASE WHEN turn > (0, 0) THEN first_seq END AS seq,
           (latitude, longitude) IS DISTINCT FROM
               lag((latitude, longitude)) OVER (PARTITION BY id ORDER BY turn) AS moved
    FROM announcements
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY id ORDER BY turn) AS version FROM moves
), versions AS (
    SELECT id AS sensor_id, version, min(latitude) AS latitude, min(longitude) AS longitude,
           min(seq) FILTER (moved) AS from_seq, count(seq) AS n_readings
    FROM numbered GROUP BY ALL
)
SELECT sensor_id, version, latitude, longitude, from_seq,
       lead(from_seq) OVER (PARTITION BY sensor_id ORDER BY version) AS until_seq, n_readings
FROM versions
"""
