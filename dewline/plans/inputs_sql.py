"""Common table expressions (CTEs) shared by the DuckDB queries in the other ``_sql`` modules."""

_SUBSCRIPTION_PREDICATE = (
    "(topic = 'garden/sensor' OR starts_with(topic, 'garden/sensor/'))"
)
_DIGITS_PATTERN = r"\d+(_\d+)*"
_WHITESPACE_PATTERN = r"[ \t\n\r\f\v]*"
_DECIMAL_PATTERN = rf"{_WHITESPACE_PATTERN}[+-]?({_DIGITS_PATTERN}(\.({_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})([eE][+-]?{_DIGITS_PATTERN})?{_WHITESPACE_PATTERN}"

# latest: the latest measurement per sensor. status: one row per sprinkler.
# typed: measurements joined to their sensor type.
LOG_CTES = """
latest AS (
    SELECT sensor_id, id, ts, value FROM measurements WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, id DESC) = 1
), status AS (
    SELECT s.id AS sensor_id, latitude, longitude, ts, value,
           'arrosage/commande/' || s.id AS topic,
           CASE WHEN value < 30 THEN 'ON' WHEN value >= 30 THEN 'OFF' END AS command
    FROM sensors s LEFT JOIN latest ON sensor_id = s.id WHERE type = 'humidity'
), typed AS (
    SELECT m.*, type FROM measurements m JOIN sensors s ON sensor_id = s.id
)"""

STATS_AGGREGATES = """count(*) AS n_measurements, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value"""

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so a regex rejects payloads that
# contain them outside string literals.
FEED_CTES = rf"""
texts AS MATERIALIZED (
    SELECT *, try(decode(payload)) AS text, {_SUBSCRIPTION_PREDICATE} AS subscribed FROM sensor_messages
), objects AS MATERIALIZED (
    SELECT seq, text FROM texts
    WHERE json_valid(text) AND regexp_matches(text, '^\s*\{{') AND NOT regexp_matches(
        regexp_replace(text, '"([^"\\]|\\.)*"|true|false|null', '0', 'g'), '[nNiI]|,\s*[\]}}]')
), entries AS (
    SELECT seq, e.key, e.value ->> '$' AS content, e.type AS json_type,
           CASE WHEN e.type = 'VARCHAR' THEN 'string'
                WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(e.type) END AS kind
    FROM objects, json_each(text) e
    QUALIFY row_number() OVER (PARTITION BY seq, e.key ORDER BY e.id DESC) = 1
), fields AS (
    SELECT seq, key, kind,
           CASE WHEN kind = 'boolean' THEN (content = 'true')::INT::TEXT
                WHEN kind IN ('string', 'number') THEN content END AS label,
           CASE WHEN regexp_full_match(label, '{_DECIMAL_PATTERN}')
                THEN try_cast(regexp_replace(label, '[^-+.eE0-9]', '', 'g') AS DOUBLE)
           END AS parsed,
           CASE WHEN isfinite(parsed) THEN parsed END AS number
    FROM entries WHERE kind <> 'null'
), payloads AS (
    SELECT seq,
           max(label) FILTER (key = 'sensor_id') AS sensor_id,
           max(label) FILTER (key = 'type') AS type,
           max(number) FILTER (key = 'value') AS value,
           max(number) FILTER (key = 'latitude') AS latitude,
           max(number) FILTER (key = 'longitude') AS longitude,
           count(*) FILTER (key IN ('value', 'latitude', 'longitude')) AS n_given
    FROM objects LEFT JOIN fields USING (seq) GROUP BY seq
), judged AS MATERIALIZED (
    SELECT *, CASE WHEN payload IS NOT NULL AND text IS NULL THEN 'bad_encoding'
                   WHEN n_given IS NULL THEN 'bad_json'
                   WHEN sensor_id IS NULL OR type IS NULL OR n_given < 3 THEN 'missing_field'
                   WHEN value IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'bad_number'
              END AS reason
    FROM texts LEFT JOIN payloads USING (seq)
), readings AS (
    SELECT seq, coalesce(ts, TIMESTAMP '2025-06-09') AS ts, sensor_id, type, value,
           latitude, longitude
    FROM judged WHERE subscribed AND reason IS NULL
), added AS (
    SELECT seq + 1 AS id, sensor_id, ts, value FROM readings
    WHERE seq + 1 NOT IN (SELECT id FROM measurements)
), full_log AS (
    SELECT * FROM measurements UNION ALL SELECT * FROM added
), announcements AS (
    SELECT id, type, latitude, longitude, first_seq, (0, 0) AS turn FROM sensors
    UNION ALL SELECT sensor_id, type, latitude, longitude, seq, (1, seq) FROM readings
), registry AS (
    SELECT id, arg_min(type, turn) AS type, arg_max(latitude, turn) AS latitude,
           arg_max(longitude, turn) AS longitude, arg_min(first_seq, turn) AS first_seq
    FROM announcements GROUP BY id
), collected AS (
    SELECT r.*, count(m.id) AS n_measurements, max(ts) AS last_seen,
           arg_max(value, (ts, m.id)) AS latest_value
    FROM registry r LEFT JOIN full_log m ON sensor_id = r.id GROUP BY ALL
)"""
