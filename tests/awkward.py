"""Small synthetic input tables with a high density of edge cases.

They cover tied and out-of-order timestamps, infinities, ids that differ only in case or Unicode
form, clustered and outlying positions, a hot sensor with a third of the rows, and corrupt payloads.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_TIME = pa.timestamp("us")

SCHEMAS = {
    "sensor_messages": {
        "seq": _LONG,
        "ts": _TIME,
        "topic": _TEXT,
        "payload": pa.binary(),
    },
    "sensors": {
        "id": _TEXT,
        "type": _TEXT,
        "latitude": _REAL,
        "longitude": _REAL,
        "first_seq": _LONG,
    },
    "measurements": {"id": _LONG, "sensor_id": _TEXT, "ts": _TIME, "value": _REAL},
    "measurement_dumps": {
        "id": _LONG,
        "sensor_id": _TEXT,
        "timestamp": _TEXT,
        "value": _REAL,
    },
    "dashboard_sessions": {
        "session_id": _LONG,
        "types": pa.list_(_TEXT),
        "sensor_ids": pa.list_(_TEXT),
        "threshold": pa.int32(),
    },
    "manual_requests": {
        "request_id": _LONG,
        "ts": _TIME,
        "session_id": _LONG,
        "sensor_id": _TEXT,
        "command": _TEXT,
    },
    "cleanup_runs": {"run_id": _LONG, "started_at": _TIME},
}

HOT_SENSOR_ID = "bench-probe-01"
MIDNIGHT = datetime(2025, 6, 8)

_TYPES = ["humidity"] * 6 + ["temperature"] * 4 + ["Humidity", "humidity ", "", "wind"]
_EDGE_CASE_IDS = ["", "a", "A", "a ", "7", "1", "é", "é", "～", "\U0001f331", 'x"/,\\']
_SITES = [(48.0, 2.0), (48.0, 2.0), (48.004, 2.0), (-18.0, 179.9999), (89.9995, 30.0)]
_EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (999.0, 2.0),
    (85, 180),
    (-85, -180),
    (0.0, 1e-4),
]
_EDGE_CASE_VALUES = [30.0, 29.996, -999.0, 0.0, -0.0, 100.0, 2.675, 0.125, 15934280.0]
_EDGE_CASE_TIMESTAMP_STRINGS = [
    "",
    "2025-02-30T00:00:00",
    "2025-06-01T24:00:00",
    "2025-06-01T10:00:60",
    "2025-06-01T10:00",
    "2025-06-01T10:00:00Z",
    "2025-06-01T10:00:00.1234567",
    "2025-06-01T10:00:00\n",
    " 2025-06-01T10:00:00",
    "0000-01-01T00:00:00",
    "0001-01-01T00:00:00",
    "1582-10-10 12:00:00.5",
    "2025-03-09T02:30:00",
    "9999-12-31T23:59:59.999999",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``output_dir``; any missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, in random order."""
    rng = random.Random(seed)
    ids = [HOT_SENSOR_ID, *_EDGE_CASE_IDS, *(f"s{i}" for i in range(90))]
    sender_ids = [*ids[:-8], "gone", "GONE", None]
    tables = {
        "sensors": [
            (i, _random_type(rng, i), *_random_position(rng), rng.randrange(40) << 23)
            for i in ids
        ],
        "measurements": _generate_measurements(rng, sender_ids),
        "sensor_messages": _generate_messages(
            rng, [*sender_ids, ids[-1], "new", "newer"]
        ),
        "measurement_dumps": _generate_dumps(rng, sender_ids),
        "dashboard_sessions": [
            _generate_session(rng, i, sender_ids) for i in range(60)
        ],
        "manual_requests": _generate_requests(rng, [*sender_ids, *ids[-8:]]),
        "cleanup_runs": list(
            enumerate(
                [MIDNIGHT] * 2 + [_random_timestamp(rng, 0, 22) for _ in range(5)]
            )
        ),
    }
    tables["sensors"].append(("idle", "leaf wetness", 10.0, 10.0, 2**40))
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def generate_extreme_tables() -> dict[str, list[tuple]]:
    """Generate the edge-case tables with extra rows at the limits of their column types."""
    tables = generate_edge_case_tables(seed=1)
    large_double, max_long = 1e300, 2**63 - 1
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1)
    timestamps = [datetime.min, datetime(1582, 10, 10), before_epoch, datetime.max]
    positions = [
        (math.inf, 2.0),
        (48.0, -math.inf),
        (large_double, large_double),
        (90.0, 0.0),
        (-90.0, 180.0),
    ]
    for i, position in enumerate(positions):
        for sensor_type in ("humidity", "temperature"):
            new_sensor_id = f"{sensor_type}-{i}"
            tables["sensors"].append(
                (new_sensor_id, sensor_type, *position, max_long * (-1) ** i)
            )
            for hour in range(40):
                value = [31.0 + hour % 7, [large_double, 3.4028235e38, 5e-324][i % 3]][
                    hour == 20
                ]
                ts = MIDNIGHT - timedelta(hours=hour)
                tables["measurements"].append(
                    (-len(tables["measurements"]), new_sensor_id, ts, value)
                )
    payload = b'{"sensor_id":"a","type":"","value":1e300,"latitude":-1e300,"longitude":1e-300}'
    for i, ts in enumerate(timestamps):
        for sensor_id, key in (
            (HOT_SENSOR_ID, max_long - 1 - i),
            ("humidity-3", i - max_long),
        ):
            tables["measurements"].append((key, sensor_id, ts, 50.0))
            tables["manual_requests"].append((key, ts, key, sensor_id, "ON"))
            tables["sensor_messages"].append((key, ts, "garden/sensor", payload))
    return tables


def _random_type(rng: random.Random, sensor_id: str) -> str:
    return "humidity" if sensor_id == HOT_SENSOR_ID else rng.choice(_TYPES)


def _random_position(rng: random.Random) -> tuple[float, float]:
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_POSITIONS)
    latitude, longitude = rng.choice(_SITES)
    max_offset = rng.choice([0, 0.00001, 0.002, 0.01])
    longitude = (longitude + rng.uniform(-max_offset, max_offset) + 180) % 360 - 180
    return latitude - rng.uniform(0, max_offset), longitude


def _random_timestamp(rng: random.Random, start_hour: int, end_hour: int) -> datetime:
    """Return a timestamp on or near a quarter hour, so ties and boundary cases are common."""
    jitter_us = rng.choice(
        [0, 0, 0, 1, -1, 500_000, -500_000, 1_000_000, rng.randrange(10**9)]
    )
    quarter_hour = rng.randint(start_hour * 4, end_hour * 4)
    return MIDNIGHT + timedelta(minutes=15 * quarter_hour, microseconds=jitter_us)


def _random_sender(rng: random.Random, sender_ids: list[str | None]) -> str | None:
    return HOT_SENSOR_ID if rng.random() < 1 / 3 else rng.choice(sender_ids)


def _random_value(rng: random.Random) -> float:
    return (
        rng.choice(_EDGE_CASE_VALUES)
        if rng.random() < 0.1
        else round(rng.gauss(31, 4), 2)
    )


def _generate_measurements(
    rng: random.Random, sender_ids: list[str | None]
) -> list[tuple]:
    rows, last_values = [], {}
    for i in range(5000):
        sensor_id = _random_sender(rng, sender_ids)
        is_repeat = sensor_id in last_values and rng.random() < (
            0.85 if sensor_id == HOT_SENSOR_ID else 0.4
        )
        value = last_values[sensor_id] if is_repeat else _random_value(rng)
        if sensor_id in ("s1", "s2", "gone") and rng.random() < 0.1:
            value = rng.choice([math.inf, -math.inf])
        last_values[sensor_id] = value
        rows.append((2**33 + 7 * i, sensor_id, _random_timestamp(rng, -50, 0), value))
    return rows


def _generate_messages(rng: random.Random, sender_ids: list[str | None]) -> list[tuple]:
    topics = ["garden/sensor/humidity"] * 20 + [
        "garden/sensor",
        "garden/sensors/x",
        "",
        None,
    ]
    rows = []
    for i in range(1500):
        fields = {
            "sensor_id": rng.choice(
                [_random_sender(rng, sender_ids)] * 30 + [7, True, ["a"]]
            ),
            "type": rng.choice(_TYPES * 3 + [None, {}]),
            "value": rng.choice(
                [_random_value(rng)] * 20 + [" 1_0.5 ", "nan", "true", False, math.nan]
            ),
            "latitude": rng.choice([48.0] * 8 + [0.0, -0.0, "48"]),
            "longitude": 2.0,
        }
        payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        corrupt_payloads = [
            None,
            b"",
            payload[:-3],
            payload + b"]",
            b"\xff" + payload,
            payload[:-1] + b',"value":null}',
        ]
        row = (
            _random_timestamp(rng, -1, 24),
            rng.choice(topics),
            rng.choice([payload] * 60 + corrupt_payloads),
        )
        if rng.random() < 0.02:
            row = (None, *row[1:])
        if rows and rng.random() < 0.1:
            row = rng.choice(rows)[1:]
        rows.append((2**34 + 3 * i, *row))
    return rows


def _generate_dumps(rng: random.Random, sender_ids: list[str | None]) -> list[tuple]:
    ts_strings = _EDGE_CASE_TIMESTAMP_STRINGS + [
        _random_timestamp(rng, -160, -120).isoformat() for _ in range(60)
    ]
    rows = [
        (i, rng.choice(sender_ids), ts, _random_value(rng))
        for i, ts in enumerate(ts_strings)
    ]
    return rows + rng.sample(rows, 20)


def _generate_session(
    rng: random.Random, session_id: int, sender_ids: list[str | None]
) -> tuple:
    def random_filter(options: list) -> list | None:
        samples = [rng.choices(options, k=k) for k in (2, 5, 20)]
        return rng.choice([None, None, [], [None], *samples])

    threshold = rng.choice([None, 0, 100, -1000, 2**31 - 1, *range(25, 36)])
    return (
        session_id,
        random_filter([*_TYPES, "unknown", None]),
        random_filter(sender_ids),
        threshold,
    )


def _generate_requests(rng: random.Random, target_ids: list[str | None]) -> list[tuple]:
    commands = ["ON", "OFF"] * 5 + ["on", "ON ", None]
    session_ids = [None, 999, *range(60)]
    rows = [
        (
            i,
            _random_timestamp(rng, -52, 1),
            rng.choice(session_ids),
            _random_sender(rng, target_ids),
            rng.choice(commands),
        )
        for i in range(400)
    ]
    return rows + rng.sample(rows, 40)
