"""Compare the batch replay of a full day with a sequential reference implementation."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from dewline.plans import messages_sql, retirement, retirement_sql
from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import assert_rows, collect_sorted_rows, run_sql


def simulate_replay(tables, readings):
    registry = {sensor_id: list(entry) for sensor_id, *entry in tables["sensors"]}
    n_measurements = Counter()
    removals = Counter()
    last_seen = {}

    def record_measurement(sensor_id, ts):
        n_measurements[sensor_id] += 1
        last_seen[sensor_id] = max(ts, last_seen.get(sensor_id, ts))

    def ingest_readings(since, until):
        for seq, ts, sensor_id, sensor_type, _, *position in sorted(readings):
            if since <= ts < until:
                record_measurement(sensor_id, ts)
                registry.setdefault(sensor_id, [sensor_type, *position, seq])[
                    1:3
                ] = position

    for _, sensor_id, ts, _ in tables["measurements"]:
        record_measurement(sensor_id, ts)
    ingested_until = datetime.min
    for started_at in sorted({started_at for _, started_at in tables["cleanup_runs"]}):
        ingest_readings(ingested_until, started_at)
        ingested_until = started_at
        cutoff = started_at.replace(microsecond=0) - timedelta(minutes=30)
        for sensor_id in [
            i for i in registry if last_seen.get(i, datetime.min) < cutoff
        ]:
            del registry[sensor_id]
            removals[sensor_id] += 1
    ingest_readings(ingested_until, datetime.max)
    return [
        (i, *entry, n_measurements[i], removals[i]) for i, entry in registry.items()
    ]


@pytest.mark.parametrize("seed", [3, 7, 9])
def test_dataframe_and_sql_replay_match_sequential_simulation(spark, tmp_path, seed):
    tables = generate_edge_case_tables(seed)
    data_dir = write_tables(tmp_path, tables)
    expected = simulate_replay(
        tables, collect_sorted_rows(run_sql(messages_sql.VALIDATE_READINGS, data_dir))
    )
    assert_rows(retirement.replay_with_cleanups(spark, data_dir), expected)
    assert_rows(run_sql(retirement_sql.REPLAY_WITH_CLEANUPS, data_dir), expected)
