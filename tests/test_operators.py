"""Operator tests on the small garden dataset, covering dashboard filters and parameters."""

from datetime import timedelta

import pytest

from dewline.operators import (
    activity,
    ingest,
    irrigation,
    registry,
    selection,
    series,
    statistics,
    valves,
)
from dewline.sources.tables import MANUAL_REQUESTS, MEASUREMENTS, MESSAGES, SENSORS
from tests import garden
from tests.compare import assert_rows
from tests.garden import NOW, at, make_df


@pytest.fixture(scope="module")
def sensors(spark):
    return make_df(spark, SENSORS, garden.SENSORS)


@pytest.fixture(scope="module")
def log(spark):
    return make_df(spark, MEASUREMENTS, garden.MEASUREMENTS)


def ids(df):
    return sorted(row[0] for row in df.collect())


def test_every_subscribed_message_is_either_accepted_or_rejected(spark):
    messages = make_df(spark, MESSAGES, garden.MESSAGES)
    assert_rows(ingest.validate_readings(messages), garden.READINGS)
    assert_rows(
        ingest.rejected_messages(messages), [(*garden.TRUNCATED_MESSAGE, "bad_json")]
    )


@pytest.mark.parametrize("cut", [0, 1, 8])
def test_upsert_keeps_first_type_and_latest_position_across_batches(spark, cut):
    readings = ingest.validate_readings(make_df(spark, MESSAGES, garden.MESSAGES))
    merged = SENSORS.read(spark)
    for batch in (
        readings.filter(f"seq < {cut}"),
        readings.filter(f"seq >= {cut}"),
        readings,
    ):
        merged = registry.upsert_sensors(merged, batch).drop("outcome")
    assert_rows(merged, garden.MEASURED_SENSORS)


def test_sensor_types_are_listed_in_registration_order(sensors):
    expected = [("humidity", 1, 3), ("temperature", 2, 1), ("wind", 3, 1)]
    assert_rows(selection.sensor_types(sensors), expected)


@pytest.mark.parametrize(
    ("types", "chosen", "selected", "n_measurements", "center"),
    [
        (None, None, ["h1", "h2", "h3", "t1", "w1"], 9, [("h1", 48.6, 2.6)]),
        (None, ["unknown", "h2", "h1", "h2"], ["h1", "h2"], 7, [("h2", 47.0, 1.0)]),
        (None, [], [], 0, [(None, 48.0, 2.0)]),
        (["temperature", "wind"], None, ["t1", "w1"], 2, [("t1", 49.0, 3.0)]),
        (["temperature", "wind"], ["h1"], [], 0, [(None, 49.0, 2.5)]),
        ([], None, [], 0, []),
    ],
)
def test_panels_are_filtered_by_type_and_sensor_id(
    sensors, log, types, chosen, selected, n_measurements, center
):
    filtered_sensors = selection.selected_sensors(sensors, types, chosen)
    assert ids(filtered_sensors) == selected
    assert_rows(selection.measurement_count(log, filtered_sensors), [(n_measurements,)])
    assert (
        selection.selected_measurements(log, filtered_sensors).count() == n_measurements
    )
    assert_rows(selection.map_center(sensors, types, chosen), center)


def test_type_filter_rejects_bare_string(sensors):
    with pytest.raises(TypeError, match="list of types"):
        selection.map_points(sensors, "humidity")


def test_readings_are_aggregated_by_registered_type(sensors, log):
    assert_rows(
        statistics.type_stats(sensors, log),
        [
            ("humidity", 7, 230 / 7, 20.0, 50.0, "32.86", "20.00", "50.00"),
            ("temperature", 2, 21.0, 20.0, 22.0, "21.00", "20.00", "22.00"),
        ],
    )
    assert ids(statistics.types_without_data(sensors, log)) == ["wind"]
    assert ids(statistics.sensors_without_data(sensors, log)) == ["h3", "w1"]


def test_out_of_order_timestamp_affects_latest_reading_but_not_rolling_mean(spark):
    out_of_order = make_df(
        spark, MEASUREMENTS, [*garden.MEASUREMENTS[:-1], (9, "h1", at("09:00"), 20.0)]
    )
    history = selection.sensor_history(out_of_order, "h1")
    assert_rows(series.latest_readings(history), [("h1", 8, at("10:40"), 25.0)])
    means = [
        row.rolling for row in series.rolling_mean(history).orderBy("id").collect()
    ]
    assert means == [None, None, None, None, 36.0, 30.0]


@pytest.mark.parametrize(
    ("threshold", "h1", "h2"), [(20, "OFF", "OFF"), (30, "ON", "OFF"), (31, "ON", "ON")]
)
def test_auto_commands_exclude_sprinklers_without_readings(
    sensors, log, threshold, h1, h2
):
    commands = irrigation.auto_commands(sensors, log, threshold).select(
        "topic", "command"
    )
    assert_rows(commands, [("arrosage/commande/h1", h1), ("arrosage/commande/h2", h2)])


def test_latest_manual_command_follows_auto_command(spark, sensors, log):
    manual = irrigation.manual_commands(
        sensors, make_df(spark, MANUAL_REQUESTS, garden.REQUESTS)
    )
    command_log = irrigation.command_log(irrigation.auto_commands(sensors, log), manual)
    assert_rows(
        command_log.select("sensor_id", "origin", "command", "step", "is_final"),
        [
            ("h1", "auto", "ON", 1, False),
            ("h1", "manual", "OFF", 2, True),
            ("h2", "auto", "OFF", 1, True),
            ("h3", "manual", "ON", 1, True),
        ],
    )


def test_mean_humidity_commands_include_sprinklers_without_readings(sensors, log):
    commands = irrigation.mean_humidity_commands(sensors, log).drop("topic")
    assert_rows(commands, [(sensor_id, "ON", 25.0) for sensor_id in ("h1", "h2", "h3")])
    assert irrigation.mean_humidity_commands(
        sensors, log.filter("sensor_id = 't1'")
    ).isEmpty()


@pytest.mark.parametrize("as_of", [NOW, at("11:00:00.5")])
def test_sensor_seen_exactly_one_period_ago_is_still_active(sensors, log, as_of):
    assert ids(activity.inactive_sensors(sensors, log, as_of)) == ["t1"]
    assert ids(activity.active_sensors(sensors, log, as_of)) == ["h1", "h2"]
    assert ids(activity.active_sensors(sensors, log, as_of, timedelta(minutes=10))) == [
        "h1"
    ]


def test_valve_stays_open_across_days_without_new_readings(sensors, log):
    episodes = valves.watering_episodes(sensors, log)
    assert_rows(episodes, [("h1", at("10:40"), None, 2, 20.0)])
    per_day = valves.daily_watering_time(episodes, at("00:00:01.5", day=3)).orderBy(
        "day"
    )
    assert [row.open_seconds for row in per_day.collect()] == [48_000, 86_400, 1.5]


def test_reports_open_valve_with_inactive_sensor(sensors, log):
    assert irrigation.unattended_valves(sensors, log, at("11:20")).isEmpty()
    actual = irrigation.unattended_valves(sensors, log, at("11:20:01"))
    assert_rows(actual, [("h1", "arrosage/commande/h1", 20.0, at("10:50"), 1801)])


def test_watering_is_flagged_ineffective_only_after_timeout(sensors, log):
    episodes = valves.watering_episodes(sensors, log)
    assert valves.watering_response(episodes, at("16:40")).isEmpty()
    assert_rows(
        valves.watering_response(episodes, at("16:40:01")), [("h1", 0, 1, 21_601)]
    )


def test_deadband_ignores_small_fluctuations_around_threshold(spark, sensors):
    values = [29.0, 30.0, 29.5, 31.0, 28.0, 27.0, 45.0, 30.5, 20.0, 60.0]
    rows = [
        (n, "h1", NOW + timedelta(hours=n), value) for n, value in enumerate(values)
    ]
    actual = valves.deadband_sweep(
        sensors, make_df(spark, MEASUREMENTS, rows), widest=2
    )
    assert_rows(actual, [(0, 4), (1, 3), (2, 2)])


def test_sensor_is_available_until_one_period_after_last_reading(log):
    availability = activity.sensor_availability(log, at("11:10")).drop("day")
    # h1 has a gap from 10:04 to 10:40, the last six minutes of which count as downtime.
    assert_rows(availability, [("h1", (70 - 6) * 60.0), ("h2", 1800.0), ("t1", 3539.5)])
