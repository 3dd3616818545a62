"""Tests that evaluate the models on held-out data or against a reference computation."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dewline.functions.times import timestamp_literal
from dewline.models import daily_cycles, faults, humidity, regions, sensor_types
from dewline.operators.spatial import humidity_temperature_correlation
from dewline.plans import learning
from dewline.plans.inputs import LAST_LOG_DAY, load_sensors_and_measurements
from dewline.plans.panels_sql import MEASUREMENTS_BY_TYPE
from dewline.sources.tables import MEASUREMENTS, SENSORS
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows, run_sql
from tests.garden import NOW, make_df

FINITE_MEASUREMENTS = f"SELECT * FROM ({MEASUREMENTS_BY_TYPE}) WHERE isfinite(value)"
HOURLY_CTE = f"""
WITH hours AS (
    SELECT sensor_id, date_trunc('hour', ts) AS hour, arg_max(value, (ts, id)) AS value,
           min(value) AS lowest
    FROM ({FINITE_MEASUREMENTS}) WHERE type = 'humidity' GROUP BY ALL
)"""
FORECAST_EXAMPLES = f"""{HOURLY_CTE}
SELECT a.sensor_id, b.hour AS hour_start, a.value AS previous, b.value AS actual
FROM hours a JOIN hours b ON a.sensor_id = b.sensor_id AND b.hour = a.hour + INTERVAL 1 HOUR
WHERE b.hour >= '2025-06-07'
"""
WATERING_EXAMPLES = f"""{HOURLY_CTE}
SELECT a.sensor_id, a.hour + INTERVAL 1 HOUR AS decided_at, a.value AS latest_value,
       min(b.lowest) < 30 AS turned_dry
FROM hours a JOIN hours b
    ON a.sensor_id = b.sensor_id AND b.hour > a.hour AND b.hour <= a.hour + INTERVAL 3 HOUR
WHERE decided_at >= '2025-06-07' AND a.value >= 30 GROUP BY ALL
"""


@pytest.fixture(scope="module")
def fleet_dir(sample_root):
    return str(sample_root / "sf0.01")


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("folder", ["fleet_dir", "awkward_dir"])
def test_daily_cycles_match_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = run_sql(
        f"{FINITE_MEASUREMENTS} AND type = 'temperature'", data_dir
    ).to_pandas()
    expected = []
    for sensor_id, group in readings.groupby("sensor_id"):
        if group["ts"].dt.hour.nunique() >= 12:
            angle = (
                (group["ts"] - group["ts"].dt.normalize())
                / pd.Timedelta(days=1)
                * math.tau
            )
            design_matrix = np.column_stack(
                [np.ones(len(group)), np.sin(angle), np.cos(angle)]
            )
            weights = np.linalg.lstsq(design_matrix, group["value"])[0]
            rmse = math.sqrt(np.mean((design_matrix @ weights - group["value"]) ** 2))
            expected.append((sensor_id, len(group), *weights, rmse))
    assert expected
    assert_rows(learning.fit_daily_cycles(spark, data_dir), expected)


def test_forecast_outperforms_naive_baseline(spark, fleet_dir):
    forecasts = learning.forecast_humidity(spark, fleet_dir)
    assert_matches_sql(forecasts.drop("predicted"), FORECAST_EXAMPLES, fleet_dir)
    pdf = to_pandas(forecasts)
    model_error, baseline_error = (
        pdf[["predicted", "previous"]].sub(pdf.actual, axis=0).abs().median()
    )
    assert model_error <= 0.8 * baseline_error
    metrics = humidity.forecast_errors(forecasts).first()
    assert metrics == pytest.approx((len(pdf), model_error, baseline_error), rel=0.02)


def test_watering_need_meets_auc_and_calibration_targets(spark, fleet_dir):
    predictions = learning.predict_watering_need(spark, fleet_dir)
    assert_matches_sql(predictions.drop("probability"), WATERING_EXAMPLES, fleet_dir)
    pdf = to_pandas(predictions)
    probabilities = pdf.probability.to_numpy()
    is_dry = pdf.turned_dry.to_numpy()
    assert np.greater.outer(probabilities[is_dry], probabilities[~is_dry]).mean() >= 0.8
    assert pdf.probability.mean() == pytest.approx(pdf.turned_dry.mean(), abs=0.05)


@pytest.mark.parametrize(
    ("model", "examples"),
    [
        (humidity.forecast_humidity, FORECAST_EXAMPLES),
        (humidity.predict_watering_need, WATERING_EXAMPLES),
    ],
    ids=["forecast", "watering_need"],
)
def test_predictions_handle_edge_cases_without_future_leakage(
    spark, awkward_dir, model, examples
):
    sensors, measurements = load_sensors_and_measurements(spark, awkward_dir)
    predictions = model(sensors, measurements, LAST_LOG_DAY)
    _, time_col, *_, prediction_col = predictions.columns
    assert_matches_sql(predictions.drop(prediction_col), examples, awkward_dir)
    assert np.isfinite(to_pandas(predictions)[prediction_col]).all()

    def select_at_cutoff(df):
        return df.where(F.col(time_col) == timestamp_literal(LAST_LOG_DAY)).select(
            "sensor_id", prediction_col
        )

    future_offset = F.when(
        F.col("ts") >= timestamp_literal(LAST_LOG_DAY), 3.0
    ).otherwise(0.0)
    perturbed = model(
        sensors,
        measurements.withColumn("value", F.col("value") - future_offset),
        LAST_LOG_DAY,
    )
    assert not select_at_cutoff(predictions).isEmpty()
    assert_rows(
        select_at_cutoff(perturbed), collect_sorted_rows(select_at_cutoff(predictions))
    )


def test_infers_sensor_types_without_label_leakage(spark, fleet_dir):
    sensors, measurements = load_sensors_and_measurements(spark, fleet_dir)
    counts_sql = f"SELECT sensor_id, count(*), type FROM ({FINITE_MEASUREMENTS}) GROUP BY ALL HAVING count(*) >= 20"
    expected = collect_sorted_rows(run_sql(counts_sql, fleet_dir))
    mislabelled_id = next(
        sensor_id for sensor_id, _, sensor_type in expected if sensor_type == "pressure"
    )
    mislabelled_type = F.when(F.col("id") == mislabelled_id, "unheard of").otherwise(
        F.col("type")
    )

    predictions = sensor_types.infer_sensor_type(
        sensors.withColumn("type", mislabelled_type), measurements
    )
    assert_rows(
        predictions.select("sensor_id", "n_readings"), [row[:2] for row in expected]
    )
    pdf = to_pandas(predictions).set_index("sensor_id")
    assert pdf.suspect.equals(pdf.predicted_type != pdf.registered_type)
    assert pdf.suspect.mean() <= 0.2
    assert pdf.predicted_type[mislabelled_id] == "pressure"


@pytest.mark.parametrize("predicted", [["a"], ["b", "a"]])
def test_type_inference_uses_own_label_only_without_other_sensors(spark, predicted):
    names = sorted(predicted)
    sensors = make_df(spark, SENSORS, [(name, name, 0.0, 0.0, 0) for name in names])
    measurements = make_df(
        spark, MEASUREMENTS, [(n, name, NOW, 1.0) for n, name in enumerate(names * 20)]
    )
    actual = sensor_types.infer_sensor_type(sensors, measurements).select(
        "sensor_id", "predicted_type"
    )
    assert_rows(actual, zip(names, predicted, strict=True))


@pytest.mark.parametrize("folder", ["fleet_dir", "awkward_dir"])
def test_clusters_are_converged_compact_and_deterministic(spark, request, folder):
    sensors = SENSORS.load(spark, request.getfixturevalue(folder))
    clusters = regions.map_clusters(sensors)
    pdf = to_pandas(clusters.join(sensors, "id"))
    has_valid_position = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"
    assert len(pdf) == sensors.where(has_valid_position).count()

    points = pdf[["latitude", "longitude"]].to_numpy()
    centers = pdf.groupby("cluster_no")[["latitude", "longitude"]].mean()
    assert list(centers.index) == list(range(1, 9))
    assigned_centers = centers.loc[pdf.cluster_no].to_numpy()
    assert pdf[["center_latitude", "center_longitude"]].to_numpy() == pytest.approx(
        assigned_centers
    )
    assigned_sq_dist = ((points - assigned_centers) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((points[:, None] - centers.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert np.mean(assigned_sq_dist <= nearest_sq_dist) >= 0.99
    assert assigned_sq_dist.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 4
    assert_rows(
        regions.map_clusters(sensors.repartition(4)), collect_sorted_rows(clusters)
    )


def test_cluster_count_does_not_exceed_distinct_positions(spark):
    rows = [
        (name, "wind", latitude, 2.0, 0)
        for name, latitude in zip("abc", (5, 5, 6), strict=True)
    ]
    expected = [("a", 1, 5.0, 2.0), ("b", 1, 5.0, 2.0), ("c", 2, 6.0, 2.0)]
    assert_rows(regions.map_clusters(make_df(spark, SENSORS, rows)), expected)


def test_injected_faults_rank_first_with_correct_symptoms(spark):
    rng = random.Random(5)
    fault_injectors = {
        "offset": lambda hour, value: value + 8,
        "drift": lambda hour, value: value + (hour - 36) / 5,
        "noise": lambda hour, value: value + rng.uniform(-5, 5),
        "spikes": lambda hour, value: -999.0 if hour % 30 == 20 else value,
        "stuck": lambda hour, value: round(value / 4) * 4.0,
    }
    # The two sites have different climates, which must not be flagged as a fault.
    sites = {name: 0 for name in fault_injectors} | {
        f"sound-{n}": n % 2 for n in range(40)
    }
    readings = []
    for hour in range(72):
        for name, site in sites.items():
            value = (
                15 + 10 * site + 6 * math.sin(hour * math.tau / 24) + rng.gauss(0, 0.2)
            )
            value = (
                fault_injectors[name](hour, value) if name in fault_injectors else value
            )
            readings.append((len(readings), name, NOW + timedelta(hours=hour), value))
    sensors = [
        (name, "temperature", 40.0 + site, 2.0, 0) for name, site in sites.items()
    ]

    tables = make_df(spark, SENSORS, sensors), make_df(spark, MEASUREMENTS, readings)
    ranked = faults.score_faulty_sensors(*tables).orderBy("rank").collect()
    assert [row["rank"] for row in ranked] == list(range(1, len(sites) + 1))
    assert {row.sensor_id: row.symptom for row in ranked[:5]} == {
        name: name for name in fault_injectors
    }
    assert ranked[4].score > 2 * ranked[5].score


def test_faulty_sensors_rank_above_zero_variance_peers(spark):
    histories = {f"steady-{n}": [20.0] * 48 for n in range(19)} | {
        "noise": [-900.0, 900.0] * 24,
        "invalid": [math.inf] * 48,
        "offset": [-999.0] * 22,
        "heard once": [20.0],
    }
    tables = make_fleet(
        spark, {name: ("wind", values) for name, values in histories.items()}, 30
    )
    ranked = faults.score_faulty_sensors(*tables).orderBy("rank").collect()
    assert len(ranked) == len(histories)
    assert sorted(row.sensor_id for row in ranked[:3]) == ["invalid", "noise", "offset"]
    assert [row.symptom for row in ranked] == [row.sensor_id for row in ranked[:3]] + [
        None
    ] * 20


def make_fleet(spark, histories, interval_minutes=60):
    """Build co-located sensors and time-aligned measurements from `{id: (type, values)}`."""
    sensors = [
        (name, sensor_type, 48.0, 2.0, 0)
        for name, (sensor_type, _) in histories.items()
    ]
    readings = [
        (name, NOW + timedelta(minutes=interval_minutes * step), value)
        for name, (_, values) in histories.items()
        for step, value in enumerate(values)
    ]
    measurements = [(i, *reading) for i, reading in enumerate(readings)]
    return make_df(spark, SENSORS, sensors), make_df(spark, MEASUREMENTS, measurements)


@pytest.mark.parametrize(
    ("levels", "n_each"), [([15, 50, 1000], 100), (range(-200, 1300, 10), 12)]
)
def test_classifies_any_number_of_types_with_identical_timestamps(
    spark, levels, n_each
):
    rng = random.Random(6)
    histories = {
        f"{level}-{n}": (f"near {level}", [rng.gauss(level, 1) for _ in range(20)])
        for level in levels
        for n in range(n_each)
    }
    predictions = to_pandas(
        sensor_types.infer_sensor_type(*make_fleet(spark, histories))
    )
    assert len(predictions) == len(histories) and predictions.suspect.mean() <= 0.02


def test_forecast_handles_fast_and_slow_drying_rates(spark):
    rng = random.Random(7)
    drying_rates = {f"bed-{n}": 7 if n < 10 else 0.5 for n in range(40)}
    histories = {
        name: (
            "humidity",
            [95 - rate * (hour % 12) + rng.gauss(0, 0.05) for hour in range(96)],
        )
        for name, rate in drying_rates.items()
    }
    forecasts = humidity.forecast_humidity(
        *make_fleet(spark, histories), NOW + timedelta(hours=72)
    )
    pdf = to_pandas(forecasts)
    errors = pdf[["predicted", "previous"]].sub(pdf.actual, axis=0).abs()
    errors_by_rate = errors.groupby(pdf.sensor_id.map(drying_rates)).median()
    assert (
        len(errors_by_rate) == 2
        and (errors_by_rate.predicted <= 0.3 * errors_by_rate.previous).all()
    )


def test_large_values_do_not_overflow_fit_or_correlation(spark):
    wave = [
        math.sin((11 + hour) * math.tau / 24) + (-1) ** hour / 10 for hour in range(48)
    ]
    histories = {
        "t": ("temperature", [1e300 * value for value in wave]),
        "h": ("humidity", wave),
    }
    (fit,) = daily_cycles.fit_daily_cycles(*make_fleet(spark, histories)).collect()
    assert (fit.sin_weight, fit.rmse) == pytest.approx((1e300, 1e299))
    (pair,) = humidity_temperature_correlation(*make_fleet(spark, histories)).collect()
    assert pair.correlation == pytest.approx(1)
