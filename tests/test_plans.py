"""Tests for the physical plan properties that keep the core queries efficient at scale."""

import re

import pytest

from dewline.operators.activity import active_sensors
from dewline.operators.series import resample_series
from dewline.plans.catalog import QUERIES
from dewline.plans.inputs import LOG_END, load_sensors_and_measurements


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    history_plan = plan_of(QUERIES["sensor_history"](spark, sample_dir, "h1"))
    readings_plan = plan_of(QUERIES["validate_readings"](spark, sample_dir))
    cleanup_plan = plan_of(
        active_sensors(*load_sensors_and_measurements(spark, sample_dir), LOG_END)
    )
    assert "EqualTo(sensor_id,h1)" in history_plan
    assert "StringStartsWith(topic,garden/sensor/)" in readings_plan
    assert "GreaterThanOrEqual(ts,2025-06-07T23:30)" in cleanup_plan
    assert "ReadSchema: struct<sensor_id:string,ts:timestamp_ntz>" in cleanup_plan


def test_validation_runs_in_jvm_and_is_not_duplicated_in_filters(
    spark, sample_dir, plan_of
):
    readings = QUERIES["validate_readings"](spark, sample_dir)
    plan = plan_of(readings)
    assert set(extract_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    # The JVM doesn't JIT-compile methods over 8000 bytes, so they run several times slower.
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(readings, "codegen"))
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    "name",
    [
        "auto_commands",
        "sprinkler_status",
        "type_stats",
        "inactive_sensors",
        "measurement_count",
    ],
)
def test_measurements_are_scanned_once_and_aggregated_before_shuffle(
    cramped, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](cramped, sample_dir))
    assert plan.count("measurements.parquet") == 1
    after_scan = extract_operators(plan.partition("measurements.parquet")[2])
    assert after_scan[after_scan.index("Exchange") - 1].endswith("Aggregate")
    assert "Broadcast" not in plan


def test_split_window_and_join_share_one_measurements_shuffle(
    cramped, sample_dir, plan_of
):
    plan = plan_of(QUERIES["sensor_series"](cramped, sample_dir))
    assert plan.count("measurements.parquet") == 1
    assert extract_operators(plan).count("Exchange") == 2
    assert len(re.findall(r"hashpartitioning\(sensor_id#\d+, span#", plan)) == 2


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_sensors_are_filtered_before_window(request, session, sample_dir, plan_of):
    series = QUERIES["sensor_series"](
        request.getfixturevalue(session), sample_dir, ["wind"]
    )
    operators = extract_operators(plan_of(series))
    assert max(
        i for i, op in enumerate(operators) if op.endswith("Join")
    ) < operators.index("Window")


def test_resampling_sorts_once_after_shuffle(spark, plan_of):
    measurements = spark.range(100).selectExpr(
        "id",
        "string(id % 7) AS sensor_id",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 MINUTE * id AS ts",
        "double(id) AS value",
    )
    operators = extract_operators(plan_of(resample_series(measurements)))
    expensive_operators = ["Exchange", "Sort", "Generate"]
    assert [op for op in operators if op in expensive_operators] == expensive_operators
