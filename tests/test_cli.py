"""End-to-end CLI tests, from landed files to exported tables."""

import pytest

from dewline.cli import main
from dewline.jobs.watering import OUTBOX
from dewline.sources.tables import MEASUREMENTS, MESSAGES, SENSORS
from dewline.streaming.commands import VALVE_CHANGES
from tests import garden
from tests.compare import assert_rows
from tests.garden import NOW, make_df


def dewline(*args):
    main(list(map(str, args)))


def test_lists_and_runs_queries(spark, sample_dir, capsys):
    dewline("queries")
    assert (
        "auto_commands: Which sprinklers should be on right now."
        in capsys.readouterr().out
    )
    dewline("query", "auto_commands", sample_dir)
    assert "arrosage/commande/" in capsys.readouterr().out


def test_query_accepts_as_of_threshold_and_filter_options(spark, tmp_path):
    sensors, measurements = garden.make_sensors_and_measurements(spark)
    sensors.write.partitionBy("type").parquet(SENSORS.path_in(tmp_path))
    measurements.write.parquet(MEASUREMENTS.path_in(tmp_path))
    output_paths = (str(tmp_path / f"output-{i}") for i in range(9))

    def run_query(query, *options):
        dewline(
            "query",
            query,
            tmp_path,
            "--output",
            output_path := next(output_paths),
            *options,
        )
        return spark.read.parquet(output_path)

    commands = run_query("auto_commands", "--threshold", 31).select(
        "sensor_id", "command"
    )
    assert_rows(commands, [("h1", "ON"), ("h2", "ON")])
    assert_rows(
        run_query("inactive_sensors", "--as-of", NOW.isoformat()).select("id"),
        [("t1",)],
    )
    assert run_query("inactive_sensors").count() == 3
    series = run_query(
        "sensor_series", "--types", "humidity", "--sensor-ids", "h2", "t1"
    )
    assert_rows(series.select("id"), [(7,)])
