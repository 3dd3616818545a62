"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import numpy as np
import pytest

from dewline.operators import estimates
from dewline.plans import history
from dewline.plans.inputs import load_sensors_and_measurements
from dewline.plans.panels_sql import MEASUREMENTS_BY_TYPE
from tests.compare import assert_rows, collect_sorted_rows, run_sql

EXACT_ACTIVE_SENSORS = """
SELECT grain, date_trunc(grain, ts), count(*), count(DISTINCT sensor_id)
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM measurements WHERE sensor_id IS NOT NULL)
GROUP BY ALL
"""


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_root, awkward_dir):
    return str(sample_root / "sf0.1") if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def by_type(data_dir):
    return dict(
        list(run_sql(MEASUREMENTS_BY_TYPE, data_dir).to_pandas().groupby("type"))
    )


def test_approx_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, by_type
):
    actual = collect_sorted_rows(history.approx_type_quantiles(spark, data_dir))
    assert len(actual) == len(by_type) * len(estimates.PERCENTILES)
    for sensor_type, percentile, n_measurements, estimate in actual:
        values = by_type[sensor_type]["value"].to_numpy()
        values = values[np.isfinite(values)]
        assert n_measurements == len(values) and estimate in values
        assert 100 * np.mean(values < estimate) <= percentile + 0.5
        assert 100 * np.mean(values <= estimate) >= percentile - 0.5


def test_approx_distinct_sensor_count_is_within_five_percent(spark, data_dir):
    actual = collect_sorted_rows(history.approx_active_sensors(spark, data_dir))
    for row, exact in zip(
        actual,
        collect_sorted_rows(run_sql(EXACT_ACTIVE_SENSORS, data_dir)),
        strict=True,
    ):
        assert row[:3] == exact[:3]
        assert row[3] == pytest.approx(exact[3], rel=0.05, abs=2)


def test_sample_has_expected_size_and_distribution_per_type(spark, data_dir, by_type):
    sampled = history.sample_raw_rows(spark, data_dir).toArrow().to_pandas()
    assert set(sampled["type"]) == set(by_type) and sampled["id"].is_unique
    for sensor_type, sample in sampled.groupby("type"):
        population = by_type[sensor_type]
        assert len(sample) == len(sample.merge(population)) == min(200, len(population))
        assert set(sample["n_of_type"]) == {len(population)}
        for column in ("id", "value"):
            ecdfs = [
                np.searchsorted(np.sort(pdf[column]), population[column], "right")
                / len(pdf)
                for pdf in (sample, population)
            ]
            assert np.abs(np.subtract(*ecdfs)).max() < 0.2


def test_sample_selects_lowest_hashes_regardless_of_partitioning(
    spark, cramped, awkward_dir
):
    population = estimates.sample_raw_rows(
        *load_sensors_and_measurements(spark, awkward_dir), size=10**6
    )
    ranked = population.selectExpr(
        "*", "row_number() OVER (PARTITION BY type ORDER BY xxhash64(7, id)) AS place"
    )
    sensors, measurements = load_sensors_and_measurements(cramped, awkward_dir)
    actual = estimates.sample_raw_rows(
        sensors, measurements.repartition(5), size=10, seed=7
    )
    assert_rows(actual, collect_sorted_rows(ranked.where("place <= 10").drop("place")))
