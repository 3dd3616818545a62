"""Tests that compare each catalog query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dewline.plans import (
    history_sql,
    live_sql,
    messages_sql,
    panels_sql,
    retirement_sql,
    sprinklers_sql,
    storage_sql,
    terrain_sql,
)
from dewline.plans.catalog import QUERIES
from tests.compare import assert_matches_sql

STATEMENTS = {
    name.lower(): sql
    for module in (
        history_sql,
        live_sql,
        messages_sql,
        panels_sql,
        retirement_sql,
        sprinklers_sql,
        storage_sql,
        terrain_sql,
    )
    for name, sql in vars(module).items()
    if name.lower() in QUERIES
}

# Queries that use a different plan when a key is skewed or a table is too large to broadcast.
GROUP_SPLITTING_QUERIES = """
    position_history refresh_dashboard map_centers selected_sensors selected_measurements
    measurement_counts measurements_by_type rolling_mean sensor_series sprinkler_status
    manual_commands session_command_conflicts threshold_sweep watering_episodes peak_open_valves
    manual_override_effects cleanup_period_sweep sensor_outages stuck_sensors reading_spikes
    type_stats_by_period downsample_charts nearest_thermometer humidity_temperature_correlation
    estimate_silent_sprinklers irrigation_zones stream_repeated_messages stream_valve_changes
    stream_request_feedback stream_rolling_mean deadband_sweep resample_series
""".split()

# On the extreme dataset, these queries return years outside Python's datetime range, or numbers so
# large that DuckDB overflows or formats them differently. They are only smoke-tested there.
NOT_COMPARABLE_ON_EXTREMES = """
    resample_series stream_window_stats format_value ingest_log humidity_temperature_correlation
""".split()

CASES = [
    *(
        (name, "spark", dir_fixture)
        for name in STATEMENTS
        for dir_fixture in ("sample_dir", "awkward_dir")
    ),
    *((name, "cramped", "awkward_dir") for name in GROUP_SPLITTING_QUERIES),
    *(
        (name, "spark", dir_fixture)
        for name in QUERIES
        for dir_fixture in ("extreme_dir", "empty_dir")
    ),
]


def _check_case(case, spark, data_dir):
    name, _, dir_fixture = case
    result = QUERIES[name](spark, data_dir)
    if name in STATEMENTS and not (
        dir_fixture == "extreme_dir" and name in NOT_COMPARABLE_ON_EXTREMES
    ):
        assert_matches_sql(result, STATEMENTS[name], data_dir)
    else:
        assert (len(result.toArrow()) == 0) == (dir_fixture == "empty_dir")


@pytest.fixture(scope="module")
def outcomes(request):
    """Yield a future per selected case. Cases run concurrently as each mostly waits on Spark."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.originalname == "test_query_gives_the_stated_result"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(_check_case, case, *map(request.getfixturevalue, case[1:]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_gives_the_stated_result(case, outcomes):
    outcomes[case].result()
