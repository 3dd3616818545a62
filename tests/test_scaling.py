"""Test that the skew-handling utilities return exact results and balance partitions."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dewline.functions import geo
from dewline.functions.times import EPOCH
from dewline.operators.series import resample_series
from dewline.operators.valves import build_humidity_transitions
from dewline.runtime import (
    CHECKPOINT_DIR_SETTING,
    get_group_limit,
    materialize,
    get_shared_dir,
)
from dewline.scaling import neighbours
from dewline.scaling.components import connected_components
from dewline.scaling.hot_keys import lookup
from dewline.scaling.medians import exact_median
from dewline.scaling.spans import Spans
from dewline.sources.tables import SENSORS
from tests import garden
from tests.compare import assert_rows, collect_sorted_rows
from tests.garden import NOW, make_df

N_ROWS = 30_000


@pytest.fixture(scope="module")
def wide(spark):
    """A session with many small shuffle partitions that detects hot keys from a partial sample."""
    session = spark.newSession()
    session.conf.set("spark.dewline.groupLimit", 1000)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def flooded(wide):
    """Skewed measurements with unevenly spaced ids and a third of the rows from one sensor."""
    return wide.range(N_ROWS).selectExpr(
        "id * id * id AS id",
        "IF(id % 3 = 0, 'h1', string(id % 500)) AS sensor_id",
        "double(pmod(hash(id), 1000)) AS value",
    )


def largest_partition_fraction(df):
    sizes = df.groupBy(F.spark_partition_id()).count()
    return sizes.agg(F.max("count") / F.sum("count")).first()[0]


def test_resample_is_exact_for_hot_key_with_ties_and_late_rows(flooded):
    offset_sql = "INTERVAL 1 MINUTE * (pmod(hash(id, 1), 3000) - 1500)"
    log_df = flooded.withColumn(
        "ts", F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {offset_sql}")
    )
    step, latest = timedelta(minutes=15), {}
    for ts, _, sensor_id, value in sorted(
        collect_sorted_rows(log_df.select("ts", "id", "sensor_id", "value"))
    ):
        grid_times = (ts + (EPOCH - ts) % step + i * step for i in range(3))
        latest |= {
            (sensor_id, grid_ts): (value, ts)
            for grid_ts in grid_times
            if grid_ts - ts <= 2 * step
        }
    assert_rows(
        resample_series(log_df), [(*key, *reading) for key, reading in latest.items()]
    )


def test_spans_compute_exact_lag_without_partition_skew(flooded):
    spans = Spans(flooded, "id", lead_in=5)
    sensor_window = Window.partitionBy("sensor_id").orderBy("id")
    lagged_df = spans.label(flooded).withColumn(
        "before", F.lag("id", 5).over(spans.window)
    )
    actual = spans.own_rows(lagged_df).select("id", "before").dropna()
    expected = flooded.select("id", F.lag("id", 5).over(sensor_window)).dropna()
    assert_rows(actual, collect_sorted_rows(expected))
    assert (
        largest_partition_fraction(actual)
        < 0.1
        < 0.3
        < largest_partition_fraction(expected)
    )


def test_running_aggregates_propagate_across_spans(flooded):
    spans = Spans(flooded, "id")
    df = flooded.withColumns({"starts": F.col("value") < 3, "height": F.xxhash64("id")})
    numbered_df = spans.number_runs(spans.label(df), "starts", "run")
    actual = spans.max_before(numbered_df, "height", "record", only=F.col("value") < 20)

    sensor_window = Window.partitionBy("sensor_id").orderBy("id")
    previous_max = F.max("height").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.select(
        "id", F.count_if("starts").over(sensor_window), previous_max
    ).filter("value < 20")
    assert_rows(actual.select("id", "run", "record"), collect_sorted_rows(expected))


def test_identical_timestamps_are_deduplicated_before_window(wide, flooded):
    same_ts_df = flooded.withColumn("ts", F.lit(NOW.isoformat()).cast("timestamp_ntz"))
    spans, transitions_df = build_humidity_transitions(
        make_df(wide, SENSORS, garden.SENSORS), same_ts_df
    )
    (latest_value,) = (
        flooded.filter("sensor_id = 'h1'").agg(F.max_by("value", "id")).first()
    )
    assert spans.has_piles
    assert_rows(
        transitions_df.select("sensor_id", "value", "previous"),
        [("h1", latest_value, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_salts_hot_keys_including_null(wide, flooded, how):
    df = flooded.withColumn(
        "sensor_id", F.when(F.col("id") % 3 != 1, F.col("sensor_id"))
    )
    lookup_df = make_df(
        wide,
        "sensor_id string, n int",
        [("h1", -1), *((str(n), n) for n in range(300))],
    )
    joined_df = lookup(df, lookup_df, ["sensor_id"], "id", how)
    assert_rows(joined_df, collect_sorted_rows(df.join(lookup_df, "sensor_id", how)))
    assert largest_partition_fraction(joined_df) < 0.15


def test_medians_of_large_groups_are_exact(cramped):
    rng = random.Random(2)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(1001)],
        "split": [rng.random() + 1e9 * (n % 2) for n in range(1000)],
        "extreme": [
            math.inf,
            -math.inf,
            1e308,
            -1e308,
            *(rng.random() for _ in range(300)),
        ],
        "single": [4.0],
    }
    weighted_rows = [
        (name, value, 3) for name, values in groups.items() for value in values
    ]
    actual = exact_median(
        make_df(cramped, "name string, value double, weight long", weighted_rows),
        ["name"],
    )
    assert_rows(
        actual, [(name, statistics.median(values)) for name, values in groups.items()]
    )


def test_connected_components_merges_long_chains_across_partitions(cramped):
    nodes = random.Random(3).sample(range(10**6), 200)
    chains = [nodes[:150], nodes[150:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    actual = connected_components(make_df(cramped, "a long, b long", edges))
    assert_rows(actual, [(node, min(chain)) for chain in chains for node in chain])


def distance_m(a, b):
    delta_lat = math.radians(b[0] - a[0])
    delta_lon = math.radians(b[1] - a[1])
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    half_chord = math.sqrt(
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * geo.EARTH_RADIUS_M * math.asin(half_chord)


@pytest.fixture(scope="module")
def site():
    """Coordinates spanning the antimeridian, with density increasing towards the centre."""
    rng = random.Random(4)
    stddevs = [10 ** rng.uniform(-5, -1.5) for _ in range(400)]
    return [
        (rng.gauss(-17, stddev), rng.gauss(0, stddev) % 360 - 180) for stddev in stddevs
    ]


@pytest.fixture(scope="module")
def places(cramped, site):
    rows = [(point_id, *position) for point_id, position in enumerate(site)]
    points_df = make_df(cramped, "number long, latitude double, longitude double", rows)
    return materialize(points_df.withColumn("place", geo.position_struct()))


def test_find_nearest_matches_brute_force_on_dense_site(site, places):
    probes_df = places.filter("number < 100").selectExpr("number AS probe", "place")
    points_df = places.filter("number >= 100").selectExpr("number AS point", "place")
    nearest = [
        (
            probe,
            *min(
                (distance_m(site[probe], site[point]), point)
                for point in range(100, 400)
            ),
        )
        for probe in range(100)
    ]
    assert_rows(
        neighbours.find_nearest(probes_df, points_df, 300),
        [row for row in nearest if row[1] <= 300],
    )


def test_cluster_by_distance_matches_brute_force_on_dense_site(site, places):
    expected = []
    for point_id, position in enumerate(site):
        nearby_clusters = [
            g for g in expected if any(distance_m(position, site[n]) <= 200 for n in g)
        ]
        expected = [g for g in expected if g not in nearby_clusters] + [
            {point_id}.union(*nearby_clusters)
        ]
    actual = defaultdict(set)
    for row in neighbours.cluster_by_distance(places, "number", 200).collect():
        actual[row.group].add(row.number)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert max(map(len, expected)) > get_group_limit(places.sparkSession)


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in file for file in files
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
