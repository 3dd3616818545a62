"""Geospatial operators on sensors.

Distances are great-circle distances and are correct across the antimeridian. A position that is out
of range or (0, 0) is invalid, and its sensor is excluded from both sides of neighbour searches.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline import defaults
from dewline.defaults import SPRINKLER_TYPE, THERMOMETER_TYPE
from dewline.functions import geo
from dewline.functions.numbers import (
    OVERFLOW_THRESHOLD,
    DOWNSCALE_FACTOR,
    clamp,
    is_finite,
)
from dewline.functions.rule import ON, watering_command
from dewline.functions.times import timestamp_literal, is_stale
from dewline.operators.irrigation import with_latest_reading
from dewline.operators.selection import (
    key_by_sensor_id,
    filter_sensors_by_type,
    sprinkler_sensors,
)
from dewline.operators.series import hourly_values
from dewline.runtime import get_group_limit, materialize
from dewline.scaling import neighbours
from dewline.scaling.hot_keys import lookup, prefilter_by_keys

# Latitude limit of the Web Mercator projection.
_MAX_MAP_LATITUDE = 85

_LOCATION_COLUMNS = ["latitude", "longitude"]

# Target number of colocated sensors of each type per tile, to limit a task's pairwise comparisons.
_SENSORS_PER_TILE = 64


def map_tiles(
    sensors: DataFrame,
    measurements: DataFrame,
    threshold: float = defaults.THRESHOLD,
    max_zoom: int = defaults.MAP_ZOOM,
) -> DataFrame:
    """Compute sensor, sprinkler and dry sprinkler counts and mean humidity per non-empty map tile.

    Sensors are aggregated once at ``max_zoom``, then rolled up to every lower zoom level.
    """
    is_sprinkler = F.col("type") == SPRINKLER_TYPE
    humidity = F.when(is_sprinkler, F.col("value"))
    x, y = geo.map_tile(max_zoom)
    max_zoom_tiles = (
        with_latest_reading(
            sensors.filter(geo.within_latitude(_MAX_MAP_LATITUDE)), measurements
        )
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(
            F.count("*").alias("n_sensors"),
            F.count_if(is_sprinkler).alias("n_sprinklers"),
            F.count_if(watering_command(humidity, threshold) == ON).alias("n_dry"),
            F.count(humidity).alias("n_measured"),
            F.sum(humidity).alias("total"),
        )
    )
    return (
        max_zoom_tiles.withColumn(
            "zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
        )
        .withColumn("coarser", max_zoom - F.col("zoom"))
        .groupBy(
            "zoom",
            F.expr("shiftright(x, coarser)").alias("tile_x"),
            F.expr("shiftright(y, coarser)").alias("tile_y"),
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_sensors", "n_sprinklers", "n_dry")
            ),
            F.try_divide(F.sum("total"), F.sum("n_measured")).alias("mean_humidity"),
        )
    )


def nearest_thermometer(
    sensors: DataFrame, measurements: DataFrame, radius_m: float = 1000.0
) -> DataFrame:
    """Find each sprinkler's nearest thermometer with data in ``radius_m``, and its latest value."""
    geolocated = sensors.filter(geo.has_valid_location())
    position = geo.position_struct().alias("place")
    thermometers = materialize(
        with_latest_reading(
            filter_sensors_by_type(geolocated, [THERMOMETER_TYPE]), measurements
        )
        .filter(F.col("value").isNotNull())
        .select(F.struct("sensor_id", "value").alias("point"), position)
    )
    query_points = sprinkler_sensors(geolocated).select(
        F.col("id").alias("probe"), position
    )
    matches = neighbours.find_nearest(query_points, thermometers, radius_m).selectExpr(
        "probe AS sensor_id",
        "point.sensor_id AS thermometer_id",
        "distance_m",
        "point.value AS temperature",
    )
    return key_by_sensor_id(sprinkler_sensors(sensors)).join(
        matches, "sensor_id", "left"
    )


def estimate_silent_sprinklers(
    sensors: DataFrame,
    measurements: DataFrame,
    as_of: datetime,
    inactivity_timeout: timedelta = defaults.INACTIVITY_TIMEOUT,
    radius_m: float = 500.0,
) -> DataFrame:
    """Estimate the humidity at sprinklers with stale or no readings from their active neighbours.

    Each neighbour's latest value is weighted by inverse squared distance, with a 1 m minimum distance.
    """
    is_inactive = F.coalesce(
        is_stale(F.col("ts"), timestamp_literal(as_of), inactivity_timeout), F.lit(True)
    )
    sprinklers = materialize(
        with_latest_reading(sprinkler_sensors(sensors), measurements).withColumn(
            "is_silent", is_inactive
        )
    )
    geolocated = sprinklers.filter(geo.has_valid_location()).withColumn(
        "place", geo.position_struct()
    )
    estimates = neighbours.inverse_distance_means(
        geolocated.filter("is_silent"),
        geolocated.filter("NOT is_silent"),
        radius_m,
        nearest_m=1.0,
    )
    inactive = sprinklers.filter("is_silent")
    with_estimates = lookup(
        inactive, materialize(estimates), _LOCATION_COLUMNS, "sensor_id", "left"
    )
    return with_estimates.fillna({"n_neighbours": 0}).select(
        "sensor_id", "n_neighbours", "estimate"
    )


def irrigation_zones(
    sensors: DataFrame,
    measurements: DataFrame,
    threshold: float = defaults.THRESHOLD,
    link_distance_m: float = 2 * defaults.MAP_CIRCLE_RADIUS_M,
) -> DataFrame:
    """Assign each sprinkler a zone and a command based on the zone's mean humidity.

    A zone is a connected component of sprinklers linked within ``link_distance_m`` (by default,
    when their map circles touch), identified by its minimum sensor id. The mean is rounded to six
    decimals before applying the rule, so that summation order can't change the command.
    """
    sprinklers = materialize(
        with_latest_reading(sprinkler_sensors(sensors), measurements)
    )
    geolocated = sprinklers.filter(geo.has_valid_location()).withColumn(
        "place", geo.position_struct()
    )
    clustered = materialize(
        neighbours.cluster_by_distance(geolocated, "sensor_id", link_distance_m).drop(
            "place"
        )
    )
    zones = clustered.groupBy("group").agg(
        F.min("sensor_id").alias("zone_id"),
        F.count("*").alias("zone_size"),
        F.avg("value").alias("zone_humidity"),
    )
    singleton_zones = sprinklers.filter(~geo.has_valid_location()).selectExpr(
        "sensor_id", "sensor_id AS zone_id", "1L AS zone_size", "value AS zone_humidity"
    )
    return (
        lookup(clustered, zones, ["group"], spread_by="sensor_id")
        .select(*singleton_zones.columns)
        .unionByName(singleton_zones)
        .withColumn("command", watering_command(F.round("zone_humidity", 6), threshold))
    )


def humidity_temperature_correlation(
    sensors: DataFrame, measurements: DataFrame, min_hours: int = 12
) -> DataFrame:
    """Compute Pearson correlation over shared hours for each colocated sprinkler and thermometer.

    The result is null if either series is constant. Locations with many sensors are split into
    tiles with a few of each type. Data is partitioned by tile, so hourly pairs are never shuffled.
    """
    tiled_sensors = materialize(_tile_colocated_sensors(sensors))
    finite_readings = prefilter_by_keys(
        measurements, tiled_sensors, ["sensor_id"]
    ).filter(is_finite(F.col("value")))
    tile_keys = [*_LOCATION_COLUMNS, "row", "column"]

    def collect_readings(sensor_type: str, field_name: str) -> Column:
        reading = F.struct(
            F.col("sensor_id").alias(f"{field_name}_id"),
            F.col("value").alias(field_name),
        )
        return F.collect_list(F.when(F.col("type") == sensor_type, reading))

    # Downscale to avoid overflow; scaling all of a sensor's values doesn't affect the correlation.
    needs_downscaling = (
        F.max(F.abs("value")).over(Window.partitionBy("sensor_id")) > OVERFLOW_THRESHOLD
    )
    hourly_readings = (
        hourly_values(finite_readings)
        .withColumn(
            "value",
            F.col("value") * F.when(needs_downscaling, DOWNSCALE_FACTOR).otherwise(1.0),
        )
        .join(tiled_sensors, "sensor_id")
        .repartition(*tile_keys)
        .groupBy(*tile_keys, "hour")
        .agg(
            collect_readings(SPRINKLER_TYPE, "humidity").alias("humidities"),
            collect_readings(THERMOMETER_TYPE, "temperature").alias("temperatures"),
        )
    )
    both_vary = F.expr(
        "min(humidity) < max(humidity) AND min(temperature) < max(temperature)"
    )
    pearson = F.try_divide(
        F.covar_pop("humidity", "temperature"),
        F.stddev_pop("humidity") * F.stddev_pop("temperature"),
    )
    return (
        hourly_readings.select(*tile_keys, "temperatures", F.inline("humidities"))
        .select(*tile_keys, "humidity_id", "humidity", F.inline("temperatures"))
        .groupBy(*tile_keys, "humidity_id", "temperature_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.when(both_vary & is_finite(pearson), clamp(pearson, -1.0, 1.0)).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_hours") >= min_hours)
        .drop(*tile_keys)
    )


def _tile_colocated_sensors(sensors: DataFrame) -> DataFrame:
    """Assign colocated sprinklers and thermometers to tiles, with one record per sensor and tile.

    A sprinkler is replicated across one ``row`` of tiles, and a thermometer across one ``column``.
    """
    climate_sensors = filter_sensors_by_type(
        sensors, [SPRINKLER_TYPE, THERMOMETER_TYPE]
    )
    sensors_with_fix = key_by_sensor_id(
        climate_sensors.filter(geo.has_gps_fix()), "type", *_LOCATION_COLUMNS
    )
    is_sprinkler = F.col("type") == SPRINKLER_TYPE
    tile_size = min(
        _SENSORS_PER_TILE, math.isqrt(get_group_limit(sensors.sparkSession))
    )
    grid_sizes = sensors_with_fix.groupBy(*_LOCATION_COLUMNS).agg(
        F.ceil(F.count_if(is_sprinkler) / tile_size).alias("n_rows"),
        F.ceil(F.count_if(~is_sprinkler) / tile_size).alias("n_columns"),
    )

    def explode_tile_indices(n_tiles: Column, is_hashed: Column) -> Column:
        hash_bucket = F.array(F.pmod(F.xxhash64("sensor_id"), n_tiles))
        return F.explode(
            F.when(is_hashed, hash_bucket).otherwise(F.sequence(F.lit(0), n_tiles - 1))
        )

    return (
        lookup(
            sensors_with_fix,
            grid_sizes.filter("n_rows > 0 AND n_columns > 0"),
            _LOCATION_COLUMNS,
            spread_by="sensor_id",
        )
        .withColumn("row", explode_tile_indices(F.col("n_rows"), is_sprinkler))
        .withColumn("column", explode_tile_indices(F.col("n_columns"), ~is_sprinkler))
    )
