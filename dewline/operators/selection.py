"""Apply a viewer's type and sensor filters.

A filter of ``None`` matches everything and an empty one matches nothing. The type filter applies to
every panel; the sensor filter only to the coordinate list, map center, charts and raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline import defaults
from dewline.scaling.hot_keys import lookup
from dewline.scaling.totals import running_total

FilterValues = Sequence[str] | None

POINT_COLUMNS = ("id", "type", "latitude", "longitude")


def _matches_filter(column: str, values: FilterValues) -> Column:
    if isinstance(values, str):
        raise TypeError(f"give a list of {column}s, not the single string {values!r}")
    return F.lit(True) if values is None else F.col(column).isin(list(values))


def key_by_sensor_id(sensors: DataFrame, *columns: Column | str) -> DataFrame:
    """Select registry columns, aliasing ``id`` to the measurements join key ``sensor_id``."""
    return sensors.select(F.col("id").alias("sensor_id"), *columns)


def sensor_types(sensors: DataFrame) -> DataFrame:
    """Return each type with its sensor count, ranked by first registration."""
    types = sensors.groupBy("type").agg(
        F.min("first_seq").alias("first_seq"), F.count("*").alias("n_sensors")
    )
    # Types are free text, so their cardinality can be as high as the number of sensors.
    ranked = running_total(
        types,
        F.lit(1),
        "list_rank",
        ["first_seq", "type"],
        block=F.shiftright("first_seq", 24),
    )
    return ranked.select("type", F.col("list_rank").cast("int"), "n_sensors")


def filter_sensors_by_type(sensors: DataFrame, types: FilterValues = None) -> DataFrame:
    """Return sensors whose type exactly matches one of ``types``."""
    return sensors.filter(_matches_filter("type", types))


def sprinkler_sensors(sensors: DataFrame) -> DataFrame:
    """Return sensors that control a sprinkler."""
    return filter_sensors_by_type(sensors, [defaults.SPRINKLER_TYPE])


def map_points(sensors: DataFrame, types: FilterValues = None) -> DataFrame:
    """Return one labelled map point per sensor of the selected types."""
    return filter_sensors_by_type(sensors, types).select(*POINT_COLUMNS)


def selected_sensors(
    sensors: DataFrame, types: FilterValues = None, ids: FilterValues = None
) -> DataFrame:
    """Return the coordinates of sensors that match both the type and id filters."""
    return map_points(sensors, types).filter(_matches_filter("id", ids))


def sensor_centroid(sensors: DataFrame, types: FilterValues = None) -> DataFrame:
    """Return the arithmetic mean of the map coordinates, or no rows if the map is empty."""
    means = map_points(sensors, types).agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )
    return means.filter(F.col("latitude").isNotNull())


def map_center(
    sensors: DataFrame, types: FilterValues = None, ids: FilterValues = None
) -> DataFrame:
    """Return the first selected sensor, falling back to the centroid with a null ``center_id``.

    If ``ids`` is ``None``, the earliest registered sensor is used. An empty map returns no rows.
    """
    if ids is None:
        sort_key = F.struct("first_seq", "id")
    else:
        id_array = F.lit(list(ids)).cast("array<string>")
        sort_key = F.when(
            _matches_filter("id", ids), F.array_position(id_array, F.col("id"))
        )
    summary = filter_sensors_by_type(sensors, types).agg(
        F.min_by(F.struct("id", "latitude", "longitude"), sort_key).alias("first"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )
    return resolve_map_center(summary.filter(F.col("latitude").isNotNull()))


def resolve_map_center(summary: DataFrame, *keys: str) -> DataFrame:
    """Center the map on the ``first`` selected sensor, falling back to the mean coordinates."""
    return summary.select(
        *keys,
        F.col("first.id").alias("center_id"),
        F.coalesce("first.latitude", "latitude").alias("latitude"),
        F.coalesce("first.longitude", "longitude").alias("longitude"),
    )


def with_registry(
    measurements: DataFrame, sensors: DataFrame, *columns: str
) -> DataFrame:
    """Add registry columns to each measurement, dropping rows from unregistered sensors."""
    enriched = lookup(
        measurements, key_by_sensor_id(sensors, *columns), ["sensor_id"], spread_by="id"
    )
    return enriched.select(*measurements.columns, *columns)


def measurements_by_type(
    sensors: DataFrame, measurements: DataFrame, types: FilterValues = None
) -> DataFrame:
    """Return measurements of the selected types, each with its sensor's registered ``type``."""
    return with_registry(measurements, filter_sensors_by_type(sensors, types), "type")


def sensor_history(measurements: DataFrame, sensor_id: str) -> DataFrame:
    """Return all measurements for one sensor, whether or not it is registered."""
    return measurements.filter(F.col("sensor_id") == sensor_id)


def selected_measurements(measurements: DataFrame, selected: DataFrame) -> DataFrame:
    """Filter measurements to the sensors in ``selected`` without duplicating rows."""
    matched = lookup(
        measurements, key_by_sensor_id(selected), ["sensor_id"], "id", "left_semi"
    )
    return matched.select(*measurements.columns)


def measurement_count(measurements: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the count ``n`` of `selected_measurements` without shuffling individual rows."""
    counts = (
        measurements.groupBy("sensor_id")
        .count()
        .join(key_by_sensor_id(selected), "sensor_id")
    )
    return counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"))
