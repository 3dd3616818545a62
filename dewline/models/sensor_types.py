"""Infer a sensor's type from its readings, to detect incorrect registrations.

Each sensor's readings are aggregated into a feature profile, which is bucketed into grids of
several resolutions over feature subspaces. In every cell that contains a sensor, the *other*
sensors vote for their most common type, weighted by how many of them agree. Training thus reduces
to counting types per cell, which supports any number of types and gives exact leave-one-out
predictions by subtracting one from the count.
"""

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.numbers import is_finite
from dewline.functions.times import time_of_day_radians, epoch_micros
from dewline.operators.selection import key_by_sensor_id
from dewline.runtime import materialize
from dewline.scaling.hot_keys import lookup

# The empirical CDF at these bounds summarizes a sensor's value distribution, robustly to spikes.
_BUCKET_BOUNDS = (0, *(2**power for power in range(2, 8)), 2**11, 2**17)
_BUCKET_SHARE_COLUMNS = tuple(f"up_to_{bound}" for bound in _BUCKET_BOUNDS)

# Maps a grid's features to the number of times its cell width, initially 1, is halved.
_FEATURE_SUBSPACES = {
    ("level",): 12,
    ("level", "spread"): 6,
    ("level", "sine", "cosine"): 2,
    ("level", "spread", "sine", "cosine", "trend"): 2,
    _BUCKET_SHARE_COLUMNS: 2,
    (*_BUCKET_SHARE_COLUMNS, "sine", "cosine"): 1,
}
_SHIFTS_PER_GRID = 2
_SHARPNESS = 8


def infer_sensor_type(
    sensors: DataFrame, measurements: DataFrame, min_readings: int = 20, seed: int = 0
) -> DataFrame:
    """Return a ``predicted_type`` and a mismatch flag for each sensor with enough finite readings.

    A sensor's own registered type is excluded from the vote, unless there is no other sensor.
    Neither ids nor positions are used as features.
    """
    profiles = materialize(
        _build_sensor_profiles(measurements)
        .filter(F.col("n_readings") >= min_readings)
        .join(
            key_by_sensor_id(sensors, F.col("type").alias("registered_type")),
            "sensor_id",
        )
        .select(
            "sensor_id",
            "n_readings",
            "registered_type",
            _assign_grid_cells(seed).alias("cell"),
        )
    )
    sensor_cells = profiles.withColumn("cell", F.explode("cell"))

    def exclude_own_vote(type_count: Column) -> Column:
        is_own_type = (type_count["type"] == F.col("registered_type")).cast("long")
        return F.struct(
            (type_count["n"] - is_own_type).alias("n"), type_count["type"].alias("type")
        )

    # The cell size includes the sensor itself, so a single neighbour gives a vote share of only 0.5.
    weight = F.pow(F.col("vote.n") / F.col("size"), _SHARPNESS)
    sensor_columns = ["sensor_id", "n_readings", "registered_type"]
    return (
        lookup(
            sensor_cells,
            materialize(_get_top_types_per_cell(sensor_cells)),
            ["cell"],
            spread_by="sensor_id",
        )
        .withColumn("vote", F.array_max(F.transform("leaders", exclude_own_vote)))
        .groupBy(*sensor_columns, "vote.type")
        .agg(F.round(F.sum(weight), 12).alias("weight"), F.sum("vote.n").alias("n"))
        .groupBy(*sensor_columns)
        .agg(F.max(F.struct("weight", "n", "type"))["type"].alias("predicted_type"))
        .withColumn("suspect", F.col("predicted_type") != F.col("registered_type"))
    )


def _build_sensor_profiles(measurements: DataFrame) -> DataFrame:
    """Compute each sensor's level, spread, distribution and correlations with time of day and date."""
    value = F.col("value")
    angle = time_of_day_radians(F.col("ts"))
    # A signed log scale makes meter totals and wind speeds comparable, and dampens error codes.
    log_value = F.signum(value) * F.log1p(F.abs(value))

    def correlate_with(other: Column) -> Column:
        stddev_product = F.stddev_pop(log_value) * F.stddev_pop(other)
        return F.coalesce(
            F.try_divide(F.covar_pop(log_value, other), stddev_product), F.lit(0.0)
        )

    features = {
        "level": F.avg(log_value),
        "spread": F.stddev_pop(F.abs(log_value)),
        "sine": correlate_with(F.sin(angle)),
        "cosine": correlate_with(F.cos(angle)),
        "trend": correlate_with(epoch_micros(F.col("ts"))),
        **{
            f"up_to_{bound}": F.avg((value <= bound).cast("int"))
            for bound in _BUCKET_BOUNDS
        },
    }
    rounded = (F.round(feature, 6).alias(name) for name, feature in features.items())
    finite_readings = measurements.filter(is_finite(value))
    return finite_readings.groupBy("sensor_id").agg(
        F.count("*").alias("n_readings"), *rounded
    )


def _assign_grid_cells(seed: int) -> Column:
    """Return a profile's cell ids: one shared by all sensors, then one per randomly shifted grid."""
    rng, cells = random.Random(seed), ["0L"]
    for features, max_depth in _FEATURE_SUBSPACES.items():
        for scale in [2**n for n in range(max_depth + 1)] * _SHIFTS_PER_GRID:
            coordinates = (
                f"floor({name} * {scale} + {rng.random()}D)" for name in features
            )
            cells.append(f"xxhash64({len(cells)}, {', '.join(coordinates)})")
    return F.expr(f"array({', '.join(cells)})")


def _get_top_types_per_cell(sensor_cells: DataFrame) -> DataFrame:
    """Return each cell's ``size`` and two most common types, enough for a leave-one-out vote."""
    cell_window = Window.partitionBy("cell")
    return (
        sensor_cells.groupBy("cell", F.col("registered_type").alias("type"))
        .agg(F.count("*").alias("n"))
        .withColumn(
            "place",
            F.row_number().over(cell_window.orderBy(F.desc("n"), F.desc("type"))),
        )
        .groupBy("cell")
        .agg(
            F.sum("n").alias("size"),
            F.collect_list(F.when(F.col("place") <= 2, F.struct("n", "type"))).alias(
                "leaders"
            ),
        )
    )
