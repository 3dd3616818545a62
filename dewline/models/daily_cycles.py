"""A model of each thermometer's daily temperature cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.defaults import THERMOMETER_TYPE
from dewline.functions.numbers import OVERFLOW_THRESHOLD, DOWNSCALE_FACTOR, is_finite
from dewline.functions.times import time_of_day_radians
from dewline.operators.selection import key_by_sensor_id, filter_sensors_by_type


def fit_daily_cycles(
    sensors: DataFrame, measurements: DataFrame, min_hours: int = 12
) -> DataFrame:
    """Fit ``base_level + sin_weight * sin(t) + cos_weight * cos(t)`` by least squares.

    ``t`` is the time of day as an angle. A thermometer is fitted if its finite readings fall in at
    least ``min_hours`` of the day's 24 hours. The fit needs only means and covariances, so all
    sensors are solved in closed form from one aggregation, without collecting their readings.
    """
    thermometers = key_by_sensor_id(filter_sensors_by_type(sensors, [THERMOMETER_TYPE]))
    angle = time_of_day_radians(F.col("ts"))
    points = measurements.filter(is_finite(F.col("value"))).withColumns(
        {
            "s": F.sin(angle),
            "c": F.cos(angle),
            "v": F.col("value"),
            "w": F.col("value") * DOWNSCALE_FACTOR,
        }
    )
    covariance_pairs = ("ss", "cc", "sc", "vv", "sv", "cv", "ww", "sw", "cw")
    moments = (
        points.groupBy("sensor_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(ts))"))).alias("n_hours"),
            (F.max(F.abs("v")) > OVERFLOW_THRESHOLD).alias("is_huge"),
            *(F.avg(name).alias(name) for name in "scvw"),
            *(F.covar_pop(*pair).alias(pair) for pair in covariance_pairs),
        )
        .filter(F.col("n_hours") >= min_hours)
        .join(thermometers, "sensor_id", "left_semi")
    )

    ss, cc, sc, needs_scaling = map(F.col, ("ss", "cc", "sc", "is_huge"))
    v, vv, sv, cv = (
        F.when(needs_scaling, F.col(name.replace("v", "w"))).otherwise(F.col(name))
        for name in ("v", "vv", "sv", "cv")
    )
    scale = F.when(needs_scaling, 1 / DOWNSCALE_FACTOR).otherwise(1.0)
    determinant = ss * cc - sc * sc
    sin_weight = F.try_divide(sv * cc - cv * sc, determinant)
    cos_weight = F.try_divide(cv * ss - sv * sc, determinant)
    residual_variance = F.abs(vv - sin_weight * sv - cos_weight * cv)
    return moments.select(
        "sensor_id",
        "n_readings",
        ((v - sin_weight * F.col("s") - cos_weight * F.col("c")) * scale).alias(
            "base_level"
        ),
        (sin_weight * scale).alias("sin_weight"),
        (cos_weight * scale).alias("cos_weight"),
        (F.sqrt(residual_variance) * scale).alias("rmse"),
    )
