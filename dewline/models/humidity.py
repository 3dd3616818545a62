"""Forecast humidity and watering need for each sprinkler.

The soil's drying rate varies by sprinkler, and is higher by day and when the soil is wet. Both
models are linear in features that capture this, are shared by the whole fleet, and are trained only
on data before ``test_from``. The log is first aggregated to one row per sprinkler and hour, which
bounds the size of every window here.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions.numbers import clamp, is_finite
from dewline.functions.times import HOUR, timestamp_literal, period_number, period_start
from dewline.operators.selection import key_by_sensor_id, sprinkler_sensors
from dewline.operators.series import latest_measurement_agg
from dewline.runtime import materialize

_LOOKBACK_HOURS = 48
_IRLS_ITERATIONS = 2
# An error of this multiple of the median error halves an example's weight.
_CAUCHY_SCALE_FACTOR = 3


def _sensor_hour_window() -> WindowSpec:
    return Window.partitionBy("sensor_id").orderBy("hour")


def _build_hourly_history(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return each sprinkler's state as of the end of every hour that has a reading.

    ``pace`` is the rolling median of the hourly changes, with no outlier filtering. Waterings and
    error codes are too rare to affect the median.
    """
    hourly = (
        measurements.filter(is_finite(F.col("value")))
        .groupBy("sensor_id", period_number(F.col("ts"), HOUR).alias("hour"))
        .agg(
            latest_measurement_agg()["value"].alias("value"),
            F.min("value").alias("lowest"),
        )
        .join(key_by_sensor_id(sprinkler_sensors(sensors)), "sensor_id", "left_semi")
    )
    has_previous_hour = F.lag("hour").over(_sensor_hour_window()) == F.col("hour") - 1
    change = _humidity_delta(F.col("value"), F.lag("value").over(_sensor_hour_window()))
    lookback_window = _sensor_hour_window().rangeBetween(1 - _LOOKBACK_HOURS, 0)
    return (
        hourly.withColumn("change", F.when(has_previous_hour, change))
        .withColumn(
            "changes", F.sort_array(F.collect_list("change").over(lookback_window))
        )
        .withColumn(
            "pace", F.expr("coalesce(get(changes, int((size(changes) - 1) / 2)), 0)")
        )
        .withColumn("ends_at", period_start(F.col("hour") + 1, HOUR))
    )


def _humidity_delta(later: Column, earlier: Column) -> Column:
    """Return the humidity change clamped to [-100, 100], a range only error codes can exceed."""
    return clamp(later - earlier, -100.0, 100.0)


def _drying_features() -> list[Column]:
    angle = F.pmod(F.col("hour"), F.lit(24)) * (2 * math.pi / 24)
    harmonics = [F.sin(angle), F.cos(angle), F.sin(2 * angle), F.cos(2 * angle)]
    rate = F.col("pace")
    scaled_humidity = clamp(F.col("value"), 0.0, 100.0) / 100
    rate_features = [rate, *(rate * harmonic for harmonic in harmonics)]
    residual = F.coalesce("change", rate) - rate
    return [
        scaled_humidity,
        # A small residual in the last hour is mean-reverting noise; a large one is uninformative.
        residual / (1 + F.pow(residual / 3, 4)),
        *harmonics,
        *rate_features,
        *(scaled_humidity * feature for feature in rate_features),
    ]


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return materialize(examples).withColumn("features", array_to_vector("features"))


def forecast_humidity(
    sensors: DataFrame, measurements: DataFrame, test_from: datetime
) -> DataFrame:
    """Return each sprinkler's hourly ``predicted`` and ``actual`` humidity from ``test_from`` on.

    The model forecasts the change since the ``previous`` hour. It is trained on all earlier hours
    with a robust loss, since waterings and error codes are unpredictable outliers that would bias
    ordinary least squares.
    """
    hourly = _build_hourly_history(sensors, measurements)
    has_next_hour = F.lead("hour").over(_sensor_hour_window()) == F.col("hour") + 1
    examples = _vectorize_features(
        hourly.select(
            "sensor_id",
            F.col("ends_at").alias("hour_start"),
            F.col("value").alias("previous"),
            F.when(has_next_hour, F.lead("value").over(_sensor_hour_window())).alias(
                "actual"
            ),
            "pace",
            F.array(*_drying_features()).alias("features"),
        ).filter(F.col("actual").isNotNull())
    ).withColumn(
        "label", _humidity_delta(F.col("actual"), F.col("previous")) - F.col("pace")
    )

    training = examples.filter(
        F.col("hour_start") <= timestamp_literal(test_from - HOUR)
    )
    test = examples.filter(F.col("hour_start") >= timestamp_literal(test_from))
    if training.isEmpty():
        test = test.withColumn("prediction", F.lit(0.0))
    else:
        test = _fit_robust_regression(training).transform(test)
    predicted = (F.col("previous") + F.col("pace") + F.col("prediction")).alias(
        "predicted"
    )
    return test.select("sensor_id", "hour_start", "previous", "actual", predicted)


def _fit_robust_regression(training: DataFrame) -> LinearRegressionModel:
    """Fit a linear model under Cauchy loss by iteratively reweighted least squares (IRLS)."""
    error, scored = F.abs(F.col("label")), training
    for _ in range(_IRLS_ITERATIONS):
        # Rounding reduces cardinality, which limits the memory an exact median needs.
        (median_error,) = scored.agg(
            F.exp(F.median(F.round(F.log(error + 1e-6), 1)))
        ).first()
        weight = 1 / (1 + F.pow(error / (_CAUCHY_SCALE_FACTOR * median_error), 2))
        weighted = scored.select("features", "label", weight.alias("weight"))
        model = LinearRegression(
            regParam=1e-3, solver="normal", weightCol="weight"
        ).fit(weighted)
        error = F.abs(F.col("label") - F.col("prediction"))
        scored = model.transform(training)
    return model


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the median absolute error of `forecast_humidity` and of a previous-value baseline."""

    def median_error(prediction_col: str) -> Column:
        return F.percentile_approx(F.abs(F.col(prediction_col) - F.col("actual")), 0.5)

    return forecasts.agg(
        F.count("*").alias("n_forecasts"),
        median_error("predicted").alias("model_error"),
        median_error("previous").alias("naive_error"),
    )


def predict_watering_need(
    sensors: DataFrame,
    measurements: DataFrame,
    test_from: datetime,
    threshold: float = defaults.THRESHOLD,
    horizon_hours: int = 3,
) -> DataFrame:
    """Predict the probability that each closed valve opens within ``horizon_hours``.

    Predictions are made at every full hour from ``test_from`` on. ``turned_dry`` is the actual
    outcome within the horizon. Training uses only the examples whose whole horizon lies before
    ``test_from``.
    """
    horizon_window = _sensor_hour_window().rangeBetween(1, horizon_hours)
    lookback_window = _sensor_hour_window().rangeBetween(1 - horizon_hours, 0)

    def log_margin(value: Column) -> Column:
        return F.log1p(clamp(value - threshold, 0.0, 100.0))

    features = [
        *_drying_features(),
        log_margin(F.col("value")),
        log_margin(F.col("lowest_lately")),
    ]
    examples = _vectorize_features(
        _build_hourly_history(sensors, measurements)
        .withColumn("lowest_lately", F.min("lowest").over(lookback_window))
        .select(
            "sensor_id",
            F.col("ends_at").alias("decided_at"),
            F.col("value").alias("latest_value"),
            (F.min("lowest").over(horizon_window) < threshold).alias("turned_dry"),
            F.array(*features).alias("features"),
        )
        .filter((F.col("latest_value") >= threshold) & F.col("turned_dry").isNotNull())
    ).withColumn("label", F.col("turned_dry").cast("double"))

    training = examples.filter(
        F.col("decided_at") <= timestamp_literal(test_from - horizon_hours * HOUR)
    )
    test = examples.filter(F.col("decided_at") >= timestamp_literal(test_from))
    (positive_rate,) = training.agg(F.avg("label")).first()
    if positive_rate in (None, 0.0, 1.0):
        test = test.withColumn(
            "probability", F.lit(0.5 if positive_rate is None else positive_rate)
        )
    else:
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training)
        test = model.transform(test).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return test.select(
        "sensor_id", "decided_at", "latest_value", "turned_dry", "probability"
    )
