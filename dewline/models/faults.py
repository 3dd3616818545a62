"""Rank sensors by their deviation from their peers, to prioritize repairs.

Baselines are estimated in two stages, both using medians for robustness to faulty sensors. The
first is the hourly value per sensor type and area. The second is the typical deviation from that
value, per type and symptom.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions import geo
from dewline.functions.numbers import clamp, is_finite
from dewline.functions.times import HOUR, period_number
from dewline.operators.selection import key_by_sensor_id
from dewline.runtime import materialize
from dewline.scaling.grid import grid_cell
from dewline.scaling.hot_keys import lookup
from dewline.scaling.totals import running_total

# Sensors needed for an area's median to tolerate a faulty one; with fewer, use the type's median.
_MIN_PEERS = 3

# Healthy sensors of a type can agree perfectly. These lower bounds on the spread keep negligible
# deviations from then scoring high: fractions of the type's value range, of its level and of a
# sensor's hours or readings, followed by an absolute minimum.
_RANGE_FLOOR = 0.02
_LEVEL_FLOOR = 0.001
_SHARE_FLOOR = 0.03
_MIN_SPREAD = 0.001

# Values are clamped to this magnitude so that sums of squares don't overflow.
_MAX_MAGNITUDE = 1e100


def score_faulty_sensors(
    sensors: DataFrame, measurements: DataFrame, area_m: float = 2000.0
) -> DataFrame:
    """Return a ``score``, ``symptom`` and ``rank`` for each registered sensor that has readings.

    The symptoms are ``offset``, ``drift``, ``noise``, ``spikes``, ``stuck`` and ``invalid``
    (infinite values). The score is the worst symptom's excess over the type's median, divided by
    the typical spread. Rank 1 is the most anomalous, and ``symptom`` is null for a score of 0.
    ``compared_with`` indicates whether the baseline comes from ``neighbours`` or, less reliably,
    the whole ``type``. ``n_hours`` is the number of hours the score is based on.
    """
    symptoms = materialize(
        _compute_symptoms(_compute_hourly_residuals(sensors, measurements, area_m))
    )
    magnitude = F.col("size")
    expected = F.when(F.col("symptom") == "invalid", 0.0).otherwise(_median(magnitude))
    spread = F.greatest(
        _quantile(magnitude, 0.75) - _median(magnitude), _median("floor")
    )
    baseline = F.struct(expected.alias("usual"), spread.alias("spread"))
    enriched = symptoms
    for name, group_keys in {
        "alike": ["type", "compared_with"],
        "all": ["type"],
    }.items():
        has_enough_peers = (F.count("*") > _MIN_PEERS) | F.lit(name == "all")
        baselines = symptoms.groupBy(*group_keys, "symptom").agg(
            F.when(has_enough_peers, baseline).alias(name)
        )
        enriched = lookup(
            enriched,
            materialize(baselines),
            [*group_keys, "symptom"],
            spread_by="sensor_id",
        )
    baseline = F.coalesce("alike", "all")
    anomaly_score = F.greatest(
        (magnitude - baseline["usual"]) / baseline["spread"], F.lit(0.0)
    )
    scored = (
        enriched.groupBy("sensor_id", "type", "compared_with", "n_hours")
        .agg(
            F.max(F.struct(F.round(anomaly_score, 6).alias("score"), "symptom")).alias(
                "worst"
            )
        )
        .select(
            "sensor_id",
            "type",
            "compared_with",
            "n_hours",
            "worst.symptom",
            "worst.score",
        )
        .withColumn("symptom", F.when(F.col("score") > 0, F.col("symptom")))
    )
    # Break ties, such as the zero scores of healthy sensors, by a hash of the sensor id.
    sensor_hash = F.xxhash64("sensor_id")
    score_bucket = -F.floor(F.log1p("score") * 256)
    block = F.struct(
        score_bucket, F.when(F.col("score") == 0, F.shiftright(sensor_hash, 52))
    )
    order = [F.desc("score"), sensor_hash, "sensor_id"]
    return running_total(materialize(scored), F.lit(1), "rank", order, block)


def _quantile(column: Column | str, probability: float) -> Column:
    return F.percentile_approx(column, probability, accuracy=1000)


def _median(column: Column | str) -> Column:
    return _quantile(column, 0.5)


def _compute_hourly_residuals(
    sensors: DataFrame, measurements: DataFrame, area_m: float
) -> DataFrame:
    """Aggregate readings per sensor and hour, and add the area or type baseline as ``norm``."""
    area = F.when(
        geo.has_valid_location(), F.xxhash64(grid_cell(geo.position_struct(), area_m))
    )
    finite = F.when(
        is_finite(F.col("value")),
        clamp(F.col("value"), -_MAX_MAGNITUDE, _MAX_MAGNITUDE),
    )
    hourly = materialize(
        measurements.groupBy(
            "sensor_id", period_number(F.col("ts"), HOUR).alias("hour")
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.count(finite).alias("n_finite"),
            F.when(F.min(finite) == F.max(finite), F.min(finite)).alias("constant"),
            F.avg(finite).alias("value"),
            F.stddev_pop(finite).alias("scatter"),
        )
        .join(key_by_sensor_id(sensors, "type", area.alias("area")), "sensor_id")
    )
    area_medians = materialize(
        hourly.dropna(subset=["area", "value"])
        .groupBy("type", "area", "hour")
        .agg(_median("value").alias("nearby"), F.count("*").alias("n_peers"))
        .filter(F.col("n_peers") >= _MIN_PEERS)
    )
    type_medians = materialize(
        hourly.groupBy("type", "hour").agg(_median("value").alias("overall"))
    )
    hourly = lookup(hourly, type_medians, ["type", "hour"], "sensor_id")
    hourly = lookup(hourly, area_medians, ["type", "area", "hour"], "sensor_id", "left")
    peer_coverage = F.avg(F.isnotnull("nearby").cast("int")).over(
        Window.partitionBy("sensor_id")
    )
    baseline = F.when(F.col("has_peers"), F.col("nearby")).otherwise(F.col("overall"))
    return hourly.withColumn("has_peers", peer_coverage >= 0.5).withColumn(
        "norm", baseline
    )


def _compute_symptoms(residuals: DataFrame) -> DataFrame:
    """Return the magnitude (``size``) and minimum spread (``floor``) per sensor and ``symptom``."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")
    residual = F.col("value") - F.col("norm")
    delta_columns = ("value", "constant", "norm")
    with_deltas = residuals.withColumns(
        {
            f"{name}_step": F.col(name) - F.lag(name).over(sensor_window)
            for name in delta_columns
        }
    )
    # Combine the hour-to-hour change, net of the baseline's, with the variation within the hour.
    jitter = F.hypot(
        F.coalesce(F.col("value_step") - F.col("norm_step"), F.lit(0.0)), "scatter"
    )
    is_stuck = F.col("constant_step").eqNullSafe(0) & (F.col("norm_step") != 0)
    rate_metrics = {
        "stuck": F.avg(is_stuck.cast("int")),
        "invalid": 1 - F.sum("n_finite") / F.sum("n_readings"),
    }
    metrics = rate_metrics | {
        "offset": F.abs(_median(residual)),
        "drift": F.abs(F.regr_slope(residual, "hour"))
        * (F.max("hour") - F.min("hour")),
        "noise": _median(jitter),
        "spikes": F.sqrt(F.avg(jitter * jitter)) - _median(jitter),
    }
    spread_floors = (
        (_quantile("norm", 0.95) - _quantile("norm", 0.05)) * _RANGE_FLOOR,
        F.abs(_median("norm")) * _LEVEL_FLOOR,
        F.lit(_MIN_SPREAD),
    )
    sensor_metrics = with_deltas.groupBy("sensor_id", "type", "has_peers").agg(
        F.count("*").alias("n_hours"),
        F.greatest(*spread_floors).alias("floor"),
        *(
            F.coalesce(metric, F.lit(0.0)).alias(name)
            for name, metric in metrics.items()
        ),
    )
    return sensor_metrics.unpivot(
        ["sensor_id", "type", "has_peers", "n_hours", "floor"],
        list(metrics),
        "symptom",
        "size",
    ).withColumns(
        {
            "compared_with": F.when(F.col("has_peers"), "neighbours").otherwise("type"),
            "floor": F.when(
                F.col("symptom").isin(*rate_metrics), _SHARE_FLOOR
            ).otherwise(F.col("floor")),
        }
    )
