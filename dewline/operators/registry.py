"""Maintain the sensor registry, which keeps each sensor's first type and latest position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.runtime import materialize
from dewline.scaling.spans import Spans


def registry_entry_aggs() -> list[Column]:
    """Return aggregate expressions that reduce a group of readings to a registry entry."""
    return [
        F.min_by("type", "seq").alias("type"),
        F.max_by("latitude", "seq").alias("latitude"),
        F.max_by("longitude", "seq").alias("longitude"),
        F.min("seq").alias("first_seq"),
    ]


def upsert_sensors(
    sensors: DataFrame, readings: DataFrame, senders_only: bool = False
) -> DataFrame:
    """Upsert ``readings`` into the registry and add an ``outcome``: inserted, moved or unchanged.

    An existing sensor's type is never updated. Readings are aggregated to one row per sensor
    before the join, so high-volume sensors don't cause skew.
    """
    updates = readings.groupBy(F.col("sensor_id").alias("id")).agg(
        *registry_entry_aggs()
    )
    has_moved = F.expr("old.latitude != new.latitude OR old.longitude != new.longitude")
    outcome = (
        F.when(F.col("old.first_seq").isNull(), "inserted")
        .when(has_moved, "moved")
        .otherwise("unchanged")
    )
    return (
        sensors.alias("old")
        .join(updates.alias("new"), "id", "right" if senders_only else "full")
        .select(
            "id",
            F.coalesce("old.type", "new.type").alias("type"),
            F.coalesce("new.latitude", "old.latitude").alias("latitude"),
            F.coalesce("new.longitude", "old.longitude").alias("longitude"),
            F.coalesce("old.first_seq", "new.first_seq").alias("first_seq"),
            outcome.alias("outcome"),
        )
    )


def type_conflicts(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each type reported by a sensor that differs from its registered type."""
    reported_types = materialize(
        readings.groupBy("sensor_id", F.col("type").alias("sent_type")).agg(
            F.count("*").alias("n_conflicting"),
            F.min("seq").alias("first_conflict_seq"),
        )
    )
    registered_types = (
        reported_types.groupBy("sensor_id")
        .agg(
            F.min_by("sent_type", "first_conflict_seq").alias("first_type"),
            F.sum("n_conflicting").alias("n_readings"),
        )
        .join(sensors.selectExpr("id AS sensor_id", "type"), "sensor_id", "left")
        .withColumn("registered_type", F.coalesce("type", "first_type"))
    )
    return (
        reported_types.join(registered_types, "sensor_id")
        .filter(F.col("sent_type") != F.col("registered_type"))
        .select(
            "sensor_id",
            "sent_type",
            "registered_type",
            "n_conflicting",
            "first_conflict_seq",
            "n_readings",
        )
    )


def position_history(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of sensor positions, each version valid over a ``seq`` range.

    The registered position comes first and has a null ``from_seq``. The current position has a
    null ``until_seq``.
    """
    reported = materialize(readings.select("sensor_id", "seq", "latitude", "longitude"))
    registered = sensors.selectExpr("id AS sensor_id", "latitude", "longitude")
    positions = reported.unionByName(registered, allowMissingColumns=True)

    spans = Spans(positions, "seq", lead_in=1)
    position = F.struct("latitude", "longitude")
    with_change_flag = spans.label(positions).withColumn(
        "has_moved", ~position.eqNullSafe(F.lag(position).over(spans.window))
    )
    versioned = spans.number_runs(
        spans.own_rows(with_change_flag), "has_moved", "own_version"
    )

    # Copy each version's first row into the previous version to provide its ``until_seq``.
    own_version = F.col("own_version")
    has_moved = F.col("has_moved")
    seq = F.col("seq")
    min_version = F.when(has_moved & (own_version > 1), own_version - 1).otherwise(
        own_version
    )
    is_own_version = F.col("version") == own_version
    return (
        versioned.withColumn("version", F.explode(F.sequence(min_version, own_version)))
        .groupBy("sensor_id", "version")
        .agg(
            F.max(F.when(is_own_version & has_moved, F.col("latitude"))).alias(
                "latitude"
            ),
            F.max(F.when(is_own_version & has_moved, F.col("longitude"))).alias(
                "longitude"
            ),
            F.max(F.when(is_own_version & has_moved, seq)).alias("from_seq"),
            F.max(F.when(~is_own_version, seq)).alias("until_seq"),
            F.count(F.when(is_own_version, seq)).alias("n_readings"),
        )
    )
