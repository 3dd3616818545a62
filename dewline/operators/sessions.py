"""Operators that evaluate the selections of all open dashboards from a sessions table.

Most sessions select whole types or all sensors. Expanding those selections would join each such
session to most of the registry, so they use per-type aggregates instead. Only explicitly selected
sensors are joined individually.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions.numbers import clamp
from dewline.operators.irrigation import latest_humidity
from dewline.operators.selection import (
    POINT_COLUMNS,
    resolve_map_center,
    selected_measurements,
)
from dewline.runtime import materialize
from dewline.scaling.hot_keys import lookup
from dewline.scaling.totals import running_total


def _is_type_visible(sensor_type: Column | str) -> Column:
    """Return whether ``sensor_type`` passes the session's type filter; never null."""
    is_listed = F.coalesce(F.array_contains("types", sensor_type), F.lit(False))
    return F.col("types").isNull() | is_listed


def _join_selected_sensors(sessions: DataFrame, sensors: DataFrame) -> DataFrame:
    """Join sessions to their visible, explicitly selected sensors; ``turn`` is selection order."""
    selected_ids = F.posexplode(F.array_distinct("sensor_ids")).alias("turn", "id")
    selections = lookup(
        sessions.select("session_id", "types", selected_ids),
        sensors,
        ["id"],
        "session_id",
    )
    return selections.filter(_is_type_visible(F.col("type")))


def _visible_totals(
    sessions: DataFrame, sensors: DataFrame, *aggs: Column
) -> DataFrame:
    """Join each session to ``aggs`` per visible type, or over all sensors if it has no filter."""
    # The join key is a one-element type array, or an empty array for the rollup's grand total.
    scope = F.array_compact(F.array("type")).alias("scope")
    all_types_sentinel = F.array(F.lit(None).cast("string"))
    visible_type = F.explode(
        F.coalesce(F.array_distinct(F.array_compact("types")), all_types_sentinel)
    )
    session_scopes = sessions.withColumn("type", visible_type).select(
        "session_id", F.col("sensor_ids").isNull().alias("selects_all"), scope
    )
    scope_totals = sensors.rollup("type").agg(*aggs).select(scope, "*")
    return lookup(session_scopes, scope_totals, ["scope"], spread_by="session_id")


def session_selected_sensors(sessions: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the coordinates of each session's visible, explicitly selected sensors."""
    return _join_selected_sensors(sessions, sensors).select(
        "session_id", *POINT_COLUMNS
    )


def session_selected_measurements(
    sessions: DataFrame, sensors: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return the measurements of the distinct sensors explicitly selected in any session."""
    selected_ids = materialize(
        _join_selected_sensors(sessions, sensors).select("id").distinct()
    )
    return selected_measurements(measurements, selected_ids)


def map_centers(sessions: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute `dewline.operators.selection.map_center` for each session with a visible sensor."""
    visible_totals = _visible_totals(
        sessions,
        sensors,
        F.count("*").alias("n"),
        F.sum("latitude").alias("latitude"),
        F.sum("longitude").alias("longitude"),
        F.min(
            F.struct(F.col("first_seq").alias("turn"), "id", "latitude", "longitude")
        ).alias("earliest"),
    )
    centroids = visible_totals.groupBy("session_id").agg(
        (F.sum("latitude") / F.sum("n")).alias("latitude"),
        (F.sum("longitude") / F.sum("n")).alias("longitude"),
        F.min(F.when(F.col("selects_all"), F.col("earliest"))).alias("earliest"),
    )
    first_selections = (
        _join_selected_sensors(sessions, sensors)
        .groupBy("session_id")
        .agg(F.min(F.struct("turn", "id", "latitude", "longitude")).alias("picked"))
    )
    summary = centroids.join(first_selections, "session_id", "left")
    return resolve_map_center(
        summary.withColumn("first", F.coalesce("picked", "earliest")), "session_id"
    )


def measurement_counts(
    sessions: DataFrame, sensors: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Count the sensors, sensors without data, and measurements in each session's selection."""
    count_columns = ("n_sensors", "n_without_data", "n_measurements")
    sum_aggs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns]
    counts = measurements.groupBy(F.col("sensor_id").alias("id")).count()
    sensors_with_counts = materialize(
        sensors.select("id", "type").join(counts, "id", "left")
    ).select(
        "id",
        "type",
        F.lit(1).alias("n_sensors"),
        F.col("count").isNull().cast("int").alias("n_without_data"),
        F.col("count").alias("n_measurements"),
    )
    type_totals = _visible_totals(sessions, sensors_with_counts, *sum_aggs).filter(
        "selects_all"
    )
    return (
        type_totals.select("session_id", *count_columns)
        .unionByName(
            _join_selected_sensors(sessions, sensors_with_counts).select(
                "session_id", *count_columns
            )
        )
        .unionByName(sessions.select("session_id"), allowMissingColumns=True)
        .groupBy("session_id")
        .agg(*sum_aggs)
    )


def permitted_requests(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Deduplicate requests and drop those from sessions whose type filter excludes sprinklers."""
    excluded_sessions = sessions.filter(
        ~_is_type_visible(defaults.SPRINKLER_TYPE)
    ).select("session_id")
    return lookup(
        requests.distinct(),
        excluded_sessions,
        ["session_id"],
        "request_id",
        "left_anti",
    )


def command_conflicts(
    sessions: DataFrame, sensors: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Find sprinklers that some sessions switch on and others off, with both session counts.

    Thresholds are integers, so all values with the same floor get the same counts. The counts come
    from a running total of sessions by threshold, which avoids a session-sprinkler cross join.
    """
    session_thresholds = sessions.filter(
        _is_type_visible(defaults.SPRINKLER_TYPE)
    ).select(
        F.coalesce("threshold", F.lit(defaults.THRESHOLD)).cast("long").alias("level")
    )
    threshold_bound = 2.0**32
    sprinklers = materialize(latest_humidity(sensors, measurements)).withColumn(
        "level", F.floor(clamp(F.col("value"), -threshold_bound, threshold_bound))
    )
    level_counts = (
        session_thresholds.withColumn("n", F.lit(1))
        .unionByName(sprinklers.select("level", F.lit(0).alias("n")))
        .groupBy("level")
        .agg(F.sum("n").alias("n"))
    )
    off_counts = running_total(
        level_counts, F.col("n"), "n_off", ["level"], block=F.shiftright("level", 16)
    )
    conflicting_levels = off_counts.withColumn(
        "n_on", session_thresholds.agg(F.count("*")).scalar() - F.col("n_off")
    ).filter((F.col("n_on") > 0) & (F.col("n_off") > 0))
    conflicts = lookup(
        sprinklers, materialize(conflicting_levels), ["level"], spread_by="sensor_id"
    )
    return conflicts.select("sensor_id", "value", "n_on", "n_off")
