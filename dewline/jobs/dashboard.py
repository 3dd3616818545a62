"""Dashboard refresh job: publishes the data for every panel in a single commit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions.rule import validate_threshold
from dewline.jobs.upkeep import get_appended_log_folders
from dewline.jobs.watering import get_latest_pass_commands, queue_commands
from dewline.operators import irrigation, selection, series, statistics
from dewline.operators.selection import FilterValues
from dewline.runtime import materialize
from dewline.scaling.hot_keys import lookup
from dewline.sources.store import Snapshot, Store, Transaction
from dewline.sources.tables import MEASUREMENTS, SENSORS, Table


def _drop_withdrawn_series(rows: DataFrame) -> DataFrame:
    """Drop tombstones (rows flagged ``withdrawn``) and the earlier revisions of their series."""
    tombstones = rows.filter("withdrawn")
    if tombstones.isEmpty():
        return rows
    revision_cutoffs = materialize(
        tombstones.groupBy("sensor_id").agg(F.max("revision").alias("valid_from"))
    )
    with_cutoffs = lookup(
        rows.dropna(subset="id"), revision_cutoffs, ["sensor_id"], "id", "left"
    )
    return with_cutoffs.filter("coalesce(revision, 0) >= coalesce(valid_from, 0)")


_POSITION_SCHEMA = "latitude double, longitude double"
_REVISIONED_TABLE_OPTIONS = {
    "merge": _drop_withdrawn_series,
    "extra": "revision bigint, withdrawn boolean",
}

TYPE_CHOICES = Table(
    "panel_type_choices", "type string, list_rank int, n_sensors bigint"
)
MAP_POINTS = Table("panel_map_points", f"id string, type string, {_POSITION_SCHEMA}")
COORDINATES = Table("panel_coordinates", MAP_POINTS.schema)
MAP_CENTER = Table("panel_map_center", f"center_id string, {_POSITION_SCHEMA}")
SPRINKLERS = Table(
    "panel_sprinklers",
    f"sensor_id string, {_POSITION_SCHEMA}, value double, value_text string",
)
TYPE_STATS = Table(
    "panel_type_stats",
    f"type string, {statistics.STATS_SCHEMA}, mean_text string, min_text string, max_text string",
)
TYPES_WITHOUT_DATA = Table("panel_types_without_data", "type string, n_sensors bigint")
# Chart labels are stored in `COORDINATES`, so moving a sensor doesn't change its series.
SERIES = Table(
    "panel_series",
    f"{MEASUREMENTS.schema}, rolling double",
    **_REVISIONED_TABLE_OPTIONS,
)
SENSORS_WITHOUT_DATA = Table("panel_sensors_without_data", "id string, type string")
RAW_ROWS = Table("panel_raw_rows", MEASUREMENTS.schema, **_REVISIONED_TABLE_OPTIONS)
RAW_COUNT = Table("panel_raw_count", "n bigint")

# Latest measurement and summary per sensor. The small panels read this instead of the full log.
SENSOR_OVERVIEW = Table(
    "sensor_overview", f"{MEASUREMENTS.schema}, {statistics.SUMMARY_SCHEMA}"
)
# Rolling-window state for the next refresh: at least the last few readings of every series.
_SERIES_TAILS = Table("panel_series_tails", MEASUREMENTS.schema)

SENDER = "dashboard"

_LOG_VERSION_KEY = "dashboard.log_version"


@dataclass(frozen=True)
class DashboardView:
    """A user's dashboard settings; ``None`` selects all types, or all sensors of those types."""

    types: FilterValues = None
    sensor_ids: FilterValues = None
    threshold: float = defaults.THRESHOLD

    def __post_init__(self) -> None:
        validate_threshold(self.threshold)


def refresh_dashboard(
    store: Store,
    view: DashboardView = DashboardView(),
    pass_id: int | None = None,
    requests: DataFrame | None = None,
) -> None:
    """Publish all panels from a single store snapshot and queue one pass of commands.

    Each sprinkler's latest manual request in ``requests`` is queued after its automatic command.
    If ``pass_id`` is given and isn't newer than the last one, the refresh is a no-op.

    The series are updated incrementally with the rows appended to the log since the last refresh.
    A series is written in full only if its sensor is newly selected or has backfilled rows. A
    deselected sensor's series is withdrawn with a single tombstone row.
    """

    def publish(txn: Transaction) -> None:
        if pass_id is not None and not txn.advance("dashboard.pass", pass_id):
            return
        # Read outside the transaction so that concurrent collector commits don't force a retry.
        snapshot = store.snapshot(txn.version)
        sensors = snapshot.read(SENSORS)
        if len(snapshot.folders(SENSORS)) > 1:
            sensors = materialize(sensors)
        visible = selection.filter_sensors_by_type(sensors, view.types)
        selected = selection.selected_sensors(sensors, view.types, view.sensor_ids)

        _sync_panels_with_log(txn, snapshot, selected, view)
        txn.replace(TYPE_CHOICES, selection.sensor_types(sensors))
        txn.replace(MAP_POINTS, selection.map_points(visible))
        txn.replace(COORDINATES, selected)
        txn.replace(MAP_CENTER, selection.map_center(visible, ids=view.sensor_ids))

        # The series contain exactly the selected raw rows, so both tables share the same files.
        txn.swap_folders(RAW_ROWS, txn.folders(RAW_ROWS), txn.folders(SERIES))
        if not txn.folders(_SERIES_TAILS):
            txn.swap_folders(_SERIES_TAILS, [], txn.folders(SERIES))

        overview = txn.read(SENSOR_OVERVIEW)
        selected_overview = overview.join(
            selection.key_by_sensor_id(selected), "sensor_id"
        )
        txn.replace(
            RAW_COUNT,
            selected_overview.selectExpr("coalesce(sum(n_measurements), 0) AS n"),
        )
        txn.replace(SPRINKLERS, irrigation.sprinkler_status(visible, overview))
        stats = statistics.merge_summaries_by_type(visible, overview)
        txn.replace(TYPE_STATS, statistics.with_formatted_stats(stats))
        txn.replace(
            TYPES_WITHOUT_DATA, statistics.types_without_data(visible, overview)
        )
        txn.replace(
            SENSORS_WITHOUT_DATA, statistics.sensors_without_data(selected, overview)
        )
        auto = irrigation.auto_commands(visible, overview, view.threshold)
        manual = (
            None if requests is None else irrigation.manual_commands(visible, requests)
        )
        queue_commands(txn, irrigation.command_log(auto, manual), SENDER, pass_id)

    store.transact(publish)


def _sync_panels_with_log(
    txn: Transaction, snapshot: Snapshot, selected: DataFrame, view: DashboardView
) -> None:
    """Update the sensor overview and the series to match the snapshot's measurement log."""
    previous_snapshot = txn.store.snapshot(txn.mark(_LOG_VERSION_KEY) or 0)
    txn.advance(_LOG_VERSION_KEY, snapshot.version)
    appended_folders = (
        get_appended_log_folders(snapshot, previous_snapshot)
        if previous_snapshot.folders(MEASUREMENTS)
        else None
    )
    if appended_folders is None:
        log = snapshot.read(MEASUREMENTS)
        txn.replace(SENSOR_OVERVIEW, statistics.sensor_overview(log))
        txn.replace(
            SERIES,
            _add_revision_columns(
                txn, series.sensor_series(selected, _filter_selected_sensors(log, view))
            ),
        )
        txn.swap_folders(_SERIES_TAILS, txn.folders(_SERIES_TAILS), [])
        return
    overview = txn.read(SENSOR_OVERVIEW)
    increment = txn.store.read_folders(MEASUREMENTS, appended_folders)
    _extend_series(txn, selected, snapshot, increment)
    if appended_folders:
        txn.replace(
            SENSOR_OVERVIEW, statistics.update_sensor_overview(overview, increment)
        )


def _extend_series(
    txn: Transaction, selected: DataFrame, snapshot: Snapshot, increment: DataFrame
) -> None:
    """Extend the series incrementally where possible; otherwise withdraw, add or rebuild them."""
    # A sensor's ``change`` is 1 to add its series, -1 to withdraw it, and 0 to rebuild it (both).
    current_selection = selected.select("id", F.lit(1).alias("change"))
    selection_deltas = current_selection.union(
        txn.read(COORDINATES).select("id", F.lit(-1))
    )
    changes = (
        selection_deltas.groupBy("id")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    changes = changes.join(txn.read(SENSOR_OVERVIEW).selectExpr("sensor_id id"), "id")
    new_rows = materialize(selection.selected_measurements(increment, selected))
    if new_rows.isEmpty() and changes.isEmpty():
        return

    rolling_state = materialize(series.get_rolling_state(txn.read(_SERIES_TAILS)))
    min_new_ids = new_rows.groupBy("sensor_id").agg(F.min("id").alias("first_new"))
    backfilled = rolling_state.join(min_new_ids, "sensor_id").filter("first_new < id")
    changes = materialize(
        changes.union(backfilled.selectExpr("sensor_id", "0").distinct())
    )
    n_withdrawn, n_added = changes.selectExpr(
        "count_if(change <= 0)", "count_if(change >= 0)"
    ).first()
    if n_withdrawn:
        withdrawn_sensors = selection.key_by_sensor_id(changes.filter("change <= 0"))
        tombstones = withdrawn_sensors.unionByName(
            SERIES.read(txn.store.spark), allowMissingColumns=True
        )
        txn.append(SERIES, _add_revision_columns(txn, tombstones, withdrawn=True))
        rolling_state = rolling_state.join(withdrawn_sensors, "sensor_id", "left_anti")
    if n_added:
        added_sensors = changes.filter("change >= 0")
        incremental_rows = selection.selected_measurements(
            new_rows, selected.join(added_sensors, "id", "left_anti")
        )
        full_history = selection.selected_measurements(
            snapshot.read(MEASUREMENTS), added_sensors
        )
        new_rows = materialize(incremental_rows.unionByName(full_history))
    txn.append(
        SERIES,
        _add_revision_columns(
            txn, series.incremental_rolling_mean(rolling_state, new_rows)
        ),
    )
    txn.replace(
        _SERIES_TAILS, series.get_rolling_state(rolling_state.unionByName(new_rows))
    )


def _add_revision_columns(
    txn: Transaction, rows: DataFrame, withdrawn: bool = False
) -> DataFrame:
    return rows.withColumns(
        {"revision": F.lit(txn.version), "withdrawn": F.lit(withdrawn)}
    )


def _filter_selected_sensors(measurements: DataFrame, view: DashboardView) -> DataFrame:
    """Filter the log to the view's sensor ids with a predicate that is pushed down to the scan."""
    if view.sensor_ids is None:
        return measurements
    return measurements.filter(F.col("sensor_id").isin(list(view.sensor_ids)))


def build_sensor_summary(snapshot: Snapshot) -> DataFrame:
    """Join the published panels into one summary row per sensor on the map."""
    overview = snapshot.read(SENSOR_OVERVIEW).selectExpr(
        "sensor_id AS id", "n_measurements", "value AS latest_value"
    )
    latest_rolling_means = (
        snapshot.read(SERIES)
        .groupBy("sensor_id")
        .agg(F.max_by("rolling", "id"))
        .toDF("id", "last_rolling")
    )
    commands = get_latest_pass_commands(snapshot, SENDER).selectExpr(
        "sensor_id AS id", "command"
    )
    stats = snapshot.read(TYPE_STATS).selectExpr(
        "type",
        "mean_value AS type_mean",
        "min_value AS type_min",
        "max_value AS type_max",
    )
    center_id = snapshot.read(MAP_CENTER).select("center_id").scalar()
    return (
        lookup(snapshot.read(MAP_POINTS), stats, ["type"], "id", "left")
        .join(overview, "id", "left")
        .join(latest_rolling_means, "id", "left")
        .join(commands, "id", "left")
        .fillna({"n_measurements": 0})
        .select(
            *selection.POINT_COLUMNS,
            "n_measurements",
            "latest_value",
            "last_rolling",
            "command",
            "type_mean",
            "type_min",
            "type_max",
            F.col("id").eqNullSafe(center_id).alias("is_center"),
        )
    )
