"""Run the collector, cleanup and dashboard jobs in sequence on one store."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions.rule import OFF, ON
from dewline.functions.times import EPOCH, SECOND, as_utc
from dewline.jobs import dashboard
from dewline.jobs.cleanup import cleanup_registry
from dewline.jobs.collector import collect_messages
from dewline.jobs.watering import get_latest_pass_commands
from dewline.operators.ingest import IngestConfig
from dewline.sources.store import Snapshot, Store
from dewline.sources.tables import SENSORS


def run_full_cycle(
    store: Store,
    messages: DataFrame,
    as_of: datetime,
    subscription: str = defaults.SUBSCRIPTION,
    inactivity_timeout: timedelta = defaults.INACTIVITY_TIMEOUT,
    view: dashboard.DashboardView = dashboard.DashboardView(),
) -> None:
    """Ingest messages, clean up the registry and refresh the dashboard.

    Each step reads what the previous one committed. After an interruption, rerun with the same
    ``as_of``: the steps are idempotent, so completed ones write no duplicates.
    """
    collect_messages(store, messages, IngestConfig(subscription, received_at=as_of))
    cleanup_registry(store, as_of, inactivity_timeout)
    dashboard.refresh_dashboard(store, view, pass_id=(as_utc(as_of) - EPOCH) // SECOND)


def build_cycle_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Summarize a cycle by sensor type: total and new sensors, statistics and command counts."""
    existing_sensors = before.read(SENSORS).select("id", F.lit(True).alias("was_known"))
    commands = get_latest_pass_commands(after, dashboard.SENDER).selectExpr(
        "sensor_id AS id", "command"
    )
    return (
        after.read(dashboard.MAP_POINTS)
        .join(existing_sensors, "id", "left")
        .join(commands, "id", "left")
        .groupBy("type")
        .agg(
            F.count("*").alias("n_sensors"),
            F.count_if(F.col("was_known").isNull()).alias("n_new"),
            F.count_if(F.col("command") == ON).alias("n_on"),
            F.count_if(F.col("command") == OFF).alias("n_off"),
        )
        .join(after.read(dashboard.TYPE_STATS), "type", "left")
        .select(
            "type",
            "n_sensors",
            "n_new",
            "n_measurements",
            "mean_value",
            "min_value",
            "max_value",
            "n_on",
            "n_off",
        )
    )
