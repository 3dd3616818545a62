"""Irrigation control passes and the outbox from which a bridge publishes commands to the broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions.times import timestamp_literal, utc_now
from dewline.operators.irrigation import auto_commands, command_log, manual_commands
from dewline.operators.selection import FilterValues, filter_sensors_by_type
from dewline.sources.store import Snapshot, Store, Transaction
from dewline.sources.tables import MEASUREMENTS, SENSORS, Table

# Commands must be sent in order of ``queued_at``, then ``step``. ``ts`` and ``value`` come from
# the reading or manual request that triggered the command.
OUTBOX = Table(
    "outbox",
    "sender string, pass_id bigint, queued_at timestamp_ntz, sensor_id string, origin string, "
    "topic string, command string, step int, is_final boolean, ts timestamp_ntz, value double",
)

SENDER = "control"


def queue_commands(
    txn: Transaction, commands: DataFrame, sender: str, pass_id: int | None = None
) -> None:
    """Append one pass of `command_log` rows to the outbox.

    Pass ids must increase per sender. A pass that isn't newer than the sender's last is dropped, so
    retries are idempotent and a stale pass can't override a newer one. If ``pass_id`` is omitted,
    the next id is used.
    """
    mark_key = f"outbox.{sender}"
    if pass_id is None:
        pass_id = (txn.mark(mark_key) or 0) + 1
    if txn.advance(mark_key, pass_id):
        tagged_commands = commands.withColumns(
            {"sender": F.lit(sender), "pass_id": F.lit(pass_id)}
        )
        txn.append(
            OUTBOX,
            tagged_commands.withColumn("queued_at", timestamp_literal(utc_now())),
        )


def get_latest_pass_commands(snapshot: Snapshot, sender: str) -> DataFrame:
    """Return the commands from a sender's latest pass."""
    latest_pass_id = F.lit(snapshot.mark(f"outbox.{sender}"))
    return snapshot.read(OUTBOX).filter(
        (F.col("sender") == sender) & (F.col("pass_id") == latest_pass_id)
    )


def control_irrigation(
    store: Store,
    requests: DataFrame | None = None,
    threshold: float = defaults.THRESHOLD,
    types: FilterValues = None,
    pass_id: int | None = None,
) -> None:
    """Queue one pass: each sprinkler's automatic command, then its latest manual request."""
    snapshot = store.snapshot()
    sensors = filter_sensors_by_type(snapshot.read(SENSORS), types)
    commands = command_log(
        auto_commands(sensors, snapshot.read(MEASUREMENTS), threshold),
        None if requests is None else manual_commands(sensors, requests),
    )
    store.transact(lambda txn: queue_commands(txn, commands, SENDER, pass_id))
