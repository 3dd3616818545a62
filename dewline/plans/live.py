"""Queries that backfill a streaming job from full tables and return its output.

Input is replayed in several batches, and each job is stopped and resumed between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dewline.jobs.watering import OUTBOX, get_latest_pass_commands
from dewline.operators.selection import with_registry
from dewline.operators.statistics import with_mean
from dewline.plans.inputs import INGEST_CONFIG, create_empty_store, create_seeded_store
from dewline.sources.tables import MANUAL_REQUESTS, MEASUREMENTS, MESSAGES, SENSORS
from dewline.streaming import commands, feed, panels
from dewline.streaming.replay import Replay, backfill, run_batches

_DECISION_COLUMNS = ("sensor_id", "topic", "command", "ts", "value")


def _replay_messages(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(MESSAGES, MESSAGES.load(spark, data_dir), "seq")


def _replay_measurements(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(MEASUREMENTS, MEASUREMENTS.load(spark, data_dir), "id")


def _replay_requests(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(MANUAL_REQUESTS, MANUAL_REQUESTS.load(spark, data_dir), "request_id")


def stream_collect_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements added by the streaming collector, joined to the final registry."""
    store = create_seeded_store(spark, data_dir)
    start_version = store.snapshot().version
    job = partial(feed.stream_collect_messages, store=store, intake=INGEST_CONFIG)
    backfill(job, _replay_messages(spark, data_dir))

    final_snapshot = store.snapshot()
    new_measurements = final_snapshot.read_since(MEASUREMENTS, start_version)
    return with_registry(
        new_measurements, final_snapshot.read(SENSORS), "type", "latitude", "longitude"
    )


def stream_messages_to_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sprinkler's latest command from the streaming message-to-command pipeline."""
    store = create_seeded_store(spark, data_dir)
    job = partial(
        commands.stream_messages_to_commands, store=store, intake=INGEST_CONFIG
    )
    backfill(job, _replay_messages(spark, data_dir))
    return get_latest_pass_commands(store.snapshot(), commands.LIVE_LOOP_JOB).select(
        *_DECISION_COLUMNS
    )


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and unsubscribed messages per 10-minute window."""
    store = create_empty_store(spark)
    job = partial(feed.stream_ingest_health, store=store, intake=INGEST_CONFIG)
    backfill(job, _replay_messages(spark, data_dir))
    return store.read(feed.INGEST_HEALTH)


def stream_repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate deliveries, each with the original message's sequence number."""
    store = create_empty_store(spark)
    backfill(
        partial(feed.stream_repeated_messages, store=store),
        _replay_messages(spark, data_dir),
    )
    return store.read(feed.REPEATED_MESSAGES)


def stream_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the watering rule as measurements arrive and return each sprinkler's latest command."""
    store = create_seeded_store(spark, data_dir)
    backfill(
        partial(commands.stream_commands, store=store),
        _replay_measurements(spark, data_dir),
    )
    return get_latest_pass_commands(store.snapshot(), commands.ON_ARRIVAL_JOB).select(
        *_DECISION_COLUMNS
    )


def stream_valve_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a command only when a valve's decision changes, and return all emitted commands."""
    store = create_seeded_store(spark, data_dir)
    backfill(
        partial(commands.stream_valve_changes, store=store),
        _replay_measurements(spark, data_dir),
    )
    return store.read(commands.VALVE_CHANGES)


def stream_request_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each manual request to the device's first reading in the following 30 minutes."""
    store = create_empty_store(spark)
    job = partial(commands.stream_request_feedback, store=store)
    backfill(
        job, _replay_measurements(spark, data_dir), _replay_requests(spark, data_dir)
    )
    return store.read(commands.FEEDBACK).drop("reply_id")


def stream_timed_resend(
    spark: SparkSession, data_dir: str, passes: int = 2
) -> DataFrame:
    """Block for ``passes`` micro-batches on a 10-second trigger, then return the outbox.

    All input is available to the first batch. Later batches receive no new data, so rule-based
    commands are resent and manual commands have expired.
    """
    store = create_seeded_store(spark, data_dir)
    replays = (_replay_measurements(spark, data_dir), _replay_requests(spark, data_dir))
    for replay in replays:
        while replay.remaining:
            replay.deliver()
    job = commands.stream_timed_resend(*(replay.stream() for replay in replays), store)
    run_batches(job, passes)
    return store.read(OUTBOX).drop("sender", "queued_at")


def stream_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time statistics per sensor type, updated as measurements arrive."""
    store = create_seeded_store(spark, data_dir)
    backfill(
        partial(panels.stream_type_stats, store=store),
        _replay_measurements(spark, data_dir),
    )
    return store.read(panels.LIVE_TYPE_STATS)


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per sensor type over 30-minute sliding windows."""
    store = create_seeded_store(spark, data_dir)
    backfill(
        partial(panels.stream_window_stats, store=store),
        _replay_measurements(spark, data_dir),
    )
    return with_mean(store.read(panels.WINDOW_SUMMARIES))


def stream_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its rolling mean, preserving state across batches and restarts."""
    store = create_empty_store(spark)
    backfill(
        partial(panels.stream_rolling_mean, store=store),
        _replay_measurements(spark, data_dir),
    )
    return store.read(panels.ROLLING_MEANS)


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings and flag the sessions that ended in inactivity."""
    store = create_empty_store(spark)
    backfill(
        partial(panels.stream_activity_spells, store=store),
        _replay_measurements(spark, data_dir),
    )
    return store.read(panels.ACTIVITY_SPELLS)
