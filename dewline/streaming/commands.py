"""Streaming jobs that issue sprinkler commands independently of the dashboard."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline import defaults
from dewline.functions.rule import validate_threshold
from dewline.functions.times import DAY
from dewline.functions.topics import command_topic
from dewline.jobs.collector import judged_batch, record_messages
from dewline.jobs.loading import KeyRange, append_new_rows, create_tables
from dewline.jobs.watering import queue_commands
from dewline.operators import irrigation, valves
from dewline.operators.ingest import IngestConfig
from dewline.operators.selection import key_by_sensor_id, sprinkler_sensors
from dewline.operators.series import drop_null_sensor_ids, latest_readings
from dewline.runtime import run_in_parallel
from dewline.sources.store import Store, Transaction
from dewline.sources.tables import MEASUREMENTS, SENSORS, Table
from dewline.streaming import sink
from dewline.streaming.history import bootstrap_from_log, stored_around
from dewline.streaming.sink import Interval

# Job names, used to track progress and to tag each job's command batches in the outbox.
ON_ARRIVAL_JOB = "commands"
LIVE_LOOP_JOB = "live_loop"
TIMED_RESEND_JOB = "timed_resend"

VALVE_CHANGES = Table(
    "valve_changes", f"{MEASUREMENTS.schema}, topic string, command string"
)
FEEDBACK = Table(
    "request_feedback",
    "request_id bigint, sensor_id string, command string, requested_at timestamp_ntz, "
    "reply_ts timestamp_ntz, reply_value double, reply_id bigint",
    by_day="requested_at",
    merge=irrigation.earliest_replies,
)

# State kept between micro-batches. It is committed with the output, so the two stay consistent.
_STORED_LATEST = Table("commands_stored_latest", MEASUREMENTS.schema)
_LIVE_LOOP_LATEST = Table("live_loop_latest", MEASUREMENTS.schema)
_TIMED_RESEND_LATEST = Table("timed_resend_latest", MEASUREMENTS.schema)
_TIMED_RESEND_SERVED = Table("timed_resend_served", "request_id bigint")
_VALVE_LATEST = Table("valve_changes_latest", MEASUREMENTS.schema)
_FEEDBACK_READINGS = Table(
    "request_feedback_readings", MEASUREMENTS.schema, by_day="ts"
)


def stream_commands(
    measurements: DataFrame,
    store: Store,
    threshold: float = defaults.THRESHOLD,
    every: Interval = None,
    from_log: bool = False,
) -> StreamingQuery:
    """After every micro-batch, queue an automatic command for each sprinkler that has a reading.

    The streaming state holds each sensor's latest reading. The registry is reloaded for each batch.
    With ``from_log``, readings already in the store on the first start are also included.
    """
    validate_threshold(threshold)

    def seed_state(txn: Transaction, history: DataFrame) -> None:
        txn.replace(_STORED_LATEST, latest_readings(history))

    def process_batch(txn: Transaction, latest: DataFrame) -> None:
        readings = latest.unionByName(txn.read(_STORED_LATEST))
        commands = irrigation.auto_commands(store.read(SENSORS), readings, threshold)
        queue_commands(txn, irrigation.command_log(commands), ON_ARRIVAL_JOB)

    measurements = bootstrap_from_log(
        measurements, store, ON_ARRIVAL_JOB, seed_state if from_log else None
    )
    return sink.start_aggregate(
        latest_readings(measurements), store, ON_ARRIVAL_JOB, process_batch, every
    )


def stream_messages_to_commands(
    messages: DataFrame,
    store: Store,
    intake: IngestConfig = IngestConfig(),
    threshold: float = defaults.THRESHOLD,
    every: Interval = None,
) -> StreamingQuery:
    """Ingest messages and queue commands in one commit, so new sprinklers are handled immediately.

    The first batch reads the stored history. Later batches read the log incrementally.
    """
    validate_threshold(threshold)
    create_tables(store)
    progress_key = f"{LIVE_LOOP_JOB}.log_version"

    def process_batch(txn: Transaction, validated: DataFrame) -> None:
        record_messages(txn, validated, intake)
        new_readings = txn.read_since(MEASUREMENTS, txn.mark(progress_key) or 0)
        txn.advance(progress_key, txn.version)
        latest = _update_latest(txn, _LIVE_LOOP_LATEST, new_readings)
        commands = irrigation.auto_commands(txn.read(SENSORS), latest, threshold)
        queue_commands(txn, irrigation.command_log(commands), LIVE_LOOP_JOB)

    validate_batch = partial(judged_batch, intake=intake)
    return sink.start(
        messages, store, LIVE_LOOP_JOB, process_batch, every, validate_batch
    )


def _update_latest(
    txn: Transaction, table: Table, measurements: DataFrame
) -> DataFrame:
    """Idempotently upsert measurements into a table of latest readings and return the result."""
    txn.replace(table, latest_readings(txn.read(table).unionByName(measurements)))
    return txn.read(table)


def stream_timed_resend(
    measurements: DataFrame,
    requests: DataFrame,
    store: Store,
    threshold: float = defaults.THRESHOLD,
    every: timedelta = defaults.REFRESH_INTERVAL,
    from_log: bool = False,
) -> StreamingQuery:
    """Queue a full set of commands on every trigger, even if no new data has arrived.

    A valve that missed a command is thus corrected within one interval. A manual request is queued
    after the automatic command in the first batch that contains it, and the next batch overrides
    it. With ``from_log``, readings already in the store on the first start are also included.
    """
    validate_threshold(threshold)

    def seed_state(txn: Transaction, history: DataFrame) -> None:
        txn.replace(_TIMED_RESEND_LATEST, latest_readings(history))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        sensors = store.read(SENSORS)
        valid_requests = irrigation.deduplicate_valid_requests(
            sink.demultiplex_batch(batch, "request")
        )
        id_range = KeyRange.of(valid_requests, "request_id")
        pending = (
            None
            if id_range is None
            else append_new_rows(txn, _TIMED_RESEND_SERVED, valid_requests, id_range)
        )
        manual = (
            None if pending is None else irrigation.manual_commands(sensors, pending)
        )
        latest = _update_latest(
            txn, _TIMED_RESEND_LATEST, sink.demultiplex_batch(batch, "measurement")
        )
        auto = irrigation.auto_commands(sensors, latest, threshold)
        queue_commands(txn, irrigation.command_log(auto, manual), TIMED_RESEND_JOB)

    measurements = bootstrap_from_log(
        measurements, store, TIMED_RESEND_JOB, seed_state if from_log else None
    )
    # Spark skips triggers with no new input, so add a rate source as a heartbeat.
    heartbeat = store.spark.readStream.format("rate").option("numPartitions", 1).load()
    inputs = sink.multiplex_streams(
        measurement=measurements, request=requests, tick=heartbeat
    )
    return sink.start(inputs, store, TIMED_RESEND_JOB, process_batch, every)


def stream_valve_changes(
    measurements: DataFrame,
    store: Store,
    threshold: float = defaults.THRESHOLD,
    every: Interval = None,
) -> StreamingQuery:
    """Queue a command only when a valve's target state changes. Batches must arrive in ID order.

    Each sprinkler's latest reading is kept as state and prepended to the next batch.
    """
    validate_threshold(threshold)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        sprinklers = sprinkler_sensors(store.read(SENSORS))
        readings = sink.union_with_carryover(txn.read(_VALVE_LATEST), batch)
        changes = valves.valve_changes(sprinklers, readings, threshold).filter("is_new")
        txn.append(
            VALVE_CHANGES,
            changes.withColumn("topic", command_topic(F.col("sensor_id"))),
        )
        latest = latest_readings(readings).join(
            key_by_sensor_id(sprinklers), "sensor_id"
        )
        txn.replace(_VALVE_LATEST, latest)

    return sink.start(measurements, store, "valve_changes", process_batch, every)


def stream_request_feedback(
    measurements: DataFrame,
    requests: DataFrame,
    store: Store,
    wait: timedelta = defaults.INACTIVITY_TIMEOUT,
    every: Interval = None,
) -> StreamingQuery:
    """Publish each request with its sensor's first reading within ``wait`` after it, if any.

    A stream-stream join would need a watermark and so drop late data. Instead, each request is
    published immediately and updated when a better match arrives: new requests are matched against
    stored readings within their wait interval, and earlier requests only against new readings. Only
    new and updated rows are written.
    """
    if not timedelta(0) < wait <= DAY:
        raise ValueError(f"the wait must be above zero and at most a day, not {wait}")

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_requests = sink.demultiplex_batch(batch, "request").drop("session_id")
        new_readings = drop_null_sensor_ids(
            sink.demultiplex_batch(batch, "measurement")
        )
        stored_feedback, stored_readings = run_in_parallel(
            store.spark,
            [
                partial(stored_around, txn, FEEDBACK, new_readings, before=wait),
                partial(
                    stored_around, txn, _FEEDBACK_READINGS, new_requests, after=wait
                ),
            ],
        )
        prior_requests = stored_feedback.selectExpr(
            "request_id", "requested_at AS ts", "sensor_id", "command"
        )
        candidates = stored_readings.unionByName(new_readings)
        feedback = irrigation.request_feedback(
            prior_requests.unionByName(new_requests), candidates, wait
        )
        txn.append(FEEDBACK, irrigation.get_feedback_updates(feedback, stored_feedback))
        txn.append(_FEEDBACK_READINGS, new_readings)

    inputs = sink.multiplex_streams(measurement=measurements, request=requests)
    return sink.start(inputs, store, "request_feedback", process_batch, every)
