"""Streaming jobs that update the dashboard metrics incrementally, without reloading the history.

With ``from_log``, a job bootstraps from the measurements already in the store when it first starts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline import defaults
from dewline.functions.times import SECOND, period_number
from dewline.operators import activity, series, statistics
from dewline.sources.store import Store, Transaction
from dewline.sources.tables import MEASUREMENTS, SENSORS, Table
from dewline.streaming import sink
from dewline.streaming.history import bootstrap_from_log
from dewline.streaming.sink import Interval, Update

LIVE_TYPE_STATS = Table("live_type_stats", f"type string, {statistics.STATS_SCHEMA}")
WINDOW_SUMMARIES = Table(
    "window_summaries",
    f"type string, window_start timestamp_ntz, {statistics.SUMMARY_SCHEMA}",
    by_day="window_start",
    merge=statistics.combine_windows,
)
ROLLING_MEANS = Table("rolling_means", f"{MEASUREMENTS.schema}, rolling double")
ACTIVITY_SPELLS = Table(
    "activity_spells",
    "sensor_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, n_readings bigint, "
    "fell_silent boolean",
    merge=activity.spells_by_now,
    extra="now_second bigint, period_seconds bigint",
)

_STORED_SUMMARIES = Table(
    "type_stats_stored", f"sensor_id string, {statistics.SUMMARY_SCHEMA}"
)
_ROLLING_TAILS = Table("rolling_means_tails", MEASUREMENTS.schema)


def stream_type_stats(
    measurements: DataFrame,
    store: Store,
    every: Interval = None,
    from_log: bool = False,
) -> StreamingQuery:
    """Publish all-time statistics per sensor type after every micro-batch.

    State is keyed by sensor rather than by type, so a sensor's entire history is excluded when it
    is deleted and reassigned when it is re-registered under another type.
    """

    def initialize_state(txn: Transaction, history_df: DataFrame) -> None:
        txn.replace(_STORED_SUMMARIES, statistics.sensor_summaries(history_df))

    def publish_stats(txn: Transaction, summaries: DataFrame) -> None:
        combined = summaries.unionByName(txn.read(_STORED_SUMMARIES))
        txn.replace(
            LIVE_TYPE_STATS,
            statistics.merge_summaries_by_type(store.read(SENSORS), combined),
        )

    measurements = bootstrap_from_log(
        measurements, store, "type_stats", initialize_state if from_log else None
    )
    summaries = statistics.sensor_summaries(measurements)
    return sink.start_aggregate(summaries, store, "type_stats", publish_stats, every)


def stream_window_stats(
    measurements: DataFrame,
    store: Store,
    length: timedelta = timedelta(minutes=30),
    slide: timedelta = timedelta(minutes=10),
    every: Interval = None,
    from_log: bool = False,
) -> StreamingQuery:
    """Maintain a summary per sensor type and sliding window, accepting arbitrarily late data.

    Each micro-batch appends its own partial aggregates, which are merged on read.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        summaries = statistics.window_summaries(
            store.read(SENSORS), batch_df, length, slide
        )
        txn.append(WINDOW_SUMMARIES, summaries)

    return _start_job(
        measurements, store, "window_stats", process_batch, every, from_log
    )


def stream_rolling_mean(
    measurements: DataFrame,
    store: Store,
    n: int = defaults.ROLLING_WINDOW_SIZE,
    every: Interval = None,
    from_log: bool = False,
) -> StreamingQuery:
    """Append each reading with its rolling mean. Batches must arrive in id order.

    Keyed streaming state would route all of a hot sensor's rows through one Python task. Instead,
    each sensor's last ``n - 1`` readings are stored in a table and prepended to the next batch.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        state_df = txn.read(_ROLLING_TAILS)
        new_df = series.drop_null_sensor_ids(batch_df)
        txn.append(ROLLING_MEANS, series.incremental_rolling_mean(state_df, new_df, n))
        txn.replace(
            _ROLLING_TAILS, series.get_rolling_state(state_df.unionByName(new_df), n)
        )

    return _start_job(
        measurements, store, "rolling_mean", process_batch, every, from_log
    )


def stream_activity_spells(
    measurements: DataFrame,
    store: Store,
    period: timedelta = defaults.INACTIVITY_TIMEOUT,
    every: Interval = None,
    from_log: bool = False,
) -> StreamingQuery:
    """Publish each sensor's activity sessions after every batch; late data may merge sessions.

    The current time is the maximum event time across all rows, so a sensor can be marked inactive
    without sending new data. Writes are append-only: each batch adds its own sessions and the
    current time, and they are merged with earlier sessions on read or during compaction.
    """
    event_time_key = "activity_spells.clock"

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        event_second = period_number(F.col("ts"), SECOND)
        max_event_second, n_with_sensor_id = batch_df.agg(
            F.max(event_second), F.count("sensor_id")
        ).first()
        if max_event_second is None:
            return
        txn.advance(event_time_key, max_event_second)
        time_cols = {
            "now_second": F.lit(txn.mark(event_time_key)),
            "period_seconds": F.lit(period // SECOND),
        }
        if n_with_sensor_id:
            windows_df = activity.summarize_activity_windows(
                batch_df, period
            ).withColumns(time_cols)
            txn.append(ACTIVITY_SPELLS, activity.spells_by_now(windows_df))
        elif txn.folders(ACTIVITY_SPELLS):
            null_cols = {name: F.lit(None) for name, _ in ACTIVITY_SPELLS.dtypes}
            txn.append(
                ACTIVITY_SPELLS, store.spark.range(1).withColumns(null_cols | time_cols)
            )

    return _start_job(
        measurements, store, "activity_spells", process_batch, every, from_log
    )


def _start_job(
    stream: DataFrame,
    store: Store,
    name: str,
    update_fn: Update,
    every: Interval,
    from_log: bool,
) -> StreamingQuery:
    """Start a streaming job, optionally processing the stored log as its first batch."""
    stream = bootstrap_from_log(stream, store, name, update_fn if from_log else None)
    return sink.start(stream, store, name, update_fn, every)
