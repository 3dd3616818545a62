"""Delete inactive sensors from the registry. Their measurements are always retained."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions.times import EPOCH, MICROSECOND, as_utc, timestamp_literal
from dewline.jobs.loading import KeyRange, append_new_rows
from dewline.operators import activity
from dewline.operators.ingest import IngestConfig, to_measurements, validate_readings
from dewline.runtime import cached, materialize, scratch_scope
from dewline.sources.store import Snapshot, Store, Transaction
from dewline.sources.tables import MEASUREMENTS, SENSORS, Table

# Records each cleanup with the store version it read and the collector's high-water mark then.
CLEANUP_LOG = Table(
    "cleanup_log",
    "as_of timestamp_ntz, version bigint, last_collected_id bigint, n_deleted bigint",
)
REPLAY_REPORT = Table(
    "replay_report", f"{SENSORS.schema}, n_measurements bigint, times_removed bigint"
)

_REPLAYED_CLEANUPS = Table("replayed_cleanups", "started_at timestamp_ntz")
_ANNOUNCED = "cleanup.announced"
_FINISHED = "cleanup.finished"


def cleanup_registry(
    store: Store, as_of: datetime, period: timedelta = defaults.INACTIVITY_TIMEOUT
) -> int:
    """Delete sensors with no measurements or inactive for over ``period``, and return the count.

    A concurrent collector cannot starve the cleanup. After a commit conflict, the cleanup marks
    itself as in progress and retries against that snapshot. Until it finishes, the collector
    upserts every sensor that reports, and those entries take precedence over the tombstones.
    """
    txn = Transaction(store.snapshot())
    snapshot: Snapshot = txn
    while True:
        # This also clears a crashed cleanup's in-progress marker; one still running will retry.
        if is_cleanup_in_progress(snapshot):
            txn.advance(_FINISHED, snapshot.mark(_ANNOUNCED))
        with scratch_scope():
            n_deleted = _delete_inactive_sensors(txn, snapshot, as_of, period)
            if txn.commit():
                return n_deleted
        snapshot = store.snapshot(store.transact(_mark_cleanup_started).version)
        # This transaction reads nothing a collector writes, so only another cleanup can conflict.
        txn = Transaction(snapshot)


def is_cleanup_in_progress(snapshot: Snapshot) -> bool:
    """Check whether a cleanup is marked as started and may still delete based on its snapshot."""
    return snapshot.mark(_ANNOUNCED) != snapshot.mark(_FINISHED)


def _mark_cleanup_started(txn: Transaction) -> Transaction:
    txn.advance(_ANNOUNCED, (txn.mark(_ANNOUNCED) or 0) + 1)
    return txn


def _delete_inactive_sensors(
    txn: Transaction, snapshot: Snapshot, as_of: datetime, period: timedelta
) -> int:
    store = txn.store
    cutoff_date = activity.activity_cutoff(as_of, period).date()
    recent_df = store.read_folders(
        MEASUREMENTS, snapshot.folders_since(MEASUREMENTS, cutoff_date)
    )
    inactive_df = materialize(
        activity.silent_sensor_ids(snapshot.read(SENSORS), recent_df, as_of, period)
    )
    if n_deleted := inactive_df.count():
        tombstones = inactive_df.withColumns(
            {"revision": F.lit(snapshot.version), "deleted": F.lit(True)}
        )
        txn.append(
            SENSORS,
            tombstones.unionByName(SENSORS.read(store.spark), allowMissingColumns=True),
        )
    if (
        txn.advance("cleanup.as_of", (as_utc(as_of) - EPOCH) // MICROSECOND)
        or n_deleted
    ):
        log_values = (
            snapshot.version,
            snapshot.mark(f"{MEASUREMENTS.name}.highest_id"),
            n_deleted,
        )
        log_entry = store.spark.range(0, 1, 1, 1).select(
            timestamp_literal(as_of), *map(F.lit, log_values)
        )
        txn.append(CLEANUP_LOG, log_entry.toDF(*dict(CLEANUP_LOG.dtypes)))
    return n_deleted


def replay_with_cleanups(
    store: Store,
    messages: DataFrame,
    cleanup_times: Sequence[datetime],
    intake: IngestConfig = IngestConfig(),
    period: timedelta = defaults.INACTIVITY_TIMEOUT,
) -> None:
    """Replay a message feed and its interleaved cleanups into a store in a single commit.

    Use this to rebuild a store from a backup and the messages received since. Replaying the same
    feed is idempotent. Replaying it with additional cleanups raises ``ValueError``, because they
    cannot be interleaved with messages that are already ingested.
    """
    with cached(validate_readings(messages, intake)) as readings:
        measurements = to_measurements(readings)
        id_range = KeyRange.of(measurements, "id")
        started_at = F.explode(activity.build_schedule_literal(cleanup_times)).alias(
            "started_at"
        )
        schedule = store.spark.range(0, 1, 1, 1).select(started_at)

        def replay(txn: Transaction) -> None:
            if id_range and not txn.advance("replay.highest_id", id_range.high):
                if not schedule.subtract(txn.read(_REPLAYED_CLEANUPS)).isEmpty():
                    raise ValueError(
                        "this feed was replayed without some of these cleanups"
                    )
                return
            txn.append(_REPLAYED_CLEANUPS, schedule)
            report = activity.replay_with_cleanups(
                txn.read(SENSORS),
                txn.read(MEASUREMENTS),
                readings,
                cleanup_times,
                period,
            )
            if id_range:
                append_new_rows(txn, MEASUREMENTS, measurements, id_range)
            txn.replace(REPLAY_REPORT, report)
            txn.replace(SENSORS, txn.read(REPLAY_REPORT))

        store.transact(replay)
