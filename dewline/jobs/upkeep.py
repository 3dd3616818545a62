"""Maintenance jobs that keep a large log cheap to read: compaction and the hourly rollup."""

from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dewline.jobs.loading import KeyRange, append_new_rows
from dewline.operators import statistics
from dewline.runtime import run_in_parallel, materialize
from dewline.sources.files import HadoopFileSystem
from dewline.sources.store import Snapshot, Store, Transaction
from dewline.sources.tables import MEASUREMENTS, Table

HOURLY_ROLLUP = Table(
    "hourly_rollup",
    f"sensor_id string, hour_start timestamp_ntz, {statistics.SUMMARY_SCHEMA}, "
    "latest struct<ts: timestamp_ntz, id: bigint, value: double>",
    by_day="hour_start",
    merge=statistics.combine_hourly,
)

_ROLLED_UP_IDS = Table("hourly_rollup_ids", "id bigint")


def compact_measurement_log(store: Store, since: date = date.min) -> None:
    """Rewrite the log, optionally from ``since`` on, as daily partitions sorted by sensor and id.

    Files are range-partitioned in that order, so a high-volume sensor spans several files and any
    other sensor is in one. The copy is committed only once it is verified to contain the same rows.
    Concurrent collector appends are preserved and never blocked.
    """
    sort_columns = ("day", "sensor_id", "id")

    def repartition_and_sort(log: DataFrame) -> DataFrame:
        with_day = log.withColumn("day", F.col("ts").cast("date"))
        return with_day.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )

    _rewrite_folders(
        store,
        MEASUREMENTS,
        store.snapshot().folders_since(MEASUREMENTS, since),
        repartition_and_sort,
    )


def compact_table(store: Store, table: Table) -> None:
    """Compact a table's small files, applying the same merge logic as a read."""
    folders = store.snapshot().folders(table)
    if len(folders) > 1:
        _rewrite_folders(store, table, folders, lambda rows: rows.hint("rebalance"))


def get_appended_log_folders(
    snapshot: Snapshot, previous_snapshot: Snapshot
) -> list[str] | None:
    """Return the folders appended to the measurement log since ``previous_snapshot``.

    Folders written by intervening compactions don't count as new. Returns None if an appended
    folder was replaced by a compaction and the store's owner has already deleted it.
    """

    def get_log_folders(state: Snapshot) -> set[str]:
        return set(state.folders(MEASUREMENTS))

    store = snapshot.store
    mark_key = _compaction_version_key(MEASUREMENTS)
    appended, cursor = set(), snapshot
    while (compacted_version := cursor.mark(mark_key)) != previous_snapshot.mark(
        mark_key
    ):
        later_snapshots = map(store.snapshot, count(compacted_version + 1))
        appended |= get_log_folders(cursor) - get_log_folders(
            next(s for s in later_snapshots if s.mark(mark_key) == compacted_version)
        )
        cursor = store.snapshot(compacted_version)
    appended |= get_log_folders(cursor) - get_log_folders(previous_snapshot)
    fs = HadoopFileSystem(store.spark, store.root)
    is_readable = all(
        fs.exists(f"{store.root}/{folder}")
        for folder in appended - get_log_folders(snapshot)
    )
    return (
        sorted(appended)
        if is_readable and get_log_folders(previous_snapshot) <= get_log_folders(cursor)
        else None
    )


def find_unreferenced_folders(
    store: Store, table: Table, keep: int, since_version: int = 1
) -> list[str]:
    """Return a table's former folders that none of the latest ``keep`` commits references.

    The store never deletes data, so this tells its owner what is safe to remove. External data
    that the store was initialized from is never listed.
    """
    if keep < 1:
        raise ValueError(f"at least the newest commit must be kept, not {keep}")
    oldest_retained_version = max(store.snapshot().version - keep + 1, 0)
    unreferenced = set()
    for version in range(since_version, oldest_retained_version):
        unreferenced.update(store.snapshot(version).folders(table))
    # Check every table, since tables may share folders (e.g. the raw rows and the series).
    for entry in store.snapshot(oldest_retained_version).entries.values():
        unreferenced.difference_update(entry if isinstance(entry, list) else ())
    return [
        f"{store.root}/{f}"
        for f in sorted(unreferenced)
        if f.startswith(f"{table.name}/")
    ]


def _rewrite_folders(
    store: Store,
    table: Table,
    old_folders: list[str],
    apply_layout: Callable[[DataFrame], DataFrame],
) -> None:
    original = store.read_stored(table, old_folders)
    if table.merge:
        # Floating-point sums can vary slightly when recomputed, which would change the checksum.
        original = materialize(original)
    new_folders = store.write_folders(table, apply_layout(original))
    checksum_tasks = [
        partial(_compute_checksum, rows)
        for rows in (original, store.read_stored(table, new_folders))
    ]
    expected, actual = run_in_parallel(store.spark, checksum_tasks)
    if expected != actual:
        raise RuntimeError(
            f"the copy of {table.name} differs: {actual} instead of {expected}"
        )

    def commit_rewrite(txn: Transaction) -> None:
        txn.swap_folders(table, old_folders, new_folders)
        txn.advance(_compaction_version_key(table), txn.version)

    store.transact(commit_rewrite)


def _compaction_version_key(table: Table) -> str:
    """Return the key that tracks the version whose folders the table's last compaction replaced."""
    return f"{table.name}.compacted_version"


def _compute_checksum(rows: DataFrame) -> Row:
    return rows.agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64("*")).alias("hash")
    ).first()


def compute_daily_totals(measurements: DataFrame) -> DataFrame:
    """Compute the row count, distinct sensor count, id range and value sum per calendar day."""
    return measurements.groupBy(F.col("ts").cast("date").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("value").alias("sum_value"),
    )


def merge_hourly_rollup(store: Store, increment: DataFrame) -> None:
    """Merge measurements into the per-sensor hourly rollup, however late they arrive.

    Each id is counted once, so increments may be out of order, repeated or overlapping. Only the
    increment's partial aggregates are written; they are combined on read or during compaction.
    """
    store.transact(lambda txn: _append_to_rollup(txn, increment))


def roll_up_log(store: Store) -> None:
    """Merge the rows appended to the store's log since the last run into the hourly rollup."""
    snapshot = store.snapshot()
    mark_key = "hourly_rollup.log_version"
    last_version = snapshot.mark(mark_key)
    appended_folders = (
        get_appended_log_folders(snapshot, store.snapshot(last_version))
        if last_version
        else None
    )
    folders = (
        snapshot.folders(MEASUREMENTS) if appended_folders is None else appended_folders
    )

    def merge(txn: Transaction) -> None:
        _append_to_rollup(txn, store.read_folders(MEASUREMENTS, folders))
        txn.advance(mark_key, snapshot.version)

    store.transact(merge)


def _append_to_rollup(txn: Transaction, increment: DataFrame) -> None:
    id_range = KeyRange.of(increment, "id")
    new_rows = id_range and append_new_rows(txn, _ROLLED_UP_IDS, increment, id_range)
    if new_rows is not None:
        txn.append(
            HOURLY_ROLLUP,
            statistics.combine_hourly(statistics.to_hourly_summaries(new_rows)),
        )


def read_hourly_rollup(store: Store) -> DataFrame:
    """Read the hourly rollup, adding each hour's mean and latest value."""
    rollup = statistics.with_mean(store.read(HOURLY_ROLLUP))
    return rollup.withColumn("latest_value", F.col("latest.value")).drop("latest")
