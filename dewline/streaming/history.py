"""Historical reads for streaming jobs: initial state, and stored rows near a batch's timestamps."""

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import MINUTE, period_number, period_start
from dewline.sources.store import Snapshot, Store, Transaction
from dewline.sources.tables import MEASUREMENTS, Table
from dewline.streaming.sink import Update

_MIN_ID_SENTINEL = -(2**63)
# Maximum number of time ranges per scan. Above this, the closest ranges are merged.
_MAX_RANGES = 16


def bootstrap_from_log(
    measurements: DataFrame, store: Store, job_name: str, seed_state: Update | None
) -> DataFrame:
    """Bootstrap a job from the store's measurement log and return the stream of subsequent rows.

    ``seed_state`` receives the full log once, on the first start. If None, the job starts empty.
    """
    progress_key = f"stream.{job_name}.seeded_until"

    def initialize(txn: Transaction) -> int:
        if txn.mark(progress_key) is None:
            max_id = None
            if seed_state is not None:
                history = store.read(MEASUREMENTS)
                (max_id,) = history.agg(F.max("id")).first()
                seed_state(txn, history)
            txn.advance(progress_key, _MIN_ID_SENTINEL if max_id is None else max_id)
        return txn.mark(progress_key)

    max_seeded_id = store.transact(initialize)
    return (
        measurements
        if max_seeded_id == _MIN_ID_SENTINEL
        else measurements.filter(F.col("id") > max_seeded_id)
    )


def stored_around(
    snapshot: Snapshot,
    table: Table,
    batch: DataFrame,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Read a table's rows in the minute of each batch ``ts``, padded by ``before`` and ``after``.

    Neither may exceed a day, and the result may include extra rows. The range predicates are pushed
    down to the scan, so the data read per batch stays roughly constant throughout the day and a
    late row adds only its own time range.
    """
    ts = F.col("ts")
    date_cols = (
        time.cast("date").cast("string") for time in (ts - before, ts, ts + after)
    )
    timestamped = batch.dropna(subset="ts")
    minute_rows = (
        timestamped.select(period_number(ts, MINUTE), *date_cols).distinct().collect()
    )
    if not minute_rows:
        return snapshot.store.read_folders(table, [])

    minutes = sorted({row[0] for row in minute_rows})
    neg_before = before // -MINUTE
    neg_after = after // -MINUTE
    gaps = [
        (previous + 1 - neg_after, current + neg_before)
        for previous, current in pairwise(minutes)
    ]
    widest_gaps = sorted(
        (gap for gap in gaps if gap[0] < gap[1]), key=lambda gap: gap[0] - gap[1]
    )
    inner_bounds = sorted(
        bound for gap in widest_gaps[: _MAX_RANGES - 1] for bound in gap
    )
    bounds = (minutes[0] + neg_before, *inner_bounds, minutes[-1] + 1 - neg_after)
    ts_bounds = [period_start(F.lit(bound), MINUTE) for bound in bounds]
    event_time = F.col(table.by_day)
    predicates = (
        (event_time >= a) & (event_time < b)
        for a, b in zip(ts_bounds[::2], ts_bounds[1::2], strict=True)
    )
    partition_dirs = snapshot.folders_on(
        table, {day for row in minute_rows for day in row[1:]}
    )
    return snapshot.store.read_folders(table, partition_dirs).filter(
        reduce(or_, predicates)
    )
