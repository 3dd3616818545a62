"""Tests for batch job output, crash recovery and idempotency."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dewline.functions.times import timestamp_literal
from dewline.jobs import cleanup, collector
from dewline.plans.inputs import create_seeded_store
from dewline.runtime import materialize
from dewline.sources.tables import (
    MEASUREMENTS,
    MESSAGES,
    SENSORS,
)
from tests.awkward import MIDNIGHT
from tests.compare import assert_rows, collect_sorted_rows
from tests.garden import at, make_df, make_message

T1_RETURN_MESSAGE = make_message(20, at("11:05"), "t1", "humidity", 18.0, 49.0, 3.0)


def test_replay_matches_sequential_collection_and_cleanup_runs(spark, awkward_dir):
    sequential_store = create_seeded_store(spark, awkward_dir)
    replay_store = create_seeded_store(spark, awkward_dir)
    cleanup_times = [MIDNIGHT + timedelta(hours=hours) for hours in (1, 20.5)]
    # Reassign seq in timestamp order, since the collector processes batches in seq order.
    messages = MESSAGES.load(spark, awkward_dir).dropna(subset="ts")
    seq_by_time = F.expr("row_number() OVER (ORDER BY ts, seq)") + 2**40
    messages = materialize(messages.withColumn("seq", seq_by_time))

    for as_of in cleanup_times:
        collector.collect_messages(
            sequential_store, messages.filter(F.col("ts") < timestamp_literal(as_of))
        )
        assert cleanup.cleanup_registry(sequential_store, as_of) > 0
    collector.collect_messages(sequential_store, messages)
    cleanup.replay_with_cleanups(replay_store, messages, cleanup_times)
    for table in (SENSORS, MEASUREMENTS):
        assert_rows(
            replay_store.read(table), collect_sorted_rows(sequential_store.read(table))
        )


UNSORTED_MEASUREMENTS = [
    (n, [None, "b", "a"][n % 3], at("12:00", 1 + n % 2), float(n)) for n in range(30)
]
