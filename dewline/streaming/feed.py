"""Streaming jobs on the raw message feed. Messages must arrive in ``seq`` order."""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline import defaults
from dewline.jobs.cleanup import cleanup_registry
from dewline.jobs.collector import judged_batch, quarantine_lines, record_messages
from dewline.jobs.loading import create_tables
from dewline.operators import ingest, quality
from dewline.operators.ingest import IngestConfig
from dewline.runtime import cached
from dewline.sources.store import Store, Transaction
from dewline.sources.tables import Table
from dewline.streaming import sink
from dewline.streaming.history import stored_around
from dewline.streaming.replay import Replay
from dewline.streaming.sink import Interval

INGEST_HEALTH = Table(
    "ingest_health",
    "window_start timestamp_ntz, outcome string, n_messages bigint, n_bytes bigint",
)
FINGERPRINTS = Table(
    "message_fingerprints",
    "seq bigint, topic string, minute timestamp_ntz, digest binary",
    by_day="minute",
)
REPEATED_MESSAGES = Table(
    "repeated_messages",
    "seq bigint, ts timestamp_ntz, topic string, original_seq bigint",
)


def stream_collect_messages(
    messages: DataFrame,
    store: Store,
    intake: IngestConfig = IngestConfig(),
    every: Interval = None,
) -> StreamingQuery:
    """Start the collector, committing the registry, log, rejects and audit log with every batch."""
    create_tables(store)
    process_batch = partial(record_messages, intake=intake)
    return sink.start(
        messages,
        store,
        "collector",
        process_batch,
        every,
        partial(judged_batch, intake=intake),
    )


def stream_damaged_lines(
    lines: DataFrame, store: Store, every: Interval = None
) -> StreamingQuery:
    """Quarantine the corrupt lines of a JSON Lines feed, which the other jobs skip."""
    return sink.start(lines, store, "damaged_lines", quarantine_lines, every)


def stream_ingest_health(
    messages: DataFrame,
    store: Store,
    intake: IngestConfig = IngestConfig(),
    every: Interval = None,
) -> StreamingQuery:
    """Publish counts of accepted, rejected and unsubscribed messages per ten-minute window."""

    def process_batch(txn: Transaction, counts: DataFrame) -> None:
        txn.replace(INGEST_HEALTH, counts)

    counts = ingest.ingest_health(messages, intake)
    return sink.start_aggregate(counts, store, "ingest_health", process_batch, every)


def stream_repeated_messages(
    messages: DataFrame, store: Store, every: Interval = None
) -> StreamingQuery:
    """Report messages that duplicate the topic and payload of an earlier one in the same minute.

    Duplicates can arrive arbitrarily late, so fingerprints never expire. They are therefore stored
    in a table rather than in streaming state, and each batch reads only the minutes it covers.
    """

    def process_batch(txn: Transaction, new_fingerprints: DataFrame) -> None:
        stored_fingerprints = stored_around(txn, FINGERPRINTS, new_fingerprints)
        txn.append(
            REPEATED_MESSAGES,
            quality.find_duplicate_messages(new_fingerprints, stored_fingerprints),
        )
        txn.append(FINGERPRINTS, new_fingerprints)

    fingerprints = quality.fingerprint_messages(messages)
    return sink.start(
        fingerprints, store, "repeated_messages", process_batch, every, cached
    )


def collect_with_cleanups(
    feed: Replay,
    store: Store,
    cleanup_times: Sequence[datetime],
    intake: IngestConfig = IngestConfig(),
    period: timedelta = defaults.INACTIVITY_TIMEOUT,
) -> None:
    """Replay a feed while concurrently running the registry cleanups scheduled during it.

    A cleanup starts once the collector has passed its timestamp, and runs while the next delivery
    is ingested. Each distinct timestamp gets its own cleanup and commit, in order. The final one
    runs after the whole feed is ingested, so the remaining sensors don't depend on commit order.
    """
    *pending, final_cleanup = sorted(set(cleanup_times)) or [None]
    due = []
    collector = stream_collect_messages(
        feed.stream(), store, intake, timedelta(milliseconds=200)
    )
    try:
        while feed.remaining:
            (max_ts,) = feed.deliver().agg(F.max("ts")).first()
            for as_of in due:
                cleanup_registry(store, as_of, period)
            collector.processAllAvailable()
            n_due = bisect_right(pending, max_ts or datetime.min)
            due, pending = pending[:n_due], pending[n_due:]
    finally:
        collector.stop()
    for as_of in filter(None, [*due, *pending, final_cleanup]):
        cleanup_registry(store, as_of, period)
