"""Ingest raw messages into the sensor registry, measurement log, rejects table and audit log."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions.times import utc_now
from dewline.jobs.cleanup import is_cleanup_in_progress
from dewline.jobs.loading import KeyRange, append_new_rows, create_tables, register
from dewline.operators import ingest
from dewline.operators.ingest import IngestConfig
from dewline.operators.registry import upsert_sensors
from dewline.runtime import cached, materialize
from dewline.sources import landing
from dewline.sources.store import Store, Transaction
from dewline.sources.tables import MEASUREMENTS, MESSAGES, SENSORS, Table

REJECTS = Table("rejects", f"{MESSAGES.schema}, reason string")
AUDIT_LOG = Table("audit_log", "seq bigint, line string")
CORRUPT_LINES = Table("damaged_lines", "file string, line string")

# Every batch reads the registry, so compact it once it reaches this many folders.
_MAX_REGISTRY_FOLDERS = 200


def collect_messages(
    store: Store, messages: DataFrame, intake: IngestConfig = IngestConfig()
) -> None:
    """Ingest a batch of messages in a single commit, skipping those already ingested.

    Batches must be ingested in ``seq`` order, because sensor positions are last-write-wins.
    """
    create_tables(store)
    with judged_batch(messages, intake) as validated_df:
        store.transact(lambda txn: record_messages(txn, validated_df, intake))


@contextmanager
def judged_batch(messages: DataFrame, intake: IngestConfig) -> Iterator[DataFrame]:
    """Parse, validate and cache the subscribed messages for reuse across all output tables."""
    validated_df = ingest.parse_and_validate_messages(
        ingest.topic_filter(messages, intake.subscription)
    )
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    with cached(validated_df.withColumn("payload", rejected_payload)) as cached_df:
        yield cached_df


def record_messages(txn: Transaction, judged: DataFrame, intake: IngestConfig) -> None:
    """Write the output of `judged_batch` to all four tables within a transaction."""
    seq_range = KeyRange.of(judged, "seq")
    if seq_range is None:
        return
    append_new_rows(txn, REJECTS, ingest.select_rejected_messages(judged), seq_range)
    readings = ingest.select_accepted_readings(judged, intake.received_at or utc_now())
    # Deduplicate against the audit log, which records every ingested reading, so a replay cannot
    # overwrite a newer sensor position.
    new_readings = append_new_rows(
        txn, AUDIT_LOG, readings.withColumn("line", ingest.audit_line()), seq_range
    )
    if new_readings is not None:
        id_range = KeyRange("id", seq_range.low + 1, seq_range.high + 1)
        append_new_rows(
            txn, MEASUREMENTS, ingest.to_measurements(new_readings), id_range
        )
        _update_registry(txn, new_readings)


def _update_registry(txn: Transaction, readings: DataFrame) -> None:
    """Upsert new or moved sensors, skipping the write if there are none.

    While a cleanup is in progress, every reporting sensor is upserted to prevent its deletion.
    """
    entries = upsert_sensors(txn.read(SENSORS), readings, senders_only=True)
    if not is_cleanup_in_progress(txn):
        entries = entries.filter(F.col("outcome") != "unchanged")
    entries = materialize(entries)
    if entries.isEmpty():
        return
    if len(folders := txn.folders(SENSORS)) >= _MAX_REGISTRY_FOLDERS:
        txn.replace(SENSORS, txn.store.read_stored(SENSORS, folders))
    register(txn, entries)


def read_landed_messages(
    store: Store, folder: str, subscription: str = defaults.SUBSCRIPTION
) -> DataFrame:
    """Read subscribed messages from a JSON Lines folder, quarantining corrupt lines in the store."""
    lines = landing.read_lines(store.spark, folder)
    store.transact(lambda txn: quarantine_lines(txn, lines))
    return ingest.topic_filter(landing.get_valid_messages(lines), subscription)


def quarantine_lines(txn: Transaction, lines: DataFrame) -> None:
    """Append corrupt lines to the quarantine table, skipping files already recorded there."""
    recorded_files = txn.read(CORRUPT_LINES).select("file").distinct()
    txn.append(
        CORRUPT_LINES,
        landing.get_corrupt_lines(lines).join(recorded_files, "file", "left_anti"),
    )
