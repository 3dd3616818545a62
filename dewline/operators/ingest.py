"""Parse and validate raw messages into readings. Supports both batch and streaming DataFrames."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline import defaults
from dewline.functions import payload as json_payload
from dewline.functions.numbers import shortest_text
from dewline.functions.payload import LABEL_KEYS, NUMBER_KEYS, REQUIRED_KEYS
from dewline.functions.times import SECOND, format_iso_timestamp, stamp_arrival
from dewline.functions.topics import matches_subscription
from dewline.runtime import built_once

# Audit line fields: timestamp, sensor id, type and value.
_AUDIT_LINE_FORMAT = "[%s] ✅ %s (%s) → %s"


@dataclass(frozen=True)
class IngestConfig:
    """The collector's topic subscription and fallback timestamp for messages without one.

    Set ``received_at`` for a reproducible run; it defaults to the current time.
    """

    subscription: str = defaults.SUBSCRIPTION
    received_at: datetime | None = None


def topic_filter(
    messages: DataFrame, subscription: str = defaults.SUBSCRIPTION
) -> DataFrame:
    """Return messages whose topic matches ``subscription``."""
    return messages.filter(matches_subscription(F.col("topic"), subscription))


def _optimizer_barrier(**columns: Column) -> Column:
    """Wrap columns in a generator expression so that downstream filters don't recompute them."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def parse_and_validate_messages(messages: DataFrame) -> DataFrame:
    """Add the five typed payload fields and a rejection ``reason`` (null for valid messages).

    The reason is the first of ``bad_encoding``, ``bad_json``, ``missing_field`` and ``bad_number``
    that applies. Malformed payloads never raise an error.
    """
    parsed, typed_fields, reason = _build_validation_columns()
    return (
        messages.select("*", parsed)
        .select("*", typed_fields)
        .select("*", reason)
        .drop("parsed")
    )


@built_once
def _build_validation_columns() -> tuple[Column, Column, Column]:
    payload = F.col("payload")
    parsed = F.col("parsed")
    typed_fields = _optimizer_barrier(
        **{key: parsed[key] for key in LABEL_KEYS},
        **{key: json_payload.coerce_number(parsed[key]) for key in NUMBER_KEYS},
    )

    def any_null(*columns: Column | str) -> Column:
        return reduce(or_, map(F.isnull, columns))

    is_invalid_utf8 = ~F.is_valid_utf8(payload.cast("string"))
    reason = (
        F.when(
            parsed.isNull(),
            F.when(is_invalid_utf8, "bad_encoding").otherwise("bad_json"),
        )
        .when(
            any_null(*LABEL_KEYS, *(parsed[key] for key in NUMBER_KEYS)),
            "missing_field",
        )
        .when(any_null(*NUMBER_KEYS), "bad_number")
    )
    return (
        json_payload.parse_payload(payload).alias("parsed"),
        typed_fields,
        reason.alias("reason"),
    )


def select_accepted_readings(
    parsed_messages: DataFrame, received_at: datetime | None = None
) -> DataFrame:
    """Return messages that passed validation as readings with an arrival timestamp."""
    ts = stamp_arrival(F.col("ts"), received_at).alias("ts")
    return parsed_messages.filter(F.col("reason").isNull()).select(
        "seq", ts, *REQUIRED_KEYS
    )


def select_rejected_messages(parsed_messages: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with their rejection reason."""
    return parsed_messages.filter(F.col("reason").isNotNull()).select(
        "seq", "ts", "topic", "payload", "reason"
    )


def validate_readings(
    messages: DataFrame, intake: IngestConfig = IngestConfig()
) -> DataFrame:
    """Return one typed reading per valid, subscribed message. Invalid messages are dropped."""
    parsed_messages = parse_and_validate_messages(
        topic_filter(messages, intake.subscription)
    )
    return select_accepted_readings(parsed_messages, intake.received_at)


def rejected_messages(
    messages: DataFrame, subscription: str = defaults.SUBSCRIPTION
) -> DataFrame:
    """Return the subscribed messages that `validate_readings` drops, with their rejection reason."""
    return select_rejected_messages(
        parse_and_validate_messages(topic_filter(messages, subscription))
    )


def to_measurements(readings: DataFrame) -> DataFrame:
    """Convert readings to measurements. Ids derive from ``seq``, so they are stable on retry."""
    return readings.select((F.col("seq") + 1).alias("id"), "sensor_id", "ts", "value")


@built_once
def audit_line() -> Column:
    """Format a reading as an audit line, using the type reported in its payload."""
    time = format_iso_timestamp(F.col("ts"))
    value = shortest_text(F.col("value"))
    return F.format_string(_AUDIT_LINE_FORMAT, time, "sensor_id", "type", value)


def ingest_log(readings: DataFrame) -> DataFrame:
    """Return one audit line per reading."""
    return readings.select("seq", audit_line().alias("line"))


def ingest_health(
    messages: DataFrame,
    intake: IngestConfig = IngestConfig(),
    period: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Count messages and bytes per time window and outcome.

    The outcome is ``accepted``, ``unsubscribed`` or a rejection reason.
    """
    is_subscribed = matches_subscription(F.col("topic"), intake.subscription)
    outcome = F.when(is_subscribed, F.coalesce("reason", F.lit("accepted"))).otherwise(
        "unsubscribed"
    )
    window = F.window(
        stamp_arrival(F.col("ts"), intake.received_at), f"{period // SECOND} seconds"
    )
    return (
        parse_and_validate_messages(messages)
        .groupBy(window, outcome.alias("outcome"))
        .agg(
            F.count("*").alias("n_messages"),
            F.sum(F.coalesce(F.length("payload"), F.lit(0))).alias("n_bytes"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "outcome",
            "n_messages",
            "n_bytes",
        )
    )


def get_field_json_types(messages: DataFrame) -> DataFrame:
    """Return the JSON type of each required field, for payloads that are JSON objects."""
    json_types = json_payload.payload_json_types(F.col("payload"))
    with_types = messages.select("seq", _optimizer_barrier(kinds=json_types))
    type_columns = (F.col("kinds")[key].alias(f"{key}_kind") for key in REQUIRED_KEYS)
    return with_types.filter(F.col("kinds").isNotNull()).select("seq", *type_columns)


def payload_key_profile(
    messages: DataFrame, subscription: str = defaults.SUBSCRIPTION
) -> DataFrame:
    """Count messages per top-level payload key and JSON type, including rejected messages."""
    entries = json_payload.payload_entries(F.col("payload"))
    # Reverse the entries so that deduplication keeps the last occurrence of each key.
    with_entries = topic_filter(messages, subscription).withColumn(
        "entries", F.reverse(entries)
    )
    keys = F.col("entries.key")
    unique_entries = F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), F.col("entries")
    ).otherwise(
        F.filter(
            "entries",
            lambda entry, index: F.array_position(keys, entry["key"]) == index + 1,
        )
    )
    return (
        with_entries.select("seq", F.inline(unique_entries))
        .groupBy(
            json_payload.string_content(F.col("key")).alias("json_key"),
            json_payload.json_type(F.col("value")).alias("kind"),
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
