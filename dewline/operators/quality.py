"""Data quality checks not covered at ingestion: stuck values, spikes and duplicate messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.numbers import is_finite
from dewline.functions.times import MINUTE, floor_time
from dewline.operators.series import MEASUREMENT_COLUMNS, drop_null_sensor_ids
from dewline.runtime import materialize
from dewline.scaling.hot_keys import lookup, prefilter_by_keys
from dewline.scaling.spans import Spans


def stuck_sensors(measurements: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive identical values per sensor."""
    if min_readings < 2:
        raise ValueError(f"a run has at least two readings, not {min_readings}")
    spans = Spans(measurements, "id", lead_in=2)
    with_previous = spans.label(drop_null_sensor_ids(measurements)).withColumns(
        {
            "previous_id": F.lag("id").over(spans.window),
            "previous_ts": F.lag("ts").over(spans.window),
            "repeats": F.col("value") == F.lag("value").over(spans.window),
            "is_second": ~F.col("value").eqNullSafe(
                F.lag("value", 2).over(spans.window)
            ),
        }
    )
    # Aggregate only repeated values; the lag columns supply each run's first reading.
    return (
        spans.number_runs(
            spans.own_rows(with_previous).filter("repeats"), "is_second", "run"
        )
        .groupBy("sensor_id", "run")
        .agg(
            F.min("previous_id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("value").alias("value"),
            (F.count("*") + 1).alias("n_readings"),
            F.min(F.least("ts", "previous_ts")).alias("first_seen"),
            F.max(F.greatest("ts", "previous_ts")).alias("last_seen"),
        )
        .filter(F.col("n_readings") >= min_readings)
        .drop("run")
    )


def reading_spikes(
    measurements: DataFrame, n_recent: int = 5, factor: float = 5.0
) -> DataFrame:
    """Find readings that deviate from the rolling median by over ``factor`` times the rolling range.

    Both statistics cover the previous ``n_recent`` readings. Non-finite values are excluded, and a
    reading is never flagged when the range is zero.
    """
    if n_recent < 3 or n_recent % 2 == 0:
        raise ValueError(
            f"the number of recent readings must be odd and from 3, not {n_recent}"
        )
    finite = measurements.filter(is_finite(F.col("value")))
    spans = Spans(finite, "id", lead_in=n_recent)
    lagged_values = [
        F.lag("value", offset).over(spans.window) for offset in range(1, n_recent + 1)
    ]
    with_recent = spans.label(drop_null_sensor_ids(finite)).withColumn(
        "recent", F.array(*lagged_values)
    )
    # Nulls sort first, so rows with too few previous readings get a null range and are filtered out.
    sorted_values = F.sort_array("recent")
    with_stats = spans.own_rows(with_recent).select(
        *MEASUREMENT_COLUMNS,
        sorted_values[n_recent // 2].alias("recent_median"),
        (sorted_values[n_recent - 1] - sorted_values[0]).alias("recent_range"),
    )
    deviation = F.abs(F.col("value") - F.col("recent_median"))
    recent_range = F.col("recent_range")
    return with_stats.filter((recent_range > 0) & (deviation > recent_range * factor))


def fingerprint_messages(messages: DataFrame) -> DataFrame:
    """Compute ``minute`` and payload ``digest`` for messages with a timestamp, topic and payload.

    Messages with the same topic, minute and SHA-256 digest are considered duplicates.
    """
    return messages.dropna(subset=["ts", "topic", "payload"]).select(
        "seq",
        "ts",
        "topic",
        floor_time(F.col("ts"), MINUTE).alias("minute"),
        F.unhex(F.sha2("payload", 256)).alias("digest"),
    )


def find_duplicate_messages(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Find incoming messages that duplicate an earlier incoming or existing message.

    Both inputs come from `fingerprint_messages`. ``original_seq`` is the lowest matching ``seq``.
    """
    dedup_keys = ["topic", "minute", "digest"]
    originals = materialize(
        incoming.select(*dedup_keys, "seq")
        .unionByName(
            prefilter_by_keys(existing, incoming, ["digest"]).select(*dedup_keys, "seq")
        )
        .groupBy(*dedup_keys)
        .agg(F.min("seq").alias("original_seq"), F.max("seq").alias("last_seq"))
        .filter("original_seq < last_seq")
    )
    duplicates = lookup(incoming, originals, dedup_keys, spread_by="seq").filter(
        "original_seq < seq"
    )
    return duplicates.select("seq", "ts", "topic", "original_seq")
