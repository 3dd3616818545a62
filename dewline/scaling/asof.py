"""As-of joins that find a sensor's closest measurement before or after a given time.

A range join would pair each probe row with all of its sensor's measurements. Instead, probes and
measurements are unioned and sorted, and each probe matches the last measurement that precedes it
in sort order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import epoch_micros
from dewline.scaling.spans import Spans


def asof_join_backward(
    probes: DataFrame, measurements: DataFrame, time_col: str
) -> DataFrame:
    """Add ``reading``: the sensor's latest measurement at or before ``time_col``, by (ts, id).

    The column is a struct of ``ts``, ``id`` and ``value``, or null if there is no match.
    """
    return _asof_join(probes, measurements, time_col, backwards=False)


def asof_join_forward(
    probes: DataFrame, measurements: DataFrame, time_col: str
) -> DataFrame:
    """Add ``reading``: the sensor's earliest measurement after ``time_col``, by (ts, id)."""
    return _asof_join(probes, measurements, time_col, backwards=True)


def _asof_join(
    probes: DataFrame, measurements: DataFrame, time_col: str, backwards: bool
) -> DataFrame:
    def apply_direction(column: Column) -> Column:
        return F.bitwise_not(column) if backwards else column

    # On timestamp ties, a probe sorts after the measurements, or before them if `backwards` is set.
    # The last sort key allows splitting into spans even when many rows share one timestamp.
    sort_keys = ("time", "turn", "rank")
    measurement_events = measurements.select(
        "sensor_id",
        apply_direction(epoch_micros(F.col("ts"))).alias("time"),
        F.lit(0).alias("turn"),
        apply_direction(F.col("id")).alias("rank"),
        "ts",
        "value",
    )
    probe_events = probes.select(
        "sensor_id",
        apply_direction(epoch_micros(F.col(time_col))).alias("time"),
        F.lit(-1 if backwards else 1).alias("turn"),
        F.xxhash64(*probes.columns).alias("rank"),
        F.struct(*probes.columns).alias("probe"),
    )
    events = measurement_events.unionByName(probe_events, allowMissingColumns=True)
    spans = Spans(events, *sort_keys)
    candidate = F.when(F.col("turn") == 0, F.struct("time", "rank", "ts", "value"))
    labelled = spans.label(events.dropna(subset="sensor_id")).withColumn(
        "offer", candidate
    )
    matches = spans.max_before(labelled, "offer", "best", only=F.col("turn") != 0)
    reading = F.struct(
        "best.ts", apply_direction(F.col("best.rank")).alias("id"), "best.value"
    )
    return matches.select(
        "probe.*", F.when(F.col("best").isNotNull(), reading).alias("reading")
    )
