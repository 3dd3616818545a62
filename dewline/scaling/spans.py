"""Skew-resistant window functions partitioned by sensor.

``Window.partitionBy("sensor_id")`` sends a sensor's whole history to one task. `Spans` splits the
history of each *hot* sensor into consecutive spans of roughly equal size, partitions by sensor and
span, and carries over the state each span needs from earlier ones. Other sensors are not split,
and if there are no hot sensors the plan is a plain window.

Span boundaries are chosen from a sample. They affect only task balance, never the result. There
are at most about `dewline.scaling.hot_keys.MAX_SPLITS` of them, so the boundaries and any per-span
aggregates can be broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.runtime import can_broadcast, materialize
from dewline.scaling.hot_keys import KeySample

_UNSPLIT_SPAN = -1


class Spans:
    """Range partitioning of each sensor's rows by ``order_cols``. The constructor samples ``df``.

    A lookback of up to ``lead_in`` rows over `window` is exact: each span is prefixed with copies
    of all rows since the ``lead_in``-th sampled row before it, an overlap of at least that size.

    Rows that tie on ``order_cols`` can't be split across spans. ``has_piles`` indicates that there
    are so many ties that the caller should pre-aggregate them.
    """

    def __init__(self, df: DataFrame, *order_cols: str, lead_in: int = 0) -> None:
        self._order, self._lead_in = order_cols, lead_in
        self._cuts = None
        self._most_cuts = 0
        self.has_piles = False
        if sample := KeySample.of(df):
            boundaries_df = _choose_span_boundaries(sample, order_cols, lead_in)
            # Collect to the driver so that every use and task retry sees the same boundaries.
            if len(boundaries := boundaries_df.toArrow()):
                self._cuts = df.sparkSession.createDataFrame(
                    boundaries, boundaries_df.schema
                )
                self._most_cuts = max(boundaries["n_cuts"].to_pylist())
                self.has_piles = any(boundaries["has_pile"].to_pylist())
        self.keys = ["sensor_id"] if self._cuts is None else ["sensor_id", "span"]
        self.window = Window.partitionBy(*self.keys).orderBy(*order_cols)

    def label(self, df: DataFrame) -> DataFrame:
        """Assign rows to spans for `window`. With ``lead_in``, call `own_rows` afterwards."""
        if self._cuts is None:
            return df.withColumn("borrowed", F.lit(False))
        span = F.col("span")
        labelled = df.join(F.broadcast(self._cuts), "sensor_id", "left")
        labelled = labelled.withColumn(
            "span", F.when(F.col("cuts").isNull(), _UNSPLIT_SPAN).otherwise(0)
        )
        # Binary search over the boundaries, resolving one bit of the span index at a time.
        for bit in reversed(range(self._most_cuts.bit_length())):
            reached = self._has_reached(F.get("cuts", span + (2**bit - 1))["start"])
            labelled = labelled.withColumn(
                "span", span + F.when(reached, 2**bit).otherwise(0)
            )
        in_overlap = self._has_reached(F.get("cuts", span)["lead_in"])
        copy_flags = F.when(in_overlap, F.lit([False, True])).otherwise(F.lit([False]))
        # The explode also keeps the optimizer from inlining the search into one expression.
        exploded = labelled.select(
            *df.columns, "span", F.explode(copy_flags).alias("borrowed")
        )
        return exploded.withColumn("span", span + F.col("borrowed").cast("int"))

    def _has_reached(self, boundary: Column) -> Column:
        *leading_cols, last_col = self._order
        reached = F.col(last_col) >= boundary[last_col]
        for name in reversed(leading_cols):
            reached = (F.col(name) > boundary[name]) | (
                (F.col(name) == boundary[name]) & reached
            )
        return reached

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Drop the overlap copies added by `label`."""
        return df.filter(~F.col("borrowed")).drop("borrowed")

    def join(self, df: DataFrame, per_sensor: DataFrame) -> DataFrame:
        """Join labelled rows to one row per sensor, by broadcast or reusing the window shuffle."""
        if can_broadcast(per_sensor):
            return df.join(F.broadcast(per_sensor), "sensor_id")
        if self._cuts is not None:
            spans = F.coalesce(F.sequence(F.lit(0), "n_cuts"), F.lit([_UNSPLIT_SPAN]))
            per_sensor = per_sensor.join(
                F.broadcast(self._cuts), "sensor_id", "left"
            ).select(*per_sensor.columns, F.explode(spans).alias("span"))
        return df.join(per_sensor, self.keys)

    def max_before(
        self, df: DataFrame, input_col: str, output_col: str, only: Column | None = None
    ) -> DataFrame:
        """Add ``output_col``, the maximum of ``input_col`` over all the sensor's preceding rows.

        If ``only`` is given, return just the rows that match that predicate.
        """
        predicate = F.lit(True) if only is None else only
        preceding_window = self.window.rowsBetween(Window.unboundedPreceding, -1)
        windowed = df.withColumn(output_col, F.max(input_col).over(preceding_window))
        if self._cuts is None:
            return windowed.filter(predicate)
        flagged = windowed.withColumn(
            "ends_span", F.lead("span").over(self.window).isNull()
        )
        return (
            self._carry(
                flagged.filter(predicate | F.col("ends_span")),
                F.max,
                F.greatest(output_col, input_col),
            )
            .filter(predicate)
            .select(*df.columns, F.greatest(output_col, "carried").alias(output_col))
        )

    def number_runs(
        self, df: DataFrame, start_flag_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the per-sensor running count of rows with ``start_flag_col`` set."""
        running_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        start_flag = F.col(start_flag_col).cast("long")
        windowed = df.withColumn(output_col, F.sum(start_flag).over(running_window))
        if self._cuts is None:
            return windowed
        run_number = F.col(output_col) + F.coalesce("carried", F.lit(0))
        return self._carry(windowed, F.sum, start_flag).select(
            *df.columns, run_number.alias(output_col)
        )

    def _carry(
        self, df: DataFrame, agg_func: Callable[[Column], Column], value: Column
    ) -> DataFrame:
        """Add ``carried``, the aggregate of ``value`` over the sensor's preceding spans."""
        df = materialize(df)
        preceding_window = Window.partitionBy("sensor_id").orderBy("span")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        per_span = (
            df.filter(F.col("span") != _UNSPLIT_SPAN)
            .groupBy(*self.keys)
            .agg(agg_func(value).alias("carried"))
            .withColumn("carried", agg_func(F.col("carried")).over(preceding_window))
        )
        return df.join(F.broadcast(per_span), self.keys, "left")


def _choose_span_boundaries(
    sample: KeySample, order_cols: Sequence[str], lead_in: int
) -> DataFrame:
    """Return each hot sensor's sorted boundaries (``cuts``): where spans and overlaps start."""
    stride = max(sample.per_piece, lead_in)
    sensor_window = Window.partitionBy("sensor_id")
    ordered_window = sensor_window.orderBy(*order_cols)
    sort_key = F.struct(*order_cols)
    row_index = F.row_number().over(ordered_window) - 1
    overlap_start = F.lag(sort_key, lead_in).over(ordered_window)
    boundary = F.struct(sort_key.alias("start"), overlap_start.alias("lead_in"))
    return (
        sample.rows.dropna(subset=["sensor_id", *order_cols])
        .repartition("sensor_id")
        .groupBy("sensor_id", *order_cols)
        .count()
        .withColumn(
            "cut", F.when((row_index > 0) & (row_index % stride == 0), boundary)
        )
        .groupBy("sensor_id")
        .agg(
            F.sort_array(F.collect_list("cut")).alias("cuts"),
            F.sum("count").alias("n_sampled"),
            (F.max("count") > sample.per_piece).alias("has_pile"),
        )
        .filter(F.col("n_sampled") >= sample.hot_from)
        .select("sensor_id", "cuts", F.size("cuts").alias("n_cuts"), "has_pile")
    )
