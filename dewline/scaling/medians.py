"""Exact medians for groups too large for a single task.

Spark's ``percentile`` holds all distinct values of a group in memory. Clamping values to a range
that contains the middle values preserves the median and reduces cardinality. Each iteration uses a
histogram to narrow that range, typically by a factor of 1,000, until every group is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.numbers import clamp, floor_div, is_finite
from dewline.runtime import get_group_limit, materialize
from dewline.scaling.hot_keys import lookup

_BINS = 1024

# Binning may be unable to separate the infinities and a few adjacent doubles.
_MIN_GROUP_LIMIT = 8


def exact_median(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``median_value`` per group from ``value`` and its frequency, ``weight``.

    ``value_counts`` is scanned more than once, so it should be materialized.
    """
    keys = list(keys)
    group_limit = max(get_group_limit(value_counts.sparkSession), _MIN_GROUP_LIMIT)
    while (
        not value_counts.groupBy(*keys)
        .count()
        .filter(F.col("count") > group_limit)
        .isEmpty()
    ):
        value_counts = materialize(
            lookup(
                value_counts,
                materialize(_find_median_bounds(value_counts, keys)),
                keys,
                spread_by="value",
            )
            .groupBy(
                *keys, clamp(F.col("value"), F.col("low"), F.col("high")).alias("value")
            )
            .agg(F.sum("weight").alias("weight"))
        )
    median = F.percentile("value", 0.5, F.col("weight"))
    return value_counts.groupBy(*keys).agg(median.alias("median_value"))


def _find_median_bounds(value_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return narrow ``low`` and ``high`` bounds that contain both middle values of each group."""
    value = F.col("value")
    # Halve the values so that the difference between two finite values can't overflow.
    half_value = F.when(is_finite(value), value / 2)
    value_ranges = value_counts.groupBy(*keys).agg(
        F.min(half_value).alias("start"),
        (F.max(half_value) - F.min(half_value)).alias("width"),
    )
    normalized_value = F.try_divide(value / 2 - F.col("start"), F.col("width"))
    histogram = (
        lookup(value_counts, materialize(value_ranges), keys, spread_by="value")
        .groupBy(
            *keys, F.floor(clamp(normalized_value, -1.0, 2.0) * _BINS).alias("bin")
        )
        .agg(
            F.sum("weight").alias("n"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )
    )

    group_window = Window.partitionBy(*keys)
    group_size = F.sum("n").over(group_window)
    ranked_bins = histogram.withColumns(
        {
            "last": F.sum("n").over(group_window.orderBy("bin")),
            "lower": floor_div(group_size + 1, 2),
            "upper": floor_div(group_size, 2) + 1,
        }
    )
    last_rank = F.col("last")
    lower_rank = F.col("lower")
    upper_rank = F.col("upper")
    first_rank = last_rank - F.col("n") + 1
    # A middle value on a bin boundary is known exactly, so two bins reduce to two values.
    low = F.when(lower_rank == last_rank, F.col("most")).otherwise(F.col("least"))
    high = F.when(upper_rank == first_rank, F.col("least")).otherwise(F.col("most"))
    return (
        ranked_bins.filter((last_rank >= lower_rank) & (first_rank <= upper_rank))
        .groupBy(*keys)
        .agg(F.min(low).alias("low"), F.max(high).alias("high"))
    )
