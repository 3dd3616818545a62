"""A global running total that avoids shuffling the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    amount: Column,
    output_col: str,
    order_cols: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``amount`` ordered by ``order_cols``.

    ``block`` must be non-decreasing in that order. Blocks are summed in parallel, and only their
    subtotals, one row each, are shuffled into a single partition.
    """
    df = df.withColumns({output_col: amount, "block": block})
    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        df.groupBy("block")
        .agg(F.sum(output_col).alias("carried"))
        .withColumn(
            "carried", F.coalesce(F.sum("carried").over(preceding_window), F.lit(0))
        )
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(output_col, F.sum(output_col).over(running_window))
        .join(block_offsets, "block")
        .withColumn(output_col, F.col(output_col) + F.col("carried"))
        .drop("block", "carried")
    )
