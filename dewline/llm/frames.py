"""DataFrame helpers shared by several operators. They use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.runtime import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, plus one byte per row."""
    return (
        df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    )


def with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ID to every row, materialized so that it is stable across retries."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def with_global_rank(df: DataFrame, name: str, *order_by: Column | str) -> DataFrame:
    """Add a zero-based global rank using a distributed sort. ``order_by`` must have no ties."""
    sorted_df = with_row_ids(df.orderBy(*order_by), name)
    partition_col = unique_column_name(sorted_df, "task")
    offset_col = unique_column_name(sorted_df, "shift")
    sorted_df = sorted_df.withColumn(partition_col, F.shiftright(name, _ROW_BITS))
    n_preceding = F.sum("size").over(Window.orderBy(partition_col)) - F.col("size")
    offsets_df = (
        sorted_df.groupBy(partition_col)
        .agg(F.count("*").alias("size"))
        .select(
            partition_col,
            (n_preceding - F.shiftleft(partition_col, _ROW_BITS)).alias(offset_col),
        )
    )
    joined_df = sorted_df.join(F.broadcast(offsets_df), partition_col)
    return joined_df.withColumn(name, F.col(name) + F.col(offset_col)).drop(
        partition_col, offset_col
    )
