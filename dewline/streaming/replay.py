"""Replay a stored table through a streaming job to backfill the job's output tables."""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.runtime import run_in_parallel, create_scratch_dir
from dewline.sources.files import HadoopFileSystem
from dewline.sources.tables import Table

N_DELIVERIES = 3

_MIN_ROWS_PER_FILE = 10_000

# Increments are split at approximate quantiles, so one may exceed the average size by this factor.
_SKEW_TOLERANCE = 1.1


def split_into_ranges(
    df: DataFrame, order_col: str, n: int = N_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into ``n`` consecutive ranges of ``order_col``, of roughly equal size."""
    percentages = F.lit([i / n for i in range(1, n + 1)])
    (quantiles,) = df.agg(F.percentile_approx(order_col, percentages, 100)).first()
    if quantiles is None:
        return [df] * n
    bound_filters = [
        F.lit(False),
        *(F.col(order_col) <= bound for bound in quantiles[:-1]),
        F.lit(True),
    ]
    return [
        df.filter(~lte_lower & lte_upper)
        for lte_lower, lte_upper in pairwise(bound_filters)
    ]


class Replay:
    """Replay a table's rows unchanged into a landing directory, on demand and by ``order_col``."""

    def __init__(
        self,
        table: Table,
        df: DataFrame,
        order_col: str,
        n_deliveries: int = N_DELIVERIES,
    ) -> None:
        self.spark = df.sparkSession
        self.table = table
        scratch_dir = create_scratch_dir(self.spark)
        self.landing = f"{scratch_dir}/landing"
        self._files = HadoopFileSystem(self.spark, scratch_dir)
        self._files.make_folder(self.landing)
        self._waiting = [f"{scratch_dir}/delivery-{i}" for i in range(n_deliveries)]
        # Target one file per core for each delivery, unless that would produce small files.
        n_files = n_deliveries * self.spark.sparkContext.defaultParallelism
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, math.ceil(df.count() * _SKEW_TOLERANCE / n_files)
        )
        splits = zip(
            split_into_ranges(df, order_col, n_deliveries), self._waiting, strict=True
        )
        writers = [
            (split_df.write.option("maxRecordsPerFile", rows_per_file), path)
            for split_df, path in splits
        ]
        run_in_parallel(
            self.spark, [partial(writer.parquet, path) for writer, path in writers]
        )

    @property
    def remaining(self) -> int:
        """The number of pending deliveries."""
        return len(self._waiting)

    def stream(self) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        return self.table.stream(self.spark, self.landing)

    def deliver(self) -> DataFrame:
        """Move the next delivery into the landing directory in one rename and return its rows."""
        staging_path = self._waiting.pop(0)
        landing_path = f"{self.landing}/{staging_path.rpartition('/')[2]}"
        if not self._files.rename(staging_path, landing_path):
            raise OSError(f"could not deliver {staging_path}")
        return self.table.read(self.spark, landing_path)


def backfill(start_query: Callable[..., StreamingQuery], *replays: Replay) -> None:
    """Process replays one delivery at a time, as a scheduled job would.

    ``start_query`` takes one stream per replay and starts a query that stops once it has processed
    all available data. The query is restarted for each delivery and resumes from its checkpoint.
    """
    while pending := [replay for replay in replays if replay.remaining]:
        for replay in pending:
            replay.deliver()
        start_query(*(replay.stream() for replay in replays)).awaitTermination()


def run_batches(query: StreamingQuery, n_batches: int) -> None:
    """Wait for a long-running query to complete ``n_batches`` non-empty batches, then stop it."""
    try:
        while (
            sum(progress["numInputRows"] > 0 for progress in query.recentProgress)
            < n_batches
        ):
            if query.awaitTermination(0.1):
                break
    finally:
        query.stop()
