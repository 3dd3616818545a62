"""Streaming sink that commits micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.runtime import cached
from dewline.sources.store import Store, Transaction

# Trigger interval between micro-batches. None processes all available data and then stops.
Interval = timedelta | None

Update = Callable[[Transaction, DataFrame], None]


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    update_fn: Update,
    every: Interval,
    prepare_fn: Callable[[DataFrame], AbstractContextManager[DataFrame]] = nullcontext,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply ``prepare_fn`` and then ``update_fn`` to each micro-batch, and commit the changes.

    Spark retries any batch it has not recorded as complete. The batch id is committed with the
    data, which makes retries idempotent. The checkpoint is kept in the store under ``name``.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids are scoped to a checkpoint, which the query id identifies.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with prepare_fn(batch_df) as prepared_df:

            def apply_update(txn: Transaction) -> None:
                if txn.advance(f"stream.{name}.{query_id}", batch_id):
                    update_fn(txn, prepared_df)

            store.transact(apply_update)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .foreachBatch(commit_batch)
    )
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every.total_seconds():f} seconds").start()


def start_aggregate(
    agg_df: DataFrame, store: Store, name: str, update_fn: Update, every: Interval
) -> StreamingQuery:
    """Like `start`, but pass the full state of a streaming aggregation to ``update_fn`` each batch.

    No watermark is set, because late data must never be dropped. The number of state partitions is
    fixed by ``spark.sql.shuffle.partitions`` on the first run, and each writes files every batch.
    """
    return start(
        agg_df, store, name, update_fn, every, _force_evaluation, output_mode="complete"
    )


@contextmanager
def _force_evaluation(state: DataFrame) -> Iterator[DataFrame]:
    """Evaluate all partitions, even on a retry, since Spark only saves state for those it reads."""
    # Spark 4.1 fails to cache a batch that reports an output ordering; coalesce clears it.
    with cached(state.coalesce(state.rdd.getNumPartitions())) as cached_df:
        cached_df.count()
        yield cached_df


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, with one struct column per source, so that they share a checkpoint."""
    tagged_dfs = (df.select(F.struct("*").alias(name)) for name, df in streams.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one source stream's rows from a batch produced by `multiplex_streams`."""
    return batch_df.filter(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")


def union_with_carryover(carryover_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Union rows carried over from earlier batches with a new batch, adding an ``is_new`` flag."""
    previous_df = carryover_df.withColumn("is_new", F.lit(False))
    return previous_df.unionByName(batch_df.withColumn("is_new", F.lit(True)))
