"""Helpers for Spark session setup, shared storage, caching and materialization."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dewline.sources.files import HadoopFileSystem

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
GROUP_LIMIT_SETTING = "spark.dewline.groupLimit"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing a call site per expression slows down plan construction in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**_SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("dewline")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_group_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks. It never affects results."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, "100000"))


def can_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate of their size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def is_single_node(spark: SparkSession) -> bool:
    """Check if all executors run on this machine."""
    return bool(re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only for single-node sessions, which fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_node(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dewline-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/dewline-{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory for intermediate data, deleted when its scope or the application ends."""
    shared_dir = get_shared_dir(spark)
    return HadoopFileSystem(spark, shared_dir).make_temporary_folder(
        shared_dir, _scratch_scope.get()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they don't accumulate in a loop."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    This truncates the lineage, survives executor loss and gives later joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Call `materialize` on ``rows`` and have Spark delete the shuffle files as soon as it finishes.

    Shuffle files otherwise remain until the driver runs garbage collection. The session's shuffle
    cleanup setting is enabled only for the duration of this call.
    """
    with _override_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(rows)


@contextmanager
def small_batches(spark: SparkSession, limit: int) -> Iterator[None]:
    """Flush Arrow batches to Python once they reach ``limit`` bytes, for actions in this block.

    An executor holds several copies of each batch off-heap, where Spark can't spill them.
    """
    limit = min(limit, spark._jconf.arrowMaxBytesPerBatch())
    with _override_setting(spark, _BATCH_BYTES_SETTING, str(limit)):
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def built_once(build: Callable[[], T]) -> Callable[[], T]:
    """Memoize a large expression to avoid resending it to the JVM in every micro-batch."""
    cached_build = lru_cache(maxsize=1)(lambda _: build())
    return wraps(build)(lambda: cached_build(SparkSession.active().sparkContext))


def run_in_parallel(spark: SparkSession, actions: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it would leave most cores idle; otherwise skip the shuffle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if df.rdd.getNumPartitions() < n_cores / 2 else df
    )
