"""The input tables and their schemas. Every read declares its schema; nothing is inferred."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dewline.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class Table:
    """A table's name and schema. A store partitions it by day on the ``by_day`` column, if set.

    Tables with a ``merge`` function are merge-on-read: jobs append only changes, which are merged
    on read or during compaction. ``extra`` declares any additional stored columns the merge needs.
    """

    name: str
    schema: str
    by_day: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    extra: str | None = None

    @cached_property
    def dtypes(self) -> list[tuple[str, str]]:
        """The name and type of each column."""
        return [
            (f.name, f.dataType.simpleString()) for f in StructType.fromDDL(self.schema)
        ]

    @cached_property
    def stored(self) -> "Table":
        """The table with its storage schema, which includes the ``extra`` columns."""
        return Table(self.name, f"{self.schema}, {self.extra}") if self.extra else self

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under the input data directory."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from the input data directory."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet files or directories, which may be Hive-partitioned or simply nested."""

        def read_path(path: str) -> DataFrame:
            if not HadoopFileSystem(spark, path).any_match(f"{path}/*=*"):
                return self.read_files(spark, path)
            return (
                spark.read.schema(self.schema).parquet(path).select(*dict(self.dtypes))
            )

        return (
            reduce(DataFrame.union, map(read_path, paths))
            if paths
            else self.read_files(spark)
        )

    def read_files(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read paths recursively without partition discovery; return no rows if none are given."""
        if not paths:
            nulls = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.dtypes)
            return spark.range(0).selectExpr(*nulls).limit(0)
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def stream(
        self, spark: SparkSession, landing_dir: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream this table's Parquet files from a landing directory.

        Files are processed by modification time, at most ``max_files`` per micro-batch. If a limit
        is set, modification times must therefore match the arrival order of the rows.
        """
        reader = spark.readStream.schema(self.schema)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(landing_dir, recursiveFileLookup=True)


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    """Return each sensor's row with the highest ``revision``, unless it is marked ``deleted``.

    Rows with a null revision count as the oldest. In a tie, a live row wins over a tombstone.
    """
    versioned = rows.filter(F.col("revision").isNotNull())
    latest_row = F.max_by(
        F.struct(*rows.columns), F.struct("revision", F.isnull("deleted"))
    )
    current = versioned.groupBy("id").agg(latest_row.alias("row")).select("row.*")
    unchanged = rows.filter(F.isnull("revision")).join(
        versioned.select("id"), "id", "left_anti"
    )
    return unchanged.unionByName(current.filter(F.isnull("deleted")))


# Raw message feed. ``seq`` is unique and defines the arrival order.
MESSAGES = Table(
    "sensor_messages", "seq bigint, ts timestamp_ntz, topic string, payload binary"
)

# Sensor registry: each sensor's first reported type and latest position.
SENSORS = Table(
    "sensors",
    "id string, type string, latitude double, longitude double, first_seq bigint",
    merge=_get_latest_revisions,
    extra="revision bigint, deleted boolean",
)

# Append-only log. ``id`` is unique and defines the arrival order; ``ts`` may be out of order.
MEASUREMENTS = Table(
    "measurements",
    "id bigint, sensor_id string, ts timestamp_ntz, value double",
    by_day="ts",
)

# Overlapping exports from a legacy store, with timestamps stored as strings.
MEASUREMENT_DUMPS = Table(
    "measurement_dumps", "id bigint, sensor_id string, timestamp string, value double"
)

# Filter settings per dashboard session. A null array selects everything, an empty array nothing.
SESSIONS = Table(
    "dashboard_sessions",
    "session_id bigint, types array<string>, sensor_ids array<string>, threshold int",
)

# Manual sprinkler commands. Rows sharing a ``request_id`` are duplicates of one button press.
MANUAL_REQUESTS = Table(
    "manual_requests",
    "request_id bigint, ts timestamp_ntz, session_id bigint, sensor_id string, command string",
)

# Start times of manually triggered cleanup runs.
CLEANUP_RUNS = Table("cleanup_runs", "run_id bigint, started_at timestamp_ntz")
