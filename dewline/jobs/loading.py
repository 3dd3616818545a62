"""Initialize a store and load existing data into it."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import parse_timestamp
from dewline.runtime import run_in_parallel, materialize
from dewline.sources.files import HadoopFileSystem
from dewline.sources.store import Snapshot, Store, Transaction
from dewline.sources.tables import MEASUREMENT_DUMPS, MEASUREMENTS, SENSORS, Table

UNREADABLE_DUMPS = Table("unreadable_dumps", MEASUREMENT_DUMPS.schema)

# Columns that must not be null or NaN. Both tables also require a unique ``id``.
_REQUIRED_COLUMNS = {
    SENSORS: ("id", "type", "latitude", "longitude", "first_seq"),
    MEASUREMENTS: ("id", "ts", "value"),
}


class ConstraintError(ValueError):
    """Raised when rows violate a table's uniqueness or required-column constraints."""


@dataclass(frozen=True)
class KeyRange:
    """The inclusive bounds of an integer key column."""

    column: str
    low: int
    high: int

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "KeyRange | None":
        """Return the range of ``column``, or None if there are no rows."""
        low, high = rows.agg(F.min(column), F.max(column)).first()
        return None if low is None else cls(column, low, high)


def append_new_rows(
    txn: Transaction, table: Table, rows: DataFrame, keys: KeyRange
) -> DataFrame | None:
    """Append and return the rows whose key isn't in the table yet, or None if all are duplicates.

    Keys increase in arrival order and the store tracks each table's high-water mark, so new rows
    normally need no table scan. A redelivered batch is deduplicated against only its own key range.
    """
    mark_key = f"{table.name}.highest_{keys.column}"
    high_water_mark = txn.mark(mark_key)
    if high_water_mark is None and txn.folders(table):
        (high_water_mark,) = txn.read(table).agg(F.max(keys.column)).first()
    if high_water_mark is not None and keys.low <= high_water_mark:
        stored = txn.read(table).filter(F.col(keys.column).between(keys.low, keys.high))
        rows = materialize(rows.join(stored, keys.column, "left_anti"))
        if rows.isEmpty():
            return None
    txn.advance(
        mark_key,
        keys.high if high_water_mark is None else max(keys.high, high_water_mark),
    )
    txn.append(table, rows)
    return rows


def append_measurements(txn: Transaction, measurements: DataFrame) -> None:
    """Append measurements to the log, skipping ids that it already contains."""
    if id_range := KeyRange.of(measurements, "id"):
        append_new_rows(txn, MEASUREMENTS, measurements, id_range)


def register(txn: Transaction, entries: DataFrame) -> None:
    """Upsert registry entries, superseding any earlier entry or deletion for the same sensor."""
    columns = dict(SENSORS.dtypes)
    txn.append(SENSORS, entries.select(*columns, F.lit(txn.version).alias("revision")))


def create_tables(
    store: Store, sensors: str | None = None, measurements: str | None = None
) -> None:
    """Create the registry and the log if they don't exist, leaving existing tables unchanged.

    A table starts empty or from the Parquet data at the given path. That data is referenced in
    place and is never validated, copied or modified.
    """

    def create(txn: Transaction) -> None:
        for table, path in ((SENSORS, sensors), (MEASUREMENTS, measurements)):
            if not txn.has(table):
                folders = (
                    []
                    if path is None
                    else [HadoopFileSystem(store.spark, path).absolute(path)]
                )
                # Open the data now so that an invalid path fails before it is committed.
                store.read_folders(table, folders)
                txn.swap_folders(table, [], folders)

    store.transact(create)


def load_tables(store: Store, sensors: DataFrame, measurements: DataFrame) -> None:
    """Load both tables atomically; nothing is committed if any row violates a constraint."""

    def load(txn: Transaction) -> None:
        table_inputs = ((SENSORS, sensors), (MEASUREMENTS, measurements))
        run_in_parallel(
            store.spark,
            [
                partial(_validate_constraints, t, rows, txn.read(t))
                for t, rows in table_inputs
            ],
        )
        append_measurements(txn, measurements)
        register(txn, sensors)

    store.transact(load)


def _validate_constraints(table: Table, rows: DataFrame, stored: DataFrame) -> None:
    def index_if_missing(name: str) -> Column:
        is_double = dict(rows.dtypes)[name] == "double"
        is_missing = F.isnull(name) | F.isnan(name) if is_double else F.isnull(name)
        return F.when(is_missing, _REQUIRED_COLUMNS[table].index(name))

    violation = (
        rows.select(
            "id",
            F.coalesce(*map(index_if_missing, _REQUIRED_COLUMNS[table])).alias(
                "lacking"
            ),
        )
        .unionByName(stored.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(F.count("*").alias("copies"), F.min("lacking").alias("lacking"))
        .filter("copies > 1 OR lacking IS NOT NULL")
        .orderBy("id")
        .first()
    )
    if violation is not None:
        reason = (
            "is repeated"
            if violation.lacking is None
            else f"has no {_REQUIRED_COLUMNS[table][violation.lacking]}"
        )
        raise ConstraintError(f"{table.name}: id {violation.id!r} {reason}")


def get_table_counts(snapshot: Snapshot) -> DataFrame:
    """Count the rows and distinct sensor ids in the registry and in the log."""
    registry_counts, log_counts = (
        snapshot.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct(sensor_id_column).alias("n_sensor_ids"),
        )
        for table, sensor_id_column in ((SENSORS, "id"), (MEASUREMENTS, "sensor_id"))
    )
    return registry_counts.unionByName(log_counts)


def import_dumps(store: Store, dumps: DataFrame) -> None:
    """Import readings with string timestamps into the log, quarantining any that fail to parse.

    Dumps may overlap each other and earlier imports; each id is imported once.
    """
    id_range = KeyRange.of(dumps, "id")
    if id_range is None:
        return
    parsed = materialize(
        dumps.distinct().withColumn("ts", parse_timestamp(F.col("timestamp")))
    )

    def append(txn: Transaction) -> None:
        append_new_rows(
            txn, MEASUREMENTS, parsed.filter(F.col("ts").isNotNull()), id_range
        )
        append_new_rows(
            txn, UNREADABLE_DUMPS, parsed.filter(F.col("ts").isNull()), id_range
        )

    store.transact(append)
