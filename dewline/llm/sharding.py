"""Sharding over a fixed set of virtual slots, using only Spark built-in functions.

Records are hashed into a few thousand slots, and a small, versioned map assigns each slot to a
shard. Rebalancing or changing the shard count updates the map: only records in reassigned slots
move, and earlier versions can still be used to look up a record's previous shard.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.llm.frames import unique_column_name
from dewline.sources.files import HadoopFileSystem

N_SLOTS = 8192

_UNASSIGNED = -1
_STRIPES_PER_SHARD = 128


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot map: ``shards[slot]`` is a slot's shard. Version 0 assigns none."""

    version: int = 0
    n_shards: int = 0
    shards: tuple[int, ...] = (_UNASSIGNED,) * N_SLOTS

    @staticmethod
    def load(spark: SparkSession, folder: str, version: int | None = None) -> "SlotMap":
        """Load a saved version. Defaults to the latest complete one, or 0 if there is none."""
        if version is None:
            fs = HadoopFileSystem(spark, folder)
            names = fs.names_in(folder) if fs.exists(folder) else []
            committed = [
                name for name in names if fs.exists(f"{folder}/{name}/_SUCCESS")
            ]
            version = max(
                (int(name.removeprefix("version=")) for name in committed), default=0
            )
        if version == 0:
            return SlotMap()
        rows = sorted(spark.read.parquet(f"{folder}/version={version}").collect())
        return SlotMap(version, rows[0].n_shards, tuple(row.shard for row in rows))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version as a Parquet table. An existing version is never overwritten."""
        df = spark.range(0, 1, 1, 1).select(
            F.posexplode(self._table()).alias("slot", "shard")
        )
        df = df.withColumn("n_shards", F.lit(self.n_shards))
        df.write.parquet(f"{folder}/version={self.version}")

    def shard_of(self, slot: Column | str) -> Column:
        """Look up the shard assigned to a slot."""
        return F.get(self._table(), slot)

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float = 0.01
    ) -> "SlotMap":
        """Return the next version for these slot sizes and shard count, or ``self`` if unchanged.

        Unassigned slots go to the least-loaded shard, largest first. Slots then move from heavily
        loaded shards to the least-loaded one until all loads are within ``tolerance`` of the mean,
        or no move improves the balance.
        """
        if n_shards < 1:
            raise ValueError("n_shards must be at least 1")
        shard_slots = [set() for _ in range(n_shards)]
        unassigned = []
        for slot, shard in enumerate(self.shards):
            (shard_slots[shard].add if 0 <= shard < n_shards else unassigned.append)(
                slot
            )
        _assign_slots_greedily(
            [slot for slot in unassigned if slot_bytes[slot]], shard_slots, slot_bytes
        )
        _assign_slots_greedily(
            [slot for slot in unassigned if not slot_bytes[slot]],
            shard_slots,
            [1] * len(slot_bytes),
        )
        _rebalance_slots(shard_slots, slot_bytes, tolerance)

        assignments = sorted(
            (slot, shard) for shard, slots in enumerate(shard_slots) for slot in slots
        )
        shards = tuple(shard for _, shard in assignments)
        if (n_shards, shards) == (self.n_shards, self.shards):
            return self
        return SlotMap(self.version + 1, n_shards, shards)

    def _table(self) -> Column:
        return F.split(F.lit(",".join(map(str, self.shards))), ",").cast("array<int>")


def assign_shards(
    records: DataFrame,
    n_shards: int,
    map_folder: str,
    *,
    key_col: str = "doc_id",
    size_col: str = "size",
    group: str | None = None,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, a zero-based ``position`` in the shard, and ``map_version``.

    The latest map in ``map_folder`` is rebalanced by ``size_col`` and saved as a new version if it
    changes. Only one total per slot is collected to the driver.

    Records are hashed by ``key_col``. If ``group`` is set, they are hashed by that column instead,
    which colocates each group in one shard. A hot group or key that would fill over half a shard is
    spread by hashing the whole row. A null key or group is treated as a regular value, and a null
    size counts as 0. Exact duplicate rows share a shard and get consecutive positions. Existing
    columns with the same names as the output columns are replaced.

    The input is scanned several times, so materialize it first if it is expensive to compute.
    """
    spark = records.sparkSession
    records = records.drop("virtual_slot", "shard", "position", "map_version")
    previous_map = SlotMap.load(spark, map_folder)
    key_hash = _skew_aware_hash(records, group or key_col, size_col, 2 * n_shards)
    slotted = records.withColumn(
        "virtual_slot", F.pmod(key_hash, len(previous_map.shards)).cast("int")
    )

    slot_bytes = [0] * len(previous_map.shards)
    for slot, total in slotted.groupBy("virtual_slot").agg(F.sum(size_col)).collect():
        slot_bytes[slot] = total or 0
    current_map = previous_map.rebalanced(slot_bytes, n_shards)
    if current_map is not previous_map:
        current_map.save(spark, map_folder)

    sharded = slotted.withColumn("shard", current_map.shard_of("virtual_slot"))
    return _with_positions(sharded, key_col).withColumn(
        "map_version", F.lit(current_map.version)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet dataset partitioned by shard."""
    sharded.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _row_hash() -> Column:
    """Hash all columns, serializing to JSON first because Spark can't hash map columns directly."""
    return F.xxhash64(F.to_json(F.struct("*")))


def _skew_aware_hash(
    records: DataFrame, key_col: str, size_col: str, n_parts: int
) -> Column:
    """Hash ``key_col``, or the whole row for hot keys with over ``1 / n_parts`` of all bytes."""
    key_hash = F.xxhash64(key_col)
    total = records.agg(F.sum(size_col)).first()[0] or 0
    key_sizes = records.groupBy(key_hash.alias("hash")).agg(
        F.sum(size_col).alias("bytes")
    )
    hot_hashes = [
        row.hash for row in key_sizes.filter(F.col("bytes") > total / n_parts).collect()
    ]
    return F.when(key_hash.isin(hot_hashes), _row_hash()).otherwise(key_hash)


def _with_positions(sharded: DataFrame, key_col: str) -> DataFrame:
    """Number each shard's rows by hash bucket (stripe), so that no task sorts a whole shard."""
    order_col, stripe_col, offset_col = (
        unique_column_name(sharded, name) for name in ("order", "stripe", "start")
    )
    striped = sharded.withColumn(order_col, _row_hash()).withColumn(
        stripe_col,
        F.col("shard") * _STRIPES_PER_SHARD
        + F.pmod(order_col, F.lit(_STRIPES_PER_SHARD)),
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(stripe_col))
    stripe_sizes = striped.groupBy("shard", stripe_col).count()
    offsets = stripe_sizes.select(
        stripe_col, (running_total - F.col("count")).alias(offset_col)
    )
    local_index = (
        F.row_number().over(Window.partitionBy(stripe_col).orderBy(order_col, key_col))
        - 1
    )
    joined = striped.join(F.broadcast(offsets), stripe_col)
    return joined.withColumn("position", F.col(offset_col) + local_index).drop(
        order_col, stripe_col, offset_col
    )


def _assign_slots_greedily(
    slots: list[int], shard_slots: list[set[int]], weights: Sequence[int]
) -> None:
    """Assign each slot, in descending weight order, to the currently least-loaded shard."""
    loads = [
        (sum(weights[slot] for slot in assigned), shard)
        for shard, assigned in enumerate(shard_slots)
    ]
    heapq.heapify(loads)
    for slot in sorted(slots, key=lambda slot: -weights[slot]):
        load, shard = loads[0]
        shard_slots[shard].add(slot)
        heapq.heapreplace(loads, (load + weights[slot], shard))


def _rebalance_slots(
    shard_slots: list[set[int]], weights: Sequence[int], tolerance: float
) -> None:
    """Move slots to the least-loaded shard from the most-loaded one that can reduce the gap."""
    loads = [sum(weights[slot] for slot in assigned) for assigned in shard_slots]
    mean = sum(loads) / len(loads)
    while max(max(loads) - mean, mean - min(loads)) > tolerance * mean:
        target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            if movable := [
                slot for slot in shard_slots[source] if 0 < weights[slot] < gap
            ]:
                break
        else:
            return
        ideal_weight = min(loads[source] - mean, mean - loads[target])
        _, slot = min((abs(weights[slot] - ideal_weight), slot) for slot in movable)
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        loads[source] -= weights[slot]
        loads[target] += weights[slot]
