"""Pack document chunks into few training sequences using a grouping genetic algorithm.

Chunks are sorted by length and distributed round-robin into shards of bounded size, so that each
shard approximates the corpus's length distribution. Every shard is solved by several islands,
each a task with its own population. After each epoch, a shuffle migrates every island's best
packing to the next island.

As in Falkenauer's algorithm (1996), genes are whole bins. Crossover injects well-filled bins of
one parent into the other, removes the bins that held the same items, and reinserts the displaced
items using best fit. A packing is an array of bin ids, one per item, longest item first.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.arrays import is_run_start
from dewline.llm.frames import (
    with_global_rank,
    get_shuffle_partitions,
    unique_column_name,
    with_row_ids,
)
from dewline.llm.tokens import tokenize_into_chunks

_POPULATIONS_SCHEMA = (
    "shard long, island int, lengths array<int>, packings array<array<int>>"
)
_MAX_INJECTED_BINS = 24
_MAX_DISSOLVED_BINS = 12


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``offspring`` is the number of children per island and epoch."""

    shard_size: int = 2048
    islands: int = 3
    population: int = 4
    epochs: int = 3
    offspring: int = 24
    seed: int = 0


def pack_documents(
    docs: DataFrame, capacity: int = 1024, tokenizer_path: str | None = None
) -> DataFrame:
    """Chunk ``docs`` with `dewline.llm.tokens.tokenize_into_chunks` and pack with `place_pieces`."""
    return place_pieces(tokenize_into_chunks(docs, capacity, tokenizer_path), capacity)


def place_pieces(
    chunks: DataFrame, capacity: int = 1024, config: EvolutionConfig | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    A sequence's chunks are contiguous from offset 0 and total at most ``capacity`` tokens. Each
    shard uses no more sequences than best fit decreasing would. The result is independent of input
    partitioning. Duplicate rows and rows with null or duplicate ids are packed as separate items.
    Existing output columns are overwritten. Raises ``ValueError`` if any length is not between 1
    and ``capacity``.
    """
    config = config or EvolutionConfig()
    item_id_col = unique_column_name(chunks, "item")
    chunks = with_row_ids(chunks.drop("sequence_id", "offset"), item_id_col)
    length = F.col("length")
    counts = (
        F.count("*"),
        F.count_if(length == capacity),
        F.count_if(length.between(1, capacity)),
    )
    n_chunks, n_full, n_valid = chunks.agg(*counts).first()
    if n_valid < n_chunks:
        raise ValueError(f"every length must lie between 1 and {capacity}")

    sort_keys = length.desc(), "doc_id", "piece", item_id_col
    items = with_global_rank(
        chunks.select(item_id_col, "doc_id", "piece", "length"), "rank", *sort_keys
    )
    # A sequence's id is the rank of its longest chunk. Each full chunk gets its own sequence.
    full_items = items.filter(length == capacity).select(
        item_id_col, "rank", F.lit(0).cast("long")
    )
    partial_items = items.filter(length < capacity)
    n_shards = max(1, math.ceil((n_chunks - n_full) / config.shard_size))
    shards = partial_items.groupBy(
        ((F.col("rank") - n_full) % n_shards).alias("shard")
    ).agg(F.sort_array(F.collect_list(length.cast("int")), asc=False).alias("lengths"))
    assignments = _select_best_layouts(
        _evolve_populations(shards, capacity, config), capacity
    ).select(
        (n_full + F.col("index") * n_shards + F.col("shard")).alias("rank"),
        (n_full + F.col("leader") * n_shards + F.col("shard")).alias("sequence_id"),
        "offset",
    )
    packed_items = partial_items.join(assignments, "rank").select(
        item_id_col, "sequence_id", "offset"
    )
    return chunks.join(packed_items.union(full_items), item_id_col).drop(item_id_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _evolve_populations(
    shards: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run all epochs and return the final population of each island."""

    def make_epoch_fn(epoch: int) -> Callable[[pa.Table], pa.Table]:
        def evolve_island(table: pa.Table) -> pa.Table:
            shard, island, lengths = (
                table[c][0].as_py() for c in ("shard", "island", "lengths")
            )
            rng = np.random.default_rng([config.seed, shard, island, epoch])
            operators = _GeneticOperators(np.array(lengths), capacity, rng)
            packings = operators.evolve(_extract_packings(table), config)
            # Keep the population and migrate a copy of its best packing to the next island in the ring.
            columns = {
                "shard": pa.array([shard] * 2, pa.int64()),
                "island": pa.array([island, (island + 1) % config.islands], pa.int32()),
                "lengths": pa.array([lengths] * 2, pa.list_(pa.int32())),
                "packings": pa.array(
                    [packings, packings[:1]], pa.list_(pa.list_(pa.int32()))
                ),
            }
            return pa.table(columns)

        return evolve_island

    populations = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        "lengths",
        F.array().cast("array<array<int>>").alias("packings"),
    )
    # Rows are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    n_partitions = get_shuffle_partitions(shards.sparkSession)
    for epoch in range(config.epochs):
        islands = populations.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        populations = islands.applyInArrow(make_epoch_fn(epoch), _POPULATIONS_SCHEMA)
    return populations


def _select_best_layouts(populations: DataFrame, capacity: int) -> DataFrame:
    """Select the best packing for each shard.

    Return each item's ``index``, the first item in its bin (``leader``) and its ``offset``.
    """

    def compute_layout(table: pa.Table) -> pa.Table:
        lengths = np.array(table["lengths"][0].as_py())
        bins = min(
            _extract_packings(table), key=_GeneticOperators(lengths, capacity).badness
        )
        order = np.argsort(bins, kind="stable")
        is_bin_start = is_run_start(bins[order])
        bin_start_idx = np.flatnonzero(is_bin_start)[np.cumsum(is_bin_start) - 1]
        prefix_sums = np.cumsum(lengths[order]) - lengths[order]
        columns = {
            "index": order,
            "leader": order[bin_start_idx],
            "offset": prefix_sums - prefix_sums[bin_start_idx],
        }
        return pa.table({"shard": pa.repeat(table["shard"][0], len(order)), **columns})

    schema = "shard long, index long, leader long, offset long"
    return populations.groupBy("shard").applyInArrow(compute_layout, schema)


def _extract_packings(table: pa.Table) -> list[np.ndarray]:
    return [
        packing.values.to_numpy()
        for packing in table["packings"].combine_chunks().flatten()
    ]


@dataclass(frozen=True)
class _GeneticOperators:
    """The genetic operators for one shard's ``lengths``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator | None = None

    def badness(self, bins: np.ndarray) -> tuple[int, float, bytes]:
        """Return a sort key preferring fewer bins, then more uneven loads. Raw bytes break ties."""
        loads = self._fills(bins)
        return len(loads), -np.square(loads).sum(), bins.tobytes()

    def evolve(
        self, packings: list[np.ndarray], config: EvolutionConfig
    ) -> list[np.ndarray]:
        """Run one epoch on an island, initializing it if empty. Return the survivors, best first."""
        packings = packings or [self._founder(i) for i in range(config.population)]
        population = {self.badness(bins): bins for bins in packings}
        n_large = np.count_nonzero(2 * self.lengths > self.capacity)
        lower_bound = max(math.ceil(self.lengths.sum() / self.capacity), n_large)
        for _ in range(config.offspring):
            fittest = sorted(population)[: config.population]
            if fittest[0][0] == lower_bound:
                break
            # Select the recipient by binary tournament and the donor uniformly from the survivors.
            *tournament, donor_idx = self.random.integers(len(fittest), size=3)
            child = self._crossover(
                population[fittest[min(tournament)]], population[fittest[donor_idx]]
            )
            child = self._best_fit(self._mutate(child))
            population[self.badness(child)] = child
        return [population[key] for key in sorted(population)[: config.population]]

    def _founder(self, index: int) -> np.ndarray:
        """Build an initial packing by best fit decreasing, with sort noise scaled by ``index``."""
        perturbed_lengths = self.lengths * self.random.lognormal(
            0, 0.1 * index, len(self.lengths)
        )
        return self._best_fit(
            np.full(len(self.lengths), -1),
            np.argsort(-perturbed_lengths, kind="stable"),
        )

    def _crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the fullest ``donor`` bins into ``recipient``; displaced items get bin -1."""
        donor_loads = self._fills(donor)
        recipient_loads = self._fills(recipient)
        # Only inject a bin if it is fuller than the current bin of at least one of its items.
        candidate_bins = self.random.permutation(
            np.unique(donor[donor_loads[donor] > recipient_loads[recipient]])
        )
        ranked_bins = candidate_bins[
            np.argsort(-donor_loads[candidate_bins], kind="stable")
        ]
        is_injected = np.isin(
            donor, ranked_bins[: self.random.integers(1, _MAX_INJECTED_BINS + 1)]
        )
        is_displaced = np.isin(recipient, recipient[is_injected])
        return np.where(
            is_injected,
            len(recipient_loads) + donor,
            np.where(is_displaced, -1, recipient),
        )

    def _mutate(self, bins: np.ndarray) -> np.ndarray:
        """Empty randomly selected bins, favouring those with more remaining capacity."""
        loads = self._fills(bins)
        priorities = np.where(
            loads > 0, self.capacity - loads + 1, 0
        ) * self.random.random(len(loads))
        bins_to_empty = np.argsort(-priorities)[
            : self.random.integers(2, _MAX_DISSOLVED_BINS + 1)
        ]
        return np.where(np.isin(bins, bins_to_empty), -1, bins)

    def _best_fit(
        self, bins: np.ndarray, order: np.ndarray | None = None
    ) -> np.ndarray:
        """Put each unassigned item in the tightest bin that fits it, longest first by default."""
        order = np.flatnonzero(bins < 0) if order is None else order
        loads = self._fills(bins)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        residuals = self.capacity - loads[open_bin_ids]
        open_bins = sorted(zip(residuals.tolist(), open_bin_ids.tolist(), strict=True))
        assignments, n_bins = [], len(loads)
        for length in self.lengths[order].tolist():
            idx = bisect_left(open_bins, (length, 0))
            residual, bin_id = (
                open_bins.pop(idx) if idx < len(open_bins) else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assignments.append(bin_id)
            if residual > length:
                insort(open_bins, (residual - length, bin_id))
        bins[order] = assignments
        is_used = np.bincount(bins) > 0
        return (np.cumsum(is_used) - 1)[bins].astype(np.int32)

    def _fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins[bins >= 0], self.lengths[bins >= 0]).astype(np.int64)
