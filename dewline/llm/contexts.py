"""Partition tokens and their histories into buckets that each hold whole context subtrees.

A *context* is the last few tokens before a position, and a *gram* (n-gram) is a context plus the
next token. The *trunk* consists of the empty context and those too frequent for a single task.
Every other context lies in a *branch*, a subtree attached to one trunk context, its *stem*. A
*bucket* holds some branches of one stem. The trunk is chosen by sampling, which does not affect
results.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per text.
Words, contexts and n-grams are identified by hashes of at least 63 bits.
"""

import gc
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.arrays import (
    sizes_to_bounds,
    elements,
    group_by_hash,
    index_in,
    collect_lists_by_key,
    to_list_array,
    match_hashes,
    mix,
    bounds_to_run_ids,
    count_by_hash,
)
from dewline.llm.text import Words, sliced

# Padding token. A text's initial history is one end token, preceded only by padding.
NULL_HASH = np.uint64(0)
# Approximate size of a batch transferred between an executor and Python.
BATCH_BYTES = 2_000_000

_END_TOKEN = np.uint64(1)
_WORD_BIT = np.uint64(1 << 63)
_SAMPLES_PER_BUCKET = 64
_MAX_BUFFERED_ROWS = 1 << 19
_NO_ID = np.uint16(0xFFFF)

_Indexer = np.ndarray | slice


def extend_contexts(
    contexts: np.ndarray, indices: _Indexer, tokens: np.ndarray
) -> np.ndarray:
    """Hash ``contexts[indices]`` extended by one token each, mixing each context only once."""
    return mix(contexts)[indices] + tokens


@dataclass(frozen=True)
class Positions:
    """The ``tokens`` of a batch of texts, with ``room`` slots of history padding before each text.

    Slots are indexed from the first text's first token, and text ``i`` starts at ``firsts[i]``.
    Padding slots between texts are not token positions. They are still indexed, so that a lookback
    over all slots is zero-copy.
    """

    tokens: np.ndarray
    firsts: np.ndarray
    room: int

    @staticmethod
    def of(texts: pa.Array, max_depth: int) -> "Positions":
        """Tokenize texts, with enough padding to look back ``max_depth`` slots from any token."""
        words = Words.of(texts)
        pad_size = max(max_depth, 1)
        separators = np.tile(
            [_END_TOKEN, *[NULL_HASH] * (pad_size - 1), _END_TOKEN], len(words.bounds)
        )
        tokens = np.insert(
            words.hashes() | _WORD_BIT,
            np.repeat(words.bounds, pad_size + 1),
            separators,
        )
        text_starts = words.bounds[:-1] + (pad_size + 1) * np.arange(len(texts))
        return Positions(tokens[1:-pad_size], text_starts, pad_size)

    @property
    def gaps(self) -> np.ndarray:
        """The indices of the padding slots."""
        return (self.firsts[1:, None] - np.arange(1, self.room + 1)).ravel()

    @property
    def at(self) -> np.ndarray:
        """The indices of the token positions, excluding padding."""
        return np.delete(np.arange(len(self.tokens) - self.room), self.gaps)

    def back(self, lag: int, indices: _Indexer) -> np.ndarray:
        """Return the token ``lag`` slots before each of ``indices``."""
        return self.tokens[self.room - lag : len(self.tokens) - lag][indices]

    def of_text(self, values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Look up the per-text value for each of ``indices``, which must be in ascending order."""
        return np.repeat(
            values, np.diff(np.searchsorted(indices, self.firsts), append=len(indices))
        )


@dataclass(frozen=True)
class Vocabulary:
    """Frequent ``tokens`` indexed by ID. An ID is a quarter the size of a hash in a shuffle.

    An ID is the low 16 bits of a hash, and is assigned to the most frequent token with those bits.
    Out-of-vocabulary (OOV) tokens keep their full hash.
    """

    tokens: np.ndarray

    @staticmethod
    def of(tokens_by_frequency: np.ndarray | tuple = ()) -> "Vocabulary":
        """Assign IDs to the special tokens, then the given ones. The first wins on a collision."""
        candidates = np.append(
            [NULL_HASH, _END_TOKEN], np.asarray(tokens_by_frequency, np.uint64)
        )
        ids, first_indices = np.unique(candidates.astype(np.uint16), return_index=True)
        tokens = np.full(1 << 16, NULL_HASH)
        tokens[ids] = candidates[first_indices]
        tokens[_NO_ID] = NULL_HASH
        return Vocabulary(tokens)

    def ids(self, token_lists: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Encode token lists as lists of IDs and lists of OOV token hashes."""
        tokens = token_lists.values.to_numpy()
        bounds = token_lists.offsets.to_numpy()
        oov_indices = np.flatnonzero(
            self.tokens.view(np.int64).take(tokens & 0xFFFF) != tokens
        )
        ids = tokens.astype(np.uint16)
        ids[oov_indices] = _NO_ID
        oov_lists = to_list_array(
            tokens[oov_indices], np.searchsorted(oov_indices, bounds)
        )
        return to_list_array(ids.view(np.int16), bounds), oov_lists

    def back(self, lag: int, histories: pa.Table) -> np.ndarray:
        """Decode the token ``lag`` slots before each position in `Trunk.histories` output."""
        ids = elements(histories[f"back{lag}"]).view(np.uint16)
        tokens = self.tokens.take(ids)
        tokens[np.flatnonzero(ids == _NO_ID)] = elements(histories[f"other{lag}"]).view(
            np.uint64
        )
        return tokens


@dataclass(frozen=True)
class Corpus:
    """The ``text`` column of ``rows``, which each task tokenizes ``block_bytes`` at a time."""

    rows: DataFrame
    max_depth: int
    block_bytes: int

    def scan(
        self,
        extract: Callable[[Positions, pa.RecordBatch], Iterator[dict[str, np.ndarray]]],
        schema: str,
        combine: Callable[[pa.Table], pa.Table] = pa.Table.combine_chunks,
    ) -> DataFrame:
        """Apply ``extract`` to each block and ``combine`` to the output buffered across blocks."""
        max_depth = self.max_depth
        block_bytes = self.block_bytes

        def extract_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for block_index, block in enumerate(sliced(batches, limit=block_bytes)):
                positions = Positions.of(block["text"], max_depth)
                if block_index == 0:
                    _freeze_gc_once()
                yield from map(pa.table, extract(positions, block))

        return self.rows.mapInArrow(
            lambda batches: map_buffered_tables(extract_tables(batches), combine),
            schema,
        )


def _freeze_gc_once() -> None:
    """Exempt all existing objects from garbage collection, once per Python worker.

    A worker runs GC after every task, and traversing the loaded libraries costs as much as a small
    task. Frozen objects are still freed when their reference count drops to zero.
    """
    if any(obj is np for obj in gc.get_objects()):
        gc.collect()
        gc.freeze()


def map_buffered_tables(
    tables: Iterable[pa.Table], transform: Callable[[pa.Table], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Buffer ``tables`` up to a row threshold, apply ``transform`` and yield record batches."""
    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        n_rows += len(table)
        if n_rows >= _MAX_BUFFERED_ROWS:
            yield from _split_into_batches(transform(pa.concat_tables(buffer)))
            buffer, n_rows = [], 0
    if n_rows:
        yield from _split_into_batches(transform(pa.concat_tables(buffer)))


def _split_into_batches(table: pa.Table) -> list[pa.RecordBatch]:
    """Split a table into batches averaging `BATCH_BYTES`, or single rows if rows are larger."""
    return table.to_batches(len(table) * BATCH_BYTES // max(table.nbytes, 1) + 1)


@dataclass(frozen=True)
class Trunk:
    """The tree of frequent ``contexts`` and their ``parents``, ordered by depth from root node 0.

    Stem ``i`` owns buckets ``bounds[i]`` to ``bounds[i + 1]``. A stem that cannot have branches
    owns a single bucket, whose positions are split for training into the number of parts given by
    ``parts``.
    """

    contexts: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    bounds: np.ndarray
    parts: np.ndarray
    max_depth: int

    @staticmethod
    def of(corpus: Corpus, bucket_tokens: int) -> "Trunk":
        """Build a trunk from a sample, targeting about ``bucket_tokens`` positions per bucket."""
        max_depth = corpus.max_depth
        samples_per_bucket = min(bucket_tokens, _SAMPLES_PER_BUCKET)

        def sample_contexts(
            positions: Positions, _: pa.RecordBatch
        ) -> Iterator[dict[str, np.ndarray]]:
            token_indices = positions.at
            draws = np.random.default_rng(positions.tokens.sum()).random(
                len(token_indices)
            )
            indices = token_indices[draws < samples_per_bucket / bucket_tokens]
            parent = context = np.zeros(len(indices), np.uint64)
            for depth in range(max_depth + 1):
                prev_tokens = positions.back(min(depth + 1, max_depth), indices)
                can_extend = (prev_tokens != NULL_HASH) & (depth < max_depth)
                yield {
                    "depth": np.full(len(indices), depth),
                    "context": context.view(np.int64),
                    "parent": parent.view(np.int64),
                    "grows": can_extend,
                }
                indices = indices[can_extend]
                parent = context[can_extend]
                context = extend_contexts(context, can_extend, prev_tokens[can_extend])

        sample_df = corpus.scan(
            sample_contexts, "depth long, context long, parent long, grows boolean"
        )
        in_trunk = (F.col("count") >= max(samples_per_bucket, 2)) | (
            F.col("depth") == 0
        )
        trunk_rows = sorted(
            sample_df.groupBy(sample_df.columns).count().filter(in_trunk).collect()
        )
        columns = zip(*trunk_rows or [(0, 0, 0, False, 1)], strict=True)
        depths, contexts, parents, can_extend, counts = map(np.array, columns)
        parents = index_in(parents, contexts)
        residual_counts = counts - np.bincount(parents[1:], counts[1:], len(counts))
        n_splits = np.maximum(np.ceil(residual_counts / samples_per_bucket), 1).astype(
            np.int64
        )
        bounds = sizes_to_bounds(np.where(can_extend, n_splits, 1))
        parts_per_bucket = np.where(can_extend, 1, n_splits)[bounds_to_run_ids(bounds)]
        return Trunk(
            contexts.view(np.uint64),
            parents,
            depths,
            bounds,
            parts_per_bucket,
            max_depth,
        )

    def path(self, bucket: int) -> list[int]:
        """Return the trunk nodes from the root down to a bucket's stem."""
        path = [int(np.searchsorted(self.bounds, bucket, "right")) - 1]
        while path[-1]:
            path.append(int(self.parents[path[-1]]))
        return path[::-1]

    def count_grams(self, corpus: Corpus) -> DataFrame:
        """Count the occurrences ``n`` of each ``gram`` per trunk ``node``."""

        def count_block(
            positions: Positions, _: pa.RecordBatch
        ) -> Iterator[dict[str, np.ndarray]]:
            for indices, nodes, _ in self._descend(positions, positions.at):
                grams = extend_contexts(
                    self.contexts, nodes, positions.back(0, indices)
                )
                if len(nodes) == 1:
                    grams, counts = count_by_hash(grams)
                else:
                    grams, order, bounds = group_by_hash(grams)
                    nodes = nodes[order[bounds[:-1]]]
                    counts = np.diff(bounds)
                yield {
                    "node": np.full(len(counts), nodes, np.int32),
                    "gram": grams,
                    "n": counts,
                }

        def sum_counts(table: pa.Table) -> pa.Table:
            grams, order, bounds = group_by_hash(table["gram"].to_numpy())
            nodes = table["node"].to_numpy()[order[bounds[:-1]]]
            counts = np.diff(sizes_to_bounds(table["n"].to_numpy()[order])[bounds])
            return pa.table({"node": nodes, "gram": grams.view(np.int64), "n": counts})

        # Few duplicate n-grams remain within a task, so map-side aggregation would not pay off.
        counts_df = corpus.scan(
            count_block, "node int, gram long, n long", sum_counts
        ).repartition("gram")
        return counts_df.groupBy("node", "gram").agg(F.sum("n").alias("n"))

    def bucket_sizes(self, corpus: Corpus) -> np.ndarray:
        """Count the corpus positions in each bucket."""

        def count_block(
            positions: Positions, _: pa.RecordBatch
        ) -> Iterator[dict[str, np.ndarray]]:
            counts = np.bincount(self._buckets(positions))[: len(self.parts)]
            yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

        sizes = np.zeros(self.bounds[-1], np.int64)
        counts_df = (
            corpus.scan(count_block, "bucket long, n long").groupBy("bucket").sum("n")
        )
        for bucket, count in counts_df.collect():
            sizes[bucket] = count
        return sizes

    def histories(
        self,
        corpus: Corpus,
        parts_per_bucket: np.ndarray,
        bucket_mask: np.ndarray,
        vocabulary: Vocabulary | None = None,
    ) -> DataFrame:
        """Return the token histories of each ``bucket`` in ``bucket_mask``, as array columns.

        ``back0`` holds the token ID at each position, ``back1`` the previous token's ID, and so on.
        ``other0``, ``other1`` and so on hold the OOV tokens. Any extra corpus columns must be of
        type long, and each text's value is repeated for its positions. A row's ``part`` is its
        input partition ID modulo the bucket's entry in ``parts_per_bucket``.
        """
        vocabulary = vocabulary or Vocabulary.of()
        lags = range(self.max_depth + 1)
        extra_cols = [name for name in corpus.rows.columns if name != "text"]
        padded_mask = np.append(bucket_mask, False)

        def extract_histories(
            positions: Positions, block: pa.RecordBatch
        ) -> Iterator[dict[str, np.ndarray]]:
            buckets = self._buckets(positions)
            indices = np.flatnonzero(padded_mask.take(buckets))
            yield (
                {"bucket": buckets[indices]}
                | {
                    f"back{lag}": positions.back(lag, indices).view(np.int64)
                    for lag in lags
                }
                | {
                    name: positions.of_text(block[name].to_numpy(), indices)
                    for name in extra_cols
                }
            )

        def group_and_encode(table: pa.Table) -> pa.Table:
            grouped = collect_lists_by_key(table, "bucket")
            part = (
                TaskContext.get().partitionId()
                % parts_per_bucket[grouped["bucket"].to_numpy()]
            )
            encoded = (vocabulary.ids(grouped[f"back{lag}"].chunk(0)) for lag in lags)
            columns = (
                grouped["bucket"],
                part,
                *chain(*encoded),
                *grouped.select(extra_cols).columns,
            )
            return pa.table(list(columns), list(column_types))

        column_types = {"bucket": "long", "part": "long"}
        for lag in lags:
            column_types |= {f"back{lag}": "array<short>", f"other{lag}": "array<long>"}
        column_types |= dict.fromkeys(extra_cols, "array<long>")
        schema = ", ".join(map(" ".join, column_types.items()))
        return corpus.scan(extract_histories, schema, group_and_encode).repartition(
            "bucket", "part"
        )

    def _descend(
        self, positions: Positions, indices: _Indexer
    ) -> Iterator[tuple[_Indexer, np.ndarray, np.ndarray]]:
        """Yield, per depth, the indices still in the trunk, their nodes and extended contexts.

        All slots start at the root, which is yielded as a single node rather than once per slot.
        """
        nodes = np.zeros(1, np.int64)
        for depth in range(1, self.max_depth + 1):
            extended_contexts = extend_contexts(
                self.contexts, nodes, positions.back(depth, indices)
            )
            yield indices, nodes, extended_contexts
            candidates = np.flatnonzero(self.depths == depth)
            matched, child_indices = match_hashes(
                extended_contexts, self.contexts[candidates]
            )
            if not len(matched):
                return
            indices = matched if isinstance(indices, slice) else indices[matched]
            nodes = candidates[child_indices]
        yield indices, nodes, self.contexts[nodes]

    def _buckets(self, positions: Positions) -> np.ndarray:
        """Return each slot's bucket. Padding slots get a sentinel one past the last bucket."""
        all_slots = slice(None)
        buckets_per_node = np.diff(self.bounds)
        buckets = np.empty(len(positions.back(0, all_slots)), np.int64)
        for indices, nodes, extended_contexts in self._descend(positions, all_slots):
            branch_buckets = extended_contexts.view(np.int64) & 0xFFFFFFFF
            branch_buckets *= buckets_per_node[nodes]
            branch_buckets >>= 32
            branch_buckets += self.bounds[nodes]
            buckets[indices] = branch_buckets
        buckets[positions.gaps] = len(self.parts)
        return buckets
