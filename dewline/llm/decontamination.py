"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

The search operates on words, and the patterns are all sliding word windows of the benchmark items.
At each position, the block of words ending there determines how far the search can shift without
missing a pattern. When the shift is zero, the block selects a bucket of patterns, a hash of the
preceding words narrows the candidates, and an exact word comparison confirms a match.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dewline.llm.arrays import (
    combine_hashes,
    to_list_array,
    bounds_to_run_ids,
    concat_ranges,
)
from dewline.llm.frames import count_text_bytes, unique_column_name
from dewline.llm.text import (
    NON_ALPHANUMERIC_BYTES,
    Words,
    iter_batch_slices,
    make_text_udf,
)
from dewline.runtime import materialize

_MAX_BLOCK_WORDS = 3
_SLOTS_PER_PATTERN = 16
_LANE_WORDS = 128
_BLOCK_BYTES = 32 << 20
# Hash buckets vary in size, so leave headroom for each to fit in one pass.
_BUCKET_LOAD_FACTOR = 0.9
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    max_pass_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with the overlap between its full ``text`` and the benchmark items.

    An item has an ``item_id`` and a ``text``. Its patterns are all runs of ``window`` words, or all
    its words if it has fewer. The added columns are ``n_words``; ``hit_words``, the zero-based
    positions of words within any match; and ``item_ids``, the matched items as sorted strings.

    A benchmark of up to ``max_pass_bytes`` is searched in a single pass with no shuffle; the limit
    bounds the size of each task's lookup tables. A larger benchmark is never collected to the
    driver: it is split into buckets of that size, and the distinct texts are shuffled to every
    bucket, with the same result.

    Null texts and texts without words match nothing, either as items or as documents. Items that
    share an ID count as one, and a null ID is treated as the empty string. Every document row gets
    its own result, and existing columns with the output names are replaced.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items_df = benchmark_df.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    ).dropna()
    item_bytes = count_text_bytes(items_df)
    temp_col = unique_column_name(docs_df, "found")
    if item_bytes <= max_pass_bytes:
        search_udf = make_text_udf(
            _Patterns.of(items_df.toArrow(), window).search, _HITS_SCHEMA
        )
        result_df = docs_df.withColumn(temp_col, search_udf("text"))
    else:
        hits_df = _find_hits_by_bucket(
            docs_df, items_df, window, item_bytes, max_pass_bytes
        )
        no_hits_udf = make_text_udf(
            _Patterns.of(items_df.limit(0).toArrow(), window).search, _HITS_SCHEMA
        )
        lookup_df = hits_df.select(F.struct("*").alias(temp_col))
        joined_df = docs_df.join(
            lookup_df, _text_digest() == F.col(temp_col)["digest"], "left"
        )
        result_df = joined_df.withColumn(
            temp_col, F.coalesce(F.col(temp_col)["hits"], no_hits_udf("text"))
        )
    columns = {
        field: F.col(temp_col)[field] for field in ("n_words", "hit_words", "item_ids")
    }
    return result_df.withColumns(columns).drop(temp_col)


def remove_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, in which `find_contamination` finds no match."""
    wrapped_df = docs_df.select("text", F.struct("*").alias("row"))
    annotated_df = find_contamination(wrapped_df, benchmark_df, window)
    return annotated_df.filter(F.size("hit_words") == 0).select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _find_hits_by_bucket(
    docs_df: DataFrame,
    items_df: DataFrame,
    window: int,
    item_bytes: int,
    max_bytes: int,
) -> DataFrame:
    """Return the ``digest`` and ``hits`` of each distinct text with at least one match.

    Every item bucket is cogrouped with every text block, and each task builds its bucket's tables.
    """

    def search_block(block: pa.Table, bucket: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks()
        results = []
        for item_slice in iter_batch_slices(bucket["text"], max_bytes):
            patterns = _Patterns.of(bucket[item_slice], window)
            for text_slice in iter_batch_slices(texts):
                hits = pa.Table.from_struct_array(patterns.search(texts[text_slice]))
                hits = hits.append_column("digest", block["digest"][text_slice])
                results.append(
                    hits.filter(pc.greater(pc.list_value_length(hits["hit_words"]), 0))
                )
        return pa.concat_tables(results) if results else pa.table({})

    def partition_and_replicate(
        df: DataFrame,
        hash_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        partition_id = F.pmod(F.xxhash64(*df.columns), F.lit(n_partitions)).cast("int")
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        return (
            df.withColumn(hash_col, partition_id)
            .withColumn(replica_col, replica_id)
            .groupBy("block", "bucket")
        )

    texts_df = (
        docs_df.select("text").dropna().distinct().withColumn("digest", _text_digest())
    )
    n_blocks = max(1, math.ceil(count_text_bytes(docs_df) / _BLOCK_BYTES))
    n_buckets = math.ceil(item_bytes / (_BUCKET_LOAD_FACTOR * max_bytes))
    blocks = partition_and_replicate(texts_df, "block", n_blocks, "bucket", n_buckets)
    buckets = partition_and_replicate(
        items_df.distinct(), "bucket", n_buckets, "block", n_blocks
    )
    partial_hits_df = blocks.cogroup(buckets).applyInArrow(
        search_block, f"{_HITS_SCHEMA}, digest binary"
    )
    merged_arrays = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        for name in ("hit_words", "item_ids")
    )
    hits_col = F.struct(F.max("n_words").alias("n_words"), *merged_arrays).alias("hits")
    return materialize(partial_hits_df.groupBy("digest").agg(hits_col))


@dataclass(frozen=True)
class _Table:
    """Wu-Manber lookup tables for distinct patterns of the same length.

    ``shifts`` is indexed by the high bits of a block's hash. Patterns are sorted by ``keys``: their
    suffix block's slot, then a hash of their prefix. ``patterns`` holds their word IDs, and
    ``items[bounds[p] : bounds[p + 1]]`` holds the items that contain pattern ``p``.
    """

    length: int
    block: int
    low_bits: int
    shifts: np.ndarray
    keys: np.ndarray
    patterns: np.ndarray
    bounds: np.ndarray
    items: np.ndarray

    @staticmethod
    def of(
        windows: np.ndarray, item_indices: np.ndarray, word_hashes: np.ndarray
    ) -> "_Table":
        length = windows.shape[1]
        block_size = min(_MAX_BLOCK_WORDS, (length + 1) // 2)
        patterns, inverse = np.unique(windows, axis=0, return_inverse=True)
        hashes = word_hashes[patterns.ravel()]
        ends = np.arange(1, len(patterns) + 1) * length
        slot_bits = (_SLOTS_PER_PATTERN * (len(patterns) + length)).bit_length()
        low_bits = 64 - slot_bits

        max_shift = min(length - block_size + 1, 255)
        shifts = np.full(1 << slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            shifts[
                _hash_preceding_words(hashes, ends - shift, block_size) >> low_bits
            ] = shift

        keys = _compute_bucket_keys(hashes, ends, length, block_size, low_bits)
        order = np.argsort(keys)
        pattern_indices, pattern_items = np.unique(
            np.stack([np.argsort(order)[inverse], item_indices]), axis=1
        )
        bounds = np.searchsorted(pattern_indices, np.arange(len(patterns) + 1))
        return _Table(
            length,
            block_size,
            low_bits,
            shifts,
            keys[order],
            patterns[order],
            bounds,
            pattern_items,
        )

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each candidate match in ``hashes``."""
        # Vectorize the scan: cursors advance in lockstep, each through its own lane of words.
        cursors = np.arange(self.length, len(hashes) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(hashes) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_preceding_words(hashes, cursors, self.block) >> self.low_bits
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]

        ends = np.concatenate(candidate_ends)
        keys = _compute_bucket_keys(
            hashes, ends, self.length, self.block, self.low_bits
        )
        bucket_starts = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        return np.repeat(ends - self.length, sizes), concat_ranges(bucket_starts, sizes)


@dataclass(frozen=True)
class _Patterns:
    """A search index of benchmark items: vocabulary, item IDs and one table per pattern length.

    With a single shared table, the shortest pattern would limit every shift.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    tables: list[_Table]

    @staticmethod
    def of(items: pa.Table, window: int) -> "_Patterns":
        ids, texts = (items[name].combine_chunks() for name in ("item_id", "text"))
        item_ids = ids.unique().sort()
        item_indices = pc.index_in(ids, item_ids).to_numpy()
        words = Words.of(texts, NON_ALPHANUMERIC_BYTES)
        encoded = words.spelled(np.arange(len(words.starts))).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        word_hashes = np.zeros(len(encoded.dictionary), np.uint64)
        word_hashes[word_ids] = words.hashes()

        word_counts, tables = np.diff(words.bounds), []
        for length in np.unique(
            np.minimum(word_counts[word_counts > 0], window)
        ).tolist():
            row_indices = np.flatnonzero(np.minimum(word_counts, window) == length)
            n_windows = word_counts[row_indices] - length + 1
            windows = word_ids[
                concat_ranges(words.bounds[row_indices], n_windows)[:, None]
                + np.arange(length)
            ]
            tables.append(
                _Table.of(
                    windows,
                    np.repeat(item_indices[row_indices], n_windows),
                    word_hashes,
                )
            )
        return _Patterns(encoded.dictionary, item_ids, tables)

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, NON_ALPHANUMERIC_BYTES)
        hashes = words.hashes()
        word_to_text = bounds_to_run_ids(words.bounds)
        is_hit = np.zeros(len(hashes), bool)
        stride = len(self.item_ids) + 1
        text_item_keys = [np.zeros(0, np.int64)]
        for table in self.tables:
            starts, patterns = table.candidates(hashes)
            is_match = word_to_text[starts] == word_to_text[starts + table.length - 1]
            word_indices = starts[:, None] + np.arange(table.length)
            expected = self.vocabulary.take(table.patterns[patterns].ravel())
            is_equal = pc.equal(words.spelled(word_indices.ravel()), expected)
            is_match &= (
                is_equal.to_numpy(zero_copy_only=False)
                .reshape(word_indices.shape)
                .all(axis=1)
            )
            is_hit[word_indices[is_match]] = True

            n_patterns = len(table.patterns)
            match_keys = np.unique(
                word_to_text[starts[is_match]] * n_patterns + patterns[is_match]
            )
            text_indices, pattern_indices = np.divmod(match_keys, n_patterns)
            sizes = table.bounds[pattern_indices + 1] - table.bounds[pattern_indices]
            matched_items = table.items[
                concat_ranges(table.bounds[pattern_indices], sizes)
            ]
            text_item_keys.append(
                np.repeat(text_indices, sizes) * stride + matched_items
            )

        hits = np.flatnonzero(is_hit)
        positions = (hits - words.bounds[word_to_text[hits]]).astype(np.int32)
        text_indices, item_indices = np.divmod(
            np.unique(np.concatenate(text_item_keys)), stride
        )
        columns = (
            np.diff(words.bounds),
            to_list_array(positions, np.searchsorted(hits, words.bounds)),
            to_list_array(
                self.item_ids.take(item_indices),
                np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            ),
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])


def _hash_preceding_words(
    hashes: np.ndarray, ends: np.ndarray, n_words: int
) -> np.ndarray:
    """Hash the ``n_words`` words before each position in ``ends``."""
    result = np.zeros(len(ends), np.uint64)
    for offset in range(1, n_words + 1):
        result = combine_hashes(result, hashes[ends - offset])
    return result


def _compute_bucket_keys(
    hashes: np.ndarray, ends: np.ndarray, length: int, block_size: int, low_bits: int
) -> np.ndarray:
    """Pack the suffix block's slot into the high bits and the prefix hash into the low bits."""
    slot = _hash_preceding_words(hashes, ends, block_size) >> low_bits
    return slot << low_bits | _hash_preceding_words(
        hashes, ends - block_size, length - block_size
    ) >> (64 - low_bits)
