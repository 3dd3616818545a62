"""Remove exact and near-duplicate lines across a corpus, using word-level edit distance.

Near duplicates are found by a join on deletion neighbourhoods. A line's *variants* are generated by
replacing words with gaps or by inserting gaps without deleting a word. Two lines are within ``k``
edits if and only if they share a variant with ``k`` gaps. All lines that share a variant are
therefore near duplicates, and each only needs to be compared with the earliest of them.

Two prefilters eliminate most of the work with no false negatives. First, exact duplicates are
reduced to their first occurrence. Second, if a line is split into ``k + 1`` segments, ``k`` edits
leave at least one intact, so variants are only generated for lines that share a segment.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.llm.arrays import (
    sizes_to_bounds,
    combine_hashes,
    to_list_array,
    bounds_to_run_ids,
    split_by_weight,
    concat_ranges,
    is_run_start,
)
from dewline.llm.frames import let, with_global_rank, unique_column_name
from dewline.llm.text import Words, sliced
from dewline.runtime import materialize

_KEYS_PER_BLOCK = 1 << 20
_MAX_LONG = 2**63 - 1
_POSITION_COLUMNS = ("id", "row", "line")
_LINES_SCHEMA = "id long, row long, line int, n_words long, digest long, check long, segments array<long>"

KeyedBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Remove duplicate lines from the ``text`` column of ``docs`` and add line counts.

    Lines are split on ``\\n``, tokenized on ASCII whitespace and compared as word sequences. They
    are ordered by ``doc_id``, then by line number. A line is removed if an earlier one, retained
    or not, has the same words (counted in ``n_exact``), or if both have at least ``min_words``
    words and are within ``max_edits`` word insertions, deletions or substitutions (``n_near``).
    ``n_lines`` counts all non-blank input lines. Blank lines and null or empty texts are preserved.

    Null ids sort last, and texts with the same id are ordered by hash. Rows with equal id and text
    are treated as one document and get the same result. Existing count columns are overwritten. A
    line of ``n`` words has about ``(2 * n) ** max_edits`` variants, so keep ``max_edits`` small.
    """
    if not 0 < max_edits < min_words:
        raise ValueError("max_edits must be at least 1, and less than min_words")
    key_col = unique_column_name(docs, "document")
    doc_key = F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_LONG)), F.xxhash64("text")
    )
    # Match the nullability of the materialized fields so joins don't cast the key and reshuffle.
    keyed_docs = docs.withColumn(key_col, doc_key.cast("struct<id: long, row: long>"))
    signatures = materialize(
        _compute_line_signatures(
            keyed_docs.select(f"{key_col}.*", "text"), max_edits, min_words
        )
    )
    first_occurrences = materialize(_find_first_occurrences(signatures))
    repeated = first_occurrences.filter("repeats").select("digest", "check", "first")
    occurrences = signatures.join(repeated, ["digest", "check"])
    exact_duplicates = occurrences.filter(
        F.struct(*_POSITION_COLUMNS) > F.col("first")
    ).select(*_POSITION_COLUMNS, F.lit(True))

    # Fetching lines and rebuilding texts both reuse this shuffle of the documents.
    partitioned_docs = keyed_docs.repartition(key_col)
    near_duplicates = _find_near_duplicate_lines(
        partitioned_docs, key_col, first_occurrences.filter("suspect"), max_edits
    )
    duplicates = exact_duplicates.union(
        near_duplicates.select(*_POSITION_COLUMNS, F.lit(False))
    ).toDF(*_POSITION_COLUMNS, "exact")
    return _remove_lines(partitioned_docs, key_col, duplicates)


class _HashedLines:
    """Lines represented as sequences of word hashes.

    A sequence's hash is the sum of one position-dependent term per word. Prefix sums allow any
    span of a line, offset by any ``shift``, to be hashed in constant time.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray) -> None:
        self.starts = bounds[:-1]
        self.sizes = np.diff(bounds)
        self._hashes, self._sums = hashes, {}
        self._positions = np.arange(len(hashes)) - np.repeat(self.starts, self.sizes)

    def stretch(
        self, line_idx: np.ndarray, start: np.ndarray | int, end: np.ndarray, shift: int
    ) -> np.ndarray:
        """Hash the words in ``[start, end)`` of each line, with positions offset by ``shift``."""
        if shift not in self._sums:
            terms = combine_hashes(self._hashes, self._positions + shift)
            self._sums[shift] = np.append(np.uint64(0), np.cumsum(terms))
        prefix_sums = self._sums[shift]
        line_starts = self.starts[line_idx]
        return prefix_sums[line_starts + end] - prefix_sums[line_starts + start]

    def segments(self, line_idx: np.ndarray, max_edits: int) -> Iterator[np.ndarray]:
        """Yield each line's segment keys, plus those that a longer near duplicate could have."""
        n_words = self.sizes[line_idx]
        n_segments = max_edits + 1
        for n_extra in range(max_edits + 1):
            for i in range(n_segments):
                bounds = [(n_words + n_extra) * j // n_segments for j in (i, i + 1)]
                for shift in range(
                    max(-i, n_extra - max_edits + i),
                    min(i, n_extra + max_edits - i) + 1,
                ):
                    start, end = (
                        np.clip(bound - shift, 0, n_words) for bound in bounds
                    )
                    yield combine_hashes(
                        self.stretch(line_idx, start, end, shift), n_words + n_extra
                    )

    def variants(self, n_gaps: int) -> KeyedBatches:
        """Yield bounded batches of keys and line indices for all variants with ``n_gaps`` gaps."""
        line_idx = np.arange(len(self.sizes))
        return self._extend(
            line_idx,
            np.zeros_like(line_idx),
            np.zeros(len(line_idx), np.uint64),
            0,
            n_gaps,
        )

    def _extend(
        self,
        line_idx: np.ndarray,
        prefix_len: np.ndarray,
        keys: np.ndarray,
        shift: int,
        n_gaps: int,
    ) -> KeyedBatches:
        """Complete variants whose first ``prefix_len`` words are already hashed into ``keys``."""
        n_words = self.sizes[line_idx]
        if n_gaps == 0:
            yield combine_hashes(
                keys + self.stretch(line_idx, prefix_len, n_words, shift),
                n_words + shift,
            ), line_idx
            return
        for n_deleted, next_shift in (1, shift), (0, shift + 1):
            n_positions = n_words - prefix_len + 1 - n_deleted
            for chunk in split_by_weight(n_positions, _KEYS_PER_BLOCK // 4):
                parent_idx = chunk.start + bounds_to_run_ids(
                    sizes_to_bounds(n_positions[chunk])
                )
                gap_pos = concat_ranges(prefix_len[chunk], n_positions[chunk])
                extended_keys = keys[parent_idx] + self.stretch(
                    line_idx[parent_idx], prefix_len[parent_idx], gap_pos, shift
                )
                yield from self._extend(
                    line_idx[parent_idx],
                    gap_pos + n_deleted,
                    extended_keys,
                    next_shift,
                    n_gaps - 1,
                )


def _compute_line_signatures(
    texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Compute the position, word count, 128-bit hash and segment keys of each non-blank line."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = Words.of(batch["text"], lower=False)
            newline_offsets = np.flatnonzero(words.data == ord("\n"))
            lines = _HashedLines(
                words.hashes(),
                np.append(0, np.searchsorted(words.starts, newline_offsets)),
            )
            doc_bounds = np.searchsorted(newline_offsets, words.offsets)
            line_idx = np.flatnonzero(lines.sizes)
            doc_idx = bounds_to_run_ids(doc_bounds)[line_idx]
            n_words = lines.sizes[line_idx]
            segments = np.stack(
                list(lines.segments(line_idx[n_words >= min_words], max_edits)), axis=1
            )
            n_segments = (n_words >= min_words) * segments.shape[1]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_idx),
                    "row": batch["row"].take(doc_idx),
                    "line": (line_idx - doc_bounds[doc_idx]).astype(np.int32),
                    "n_words": n_words,
                    "digest": lines.stretch(line_idx, 0, n_words, 0).view(np.int64),
                    "check": lines.stretch(line_idx, 0, n_words, 1).view(np.int64),
                    "segments": to_list_array(
                        segments.ravel().view(np.int64), sizes_to_bounds(n_segments)
                    ),
                }
            )

    return texts.mapInArrow(compute_signatures, _LINES_SCHEMA)


def _find_first_occurrences(signatures: DataFrame) -> DataFrame:
    """Find the ``first`` position of each line that ``repeats`` or shares a segment (``suspect``)."""

    def generate_segment_keys(batches: Iterable[pa.RecordBatch]) -> KeyedBatches:
        for batch in batches:
            digests = batch["digest"].take(pc.list_parent_indices(batch["segments"]))
            yield batch["segments"].flatten().to_numpy(), digests.to_numpy()

    links = _link_by_shared_key(
        signatures.select("digest", "segments"), generate_segment_keys
    )
    candidates = links.select(
        F.explode(F.array("later", "earlier")).alias("digest")
    ).distinct()
    first_occurrences = signatures.groupBy("digest").agg(
        F.min(
            F.struct(F.struct(*_POSITION_COLUMNS).alias("first"), "check", "n_words")
        ).alias("least"),
        (F.count("*") > 1).alias("repeats"),
    )
    flagged = first_occurrences.join(
        candidates.withColumn("suspect", F.lit(True)), "digest", "left"
    )
    return flagged.filter("repeats OR suspect").select(
        "digest", "least.*", "repeats", "suspect"
    )


def _find_near_duplicate_lines(
    docs: DataFrame, key_col: str, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of candidates that are within ``max_edits`` of an earlier candidate."""

    def generate_variant_keys(batches: Iterable[pa.RecordBatch]) -> KeyedBatches:
        for batch in sliced(batches):
            words = Words.of(batch["text"], lower=False)
            ranks = batch["rank"].to_numpy()
            for keys, line_idx in _HashedLines(words.hashes(), words.bounds).variants(
                max_edits
            ):
                yield keys, ranks[line_idx]

    def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(
            left_texts.cast(pa.binary()), right_texts.cast(pa.binary()), strict=True
        )
        is_match = [
            _is_within_edit_distance(a.as_py().split(), b.as_py().split(), max_edits)
            for a, b in pairs
        ]
        return pa.array(is_match, pa.bool_())

    candidates = with_global_rank(
        candidates.select("first.*", "n_words"), "rank", *_POSITION_COLUMNS
    )
    # All three uses share this shuffle. It avoids the join key so Spark can split skewed joins.
    texts = _fetch_lines(docs, key_col, candidates).repartition(F.xxhash64("rank"))
    # Sort so that a retried task produces the same blocks.
    links = _link_by_shared_key(
        texts.sortWithinPartitions("rank"), generate_variant_keys
    )
    pairs = links.join(texts.toDF("later", "this"), "later")
    pairs = pairs.join(texts.toDF("earlier", "that"), "earlier")
    verified_pairs = pairs.filter(F.arrow_udf(verify_pairs, "boolean")("this", "that"))
    return candidates.join(
        verified_pairs.select(F.col("later").alias("rank")), "rank", "left_semi"
    )


def _fetch_lines(docs: DataFrame, key_col: str, positions: DataFrame) -> DataFrame:
    """Return the ``rank`` and ``text`` of the lines at the given positions.

    All columns are passed to ``mapInArrow`` because column pruning would prevent Spark from
    reusing the shuffle of ``docs``.
    """
    positions_col = unique_column_name(docs, "wanted")

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            batch = batch.filter(batch[positions_col].is_valid())
            lines = pc.split_pattern(batch["text"], "\n")
            requested = batch[positions_col].flatten()
            starts = lines.offsets.take(pc.list_parent_indices(batch[positions_col]))
            texts = lines.values.take(pc.add(starts, requested.field("line")))
            yield pa.record_batch({"rank": requested.field("rank"), "text": texts})

    per_document = positions.groupBy(F.struct("id", "row").alias(key_col))
    position_lists = per_document.agg(
        F.collect_list(F.struct("rank", "line")).alias(positions_col)
    )
    joined = docs.join(position_lists, key_col, "left")
    safe_names = [
        name if name in ("text", positions_col) else f"_{i}"
        for i, name in enumerate(joined.columns)
    ]
    return joined.toDF(*safe_names).mapInArrow(
        extract_lines, "rank long NOT NULL, text string"
    )


def _link_by_shared_key(
    df: DataFrame, generate_keys: Callable[[Iterable[pa.RecordBatch]], KeyedBatches]
) -> DataFrame:
    """Link each id (``later``) to a smaller id (``earlier``) that shares a key, if one exists.

    Each block is pre-aggregated to emit every key once, with its minimum id. Links within a block
    are shuffled under their own synthetic keys. This avoids both key skew and pair explosion.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _batch_into_blocks(generate_keys(batches)):
            min_records, (link_keys, later, earlier) = _reduce_to_min_id(block)
            keys, ids = np.hstack(
                [min_records, [link_keys, later], [link_keys, earlier]]
            ).view(np.int64)
            yield pa.record_batch({"key": keys, "later": ids})

    records = df.mapInArrow(pre_aggregate, "key long NOT NULL, later long NOT NULL")
    earlier = F.min("later").over(Window.partitionBy("key")).alias("earlier")
    return records.select("later", earlier).filter("earlier < later")


def _batch_into_blocks(keyed_batches: KeyedBatches) -> Iterator[np.ndarray]:
    pending, size = [], 0
    for keys, ids in keyed_batches:
        pending.append(np.stack([keys.view(np.uint64), ids.view(np.uint64)]))
        size += len(keys)
        if size >= _KEYS_PER_BLOCK:
            yield np.hstack(pending)
            pending, size = [], 0
    if size:
        yield np.hstack(pending)


def _reduce_to_min_id(records: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return each key with its minimum id, and distinct keyed links from its other ids to that id."""
    keys, ids = records.take(np.argsort(records[0]), axis=1)
    is_group_start = is_run_start(keys)
    min_ids = np.minimum.reduceat(ids, np.flatnonzero(is_group_start))
    earlier = min_ids[np.cumsum(is_group_start) - 1]
    later = ids[ids != earlier]
    earlier = earlier[ids != earlier]
    link_keys, unique_idx = np.unique(combine_hashes(later, earlier), return_index=True)
    return [keys[is_group_start], min_ids], [
        link_keys,
        later[unique_idx],
        earlier[unique_idx],
    ]


def _is_within_edit_distance(a: list[bytes], b: list[bytes], max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if a == b or max_edits == 0:
        return a == b
    mismatches = (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y)
    prefix_len = next(mismatches, min(len(a), len(b)))
    edit_offsets = (1, 1), (1, 0), (0, 1)
    return any(
        _is_within_edit_distance(
            a[prefix_len + i :], b[prefix_len + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def _remove_lines(docs: DataFrame, key_col: str, duplicates: DataFrame) -> DataFrame:
    summary_col = unique_column_name(docs, "removed")
    summary = F.struct(
        F.collect_set("line").alias("lines"),
        F.size(F.collect_set(F.when(F.col("exact"), F.col("line")))).alias("n_exact"),
    )
    per_document = duplicates.groupBy(F.struct("id", "row").alias(key_col)).agg(
        summary.alias(summary_col)
    )
    removed_idx = F.col(summary_col)["lines"]
    n_exact = F.col(summary_col)["n_exact"]

    def rebuild_text(lines: Column) -> Column:
        retained_idx = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_idx
        )
        return F.concat_ws("\n", F.transform(retained_idx, lambda i: F.get(lines, i)))

    lines = F.split("text", "\n")
    counts = {
        "n_lines": F.array_size(
            F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        ),
        "n_exact": n_exact,
        "n_near": F.array_size(removed_idx) - n_exact,
    }
    columns = {
        name: F.coalesce(count, F.lit(0)).cast("long") for name, count in counts.items()
    }
    columns["text"] = F.when(removed_idx.isNull(), F.col("text")).otherwise(
        let(lines, rebuild_text)
    )
    return (
        docs.join(per_document, key_col, "left")
        .withColumns(columns)
        .drop(key_col, summary_col)
    )
