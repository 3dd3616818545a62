"""Near-duplicate detection with SimHash, using a similarity join on per-segment popcounts.

A fingerprint is split into short segments, and the popcount of each segment is one coordinate of a
point. Flipping a bit moves the point by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

Points within distance ``k`` differ along at most ``k`` axes. The axes are partitioned into more
than ``k`` bands, and each way of omitting ``k`` bands defines a grid of unit cells over the
remaining axes. Two such points share a cell in at least one grid. Candidate pairs in a cell are
pruned by the lower bound, then verified on their fingerprints, so there are no false negatives or
false positives.

A large cluster of near-duplicates skews a few cells. Comparing within small blocks of those cells
connects most of the cluster, so only the remaining points need cross-block comparisons.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dewline.llm.arrays import sizes_to_bounds, concat_ranges, sum_runs
from dewline.llm.frames import get_shuffle_partitions, unique_column_name
from dewline.llm.text import Words, make_text_udf
from dewline.runtime import materialize
from dewline.scaling.components import connected_components
from dewline.scaling.hot_keys import lookup

_SEED = 42
# Shorter segments give a tighter bound and more cells. Two bits give 32 axes with values 0, 1 or 2.
_SEGMENT_BITS = 2
_N_AXES = 64 // _SEGMENT_BITS
_LOW_BITS_MASK = 0x5555555555555555
_EQUAL_COUNTS_PROBABILITY = 3 / 8

_MAX_GRIDS = 256
_ROWS_PER_BUCKET = 500_000
_SAMPLES_PER_BLOCK = 32
_MAX_PENDING_EDGES = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long; 0 if it is null or has no words.

    Words are split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words``
    words (or all words, if there are fewer) is joined by spaces and hashed with XXH64, seed 42. A
    bit is set if it is set in more than half of these hashes, counting duplicates.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        hashes, bounds = _hash_shingles(Words.of(texts), shingle_words)
        result = np.zeros(len(texts), np.uint64)
        for bit in range(64):
            is_set = 2 * sum_runs((hashes >> bit) & 1, bounds) > np.diff(bounds)
            result |= is_set.astype(np.uint64) << bit
        return pa.array(result.view(np.int64))

    return make_text_udf(compute_simhash, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, `fingerprint` and ``component_id`` (its group's smallest id).

    Groups are connected components, with edges between fingerprints that differ in at most
    ``max_distance`` bits. Null and blank texts have fingerprint 0, which is matched like any other.
    Sharing an id does not connect rows, and a group with only null ids has a null ``component_id``.
    Other columns are ignored.
    """
    fingerprints, representatives = _find_group_representatives(
        docs, shingle_words, max_distance
    )
    labelled = lookup(fingerprints, representatives, ["fingerprint"], "document")
    return labelled.select(
        "document.doc_id", "fingerprint", F.expr("first.doc_id component_id")
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one unmodified row of ``docs`` per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    and arbitrarily if both id and hash are equal.
    """
    _, representatives = _find_group_representatives(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "document")
    row_num_col = unique_column_name(docs, "copy")
    keys_to_keep = representatives.select(F.col("first").alias(key_col)).distinct()
    # Spark drops most duplicate rows before the shuffle, and the join reuses that partitioning.
    df = docs.withColumn(key_col, _document_key())
    df = df.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        df.filter(F.col(row_num_col) == 1)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 1024
) -> DataFrame:
    """Return edges ``a``, ``b`` that span each component of the distinct ``fingerprint`` values.

    Each task emits at most one edge per fingerprint. A cell with more than two blocks of about
    ``block_size`` points is searched block by block, so that no task processes a whole skewed cell.
    Points still outside the cell's largest component are then compared with the rest of the cell.
    """
    if not 0 <= max_distance < _N_AXES:
        raise ValueError(f"max_distance must lie between 0 and {_N_AXES - 1}")
    n_points = fingerprints.count()
    masks = _build_grid_masks(n_points, max_distance, block_size)
    point = _embed_segment_counts(F.col("fingerprint"))
    cells = [
        F.xxhash64(F.lit(i), F.col("point").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    cell_points = fingerprints.select("fingerprint", point.alias("point"))
    cell_points = cell_points.withColumn("cell", F.explode(F.array(*cells)))

    skewed_cells = materialize(_find_skewed_cells(cell_points, block_size))
    with_block_counts = lookup(
        cell_points, skewed_cells, ["cell"], "fingerprint", "left"
    )
    block_id = F.pmod(
        F.xxhash64("cell", "fingerprint"), F.coalesce("n_blocks", F.lit(1))
    )
    tiled = with_block_counts.withColumn("tile", F.xxhash64("cell", block_id))
    edges = _links_within_tiles(tiled, n_points * len(masks), max_distance)
    if skewed_cells.isEmpty():
        return edges

    components = materialize(connected_components(edges).toDF("fingerprint", "group"))
    members = with_block_counts.dropna(subset="n_blocks").join(
        components, "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("group", F.coalesce("group", "fingerprint"))
    )
    cross_edges = _links_within_tiles(
        *_build_cross_component_tiles(members, block_size), max_distance
    )
    return cross_edges.union(components)


def _hash_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the offsets that delimit each text's hashes."""
    buffer = words.data.copy()
    sizes = words.ends - words.starts + 1
    buffer[words.ends] = ord(" ")
    joined = buffer[concat_ranges(words.starts, sizes)].tobytes()
    offsets = sizes_to_bounds(sizes)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - length + 1, n_words > 0)
    start_word = concat_ranges(words.bounds[:-1], n_shingles)
    end_word = np.minimum(start_word + length, np.repeat(words.bounds[1:], n_shingles))
    spans = zip(
        offsets[start_word].tolist(), (offsets[end_word] - 1).tolist(), strict=True
    )
    hashes = [xxh64_intdigest(joined[start:stop], _SEED) for start, stop in spans]
    return np.array(hashes, np.uint64), sizes_to_bounds(n_shingles)


def _document_key() -> Column:
    """Build a document's identity and sort key, using the stored type so joins need no cast."""
    fields = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    return fields.cast("struct<unnamed: boolean, doc_id: long, hash: long>")


def _find_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Map each ``document`` to its fingerprint, and each fingerprint to its group's ``first``."""
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(_document_key().alias("document"), simhash))
    deduped = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components = connected_components(find_spanning_edges(deduped, max_distance))
    members = deduped.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = materialize(members)
    singletons = members.filter(F.isnull("component")).select("fingerprint", "first")
    connected = members.filter(F.isnotnull("component"))
    representatives = materialize(
        connected.groupBy("component").agg(F.min("first").alias("first"))
    )
    grouped = lookup(
        connected.drop("first"), representatives, ["component"], "fingerprint"
    )
    return fingerprints, singletons.unionByName(grouped.drop("component"))


def _embed_segment_counts(bits: Column) -> Column:
    """Replace each segment with its popcount, encoded in unary.

    The Manhattan distance between two points equals the Hamming distance between their encodings.
    """
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _build_grid_masks(n_points: int, distance: int, block_size: int) -> list[int]:
    """Return each grid's axis bitmask. Larger inputs get more, finer grids to keep cells small."""
    n_bands = min(distance + 2, _N_AXES)
    while n_bands < _N_AXES and math.comb(n_bands + 1, distance) <= _MAX_GRIDS:
        n_axes = _N_AXES * (n_bands - distance) / n_bands
        if n_points * _EQUAL_COUNTS_PROBABILITY**n_axes <= block_size / 2:
            break
        n_bands += 1
    axis_masks = [
        (2**_SEGMENT_BITS - 1) << _SEGMENT_BITS * axis for axis in range(_N_AXES)
    ]
    band_masks = [sum(axis_masks[band::n_bands]) for band in range(n_bands)]
    grid_masks = [
        sum(selected) for selected in combinations(band_masks, n_bands - distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _find_skewed_cells(cell_points: DataFrame, block_size: int) -> DataFrame:
    """Estimate ``n_blocks`` for skewed cells from a sample. Errors don't affect the groups."""
    stride = max(1, block_size // _SAMPLES_PER_BLOCK)
    sample = cell_points.filter(F.pmod(F.hash("fingerprint"), F.lit(stride)) == 0)
    sizes = sample.groupBy("cell").agg(
        F.ceil(F.count("*") * stride / block_size).alias("n_blocks")
    )
    return sizes.filter("n_blocks > 2")


def _build_cross_component_tiles(
    members: DataFrame, block_size: int
) -> tuple[DataFrame, int]:
    """Build tiles that pair the points outside a cell's largest ``group`` with all other blocks.

    The outside points fill the first blocks of a cell, and the largest group fills the rest. Each
    ``tile`` holds one outside block and one other block. Returns the tiled rows and their
    estimated count.
    """
    sizes = members.groupBy("cell", "group").count()
    cells = sizes.groupBy("cell").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.ceil(F.max("count") / block_size).alias("n_inside"),
        F.ceil((F.sum("count") - F.max("count")) / block_size).alias("n_outside"),
    )
    n_inside = F.col("n_inside")
    n_outside = F.col("n_outside")
    cells = materialize(cells.filter(n_outside > 0))
    (n_blocks,) = cells.agg(F.sum(n_outside * (n_outside - 1 + 2 * n_inside))).first()

    in_largest = F.col("group") == F.col("largest")
    salt = F.xxhash64("fingerprint")
    block_id = F.when(in_largest, n_outside + F.pmod(salt, n_inside)).otherwise(
        F.pmod(salt, n_outside)
    )
    n_paired_blocks = n_outside + F.when(in_largest, 0).otherwise(n_inside)
    df = lookup(members, cells, ["cell"], "fingerprint").withColumn("own", block_id)
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
    tile = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return (
        df.filter("own != other").withColumn("tile", tile),
        (n_blocks or 0) * block_size,
    )


def _links_within_tiles(tiled: DataFrame, n_rows: int, distance: int) -> DataFrame:
    """Match points within each ``tile``, emitting a spanning forest (``a``, ``b``) per task."""

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        tiles, points, simhashes = (
            table[c].to_numpy() for c in ("tile", "point", "fingerprint")
        )
        nodes, row_to_node = np.unique(simhashes, return_inverse=True)
        pair_batches = _find_close_pairs(
            tiles, points.view(np.uint64), simhashes.view(np.uint64), distance
        )
        roots = _find_component_roots(
            len(nodes), (row_to_node[pairs] for pairs in pair_batches)
        )
        has_parent = roots != np.arange(len(nodes))
        return pa.table({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})

    n_buckets = max(
        get_shuffle_partitions(tiled.sparkSession), math.ceil(n_rows / _ROWS_PER_BUCKET)
    )
    bucket = F.pmod("tile", F.lit(n_buckets)).alias("bucket")
    buckets = tiled.select("tile", "point", "fingerprint", bucket).groupBy("bucket")
    return buckets.applyInArrow(build_spanning_forest, "a long, b long")


def _find_close_pairs(
    tiles: np.ndarray, points: np.ndarray, simhashes: np.ndarray, distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of same-tile rows within Hamming ``distance``, one batch per row offset."""
    indices, offset = np.arange(len(tiles)), 1
    tile_ends = np.searchsorted(tiles, tiles, "right")
    while len(indices := indices[indices + offset < tile_ends[indices]]):
        matches = indices[
            np.bitwise_count(points[indices] ^ points[indices + offset]) <= distance
        ]
        matches = matches[
            np.bitwise_count(simhashes[matches] ^ simhashes[matches + offset])
            <= distance
        ]
        yield np.stack([matches, matches + offset])
        offset += 1


def _find_component_roots(
    n_nodes: int, edge_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the smallest node in each node's component, running union-find on buffered edges."""
    roots = np.arange(n_nodes)
    pending = []
    n_pending = 0
    for edges in edge_batches:
        pending.append(edges)
        n_pending += edges.shape[1]
        if n_pending >= _MAX_PENDING_EDGES:
            roots = _union_components(roots, *np.hstack(pending))
            pending = []
            n_pending = 0
    return _union_components(roots, *np.hstack(pending)) if n_pending else roots


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
