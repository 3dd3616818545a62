"""Executor-side NumPy helpers shared by several operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each sequence's hash with the next value in that sequence."""
    return mix(
        hashes * GOLDEN_RATIO_64 + np.asarray(values).astype(np.uint64, copy=False)
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to bounds: each run's start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + size - 1``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``; empty runs sum to 0."""
    nonempty_runs = np.flatnonzero(np.diff(bounds))
    nonempty_sums = np.add.reduceat(values, bounds[nonempty_runs])
    sums = np.zeros(len(bounds) - 1, nonempty_sums.dtype)
    sums[nonempty_runs] = nonempty_sums
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def match_hashes(
    hashes: np.ndarray, known_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match unsigned 64-bit hashes and return their indices in ``hashes`` and ``known_hashes``.

    A lookup table on the leading bits resolves most hashes, using far less memory than `index_in`.
    """
    if not len(known_hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    prefix_bits = max(len(known_hashes).bit_length() + 2, 15)
    known_buckets, probe_buckets = (
        (values >> 64 - prefix_bits).view(np.int64) for values in (known_hashes, hashes)
    )
    known_indices = np.arange(len(known_hashes))
    lookup_table = np.zeros(1 << prefix_bits, np.int32)
    lookup_table[known_buckets] = known_indices
    candidates = lookup_table.take(probe_buckets)
    is_match = known_hashes.take(candidates) == hashes
    collisions = np.flatnonzero(lookup_table[known_buckets] != known_indices)
    if len(collisions):
        has_collision = np.zeros(1 << prefix_bits, bool)
        has_collision[known_buckets[collisions]] = True
        unresolved = np.flatnonzero(has_collision.take(probe_buckets) & ~is_match)
        fallback_indices = index_in(hashes[unresolved], known_hashes[collisions])
        candidates[unresolved], is_match[unresolved] = (
            collisions[fallback_indices],
            fallback_indices >= 0,
        )
    match_indices = np.flatnonzero(is_match)
    return match_indices, candidates.take(match_indices).astype(np.int64)


def find_hashes(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the index of each unsigned 64-bit hash in ``known_hashes``, or -1 if it is absent."""
    positions = np.full(len(hashes), -1)
    match_indices, known_indices = match_hashes(hashes, known_hashes)
    positions[match_indices] = known_indices
    return positions


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.flatnonzero(np.append(is_run_start(values), True))


def nonempty_bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Like `bounds_to_run_ids`, but requires non-empty runs and is faster when they are short."""
    run_ids = np.zeros(bounds[-1], np.int64)
    run_ids[bounds[1:-1]] = 1
    return np.cumsum(run_ids, out=run_ids)


def count_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and their counts."""
    sorted_hashes = np.sort(hashes)
    bounds = find_run_bounds(sorted_hashes)
    return sorted_hashes[bounds[:-1]], np.diff(bounds)


def group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes, the input's unsigned sort order and its group bounds."""
    # Packing each index into the low bits of its hash and sorting is much faster than an argsort.
    unsigned = hashes.view(np.uint64)
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = unsigned & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    sorted_hashes = unsigned.take(order)
    if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = unsigned[order]
    bounds = find_run_bounds(sorted_hashes)
    return sorted_hashes[bounds[:-1]].view(hashes.dtype), order, bounds


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes in unsigned order, and each input's index among them."""
    unique_hashes, order, bounds = group_by_hash(hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = nonempty_bounds_to_run_ids(bounds)
    return unique_hashes, inverse


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``, or one oversized element."""
    bounds, start = sizes_to_bounds(weights), 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert the runs of ``values`` to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def collect_lists_by_key(table: pa.Table, key: str) -> pa.Table:
    """Group by ``key``, a small non-negative integer, and collect the other columns into lists."""
    keys = table[key].to_numpy()
    sizes = np.bincount(keys)
    order = np.argsort(keys.astype(np.min_scalar_type(len(sizes))), kind="stable")
    bounds = sizes_to_bounds(sizes[sizes > 0])
    value_columns = (name for name in table.column_names if name != key)
    list_columns = {
        name: to_list_array(table[name].to_numpy()[order], bounds)
        for name in value_columns
    }
    return pa.table({key: np.flatnonzero(sizes)} | list_columns)


def elements(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array, skipping null lists."""
    return pc.list_flatten(lists).to_numpy()
