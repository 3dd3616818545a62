"""Check SimHash fingerprints and near-duplicate groups against a brute-force Python reference."""

import random
from unittest.mock import patch

import numpy as np
import pytest
import xxhash

from dewline.llm import simhash
from dewline.llm.simhash import (
    find_near_duplicate_groups,
    remove_near_duplicates,
    find_spanning_edges,
)
from dewline.scaling.components import connected_components
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, random_text


def reference_fingerprint(text):
    words = corpus.split_words(corpus.ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(14)
    originals = [random_text(rng, rng.choice([3, 4, 5, 200, 200])) for _ in range(25)]
    texts = [
        f"{rng.choice(originals)} {random_text(rng, rng.randint(0, 5))}"
        for _ in range(120)
    ]
    return list(enumerate(texts)) + corpus.edge_case_documents()


@pytest.fixture(scope="module")
def labelled(docs):
    """Return each document's ID, fingerprint, group and the minimum document ID in that group."""
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    groups = reference_components(fingerprints, brute_force_pairs(fingerprints, 4))
    rows = [
        (doc_id, fp, groups[fp])
        for (doc_id, _), fp in zip(docs, fingerprints, strict=True)
    ]
    ids_by_group = {
        g: [i for i, _, group in rows if group == g and i is not None]
        for g in groups.values()
    }
    return [(*row, min(ids_by_group[row[2]], default=None)) for row in rows]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_groups_match_brute_force_search(request, session, docs, labelled):
    assert sum(len(group) > 1 for _, _, group, _ in labelled) > 20
    rows = find_near_duplicate_groups(
        make_documents_df(request.getfixturevalue(session), docs)
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert corpus.to_multiset(actual) == corpus.to_multiset(
        (i, fp, min_id) for i, fp, _, min_id in labelled
    )


def test_deduplication_keeps_one_row_per_group(spark, docs, labelled):
    deduplicated = remove_near_duplicates(make_documents_df(spark, docs)).collect()
    min_ids = {group: (min_id,) for _, _, group, min_id in labelled}
    assert corpus.to_multiset(
        (row.doc_id,) for row in deduplicated
    ) == corpus.to_multiset(min_ids.values())
    assert {(row.doc_id, row.text) for row in deduplicated} <= set(docs)
    corpus.assert_conflicting_columns_preserved(deduplicated)


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 1024), (4, 4), (0, 4), (7, 16)]
)
def test_finds_all_matches_in_dense_buckets_and_at_max_distance(
    spark, distance, block_size
):
    rng = random.Random(distance)

    def flip_bits(fp, n_flips, positions=range(64)):
        return fp ^ sum(1 << bit for bit in rng.sample(positions, n_flips))

    centers = [rng.getrandbits(64) for _ in range(150)]
    unsigned = centers + [flip_bits(fp, distance + rng.randint(0, 1)) for fp in centers]
    unsigned += [flip_bits(centers[0], 8, range(0, 64, 3)) for _ in range(300)]
    fingerprints = np.array(list(set(unsigned)), np.uint64).view(np.int64).tolist()
    fingerprints_df = corpus.make_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, distance, block_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_pairs(fingerprints, distance)
    )


def test_large_cluster_avoids_all_pairs_comparison(spark):
    center = random.Random(16).getrandbits(63)
    fingerprints = [center ^ flip_mask for flip_mask in range(1 << 13)] + [
        center ^ 0b11111 << 40
    ]
    fingerprints_df = corpus.make_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    with patch.object(
        simhash, "_links_within_tiles", wraps=simhash._links_within_tiles
    ) as spy:
        edges_df = find_spanning_edges(fingerprints_df, 4, block_size=8)
    n_rows = sum(call.args[0].count() for call in spy.call_args_list)
    assert spy.call_count == 2
    assert n_rows <= 1.1 * len(fingerprints) * len(
        simhash._build_grid_masks(len(fingerprints), 4, 8)
    )
    assert [
        row[1] for row in connected_components(edges_df).groupBy(2).count().collect()
    ] == [1 << 13]


@pytest.mark.parametrize("n_points", [1, 10**8, 10**11])
def test_at_least_one_grid_mask_is_unaffected_by_four_bit_flips(n_points):
    rng = random.Random(15)
    grid_masks = simhash._build_grid_masks(n_points, 4, 1024)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(grid_mask & flip_mask == 0 for grid_mask in grid_masks)


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
