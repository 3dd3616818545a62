"""Tests for slot map load balancing, assignment stability and persistence."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from dewline.llm.sharding import N_SLOTS, SlotMap, assign_shards, write_shards
from tests.llm import corpus


def make_records_df(spark, rows):
    return corpus.with_conflicting_columns(
        corpus.make_df(spark, rows, "doc_id long, size long, family string")
    )


def compute_shard_loads(slot_map, slot_bytes):
    loads = [0] * slot_map.n_shards
    for shard, size in zip(slot_map.shards, slot_bytes, strict=True):
        loads[shard] += size
    return loads


@pytest.fixture(scope="module")
def slot_bytes():
    rng = random.Random(8)
    return [int(rng.lognormvariate(8, 1)) for _ in range(N_SLOTS)]


@pytest.mark.parametrize("n_shards", [41, 39, 80])
def test_rebalancing_data_movement_is_near_minimal(slot_bytes, n_shards):
    old_map = SlotMap().rebalanced(slot_bytes, 40)
    new_map = old_map.rebalanced(slot_bytes, n_shards)
    total_bytes = sum(slot_bytes)
    assert (old_map.version, new_map.version) == (1, 2)
    assert compute_shard_loads(new_map, slot_bytes) == pytest.approx(
        [total_bytes / n_shards] * n_shards, rel=0.01
    )
    assignments = zip(old_map.shards, new_map.shards, slot_bytes, strict=True)
    moved_bytes = sum(size for old, new, size in assignments if old != new)
    assert moved_bytes <= 1.1 * total_bytes * abs(n_shards - 40) / max(n_shards, 40)
    assert new_map.rebalanced(slot_bytes, n_shards) is new_map


def test_empty_slots_are_evenly_distributed():
    assert set(Counter(SlotMap().rebalanced([0] * N_SLOTS, 4).shards).values()) == {
        N_SLOTS // 4
    }


def test_shards_are_balanced_with_contiguous_positions_despite_skew(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, rng.randint(16, 3000), f"family {i // 3}") for i in range(2000)]
    rows += [(5000 + i, 1500, "a third of all") for i in range(1000)]
    rows += [(None, 20, None), (None, None, None), (1, 99, "twice"), (1, 99, "twice")]
    actual = assign_shards(
        make_records_df(spark, rows), 10, str(tmp_path), group="family"
    ).collect()
    assert corpus.to_multiset(
        (r.doc_id, r.size, r.family) for r in actual
    ) == corpus.to_multiset(rows)
    corpus.assert_conflicting_columns_preserved(actual)

    loads = Counter()
    positions = defaultdict(list)
    shards_by_family = defaultdict(set)
    saved_map = SlotMap.load(spark, str(tmp_path))
    for row in actual:
        assert row.shard == saved_map.shards[row.virtual_slot]
        loads[row.shard] += row.size or 0
        positions[row.shard].append(row.position)
        shards_by_family[row.family].add(row.shard)
    assert sorted(loads) == list(range(10)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in positions.values()
    )
    assert [
        family for family, shards in shards_by_family.items() if len(shards) > 1
    ] == ["a third of all"]


def test_versions_are_stored_and_never_overwritten(spark, tmp_path):
    map_dir = str(tmp_path / "map")
    records_df = make_records_df(spark, [(i, 100, "") for i in range(1000)])
    runs = [assign_shards(records_df, n_shards, map_dir) for n_shards in (4, 4, 5)]
    assert [run.first().map_version for run in runs] == [1, 1, 2]
    write_shards(runs[2], str(tmp_path / "shards"))
    before = dict(runs[0].select("doc_id", "shard").collect())
    after = dict(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard").collect()
    )
    assert {after[doc_id] for doc_id in before if after[doc_id] != before[doc_id]} == {
        4
    }
    with pytest.raises(AnalysisException, match="already exists"):
        SlotMap.load(spark, map_dir, version=1).save(spark, map_dir)


def test_empty_table(spark, tmp_path):
    assert assign_shards(make_records_df(spark, []), 3, str(tmp_path)).collect() == []
