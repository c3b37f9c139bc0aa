"""Tests for consistent hashing with bounded loads: shard balance, data movement and row ordering."""

from bisect import bisect_right
from collections import Counter

import pandas as pd
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from newsdrift.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import make_documents, make_edge_case_documents
from tests.support import collect_as_map

TEXTS = [f"text {i % 50 if i % 4 == 0 else i}" for i in range(50, 4053)]


def assert_balanced_and_contiguous(assignments: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1 and sum(
        map(len, slots_by_shard)
    ) == len(assignments)


def test_balances_shards_colocates_duplicates_and_limits_movement_on_resize(spark):
    docs = make_documents(spark, TEXTS)
    assignments = sorted(assign_shards(docs, HashRing(16)).collect())
    assert_balanced_and_contiguous(assignments, 16)
    assert len({(row.text, row.shard) for row in assignments}) == len(set(TEXTS))
    assert (
        sorted(assign_shards(docs.repartition(3), HashRing(16)).collect())
        == assignments
    )

    new_shard_by_doc = collect_as_map(
        assign_shards(docs, HashRing(17)), "doc_id", "shard"
    )
    assert (
        sum(new_shard_by_doc[row.doc_id] != row.shard for row in assignments)
        < 3 * len(TEXTS) / 17
    )


def test_clockwise_probing_skips_only_full_shards(spark):
    ring = HashRing(5, virtual_nodes=2, slack=0.1)
    assignments = assign_shards(make_documents(spark, TEXTS), ring)
    assignments = assignments.select(
        shiftrightunsigned(xxhash64("text"), 16), "shard"
    ).collect()
    (positions, shards), loads = zip(*ring.nodes()), Counter(
        shard for _, shard in assignments
    )
    full_shards = {
        shard
        for shard, capacity in enumerate(ring.capacities(len(TEXTS)))
        if loads[shard] == capacity
    }
    assert full_shards and max(loads.values()) == 881
    for position, shard in assignments:
        probe_order = (shards * 2)[bisect_right(positions, position) :]
        assert set(probe_order[: probe_order.index(shard)]) <= full_shards


def test_hot_key_overflows_to_other_shards_and_files_are_sorted_by_slot(
    spark, tmp_path
):
    docs = make_documents(spark, ["hot"] * 200 + TEXTS[:101])
    sharded_df = assign_shards(docs, HashRing(4))
    assert_balanced_and_contiguous(sharded_df.collect(), 4)

    write_shards(sharded_df, f"{tmp_path}/shards")
    shards = [pd.read_parquet(f"{tmp_path}/shards/shard={shard}") for shard in range(4)]
    assert all(shard["slot"].tolist() == list(range(len(shard))) for shard in shards)
    assert dict(pd.concat(shards)[["doc_id", "text"]].values) == collect_as_map(
        docs, "doc_id", "text"
    )


def test_per_arc_loads_match_sequential_assignment(spark):
    ring = HashRing(6, virtual_nodes=3)
    assignments = assign_shards(
        make_documents(spark, [f"text {i // 2}" for i in range(4000)]), ring
    )
    assignments = assignments.select(
        shiftrightunsigned(xxhash64("text"), 16), "shard"
    ).collect()
    (positions, shards), free_capacity, expected = (
        zip(*ring.nodes()),
        ring.capacities(4000),
        Counter(),
    )
    actual = Counter(
        (bisect_right(positions, position) % len(shards), shard)
        for position, shard in assignments
    )
    for arc, _ in sorted(actual.elements()):
        shard = next(shard for shard in (shards * 2)[arc:] if free_capacity[shard])
        free_capacity[shard] -= 1
        expected[arc, shard] += 1
    assert actual == expected
    assert len(set(assignments)) < 2000 + ring.shards


def test_handles_edge_case_rows(spark, tmp_path):
    write_shards(
        assign_shards(make_edge_case_documents(spark), HashRing(16)),
        f"{tmp_path}/shards",
    )
    assignments = spark.read.parquet(f"{tmp_path}/shards").drop("text").collect()
    assert len(assignments) == 10 and {row.queue for row in assignments} == {"extra"}
    assert_balanced_and_contiguous(assignments, 16)


def test_handles_empty_input(spark):
    assert assign_shards(make_documents(spark, []), HashRing(2)).isEmpty()
