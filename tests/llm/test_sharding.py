from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm.sharding import (
    ShardLayout,
    assign_shards,
    build_slot_mapping,
    write_shards,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples

SMALL_LAYOUT = ShardLayout(shards=5, slots=503)


def test_slot_counts_per_shard_differ_by_at_most_one():
    slots_per_shard = Counter(build_slot_mapping(ShardLayout()))
    assert slots_per_shard.keys() == set(range(256)) and set(
        slots_per_shard.values()
    ) == {256, 257}


@pytest.mark.parametrize("changed", [ShardLayout(101), ShardLayout(100, retired=[17])])
def test_adding_or_retiring_shard_moves_few_slots_between_other_shards(changed):
    common_shards = set(changed.active) & set(range(100))
    assignments = zip(build_slot_mapping(ShardLayout(100)), build_slot_mapping(changed))
    num_moved = sum(
        old != new and {old, new} <= common_shards for old, new in assignments
    )
    assert num_moved < 0.01 * changed.slots
    assert set(build_slot_mapping(changed)) == set(changed.active)


@pytest.mark.parametrize(("shards", "slots"), [(2, 9), (0, 7), (8, 7), (1, 1)])
def test_rejects_invalid_layout(shards, slots):
    with pytest.raises(ValueError):
        ShardLayout(shards, slots)


def test_rows_are_sharded_evenly_by_slot_without_shuffle(spark):
    sharded_df = assign_shards(spark.range(50_000).toDF("doc_id"), layout=SMALL_LAYOUT)
    assert dict(
        collect_sorted_tuples(sharded_df.select("slot", "shard").distinct())
    ) == dict(enumerate(build_slot_mapping(SMALL_LAYOUT)))
    assert all(
        9_500 < size < 10_500
        for _, size in collect_sorted_tuples(sharded_df.groupBy("shard").count())
    )
    plan = get_physical_plan(sharded_df)
    assert "BroadcastHashJoin" in plan
    assert not [
        operator
        for operator in ("hashpartitioning", "Python", "Arrow", "RDD")
        if operator in plan
    ]


def test_edge_case_rows_are_sharded_and_round_trip_through_parquet(spark, tmp_path):
    rows = [(None, None), (None, "b"), (1, ""), (1, ""), (2, "long " * 500_000)]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "slot", "shard"),
        layout=SMALL_LAYOUT,
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_tuples(stored_df, "doc_id", "text") == rows
    assert collect_sorted_tuples(stored_df, "doc_id", "shard") == collect_sorted_tuples(
        sharded_df, "doc_id", "shard"
    )
    assert stored_df.select("doc_id", "shard").distinct().count() == 3
    assert preserves_conflicting_columns(stored_df.drop("text").collect())


def test_empty_input_returns_no_rows(spark):
    assert (
        not assign_shards(documents(spark, []), layout=SMALL_LAYOUT)
        .filter(F.col("shard") >= 0)
        .count()
    )
