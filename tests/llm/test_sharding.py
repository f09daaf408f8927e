"""Shard sizes are proportional to weights, and rebalancing moves rows only where weights changed."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from daybook.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    add_shard,
    write_shards,
)
from tests.llm.samples import texts
from tests.support import create_df, collect_sorted

NUM_KEYS = 32_000


def collect_shard_assignments(spark, *layouts):
    shard_columns = (
        shard_for_key(F.col("id"), layout).alias(f"in_{i}")
        for i, layout in enumerate(layouts)
    )
    return collect_sorted(spark.range(NUM_KEYS).select(*shard_columns))


def test_shards_receive_rows_in_proportion_to_their_weights(spark):
    layout = [
        replace(shard, weight=shard.number % 4) for shard in build_uniform_layout(8)
    ]
    counts = Counter(shard for (shard,) in collect_shard_assignments(spark, layout))
    for shard in layout:
        assert counts[shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / 12, rel=0.08
        )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    layout = build_uniform_layout(16)
    destinations = [
        new
        for old, new in collect_shard_assignments(spark, layout, add_shard(layout))
        if old != new
    ]
    assert set(destinations) == {16}
    assert len(destinations) == pytest.approx(NUM_KEYS / 17, rel=0.1)


def test_increasing_shard_weight_moves_rows_only_into_its_region(spark):
    layout = build_uniform_layout(16)
    reweighted_layout = [replace(layout[0], weight=3), *layout[1:]]
    destinations = {
        new
        for old, new in collect_shard_assignments(spark, layout, reweighted_layout)
        if old != new
    }
    assert {layout[number].region for number in destinations} == {layout[0].region}


def test_slots_are_contiguous_with_null_keys_duplicate_keys_and_column_collisions(
    spark, tmp_path
):
    rows = [(key, None, "mine", -1) for key in [*range(300), None, None, 7, 7]]
    docs_df = create_df(
        spark, "doc_id bigint, text string, block string, slot int", rows
    )
    write_shards(
        assign_shards(docs_df, build_uniform_layout(4)),
        str(tmp_path / "shards"),
        rows_per_file=50,
    )
    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    for row in spark.read.parquet(str(tmp_path / "shards")).collect():
        assert row.block == "mine"
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc_id[row.doc_id].add(row.shard)
    assert sum(map(len, slots_by_shard.values())) == len(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc_id.values())


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_sorted(assign_shards(texts(spark, []), build_uniform_layout(4))) == []
    )


@pytest.mark.parametrize(
    "layout",
    [[], [Shard(0, "r", "a", 0)], [Shard(0, "r", "a", -1)], [Shard(0, "r", "a")] * 2],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), layout)
