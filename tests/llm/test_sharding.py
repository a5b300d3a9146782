from collections import Counter
from pathlib import Path

import pytest

from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    documents,
    get_executed_plan,
    extra_columns_preserved,
)
from tickloom.llm import queries
from tickloom.llm.sharding import (
    assign_shards,
    build_slot_table,
    shard_names,
    write_shards,
)


def assign_slots(names, num_slots=10_007):
    return [names[shard_index] for shard_index in build_slot_table(names, num_slots)]


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    names = shard_names(37)
    assert set(Counter(assign_slots(names)).values()) == {270, 271}
    assert assign_slots(names) == assign_slots(names[::-1])


def test_adding_shard_moves_few_slots_between_existing_shards():
    before = assign_slots(shard_names(20))
    after = assign_slots(shard_names(21))
    unnecessary_moves = sum(
        old != new != "shard-00020" for old, new in zip(before, after)
    )
    assert unnecessary_moves < 0.02 * len(before)


@pytest.mark.parametrize(
    "names, slots", [([], 7), (["a", "a"], 7), (["a"], 9), (list("abc"), 2)]
)
def test_build_slot_table_rejects_invalid_arguments(names, slots):
    with pytest.raises(ValueError):
        build_slot_table(names, slots)


def test_duplicates_from_one_source_are_sharded_evenly_without_shuffle_or_udf(spark):
    names = shard_names(8)
    sharded_df = assign_shards(
        documents(spark, ["the same"] * 4000, source="hot"), names, 1009
    )
    actual = rows(sharded_df, "slot", "shard")
    slot_table = build_slot_table(names, 1009)
    assert all(slot_table[slot] == shard for slot, shard in actual)
    assert (
        list(Counter(shard for _, shard in actual).values())
        == [pytest.approx(500, abs=90)] * 8
    )
    assert "BroadcastHashJoin" in get_executed_plan(sharded_df)
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("hashpartitioning", "Python", "Arrow")
    )


def test_write_shards_preserves_edge_case_rows(spark, root):
    stored_df = write_shards(
        make_edge_case_docs(spark), f"{root}/shards", shard_names(3), 101
    )
    assert Counter(rows(stored_df, "doc_id", "text")) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert len(set(rows(stored_df.filter("doc_id = 1"), "shard"))) == 1
    assert extra_columns_preserved(stored_df, "slot", "shard")
    partition_dirs = {path.name for path in Path(root, "shards").glob("shard=*")}
    assert partition_dirs == {f"shard={shard}" for (shard,) in rows(stored_df, "shard")}


def test_write_shards_handles_empty_input(spark, root):
    assert write_shards(documents(spark, []), f"{root}/shards", ["only"], 7).isEmpty()


def test_sample_documents_round_trip_through_shards(spark, sample_dir):
    docs_df = queries.load(spark, sample_dir, "documents")
    stored_df = queries.sharded_documents(spark, sample_dir)
    assert rows(stored_df, *docs_df.columns) == rows(docs_df)
    assert len(set(rows(stored_df, "shard"))) == len(queries.SHARDS)
