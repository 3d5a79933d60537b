from collections import Counter

import pytest

from staymatch.llm import jobs
from staymatch.llm.sharding import (
    assign_slots,
    make_shard_names,
    with_shard,
    write_shards,
)
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    collect_sorted,
    read_texts_by_id,
    make_edge_case_id_rows,
)
from tests.support import get_executed_plan


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    slot_to_shard = assign_slots(make_shard_names(100))
    assert set(Counter(slot_to_shard).values()) == {655, 656}
    assert assign_slots(make_shard_names(100)[::-1]) == slot_to_shard


def test_removing_a_shard_reassigns_few_other_slots():
    before = assign_slots(make_shard_names(50))
    after = assign_slots(make_shard_names(49))
    assert sum(
        old not in (new, "shard-00049") for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots",
    [(["a"], 9), (["a"], 2**31 - 1), ([], 7), (["a", "a"], 7), (list("abc"), 2)],
)
def test_assign_slots_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        assign_slots(shards, slots)


def test_shard_assignment_uses_broadcast_lookup(spark):
    df = spark.range(20_000).selectExpr(
        "int(id) AS doc_id", "pmod(xxhash64(string(id)), 65537) AS slot"
    )
    sharded_df = with_shard(df, make_shard_names(8))
    slot_to_shard = assign_slots(make_shard_names(8))
    plan = get_executed_plan(sharded_df)
    assert (
        "BroadcastHashJoin" in plan
        and "ShuffleQueryStage" not in plan
        and "RDD" not in plan
    )
    assert all(row.shard == slot_to_shard[row.slot] for row in sharded_df.collect())
    assert all(
        2300 < count < 2700
        for (count,) in collect_by_id(sharded_df.groupBy("shard").count()).values()
    )


def test_write_shards_preserves_edge_case_rows_and_colocates_equal_keys(
    spark, tmp_path
):
    docs_df = make_documents_df(
        spark, [*make_edge_case_id_rows("text", None), (None, ""), (4, "x" * 3_000_000)]
    )
    written_df = write_shards(docs_df, f"{tmp_path}/shards", ["007", "a/b", "c"])
    assert collect_sorted(written_df.drop("shard")) == collect_sorted(
        docs_df.drop("shard")
    )
    assert {
        shard
        for (shard,) in collect_by_id(
            written_df.select("doc_id", "shard").distinct()
        ).values()
    } <= {"007", "a/b", "c"}
    assert write_shards(docs_df.limit(0), f"{tmp_path}/none", ["a"]).isEmpty()


def test_sharding_job_writes_each_document_once(spark, tiny_dir, tmp_path):
    sizes_by_id = collect_by_id(
        jobs.document_shards(spark, tiny_dir, str(tmp_path), shards=4).drop("shard")
    )
    assert sizes_by_id == {
        doc_id: (len(text.encode()),)
        for doc_id, text in read_texts_by_id(tiny_dir).items()
    }
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
