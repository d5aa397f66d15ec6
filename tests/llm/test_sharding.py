import zlib

import numpy as np
import pytest

from remitlake.llm.__main__ import main
from remitlake.llm.frames import HOT_KEY_MIN_ROWS
from remitlake.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_sorted_tuples


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assigned_df):
    for _, slots in (
        assigned_df.select("shard", "slot").toPandas().groupby("shard")["slot"]
    ):
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64)
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys.tolist()
    ]


def test_resharding_is_balanced_and_moves_rows_only_to_new_shards(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(assign_shards(df, num_shards).select("doc_id", "shard").collect())
        for num_shards in (8, 10)
    )
    moved = dict(find_rows_to_reshard(df, 8, 10).collect())
    assert after == before | moved and set(moved.values()) == {8, 9}
    assert np.bincount(list(after.values())) == pytest.approx([2000] * 10, rel=0.1)


def test_slots_are_independent_of_partitioning_and_survive_round_trip(spark, tmp_path):
    df = spark.range(3000).toDF("doc_id")
    write_shards(
        assign_shards(df.repartition(5), 3), f"{tmp_path}/shards", rows_per_run=300
    )
    stored_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc_id", "shard", "slot"
    )
    assert_contiguous_slots(stored_df)
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        assign_shards(df, 3)
    )


def test_skewed_null_keys_are_spread_across_slots_of_one_shard(spark):
    df = spark.range(3 * HOT_KEY_MIN_ROWS).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    assigned_df = assign_shards(df, 2)
    assert_contiguous_slots(assigned_df)
    actual = collect_sorted_tuples(assigned_df)
    shards, slots = zip(
        *(assignment for doc_id, *assignment in actual if doc_id is None), strict=True
    )
    assert (
        len(set(shards)) == 1
        and len(slots) == HOT_KEY_MIN_ROWS
        and max(slots) - min(slots) > 1.5 * HOT_KEY_MIN_ROWS
    )
    assert collect_sorted_tuples(assign_shards(df.repartition(5), 2)) == actual


def test_assign_shards_preserves_other_columns_of_edge_case_rows(
    odd_documents, no_documents
):
    assigned_df = assign_shards(odd_documents, 2)
    assert_contiguous_slots(assigned_df)
    assert collect_sorted_tuples(
        assigned_df.drop("shard", "slot")
    ) == collect_sorted_tuples(odd_documents.drop("shard", "slot"))
    assert assigned_df.select("doc_id", "shard").distinct().count() == len(
        {row[0] for row in EDGE_CASE_ROWS}
    )
    assert assign_shards(no_documents, 2).isEmpty()


def test_document_shards_job_measures_text_size_in_bytes(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "document_shards",
            "--source-dir",
            str(tmp_path),
            "--save",
            f"{tmp_path}/shards",
        ],
        spark,
    )
    actual = collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/shards"))
    contents = ((doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS)
    expected = (
        (doc_id, len(content) + 16, zlib.crc32(content), "key")
        for doc_id, content in contents
    )
    assert [row[:4] for row in actual] == sorted(expected, key=repr)
    assert all(new_shard in (shard, 40) for *_, shard, _, new_shard in actual)
