from itertools import accumulate

from pyspark.sql.functions import col, lit, nullif, xxhash64

from remitlake.llm.frames import DuplicateKeyIndexer, with_cumulative_offset
from remitlake.session import create_local_df
from tests.support import collect_sorted_tuples


def test_offsets_match_sequential_running_total(spark):
    df = spark.range(500).select("id", nullif(col("id") % 3, lit(0)).alias("group"))
    result_df = with_cumulative_offset(
        df.withColumn("draw", xxhash64(col("id") % 90)),
        "group",
        "draw",
        ["id"],
        col("id"),
    )
    sorted_rows = sorted(result_df.collect(), key=lambda row: (row.draw, row.id))
    for group in (None, 1, 2):
        group_rows = [row for row in sorted_rows if row.group == group]
        assert [row.offset for row in group_rows] == list(
            accumulate((row.id for row in group_rows[:-1]), initial=0)
        )


def test_duplicate_keys_are_indexed_only_when_min_count_is_reached(spark):
    df = create_local_df(
        spark, [("a",), ("b",), ("b",), *[("c",)] * 5], "key string"
    ).repartition(3)
    hot_key_rows = [("c", i) for i in range(5)]
    assert collect_sorted_tuples(DuplicateKeyIndexer(df, "key").numbered(df)) == [
        ("a", 0),
        ("b", 0),
        ("b", 1),
        *hot_key_rows,
    ]
    assert collect_sorted_tuples(
        DuplicateKeyIndexer(df, "key", least=3).numbered(df)
    ) == [("a", 0), ("b", 0), ("b", 0), *hot_key_rows]
    assert {
        row.twin
        for row in DuplicateKeyIndexer(df, "key", least=6).numbered(df).collect()
    } == {0}
