from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remitlake.llm import jobs
from remitlake.llm.apportionment import (
    allocate_capped_shares,
    allocate_sainte_lague,
    compute_shard_quotas,
)
from remitlake.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    mix_documents,
    select_blocks,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import collect_sorted_tuples


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 60)), max_size=6),
    st.integers(0, 150),
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(parties, seats):
    expected = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            party
            for party, (votes, limit) in enumerate(parties)
            if votes and expected[party] < limit
        ]:
            expected[
                max(
                    eligible,
                    key=lambda party: parties[party][0] / (2 * expected[party] + 1),
                )
            ] += 1
    assert (
        allocate_sainte_lague(
            [votes for votes, _ in parties], seats, [limit for _, limit in parties]
        )
        == expected
    )


def test_shard_quotas_do_not_round_small_weights_to_zero():
    quotas = compute_shard_quotas([96, 4], seats=100, limits=[100, 100], shards=10)
    assert [sum(source_quotas) for source_quotas in quotas] == [96, 4]
    assert {sum(shard_quotas) for shard_quotas in zip(*quotas, strict=True)} == {10}


def test_capped_shares_redistribute_excess():
    assert allocate_capped_shares(100, [5, 2, 1, 0], [10, 50, 1000, 1000]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [10, 20]) == [10, 20]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    df = documents(
        spark, [(1, "", "en", source) for source in ["é", None, "b", "B", "", "b"]]
    )
    assert list(assign_cyclic_weights(df, (5, 2, 1)).items()) == [
        ("", 5),
        ("B", 2),
        ("b", 1),
        ("é", 5),
        (None, 2),
    ]


def test_select_blocks_assigns_whole_blocks_and_caps_word_repetition(spark):
    df = documents(
        spark, [(i, prose(i, 5 + i % 31), "en", "aab"[i % 3]) for i in range(300)]
    )
    mixture = MixtureConfig({"a": 1, "b": 1}, block_words=10, shards=4)
    selected_df = select_blocks(df, mixture)
    words_per_shard = Counter()
    usage_counts = {"a": Counter(), "b": Counter()}
    for row in selected_df.collect():
        for shard, start, length in row.spans:
            assert 0 <= start < start + length <= row.size
            words_per_shard[shard, row.source] += length
            usage_counts[row.source].update(
                (row.doc_id, position) for position in range(start, start + length)
            )
    assert len(words_per_shard) == 8 and set(words_per_shard.values()) <= {
        730,
        740,
        750,
    }
    assert (max(usage_counts["a"].values()), max(usage_counts["b"].values())) == (1, 2)
    assert collect_sorted_tuples(
        select_blocks(df.repartition(7), mixture)
    ) == collect_sorted_tuples(selected_df)
    assert collect_sorted_tuples(
        select_blocks(df, replace(mixture, seed=1))
    ) != collect_sorted_tuples(selected_df)


def test_each_sample_source_is_within_one_block_of_target(spark, sample_dir):
    mix_pdf = jobs.source_mix(spark, sample_dir).toPandas()
    by_source = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "source_size": "max", "target": "max"}
    )
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all() and by_source["size"].equals(
        by_source["source_size"]
    )
    assert by_source["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (by_source["taken"] - by_source["target"]).abs().max() <= MixtureConfig(
        {}
    ).block_words


def test_edge_case_rows_are_sized_by_word_count_and_fully_upsampled(odd_documents):
    mixture = MixtureConfig({"web": 1, "books": 1, None: 1}, volume=2, block_words=1)
    selected_rows = select_blocks(odd_documents, mixture).collect()
    assert sorted(row.size for row in selected_rows) == sorted(
        len((text or "").split()) for _, text, *_ in EDGE_CASE_ROWS
    )
    assert all(row.taken == 2 * row.size for row in selected_rows)
    non_blank_rows = [
        row for row in collect_sorted_tuples(odd_documents) if (row[1] or "").split()
    ]
    assert collect_sorted_tuples(mix_documents(odd_documents, mixture)) == sorted(
        non_blank_rows * 2, key=repr
    )


def test_mix_documents_drops_unlisted_sources_and_handles_empty_input(
    odd_documents, no_documents
):
    assert {
        row.source
        for row in mix_documents(odd_documents, MixtureConfig({"web": 1})).collect()
    } == {"web"}
    assert mix_documents(
        no_documents, jobs.build_default_mixture(no_documents)
    ).isEmpty()


@pytest.mark.parametrize("volume", [0.3, 1.5])
def test_mix_documents_matches_block_selection_with_heavily_duplicated_row(
    spark, volume
):
    distinct_rows = [
        (i, prose(i, 1 + i % 23), "en", ["a", "b", None][i % 3]) for i in range(400)
    ]
    df = documents(spark, [*distinct_rows, *[(999, prose(999, 9), "en", "a")] * 200])
    mixture = MixtureConfig({"a": 2, "b": 5, None: 1}, volume, block_words=4)
    midpoint_counts = Counter()
    for row in select_blocks(df, mixture).collect():
        midpoint_counts[row.doc_id] += sum(
            start <= row.size // 2 < start + length for _, start, length in row.spans
        )
    assert (
        Counter(row.doc_id for row in mix_documents(df, mixture).collect())
        == +midpoint_counts
    )
    assert midpoint_counts[999] % 200


def test_distinct_texts_are_mixed_without_a_shuffle(spark, sample_dir):
    df = jobs.read_table(spark, sample_dir, "documents")
    plan = (
        mix_documents(df, jobs.build_default_mixture(df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan
