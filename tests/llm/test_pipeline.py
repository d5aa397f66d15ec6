from collections import Counter

import corpus_pipeline
from remitlake.llm import jobs
from remitlake.session import create_local_df
from remitlake.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns


def write_corpus(spark, source_dir, rows, labels):
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    return str(source_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(i, prose(i, 150), "en", f"source{i % 4}") for i in range(100, 300)]
    # "grobble" is an insult made up for the test. The last ten of these documents have no label.
    toxic_rows = [
        (i, f"{prose(i, 80)} grobble {prose(i + 999, 70)}") for i in range(300, 350)
    ]
    duplicate_rows = [
        (400, prose(100, 150).upper()),
        (401, prose(101, 150) + " and more"),
    ]
    labels = [(i, int(i >= 300)) for i in range(100, 340)]
    source_dir = write_corpus(
        spark,
        tmp_path,
        [*EDGE_CASE_ROWS, *clean_rows, *toxic_rows, *duplicate_rows],
        labels,
    )

    stage_dfs = [jobs.read_table(spark, source_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], source_dir)))
    raw, non_toxic, deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[:-1]
    )
    assert raw - non_toxic == Counter(range(300, 350))
    assert non_toxic - deduped == Counter([1, 7, 7, None, 100])
    assert deduped - near_deduped == Counter([401])
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) == 2
    assert (
        Counter(row.doc_id for row in stage_dfs[-1].filter("piece = 0").collect())
        == mixed
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
