import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, length

from remitlake.llm import jobs
from remitlake.llm.exact_dedup import DedupStream, drop_exact_duplicates
from remitlake.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def land(spark, tmp_path):
    return (
        lambda *rows: documents(spark, rows)
        .write.mode("append")
        .parquet(f"{tmp_path}/documents.parquet")
    )


def groups(stream):
    return collect_sorted_tuples(
        stream.groups().select("doc_id", "keep_id", "group_size", "kept")
    )


def test_job_matches_reference_sql(spark, sample_dir, tmp_path, land):
    sample_rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select(col("doc_id") + 100, "text")
        .collect()
    )
    land(*EDGE_CASE_ROWS, (20, "É"), (21, "é"), (22, "a b"), (23, "A  b"), *sample_rows)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(jobs.exact_duplicates(spark, str(tmp_path)).toArrow(), expected)


def test_state_survives_crash_and_hash_collisions_are_not_merged(spark, tmp_path, land):
    class CrashingStream(DedupStream):
        def _publish(self, batch, batch_id):
            super()._publish(batch, batch_id)
            raise RuntimeError("power cut")

    def length_digest(text):
        return length(text).cast("string").cast("binary")

    def make_stream(stream_cls=DedupStream):
        return stream_cls(
            spark,
            f"{tmp_path}/documents.parquet",
            f"{tmp_path}/store",
            digest=length_digest,
        )

    land((5, "one"), (6, "three"))
    make_stream().catch_up()
    land((1, "ONE"), (2, "two"))
    with pytest.raises(StreamingQueryException, match="power cut"):
        make_stream(CrashingStream).catch_up()
    land((3, "Two"), (4, "six"))
    make_stream().catch_up()

    assert groups(make_stream()) == [
        (1, 5, 2, False),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 6, 1, True),
    ]
    # The state store keeps the first-seen ID, even when smaller IDs arrive later.
    assert collect_sorted_tuples(
        make_stream().decisions().select("first.doc_id").distinct()
    ) == [(5,), (6,)]
    assert list(tmp_path.glob("store/state/state/0/*/*.changelog"))


def test_stream_fails_when_hash_match_cannot_be_verified(spark, tmp_path):
    source_dir = tmp_path / "daily crawl"
    source_dir.mkdir()
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": ["a", "A", "b"]}),
        source_dir / "first é.parquet",
    )
    stream = DedupStream(spark, str(source_dir), f"{tmp_path}/store", files_per_batch=1)
    stream.catch_up()
    assert groups(stream) == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    pq.write_table(
        pa.table({"doc_id": [1], "text": ["a"]}), source_dir / "first é.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": [4], "text": ["b"]}), source_dir / "second.parquet"
    )
    with pytest.raises(StreamingQueryException, match="removed or rewritten"):
        stream.catch_up()


@pytest.mark.parametrize("files", [0, 1, 3])
def test_deduplication_keeps_one_complete_row_per_text(
    spark, tmp_path, odd_documents, files
):
    if files:
        odd_documents.repartition(files).write.parquet(f"{tmp_path}/odd documents")
        odd_documents = spark.read.parquet(f"{tmp_path}/odd documents")
    deduplicated_df = drop_exact_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=repr) == [
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        None,
    ]
    assert set(collect_sorted_tuples(deduplicated_df)) <= set(
        collect_sorted_tuples(odd_documents)
    )


def test_handles_empty_input(no_documents):
    assert drop_exact_duplicates(no_documents).isEmpty()
