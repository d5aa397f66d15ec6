"""Test that streaming output is independent of arrival order, micro-batch boundaries and crashes."""

import random
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from remitlake.sources.reader import Sources
from remitlake.storage.store import TableStore
from remitlake.streaming import jobs
from remitlake.streaming.ingest import RemittanceIngest
from remitlake.streaming.keyed import ClaimPaymentMatch, CurrentClaimLines, DenialAlerts
from remitlake.streaming.monitor import LoadMonitor
from remitlake.streaming.totals import DailyCash, OpenReceivables
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, run_sql_definition, write_rows, write_tables

STREAM_FACTORIES = {
    "stream_remittance_ingest": lambda store, sources: RemittanceIngest(store),
    "stream_claims_upsert": lambda store, sources: CurrentClaimLines(store),
    "stream_daily_cash": lambda store, sources: DailyCash(store),
    "stream_denial_alerts": lambda store, sources: DenialAlerts(
        store, sources.read("denial_codes")
    ),
    "stream_claim_payment_match": lambda store, sources: ClaimPaymentMatch(store),
    "stream_open_receivables": lambda store, sources: OpenReceivables(store),
    "stream_load_monitor": lambda store, sources: LoadMonitor(store),
}


class CrashingStore(TableStore):
    """Store that raises right after publishing, before Spark commits the micro-batch to its checkpoint."""

    def publish(self, *versions):
        super().publish(*versions)
        raise RuntimeError("power cut")


@pytest.mark.parametrize("name", STREAM_FACTORIES)
def test_stream_matches_batch_result_with_out_of_order_data_and_retried_batch(
    spark, tmp_path, name
):
    tables = generate_edge_case_tables(seed=2)
    source_dir = write_tables(tmp_path / "sources", **tables)
    sources = Sources.from_folder(spark, source_dir)
    store_root = str(tmp_path / "store")

    def create_job(store_cls=TableStore):
        return STREAM_FACTORIES[name](store_cls(spark, store_root), sources)

    feed_dirs = {feed: str(tmp_path / feed) for feed in create_job().feeds}

    def write_input_batch(batch_index):
        for feed in feed_dirs:
            shuffled_rows = random.Random(0).sample(tables[feed], len(tables[feed]))
            write_rows(
                tmp_path / feed / f"{batch_index}.parquet",
                feed,
                shuffled_rows[batch_index::3],
            )

    write_input_batch(0)
    create_job().catch_up(feed_dirs)
    write_input_batch(1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        create_job(CrashingStore).catch_up(feed_dirs)
    write_input_batch(2)
    resumed_job = create_job()
    resumed_job.catch_up(feed_dirs)
    assert_same_rows(
        resumed_job.store.read(resumed_job.table).toArrow(),
        run_sql_definition(name, source_dir),
    )


def test_ingest_is_idempotent_for_loaded_and_rejected_lines(spark, store, awkward_dir):
    for _ in range(2):
        loaded_df = jobs.stream_remittance_ingest(
            spark, awkward_dir, output_dir=store.root.location
        )
    expected = (
        run_sql_definition("source_extract_load", awkward_dir)
        .to_pandas()
        .set_index("source_name")
        .loc["payments"]
    )
    assert loaded_df.count() == expected["loaded_rows"]
    assert (
        store.read(RemittanceIngest.rejects).dropna().count()
        == expected["rejected_rows"]
    )


@pytest.mark.parametrize(
    "name", [name for name in STREAM_FACTORIES if name != "stream_remittance_ingest"]
)
def test_replay_resumes_after_failure_and_is_noop_once_complete(
    spark, store, awkward_dir, monkeypatch, name
):
    def run_job(fail_after=None):
        """Run the job with a store that fails after `fail_after` successful publishes, or never if None."""
        publish_counter = count()

        class FailingStore(TableStore):
            def publish(self, *versions):
                if next(publish_counter) == fail_after:
                    raise RuntimeError("power cut")
                super().publish(*versions)

        def create_store(session, root):
            return (FailingStore if root == store.root.location else TableStore)(
                session, root
            )

        monkeypatch.setattr(jobs, "TableStore", create_store)
        return getattr(jobs, name)(spark, awkward_dir, output_dir=store.root.location)

    for fail_after in (0, 1):
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_job(fail_after)
    assert_same_rows(run_job().toArrow(), run_sql_definition(name, awkward_dir))
    final_versions = store.published()
    run_job()
    assert store.published() == final_versions
