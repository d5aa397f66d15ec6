"""Check that a small batch scans only a fraction of the stored rows, using task metrics from Spark's event log."""

import json
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest

from remitlake.models import tables
from remitlake.models.star import StarSchema
from remitlake.models.warehouse import BuildRun, Warehouse
from remitlake.plans.refresh import RefreshMode, next_version
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import LOADED_AT, SOURCE_SCHEMAS
from remitlake.streaming.keyed import CurrentClaimLines
from remitlake.streaming.totals import DailyCash
from tests.support import line, make_payment, write_rows

STORED_ROWS = 400_000
_MEASUREMENT_PROPERTY = "remitlake.test.measured"


@contextmanager
def counting_rows_read(spark, folder: Path):
    """Log Spark events within the block and, on exit, fill the yielded list with the input row count of each task."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    rows_read = []
    folder.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    sc.setLocalProperty(_MEASUREMENT_PROPERTY, "true")
    try:
        yield rows_read
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.setLocalProperty(_MEASUREMENT_PROPERTY, None)
        sc.removeSparkListener(listener)
        listener.stop()
    events = [
        json.loads(entry)
        for entry in (folder / "events").read_text().split("\n")
        if entry
    ]
    jobs = (
        event
        for event in events
        if "Stage IDs" in event and _MEASUREMENT_PROPERTY in event["Properties"]
    )
    stage_ids = {stage_id for job in jobs for stage_id in job["Stage IDs"]}
    tasks = (
        event
        for event in events
        if "Task Metrics" in event and event["Stage ID"] in stage_ids
    )
    rows_read += (
        task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks
    )


@pytest.fixture
def sources(spark, tmp_path):
    """Create many claims with one payment each, in files that are not sorted or clustered by key."""
    for name in SOURCE_SCHEMAS:
        write_rows(tmp_path / f"{name}.parquet" / "empty.parquet", name, [])
    write_rows(tmp_path / "denial_codes.parquet", "denial_codes", [])
    id_exprs = (
        "string(id) AS claim_id",
        "'1' AS claim_line_id",
        "string(id) AS payment_id",
    )
    df = (
        spark.range(STORED_ROWS)
        .selectExpr(*id_exprs, f"TIMESTAMP_NTZ '2024-01-01' AS {LOADED_AT}")
        .repartition(4)
    )
    for name in ("claims", "payments"):
        df.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    return Sources.from_folder(spark, str(tmp_path))


def write_corrections(folder: Path, day: int) -> None:
    ids = ["17", "250000", f"new {day}"]
    loaded_at = datetime(2025, 1, day)
    write_rows(
        folder / f"claims.parquet/day {day}.parquet",
        "claims",
        [line(n, loaded_at) for n in ids],
    )
    write_rows(
        folder / f"payments.parquet/{day}.parquet",
        "payments",
        [make_payment(n, n, loaded_at) for n in ids],
    )


@pytest.mark.parametrize(
    "fact", [tables.FCT_CLAIMS, tables.FCT_PAYMENTS], ids=lambda fact: fact.name
)
@pytest.mark.parametrize("mode", [RefreshMode.INCREMENTAL, RefreshMode.CATCH_UP])
def test_incremental_run_avoids_full_scan(spark, store, sources, tmp_path, fact, mode):
    def apply_corrections(day):
        write_corrections(tmp_path, day)
        store.publish(
            next_version(BuildRun(Warehouse(store), StarSchema(sources)), fact, mode)
        )

    apply_corrections(1)
    apply_corrections(2)
    with counting_rows_read(spark, tmp_path / "log") as rows_read:
        apply_corrections(3)
    assert 0 < sum(rows_read) < STORED_ROWS / 10
    assert (
        store.read(fact)
        .filter("run_no = 3 AND paid_amount = 40 AND billed_amount = 100")
        .count()
        == 3
    )


@pytest.mark.parametrize("stream", [CurrentClaimLines, DailyCash])
def test_micro_batch_avoids_full_scan(spark, store, sources, tmp_path, stream):
    job = stream(store)
    feed_paths = {feed: sources.pattern(feed) for feed in job.feeds}
    job.catch_up(feed_paths)
    write_corrections(tmp_path, 1)
    with counting_rows_read(spark, tmp_path / "log") as rows_read:
        job.catch_up(feed_paths)
    assert 0 < sum(rows_read) < STORED_ROWS / 10
