"""Entry points that run the streaming jobs over a directory of Parquet sources until they have caught up.

Jobs that take `cutoffs` replay history one period at a time, split at the cutoff dates. Each job returns
the table that it maintains under `output_dir`, or in scratch space if none is given. Rerunning a job with
the same `output_dir` resumes from its checkpoint.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitlake.models.star import StarSchema
from remitlake.settings import DEFAULT_CUTOFFS, DEFAULT_SETTINGS, Settings
from remitlake.sources.reader import Sources
from remitlake.storage.store import TableStore
from remitlake.streaming.ingest import RemittanceIngest
from remitlake.streaming.keyed import ClaimPaymentMatch, CurrentClaimLines, DenialAlerts
from remitlake.streaming.monitor import LoadMonitor
from remitlake.streaming.replay import replay
from remitlake.streaming.totals import DailyCash, OpenReceivables


def stream_remittance_ingest(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse payment lines from new files, routing malformed lines to a rejects table."""
    job = RemittanceIngest(TableStore(spark, output_dir))
    job.catch_up(
        {
            "extract_lines": Sources.from_folder(spark, source_dir).pattern(
                "extract_lines"
            )
        }
    )
    return job.store.read(job.table)


def stream_claims_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Upsert the latest record for each claim line from the claims stream."""
    return replay(
        CurrentClaimLines(TableStore(spark, output_dir)),
        Sources.from_folder(spark, source_dir),
        cutoffs,
    )


def stream_daily_cash(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Maintain cash totals per payer and day from the payment stream, applying corrections."""
    return replay(
        DailyCash(TableStore(spark, output_dir)),
        Sources.from_folder(spark, source_dir),
        cutoffs,
    )


def stream_denial_alerts(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Emit one alert for each high- or critical-impact denial as it arrives."""
    star = StarSchema.over(spark, source_dir, settings)
    return replay(
        DenialAlerts(TableStore(spark, output_dir), star.denial_codes),
        star.sources,
        cutoffs,
    )


def stream_claim_payment_match(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Match claims to payments, tracking unmatched records on both sides."""
    return replay(
        ClaimPaymentMatch(TableStore(spark, output_dir)),
        Sources.from_folder(spark, source_dir),
        cutoffs,
    )


def stream_open_receivables(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Maintain open receivables per payer and aging bucket from the claim and payment streams."""
    job = OpenReceivables(TableStore(spark, output_dir), settings)
    return replay(job, Sources.from_folder(spark, source_dir), cutoffs)


def stream_load_monitor(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Count total rows, missing IDs and late-arriving rows per transaction feed and load date."""
    return replay(
        LoadMonitor(TableStore(spark, output_dir)),
        Sources.from_folder(spark, source_dir),
        cutoffs,
    )
