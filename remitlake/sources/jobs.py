"""Jobs that load and monitor the raw tables from a directory of Parquet inputs."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources import freshness, loads
from remitlake.sources.reader import RAW_LAYER, Sources
from remitlake.storage.store import TableStore


def lookup_load(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the denial-code and payer-contract CSV lines into typed lookups; return each line's validation result."""
    lines = Sources.from_folder(spark, source_dir).read("lookup_lines")
    return loads.load_lookups(lines, TableStore(spark, output_dir))


def source_extract_load(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    layer: str = RAW_LAYER,
) -> DataFrame:
    """Load delivered CSV lines into the seven typed source tables; return control totals per source."""
    store = TableStore(spark, output_dir)
    loads.load_sources(
        Sources.from_folder(spark, source_dir).read("extract_lines"), store, layer
    )
    return loads.build_load_report(store, layer)


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the raw rows of each source."""
    volumes = freshness.get_source_volumes(Sources.from_folder(spark, source_dir))
    return volumes.select("source_name", "row_count").orderBy("source_name")


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime | None = None,
    warn_after: timedelta = freshness.WARN_AFTER,
    error_after: timedelta = freshness.ERROR_AFTER,
) -> DataFrame:
    """Report the time since each source was last loaded. `now` defaults to the start of the as-of date."""
    now = now or datetime.combine(settings.as_of, time.min)
    return freshness.check_freshness(
        Sources.from_folder(spark, source_dir), now, warn_after, error_after
    ).report
