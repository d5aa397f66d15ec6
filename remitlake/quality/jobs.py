"""Data quality jobs that run on a directory of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from remitlake.models.star import StarSchema
from remitlake.models.warehouse import Warehouse
from remitlake.plans.refresh import RefreshMode, refresh
from remitlake.quality import cross_checks
from remitlake.quality.declared import MODEL_TESTS, STAGING_TESTS
from remitlake.quality.orphans import build_orphan_report
from remitlake.quality.quarantine import QUARANTINED_CLAIMS, validate_claims
from remitlake.quality.rules import run_tests
from remitlake.quality.suite import check_warehouse
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import LINE_KEY, LOADED_AT
from remitlake.storage.store import TableStore


def data_test_suite(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the warehouse, run all 86 data tests on it and return each result."""
    warehouse = Warehouse.at(spark, output_dir)
    sources = Sources.from_folder(spark, source_dir)
    refresh(warehouse, sources, settings, RefreshMode.FULL)
    return check_warehouse(warehouse, sources).report


def staging_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the 25 column tests of the staging layer."""
    return run_tests(STAGING_TESTS, StarSchema.over(spark, source_dir).model)


def model_tests(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the warehouse and run the 42 column tests of its dimensions, facts and marts."""
    warehouse = Warehouse.at(spark, output_dir)
    refresh(
        warehouse, Sources.from_folder(spark, source_dir), settings, RefreshMode.FULL
    )
    return run_tests(MODEL_TESTS, warehouse.model)


def overpaid_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """List claim lines where the claim's paid amount exceeds the line's billed amount by more than 5%."""
    return cross_checks.overpaid_lines(StarSchema.over(spark, source_dir).fct_claims)


def service_after_submission(spark: SparkSession, source_dir: str) -> DataFrame:
    """List claim lines that were submitted before their service date."""
    return cross_checks.lines_submitted_before_service(
        StarSchema.over(spark, source_dir).fct_claims
    )


def denial_before_submission(spark: SparkSession, source_dir: str) -> DataFrame:
    """List denials dated before their claim's submission date."""
    return cross_checks.denials_before_submission(
        StarSchema.over(spark, source_dir).fct_denials
    )


def denied_without_denial(spark: SparkSession, source_dir: str) -> DataFrame:
    """List claim lines with status denied whose claim has no denial record."""
    star = StarSchema.over(spark, source_dir)
    return cross_checks.denied_lines_without_denial(
        star.fct_claims, star.current_denials
    )


def closed_claims_in_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """List open receivables on claims that also have a paid or denied line."""
    star = StarSchema.over(spark, source_dir)
    return cross_checks.find_closed_claims_in_aging(
        star.fct_aging, star.fct_claims, star.heavy_claims
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the count and dollar amount of records that reference an unknown claim, party or code."""
    return build_orphan_report(StarSchema.over(spark, source_dir))


def claim_quarantine(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split raw claim rows into valid and quarantined tables; return each quarantined row's failure reasons."""
    store = TableStore(spark, output_dir)
    validate_claims(Sources.from_folder(spark, source_dir).read("claims"), store)
    return store.read(QUARANTINED_CLAIMS).select(*LINE_KEY, LOADED_AT, "reasons")
