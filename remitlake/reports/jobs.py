"""Report jobs that run directly on a directory of Parquet sources."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from remitlake.models.star import StarSchema
from remitlake.models.warehouse import Warehouse
from remitlake.operators.stack import union_by_name
from remitlake.plans.refresh import RefreshMode, refresh
from remitlake.reports import datasets, release
from remitlake.reports.dashboard import (
    ReportRequest,
    publish_filtered_reports,
    publish_dashboard,
    digest,
)
from remitlake.session import run_concurrently
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources.reader import Sources
from remitlake.storage.store import TableStore

STANDARD_REQUESTS = (
    ReportRequest(),
    ReportRequest(["government"], ["Primary Care", "Surgical"]),
    ReportRequest(["commercial", "self_pay"], ["Emergency"]),
)


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the warehouse, publish the dashboard datasets and return the headline KPIs."""
    warehouse = Warehouse.at(spark, output_dir)
    refresh(
        warehouse, Sources.from_folder(spark, source_dir), settings, RefreshMode.FULL
    )
    return publish_dashboard(warehouse.store)


def dashboard_filter_requests(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    requests: Sequence[ReportRequest] = STANDARD_REQUESTS,
) -> DataFrame:
    """Build the warehouse, publish filtered reports from its marts for each request and return their digest."""
    warehouse = Warehouse.at(spark, output_dir)
    refresh(
        warehouse, Sources.from_folder(spark, source_dir), settings, RefreshMode.FULL
    )

    def run_request(request_no: int, request: ReportRequest) -> DataFrame:
        reports = publish_filtered_reports(
            warehouse.store, request, f"request_{request_no}"
        )
        return digest(reports).selectExpr(f"{request_no} AS request_no", "*")

    return union_by_name(
        run_concurrently(
            spark, (partial(run_request, *args) for args in enumerate(requests, 1))
        )
    )


def pseudonymous_claims_release(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    secret: str = "release-1",
    min_patients: int = 11,
) -> DataFrame:
    """Publish claim lines for external analysts. `secret` protects the tokens, so override it in production."""
    star = StarSchema.over(spark, source_dir, settings)
    store = TableStore(spark, output_dir)
    claim_lines = release.pseudonymize_claim_lines(
        star.fct_claims, star.dim_patients, secret, min_patients
    )
    release.publish_release(store, claim_lines, min_patients)
    return store.read(release.CLAIMS_RELEASE)


def revenue_trend(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report charges, collections and mean rates for each month."""
    return datasets.revenue_trend(
        StarSchema.over(spark, source_dir, settings).mart_revenue_kpis
    )


def payer_scorecard(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank payers by their mean monthly performance score."""
    return datasets.payer_scorecard(
        StarSchema.over(spark, source_dir, settings).mart_payer_performance
    )


def payer_quadrants(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    payer_categories: Sequence[str] = ("commercial", "government"),
) -> DataFrame:
    """Compare payers in the selected categories with the group's median denial and collection rates."""
    return datasets.payer_quadrants(
        payer_scorecard(spark, source_dir, settings=settings), payer_categories
    )


def denial_trend_by_category(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report denials and appeal results for each category and month."""
    return datasets.denial_trend_by_category(
        StarSchema.over(spark, source_dir, settings).mart_denial_summary
    )


def denials_by_category(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the all-time denial count, denied amount and mean overturn rate for each category."""
    return datasets.denials_by_category(
        denial_trend_by_category(spark, source_dir, settings=settings)
    )


def denials_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the denial count and denied amount for each month."""
    return datasets.denials_by_month(StarSchema.over(spark, source_dir).fct_denials)


def aging_distribution(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the open claim line count and outstanding balance for each aging bucket."""
    return datasets.aging_distribution(
        StarSchema.over(spark, source_dir, settings).fct_aging
    )


def provider_leaderboard(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    specialty_categories: Sequence[str] = (),
) -> DataFrame:
    """Rank providers by their mean monthly health score."""
    revenue_kpis = StarSchema.over(spark, source_dir, settings).mart_revenue_kpis
    return datasets.provider_leaderboard(revenue_kpis, specialty_categories)


def report_filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the specialty and payer categories available as report filters."""
    star = StarSchema.over(spark, source_dir)
    if star.sources.built_models:
        return datasets.get_filter_options_from_marts(
            star.mart_revenue_kpis, star.mart_payer_performance
        )
    return datasets.get_filter_options(
        star.current_lines, star.dim_providers, star.dim_payers
    )
