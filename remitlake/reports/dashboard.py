"""Publish the dashboard datasets from a built warehouse."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from remitlake.models.tables import (
    FCT_AGING,
    MART_DENIAL_SUMMARY,
    MART_PAYER_PERFORMANCE,
    MART_REVENUE_KPIS,
)
from remitlake.operators.stack import union_by_name
from remitlake.reports import datasets
from remitlake.storage.store import Table, TableStore

REVENUE_TREND = Table("reports", "revenue_trend")
PAYER_SCORECARD = Table("reports", "payer_scorecard")
DENIAL_TREND = Table("reports", "denial_trend_by_category")
AGING_DISTRIBUTION = Table("reports", "aging_distribution")
PROVIDER_LEADERBOARD = Table("reports", "provider_leaderboard")

# Columns selected from each report for the combined digest table.
_DIGEST_PROJECTIONS = {
    "payer_quadrants": """payer_name AS label, payer_category AS category, total_billed AS amount,
        rank_from_worst AS report_rank, performance_score AS score, score_band AS band,
        median_denial_rate, median_collection_rate""",
    "provider_leaderboard": """provider_name AS label, specialty_category AS category, gross_charges AS amount,
        score_rank AS report_rank, health_score AS score, health_band AS band""",
    "denials_by_category": "denial_category AS label, denied_amount AS amount, amount_rank AS report_rank",
    "denials_by_month": "month AS label, denied_amount AS amount",
    "report_filter_options": "option_value AS label, filter_name AS category, sort_order AS report_rank",
}


class ReportRequest(NamedTuple):
    """User-selected report filters. An empty selection applies no filter."""

    payer_categories: Sequence[str] = ()
    specialty_categories: Sequence[str] = ()


def publish_dashboard(store: TableStore) -> DataFrame:
    """Atomically publish the five datasets, all from the same build, and return the headline KPIs."""
    revenue, payers, denials, aging = store.read_together(
        MART_REVENUE_KPIS, MART_PAYER_PERFORMANCE, MART_DENIAL_SUMMARY, FCT_AGING
    )
    store.replace(
        {
            REVENUE_TREND: datasets.revenue_trend(revenue),
            PAYER_SCORECARD: datasets.payer_scorecard(payers),
            DENIAL_TREND: datasets.denial_trend_by_category(denials),
            AGING_DISTRIBUTION: datasets.aging_distribution(aging),
            PROVIDER_LEADERBOARD: datasets.provider_leaderboard(revenue),
        }
    )
    return datasets.compute_headline_kpis(
        *store.read_together(REVENUE_TREND, AGING_DISTRIBUTION)
    )


def publish_filtered_reports(
    store: TableStore, request: ReportRequest, layer: str = "request"
) -> dict[str, DataFrame]:
    """Publish a request's five reports to `layer` and return them. Reads only the latest marts, never raw data."""
    revenue, payers, denials = store.read_together(
        MART_REVENUE_KPIS, MART_PAYER_PERFORMANCE, MART_DENIAL_SUMMARY
    )
    reports = {
        "payer_quadrants": datasets.payer_quadrants(
            datasets.payer_scorecard(payers), request.payer_categories
        ),
        "provider_leaderboard": datasets.provider_leaderboard(
            revenue, request.specialty_categories
        ),
        "denials_by_category": datasets.denials_by_category(
            datasets.denial_trend_by_category(denials)
        ),
        "denials_by_month": datasets.get_monthly_denials_from_mart(denials),
        "report_filter_options": datasets.get_filter_options_from_marts(
            revenue, payers
        ),
    }
    report_tables = {Table(layer, name): df for name, df in reports.items()}
    store.replace(report_tables)
    return dict(zip(reports, store.read_together(*report_tables), strict=True))


def digest(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the main columns of a request's reports into a single DataFrame."""
    return union_by_name(
        reports[name].selectExpr(f"'{name}' AS report_name", *projection.split(","))
        for name, projection in _DIGEST_PROJECTIONS.items()
    )
