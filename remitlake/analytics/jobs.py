"""Analytics jobs that run directly on a directory of Parquet sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitlake.analytics import (
    accounting,
    claims,
    denials,
    estimates,
    mix,
    payments,
    providers,
    receivables,
)
from remitlake.models.star import StarSchema
from remitlake.operators.latest import latest_loads
from remitlake.operators.skew import find_hot_groups
from remitlake.operators.stack import union_by_name
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources.schemas import DENIAL_KEY, LINE_KEY, PAYMENT_KEY

# Per source: the key columns, the date column that determines the ledger month, and the amount column.
_RESTATEMENT_COLUMNS = {
    "claims": (LINE_KEY, "service_date", "billed_amount"),
    "payments": (PAYMENT_KEY, "payment_date", "paid_amount"),
    "denials": (DENIAL_KEY, "denial_date", "denied_amount"),
}


def ar_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the monthly accounts receivable (AR) rollforward for each payer."""
    star = StarSchema.over(spark, source_dir)
    return receivables.build_ar_rollforward(star.current_lines, star.current_payments)


def days_in_ar_trend(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute days in AR (the unpaid balance expressed in days of charges) per payer and month."""
    return receivables.compute_days_in_ar(
        ar_rollforward(spark, source_dir), settings.as_of
    )


def ar_reserve_estimate(
    spark: SparkSession,
    source_dir: str,
    *,
    past_day: date = date(2024, 6, 30),
    present_day: date = date(2025, 6, 30),
    min_lines: int = 30,
) -> DataFrame:
    """Estimate expected cash and the reserve for open receivables from historical recovery rates."""
    star = StarSchema.over(spark, source_dir)
    staged_tables = star.stg_claims, star.stg_payments
    return accounting.estimate_ar_reserve(
        *staged_tables, star.settings.aging, past_day, present_day, min_lines
    )


def closed_month_restatement(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    closing_day: int = 10,
) -> DataFrame:
    """Break down the changes to each closed month's charges, payments and denials since its close."""
    star = StarSchema.over(spark, source_dir, settings)

    def compute_source_restatements(source: str) -> DataFrame:
        restatements = accounting.compute_monthly_restatements(
            star.model(f"stg_{source}"),
            *_RESTATEMENT_COLUMNS[source],
            closing_day,
            settings.as_of,
        )
        return restatements.selectExpr(f"'{source}' AS source_name", "*")

    return union_by_name(map(compute_source_restatements, _RESTATEMENT_COLUMNS))


def payment_survival_curve(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the probability, per payer, that a line is still unpaid after a given number of days."""
    return receivables.compute_unpaid_survival_curve(
        StarSchema.over(spark, source_dir, settings).fct_claims
    )


def credit_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """List claims whose payments and write-offs exceed the billed amount and may require a refund."""
    star = StarSchema.over(spark, source_dir)
    return payments.find_credit_balances(star.current_lines, star.current_payments)


def collection_lag_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a lag triangle of collections by service month and months since service."""
    star = StarSchema.over(spark, source_dir)
    return receivables.build_lag_triangle(star.current_lines, star.current_payments)


def collections_worklist(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    lines_per_payer: int = 100,
) -> DataFrame:
    """List each payer's highest-priority open lines for the collections team."""
    return receivables.build_collections_worklist(
        StarSchema.over(spark, source_dir, settings).fct_aging, lines_per_payer
    )


def contract_underpayments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find claims where the payer allowed less than the contracted amount."""
    star = StarSchema.over(spark, source_dir)
    return payments.find_underpayments(
        star.current_lines, star.current_payments, star.sources.read("payer_contracts")
    )


def line_payment_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each claim's payments to its lines so that line amounts are additive."""
    star = StarSchema.over(spark, source_dir)
    return payments.allocate_to_lines(star.fct_claims, hot_claims=star.hot_claims)


def remittance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total each check or transfer and count its unmatched, unbalanced and duplicate entries."""
    star = StarSchema.over(spark, source_dir)
    return payments.reconcile_transfers(star.current_payments, star.stg_claims)


def procedure_yield(
    spark: SparkSession, source_dir: str, *, rate_places: int = 1
) -> DataFrame:
    """Compare each procedure's charges and collections with its fee schedule and relative value units (RVUs)."""
    star = StarSchema.over(spark, source_dir)
    return mix.compute_procedure_yield(
        star.fct_claims, star.dim_procedures, rate_places
    )


def revenue_mix_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break revenue down by age group, payer category and specialty category, with all subtotals."""
    star = StarSchema.over(spark, source_dir)
    lines = star.with_dimensions(
        star.current_lines, "patient_id", "provider_id", "payer_id"
    )
    return mix.build_mix_cube(lines, star.current_payments)


def provider_peer_ranking(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Benchmark each provider's monthly health score against its peers and its previous month."""
    return providers.rank_providers_against_peers(
        StarSchema.over(spark, source_dir, settings).mart_revenue_kpis
    )


def provider_billing_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group providers that share an NPI or tax id, and total each group's charges."""
    star = StarSchema.over(spark, source_dir)
    return providers.build_billing_groups(
        latest_loads(star.stg_providers, ["provider_id"]), star.current_lines
    )


def denial_reason_pareto(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each payer's denial reasons by denied amount and flag those that make up the first 80%."""
    star = StarSchema.over(spark, source_dir, settings)
    return denials.compute_reason_pareto(
        star.current_denials, star.lines_with_denials, star.denial_codes
    )


def denial_spike_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag weeks in which a payer's denial rate spikes above its trailing baseline."""
    return denials.detect_denial_spikes(StarSchema.over(spark, source_dir).fct_claims)


def appeal_cash_recovery(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare denied amounts overturned on appeal with the cash subsequently received."""
    star = StarSchema.over(spark, source_dir, settings)
    return denials.compute_appeal_recovery(
        star.current_denials, star.current_payments, star.denial_codes
    )


def duplicate_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find services billed again under a new claim id."""
    star = StarSchema.over(spark, source_dir)
    hot_services = find_hot_groups(
        star.stg_claims.dropna(subset=claims.SERVICE_KEY), claims.SERVICE_KEY
    )
    return claims.find_repeat_claims(
        star.current_lines, star.current_denials, hot_services=hot_services
    )


def coverage_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List lines that fall outside the patient's coverage or were billed to the wrong payer."""
    star = StarSchema.over(spark, source_dir)
    return claims.find_uncovered_lines(star.current_lines, star.dim_patients)


def charge_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List lines whose billed amount is a high outlier for their procedure."""
    return claims.find_charge_outliers(StarSchema.over(spark, source_dir).current_lines)


def patient_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group each patient's services into episodes of care."""
    return claims.build_care_episodes(StarSchema.over(spark, source_dir).current_lines)


def approx_patient_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct patients billed, by payer and month."""
    return estimates.estimate_distinct_patients(
        StarSchema.over(spark, source_dir).stg_claims
    )


def approx_payment_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of days to payment, by payer and quarter."""
    return estimates.estimate_payment_lag_quantiles(
        StarSchema.over(spark, source_dir).fct_payments
    )


def approx_denial_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the most frequent combinations of procedure and denial reason."""
    return estimates.find_denial_hotspots(
        StarSchema.over(spark, source_dir).fct_denials
    )
