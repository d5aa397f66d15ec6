"""Jobs that build a single model directly from a directory of Parquet sources.

Each job publishes its model under `output_dir`, or to scratch storage if none is given, and returns the
published rows without their run metadata columns.
"""

from pyspark.sql import DataFrame, SparkSession

from remitlake.models import aging, facts, marts, staging, tables
from remitlake.models.star import StarSchema
from remitlake.models.warehouse import BuildRun, Warehouse
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.storage.scratch import materialize
from remitlake.storage.store import Table

# Default site settings for the `aging_custom_buckets` and `denial_category_rules` jobs.
LONG_TAIL_AGING = Settings(aging_thresholds=(15, 45, 90, 180, 365))
LOCAL_DENIAL_CATEGORIES = Settings(
    denial_category_overrides={"999": "Custom Category", "45": "Fee Schedule"}
)


def stg_claims(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean and cast raw claim lines, producing one row per input row."""
    return _build_staging_view(
        StarSchema.over(spark, source_dir), output_dir, staging.STG_CLAIMS
    )


def stg_denials(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean raw denials and derive their appeal flags, producing one row per input row."""
    return _build_staging_view(
        StarSchema.over(spark, source_dir), output_dir, staging.STG_DENIALS
    )


def stg_payments(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean raw remittance entries and add the total expected collection from payer and patient."""
    return _build_staging_view(
        StarSchema.over(spark, source_dir), output_dir, staging.STG_PAYMENTS
    )


def stg_providers(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean provider master records from all loads, retaining tax ids."""
    return _build_staging_view(
        StarSchema.over(spark, source_dir), output_dir, staging.STG_PROVIDERS
    )


def stg_patients(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean patient master records from all loads and add age group and coverage status."""
    return _build_staging_view(
        StarSchema.over(spark, source_dir, settings), output_dir, staging.STG_PATIENTS
    )


def dim_providers(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the provider dimension, with specialty categories."""
    return _table(
        StarSchema.over(spark, source_dir),
        output_dir,
        tables.DIM_PROVIDERS,
        staging.STG_PROVIDERS,
    )


def dim_payers(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the payer dimension, with contract status and reimbursement tiers."""
    return _table(
        StarSchema.over(spark, source_dir, settings),
        output_dir,
        tables.DIM_PAYERS,
        staging.STG_PAYERS,
    )


def dim_patients(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the patient dimension, with age groups and coverage measures."""
    return _table(
        StarSchema.over(spark, source_dir, settings),
        output_dir,
        tables.DIM_PATIENTS,
        staging.STG_PATIENTS,
    )


def dim_procedures(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the procedure dimension, with cost and complexity tiers."""
    return _table(
        StarSchema.over(spark, source_dir),
        output_dir,
        tables.DIM_PROCEDURES,
        staging.STG_PROCEDURES,
    )


def fct_claims(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the claim-line fact: payments, denials, balance, rates and timing of each line."""
    return _table(
        StarSchema.over(spark, source_dir, settings), output_dir, tables.FCT_CLAIMS
    )


def fct_denials(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the denial fact: reason, appeal timing and impact of each denial."""
    return _table(
        StarSchema.over(spark, source_dir, settings), output_dir, tables.FCT_DENIALS
    )


def fct_payments(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the payment fact: rates, variance from the contracted rate, days to payment and classification."""
    return _table(StarSchema.over(spark, source_dir), output_dir, tables.FCT_PAYMENTS)


def fct_aging(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Snapshot the open receivables, with aging buckets and collection risk."""
    return _table(
        StarSchema.over(spark, source_dir, settings), output_dir, tables.FCT_AGING
    )


def mart_denial_summary(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate denials and appeals by payer, category and month."""
    return _table(
        StarSchema.over(spark, source_dir, settings),
        output_dir,
        tables.MART_DENIAL_SUMMARY,
    )


def mart_payer_performance(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each payer per service month on collection rate, denial rate and payment speed."""
    return _table(
        StarSchema.over(spark, source_dir, settings),
        output_dir,
        tables.MART_PAYER_PERFORMANCE,
    )


def mart_revenue_kpis(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each provider's monthly revenue KPIs, receivables and health score."""
    star = StarSchema.over(spark, source_dir, settings)
    # Materialize the claim fact once, since both the KPIs and the receivables read it.
    lines = materialize(star.fct_claims.select(*marts.REVENUE_KPI_INPUTS))
    receivables = aging.get_open_lines(lines, settings.aging, settings.as_of)
    star.use(
        tables.MART_REVENUE_KPIS.name,
        marts.build_revenue_kpis(lines, receivables, star.dim_providers),
    )
    return _table(star, output_dir, tables.MART_REVENUE_KPIS)


def provider_ar_summary(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate outstanding balance by provider, with one column per aging bucket."""
    return aging.aggregate_receivables_by_provider(
        StarSchema.over(spark, source_dir, settings).fct_aging
    )


def aging_custom_buckets(
    spark: SparkSession, source_dir: str, *, settings: Settings = LONG_TAIL_AGING
) -> DataFrame:
    """Aggregate open receivables by payer, aging bucket and risk level using site-specific thresholds."""
    return aging.aggregate_receivables_by_payer(
        StarSchema.over(spark, source_dir, settings).fct_aging
    )


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate payments by payer, month and payment method."""
    return marts.aggregate_payments_by_method(
        StarSchema.over(spark, source_dir).fct_payments
    )


def denial_category_rules(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: Settings = LOCAL_DENIAL_CATEGORIES
) -> DataFrame:
    """Categorize staged denials using the built-in reason rules. Site-specific overrides take precedence."""
    denials = StarSchema.over(spark, source_dir, settings).stg_denials
    return facts.categorize_by_rules(denials, settings.denial_category_overrides)


def _build_staging_view(
    star: StarSchema, output_dir: str | None, model: staging.StagingModel
) -> DataFrame:
    warehouse = Warehouse.at(star.sources.spark, output_dir)
    warehouse.publish_views(star, [model])
    return warehouse.model(model.name)


def _table(
    star: StarSchema, output_dir: str | None, table: Table, *views: staging.StagingModel
) -> DataFrame:
    warehouse = Warehouse.at(star.sources.spark, output_dir)
    warehouse.publish_views(star, views)
    BuildRun(warehouse, star).replace(table)
    return warehouse.model(table.name)
