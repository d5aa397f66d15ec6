"""Monthly marts built from the fact tables. A null key or month forms its own group.

Large groups are partially aggregated on the map side, and distinct counts are shuffled by the counted id,
so a skewed payer or provider is spread across all tasks. Scores are computed from the rounded rates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    sort_array,
    when,
    zeroifnull,
)

from remitlake.functions.dates import month_start
from remitlake.functions.decimals import (
    mean,
    percent,
    ratio,
    round_decimal,
    total,
    weighted_score,
)
from remitlake.functions.keys import surrogate_key
from remitlake.functions.labels import UpperBoundTiers
from remitlake.models.aging import aggregate_receivables_by_provider
from remitlake.models.facts import LINE_DATE_COLUMNS
from remitlake.operators.distinct_counts import Aggregation, in_one_pass
from remitlake.operators.joins import join_on_key
from remitlake.sources.schemas import LINE_KEY

CLEAN_CLAIM_DAYS = 30

# Payment speed points, each mapped to its upper bound on average days to first payment.
PAYER_SPEED_POINTS = UpperBoundTiers({100: 30, 75: 60, 50: 90}, otherwise=25)
PROVIDER_SPEED_POINTS = UpperBoundTiers({100: 25, 80: 40, 60: 60, 40: 90}, otherwise=20)

_TIER_COUNTS = {
    "critical": "critical_denials",
    "high": "high_impact_denials",
    "medium": "medium_impact_denials",
    "low": "low_impact_denials",
}
_PAYER_ATTRIBUTES = (
    "payer_name",
    "plan_type",
    "payer_category",
    "contracted_rate_pct",
    "reimbursement_tier",
    "is_government_payer",
)
_PAYER_TOTALS = {
    "total_billed": "billed_amount",
    "total_paid": "paid_amount",
    "total_allowed": "allowed_amount",
    "total_adjustments": "adjustment_amount",
    "total_denied": "denied_amount",
    "total_patient_responsibility": "patient_responsibility",
    "total_outstanding": "outstanding_balance",
}
_PROVIDER_ATTRIBUTES = (
    "provider_name",
    "specialty",
    "specialty_category",
    "practice_name",
)
_PROVIDER_TOTALS = {
    "gross_charges": "billed_amount",
    "net_collections": "paid_amount",
    "total_allowed": "allowed_amount",
    "contractual_adjustments": "adjustment_amount",
    "denial_write_offs": "denied_amount",
    "patient_revenue": "patient_responsibility",
}

# Claim fact columns that `build_revenue_kpis` reads, directly or through the aging snapshot.
REVENUE_KPI_INPUTS = (
    *LINE_KEY,
    *LINE_DATE_COLUMNS,
    *_PROVIDER_TOTALS.values(),
    "provider_key",
    "claim_status",
    "is_paid",
    "is_denied",
    "denial_count",
    "days_to_first_payment",
    "outstanding_balance",
)


def build_denial_summary(denials: DataFrame) -> DataFrame:
    """Aggregate denials and appeals by payer, denial category and month."""
    grain = ("payer_key", "denial_category", "denial_month")
    total_denied = total("denied_amount")
    total_billed = total("billed_amount")
    appeal_count = count_if("is_appealed")
    overturned_count = count_if("is_appeal_overturned")
    recovered_amount = when(
        col("is_appeal_overturned"), col("denied_amount")
    ).otherwise(0)
    # The collected set is bounded by the number of distinct reason codes, regardless of denial volume.
    reason_codes = sort_array(collect_set("denial_reason_code"))
    summary = (
        denials.withColumn("denial_month", month_start("denial_date"))
        .groupBy(*grain)
        .agg(
            count("*").alias("total_denials"),
            count_distinct("claim_id").alias("unique_claims_denied"),
            total_denied.alias("total_denied_amount"),
            mean("denied_amount", 2).alias("avg_denied_amount"),
            F.max("denied_amount").alias("max_denied_amount"),
            total_billed.alias("total_billed_amount"),
            percent(total_denied, total_billed).alias("denial_rate_pct"),
            appeal_count.alias("appeals_submitted"),
            overturned_count.alias("appeals_overturned"),
            percent(overturned_count, appeal_count).alias("appeal_overturn_rate_pct"),
            total(recovered_amount).alias("recovered_through_appeals"),
            mean("days_submission_to_denial").alias("avg_days_to_denial"),
            mean("days_denial_to_appeal").alias("avg_days_to_appeal"),
            mean("days_appeal_to_resolution").alias("avg_days_to_resolution"),
            *(
                count_if(col("denial_impact_tier") == tier).alias(name)
                for tier, name in _TIER_COUNTS.items()
            ),
            when(size(reason_codes) > 0, array_join(reason_codes, ", ")).alias(
                "denial_reason_codes_list"
            ),
        )
    )
    return summary.select(surrogate_key(*grain).alias("denial_summary_key"), "*")


def build_payer_performance(
    claims: DataFrame, payers: DataFrame, aggregate: Aggregation = in_one_pass
) -> DataFrame:
    """Aggregate collections, denials and payment speed by payer and service month, with a weighted score."""
    grain = ("payer_key", "service_month")
    monthly_metrics = aggregate(
        claims.withColumn("service_month", month_start("service_date")),
        grain,
        {"total_claims": "claim_id", "total_claim_lines": "claim_line_id"},
        *(total(amount).alias(name) for name, amount in _PAYER_TOTALS.items()),
        count_if("is_denied").alias("denied_claims"),
        count_if("has_denial_history").alias("claims_with_denials"),
        count_if("is_paid").alias("paid_claims"),
        count_if("is_pending").alias("pending_claims"),
        mean("days_to_first_payment").alias("avg_days_to_payment"),
        mean("days_service_to_submission").alias("avg_days_to_submit"),
    )
    collection_rate = percent("total_paid", "total_billed")
    denial_rate = percent("denied_claims", "total_claims")
    contracted_rate = col("contracted_rate_pct")
    variance = when(contracted_rate > 0, collection_rate - contracted_rate)
    speed_points = PAYER_SPEED_POINTS.of(col("avg_days_to_payment"))
    score = weighted_score(
        [("0.4", collection_rate), ("0.3", 100 - denial_rate), ("0.3", speed_points)]
    )
    return join_on_key(
        monthly_metrics, payers.select("payer_key", *_PAYER_ATTRIBUTES), ["payer_key"]
    ).select(
        surrogate_key(*grain).alias("payer_performance_key"),
        *grain,
        *_PAYER_ATTRIBUTES,
        "total_claims",
        "total_claim_lines",
        *_PAYER_TOTALS,
        collection_rate.alias("collection_rate_pct"),
        round_decimal(variance).alias("contract_performance_variance_pct"),
        "denied_claims",
        "claims_with_denials",
        denial_rate.alias("denial_rate_pct"),
        "avg_days_to_payment",
        "avg_days_to_submit",
        "paid_claims",
        "pending_claims",
        score.alias("payer_performance_score"),
    )


def build_revenue_kpis(
    claims: DataFrame,
    aging: DataFrame,
    providers: DataFrame,
    aggregate: Aggregation = in_one_pass,
) -> DataFrame:
    """Compute revenue KPIs and a health score by provider and service month.

    The receivables columns come from the current snapshot and repeat in every month, so they must not be
    summed across months.
    """
    grain = ("provider_key", "revenue_month")
    is_first_pass = col("is_paid") & (col("denial_count") == 0)
    monthly_metrics = aggregate(
        claims.withColumn("revenue_month", month_start("service_date")),
        grain,
        {"claim_volume": "claim_id", "line_item_volume": "claim_line_id"},
        *(total(amount).alias(name) for name, amount in _PROVIDER_TOTALS.items()),
        count_if("is_denied").alias("denied_lines"),
        count_if(is_first_pass).alias("first_pass_lines"),
        count_if(
            is_first_pass & (col("days_to_first_payment") <= CLEAN_CLAIM_DAYS)
        ).alias("clean_lines"),
        mean("days_to_first_payment").alias("avg_days_in_ar"),
    )
    rates = {
        "gross_collection_rate": percent("net_collections", "gross_charges"),
        "net_collection_rate": percent("net_collections", "total_allowed"),
        "avg_revenue_per_claim": ratio("net_collections", "claim_volume"),
        "denial_rate": percent("denied_lines", "claim_volume"),
        "first_pass_resolution_rate": percent("first_pass_lines", "claim_volume"),
        "clean_claim_rate": percent("clean_lines", "claim_volume"),
    }
    health_score = weighted_score(
        [
            ("0.25", rates["net_collection_rate"]),
            ("0.25", rates["first_pass_resolution_rate"]),
            ("0.20", 100 - rates["denial_rate"]),
            ("0.15", rates["clean_claim_rate"]),
            ("0.15", PROVIDER_SPEED_POINTS.of(col("avg_days_in_ar"))),
        ]
    )
    receivables = aggregate_receivables_by_provider(aging)
    enriched = join_on_key(
        monthly_metrics,
        providers.select("provider_key", *_PROVIDER_ATTRIBUTES),
        ["provider_key"],
    )
    return join_on_key(enriched, receivables, ["provider_key"]).select(
        surrogate_key(*grain).alias("revenue_kpi_key"),
        "revenue_month",
        "provider_key",
        *_PROVIDER_ATTRIBUTES,
        *_PROVIDER_TOTALS,
        "claim_volume",
        "line_item_volume",
        *(rate.alias(name) for name, rate in rates.items()),
        "avg_days_in_ar",
        *(
            zeroifnull(name).alias(name)
            for name in receivables.columns
            if name != "provider_key"
        ),
        health_score.alias("revenue_health_score"),
    )


def aggregate_payments_by_method(payments: DataFrame) -> DataFrame:
    """Aggregate payment fact row counts and paid amounts by payer, payment month and method."""
    return payments.groupBy(
        "payer_key",
        month_start("payment_date").alias("payment_month"),
        "payment_method",
    ).agg(count("*").alias("payment_count"), total("paid_amount").alias("method_total"))
