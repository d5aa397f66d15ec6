"""Denial analytics: Pareto analysis of reasons, spike detection and appeal recovery."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    last,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from remitlake.functions.decimals import percent, total, total_or_zero
from remitlake.models.facts import add_denial_reason
from remitlake.operators.joins import join_on_key, semi_join
from remitlake.operators.stack import union_by_name
from remitlake.sources.schemas import CLAIM_KEY
from remitlake.storage.scratch import materialize

PARETO_THRESHOLD = Decimal("0.8")

BASELINE_WEEKS = 8
SPIKE_FACTOR = 2
SPIKE_MIN_DENIED_LINES = 5
SPIKE_MIN_BASELINE_LINES = 20


def with_claim_payer(denials: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the claim's `payer_id` to each denial, using the minimum because a claim's lines may have different payers."""
    return join_on_key(
        denials,
        lines.groupBy(*CLAIM_KEY).agg(F.min("payer_id").alias("payer_id")),
        CLAIM_KEY,
    )


def compute_reason_pareto(
    denials: DataFrame, lines: DataFrame, denial_codes: DataFrame
) -> DataFrame:
    """Rank each payer's denial reasons by denied amount and flag those that make up the first 80%.

    The windows run after aggregation, on one row per payer and reason code.
    """
    amount = col("denied_amount")
    reason_totals = (
        with_claim_payer(denials, lines)
        .groupBy("payer_id", "denial_reason_code")
        .agg(
            count("*").alias("denial_count"),
            total_or_zero(when(amount > 0, amount)).alias("denied_amount"),
        )
    )
    payer_window = Window.partitionBy("payer_id")
    rank_window = payer_window.orderBy(
        amount.desc(), asc_nulls_last("denial_reason_code")
    )
    running_total = F.sum(amount).over(rank_window)
    payer_total = F.sum(amount).over(payer_window)
    return add_denial_reason(reason_totals, denial_codes).select(
        "payer_id",
        "denial_reason_code",
        "denial_category",
        "denial_count",
        amount,
        row_number().over(rank_window).alias("reason_rank"),
        percent(running_total, payer_total).alias("cumulative_pct"),
        (running_total - amount < payer_total * PARETO_THRESHOLD).alias("is_leading"),
    )


def detect_denial_spikes(claims: DataFrame) -> DataFrame:
    """Compute each payer's weekly denial rate and flag weeks at least double the rate of the previous eight weeks."""
    weekly_counts = (
        claims.dropna(subset=["payer_key", "submission_date"])
        .groupBy("payer_key", trunc("submission_date", "week").alias("week_start"))
        .agg(
            count("*").alias("line_count"),
            count_if("has_denial_history").alias("denied_lines"),
        )
    )
    baseline_window = (
        Window.partitionBy("payer_key")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    baseline_cols = {"baseline_lines": "line_count", "baseline_denied": "denied_lines"}
    with_baseline = weekly_counts.withColumns(
        {
            name: zeroifnull(F.sum(count_col).over(baseline_window))
            for name, count_col in baseline_cols.items()
        }
    )
    # Cast to decimal because the cross-multiplied counts can overflow a long.
    line_count, denied_count = (
        col(name).cast("decimal(16,0)") for name in baseline_cols.values()
    )
    baseline_lines, baseline_denied = (
        col(name).cast("decimal(16,0)") for name in baseline_cols
    )
    has_enough_data = (denied_count >= SPIKE_MIN_DENIED_LINES) & (
        baseline_lines >= SPIKE_MIN_BASELINE_LINES
    )
    return with_baseline.withColumns(
        {
            "denial_pct": percent(denied_count, line_count),
            "baseline_pct": when(
                baseline_lines > 0, percent(baseline_denied, baseline_lines)
            ),
            "is_spike": has_enough_data
            & (
                denied_count * baseline_lines
                >= baseline_denied * line_count * SPIKE_FACTOR
            ),
        }
    )


def compute_appeal_recovery(
    denials: DataFrame, payments: DataFrame, denial_codes: DataFrame
) -> DataFrame:
    """Compare overturned denial amounts with the cash received on or after resolution, per denial category.

    Each payment is attributed to its claim's most recently overturned denial. This as-of join runs
    on one row per claim and day, which bounds the size of each window partition.
    """
    won_appeals = denials.filter("is_appeal_overturned").dropna(
        subset=[*CLAIM_KEY, "appeal_resolution_date"]
    )
    overturned = materialize(
        add_denial_reason(won_appeals, denial_codes).selectExpr(
            *CLAIM_KEY,
            "denial_id",
            "denial_category",
            "denied_amount",
            "appeal_resolution_date AS day"
        )
    )
    claim_payments = semi_join(payments, overturned, CLAIM_KEY).selectExpr(
        *CLAIM_KEY, "payment_date AS day", "paid_amount"
    )
    resolutions = overturned.select(
        *CLAIM_KEY, "day", struct("denial_id", "denial_category").alias("resolved")
    )
    timeline = (
        union_by_name([resolutions, claim_payments.filter(isnotnull("day"))])
        .groupBy(*CLAIM_KEY, "day")
        .agg(
            F.min("resolved").alias("resolved"),
            bool_or(isnull("resolved")).alias("has_payment"),
            total("paid_amount").alias("paid_amount"),
        )
    )
    latest_resolved = last("resolved", ignorenulls=True).over(
        Window.partitionBy(*CLAIM_KEY).orderBy("day")
    )
    attributed_payments = (
        timeline.withColumn("credited", latest_resolved)
        .filter("has_payment AND credited IS NOT NULL")
        .selectExpr(
            "credited.denial_category",
            "credited.denial_id AS paid_denial_id",
            "paid_amount",
        )
    )
    overturned_amount = total_or_zero("denied_amount")
    cash_received = total_or_zero("paid_amount")
    return (
        union_by_name([overturned, attributed_payments])
        .groupBy("denial_category")
        .agg(
            count("denial_id").alias("overturned_count"),
            (count("denial_id") - count_distinct("paid_denial_id")).alias(
                "unpaid_count"
            ),
            overturned_amount.alias("overturned_amount"),
            cash_received.alias("cash_received"),
            percent(cash_received, overturned_amount).alias("recovery_pct"),
        )
    )
