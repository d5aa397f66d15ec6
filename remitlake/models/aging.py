"""Accounts receivable (AR) aging snapshot and its aggregates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, least, lit, when

from remitlake.functions.aging import AgingPolicy, is_open_status
from remitlake.functions.dates import days_between
from remitlake.functions.decimals import mean, percent, total, total_or_zero
from remitlake.models.facts import DIMENSION_KEYS, LINE_DATE_COLUMNS
from remitlake.sources.schemas import LINE_KEY

# Named after the default thresholds. With custom thresholds, the first four columns hold buckets 1 to 4
# and the last column holds all remaining buckets.
AR_BUCKET_COLUMNS = ("ar_0_30", "ar_31_60", "ar_61_90", "ar_91_120", "ar_120_plus")


def get_open_lines(claims: DataFrame, policy: AgingPolicy, as_of: date) -> DataFrame:
    """Return claim lines that are neither paid nor denied and have a positive balance, with aging and risk columns."""
    balance = col("outstanding_balance")
    days_outstanding = days_between("submission_date", lit(as_of))
    return claims.filter(
        is_open_status(col("claim_status")) & (balance > 0)
    ).withColumns(
        {
            "days_outstanding": days_outstanding,
            "aging_bucket": policy.bucket(days_outstanding),
            "aging_bucket_sort": policy.bucket_number(days_outstanding),
            "is_at_risk": policy.is_at_risk(days_outstanding),
            "collection_risk_level": policy.risk_level(days_outstanding, balance),
        }
    )


def build_aging_fact(claims: DataFrame, policy: AgingPolicy, as_of: date) -> DataFrame:
    """Build the aging fact, a snapshot of open receivables."""
    amount_columns = ("billed_amount", "paid_amount", "outstanding_balance")
    aging_key = col("claim_key").alias("aging_key")
    lines = claims.select(
        aging_key,
        *LINE_KEY,
        *DIMENSION_KEYS,
        *LINE_DATE_COLUMNS,
        *amount_columns,
        "claim_status",
    )
    return get_open_lines(lines, policy, as_of).drop("claim_status")


def aggregate_receivables_by_payer(aging: DataFrame) -> DataFrame:
    """Aggregate line counts and outstanding balance by payer, aging bucket and risk level."""
    return aging.groupBy(
        "payer_key", "aging_bucket", "aging_bucket_sort", "collection_risk_level"
    ).agg(
        count("*").alias("line_count"),
        count_if("is_at_risk").alias("at_risk_lines"),
        total("outstanding_balance").alias("balance"),
    )


def aggregate_receivables_by_provider(aging: DataFrame) -> DataFrame:
    """Aggregate outstanding balance by provider, pivoted into one column per aging bucket."""
    balance = col("outstanding_balance")
    capped_bucket = least("aging_bucket_sort", lit(len(AR_BUCKET_COLUMNS)))
    bucket_totals = (
        total_or_zero(when(capped_bucket == number, balance)).alias(name)
        for number, name in enumerate(AR_BUCKET_COLUMNS, 1)
    )
    summary = aging.groupBy("provider_key").agg(
        total(balance).alias("total_ar_balance"),
        *bucket_totals,
        count_if("is_at_risk").alias("at_risk_claims"),
        mean("days_outstanding").alias("avg_days_outstanding"),
    )
    return summary.withColumn(
        "ar_over_90_pct",
        percent(col("ar_91_120") + col("ar_120_plus"), "total_ar_balance"),
    )
