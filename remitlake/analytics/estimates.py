"""Distinct counts, quantiles and frequent pairs computed from mergeable sketches and counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    trunc,
)

from remitlake.functions.dates import month_start

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_LOG2_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# A hotspot is a pair that appears in at least 1 / HOTSPOT_SUPPORT_DENOMINATOR of the denial rows.
HOTSPOT_SUPPORT_DENOMINATOR = 1000


def estimate_distinct_patients(staged_claims: DataFrame) -> DataFrame:
    """Estimate distinct patients per payer and service month, with subtotals and a grand total.

    HyperLogLog sketches are built once at the finest grain and merged to produce the totals.
    """
    sketches = (
        staged_claims.dropna(subset=["patient_id", "payer_id", "service_date"])
        .groupBy("payer_id", month_start("service_date").alias("service_month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("patient_id", SKETCH_LOG2_SIZE).alias("patients"),
        )
    )
    return sketches.cube("payer_id", "service_month").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"),
    )


def estimate_payment_lag_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 days to payment per payer and quarter."""
    lag_quantiles = percentile_approx(
        "days_to_payment", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        payments.filter(isnotnull("days_to_payment"))
        .groupBy("payer_key", trunc("payment_date", "quarter").alias("payment_quarter"))
        .agg(
            count("*").alias("payment_count"),
            *(lag_quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def find_denial_hotspots(denials: DataFrame) -> DataFrame:
    """Return the (procedure, reason) pairs that appear in at least 0.1% of the denial fact rows.

    Both columns are low-cardinality codes, so exact counts per pair take no more space than a sketch.
    """
    pair_cols = ["procedure_key", "denial_reason_code"]
    counts = (
        denials.dropna(subset=pair_cols)
        .groupBy(*pair_cols)
        .agg(count("*").alias("denial_estimate"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("denial_estimate")).scalar()
    )
    return with_total.filter(
        col("denial_estimate") * HOTSPOT_SUPPORT_DENOMINATOR >= col("total_rows")
    )
