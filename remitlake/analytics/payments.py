"""Payment analytics: underpayments, credit balances, line allocation and remittance reconciliation."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from remitlake.functions.decimals import (
    CENT,
    round_or_zero,
    prorate,
    round_decimal,
    total,
    total_or_zero,
)
from remitlake.operators.joins import join_on_key
from remitlake.operators.key_set import KeySet
from remitlake.operators.stack import union_by_name
from remitlake.operators.walk import add_window_columns
from remitlake.sources.schemas import CLAIM_KEY, LINE_KEY

CREDIT_ROUNDING_TOLERANCE = Decimal("0.02")
MINIMUM_SHORTFALL = Decimal("1.00")


def find_underpayments(
    lines: DataFrame, payments: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return claims whose allowed amount is at least a dollar below the contracted amount on the service date.

    When contract terms overlap, the latest effective date takes precedence, then the higher rate. Each
    payer has few terms, so they are collected into one sorted array to avoid a range join and row fan-out.
    """
    key_cols = (*CLAIM_KEY, "payer_id")
    claims = (
        union_by_name(
            [
                lines.select(*key_cols, "service_date", "billed_amount"),
                payments.select(*key_cols, "allowed_amount"),
            ]
        )
        .groupBy(*key_cols)
        .agg(
            F.min("service_date").alias("service_date"),
            total("billed_amount").alias("billed_amount"),
            total("allowed_amount").alias("allowed_amount"),
        )
        .dropna()
    )
    sortable_term = struct("effective_date", "contract_rate_pct", "termination_date")
    payer_terms = (
        contracts.dropna(subset=["effective_date", "contract_rate_pct"])
        .groupBy("payer_id")
        .agg(sort_array(collect_set(sortable_term), asc=False).alias("terms"))
    )
    service_date = col("service_date")
    active_terms = F.filter(
        "terms",
        lambda term: service_date.between(
            term["effective_date"], coalesce(term["termination_date"], service_date)
        ),
    )
    expected_amount = round_decimal(
        col("billed_amount") * col("contract_rate_pct") * CENT
    )
    return (
        join_on_key(claims, payer_terms, ["payer_id"], "inner")
        .select("*", inline(F.slice(active_terms, 1, 1)))
        .select(
            *key_cols,
            service_date,
            "billed_amount",
            "contract_rate_pct",
            expected_amount.alias("expected_amount"),
            "allowed_amount",
            round_decimal(expected_amount - col("allowed_amount")).alias("shortfall"),
        )
        .filter(col("shortfall") >= MINIMUM_SHORTFALL)
    )


def find_credit_balances(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return claims whose payments plus adjustments exceed their total charges.

    `refund_due` is the amount by which payments alone exceed charges; any remainder suggests an incorrect adjustment.
    Two flags mark unreliable credits: `is_rounding` (a few cents) and `has_unknown_charge` (a line with a null charge).
    """
    billed = total("billed_amount")
    paid = total_or_zero("paid_amount")
    adjusted = total_or_zero("adjustment_amount")
    payment_entries = payments.select(
        *CLAIM_KEY,
        "payment_date",
        "paid_amount",
        "adjustment_amount",
        lit(1).alias("entry"),
    )
    return (
        union_by_name([lines.select(*CLAIM_KEY, "billed_amount"), payment_entries])
        .groupBy(*CLAIM_KEY)
        .agg(
            billed.alias("billed_amount"),
            paid.alias("paid_amount"),
            adjusted.alias("adjustment_amount"),
            round_decimal(paid + adjusted - billed).alias("credit_amount"),
            round_decimal(greatest(paid - billed, lit(0))).alias("refund_due"),
            count("entry").alias("payment_count"),
            F.max("payment_date").alias("last_payment_date"),
            (paid + adjusted - billed <= CREDIT_ROUNDING_TOLERANCE).alias(
                "is_rounding"
            ),
            bool_or(isnull("entry") & isnull("billed_amount")).alias(
                "has_unknown_charge"
            ),
        )
        .filter("credit_amount > 0 AND payment_count > 0")
    )


def allocate_to_lines(claims: DataFrame, *, hot_claims: KeySet | None) -> DataFrame:
    """Allocate each claim's paid total to its lines pro rata by positive charges, or evenly if there are none.

    Each allocation is the difference between two rounded cumulative shares, so the allocations sum
    exactly to the claim total.
    """
    billed = col("billed_amount")
    lines = claims.select(
        *LINE_KEY,
        billed,
        col("paid_amount").alias("claim_paid"),
        greatest(billed, lit(0)).alias("charge"),
        lit(1).alias("line"),
    )
    line_weight, cumulative_weight, total_weight = (
        when(col("charge_total") > 0, col(f"charge{suffix}")).otherwise(
            col(f"line{suffix}")
        )
        for suffix in ("", "_so_far", "_total")
    )
    paid = col("claim_paid")
    allocated = round_decimal(
        prorate(paid, cumulative_weight, total_weight)
        - prorate(paid, cumulative_weight - line_weight, total_weight)
    )
    return (
        add_window_columns(
            lines, CLAIM_KEY, ["claim_line_id"], hot=hot_claims, sums=["charge", "line"]
        )
        .select(*LINE_KEY, billed, paid, allocated.alias("allocated_paid"))
        .withColumn("line_balance", round_decimal(billed - col("allocated_paid")))
    )


def reconcile_transfers(payments: DataFrame, staged_claims: DataFrame) -> DataFrame:
    """Total each check or transfer and count its unmatched, unbalanced and duplicate entries."""
    known_claims = (
        staged_claims.select(*CLAIM_KEY).distinct().withColumn("claim_found", lit(True))
    )
    imbalance = (
        round_or_zero("paid_amount")
        + round_or_zero("patient_responsibility")
        - round_or_zero("allowed_amount")
    )
    posting_key_sql = "claim_id, payment_date, paid_amount"
    return (
        join_on_key(payments, known_claims, CLAIM_KEY)
        .groupBy("payer_id", "check_eft_number")
        .agg(
            count("*").alias("entry_count"),
            total_or_zero("paid_amount").alias("total_paid"),
            F.max("payment_date").alias("last_payment_date"),
            count_if(isnull("claim_found")).alias("unmatched_entries"),
            count_if(F.abs(imbalance) > CENT).alias("unbalanced_entries"),
            expr(f"count({posting_key_sql}) - count(DISTINCT {posting_key_sql})").alias(
                "double_entries"
            ),
        )
        .withColumn(
            "is_clean",
            greatest("unmatched_entries", "unbalanced_entries", "double_entries") == 0,
        )
    )
