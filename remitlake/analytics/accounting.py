"""Accounting metrics that require point-in-time snapshots of the sources as well as their current state."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from remitlake.functions.aging import AgingPolicy, is_open_status
from remitlake.functions.dates import (
    days_between,
    timestamp_literal,
    month_from_number,
    month_number,
)
from remitlake.functions.decimals import (
    round_or_zero,
    percent,
    prorate,
    round_decimal,
    total,
    total_or_zero,
)
from remitlake.functions.labels import first_match
from remitlake.operators.joins import join_on_key
from remitlake.operators.latest import latest_loads
from remitlake.operators.stack import union_by_name
from remitlake.sources.schemas import CLAIM_KEY, LINE_KEY, LOADED_AT, PAYMENT_KEY


def estimate_ar_reserve(
    staged_claims: DataFrame,
    staged_payments: DataFrame,
    policy: AgingPolicy,
    baseline_date: date,
    as_of: date,
    min_lines: int,
) -> DataFrame:
    """Estimate the reserve for lines open at `as_of` from the recovery rate of lines open at `baseline_date`.

    Both snapshots are taken at end of day. A payer and aging bucket with at least `min_lines` baseline
    lines uses its own rate; otherwise it falls back to the bucket's rate across all payers.
    """

    def sum_payments_as_of(snapshot_date: date, output_col: str) -> DataFrame:
        return (
            _snapshot_as_of(snapshot_date, staged_payments, PAYMENT_KEY)
            .groupBy(*CLAIM_KEY)
            .agg(total("paid_amount").alias(output_col))
        )

    def get_open_lines_as_of(snapshot_date: date) -> DataFrame:
        lines = _snapshot_as_of(snapshot_date, staged_claims, LINE_KEY).filter(
            is_open_status(col("claim_status"))
        )
        bucket = policy.bucket(days_between("submission_date", lit(snapshot_date)))
        measures = {
            "balance": col("billed_amount") - round_or_zero("paid"),
            "aging_bucket": bucket,
        }
        return (
            join_on_key(lines, sum_payments_as_of(snapshot_date, "paid"), CLAIM_KEY)
            .withColumns(measures)
            .filter("balance > 0")
        )

    group_cols = ("payer_id", "aging_bucket")
    recovery = least(
        greatest(round_or_zero("paid_since") - round_or_zero("paid"), lit(0)), "balance"
    )
    baseline_lines = join_on_key(
        get_open_lines_as_of(baseline_date),
        sum_payments_as_of(as_of, "paid_since"),
        CLAIM_KEY,
    )
    history = baseline_lines.select(
        *group_cols, col("balance").alias("past_balance"), recovery.alias("recovery")
    )
    bucket_totals = (
        union_by_name(
            [
                history,
                get_open_lines_as_of(as_of).select(
                    *group_cols, col("balance").alias("open_balance")
                ),
            ]
        )
        .groupBy(*group_cols)
        .agg(
            count("open_balance").alias("line_count"),
            count("past_balance").alias("past_lines"),
            *(
                total(name).alias(name)
                for name in ("open_balance", "past_balance", "recovery")
            ),
        )
    )
    has_payer_rate = col("past_lines") >= max(min_lines, 1)
    recovered, owed = (
        round_or_zero(
            when(has_payer_rate, col(name)).otherwise(
                F.sum(name).over(Window.partitionBy("aging_bucket"))
            )
        )
        for name in ("recovery", "past_balance")
    )
    expected_cash = prorate(col("open_balance"), col("recovered"), col("owed"))
    return (
        bucket_totals.withColumns({"recovered": recovered, "owed": owed})
        .filter("line_count > 0")
        .select(
            *group_cols,
            "line_count",
            "open_balance",
            first_match(
                [(has_payer_rate, "payer"), (col("owed") > 0, "bucket")], "none"
            ).alias("rate_basis"),
            percent("recovered", "owed").alias("recovery_pct"),
            expected_cash.alias("expected_cash"),
            round_decimal(col("open_balance") - expected_cash).alias("reserve_amount"),
        )
    )


def compute_monthly_restatements(
    staged: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    amount_col: str,
    closing_day: int,
    as_of: date,
) -> DataFrame:
    """Reconcile each closed month's total as reported at close with its current total.

    A month closes at the end of day `closing_day` of the following month. Records are first deduplicated
    to the latest load before each close, so each version array holds at most one entry per month.
    """
    if not 0 <= closing_day <= 28:
        raise ValueError("the closing day must be one that every month has")
    first_close_month = month_number(date_sub(col(LOADED_AT).cast("date"), closing_day))
    versions = latest_loads(
        staged.withColumn("close", first_close_month), [*key_cols, "close"]
    )
    version_struct = struct(
        "close",
        month_number(date_col).alias("month"),
        round_or_zero(amount_col).alias("amount"),
    )
    records = versions.groupBy(*key_cols).agg(
        collect_list(version_struct).alias("versions")
    )
    record_months = (
        records.withColumn("month", explode(array_distinct("versions.month")))
        .filter(col("month") < month_number(lit(as_of - timedelta(closing_day))))
        .withColumn(
            "closing",
            array_max(
                F.filter("versions", lambda version: version["close"] <= col("month"))
            ),
        )
        .withColumn("latest", array_max("versions"))
    )
    was_in_month, is_in_month = (
        col(f"{version_col}.month").eqNullSafe(col("month"))
        for version_col in ("closing", "latest")
    )
    closing_amount = col("closing.amount")
    latest_amount = col("latest.amount")
    existed_at_close = isnotnull("closing")
    bridge_amounts = {
        "reported_amount": when(was_in_month, closing_amount),
        "late_amount": when(is_in_month & ~existed_at_close, latest_amount),
        "moved_in_amount": when(
            is_in_month & existed_at_close & ~was_in_month, latest_amount
        ),
        "moved_out_amount": when(was_in_month & ~is_in_month, closing_amount),
        "corrected_amount": when(
            was_in_month & is_in_month, latest_amount - closing_amount
        ),
        "current_amount": when(is_in_month, latest_amount),
    }
    ledger_month = month_from_number(col("month")).alias("ledger_month")
    totals = (
        total_or_zero(amount).alias(name) for name, amount in bridge_amounts.items()
    )
    return (
        record_months.filter(was_in_month | is_in_month)
        .groupBy(ledger_month)
        .agg(*totals)
    )


def _snapshot_as_of(
    snapshot_date: date, staged: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key as of the end of `snapshot_date`."""
    return latest_loads(
        staged.filter(col(LOADED_AT) < timestamp_literal(snapshot_date + timedelta(1))),
        key_cols,
    )
