"""Accounts receivable (AR) trends and collection priorities."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    isnotnull,
    last_day,
    lead,
    lit,
    pmod,
    product,
    row_number,
    sequence,
    when,
    xxhash64,
)

from remitlake.functions.aging import RISK_LEVELS
from remitlake.functions.dates import (
    calendar_months_between,
    days_between,
    month_from_number,
    month_number,
    month_start,
)
from remitlake.functions.decimals import (
    round_or_zero,
    percent,
    ratio,
    round_decimal,
    total,
)
from remitlake.operators.joins import join_on_key
from remitlake.operators.stack import union_by_name
from remitlake.sources.schemas import CLAIM_KEY, LINE_KEY
from remitlake.storage.scratch import materialize

CHARGE_LOOKBACK_MONTHS = 3


def build_ar_rollforward(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Build a monthly ledger per payer: opening balance, charges, payments, adjustments and closing balance.

    Charges are posted in the submission month. Each payment is posted once, to the payer that made it,
    even if it has no matching claim. Window functions run on one row per payer and month.
    """
    amount_cols = ("charges", "payments", "adjustments")
    transactions = union_by_name(
        [
            lines.selectExpr(
                "payer_id", "submission_date AS day", "billed_amount AS charges"
            ),
            payments.selectExpr(
                "payer_id",
                "payment_date AS day",
                "paid_amount AS payments",
                "adjustment_amount AS adjustments",
            ),
        ]
    )
    monthly_totals = (
        transactions.filter(isnotnull("day"))
        .groupBy("payer_id", month_number("day").alias("month"))
        .agg(*(total(name).alias(name) for name in amount_cols))
    )
    net_change = col("charges") - col("payments") - col("adjustments")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("payer_id").orderBy("month")
    )
    return _fill_gaps(monthly_totals, "payer_id", "month", amount_cols).select(
        "payer_id",
        month_from_number(col("month")).alias("ledger_month"),
        round_decimal(closing_balance - net_change).alias("opening_balance"),
        *amount_cols,
        round_decimal(closing_balance).alias("closing_balance"),
    )


def compute_days_in_ar(ledger: DataFrame, as_of: date) -> DataFrame:
    """Compute days in AR per completed month: closing balance / trailing three-month average daily charges.

    For a payer's first two months, the average covers only the months available. Unlike average claim
    age, this metric is dollar-weighted. It is null unless trailing charges are positive.
    """
    lookback = (
        Window.partitionBy("payer_id")
        .orderBy("ledger_month")
        .rowsBetween(1 - CHARGE_LOOKBACK_MONTHS, 0)
    )
    trailing_days = days_between(
        F.min("ledger_month").over(lookback), add_months("ledger_month", 1)
    )
    trailing_charges = round_decimal(F.sum("charges").over(lookback))
    return ledger.filter(last_day("ledger_month") <= as_of).select(
        "payer_id",
        "ledger_month",
        "closing_balance",
        trailing_charges.alias("trailing_charges"),
        ratio(col("closing_balance") * trailing_days, trailing_charges, 1).alias(
            "days_in_ar"
        ),
    )


def compute_unpaid_survival_curve(claims: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability that a line is still unpaid after N days, per payer.

    Open lines are right-censored at their current age. Window functions run on one row per payer and day count.
    """
    daily_counts = (
        claims.filter("days_to_first_payment >= 0")
        .groupBy("payer_key", col("days_to_first_payment").alias("day_no"))
        .agg(count("*").alias("lines"), count("first_payment_date").alias("paid_lines"))
    )
    by_payer = Window.partitionBy("payer_key")
    survival_prob = product(1 - col("paid_lines") / col("waiting_lines")).over(
        by_payer.orderBy("day_no")
    )
    return daily_counts.withColumn(
        "waiting_lines", F.sum("lines").over(by_payer.orderBy(desc("day_no")))
    ).select(
        "payer_key",
        "day_no",
        "waiting_lines",
        "paid_lines",
        (col("lines") - col("paid_lines")).alias("unpaid_lines"),
        survival_prob.alias("unpaid_probability"),
    )


def build_lag_triangle(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Build a payment lag triangle: cash collected by cohort (a claim's first service month) and lag in months."""
    claims = materialize(
        lines.groupBy(*CLAIM_KEY)
        .agg(
            month_start(F.min("service_date")).alias("cohort_month"),
            total("billed_amount").alias("billed_amount"),
        )
        .filter(isnotnull("cohort_month"))
    )
    dated_payments = payments.filter(isnotnull("payment_date")).select(
        *CLAIM_KEY, "payment_date", "paid_amount"
    )
    lag = greatest(calendar_months_between("cohort_month", "payment_date"), lit(0))
    cohorts = claims.drop("billed_amount")
    receipts = join_on_key(dated_payments, cohorts, CLAIM_KEY, "inner").withColumn(
        "lag_months", lag
    )
    amount_cols = ("billed_amount", "paid_amount")
    lag_totals = (
        union_by_name([receipts, claims.withColumn("lag_months", lit(0))])
        .groupBy("cohort_month", "lag_months")
        .agg(*(total(name).alias(name) for name in amount_cols))
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("lag_months")
    billed, collected = (
        round_decimal(F.sum(name).over(cumulative_window)) for name in amount_cols
    )
    return _fill_gaps(lag_totals, "cohort_month", "lag_months", amount_cols).select(
        "cohort_month",
        "lag_months",
        billed.alias("cohort_billed"),
        "paid_amount",
        collected.alias("cumulative_paid"),
        percent(collected, billed).alias("cumulative_pct"),
    )


def build_collections_worklist(aging: DataFrame, lines_per_payer: int) -> DataFrame:
    """Return the top N open lines per payer, ranked by risk level, then balance, then age.

    For a small N, Spark applies the window group limit in each map task before the shuffle. For a larger
    N, the limit is first applied to salted partitions of each payer. Both avoid sending all lines of a
    skewed payer to one task.
    """
    output_cols = (
        *LINE_KEY,
        "collection_risk_level",
        "outstanding_balance",
        "days_outstanding",
    )
    open_lines = materialize(aging.select("payer_key", *output_cols))
    priority_window = Window.orderBy(
        array_position(lit(list(RISK_LEVELS)), col("collection_risk_level")),
        desc("outstanding_balance"),
        desc_nulls_last("days_outstanding"),
        *LINE_KEY,
    )
    top_lines = open_lines
    stages = [["payer_key"]]
    get_conf = aging.sparkSession.conf.get
    if lines_per_payer > int(get_conf("spark.sql.optimizer.windowGroupLimitThreshold")):
        stages.insert(
            0,
            [
                "payer_key",
                pmod(
                    xxhash64(*LINE_KEY), int(get_conf("spark.sql.shuffle.partitions"))
                ),
            ],
        )
    for partition_cols in stages:
        ranked = top_lines.withColumn(
            "priority", row_number().over(priority_window.partitionBy(*partition_cols))
        )
        top_lines = ranked.filter(col("priority") <= lines_per_payer)
    payer_totals = open_lines.groupBy("payer_key").agg(
        total("outstanding_balance").alias("payer_balance")
    )
    return join_on_key(top_lines, payer_totals, ["payer_key"], nulls_match=True).select(
        "payer_key",
        "priority",
        *output_cols,
        percent("outstanding_balance", "payer_balance").alias("balance_share_pct"),
    )


def _fill_gaps(
    df: DataFrame, group_col: str, period_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Add zero-amount rows for the integer periods missing between each group's first and last period."""
    period = col(period_col)
    span_end = coalesce(
        lead(period).over(Window.partitionBy(group_col).orderBy(period)) - 1, period
    )
    exploded = df.withColumn("_span", sequence(period, span_end)).withColumn(
        "_each", explode("_span")
    )
    amounts = (
        round_or_zero(when(col("_each") == period, col(name))).alias(name)
        for name in amount_cols
    )
    return exploded.select(group_col, col("_each").alias(period_col), *amounts)
