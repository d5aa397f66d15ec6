"""History derived from the retained loads: claim status periods (SCD Type 2) and month-end aging snapshots."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from remitlake.functions.aging import AgingPolicy, is_open_status
from remitlake.functions.dates import (
    calendar_months_between,
    days_between,
    timestamp_literal,
)
from remitlake.functions.decimals import round_decimal, total
from remitlake.operators.joins import join_on_key
from remitlake.operators.latest import latest_loads
from remitlake.operators.skew import find_hot_groups
from remitlake.operators.walk import add_window_columns
from remitlake.sources.schemas import CLAIM_KEY, LINE_KEY, LOADED_AT, PAYMENT_KEY
from remitlake.storage.store import Table, TableStore

AGING_HISTORY = Table("facts", "aging_history")
LOADS_PER_TASK = 250_000


def build_status_periods(staged_claims_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive loads of a claim line with the same status. Null counts as a status."""
    hot_groups = find_hot_groups(staged_claims_df, LINE_KEY)
    loads_df = staged_claims_df.select(
        *LINE_KEY, LOADED_AT, "claim_status", "billed_amount"
    )
    if hot_groups is None:
        # A single shuffle serves the deduplication and both windows. A task buffers its rows several times
        # for these steps, so size the partitions by row count rather than by compressed bytes.
        num_partitions = max(
            loads_df.count() // LOADS_PER_TASK + 1,
            loads_df.sparkSession.sparkContext.defaultParallelism,
        )
        loads_df = loads_df.repartition(num_partitions, *LINE_KEY)
    windowed_df = add_window_columns(
        loads_df.distinct(),
        LINE_KEY,
        [LOADED_AT],
        hot=hot_groups,
        show=["claim_status"],
    )
    period_ends_df = windowed_df.filter(
        "following IS NULL OR NOT following.claim_status <=> claim_status"
    ).select(
        *loads_df.columns,
        col("position").alias("loads_so_far"),
        col("first")[LOADED_AT].alias("first_loaded_at"),
        col("following")[LOADED_AT].alias("valid_to"),
    )
    return add_window_columns(
        period_ends_df,
        LINE_KEY,
        [LOADED_AT],
        hot=hot_groups,
        show=["loads_so_far", "valid_to"],
    ).select(
        *LINE_KEY,
        col("position").cast("int").alias("period_no"),
        "claim_status",
        coalesce("previous.valid_to", "first_loaded_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        (col("loads_so_far") - zeroifnull("previous.loads_so_far")).alias("load_count"),
        "billed_amount",
    )


def get_previous_month_ends(as_of: date, num_months: int) -> list[date]:
    """Return the last day of each of the `num_months` calendar months before the month of `as_of`, oldest first."""
    current_index = as_of.year * 12 + as_of.month - 1
    year_months = (
        divmod(index, 12) for index in range(current_index - num_months, current_index)
    )
    return [
        date(year, month + 1, monthrange(year, month + 1)[1])
        for year, month in year_months
    ]


def build_month_end_aging(
    staged_claims_df: DataFrame,
    staged_payments_df: DataFrame,
    policy: AgingPolicy,
    month_ends: Sequence[date],
) -> DataFrame:
    """Return point-in-time open line counts and balances per payer and aging bucket at consecutive month ends.

    Each snapshot uses only the data loaded by its date, and all are computed in one pass. Each load is valid
    for a range of month ends; the ranges are exploded only after the join, directly into the aggregation.
    """
    lines_df = _add_validity_range(staged_claims_df, LINE_KEY, month_ends).filter(
        is_open_status(col("claim_status"))
    )
    payments_df = _add_validity_range(
        staged_payments_df, PAYMENT_KEY, month_ends
    ).filter(isnotnull("paid_amount"))
    # Each payment emits a positive delta when it becomes valid and a reversal when it is superseded.
    deltas = array(
        struct(col("valid_from").alias("month"), col("paid_amount").alias("change")),
        struct(
            col("valid_until").alias("month"), (-col("paid_amount")).alias("change")
        ),
    )
    # Pre-aggregate so the array has at most one entry per month end, however many payments a claim has.
    payment_deltas_df = (
        payments_df.select(*CLAIM_KEY, inline(deltas))
        .filter(col("month") < len(month_ends))
        .groupBy(*CLAIM_KEY, "month")
        .agg(total("change").alias("change"))
        .groupBy(*CLAIM_KEY)
        .agg(collect_list(struct("month", "change")).alias("paid_steps"))
    )
    cumulative_paid = aggregate(
        "paid_steps",
        round_decimal(lit(0)),
        lambda acc, delta: when(
            delta["month"] <= col("month"), round_decimal(acc + delta["change"])
        ).otherwise(acc),
    )
    snapshot_date = get(lit(list(month_ends)), "month")
    days_outstanding = days_between("submission_date", "snapshot_date")
    return (
        join_on_key(lines_df, payment_deltas_df, CLAIM_KEY)
        .withColumn("month", explode(sequence("valid_from", col("valid_until") - 1)))
        .withColumns(
            {
                "snapshot_date": snapshot_date,
                "balance": col("billed_amount") - zeroifnull(cumulative_paid),
            }
        )
        .filter(col("balance") > 0)
        .groupBy(
            "snapshot_date",
            "payer_id",
            policy.bucket(days_outstanding).alias("aging_bucket"),
            policy.bucket_number(days_outstanding).alias("aging_bucket_sort"),
        )
        .agg(count("*").alias("line_count"), total("balance").alias("balance"))
    )


def overwrite_snapshots(
    store: TableStore, snapshots_df: DataFrame, month_ends: Sequence[date]
) -> None:
    """Overwrite the given month ends in the history table, including any that are now empty, and keep the rest."""
    if store.current(AGING_HISTORY):
        snapshots_df = snapshots_df.unionByName(
            store.read(AGING_HISTORY).filter(~col("snapshot_date").isin(*month_ends))
        )
    store.replace({AGING_HISTORY: snapshots_df})


def _add_validity_range(
    staged_df: DataFrame, key_cols: Sequence[str], month_ends: Sequence[date]
) -> DataFrame:
    """Return the loads that are current at any month end, with their half-open range of month-end indexes."""
    loaded_df = staged_df.filter(
        col(LOADED_AT) < timestamp_literal(month_ends[-1]) + expr("INTERVAL 1 DAY")
    )
    first_index = greatest(
        calendar_months_between(lit(month_ends[0]), LOADED_AT), lit(0)
    )
    monthly_latest_df = latest_loads(
        loaded_df.withColumn("valid_from", first_index), [*key_cols, "valid_from"]
    )
    valid_until = lead("valid_from", default=len(month_ends)).over(
        Window.partitionBy(*key_cols).orderBy("valid_from")
    )
    return monthly_latest_df.withColumn("valid_until", valid_until)
