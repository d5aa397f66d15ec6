"""Analyses of current claim lines: repeat claims, coverage exceptions, charge outliers and episodes of care."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    when,
)

from remitlake.functions.coverage import coverage_flags
from remitlake.functions.dates import days_between
from remitlake.functions.decimals import round_decimal, total, total_or_zero
from remitlake.functions.labels import null_as_false
from remitlake.models.facts import denials_per_claim
from remitlake.operators.joins import join_on_key
from remitlake.operators.key_set import KeySet
from remitlake.operators.skew import find_hot_groups
from remitlake.operators.walk import add_window_columns
from remitlake.sources.schemas import CLAIM_KEY, LINE_KEY
from remitlake.storage.scratch import materialize

SERVICE_KEY = ("patient_id", "provider_id", "procedure_code", "service_date")

OUTLIER_MIN_PEERS = 30
OUTLIER_IQR_MULTIPLIER = 3
EPISODE_GAP_DAYS = 30


def find_repeat_claims(
    lines: DataFrame, denials: DataFrame, *, hot_services: KeySet | None
) -> DataFrame:
    """Return every claim after the first for the same service, labeled as a resubmission or a duplicate.

    A claim is a resubmission if the previous claim was denied on or before its submission date.
    Each attempt is compared only with the previous one, which avoids a pairwise comparison.
    """
    attempts = (
        lines.dropna(subset=SERVICE_KEY)
        .groupBy(*SERVICE_KEY, *CLAIM_KEY)
        .agg(
            F.min("submission_date").alias("submission_date"),
            total("billed_amount").alias("billed_amount"),
        )
        .withColumn("undated", isnull("submission_date"))
    )
    repeats = (
        add_window_columns(
            attempts,
            SERVICE_KEY,
            ["undated", "submission_date", *CLAIM_KEY],
            hot=hot_services,
        )
        .filter("position > 1")
        .select(
            *SERVICE_KEY,
            *CLAIM_KEY,
            col("position").cast("int").alias("attempt_no"),
            col("first.claim_id").alias("first_claim_id"),
            col("previous.claim_id").alias("previous_claim_id"),
            "submission_date",
            "billed_amount",
        )
    )
    first_denials = denials_per_claim(denials).selectExpr(
        "claim_id AS previous_claim_id", "first_denial_date"
    )
    repeat_kind = when(
        col("first_denial_date") <= col("submission_date"), "resubmission"
    ).otherwise("duplicate")
    return join_on_key(repeats, first_denials, ["previous_claim_id"]).select(
        *repeats.columns, repeat_kind.alias("repeat_kind")
    )


def find_uncovered_lines(lines: DataFrame, patients: DataFrame) -> DataFrame:
    """Return lines of known patients that fall outside their coverage or were billed to neither of their payers."""
    flags = coverage_flags()
    return (
        join_on_key(lines, patients, ["patient_id"], "inner")
        .withColumns(flags)
        .filter(greatest(*flags))
        .select(
            *LINE_KEY, "patient_id", "payer_id", "service_date", "billed_amount", *flags
        )
    )


def find_charge_outliers(lines: DataFrame) -> DataFrame:
    """Return lines billed more than three interquartile ranges above their procedure's upper quartile.

    Quartiles are exact and computed from a cumulative count over the distinct amounts. Procedures
    with too many distinct amounts for one task are range-partitioned.
    """
    amount = col("billed_amount")
    valid_lines = lines.filter(isnotnull("procedure_code") & (amount > 0))
    charges = materialize(
        valid_lines.select(*LINE_KEY, "provider_id", "procedure_code", amount)
    )
    amount_counts = materialize(
        charges.groupBy("procedure_code", amount).agg(count("*").alias("lines"))
    )
    hot_procedures = find_hot_groups(amount_counts, ["procedure_code"])

    def compute_quartile(quartile_number: int) -> Column:
        return F.min(
            when(
                col("lines_so_far") * 4 >= col("lines_total") * quartile_number, amount
            )
        )

    q1, q3 = compute_quartile(1), compute_quartile(3)
    thresholds = (
        add_window_columns(
            amount_counts,
            ["procedure_code"],
            ["billed_amount"],
            hot=hot_procedures,
            sums=["lines"],
        )
        .filter(col("lines_total") >= OUTLIER_MIN_PEERS)
        .groupBy("procedure_code")
        .agg(
            q1.alias("lower_quartile"),
            q3.alias("upper_quartile"),
            round_decimal(q3 + (q3 - q1) * OUTLIER_IQR_MULTIPLIER).alias("upper_fence"),
            F.sum("lines").alias("peer_lines"),
        )
    )
    return join_on_key(charges, thresholds, ["procedure_code"], "inner").filter(
        amount > col("upper_fence")
    )


def build_care_episodes(lines: DataFrame) -> DataFrame:
    """Sessionize each patient's services into episodes, starting a new one after a gap of more than 30 days.

    The window runs over distinct service dates, so each partition has at most one row per day,
    even for a placeholder patient id.
    """
    visit_key = ("patient_id", "service_date")
    service_lines = materialize(
        lines.dropna(subset=visit_key).select(
            *visit_key, *CLAIM_KEY, "provider_id", "billed_amount"
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("service_date")
    is_same_episode = null_as_false(
        days_between(lag("service_date").over(patient_window), "service_date")
        <= EPISODE_GAP_DAYS
    )
    visit_episodes = (
        service_lines.select(*visit_key)
        .distinct()
        .withColumn("starts_episode", ~is_same_episode)
        .select(
            *visit_key,
            count_if("starts_episode")
            .over(patient_window)
            .cast("int")
            .alias("episode_no"),
        )
    )
    return (
        join_on_key(service_lines, visit_episodes, visit_key)
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("service_date").alias("first_service_date"),
            F.max("service_date").alias("last_service_date"),
            count("*").alias("line_count"),
            count_distinct("claim_id").alias("claim_count"),
            count_distinct("provider_id").alias("provider_count"),
            total_or_zero("billed_amount").alias("total_billed"),
        )
    )
