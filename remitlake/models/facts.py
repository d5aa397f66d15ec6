"""Claim, denial and payment fact tables.

Inputs are deduplicated to the latest row per id. Payments and denials reference a claim, not a line, so
claim totals repeat on each claim line, and each payment or denial fans out to one fact row per claim line.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    unhex,
    when,
    zeroifnull,
)

from remitlake.functions.dates import days_between
from remitlake.functions.decimals import (
    safe_divide,
    round_or_zero,
    percent,
    round_decimal,
    total,
)
from remitlake.functions.denials import IMPACT_TIERS, UNCATEGORIZED, reason_category
from remitlake.functions.keys import surrogate_key
from remitlake.functions.labels import first_match, null_as_false
from remitlake.models.dimensions import SURROGATE_KEY_BY_NATURAL_KEY
from remitlake.operators.joins import salted_join, join_on_key
from remitlake.operators.sizes import is_small
from remitlake.operators.stack import union_by_name
from remitlake.session import create_local_df
from remitlake.sources.schemas import CLAIM_KEY, LINE_KEY, LOADED_AT
from remitlake.storage.scratch import materialize

DIMENSION_KEYS = ("provider_key", "payer_key", "patient_key", "procedure_key")
LINE_DATE_COLUMNS = ("service_date", "submission_date")
PAYMENT_AMOUNTS = (
    "paid_amount",
    "allowed_amount",
    "adjustment_amount",
    "patient_responsibility",
)
PAYMENT_CLASSES = ("full_payment", "partial_payment", "zero_payment")

_STATUS_FLAGS = {"is_denied": "denied", "is_paid": "paid", "is_pending": "submitted"}


def add_dimension_keys(
    lines: DataFrame,
    key_lookups: Mapping[str, DataFrame],
    source_rows: DataFrame | None = None,
) -> DataFrame:
    """Add a surrogate key for each natural key in `key_lookups`, or null where the dimension has no match.

    `source_rows` must be cheap to scan and contain every id in `lines`. When it is given, `lines` is joined only
    to the ids missing from a large dimension, which avoids a shuffle unless the set of missing ids is also large.
    """
    large_lookups = {
        natural_key: lookup
        for natural_key, lookup in key_lookups.items()
        if source_rows is not None and not is_small(lookup)
    }
    unmatched_ids = (
        _find_unmatched_ids(source_rows, large_lookups) if large_lookups else {}
    )
    for natural_key, lookup in key_lookups.items():
        if natural_key not in large_lookups:
            lines = join_on_key(lines, lookup, [natural_key])
        else:
            flagged_lines = join_on_key(
                lines, unmatched_ids[natural_key], [natural_key]
            )
            dimension_key = when(
                isnotnull(natural_key) & isnull("_unknown"), surrogate_key(natural_key)
            )
            lines = flagged_lines.withColumn(
                SURROGATE_KEY_BY_NATURAL_KEY[natural_key], dimension_key
            ).drop("_unknown")
    return lines


def _find_unmatched_ids(
    source_rows: DataFrame, key_lookups: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the ids missing from each dimension, using a single scan of `source_rows`."""
    referenced_ids = source_rows.select(
        posexplode(array(*key_lookups)).alias("dimension", "id"),
        lit(True).alias("_unknown"),
    )
    known_ids = (
        lookup.selectExpr(
            f"{index} AS dimension", f"{natural_key} AS id", "false AS _unknown"
        )
        for index, (natural_key, lookup) in enumerate(key_lookups.items())
    )
    ids = (
        union_by_name([referenced_ids, *known_ids])
        .groupBy("dimension", "id")
        .agg(bool_and("_unknown").alias("_unknown"))
    )
    all_unmatched = materialize(ids.filter("_unknown").hint("rebalance"))
    unmatched_by_key = {}
    for index, natural_key in enumerate(key_lookups):
        unmatched = all_unmatched.filter(col("dimension") == index).select(
            col("id").alias(natural_key), "_unknown"
        )
        # Materialize separately so that one dimension's few unmatched ids are still broadcast when another has many.
        unmatched_by_key[natural_key] = (
            unmatched
            if len(key_lookups) == 1 or is_small(unmatched)
            else materialize(unmatched)
        )
    return unmatched_by_key


def payments_per_claim(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*CLAIM_KEY).agg(
        *(total(name).alias(name) for name in PAYMENT_AMOUNTS),
        count("*").alias("payment_count"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    )


def denials_per_claim(denials: DataFrame) -> DataFrame:
    return denials.groupBy(*CLAIM_KEY).agg(
        total("denied_amount").alias("denied_amount"),
        count("*").alias("denial_count"),
        F.min("denial_date").alias("first_denial_date"),
        bool_or("is_appealed").alias("has_appeal"),
        bool_or("is_appeal_overturned").alias("has_successful_appeal"),
    )


def days_until_paid(as_of: date) -> Column:
    """Return the days from submission to the first payment, or to `as_of` for unpaid lines."""
    return days_between("submission_date", coalesce("first_payment_date", lit(as_of)))


def build_claim_fact(
    lines: DataFrame,
    payments: DataFrame,
    denials: DataFrame,
    key_lookups: Mapping[str, DataFrame],
    as_of: date,
    source_rows: DataFrame | None = None,
    partitioned_by_claim: bool = False,
) -> DataFrame:
    """Build the claim fact: one row per claim line, with claim payment and denial totals, balance, rates and timing.

    Payments and denials are pre-aggregated per claim to avoid join fan-out. The wide surrogate keys are
    added last to minimize shuffle size. If `partitioned_by_claim` is set, the joins reuse the existing
    partitioning of `lines`; otherwise they allow a skewed claim to be split across tasks.
    """
    for aggregate_per_claim, events in (
        (payments_per_claim, payments),
        (denials_per_claim, denials),
    ):
        if partitioned_by_claim:
            lines = lines.join(aggregate_per_claim(events), list(CLAIM_KEY), "left")
        else:
            lines = join_on_key(lines, aggregate_per_claim(events), CLAIM_KEY)
    paid_amount = round_or_zero("paid_amount")
    return add_dimension_keys(lines, key_lookups, source_rows).select(
        surrogate_key(*LINE_KEY).alias("claim_key"),
        *LINE_KEY,
        *DIMENSION_KEYS,
        *LINE_DATE_COLUMNS,
        "first_payment_date",
        "last_payment_date",
        "first_denial_date",
        "procedure_code",
        "diagnosis_code_primary",
        "diagnosis_code_secondary",
        "claim_status",
        "place_of_service_code",
        "billed_amount",
        *(round_or_zero(name).alias(name) for name in PAYMENT_AMOUNTS),
        zeroifnull("payment_count").alias("payment_count"),
        round_or_zero("denied_amount").alias("denied_amount"),
        zeroifnull("denial_count").alias("denial_count"),
        *(
            null_as_false(col(name)).alias(name)
            for name in ("has_appeal", "has_successful_appeal")
        ),
        round_decimal(col("billed_amount") - paid_amount).alias("outstanding_balance"),
        percent(paid_amount, "billed_amount").alias("collection_rate_pct"),
        percent(round_or_zero("allowed_amount"), "billed_amount").alias(
            "allowed_rate_pct"
        ),
        days_until_paid(as_of).alias("days_to_first_payment"),
        days_between(*LINE_DATE_COLUMNS).alias("days_service_to_submission"),
        *(
            col("claim_status").eqNullSafe(status).alias(name)
            for name, status in _STATUS_FLAGS.items()
        ),
        isnotnull("denial_count").alias("has_denial_history"),
        LOADED_AT,
    )


def apply_category_overrides(
    denial_codes: DataFrame, overrides: Mapping[str, str]
) -> DataFrame:
    """Apply site-specific category overrides to the denial code lookup, adding any codes it does not list."""
    if not overrides:
        return denial_codes
    overrides_df = create_local_df(
        denial_codes.sparkSession,
        overrides.items(),
        "denial_code string, local_category string",
    )
    joined = denial_codes.join(overrides_df, "denial_code", "full")
    return joined.withColumn(
        "denial_category", coalesce("local_category", "denial_category")
    ).drop("local_category")


def add_denial_reason(denials: DataFrame, denial_codes: DataFrame) -> DataFrame:
    """Look up the description and category of each `denial_reason_code`, filling nulls with defaults."""
    reasons = denial_codes.withColumnRenamed("denial_code", "denial_reason_code")
    enriched = join_on_key(denials, reasons, ["denial_reason_code"])
    return enriched.fillna(
        {"denial_description": "Unknown", "denial_category": UNCATEGORIZED}
    )


def get_recategorized_denials(
    denial_fact: DataFrame, denial_codes: DataFrame
) -> DataFrame:
    """Return the denial fact rows whose description or category differs from the lookup, with the updated values."""
    reason_columns = ("denial_description", "denial_category")
    recategorized = add_denial_reason(
        denial_fact.withColumn("_stored_reason", struct(*reason_columns)).drop(
            *reason_columns
        ),
        denial_codes,
    )
    return recategorized.filter(
        col("_stored_reason") != struct(*reason_columns)
    ).select(*denial_fact.columns)


def categorize_by_rules(denials: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Categorize staged denials using the built-in reason rules, for sites without a denial code lookup."""
    reason_code = col("denial_reason_code")
    return denials.select(
        "denial_id",
        reason_code,
        reason_category(reason_code, overrides).alias("denial_category"),
        null_as_false(reason_code.isin(list(overrides))).alias("is_override"),
        LOADED_AT,
    )


def build_denial_fact(
    denials: DataFrame,
    keyed_lines: DataFrame,
    denial_codes: DataFrame,
    skewed_claims: DataFrame | None,
) -> DataFrame:
    """Build the denial fact: one row per denial and claim line, with reason, appeal timing and impact tier."""
    lines = keyed_lines.select(
        *LINE_KEY, *DIMENSION_KEYS, *LINE_DATE_COLUMNS, "billed_amount"
    )
    denial_lines = salted_join(denials, lines, CLAIM_KEY, skewed_claims)
    return add_denial_reason(denial_lines, denial_codes).select(
        surrogate_key("denial_id").alias("denial_key"),
        "denial_id",
        *LINE_KEY,
        *DIMENSION_KEYS,
        *LINE_DATE_COLUMNS,
        "denial_date",
        "appeal_date",
        "appeal_resolution_date",
        "denial_reason_code",
        "remark_code",
        "denial_description",
        "denial_category",
        "billed_amount",
        "denied_amount",
        "appeal_status",
        "is_appealed",
        "is_appeal_overturned",
        days_between("submission_date", "denial_date").alias(
            "days_submission_to_denial"
        ),
        days_between("denial_date", "appeal_date").alias("days_denial_to_appeal"),
        days_between("appeal_date", "appeal_resolution_date").alias(
            "days_appeal_to_resolution"
        ),
        IMPACT_TIERS.of(col("denied_amount")).alias("denial_impact_tier"),
        LOADED_AT,
    )


def build_payment_fact(
    payments: DataFrame,
    keyed_lines: DataFrame,
    payers: DataFrame,
    skewed_claims: DataFrame | None,
) -> DataFrame:
    """Build the payment fact: one row per payment and claim line, with rates, days to payment and classification.

    The payer and contracted rate come from the payment, not the claim, since a secondary insurer may have paid.
    """
    # Shuffle the provider key as binary; as a hex string it would be half of each line's shuffle size.
    lines = keyed_lines.select(
        *LINE_KEY,
        unhex("provider_key").alias("_provider"),
        *LINE_DATE_COLUMNS,
        "billed_amount",
    )
    payment_lines = salted_join(payments, lines, CLAIM_KEY, skewed_claims)
    paid_amount = col("paid_amount")
    contracted_rate = col("contracted_rate_pct")
    variance = when(
        contracted_rate > 0,
        safe_divide(paid_amount, "billed_amount") * 100 - contracted_rate,
    )
    full_payment, partial_payment, zero_payment = PAYMENT_CLASSES
    payment_class = first_match(
        [
            (paid_amount >= col("billed_amount"), full_payment),
            (paid_amount > 0, partial_payment),
        ],
        zero_payment,
    )
    return join_on_key(
        payment_lines,
        payers.select("payer_id", "payer_key", contracted_rate),
        ["payer_id"],
    ).select(
        surrogate_key("payment_id").alias("payment_key"),
        "payment_id",
        *LINE_KEY,
        "payer_key",
        lower(F.hex("_provider")).alias("provider_key"),
        *LINE_DATE_COLUMNS,
        "payment_date",
        "payment_method",
        "check_eft_number",
        "billed_amount",
        "allowed_amount",
        "paid_amount",
        "adjustment_amount",
        "patient_responsibility",
        "total_expected_collection",
        percent(paid_amount, "billed_amount").alias("reimbursement_rate_pct"),
        percent(paid_amount, "allowed_amount").alias("paid_to_allowed_pct"),
        round_decimal(variance).alias("contract_variance_pct"),
        days_between("submission_date", "payment_date").alias("days_to_payment"),
        payment_class.alias("payment_classification"),
        LOADED_AT,
    )
