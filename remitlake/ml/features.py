"""Model features. To avoid leakage, none uses the row's own status, load time, payment or appeal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    when,
)

from remitlake.analytics.denials import with_claim_payer
from remitlake.functions.coverage import coverage_flags
from remitlake.functions.dates import days_between
from remitlake.functions.labels import null_as_false
from remitlake.ml.scorecard import Scorecard
from remitlake.models.facts import (
    denials_per_claim,
    payments_per_claim,
    add_denial_reason,
)
from remitlake.models.star import DIMENSION_SOURCES, StarSchema
from remitlake.operators.joins import join_on_key
from remitlake.sources.schemas import CLAIM_KEY, DENIAL_KEY, LINE_KEY

DENIAL_RISK_SCORECARD = Scorecard(
    categories=(
        "provider_id",
        "payer_id",
        "specialty",
        "procedure_code",
        "procedure_category",
        "filing_delay_band",
    ),
    numbers=(
        "log_billed",
        "outside_coverage",
        "outside_contract",
        "other_payer",
        "lacks_diagnosis",
    ),
    label="was_denied",
    unit="claim_id",
)
APPEAL_OVERTURN_SCORECARD = Scorecard(
    categories=("denial_category", "denial_reason_code", "payer_id"),
    numbers=("log_denied",),
    label="was_overturned",
    unit="denial_id",
)


def build_denial_risk_examples(star: StarSchema) -> DataFrame:
    """Return each current line with the features known at submission and the `was_denied` label."""
    lines = join_on_key(
        star.current_lines, denials_per_claim(star.current_denials), CLAIM_KEY
    )
    service_date = col("service_date")
    coverage = coverage_flags()
    derived_cols = {
        "log_billed": _clipped_log1p(col("billed_amount")),
        "filing_delay_band": floor(
            _clipped_log1p(days_between(service_date, "submission_date")) * 2
        ).cast("string"),
        "outside_coverage": coverage["before_coverage"] | coverage["after_coverage"],
        "outside_contract": null_as_false(service_date > col("contract_end_date")),
        "other_payer": coverage["other_payer"],
        "lacks_diagnosis": isnull("diagnosis_code_primary"),
        "was_denied": isnotnull("denial_count"),
    }
    enriched = star.with_dimensions(lines, *DIMENSION_SOURCES).withColumns(derived_cols)
    return enriched.select(*LINE_KEY, "submission_date", *DENIAL_RISK_SCORECARD.columns)


def build_payment_delay_examples(star: StarSchema) -> DataFrame:
    """Return each current line with its payer, procedure category and `actual_days` to payment (null if unpaid)."""
    lines = join_on_key(
        star.current_lines, payments_per_claim(star.current_payments), CLAIM_KEY
    )
    return star.with_dimensions(lines, "procedure_code", "payer_id").select(
        *LINE_KEY,
        "submission_date",
        "plan_type",
        "payer_key",
        "procedure_category",
        days_between("submission_date", "first_payment_date").alias("actual_days"),
    )


def build_appeal_examples(star: StarSchema) -> DataFrame:
    """Return each current denial with its reason, payer, amount and `was_overturned` (null until an appeal is decided)."""
    denials = with_claim_payer(star.current_denials, star.lines_with_denials)
    status = col("appeal_status")
    derived_cols = {
        "log_denied": _clipped_log1p(col("denied_amount")),
        "was_overturned": when(
            status.isin("overturned", "upheld"), col("is_appeal_overturned")
        ),
    }
    enriched = add_denial_reason(denials, star.denial_codes).withColumns(derived_cols)
    return enriched.select(
        *DENIAL_KEY,
        "denial_date",
        status,
        "denied_amount",
        *APPEAL_OVERTURN_SCORECARD.columns,
    )


def _clipped_log1p(value: Column) -> Column:
    """Return log(1 + value), treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))
