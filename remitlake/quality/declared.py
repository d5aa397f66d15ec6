"""Column test definitions for each source and model."""

from remitlake.functions.aging import RISK_LEVELS
from remitlake.functions.denials import IMPACT_TIERS
from remitlake.models.dimensions import REIMBURSEMENT_TIERS, SPECIALTY_CATEGORIES
from remitlake.models.facts import PAYMENT_CLASSES
from remitlake.quality.rules import (
    accepted_values,
    between,
    primary_key_tests,
    not_null,
)
from remitlake.sources.schemas import SOURCE_SCHEMAS, get_id_column

# Accepted source values after cleaning.
CLAIM_STATUSES = ("submitted", "accepted", "denied", "paid", "appealed")
APPEAL_STATUSES = ("none", "submitted", "in_review", "overturned", "upheld")
PAYMENT_METHODS = ("eft", "check", "virtual_card")

# Row-level tests for staged claims, keyed by quarantine reason.
CLAIM_ROW_TESTS = {
    "no_claim_id": not_null("claim_id"),
    "no_line_id": not_null("claim_line_id"),
    "no_billed_amount": not_null("billed_amount"),
    "no_service_date": not_null("service_date"),
    "billed_out_of_range": between("billed_amount", 0, 999999),
    "bad_status": accepted_values("claim_status", CLAIM_STATUSES),
}

SOURCE_TESTS = {
    source: primary_key_tests(get_id_column(source)) for source in SOURCE_SCHEMAS
}

STAGING_TESTS = {
    "stg_claims": list(CLAIM_ROW_TESTS.values()),
    "stg_denials": [
        *primary_key_tests("denial_id"),
        not_null("claim_id"),
        not_null("denied_amount"),
        between("denied_amount", low=0),
        accepted_values("appeal_status", APPEAL_STATUSES),
    ],
    "stg_payments": [
        *primary_key_tests("payment_id"),
        not_null("paid_amount"),
        between("paid_amount", low=0),
        accepted_values("payment_method", PAYMENT_METHODS),
    ],
    "stg_providers": primary_key_tests("provider_id"),
    "stg_payers": primary_key_tests("payer_id"),
    "stg_patients": primary_key_tests("patient_id"),
    "stg_procedures": primary_key_tests("procedure_code"),
}

MODEL_TESTS = {
    "dim_providers": [
        *primary_key_tests("provider_key"),
        *primary_key_tests("provider_id"),
        accepted_values("specialty_category", SPECIALTY_CATEGORIES.labels),
    ],
    "dim_payers": [
        *primary_key_tests("payer_key"),
        *primary_key_tests("payer_id"),
        accepted_values("reimbursement_tier", REIMBURSEMENT_TIERS.labels),
    ],
    "dim_patients": [
        *primary_key_tests("patient_key"),
        *primary_key_tests("patient_id"),
    ],
    "dim_procedures": [
        *primary_key_tests("procedure_key"),
        *primary_key_tests("procedure_code"),
        between("standard_charge", low=0),
    ],
    "fct_claims": [
        *primary_key_tests("claim_key"),
        not_null("billed_amount"),
        between("billed_amount", low=0),
        between("collection_rate_pct", 0, 200),
    ],
    "fct_denials": [
        *primary_key_tests("denial_key"),
        accepted_values("denial_impact_tier", IMPACT_TIERS.labels),
    ],
    "fct_payments": [
        *primary_key_tests("payment_key"),
        accepted_values("payment_classification", PAYMENT_CLASSES),
    ],
    "fct_aging": [
        *primary_key_tests("aging_key"),
        between("outstanding_balance", low=0),
        accepted_values("collection_risk_level", RISK_LEVELS),
    ],
    "mart_denial_summary": primary_key_tests("denial_summary_key"),
    "mart_payer_performance": [
        *primary_key_tests("payer_performance_key"),
        between("payer_performance_score", 0, 100),
    ],
    "mart_revenue_kpis": [
        *primary_key_tests("revenue_kpi_key"),
        between("revenue_health_score", 0, 100),
    ],
}
