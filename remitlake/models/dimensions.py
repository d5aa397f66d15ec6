"""Provider, payer, patient and procedure dimensions: the latest record per natural key, with surrogate keys and categories."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, coalesce, col, desc, isnotnull, lit

from remitlake.functions.dates import calendar_months_between
from remitlake.functions.keys import surrogate_key
from remitlake.functions.labels import CategoryMapping, LowerBoundTiers, null_as_false
from remitlake.operators.latest import get_first_per_key, latest_loads
from remitlake.sources.schemas import LOADED_AT

# Maps each natural key column to its surrogate key column.
SURROGATE_KEY_BY_NATURAL_KEY = {
    "patient_id": "patient_key",
    "provider_id": "provider_key",
    "procedure_code": "procedure_key",
    "payer_id": "payer_key",
}

# Specialties by reporting category. Names must match exactly.
SPECIALTY_CATEGORIES = CategoryMapping(
    {
        "Primary Care": (
            "Family Medicine",
            "Internal Medicine",
            "Pediatrics",
            "General Practice",
        ),
        "Specialty": (
            "Cardiology",
            "Orthopedics",
            "Neurology",
            "Oncology",
            "Gastroenterology",
            "Pulmonology",
            "Endocrinology",
            "Rheumatology",
            "Nephrology",
            "Dermatology",
        ),
        "Surgical": (
            "General Surgery",
            "Orthopedic Surgery",
            "Cardiovascular Surgery",
            "Neurosurgery",
        ),
        "Emergency": ("Emergency Medicine", "Urgent Care"),
        "Ancillary": ("Radiology", "Pathology", "Anesthesiology"),
    },
    otherwise="Other",
)

# Tier thresholds for contracted rate (percent of billed), standard charge (dollars) and relative value units (RVUs).
REIMBURSEMENT_TIERS = LowerBoundTiers(
    {"tier_1_high": 80, "tier_2_medium": 60, "tier_3_low": 40}, "tier_4_minimal"
)
COST_TIERS = LowerBoundTiers(
    {"high_cost": 5000, "medium_cost": 1000, "low_cost": 250}, "minimal_cost"
)
COMPLEXITY_TIERS = LowerBoundTiers(
    {"high_complexity": 10, "medium_complexity": 5, "low_complexity": 1},
    "minimal_complexity",
)


def build_provider_dimension(staged: DataFrame) -> DataFrame:
    """Build the provider dimension with specialty categories. The tax id is confidential and stays in staging."""
    providers = _with_surrogate_key(
        latest_loads(staged, ["provider_id"]), "provider_id"
    ).drop("tax_id")
    return providers.withColumn(
        "specialty_category", SPECIALTY_CATEGORIES.of(col("specialty"))
    )


def build_payer_dimension(staged: DataFrame) -> DataFrame:
    return _with_surrogate_key(
        latest_loads(staged, ["payer_id"]), "payer_id"
    ).withColumns(
        {
            "reimbursement_tier": REIMBURSEMENT_TIERS.of(col("contracted_rate_pct")),
            "is_government_payer": null_as_false(col("payer_category") == "government"),
        }
    )


def build_patient_dimension(staged: DataFrame, as_of: date) -> DataFrame:
    coverage_end = coalesce("coverage_end_date", lit(as_of))
    return _with_surrogate_key(
        latest_loads(staged, ["patient_id"]), "patient_id"
    ).withColumns(
        {
            "has_secondary_insurance": isnotnull("secondary_payer_id"),
            "coverage_duration_months": calendar_months_between(
                "coverage_start_date", coverage_end
            ),
        }
    )


def build_procedure_dimension(staged: DataFrame) -> DataFrame:
    procedures = get_first_per_key(
        staged, ["procedure_code"], desc(LOADED_AT), asc("raw_procedure_code")
    )
    return _with_surrogate_key(
        procedures.drop("raw_procedure_code"), "procedure_code"
    ).withColumns(
        {
            "cost_tier": COST_TIERS.of(col("standard_charge")),
            "rvu_complexity_tier": COMPLEXITY_TIERS.of(col("rvu_total")),
        }
    )


def build_key_lookup(df: DataFrame, natural_key: str) -> DataFrame:
    """Map the distinct natural keys of a dimension or its staged rows to surrogate keys, reading only that column."""
    return (
        df.select(natural_key)
        .distinct()
        .withColumn(
            SURROGATE_KEY_BY_NATURAL_KEY[natural_key], surrogate_key(natural_key)
        )
    )


def _with_surrogate_key(df: DataFrame, natural_key: str) -> DataFrame:
    return df.select(
        surrogate_key(natural_key).alias(SURROGATE_KEY_BY_NATURAL_KEY[natural_key]), "*"
    ).drop(LOADED_AT)
