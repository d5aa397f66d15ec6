"""Staging models: row-level cleaning of each source. Duplicates and reloads are kept; null ids are dropped.

The rules are SQL expressions so that one definition serves DataFrames, streams and catalog views.
Trimming removes plain spaces only, and ids are never changed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from remitlake.settings import DEFAULT_AS_OF
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import LOADED_AT, get_id_column
from remitlake.storage.catalog import Catalog

STAGING_LAYER = "staging"

PASSTHROUGH = "{column}"
TRIMMED_TEXT = "trim({column})"
# Under the default collation, case conversion would depend on the JVM's locale.
UPPERCASE_CODE = "upper(trim({column}) COLLATE UNICODE) COLLATE UTF8_BINARY"
LOWERCASE_LABEL = "lower(trim({column}) COLLATE UNICODE) COLLATE UTF8_BINARY"
UPPERCASE_CODE_OR_EMPTY = f"ifnull({UPPERCASE_CODE}, '')"
NUMBER = "CAST({column} AS DECIMAL(18,2))"
NUMBER_OR_ZERO = NUMBER.format(column="ifnull({column}, 0)")

_APPEAL_STATUS = LOWERCASE_LABEL.format(column="ifnull(appeal_status, 'none')")
_AGE = "year({as_of}) - year(date_of_birth)"


@dataclass(frozen=True)
class StagingModel:
    """A source and a SQL template per output column, with `{column}` and `{as_of}` placeholders."""

    name: str
    source: str
    rules: Mapping[str, str]

    def expressions(self, as_of: date = DEFAULT_AS_OF) -> list[str]:
        as_of_sql = f"DATE '{as_of}'"
        return [
            f"{rule.format(column=name, as_of=as_of_sql)} AS {name}"
            for name, rule in self.rules.items()
        ]

    def clean(self, raw_df: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
        """Drop rows with a null id and apply the column rules to a batch or streaming DataFrame."""
        return raw_df.filter(self._has_id).selectExpr(*self.expressions(as_of))

    def publish(self, sources: Sources, catalog: Catalog, as_of: date) -> str:
        """Define the model as a view in the staging layer, and return the view's name."""
        source_sql = sources.as_sql(self.source, catalog)
        query = f"SELECT {', '.join(self.expressions(as_of))} FROM ({source_sql}) WHERE {self._has_id}"
        return catalog.define_view(STAGING_LAYER, self.name, query)

    @property
    def _has_id(self) -> str:
        return f"{get_id_column(self.source)} IS NOT NULL"


STG_CLAIMS = StagingModel(
    "stg_claims",
    "claims",
    {
        "claim_id": PASSTHROUGH,
        "claim_line_id": PASSTHROUGH,
        "patient_id": PASSTHROUGH,
        "provider_id": PASSTHROUGH,
        "payer_id": PASSTHROUGH,
        "procedure_code": UPPERCASE_CODE,
        "diagnosis_code_primary": UPPERCASE_CODE,
        "diagnosis_code_secondary": UPPERCASE_CODE_OR_EMPTY,
        "service_date": PASSTHROUGH,
        "submission_date": PASSTHROUGH,
        "billed_amount": NUMBER,
        "claim_status": LOWERCASE_LABEL,
        "place_of_service_code": PASSTHROUGH,
        LOADED_AT: PASSTHROUGH,
    },
)

STG_DENIALS = StagingModel(
    "stg_denials",
    "denials",
    {
        "denial_id": PASSTHROUGH,
        "claim_id": PASSTHROUGH,
        "denial_date": PASSTHROUGH,
        "appeal_date": PASSTHROUGH,
        "appeal_resolution_date": PASSTHROUGH,
        "denial_reason_code": UPPERCASE_CODE,
        "remark_code": UPPERCASE_CODE_OR_EMPTY,
        "denied_amount": NUMBER,
        "appeal_status": _APPEAL_STATUS,
        "is_appealed": f"{_APPEAL_STATUS} <> 'none'",
        "is_appeal_overturned": f"{_APPEAL_STATUS} = 'overturned'",
        LOADED_AT: PASSTHROUGH,
    },
)

STG_PAYMENTS = StagingModel(
    "stg_payments",
    "payments",
    {
        "payment_id": PASSTHROUGH,
        "claim_id": PASSTHROUGH,
        "payer_id": PASSTHROUGH,
        "payment_date": PASSTHROUGH,
        "paid_amount": NUMBER,
        "allowed_amount": NUMBER,
        "adjustment_amount": NUMBER,
        "patient_responsibility": NUMBER,
        "payment_method": LOWERCASE_LABEL,
        "check_eft_number": PASSTHROUGH,
        "total_expected_collection": NUMBER.format(
            column="paid_amount + patient_responsibility"
        ),
        LOADED_AT: PASSTHROUGH,
    },
)

STG_PROVIDERS = StagingModel(
    "stg_providers",
    "providers",
    {
        "provider_id": PASSTHROUGH,
        "npi": PASSTHROUGH,
        "provider_name": TRIMMED_TEXT,
        "provider_type": LOWERCASE_LABEL,
        "specialty": TRIMMED_TEXT,
        "tax_id": PASSTHROUGH,
        "practice_name": TRIMMED_TEXT,
        "practice_state": UPPERCASE_CODE,
        "is_active": PASSTHROUGH,
        LOADED_AT: PASSTHROUGH,
    },
)

STG_PAYERS = StagingModel(
    "stg_payers",
    "payers",
    {
        "payer_id": PASSTHROUGH,
        "payer_name": TRIMMED_TEXT,
        "plan_type": LOWERCASE_LABEL,
        "payer_category": LOWERCASE_LABEL,
        "contract_effective_date": PASSTHROUGH,
        "contract_end_date": PASSTHROUGH,
        "contracted_rate_pct": NUMBER,
        "is_contract_active": "ifnull(contract_end_date >= {as_of}, true)",
        LOADED_AT: PASSTHROUGH,
    },
)

STG_PATIENTS = StagingModel(
    "stg_patients",
    "patients",
    {
        "patient_id": PASSTHROUGH,
        "date_of_birth": PASSTHROUGH,
        "gender": LOWERCASE_LABEL,
        "zip_code": PASSTHROUGH,
        "primary_payer_id": PASSTHROUGH,
        "secondary_payer_id": PASSTHROUGH,
        "coverage_start_date": PASSTHROUGH,
        "coverage_end_date": PASSTHROUGH,
        # Age is the difference in calendar years, ignoring birthdays; a null age falls into '65+'.
        "age_group": (
            f"CASE WHEN {_AGE} < 18 THEN 'pediatric' WHEN {_AGE} < 40 THEN '18-39' "
            f"WHEN {_AGE} < 65 THEN '40-64' ELSE '65+' END"
        ),
        "has_active_coverage": "ifnull(coverage_end_date >= {as_of}, true)",
        LOADED_AT: PASSTHROUGH,
    },
)

_RVU_COMPONENTS = ("rvu_work", "rvu_practice", "rvu_malpractice")

STG_PROCEDURES = StagingModel(
    "stg_procedures",
    "procedure_codes",
    {
        "procedure_code": UPPERCASE_CODE,
        # Two raw codes in one load may normalize to the same value; the dimension uses the raw code as a tiebreaker.
        "raw_procedure_code": "procedure_code",
        "procedure_description": TRIMMED_TEXT,
        "procedure_category": LOWERCASE_LABEL,
        "code_type": LOWERCASE_LABEL,
        "standard_charge": NUMBER,
        **dict.fromkeys(_RVU_COMPONENTS, NUMBER_OR_ZERO),
        "rvu_total": NUMBER.format(
            column=" + ".join(
                f"ifnull({component}, 0)" for component in _RVU_COMPONENTS
            )
        ),
        LOADED_AT: PASSTHROUGH,
    },
)

STAGING_MODELS = (
    STG_CLAIMS,
    STG_DENIALS,
    STG_PAYMENTS,
    STG_PROVIDERS,
    STG_PAYERS,
    STG_PATIENTS,
    STG_PROCEDURES,
)
