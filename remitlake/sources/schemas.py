"""Explicit schemas for the raw tables. Inference is avoided because numeric-looking codes must stay strings.

Source tables retain every load. A changed record reappears with the same ID and a later `_loaded_at`;
rows with the same ID and load timestamp are duplicates. All other columns are nullable.
"""

LOADED_AT = "_loaded_at"

LINE_KEY = ("claim_id", "claim_line_id")
CLAIM_KEY = ("claim_id",)
PAYMENT_KEY = ("payment_id",)
DENIAL_KEY = ("denial_id",)

_DECIMAL_TYPE = "decimal(12,4)"

SOURCE_SCHEMAS = {
    "claims": {
        "claim_id": "string",
        "claim_line_id": "string",
        "patient_id": "string",
        "provider_id": "string",
        "payer_id": "string",
        "procedure_code": "string",
        "diagnosis_code_primary": "string",
        "diagnosis_code_secondary": "string",
        "service_date": "date",
        "submission_date": "date",
        "billed_amount": _DECIMAL_TYPE,
        "claim_status": "string",
        "place_of_service_code": "string",
        LOADED_AT: "timestamp_ntz",
    },
    "denials": {
        "denial_id": "string",
        "claim_id": "string",
        "denial_date": "date",
        "denial_reason_code": "string",
        "remark_code": "string",
        "denied_amount": _DECIMAL_TYPE,
        "appeal_status": "string",
        "appeal_date": "date",
        "appeal_resolution_date": "date",
        LOADED_AT: "timestamp_ntz",
    },
    "payments": {
        "payment_id": "string",
        "claim_id": "string",
        "payer_id": "string",
        "payment_date": "date",
        "paid_amount": _DECIMAL_TYPE,
        "allowed_amount": _DECIMAL_TYPE,
        "adjustment_amount": _DECIMAL_TYPE,
        "patient_responsibility": _DECIMAL_TYPE,
        "payment_method": "string",
        "check_eft_number": "string",
        LOADED_AT: "timestamp_ntz",
    },
    "providers": {
        "provider_id": "string",
        "npi": "string",
        "provider_name": "string",
        "provider_type": "string",
        "specialty": "string",
        "tax_id": "string",
        "practice_name": "string",
        "practice_state": "string",
        "is_active": "boolean",
        LOADED_AT: "timestamp_ntz",
    },
    "payers": {
        "payer_id": "string",
        "payer_name": "string",
        "plan_type": "string",
        "payer_category": "string",
        "contract_effective_date": "date",
        "contract_end_date": "date",
        "contracted_rate_pct": _DECIMAL_TYPE,
        LOADED_AT: "timestamp_ntz",
    },
    "patients": {
        "patient_id": "string",
        "date_of_birth": "date",
        "gender": "string",
        "zip_code": "string",
        "primary_payer_id": "string",
        "secondary_payer_id": "string",
        "coverage_start_date": "date",
        "coverage_end_date": "date",
        LOADED_AT: "timestamp_ntz",
    },
    "procedure_codes": {
        "procedure_code": "string",
        "procedure_description": "string",
        "procedure_category": "string",
        "code_type": "string",
        "standard_charge": _DECIMAL_TYPE,
        "rvu_work": _DECIMAL_TYPE,
        "rvu_practice": _DECIMAL_TYPE,
        "rvu_malpractice": _DECIMAL_TYPE,
        LOADED_AT: "timestamp_ntz",
    },
}

LOOKUP_SCHEMAS = {
    "denial_codes": {
        "denial_code": "string",
        "denial_description": "string",
        "denial_category": "string",
    },
    "payer_contracts": {
        "payer_id": "string",
        "payer_name": "string",
        "plan_type": "string",
        "contract_rate_pct": "decimal(5,2)",
        "effective_date": "date",
        "termination_date": "date",
    },
}

# Maximum string length, in code points, of each length-limited lookup column.
LOOKUP_TEXT_LIMITS = {
    "denial_code": 10,
    "denial_description": 255,
    "denial_category": 50,
    "payer_id": 20,
}

# Schema for raw CSV deliveries, with one row per line of text.
LINES_SCHEMA = {
    "line_id": "bigint",
    "source_name": "string",
    "file_name": "string",
    "line": "string",
}

TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    **LOOKUP_SCHEMAS,
    "extract_lines": LINES_SCHEMA,
    "lookup_lines": LINES_SCHEMA,
}


def schema_of(table: str) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )


def get_id_column(table: str) -> str:
    """Return the name of a source table's ID column, which is always the first in its schema."""
    return next(iter(TABLE_SCHEMAS[table]))
