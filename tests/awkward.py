"""Generate small synthetic source tables with a high density of edge cases.

IDs are drawn from small pools to force key collisions, and any column except the load time may be null.
Amounts, dates and load times fall on the thresholds, rounding ties and cutoffs used by the jobs.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from remitlake.sources.schemas import LOADED_AT, LOOKUP_SCHEMAS, SOURCE_SCHEMAS

NULL_FRACTION = 0.08

CLAIM_IDS = [f"C{n}" for n in range(150)] + [
    "",
    " C1",
    "c1",
    "Ç",
    "～",
    "\U0001f600",
    "A",
    "A-1",
]
PATIENT_IDS = ["M0"] * 8 + [f"M{n}" for n in range(1, 14)] + [""]
PROVIDER_IDS = ["V0"] * 12 + [f"V{n}" for n in range(1, 24)] + [""]
PAYER_IDS = ["Y0"] * 6 + [f"Y{n}" for n in range(1, 8)] + [""]
PROCEDURES = ["a1", "A1", " A1 "] * 3 + [
    "02823",
    "B2\t",
    "B2",
    "é3",
    "",
    "D4",
    "E5",
    "F6",
]
REASONS = ["1", "16", "016", " 45", "999", "22", "q2", "151", "2", "", "242"]

AMOUNTS = [
    *(
        "0",
        "0.0049",
        "0.005",
        "-0.005",
        "0.01",
        "-12.345",
        "1.005",
        "80",
        "100",
        "105",
        "105.01",
        "160",
        "200",
    ),
    *(
        "249.995",
        "999.995",
        "1000",
        "4999.9949",
        "4999.995",
        "5000.01",
        "10000",
        "999999.0049",
        "999999.005",
    ),
]
DAYS = [
    *(
        date(2025, 7, 1) - timedelta(age)
        for age in (-3, 0, 1, 15, 16, 30, 31, 45, 46, 60, 61, 90, 91, 120, 121)
    ),
    *(date(2025, 7, 1) - timedelta(age) for age in (180, 181, 182, 365, 366)),
    date(2024, 2, 29),
    date(2023, 5, 20),
]
LOAD_TIMES = [
    datetime(2023, 3, 1),
    datetime(2023, 7, 31, 23, 59, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 2, 14, 8),
    datetime(2025, 4, 1),
    datetime(2025, 6, 8),
    datetime(2025, 6, 29, 23, 59, 59, 500000),
]
NAMES = ["Ada", " Ada", "Ada\u00a0", 'Bo "B", Ltd.', "Ζωή", ""]
RATES = ["0", "39.995", "40", "59.9949", "60", "79.995", "50.5", "-3"]
RVU_VALUES = ["0", "0.334", "0.3349", "1", "4.995", "5", "-1"]

VALUES_BY_COLUMN = {
    "claim_id": CLAIM_IDS,
    "claim_line_id": ["1", "1", "1", "2", "10", "", "1-1", "_null_"],
    "payment_id": [f"P{n}" for n in range(260)] + [""],
    "denial_id": [f"D{n}" for n in range(220)] + [""],
    "patient_id": PATIENT_IDS,
    "provider_id": PROVIDER_IDS,
    "payer_id": PAYER_IDS,
    "primary_payer_id": PAYER_IDS,
    "secondary_payer_id": PAYER_IDS + [None] * 5,
    "procedure_code": PROCEDURES,
    "denial_reason_code": REASONS,
    "claim_status": [
        "submitted",
        "accepted",
        "appealed",
        " Paid",
        "paid",
        "paid\t",
        "DENIED ",
        "",
        "lost",
    ],
    "appeal_status": [
        "none",
        "NONE ",
        "submitted",
        "in_review",
        "Overturned",
        "overturned",
        "upheld",
        "",
    ],
    "payment_method": ["eft", " EFT", "check", "virtual_card", "cash", ""],
    "check_eft_number": ["T1", "T1", "T2", ""],
    "npi": [f"{n:03d}" for n in range(22)] + [""] * 3,
    "tax_id": [f"{n:03d}" for n in range(22)] + [""] * 3,
    "specialty": [
        "Pediatrics",
        " Pediatrics ",
        "pediatrics",
        "Cardiology",
        "Neurosurgery",
        "Urgent Care",
        "Pathology",
    ],
    "payer_category": [
        "commercial",
        " Commercial",
        "GOVERNMENT",
        "government",
        "self_pay",
        "",
    ],
    "date_of_birth": [
        date(year, 12, 31) for year in (2008, 2007, 1986, 1985, 1961, 1960, 1900)
    ],
    "contracted_rate_pct": list(map(Decimal, RATES)),
    "contract_rate_pct": list(map(Decimal, ("0", "50", "50.5", "99.99"))),
    **dict.fromkeys(
        ("rvu_work", "rvu_practice", "rvu_malpractice"), list(map(Decimal, RVU_VALUES))
    ),
}
VALUES_BY_TYPE = {
    "string": NAMES,
    "date": DAYS,
    "boolean": [True, False],
    "decimal(12,4)": list(map(Decimal, AMOUNTS)),
    "timestamp_ntz": LOAD_TIMES,
}
ROW_COUNTS = {
    "claims": 700,
    "payments": 420,
    "denials": 330,
    "providers": 70,
    "payers": 16,
    "patients": 28,
    "procedure_codes": 18,
}

# Deliberately corrupted CSV fields.
MALFORMED_FIELDS = [
    *(
        '"open',
        'in"side',
        '"closed"late',
        "x,y",
        "N/A",
        "$1.00",
        "1.",
        ".5",
        "+1",
        "1e3",
        "123456789",
        "1.23456",
        " 1",
    ),
    *(
        "2025-02-30",
        "2025-1-5",
        "0000-01-01",
        "01/02/2025",
        "2025-01-01 24:00:00",
        "2025-01-01T00:00:00",
    ),
    *("yes", "x" * 256),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {name: _generate_loads(rng, name) for name in SOURCE_SCHEMAS}
    tables["claims"].append(
        {
            "claim_id": "C1",
            "claim_line_id": "late",
            LOADED_AT: datetime(2025, 7, 1, 0, 0, 0, 1),
        }
    )
    denial_codes = ("1", "16", "45", "Q2", "2", "")
    tables["denial_codes"] = [
        {**_row(rng, LOOKUP_SCHEMAS["denial_codes"]), "denial_code": code}
        for code in denial_codes
    ]
    tables["payer_contracts"] = [
        _row(rng, LOOKUP_SCHEMAS["payer_contracts"]) for _ in range(40)
    ] * 2
    return {
        **tables,
        "extract_lines": _lines(rng, tables, SOURCE_SCHEMAS),
        "lookup_lines": _lines(rng, tables, LOOKUP_SCHEMAS),
    }


def _row(rng: random.Random, schema: dict[str, str]) -> dict:
    def generate_value(name: str):
        is_null = name != LOADED_AT and rng.random() < NULL_FRACTION
        return (
            None
            if is_null
            else rng.choice(VALUES_BY_COLUMN.get(name) or VALUES_BY_TYPE[schema[name]])
        )

    return {name: generate_value(name) for name in schema}


def _generate_loads(rng: random.Random, source: str) -> list[dict]:
    """Generate random rows. As the sources guarantee, rows with the same key and load time are exact duplicates."""
    key_columns = list(SOURCE_SCHEMAS[source])[: 2 if source == "claims" else 1]
    first_seen = {}
    random_rows = (_row(rng, SOURCE_SCHEMAS[source]) for _ in range(ROW_COUNTS[source]))
    rows = [
        first_seen.setdefault(
            tuple(row[name] for name in [*key_columns, LOADED_AT]), row
        )
        for row in random_rows
    ]
    return rows + rng.choices(rows, k=len(rows) // 10)


def _lines(
    rng: random.Random,
    tables: dict[str, list[dict]],
    schemas: dict[str, dict[str, str]],
) -> list[dict]:
    def format_field(value) -> str:
        if rng.random() < 0.03:
            return rng.choice(MALFORMED_FIELDS)
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.05
            else text
        )

    lines = [("unknown_table", "a,b")]
    for name, columns in schemas.items():
        records = [
            ",".join(format_field(row.get(column)) for column in columns)
            for row in tables[name]
        ]
        lines += [(name, line) for line in (",".join(columns), "", " ", *records)]
    return [
        {
            "line_id": line_id,
            "source_name": name,
            "file_name": f"{name}_{line_id % 3}.csv",
            "line": line,
        }
        for line_id, (name, line) in enumerate(lines)
    ]
