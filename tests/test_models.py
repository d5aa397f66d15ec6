"""Hand-computed test cases for rules that the SQL definitions cannot verify independently."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from remitlake.models.staging import STG_CLAIMS
from remitlake.models.star import StarSchema
from remitlake.quality.quarantine import (
    QUARANTINED_CLAIMS,
    VALID_CLAIMS,
    validate_claims,
)
from remitlake.settings import Settings
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import LOADED_AT
from tests.support import assert_same_rows, collect_sorted_tuples, write_tables

LOAD_METADATA = {LOADED_AT: datetime(2025, 6, 1)}


@pytest.fixture
def turkish_jvm(spark):
    """Set the default JVM locale to Turkish, where "i" does not uppercase to "I"."""
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    yield
    locale_class.setDefault(original_locale)


@pytest.mark.usefixtures("turkish_jvm")
def test_cleaning_trims_only_spaces_and_follows_unicode_case_rules(spark, tmp_path):
    raw_claim = {
        "claim_id": " a ",
        "procedure_code": " straße i\t ",
        "claim_status": " PAID\u00a0ΟΔΟΣ ",
        **LOAD_METADATA,
    }
    staged_df = StarSchema.over(
        spark, write_tables(tmp_path, claims=[raw_claim])
    ).stg_claims
    cleaned_df = staged_df.select(
        "claim_id", "procedure_code", "claim_status", "diagnosis_code_secondary"
    )
    assert collect_sorted_tuples(cleaned_df) == [
        (" a ", "STRASSE I\t", "paid\u00a0οδος", "")
    ]
    assert collect_sorted_tuples(STG_CLAIMS.clean(staged_df)) == collect_sorted_tuples(
        staged_df
    )


def test_mart_scores_for_single_payer_and_provider_month(spark, tmp_path):
    line = {
        "claim_line_id": "1",
        "payer_id": "Y",
        "provider_id": "V",
        "service_date": date(2025, 5, 1),
        **LOAD_METADATA,
    }
    line |= {"submission_date": date(2025, 5, 2), "billed_amount": Decimal(150)}
    payment = {
        "payment_id": "P",
        "claim_id": "A",
        "payment_date": date(2025, 5, 23),
        **LOAD_METADATA,
    }
    input_dir = write_tables(
        tmp_path,
        claims=[
            {**line, "claim_id": "A", "claim_status": "paid"},
            {**line, "claim_id": "B", "claim_status": "denied"},
        ],
        payments=[
            {**payment, "paid_amount": Decimal(100), "allowed_amount": Decimal(125)}
        ],
        payers=[{"payer_id": "Y", "contracted_rate_pct": Decimal(40), **LOAD_METADATA}],
        providers=[{"provider_id": "V", **LOAD_METADATA}],
    )
    star = StarSchema.over(spark, input_dir)
    # Collection rate is 1/3, denial rate is 1/2, and average days is (21 + 60) / 2: the unpaid line ages to the as-of date.
    payer = star.mart_payer_performance.first()
    assert (payer.avg_days_to_payment, payer.contract_performance_variance_pct) == (
        Decimal("40.5"),
        Decimal("-6.67"),
    )
    assert float(payer.payer_performance_score) == round(
        0.4 * 33.33 + 0.3 * 50 + 0.3 * 75, 1
    )
    assert (
        star.mart_revenue_kpis.first().revenue_health_score == 20 + 12.5 + 10 + 7.5 + 9
    )


def test_category_overrides_apply_to_denial_fact(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        denials=[
            {"denial_id": code, "denial_reason_code": code, **LOAD_METADATA}
            for code in "1234"
        ],
        denial_codes=[
            {
                "denial_code": code,
                "denial_description": "Text",
                "denial_category": "Usual",
            }
            for code in "12"
        ],
    )
    star = StarSchema.over(
        spark, input_dir, Settings(denial_category_overrides={"2": "Ours", "3": "Ours"})
    )
    assert collect_sorted_tuples(
        star.fct_denials.select("denial_id", "denial_description", "denial_category")
    ) == [
        ("1", "Text", "Usual"),
        ("2", "Text", "Ours"),
        ("3", "Unknown", "Ours"),
        ("4", "Unknown", "Uncategorized"),
    ]


def test_valid_and_quarantined_claims_reconcile_with_input(spark, store, awkward_dir):
    raw_df = Sources.from_folder(spark, awkward_dir).read("claims")
    for _ in range(2):
        validate_claims(raw_df, store)
    quarantined_df = store.read(QUARANTINED_CLAIMS).drop("reasons")
    assert quarantined_df.exceptAll(raw_df).isEmpty()
    assert_same_rows(
        store.read(VALID_CLAIMS).toArrow(),
        STG_CLAIMS.clean(raw_df.exceptAll(quarantined_df)).toArrow(),
    )
