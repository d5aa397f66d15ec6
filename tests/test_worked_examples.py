"""Test jobs against hand-calculated results, derived from the business rules independently of the SQL definitions."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from remitlake.jobs import JOBS
from remitlake.models.currency import convert_remittances_to_dollars
from remitlake.reports.release import CLAIMS_RELEASE, publish_release
from remitlake.settings import Settings
from remitlake.sources.reader import Sources
from remitlake.sources.schemas import LOADED_AT
from tests.support import (
    EARLY,
    LATE,
    make_denial,
    line,
    make_payment,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the named job on a dict of source tables with the given options."""
    return lambda job_name, tables, **options: JOBS[job_name](
        spark, write_tables(tmp_path, **tables), **options
    )


def test_days_in_ar_averages_over_available_payer_months(run):
    charges = {
        date(2025, 1, 5): 310,
        date(2025, 2, 5): 280,
        date(2025, 3, 5): 310,
        date(2025, 4, 5): 300,
    }
    claims = [
        line(str(day), submission_date=day, billed_amount=Decimal(amount))
        for day, amount in charges.items()
    ]
    payments = [
        make_payment(
            str(month),
            "any",
            payment_date=date(2025, month, 1),
            paid_amount=Decimal(200),
        )
        for month in (2, 5)
    ]
    trend_df = run(
        "days_in_ar_trend",
        {"claims": claims, "payments": payments},
        settings=Settings(date(2025, 5, 30)),
    )
    # Charges average $10 per day. May is excluded because the month is incomplete.
    assert collect_sorted_tuples(trend_df.drop("payer_id")) == [
        (date(2025, 1, 1), 310, 310, 31),
        (date(2025, 2, 1), 390, 590, 39),
        (date(2025, 3, 1), 700, 900, 70),
        (date(2025, 4, 1), 1000, 890, 100),
    ]


def test_credit_balances_flag_rounding_and_unknown_charges(run):
    claims = [line("refund"), line("cents"), line("partly"), line("owing")]
    claims.append(line("partly", claim_line_id="2", billed_amount=None))
    amounts_by_claim = {
        "refund": ("120", "5"),
        "cents": ("60", "40.02"),
        "partly": ("150", "0"),
        "owing": ("60", "40"),
    }
    payments = [
        make_payment(
            key, key, paid_amount=Decimal(paid), adjustment_amount=Decimal(adjustment)
        )
        for key, (paid, adjustment) in amounts_by_claim.items()
    ]
    credits_df = run("credit_balances", {"claims": claims, "payments": payments})
    assert collect_sorted_tuples(
        credits_df.select(
            "claim_id",
            "credit_amount",
            "refund_due",
            "is_rounding",
            "has_unknown_charge",
        )
    ) == [
        ("cents", Decimal("0.02"), 0, True, False),
        ("partly", 50, 50, False, True),
        ("refund", 25, 20, False, False),
    ]


def test_master_records_are_counted_and_staged(run):
    provider = {
        "provider_id": "V",
        "provider_name": " Ann ",
        "provider_type": " Individual",
        "practice_state": "ca ",
    }
    patient = {
        "patient_id": "M",
        "gender": " F",
        "date_of_birth": date(2007, 12, 31),
        LOADED_AT: EARLY,
    }
    tables = {
        "providers": [
            {**provider, "tax_id": "007", LOADED_AT: EARLY},
            {LOADED_AT: EARLY},
        ],
        "patients": [
            patient,
            {**patient, "coverage_end_date": date(2025, 6, 30), LOADED_AT: LATE},
        ],
    }
    assert collect_sorted_tuples(
        run("source_row_counts", tables).filter("row_count > 0")
    ) == [("patients", 2), ("providers", 2)]
    assert collect_sorted_tuples(
        run("stg_providers", tables).select(*provider, "tax_id")
    ) == [("V", "Ann", "individual", "CA", "007")]
    patients_df = run("stg_patients", tables).select(
        "gender", "age_group", "has_active_coverage"
    )
    assert collect_sorted_tuples(patients_df) == [
        ("f", "18-39", False),
        ("f", "18-39", True),
    ]


CROSS_CHECK_RECORDS = {
    "claims": [
        *map(line, ("at limit", "overpaid", "denied early", "mixed")),
        line("served late", service_date=date(2024, 1, 4)),
        line("served that day", service_date=date(2024, 1, 1)),
        line("explained", claim_status="denied"),
        line("mixed", claim_line_id="2", claim_status="denied"),
    ],
    "payments": [
        make_payment("1", "at limit", paid_amount=Decimal(105)),
        make_payment("2", "overpaid", paid_amount=Decimal("105.01")),
    ],
    "denials": [
        make_denial("1", "denied early", denial_date=date(2023, 12, 30)),
        make_denial("2", "explained"),
    ],
}


@pytest.mark.parametrize(
    ("job", "detail", "expected"),
    [
        ("overpaid_claims", "overpayment_pct", ("overpaid", Decimal("5.01"))),
        ("service_after_submission", "days_diff", ("served late", -3)),
        ("denial_before_submission", "days_diff", ("denied early", -2)),
        ("denied_without_denial", "claim_line_id", ("mixed", "2")),
        ("closed_claims_in_aging", "closed_line_id", ("mixed", "2")),
    ],
)
def test_cross_check_returns_only_the_violating_row(run, job, detail, expected):
    assert collect_sorted_tuples(
        run(job, CROSS_CHECK_RECORDS).select("claim_id", detail)
    ) == [expected]


@pytest.mark.parametrize("fact", ["fct_denials", "fct_payments"])
def test_only_catch_up_joins_events_to_late_arriving_claim_lines(run, fact):
    tables = {
        "claims": [line("A", LATE)],
        "payments": [make_payment("1", "A")],
        "denials": [make_denial("1", "A")],
    }
    assert collect_sorted_tuples(
        run(f"{fact}_incremental", tables).select("claim_line_id", "billed_amount")
    ) == [(None, None)]
    assert collect_sorted_tuples(
        run(f"{fact}_catch_up", tables).select("claim_line_id", "billed_amount")
    ) == [("1", 100)]


def test_reports_accept_custom_filters_and_precision(run):
    attributes_by_id = {"A": ("Pediatrics", "government"), "B": ("Urgent Care", None)}
    master_records = [
        {
            "provider_id": key,
            "payer_id": key,
            "specialty": specialty,
            "payer_category": category,
            LOADED_AT: EARLY,
        }
        for key, (specialty, category) in attributes_by_id.items()
    ]
    tables = {
        "claims": [
            line(
                key,
                provider_id=key,
                payer_id=key,
                procedure_code="X",
                billed_amount=Decimal(150),
            )
            for key in attributes_by_id
        ],
        "payments": [make_payment("1", "A")],
        "procedure_codes": [{"procedure_code": "X", LOADED_AT: EARLY}],
        **dict.fromkeys(("providers", "payers"), master_records),
    }
    leaderboard_df = run(
        "provider_leaderboard", tables, specialty_categories=["Emergency"]
    )
    assert collect_sorted_tuples(leaderboard_df.select("specialty", "score_rank")) == [
        ("Urgent Care", 1)
    ]
    quadrants_df = run("payer_quadrants", tables, payer_categories=[]).select(
        "payer_category", "median_collection_rate"
    )
    assert collect_sorted_tuples(quadrants_df) == [
        ("government", Decimal("13.35")),
        (None, Decimal("13.35")),
    ]
    assert run(
        "procedure_yield", tables, rate_places=3
    ).first().collection_rate_pct == Decimal("13.333")


def test_large_worklist_is_ranked_across_partitions(run):
    claims = [
        line(str(amount), billed_amount=Decimal(amount)) for amount in range(1, 1501)
    ]
    worklist_df = run("collections_worklist", {"claims": claims}, lines_per_payer=1200)
    assert dict(worklist_df.select("priority", "outstanding_balance").collect()) == {
        n: 1501 - n for n in range(1, 1201)
    }


def test_cents_to_dollars_conversion_rounds_once(spark, tmp_path):
    payment = make_payment(
        "1", "A", paid_amount=Decimal("149.5"), allowed_amount=Decimal("-0.5")
    )
    payments_df = Sources.from_folder(
        spark, write_tables(tmp_path, payments=[payment])
    ).read("payments")
    assert collect_sorted_tuples(
        convert_remittances_to_dollars(payments_df, "cents")
    ) == [("1", Decimal("1.50"), Decimal("-0.01"), 0, 0, 1, EARLY)]


def test_survival_curve_censors_open_lines(run):
    claims = [
        line("A"),
        line("B", submission_date=date(2025, 6, 6)),
        line("C"),
        line("D"),
    ]
    payment_dates = {
        "A": date(2024, 1, 11),
        "C": date(2024, 1, 31),
        "D": date(2024, 2, 10),
    }
    payments = [
        make_payment(claim_id, claim_id, payment_date=day)
        for claim_id, day in payment_dates.items()
    ]
    curve_df = run(
        "payment_survival_curve", {"claims": claims, "payments": payments}
    ).drop("payer_key")
    assert collect_sorted_tuples(curve_df) == [
        (10, 4, 1, 0, 0.75),
        (25, 3, 0, 1, 0.75),
        (30, 2, 1, 0, 0.375),
        (40, 1, 1, 0, 0.0),
    ]


def test_reserve_falls_back_from_payer_rate_to_aging_bucket_rate(run):
    claims = [
        line("A", payer_id="large"),
        line("B", payer_id="large"),
        line("C", payer_id="small"),
    ]
    claims += [
        line("D", LATE, payer_id="small"),
        line("E", LATE, payer_id="small", submission_date=date(2025, 6, 30)),
    ]
    payments = [
        make_payment("1", "A", LATE),
        make_payment("2", "C", LATE, paid_amount=Decimal(500)),
    ]
    assert collect_sorted_tuples(
        run(
            "ar_reserve_estimate", {"claims": claims, "payments": payments}, min_lines=2
        )
    ) == [
        ("large", "121+ days", 2, 160, "payer", 20, 32, 128),
        ("small", "0-30 days", 1, 100, "none", 0, 0, 100),
        (
            "small",
            "121+ days",
            1,
            100,
            "bucket",
            Decimal("46.67"),
            Decimal("46.67"),
            Decimal("53.33"),
        ),
    ]


def test_restatement_reconciles_closed_month_to_current_total(run):
    before_close = datetime(2024, 2, 10, 23, 59)
    after_close = datetime(2024, 2, 11)
    payments = [
        make_payment("corrected", "A", before_close),
        make_payment("corrected", "A", after_close, paid_amount=Decimal(45)),
        make_payment("late", "A", after_close, paid_amount=Decimal(7)),
        make_payment("moved", "A", before_close),
        make_payment("moved", "A", LATE, payment_date=date(2024, 2, 1)),
        make_payment("not closed", "A", LATE, payment_date=date(2025, 6, 1)),
    ]
    assert collect_sorted_tuples(
        run("closed_month_restatement", {"payments": payments})
    ) == [
        ("payments", date(2024, 1, 1), 80, 7, 0, 40, 5, 52),
        ("payments", date(2024, 2, 1), 0, 0, 40, 0, 0, 40),
    ]


def test_release_masks_small_groups_in_two_passes_and_enforces_min_group_size(
    run, store
):
    # The patients and the secret are synthetic test data.
    demographics = {
        "A": ("f", "10001"),
        "B": ("f", "10002"),
        "C": ("f", "20001"),
        "D": ("f", "30001"),
        "E": ("m", "10001"),
    }
    patients = [
        {
            "patient_id": patient_id,
            "gender": gender,
            "zip_code": zip_code,
            LOADED_AT: EARLY,
        }
        for patient_id, (gender, zip_code) in demographics.items()
    ]
    tables = {
        "patients": patients,
        "claims": [
            line(str(i), patient_id=patient_id)
            for i, patient_id in enumerate("ABCDEEX")
        ],
    }
    release_df = run(
        "pseudonymous_claims_release", tables, secret="pepper", min_patients=2
    )
    patient_id_by_token = {
        sha256(f"pepper:patient:{patient_id}".encode()).hexdigest(): patient_id
        for patient_id in demographics
    }
    assert sorted(
        (patient_id_by_token.get(row.patient_token, "?"), row.gender, row.zip3)
        for row in release_df.collect()
    ) == [
        ("?", None, None),
        ("A", "f", "100"),
        ("B", "f", "100"),
        ("C", "f", None),
        ("D", "f", None),
        *[("E", None, None)] * 2,
    ]
    with pytest.raises(ValueError, match="fewer than 3"):
        publish_release(store, release_df, min_patients=3)
    assert store.current(CLAIMS_RELEASE) is None
