"""Check that reports run directly on the sources scan only the data they need and use no Python UDFs."""

import re

import pytest

from remitlake.jobs import JOBS
from remitlake.models.star import StarSchema
from remitlake.plans.incremental import filter_after_watermark

EXPECTED_TABLES_READ = {
    "service_after_submission": {"claims"},
    "aging_distribution": {"claims", "payments"},
    "overpaid_claims": {"claims", "payments"},
    "denied_without_denial": {"claims", "denials"},
    "denial_spike_weeks": {"claims", "denials", "payers"},
    "payment_method_mix": {"claims", "payments", "payers"},
    "revenue_trend": {"claims", "payments", "denials", "providers"},
    "payer_scorecard": {"claims", "payments", "denials", "payers"},
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", EXPECTED_TABLES_READ)
def test_unused_joins_and_columns_are_pruned(spark, sample_dir, capsys, job):
    plan = get_query_plan(JOBS[job](spark, sample_dir), capsys)
    scanned_tables = re.findall(r"Location: .*/(\w+)\.parquet", plan)
    assert set(scanned_tables) == EXPECTED_TABLES_READ[job]
    assert scanned_tables.count("claims") == 1
    assert not re.search("diagnosis_code|Cartesian|NestedLoop|Python", plan)


def test_watermark_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    new_loads_df = filter_after_watermark(
        StarSchema.over(spark, sample_dir).stg_claims, "2025-04-01 00:00:00"
    )
    assert "GreaterThan(_loaded_at,2025-04-01T00:00)" in get_query_plan(
        new_loads_df, capsys
    )


def test_claim_lines_are_shuffled_once_for_payment_and_denial_joins(
    spark, sample_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = StarSchema.over(session, sample_dir).fct_claims.select(
        "claim_key", "paid_amount", "denied_amount"
    )
    # Payments and denials are each shuffled twice: by their own ID and then by claim.
    assert len(re.findall(r"\(\d+\) Exchange", get_query_plan(fact_df, capsys))) == 5
