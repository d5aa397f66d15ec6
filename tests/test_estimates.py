"""Compare approximate distinct counts and quantiles with exact, brute-force results."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest

from remitlake.analytics import jobs
from remitlake.sources.schemas import LOADED_AT
from tests.support import run_sql_definition, write_tables

SOURCE_DIR_FIXTURES = ["crowded_dir", "sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Create source tables with more rows for one payer and month than the sketches can represent exactly."""
    delays = np.random.default_rng(0).lognormal(5, 1, 60_000).astype(int).tolist()
    base_date = date(2025, 1, 1)
    common_fields = {
        "payer_id": "Y",
        "service_date": base_date,
        "payment_date": base_date,
        LOADED_AT: datetime(2025, 1, 1),
    }
    claims = [
        {
            "claim_id": str(n),
            "patient_id": str(n // 2),
            "submission_date": base_date - timedelta(delay),
            **common_fields,
        }
        for n, delay in enumerate(delays)
    ]
    payments = [
        {"payment_id": str(n), "claim_id": str(n), **common_fields}
        for n in range(len(delays))
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), claims=claims, payments=payments
    )


@pytest.mark.parametrize("tables", SOURCE_DIR_FIXTURES)
def test_patient_estimates_are_within_three_percent(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    patients_by_group = defaultdict(list)
    for row in (
        run_sql_definition("stg_claims", source_dir)
        .select(["patient_id", "payer_id", "service_date"])
        .drop_null()
        .to_pylist()
    ):
        for group in product(
            (row["payer_id"], None), (row["service_date"].replace(day=1), None)
        ):
            patients_by_group[group].append(row["patient_id"])
    estimates = jobs.approx_patient_reach(spark, source_dir).collect()
    assert len(estimates) == len(patients_by_group)
    for payer, month, row_count, estimate in estimates:
        assert row_count == len(patients_by_group[payer, month])
        assert estimate == pytest.approx(
            len(set(patients_by_group[payer, month])), rel=0.03, abs=2
        )


@pytest.mark.parametrize("tables", SOURCE_DIR_FIXTURES)
def test_payment_quantiles_are_observed_values_within_half_a_percentile(
    request, spark, tables
):
    source_dir = request.getfixturevalue(tables)
    delays_by_group = defaultdict(list)
    for row in run_sql_definition("fct_payments", source_dir).to_pylist():
        if row["days_to_payment"] is not None:
            paid_date = row["payment_date"]
            delays_by_group[
                row["payer_key"],
                date(paid_date.year, (paid_date.month - 1) // 3 * 3 + 1, 1),
            ].append(row["days_to_payment"])
    estimates = jobs.approx_payment_speed(spark, source_dir).collect()
    assert len(estimates) == len(delays_by_group)
    for payer, quarter, payment_count, *quantiles in estimates:
        delays = np.array(delays_by_group[payer, quarter])
        assert payment_count == len(delays)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in delays
            assert (
                (delays < value).mean() - 0.005
                <= probability
                <= (delays <= value).mean() + 0.005
            )
