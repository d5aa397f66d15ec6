"""Validate the ML models against held-out outcomes and brute-force reference solutions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from remitlake.ml import jobs
from remitlake.ml.outputs import ModelOutputs
from remitlake.ml.scorecard import Scorecard
from remitlake.ml.segments import FEATURES
from remitlake.sources.schemas import LOADED_AT
from tests.awkward import generate_edge_case_tables
from tests.support import (
    run_sql_definition,
    make_payment,
    collect_sorted_tuples,
    write_tables,
)

SPLIT = date(2025, 1, 1)
SETTLED = date(2025, 4, 1)
FIRST_WEEK = date(2025, 4, 7)


def compute_auc(scores, labels):
    positives = np.asarray(scores)[labels]
    negatives = np.asarray(scores)[~labels]
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def load_quality_metrics(store, model_name):
    return ModelOutputs(store, model_name).load("quality").first()


def test_denial_risk_auc_and_calibration_on_held_out_lines(spark, store, sample_dir):
    scores = jobs.denial_risk_model(
        spark, sample_dir, output_dir=store.root.location
    ).toPandas()
    held_out = scores[scores.submission_date < SETTLED]
    auc = compute_auc(held_out.denial_probability, held_out.was_denied)
    assert auc >= 0.68
    assert held_out.denial_probability.mean() == pytest.approx(
        held_out.was_denied.mean(), abs=0.04
    )
    assert load_quality_metrics(store, "denial_risk").roc_auc == pytest.approx(
        auc, abs=0.001
    )


def test_appeal_model_held_out_auc_and_expected_recovery(spark, store, sample_dir):
    scores = jobs.appeal_overturn_model(
        spark, sample_dir, output_dir=store.root.location
    ).toPandas()
    decided_appeals = scores[scores.appeal_status.isin(["overturned", "upheld"])]
    auc = compute_auc(
        decided_appeals.overturn_probability,
        decided_appeals.appeal_status == "overturned",
    )
    assert auc >= 0.68
    assert load_quality_metrics(store, "appeal_overturn").roc_auc == pytest.approx(
        auc, abs=0.001
    )
    recoverable_amount = scores.denied_amount.astype(float).fillna(0).clip(lower=0)
    assert np.allclose(
        scores.expected_recovery, scores.overturn_probability * recoverable_amount
    )


def test_payment_delay_model_beats_median_baseline(spark, store, sample_dir):
    scores = jobs.payment_delay_model(
        spark, sample_dir, output_dir=store.root.location
    ).toPandas()
    held_out = scores[scores.submission_date < SETTLED].dropna(subset="actual_days")
    paid_lines = (
        run_sql_definition("fct_claims", sample_dir)
        .to_pandas()
        .dropna(subset=["submission_date", "first_payment_date"])
    )
    median = paid_lines[
        paid_lines.submission_date < SPLIT
    ].days_to_first_payment.median()
    mae = (held_out.predicted_days - held_out.actual_days).abs().mean()
    assert mae <= 0.88 * (median - held_out.actual_days).abs().mean()
    assert load_quality_metrics(
        store, "payment_delay"
    ).mean_absolute_error == pytest.approx(mae)


SCORING_JOB_CASES = [
    (
        jobs.denial_risk_model,
        "fct_claims",
        "submission_date",
        "denial_probability BETWEEN 0 AND 1",
    ),
    (
        jobs.appeal_overturn_model,
        "current_denials",
        "denial_date",
        "overturn_probability BETWEEN 0 AND 1",
    ),
    (
        jobs.payment_delay_model,
        "fct_claims",
        "submission_date",
        "predicted_days BETWEEN 0 AND 10000",
    ),
]


@pytest.mark.parametrize(
    ("job", "definition", "dated_by", "in_range"),
    SCORING_JOB_CASES,
    ids=["denials", "appeals", "delays"],
)
@pytest.mark.parametrize("history", ["awkward_dir", "empty_dir"])
def test_saved_model_scores_all_recent_rows_regardless_of_training_data(
    request, spark, store, awkward_dir, history, job, definition, dated_by, in_range
):
    training_dir = request.getfixturevalue(history)
    initial_scores = job(spark, training_dir, output_dir=store.root.location)
    scores = job(spark, awkward_dir, output_dir=store.root.location, retrain=False)
    dates = (
        run_sql_definition(definition, awkward_dir)[dated_by].drop_null().to_pylist()
    )
    assert (
        scores.count()
        == scores.where(in_range).count()
        == sum(day >= SPLIT for day in dates)
    )
    assert collect_sorted_tuples(initial_scores) == (
        collect_sorted_tuples(scores) if training_dir == awkward_dir else []
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_adjusted_denial_rates_match_closed_form_ridge_regression(
    request, spark, tables
):
    input_dir = request.getfixturevalue(tables)
    lines = (
        run_sql_definition("fct_claims", input_dir)
        .to_pandas()
        .dropna(subset=["payer_key", "provider_key"])
    )
    design = pd.get_dummies(
        lines[["payer_key", "provider_key"]], prefix=["payer", "provider"], dtype=float
    )
    denied = lines.has_denial_history.astype(float)
    effects = np.linalg.solve(
        design.T @ design + 20 * np.eye(design.shape[1]),
        design.T @ (denied - denied.mean()),
    )

    actual = jobs.denial_driver_effects(spark, input_dir).toPandas()
    actual = actual.set_index(actual.entity_type + "_" + actual.entity_key)
    assert sorted(actual.index) == sorted(design.columns)
    actual = actual.loc[design.columns]
    assert np.abs(actual.adjusted_rate - denied.mean() - effects).max() < 1e-5
    assert (actual.line_count == design.sum()).all()
    assert np.allclose(actual.raw_rate, design.T @ denied / design.sum())


def test_segments_are_compact_and_means_are_published(spark, store, sample_dir):
    segments_df = jobs.provider_segments(
        spark, sample_dir, output_dir=store.root.location
    )
    providers = segments_df.toPandas().set_index("provider_key")
    lines = (
        run_sql_definition("fct_claims", sample_dir)
        .to_pandas()
        .astype({"billed_amount": float, "paid_amount": float})
    )
    by_provider = lines.groupby("provider_key")
    billed = by_provider.billed_amount.sum()
    line_counts = by_provider.size()
    expected = [
        100 * by_provider.has_denial_history.mean(),
        by_provider.days_to_first_payment.mean(),
        100 * by_provider.paid_amount.sum() / billed,
        billed / line_counts,
    ]
    expected = pd.concat(expected, axis=1, keys=FEATURES)[
        (line_counts >= 10) & (billed > 0)
    ]
    features = providers[list(FEATURES)]
    assert np.allclose(
        features.sort_index(), expected.assign(log_charge=np.log(expected.log_charge))
    )

    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(providers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == providers.segment).mean() >= 0.97
    assert np.choose(providers.segment, distances.T).sum() <= 0.6 * scaled.size
    means = (
        ModelOutputs(store, "provider_segment")
        .load("means")
        .toPandas()
        .sort_values("segment")
    )
    assert np.allclose(
        means[list(FEATURES)], features.groupby(providers.segment).mean()
    )


@pytest.mark.parametrize("providers", [1, 3])
def test_identical_providers_share_one_segment(spark, tmp_path, providers):
    provider_rows = [
        {"provider_id": str(n), LOADED_AT: datetime(2025, 1, 1)}
        for n in range(providers)
    ]
    claims = [
        {**provider, "claim_id": str(n), "billed_amount": Decimal(5)}
        for n, provider in enumerate(provider_rows * 10)
    ]
    segments_df = jobs.provider_segments(
        spark, write_tables(tmp_path, providers=provider_rows, claims=claims)
    )
    assert (
        collect_sorted_tuples(segments_df.select("avg_days", "segment"))
        == [(0, 0)] * providers
    )


@pytest.mark.parametrize(
    "job", [jobs.denial_driver_effects, jobs.provider_segments, jobs.cash_forecast]
)
def test_empty_sources_return_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_cash_forecast_tracks_weekly_totals_and_beats_naive_baseline(
    spark, store, data_dir
):
    input_dir = str(data_dir / "sf0.1")
    forecast = jobs.cash_forecast(
        spark, input_dir, output_dir=store.root.location
    ).toPandas()
    payments = (
        run_sql_definition("current_payments", input_dir)
        .to_pandas()
        .dropna(subset=["payer_id", "payment_date"])
    )
    week_starts = payments.payment_date.map(lambda day: day - timedelta(day.weekday()))
    weekly_cash = (
        payments.paid_amount.astype(float)
        .groupby([payments.payer_id, week_starts])
        .sum()
        .to_dict()
    )
    actual = np.array(
        [
            weekly_cash.get(key, 0)
            for key in zip(forecast.payer_id, forecast.week_start, strict=True)
        ]
    )
    naive_forecast = np.array(
        [
            weekly_cash.get((payer, FIRST_WEEK - timedelta(7)), 0)
            for payer in forecast.payer_id
        ]
    )
    errors = forecast.forecast_paid - actual

    assert (
        len(forecast)
        == 8 * payments[payments.payment_date < FIRST_WEEK].payer_id.nunique()
    )
    assert np.allclose(forecast.actual_paid.astype(float), actual)
    assert errors.groupby(forecast.week_start).sum().abs().sum() <= 0.25 * actual.sum()
    assert errors.abs().sum() <= np.abs(naive_forecast - actual).sum()
    assert load_quality_metrics(store, "cash").payer_week_error == pytest.approx(
        errors.abs().sum() / actual.sum()
    )


def test_future_payments_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    payments = [
        (
            {**row, "paid_amount": Decimal(7)}
            if (row["payment_date"] or date.min) >= FIRST_WEEK
            else row
        )
        for row in generate_edge_case_tables(seed=1)["payments"]
    ]
    altered_dir = write_tables(tmp_path, payments=payments)
    original_df, altered_df = (
        jobs.cash_forecast(spark, input_dir) for input_dir in (awkward_dir, altered_dir)
    )
    assert collect_sorted_tuples(
        original_df.drop("actual_paid")
    ) == collect_sorted_tuples(altered_df.drop("actual_paid").dropna())
    assert collect_sorted_tuples(original_df) != collect_sorted_tuples(altered_df)


def test_payment_older_than_one_year_affects_forecast(spark, tmp_path):
    def run_forecast(oldest_amount):
        amounts = {
            weeks_ago: oldest_amount if weeks_ago == 60 else 100 + 50 * (weeks_ago % 2)
            for weeks_ago in range(1, 61)
        }
        payments = [
            make_payment(
                str(n),
                "A",
                payer_id="Y",
                payment_date=FIRST_WEEK - timedelta(weeks=n),
                paid_amount=Decimal(paid),
            )
            for n, paid in amounts.items()
        ]
        return (
            jobs.cash_forecast(spark, write_tables(tmp_path, payments=payments))
            .first()
            .forecast_paid
        )

    assert run_forecast(300) > run_forecast(100)


def test_training_raises_on_non_convergence(spark):
    training_df = spark.range(200).selectExpr(
        "id", "string(id % 7) AS code", "id % 7 < id % 5 AS outcome"
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        Scorecard(["code"], ["id"], "outcome", "id", diverged_after=1).train(
            training_df
        )
