"""Training and scoring jobs over a directory of Parquet sources.

Models train on records before `split` and score records from that date on. The model, scores and
evaluation report are written to the `ml` layer under `output_dir`, or to scratch space if it is not set.
With `retrain=False`, a job scores with the model saved there by a previous run.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, lit

from remitlake.ml import delay, effects, evaluation, features, forecast, segments
from remitlake.ml.features import APPEAL_OVERTURN_SCORECARD, DENIAL_RISK_SCORECARD
from remitlake.ml.outputs import ModelOutputs
from remitlake.models.star import StarSchema
from remitlake.settings import DEFAULT_SETTINGS, Settings
from remitlake.sources.schemas import DENIAL_KEY, LINE_KEY
from remitlake.storage.scratch import materialize
from remitlake.storage.store import TableStore

DEFAULT_SPLIT_DATE = date(2025, 1, 1)
DEFAULT_FIRST_WEEK = date(2025, 4, 7)
# Lines submitted within this period are excluded from evaluation because their labels may not be final.
LABEL_MATURITY_PERIOD = timedelta(weeks=13)


def denial_driver_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute payer denial rates adjusted for provider mix, and provider denial rates adjusted for payer mix."""
    return effects.compute_adjusted_denial_rates(
        StarSchema.over(spark, source_dir).fct_claims
    )


def denial_risk_model(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    split: date = DEFAULT_SPLIT_DATE,
    retrain: bool = True,
) -> DataFrame:
    """Predict the denial probability of each recently submitted line."""
    outputs = ModelOutputs(TableStore(spark, output_dir), "denial_risk")
    lines = materialize(
        features.build_denial_risk_examples(
            StarSchema.over(spark, source_dir, settings)
        )
    )
    submission_date = col("submission_date")
    label = col(DENIAL_RISK_SCORECARD.label)
    if retrain:
        outputs.save(
            "model", DENIAL_RISK_SCORECARD.train(lines.filter(submission_date < split))
        )

    scored = DENIAL_RISK_SCORECARD.score(
        outputs.load("model"),
        lines.filter(submission_date >= split),
        "denial_probability",
    )
    scores = outputs.save(
        "scores", scored.select(*LINE_KEY, submission_date, "denial_probability", label)
    )
    mature_scores = scores.filter(
        submission_date < settings.as_of - LABEL_MATURITY_PERIOD
    )
    outputs.report(
        evaluation.evaluate_classifier(mature_scores, "denial_probability", label)
    )
    return scores


def appeal_overturn_model(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    split: date = DEFAULT_SPLIT_DATE,
    retrain: bool = True,
) -> DataFrame:
    """Predict each recent denial's probability of being overturned on appeal, and the expected recovery."""
    outputs = ModelOutputs(TableStore(spark, output_dir), "appeal_overturn")
    denials = materialize(
        features.build_appeal_examples(StarSchema.over(spark, source_dir, settings))
    )
    denial_date = col("denial_date")
    label = col(APPEAL_OVERTURN_SCORECARD.label)
    if retrain:
        outputs.save(
            "model",
            APPEAL_OVERTURN_SCORECARD.train(
                denials.filter((denial_date < split) & label.isNotNull())
            ),
        )

    scored = APPEAL_OVERTURN_SCORECARD.score(
        outputs.load("model"),
        denials.filter(denial_date >= split),
        "overturn_probability",
    )
    probability = col("overturn_probability")
    expected_recovery = (probability * greatest("denied_amount", lit(0))).alias(
        "expected_recovery"
    )
    with_recovery = scored.select(
        *DENIAL_KEY,
        "appeal_status",
        "denied_amount",
        probability,
        expected_recovery,
        label,
    )
    scores = outputs.save("scores", with_recovery)
    outputs.report(
        evaluation.evaluate_classifier(
            scores.filter(label.isNotNull()), "overturn_probability", label
        )
    )
    return scores.drop(APPEAL_OVERTURN_SCORECARD.label)


def payment_delay_model(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    split: date = DEFAULT_SPLIT_DATE,
    retrain: bool = True,
) -> DataFrame:
    """Predict days to payment for each recently submitted line."""
    outputs = ModelOutputs(TableStore(spark, output_dir), "payment_delay")
    lines = materialize(
        features.build_payment_delay_examples(
            StarSchema.over(spark, source_dir, settings)
        )
    )
    submission_date = col("submission_date")
    if retrain:
        outputs.save(
            "model",
            delay.train(
                lines.filter((submission_date < split) & isnotnull("actual_days"))
            ),
        )

    model = outputs.load("model")
    scored = delay.predict(model, lines.filter(submission_date >= split))
    scores = outputs.save(
        "scores",
        scored.select(*LINE_KEY, submission_date, "predicted_days", "actual_days"),
    )
    mature_scores = scores.filter(
        submission_date < settings.as_of - LABEL_MATURITY_PERIOD
    )
    outputs.report(
        evaluation.compute_mean_absolute_error(
            mature_scores, "predicted_days", "actual_days", delay.overall_median(model)
        )
    )
    return scores


def provider_segments(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster providers into five segments by denial rate, days to payment, collection rate and average charge."""
    outputs = ModelOutputs(TableStore(spark, output_dir), "provider_segment")
    profiles = segments.build_provider_profiles(
        StarSchema.over(spark, source_dir, settings).fct_claims
    )
    members = outputs.save("members", segments.with_segments(profiles))
    outputs.save("means", segments.summarize_segments(members))
    return members


def cash_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    first_week: date = DEFAULT_FIRST_WEEK,
    weeks: int = 8,
) -> DataFrame:
    """Forecast each payer's weekly cash starting at `first_week`, alongside the actuals."""
    outputs = ModelOutputs(TableStore(spark, output_dir), "cash")
    payments = StarSchema.over(spark, source_dir).current_payments
    weekly_forecast = outputs.save(
        "forecast", forecast.forecast_weekly_cash(payments, first_week, weeks)
    )
    outputs.report(evaluation.evaluate_forecast(weekly_forecast))
    return weekly_forecast.drop("naive_paid")
