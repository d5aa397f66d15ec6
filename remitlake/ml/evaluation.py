"""Single-row evaluation reports on held-out data. Metrics that are undefined for the data are null."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide


def evaluate_classifier(
    scored: DataFrame, probability_col: str, label: Column
) -> DataFrame:
    """Compute ROC AUC and calibration from a histogram of 10,001 probability bins."""
    histogram = scored.groupBy(F.round(probability_col, 4).alias("step")).agg(
        count_if(label).alias("positives"),
        count_if(~label).alias("negatives"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - col("negatives") / 2
    )
    return histogram.withColumn("outranked", negatives_below).selectExpr(
        "ifnull(sum(positives + negatives), 0) AS held_out_rows",
        "try_divide(try_divide(sum(positives * outranked), sum(positives)), sum(negatives)) AS roc_auc",
        "try_divide(sum(expected), sum(positives + negatives)) AS mean_probability",
        "try_divide(sum(positives), sum(positives + negatives)) AS positive_share",
    )


def compute_mean_absolute_error(
    scored: DataFrame, prediction_col: str, actual_col: str, baseline: Column
) -> DataFrame:
    """Compute the mean absolute error of a prediction and of a baseline for comparison."""
    errors = scored.select(
        F.abs(col(prediction_col) - col(actual_col)).alias("error"),
        F.abs(baseline - col(actual_col)).alias("baseline_error"),
    )
    return errors.agg(
        count("error").alias("held_out_rows"),
        avg("error").alias("mean_absolute_error"),
        avg("baseline_error").alias("baseline_error"),
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute absolute error as a fraction of actual cash (WAPE) for weekly totals, payer-weeks and the naive forecast."""
    weekly_errors = forecast.groupBy("week_start").agg(
        expr("sum(actual_paid)").cast("double").alias("cash"),
        expr("abs(sum(forecast_paid - actual_paid))").alias("weekly_total_error"),
        expr("sum(abs(forecast_paid - actual_paid))").alias("payer_week_error"),
        expr("sum(abs(naive_paid - actual_paid))").alias("naive_payer_week_error"),
    )
    error_cols = ("weekly_total_error", "payer_week_error", "naive_payer_week_error")
    return weekly_errors.agg(
        *(try_divide(F.sum(name), F.sum("cash")).alias(name) for name in error_cols)
    )
