"""Forecast weekly cash per payer using exponential smoothing."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    date_add,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from remitlake.functions.dates import days_between
from remitlake.functions.decimals import round_or_zero, total_or_zero

WARM_UP_WEEKS = 13
SMOOTHING_FACTORS = (0.04, 0.08, 0.15, 0.3, 0.6, 1.0)
# When selecting a smoothing factor, the weight of a past error halves over this many weeks.
ERROR_HALF_LIFE_WEEKS = 26


def forecast_weekly_cash(
    payments: DataFrame, first_week: date, horizon_weeks: int
) -> DataFrame:
    """Return forecast, naive forecast and actual weekly cash for each payer with payments before `first_week`.

    Each payer uses the smoothing factor that best predicts its full history, so a small, volatile
    payer is averaged over months while a large, stable one is tracked closely. The naive forecast
    repeats the last week. Per-payer state is one amount per week of history and horizon.
    """
    week = col("week")
    weekly = (
        payments.dropna(subset=["payer_id", "payment_date"])
        .groupBy(
            "payer_id",
            floor(days_between(lit(first_week), "payment_date") / 7)
            .cast("int")
            .alias("week"),
        )
        .agg(total_or_zero("paid_amount").alias("paid"))
    )
    cash_entry = when(week < horizon_weeks, struct(week, "paid"))
    payers = weekly.groupBy("payer_id").agg(
        F.min(week).alias("oldest_week"),
        map_from_entries(collect_list(cash_entry)).alias("cash"),
    )
    history = transform(
        sequence("oldest_week", lit(-1)),
        lambda past_week: _cash_for_week(past_week).cast("double"),
    )
    fits = transform(
        lit(list(SMOOTHING_FACTORS)),
        lambda alpha: _apply_exponential_smoothing(col("history"), alpha),
    )
    return (
        payers.filter("oldest_week < 0")
        .withColumn("history", history)
        .withColumn("forecast_paid", array_min(fits)["level"])
        .withColumn("week", explode(sequence(lit(0), lit(horizon_weeks - 1))))
        .select(
            "payer_id",
            date_add(lit(first_week), week * 7).alias("week_start"),
            "forecast_paid",
            _cash_for_week(week).alias("actual_paid"),
            _cash_for_week(lit(-1)).alias("naive_paid"),
        )
    )


def _cash_for_week(week: Column) -> Column:
    return round_or_zero(try_element_at("cash", week))


def _apply_exponential_smoothing(history: Column, alpha: Column) -> Column:
    """Smooth a series with factor `alpha`, returning the time-decayed squared one-week-ahead `error` and final `level`."""

    def update_state(state: Column, cash: Column) -> Column:
        residual = cash - state["level"]
        error = (
            state["error"] * 0.5 ** (1 / ERROR_HALF_LIFE_WEEKS) + residual * residual
        )
        return struct(
            error.alias("error"), (state["level"] + alpha * residual).alias("level")
        )

    warm_up = F.slice(history, 1, WARM_UP_WEEKS)
    initial_level = aggregate(warm_up, lit(0.0), lambda acc, x: acc + x) / size(warm_up)
    return aggregate(
        history,
        struct(lit(0.0).alias("error"), initial_level.alias("level")),
        update_state,
    )
