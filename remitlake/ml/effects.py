"""Payer and provider denial rates, each adjusted for the other.

The model is a ridge regression: denied = overall rate + payer effect + provider effect. Given the
payer effects, each provider effect has a closed form, so the provider effects, whose number grows with
the data, are eliminated and never collected to the driver. The remaining system has one unknown per payer
and is solved by the conjugate gradient method, with one Spark pass over the payer-provider cells per iteration.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, from_json, get, lit

from remitlake.operators.stack import union_by_name
from remitlake.session import create_local_df
from remitlake.storage.scratch import materialize

RIDGE_PENALTY = 20.0
TOLERANCE = 1e-6
CELLS_PER_TASK = 2_000_000


def compute_adjusted_denial_rates(claims: DataFrame) -> DataFrame:
    """Return the line count, raw denial rate and adjusted denial rate for each payer and provider."""
    spark = claims.sparkSession
    cells = materialize(
        claims.dropna(subset=["payer_key", "provider_key"])
        .groupBy("payer_key", "provider_key")
        .agg(count("*").alias("lines"), count_if("has_denial_history").alias("denied"))
    )
    payers = _aggregate_totals(cells, "payer_key", count("*").alias("cells")).collect()
    line_counts = np.array([payer.lines for payer in payers], dtype=float)
    overall_rate = sum(payer.denied for payer in payers) / max(
        sum(payer.lines for payer in payers), 1
    )
    indexed_payers = enumerate(payer.payer_key for payer in payers)
    cells = cells.join(
        create_local_df(spark, indexed_payers, "payer_no int, payer_key string"),
        "payer_key",
    )
    excess_denials = col("denied") - col("lines") * overall_rate

    # A provider has at most one cell per payer, so each iteration only needs a small shuffle of partial sums.
    num_partitions = (
        sum(payer.cells for payer in payers) // CELLS_PER_TASK
        + spark.sparkContext.defaultParallelism
    )
    by_provider = (
        cells.repartition(num_partitions, "provider_key")
        .sortWithinPartitions("provider_key")
        .persist()
    )
    try:
        payer_effects = _solve_conjugate_gradient(
            lambda x: _residualize_by_provider(
                by_provider, col("lines") * _lookup_payer_value(x)
            )
            + RIDGE_PENALTY * x,
            target=_residualize_by_provider(by_provider, excess_denials),
            scale=line_counts + RIDGE_PENALTY,
        )
    finally:
        by_provider.unpersist()

    fitted = cells.withColumn("effect", _lookup_payer_value(payer_effects))
    residual_sum = F.sum(excess_denials - col("lines") * col("effect"))
    effects = {
        "payer": F.max("effect"),
        "provider": residual_sum / (F.sum("lines") + RIDGE_PENALTY),
    }
    return union_by_name(
        _aggregate_totals(
            fitted, f"{entity}_key", (effect + overall_rate).alias("adjusted_rate")
        ).selectExpr(
            f"'{entity}' AS entity_type",
            f"{entity}_key AS entity_key",
            "lines AS line_count",
            "denied / lines AS raw_rate",
            "adjusted_rate",
        )
        for entity, effect in effects.items()
    )


def _aggregate_totals(cells: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    return cells.groupBy(key).agg(
        F.sum("lines").alias("lines"), F.sum("denied").alias("denied"), *extra_aggs
    )


def _lookup_payer_value(values: np.ndarray) -> Column:
    """Index `values` by each cell's `payer_no`. As JSON, the vector reaches Spark as one literal and is constant-folded."""
    return get(from_json(lit(json.dumps(values.tolist())), "array<double>"), "payer_no")


def _residualize_by_provider(cells: DataFrame, response: Column) -> np.ndarray:
    """Fit provider effects to a per-cell `response` and return the sum of residuals for each payer."""
    provider_window = Window.partitionBy("provider_key")
    fitted = (
        col("lines")
        * F.sum(response).over(provider_window)
        / (F.sum("lines").over(provider_window) + RIDGE_PENALTY)
    )
    residuals = (
        cells.withColumn("rest", response - fitted)
        .groupBy("payer_no")
        .sum("rest")
        .collect()
    )
    return np.array([residual for _, residual in sorted(residuals)])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Solve matvec(x) = target with `scale` as a diagonal preconditioner.

    No eigenvalue is below the ridge penalty, so the residual bounds the error.
    """
    solution, residual = np.zeros_like(target), target
    direction = residual / scale
    while np.linalg.norm(residual) > RIDGE_PENALTY * TOLERANCE:
        product = matvec(direction)
        rho = residual @ (residual / scale)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual / scale + direction * (residual @ (residual / scale)) / rho
    return solution
