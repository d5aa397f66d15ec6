"""Predict days to payment as the median of the most specific group with enough history.

The median minimizes absolute error and is robust to outliers, such as claims that take a year to be paid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    get,
    greatest,
    grouping_id,
    lit,
    percentile_approx,
)

from remitlake.operators.joins import join_on_key

# Ordered from coarsest to finest; each level groups by a prefix of these columns.
HIERARCHY_LEVELS = ("plan_type", "payer_key", "procedure_category")
# Minimum paid lines per group at each level; smaller groups fall back to the parent level.
MIN_LINES_PER_LEVEL = (5, 5, 100)


def train(paid_lines: DataFrame) -> DataFrame:
    """Fit the model in one pass, returning `median_days` and hierarchy `depth` for each group with enough lines."""
    depth = len(HIERARCHY_LEVELS) - bit_count(grouping_id())
    groups = paid_lines.rollup(*HIERARCHY_LEVELS).agg(
        depth.alias("depth"),
        count("*").alias("lines"),
        percentile_approx("actual_days", 0.5, 1000).alias("median_days"),
    )
    return groups.filter(col("lines") >= get(lit([1, *MIN_LINES_PER_LEVEL]), "depth"))


def overall_median(model: DataFrame) -> Column:
    return model.filter("depth = 0").agg(F.max("median_days")).scalar()


def predict(model: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `predicted_days`, which is never negative or null, even if the model is empty."""
    scored = lines
    medians = [overall_median(model)]
    for depth in range(1, len(HIERARCHY_LEVELS) + 1):
        level_medians = model.filter(col("depth") == depth).selectExpr(
            *HIERARCHY_LEVELS[:depth], f"median_days AS median_{depth}"
        )
        scored = join_on_key(
            scored, level_medians, HIERARCHY_LEVELS[:depth], nulls_match=True
        )
        medians.append(col(f"median_{depth}"))
    predicted_days = greatest(coalesce(*reversed(medians)), lit(0))
    return scored.select(
        *lines.columns, predicted_days.cast("double").alias("predicted_days")
    )
