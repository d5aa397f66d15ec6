"""Logistic scorecard: a table of points per predictor value that sum to the log-odds of the label.

Each categorical value is first encoded as its weight of evidence (WoE), a smoothed log-odds ratio computed
in one aggregation. Logistic regression then has only one dense feature per predictor and converges in few
iterations. The per-value part of the model stays in a DataFrame, so it scales with the number of providers
without being collected to the driver, and scoring needs only joins and arithmetic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    pmod,
    xxhash64,
    zeroifnull,
)

from remitlake.operators.joins import join_on_key
from remitlake.operators.stack import union_by_name
from remitlake.session import create_local_df
from remitlake.storage.scratch import materialize

# Pseudo-count used to smooth each value's rate toward the overall rate.
PRIOR_WEIGHT = 25
NUM_FOLDS = 5
RIDGE_PENALTY = 0.005
TOLERANCE = 1e-4

_INTERCEPT = "intercept"


@dataclass(frozen=True)
class Scorecard:
    """Predicts the boolean `label` from the string columns `categories` and non-null numeric columns `numbers`.

    Examples with the same `unit` share a label, so they are assigned to the same fold. A fit typically
    converges in about ten iterations; one that reaches `diverged_after` iterations raises an error.
    """

    categories: Sequence[str]
    numbers: Sequence[str]
    label: str
    unit: str
    diverged_after: int = 1_000

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.categories, *self.numbers, self.label)

    def train(self, examples: DataFrame) -> DataFrame:
        """Return the model: `points` per `predictor` and `value`. Numeric predictors have a null value and per-unit points."""
        total, positives = examples.agg(count("*"), count_if(self.label)).first()
        base_rate = (positives + 1) / (total + 2)
        weights = {
            _INTERCEPT: math.log(base_rate / (1 - base_rate)),
            **dict.fromkeys([*self.categories, *self.numbers], 0.0),
        }
        examples = examples.withColumn(
            "fold", pmod(xxhash64(self.unit), lit(NUM_FOLDS))
        )
        woe = materialize(self._evidence(examples, base_rate))
        if 0 < positives < total:
            weights = self._fit(examples, woe)

        coefficients = create_local_df(
            examples.sparkSession, weights.items(), "predictor string, points double"
        )
        category_points = (
            woe.select("predictor", "value", "evidence")
            .distinct()
            .join(coefficients, "predictor")
            .select(
                "predictor", "value", (col("evidence") * col("points")).alias("points")
            )
        )
        return union_by_name(
            [
                category_points,
                coefficients.filter(~col("predictor").isin(*self.categories)),
            ]
        )

    def score(self, model: DataFrame, df: DataFrame, probability_col: str) -> DataFrame:
        """Add the predicted probability as `probability_col`. Values unseen in training contribute zero points."""
        coefficients = model.filter(col("predictor").isin(_INTERCEPT, *self.numbers))
        weights = dict(coefficients.select("predictor", "points").collect())
        terms = [
            *(zeroifnull(f"{name}_points") for name in self.categories),
            *(col(name).cast("double") * weights[name] for name in self.numbers),
        ]
        log_odds = sum(terms, lit(weights[_INTERCEPT]))
        probability = 1 / (1 + exp(-log_odds))
        return self._look_up(df, model, "points").select(
            *df.columns, probability.alias(probability_col)
        )

    def _evidence(self, examples: DataFrame, base_rate: float) -> DataFrame:
        """Compute the full-sample and out-of-fold WoE for each predictor, value and fold."""

        def weight_of_evidence(positives: Column, total: Column) -> Column:
            smoothed_rate = (positives + base_rate * PRIOR_WEIGHT) / (
                total + PRIOR_WEIGHT
            )
            return log(
                smoothed_rate / (1 - smoothed_rate) * ((1 - base_rate) / base_rate)
            )

        counts = (
            examples.unpivot(
                ["fold", self.label], list(self.categories), "predictor", "value"
            )
            .groupBy("predictor", "value", "fold")
            .agg(count_if(self.label).alias("positives"), count("*").alias("size"))
        )
        positives, total = (
            F.sum(name).over(Window.partitionBy("predictor", "value"))
            for name in ("positives", "size")
        )
        return counts.select(
            "predictor",
            "value",
            "fold",
            weight_of_evidence(positives, total).alias("evidence"),
            weight_of_evidence(positives - col("positives"), total - col("size")).alias(
                "held_out"
            ),
        )

    def _fit(self, examples: DataFrame, woe: DataFrame) -> dict[str, float]:
        """Fit the coefficients on out-of-fold WoE, so an example's own label does not leak into its features."""
        feature_cols = [
            *(f"{name}_held_out" for name in self.categories),
            *self.numbers,
        ]
        # Materialize because the estimator scans its input more than once before caching it.
        encoded = materialize(
            self._look_up(examples, woe, "held_out", "fold").select(
                *feature_cols, self.label
            )
        )
        training = encoded.select(
            array_to_vector(
                array(*(col(name).cast("double") for name in feature_cols))
            ).alias("features"),
            col(self.label).cast("double").alias("label"),
        )
        lr_model = LogisticRegression(
            regParam=RIDGE_PENALTY, tol=TOLERANCE, maxIter=self.diverged_after
        ).fit(training)
        if lr_model.summary.totalIterations >= self.diverged_after:
            raise ArithmeticError(
                f"the fit of {self.label} has not converged in {self.diverged_after} passes"
            )
        names = (_INTERCEPT, *self.categories, *self.numbers)
        return dict(
            zip(
                names,
                [lr_model.intercept, *lr_model.coefficients.toArray().tolist()],
                strict=True,
            )
        )

    def _look_up(
        self,
        df: DataFrame,
        lookup_table: DataFrame,
        value_col: str,
        *extra_join_keys: str,
    ) -> DataFrame:
        for name in self.categories:
            entries = lookup_table.filter(col("predictor") == name)
            lookup = entries.selectExpr(
                f"value AS {name}",
                *extra_join_keys,
                f"{value_col} AS {name}_{value_col}",
            )
            df = join_on_key(df, lookup, [name, *extra_join_keys], nulls_match=True)
        return df
