"""Segment providers by billing performance using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, zeroifnull

from remitlake.session import run_concurrently
from remitlake.storage.scratch import materialize

NUM_SEGMENTS = 5
MIN_LINES = 10
FEATURES = ("denial_pct", "avg_days", "collection_pct", "log_charge")

# K-means can converge to a poor local optimum, so keep the lowest-cost model of this many runs.
NUM_RESTARTS = 3


def build_provider_profiles(claims: DataFrame) -> DataFrame:
    """Compute the clustering features for each known provider with at least `MIN_LINES` lines and positive charges."""
    totals = (
        claims.filter(isnotnull("provider_key"))
        .groupBy("provider_key")
        .agg(
            count("*").alias("lines"),
            count_if("has_denial_history").alias("denied"),
            zeroifnull(avg("days_to_first_payment")).alias("avg_days"),
            F.sum("billed_amount").cast("double").alias("billed"),
            F.sum("paid_amount").cast("double").alias("paid"),
        )
    )
    return totals.filter((col("lines") >= MIN_LINES) & (col("billed") > 0)).selectExpr(
        "provider_key",
        "100 * denied / lines AS denial_pct",
        "avg_days",
        "100 * paid / billed AS collection_pct",
        "ln(billed / lines) AS log_charge",
    )


def with_segments(profiles: DataFrame) -> DataFrame:
    """Add each provider's `segment` by clustering the standardized features."""
    profiles = materialize(profiles)
    if profiles.count() < 2:
        return profiles.withColumn("segment", lit(0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        profiles
    )
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    return (
        _fit_best_kmeans(scaled).transform(scaled).select(*profiles.columns, "segment")
    )


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return the provider count and unscaled feature means for each segment."""
    means = (avg(name).alias(name) for name in FEATURES)
    return segmented.groupBy("segment").agg(count("*").alias("providers"), *means)


def _fit_best_kmeans(scaled: DataFrame) -> KMeansModel:
    # The block solver fails when there are fewer distinct providers than segments.
    kmeans = partial(
        KMeans,
        k=NUM_SEGMENTS,
        maxIter=100,
        tol=5e-3,
        solver="row",
        predictionCol="segment",
    )
    models = run_concurrently(
        scaled.sparkSession,
        [partial(kmeans(seed=seed).fit, scaled) for seed in range(NUM_RESTARTS)],
    )
    return min(models, key=lambda model: model.summary.trainingCost)
