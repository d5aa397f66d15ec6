"""Shard unit vectors into overlapping clusters of bounded size, without holding the whole model on one machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from remitlake.llm.vamana import fit_centroids
from remitlake.operators.joins import join_on_key
from remitlake.storage.scratch import materialize

FAN_OUT = 256
SAMPLE_ROWS_PER_CENTROID = 64

_ROWS_PER_TASK = 10_000


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def assign_overlapping_shards(
    points: DataFrame, overlap: int, cluster_rows: int, most_alike: float
) -> DataFrame:
    """Assign each point (`node`, `space`, `vector`) to up to `overlap` clusters within its `space`.

    Clusters are split hierarchically into at most `FAN_OUT` children until they average `cluster_rows` rows.
    Each split's centroids are fitted in one task on a sample of about `SAMPLE_ROWS_PER_CENTROID` rows per centroid.
    A cluster that remains far larger, such as a group of near-duplicates, is hash-partitioned into `parts`.

    Returns `node`, `vector`, `cluster`, all of the node's `clusters`, and its `part` of `parts`.
    """
    members = points.select(
        "node", "vector", col("space").alias("cluster"), lit(1.0).alias("affinity")
    )
    max_space_rows = points.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    num_levels = math.ceil(
        math.log(max(1, max_space_rows * overlap / cluster_rows), FAN_OUT)
    )
    for level in range(num_levels):
        # Only the first level replicates points; later levels keep each point's top `overlap` clusters.
        members = _split_oversized_clusters(
            members, overlap, cluster_rows, 1 if level else overlap, most_alike
        )
        affinity_rank = row_number().over(
            Window.partitionBy("node").orderBy(desc("affinity"), "cluster")
        )
        members = materialize(
            members.withColumn("choice", affinity_rank)
            .filter(col("choice") <= overlap)
            .drop("choice")
        )

    part_counts = members.groupBy("cluster").agg(
        ceil(count("*") / (3 * cluster_rows)).alias("parts")
    )
    with_clusters = members.withColumn(
        "clusters", collect_list("cluster").over(Window.partitionBy("node"))
    )
    return (
        join_on_key(with_clusters, part_counts, ["cluster"])
        .withColumn("part", pmod(F.hash("node"), "parts"))
        .drop("affinity")
    )


def _split_oversized_clusters(
    members: DataFrame,
    overlap: int,
    cluster_rows: int,
    growth_factor: int,
    most_alike: float,
) -> DataFrame:
    """Split oversized clusters, emitting each member's `overlap` nearest sub-clusters as candidate assignments."""
    with_counts = join_on_key(
        members, materialize(members.groupBy("cluster").count()), ["cluster"]
    )
    oversized = with_counts.filter(col("count") > cluster_rows).withColumns(
        {
            "centres": least(
                ceil(col("count") * growth_factor / cluster_rows), lit(FAN_OUT)
            ),
            "tasks": ceil(col("count") / _ROWS_PER_TASK),
        }
    )

    def fit_subclusters(rows: pa.Table) -> pa.Table:
        centroids = fit_centroids(
            to_matrix(rows.sort_by("node")["vector"]),
            rows["centres"][0].as_py(),
            most_alike,
        )
        return (
            rows.select(["cluster", "tasks"])
            .slice(0, 1)
            .append_column("centres", pa.array([centroids.ravel()]))
        )

    def assign_subclusters(rows: pa.Table, model: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({})
        vectors = to_matrix(rows["vector"])
        affinity = vectors @ to_matrix(model["centres"]).reshape(-1, vectors.shape[1]).T
        nearest = np.argsort(-affinity, axis=1, kind="stable")[:, :overlap]
        row_idx = np.repeat(np.arange(len(rows)), nearest.shape[1])
        candidates = (
            rows.select(["node", "vector", "cluster"])
            .take(row_idx)
            .append_column("child", pa.array(nearest.ravel()))
        )
        return candidates.append_column(
            "affinity", pa.array(affinity[row_idx, nearest.ravel()])
        )

    sample = oversized.filter(
        pmod(xxhash64("node"), "count") < col("centres") * SAMPLE_ROWS_PER_CENTROID
    )
    models = materialize(
        sample.groupBy("cluster").applyInArrow(
            fit_subclusters, "cluster long, tasks long, centres array<double>"
        )
    )
    replicated_models = models.withColumn(
        "task", explode(sequence(lit(0), col("tasks") - 1))
    )
    salted = oversized.select(
        "node", "vector", "cluster", pmod(F.hash("node"), "tasks").alias("task")
    )
    candidates = (
        salted.groupBy("cluster", "task")
        .cogroup(replicated_models.groupBy("cluster", "task"))
        .applyInArrow(
            assign_subclusters,
            "node binary, vector array<double>, cluster long, child long, affinity double",
        )
    )
    children = candidates.withColumn("cluster", xxhash64("cluster", "child")).drop(
        "child"
    )
    return children.unionByName(
        with_counts.filter(col("count") <= cluster_rows).drop("count")
    )
