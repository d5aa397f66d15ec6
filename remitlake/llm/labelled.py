"""Join documents to their labels and draw size-limited training samples for the classifiers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from remitlake.llm.frames import broadcast_if_small, text_or_empty
from remitlake.storage.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum rows and total text bytes per class in a binary classifier's training sample."""

    rows: int
    text_bytes: int


def with_labels(
    documents_df: DataFrame, labels_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner join documents to labels (`doc_id`, `label`) and return `text`, `label` and `extra_cols`.

    Labels that are null or neither 0 nor 1 are ignored, as are IDs with conflicting labels.
    """
    valid_df = labels_df.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    lookup_df = broadcast_if_small(
        materialize(label_range_df.filter("label = highest").drop("highest"))
    )
    return (
        documents_df.select("doc_id", text_or_empty().alias("text"), *extra_cols)
        .join(lookup_df, "doc_id")
        .drop("doc_id")
    )


def sample(labelled_df: DataFrame, limit: SampleLimit) -> DataFrame:
    """Sample distinct, untruncated texts per label in deterministic hash order (`draw`), up to `limit`.

    Selection uses only hashes and lengths; the selected texts are then fetched with a semi join.
    """
    hashed_df = labelled_df.select(
        "label",
        xxhash64("text").alias("draw"),
        octet_length("text").alias("bytes"),
        "text",
    )
    sizes_df = materialize(
        hashed_df.drop("text").filter(col("bytes") <= limit.text_bytes).distinct()
    )
    negative_df, positive_df = (
        sizes_df.filter(col("label") == label).orderBy("draw").limit(limit.rows)
        for label in (0, 1)
    )
    cumulative_df = negative_df.union(positive_df).withColumn(
        "bytes", F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
    )
    selected_df = broadcast(cumulative_df.filter(col("bytes") <= limit.text_bytes))
    return (
        hashed_df.join(selected_df, ["label", "draw"], "left_semi")
        .drop("bytes")
        .distinct()
    )
