"""Near-duplicate clustering with LSH over banded DartMinHash signatures.

Each text is a weighted set of word shingles. A cluster (the `class` column) is a connected component of
the graph linking texts whose exact weighted Jaccard similarity meets the threshold. Buckets are never
capped or expanded into all pairs:

1. Identical texts collapse into one node, and nodes with a matching signature band share an LSH bucket.
2. Each bucket's members are verified against the bucket center. This resolves a group of near
   duplicates of any size in a linear number of comparisons.
3. If a bucket's other members still span several clusters, they may contain more matches or just share a
   passage. They go through a prefix filter, which generates only cross-cluster pairs that could meet
   the threshold and has no false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from remitlake.llm.darts import WeightedSet, mix_hash64, compute_signatures
from remitlake.llm.frames import broadcast_if_small, fingerprint, text_or_empty
from remitlake.llm.words import iter_text_chunks, iter_strings, hash_words
from remitlake.operators.components import label_connected_components
from remitlake.operators.joins import join_on_key, semi_join
from remitlake.storage.scratch import materialize

_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. With the default bands, a pair with similarity 0.8 shares a bucket
    with probability 1 - (1 - 0.8**6)**24 = 0.9993, and a pair at 0.85 with probability 0.99999.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes start at 1"
            )

    def shingles(self, text: str) -> WeightedSet:
        """Return the distinct word shingles, weighted by 1 + ln(count). A text shorter than a shingle yields one."""
        word_hashes = hash_words(text)
        width = min(self.shingle_words, len(word_hashes))
        shingle_hashes = word_hashes[: len(word_hashes) - width + 1]
        for shift in range(1, width):
            shingle_hashes = (
                mix_hash64(shingle_hashes)
                + word_hashes[shift : shift + len(shingle_hashes)]
            )
        elements, counts = np.unique(shingle_hashes, return_counts=True)
        return WeightedSet(elements, 1 + np.log(counts))


def find_near_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each input row to a near-duplicate cluster.

    Returns `doc_id`, `class_id` (the cluster's smallest id), `class_size`, `kept` and `text_key` for each row.

    Exactly one row per cluster is kept, even if rows are duplicated: the one with the smallest id, nulls
    last. Case and punctuation are ignored, texts are never truncated, and the threshold is inclusive.
    Null text is treated as empty, and a text with no words clusters only with its exact duplicates.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        "doc_id", fingerprint(text_or_empty()).alias("node"), "text"
    )
    row_id = monotonically_increasing_id().alias("serial")
    sketches = materialize(
        texts.select("doc_id", "node", _lsh_buckets(config).alias("buckets"), row_id)
    )
    members = materialize(_with_bucket_centers(_find_shared_buckets(sketches)))
    candidates = broadcast_if_small(materialize(members.select("node").distinct()))
    texts = materialize(
        texts.join(candidates, "node", "left_semi").select("node", "text").distinct()
    )

    clusters = members.select("node", col("node").alias("class")).distinct()
    non_centers = members.filter("node <> centre")
    center_pairs = non_centers.selectExpr(
        "node AS source", "centre AS target"
    ).distinct()
    clusters = materialize(
        label_connected_components(
            clusters, "class", _verify_candidate_pairs(center_pairs, texts, config)
        )
    )
    unresolved = texts.join(
        broadcast_if_small(
            materialize(_find_mixed_bucket_nodes(non_centers, clusters))
        ),
        "node",
    )
    edges = _verify_candidate_pairs(
        _generate_prefix_filter_pairs(unresolved, config), texts, config
    )
    clusters = label_connected_components(
        clusters,
        "class",
        edges.selectExpr("source_class AS source", "target_class AS target"),
    )
    return _mark_canonical_rows(sketches.drop("buckets"), clusters)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_clusters` marks as kept, with all their columns."""
    duplicates = find_near_duplicate_clusters(documents, config).filter(
        "class_size > 1"
    )
    keyed = duplicates.withColumn("key", fingerprint("doc_id", "text_key"))
    keep_flags = materialize(keyed.groupBy("key").agg(F.max("kept").alias("kept")))
    join_key = fingerprint("doc_id", fingerprint(text_or_empty()))
    rows = documents.select(struct("*").alias("row"), join_key.alias("key"))
    unique_rows = rows.join(broadcast_if_small(keep_flags), "key", "left_anti")
    canonical_rows = rows.join(
        broadcast_if_small(keep_flags.filter("kept")), "key", "left_semi"
    ).dropDuplicates(["key"])
    return unique_rows.unionByName(canonical_rows).select("row.*")


def _lsh_buckets(config: SimilarityConfig) -> Column:
    """Return one hash per band of each text's signature, or an empty array for a text with no words."""

    @arrow_udf("array<long>")
    def hash_bands(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in iter_text_chunks(iter_strings(texts), rows=24):
            shingle_sets = [config.shingles(text) for text in chunk]
            signatures = compute_signatures(
                shingle_sets, config.bands * config.band_size
            ).view(np.uint64)
            band_hashes = (
                mix_hash64(signatures)
                .reshape(len(shingle_sets), config.bands, -1)
                .sum(axis=2)
                .view(np.int64)
            )
            rows += [
                hashes if len(shingles.elements) else hashes[:0]
                for shingles, hashes in zip(shingle_sets, band_hashes, strict=True)
            ]
        return pa.array(rows, pa.list_(pa.int64()))

    return hash_bands("text")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and the bucket's `size` for buckets with more than one distinct text."""
    entries = sketches.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        (F.min(xxhash64("node")) != F.max(xxhash64("node"))).alias("shared"),
    )
    shared_buckets = broadcast_if_small(
        materialize(bucket_sizes.filter("shared").drop("shared"))
    )
    return materialize(entries.join(shared_buckets, "bucket").distinct())


def _with_bucket_centers(members: DataFrame) -> DataFrame:
    """Add each bucket's `centre`: the member with the largest total bucket size across all bands."""
    centrality = members.groupBy("node").agg(F.sum("size").alias("company"))
    scored = join_on_key(members, centrality, ["node"])
    centers = scored.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("centre")
    )
    return join_on_key(members, centers, ["bucket"])


def _find_mixed_bucket_nodes(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return `node` and `class` for texts that share a bucket with another cluster."""
    clustered = join_on_key(members, clusters, ["node"])
    mixed_buckets = (
        clustered.groupBy("bucket")
        .agg(_has_multiple_classes().alias("mixed"))
        .filter("mixed")
    )
    return (
        semi_join(clustered, mixed_buckets, ["bucket"])
        .select("node", "class")
        .distinct()
    )


def _generate_prefix_filter_pairs(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return all cross-cluster pairs that could meet the threshold, by prefix filtering on the rarest shingles.

    Shingles that occur in several clusters are ordered by document frequency, rarest first. The overlap of
    two texts is bounded by either text's suffix weight (`rest`) from their first common shingle onward.
    The suffix weight must be at least the threshold times the text's `total` weight, and it also gives
    an upper bound (`reach`) on the total weight of a matching text.
    """
    threshold = config.threshold - _EPSILON
    shingles = materialize(
        texts.select("node", "class", _shingle_column(config).alias("set"))
    )
    entries = shingles.select(
        "node", "class", "set.total", inline(arrays_zip("set.shingle", "set.weight"))
    )
    frequencies = entries.groupBy("shingle").agg(
        count("*").alias("texts"), _has_multiple_classes().alias("crossing")
    )
    cross_cluster = entries.join(
        broadcast_if_small(materialize(frequencies.filter("crossing"))), "shingle"
    )
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy(desc("texts"), desc("shingle"))
    )
    max_match_weight = col("rest") * (1 + threshold) / threshold - col("total")
    prefixes = cross_cluster.withColumn("rest", suffix_weight).filter(
        col("rest") >= threshold * col("total")
    )
    prefixes = materialize(
        prefixes.select(
            "shingle", "class", "node", "total", max_match_weight.alias("reach")
        )
    )

    # Probe from the lower-weight text of each pair, joining to other clusters before expanding to their members.
    probes = prefixes.filter("total <= reach").toDF(
        "shingle", "source_class", "source", "own_total", "own_reach"
    )
    cluster_bounds = prefixes.groupBy("shingle", "class").agg(
        F.min("total").alias("total"), F.max("reach").alias("reach")
    )
    weight_filter = "total <= own_reach AND own_total <= reach"
    # Prune with the loosest probe bounds first: when many texts only share a passage, no cluster passes and no pair is tried.
    probe_bounds = probes.groupBy("shingle").agg(
        F.min("own_total").alias("own_total"), F.max("own_reach").alias("own_reach")
    )
    cluster_bounds = (
        join_on_key(cluster_bounds, probe_bounds, ["shingle"], "inner")
        .filter(weight_filter)
        .select(*cluster_bounds.columns)
    )
    matches = join_on_key(
        probes, materialize(cluster_bounds), ["shingle"], "inner"
    ).filter(f"class <> source_class AND {weight_filter}")
    pairs = join_on_key(
        matches.drop("total", "reach"), prefixes, ["shingle", "class"], "inner"
    )
    pairs = pairs.filter(
        f"{weight_filter} AND (own_total < total OR own_total = total AND source < node)"
    )
    return pairs.selectExpr(
        "source", "source_class", "node AS target", "class AS target_class"
    ).distinct()


def _shingle_column(config: SimilarityConfig) -> Column:
    @arrow_udf("shingle array<long>, weight array<double>, total double")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [config.shingles(text) for text in iter_strings(texts)]
        columns = {
            "shingle": pa.array(
                [shingles.elements.view(np.int64) for shingles in shingle_sets],
                pa.list_(pa.int64()),
            ),
            "weight": pa.array(
                [shingles.weights for shingles in shingle_sets], pa.list_(pa.float64())
            ),
            "total": pa.array(
                [shingles.weights.sum() for shingles in shingle_sets], pa.float64()
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return extract_shingles("text")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (`source`, `target`) pairs whose exact weighted Jaccard similarity meets the threshold."""

    @arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        text_pairs = zip(iter_strings(left), iter_strings(right), strict=True)
        return pa.array(
            [
                config.shingles(source).jaccard(config.shingles(target))
                for source, target in text_pairs
            ],
            "f8",
        )

    for side in ("source", "target"):
        pairs = join_on_key(pairs, texts.toDF(side, f"{side}_text"), [side], "inner")
    is_similar = jaccard("source_text", "target_text") >= config.threshold - _EPSILON
    return pairs.filter(is_similar).drop("source_text", "target_text")


def _mark_canonical_rows(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    clustered = materialize(
        join_on_key(rows, clusters, ["node"]).withColumn(
            "class", coalesce("class", "node")
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "node", "serial")
    canonical_rows = clustered.groupBy("class").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("class_size")
    )
    return join_on_key(clustered, canonical_rows, ["class"]).select(
        "doc_id",
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col("serial") == col("keeper.serial")).alias("kept"),
        col("node").alias("text_key"),
    )


def _has_multiple_classes() -> Column:
    return F.min(xxhash64("class")) != F.max(xxhash64("class"))
