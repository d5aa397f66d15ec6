"""Near-duplicate embedding detection using a flat Vamana graph with robust pruning.

Each vector is assigned to a few overlapping cluster shards. Each shard builds a graph, and a vector's
adjacency lists are merged across its shards. Each shard then runs a range search from its medoids
for each of its vectors, on its part of the merged graph, and verifies the matches in double precision.
Pairs are never shuffled: each task emits only a link count per vector and a spanning forest of its links.
Recall is measured against a brute-force search for a sample of vectors. If it is too low, the index is
rebuilt with more overlap, a higher degree and a wider beam.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    forall,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from remitlake.llm import vamana
from remitlake.llm.frames import fingerprint
from remitlake.llm.vector_shards import to_matrix, assign_overlapping_shards
from remitlake.operators.components import (
    label_connected_components,
    find_component_roots,
)
from remitlake.operators.joins import join_on_key
from remitlake.storage.scratch import materialize

# The graph search uses single precision, so its radius is padded to absorb rounding error.
_SEARCH_TOLERANCE = 1e-3
_MAX_ATTEMPTS = 4


@dataclass(frozen=True)
class GraphIndex:
    """Graph index settings. `audit_queries` is the size of the sample on which `min_recall` must be reached."""

    overlap: int = 3
    cluster_rows: int = 500
    shape: vamana.VamanaConfig = vamana.VamanaConfig()
    audit_queries: int = 1_000
    min_recall: float = 0.9

    def widened(self) -> "GraphIndex":
        config = replace(
            self.shape, degree=2 * self.shape.degree, beam=2 * self.shape.beam
        )
        return replace(self, overlap=2 * self.overlap, shape=config)


def find_embedding_components(
    embeddings: DataFrame, threshold: float, index: GraphIndex = GraphIndex()
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label and a cosine similarity of at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links`, `component_id` (the smallest id in its connected
    component), `kept` (whether `vec_id` equals `component_id`) and the `audited_recall` of the whole run.

    A row has no links if its label is null, or if its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different dimensions never link. Duplicate rows link with each other.
    Rows with null ids link normally, but `component_id` is null only if all ids in the component are.
    Other columns are ignored, and empty input returns no rows.
    """
    normalized_df = materialize(_normalize_embeddings(embeddings))
    by_node = normalized_df.filter("vector IS NOT NULL").groupBy(
        "node", "space", "vector"
    )
    points = materialize(
        by_node.agg(count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    )
    ground_truth = materialize(
        count_links_brute_force(points, threshold, index.audit_queries)
    )
    for _ in range(_MAX_ATTEMPTS):
        matches = materialize(
            _search_graph(
                _build_merged_graph(points, threshold, index),
                threshold,
                index.shape.beam,
            )
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        recall = _compute_recall(ground_truth, link_counts)
        if recall >= index.min_recall:
            return _join_components_to_rows(
                normalized_df, points, link_counts, matches
            ).withColumn("audited_recall", lit(recall))
        index = index.widened()
    raise RuntimeError(
        f"the graph recalls only {recall:.3f} of the links at {threshold}; start with more overlap"
    )


def count_links_brute_force(
    points: DataFrame, threshold: float, num_queries: int
) -> DataFrame:
    """For each node in a deterministic pseudo-random sample, count the rows of other nodes that meet the threshold."""
    sample = (
        points.select("node", "space", "vector")
        .orderBy("node")
        .limit(num_queries)
        .toArrow()
    )
    sample_bc = points.sparkSession.sparkContext.broadcast(sample)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space in np.intersect1d(batch["space"], sample_bc.value["space"]):
                rows, queries = (
                    side.filter(pc.field("space") == space)
                    for side in (pa.table(batch), sample_bc.value)
                )
                is_match = (
                    to_matrix(queries["vector"]) @ to_matrix(rows["vector"]).T
                    >= threshold
                )
                self_idx = (
                    pc.index_in(queries["node"], rows["node"]).fill_null(-1).to_numpy()
                )
                is_match[self_idx >= 0, self_idx[self_idx >= 0]] = False
                yield from pa.table(
                    {
                        "node": queries["node"],
                        "links": is_match @ rows["copies"].to_numpy(),
                    }
                ).to_batches()

    counts = points.select("node", "space", "vector", "copies").mapInArrow(
        count_links, "node binary, links long"
    )
    return counts.groupBy("node").agg(F.sum("links").alias("true_links"))


def _compute_recall(ground_truth: DataFrame, link_counts: DataFrame) -> float:
    """Return the lower of overall and mean per-vector recall, so a large duplicate group cannot mask misses."""
    joined_df = join_on_key(
        ground_truth.filter("true_links > 0"), link_counts, ["node"]
    )
    recalled = least(zeroifnull("links"), "true_links")
    overall = try_divide(F.sum(recalled), F.sum("true_links"))
    mean = avg(recalled / col("true_links"))
    return joined_df.agg(least(overall, mean, lit(1.0))).first()[0]


def _normalize_embeddings(embeddings: DataFrame) -> DataFrame:
    """L2-normalise the embeddings.

    Returns `vec_id`, `node` (shared by exact duplicates), `space` (a hash of label and dimension) and
    `vector` (null if the row cannot be linked).
    """
    raw = col("embedding").cast("array<double>")
    is_finite = forall(raw, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    norm = when(
        is_finite & isnotnull("label"),
        aggregate(raw, lit(0.0), lambda acc, x: hypot(acc, x)),
    )
    return embeddings.select(
        "vec_id", "label", raw.alias("raw"), norm.alias("norm")
    ).select(
        "vec_id",
        when(col("norm") > 0, fingerprint("label", "raw")).alias("node"),
        xxhash64("label", size("raw")).alias("space"),
        when(col("norm") > 0, transform("raw", lambda x: x / col("norm"))).alias(
            "vector"
        ),
    )


def _build_merged_graph(
    points: DataFrame, threshold: float, index: GraphIndex
) -> DataFrame:
    """Build a graph per shard and return each shard member with its `copies` and its `neighbours` from all shards."""
    shards = materialize(
        assign_overlapping_shards(points, index.overlap, index.cluster_rows, threshold)
    )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        vectors = to_matrix(shard["vector"]).astype(np.float32)
        graph = vamana.build(
            vectors, vamana.find_medoids(vectors, threshold), index.shape
        )
        offsets = np.cumsum([0, *(graph >= 0).sum(axis=1)])
        neighbours = pa.ListArray.from_arrays(
            offsets, shard["node"].combine_chunks().take(graph[graph >= 0])
        )
        return pa.table({"node": shard["node"], "neighbours": neighbours})

    adjacency = shards.groupBy("cluster", "part").applyInArrow(
        build_shard_graph, "node binary, neighbours array<binary>"
    )
    merged = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    graph = (
        adjacency.groupBy("node")
        .agg(merged.alias("neighbours"))
        .join(points.select("node", "copies"), "node")
    )
    return shards.join(graph, "node")


def _search_graph(graph: DataFrame, threshold: float, beam_width: int) -> DataFrame:
    """Search each tile and return `node`, its `links` count and its component `root` within that tile.

    A tile is a cluster. If a cluster is split into parts, each part also searches the graphs of all earlier parts.
    """

    def find_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        cluster, index_part, query_part = (value.as_py() for value in key)
        tile = tile.sort_by([("part", "ascending"), ("node", "ascending")])
        num_indexed = int((tile["part"].to_numpy() == index_part).sum())
        if not num_indexed:
            return pa.table({})
        src, dst = _search_tile(
            tile,
            num_indexed,
            0 if query_part == index_part else num_indexed,
            threshold,
            beam_width,
        )
        src, dst = _filter_to_first_shared_cluster(
            cluster, tile["clusters"].combine_chunks(), src, dst
        )
        vectors = to_matrix(tile["vector"])
        is_match = vamana.paired_cosines(vectors, src, vectors, dst) >= threshold
        src, dst = src[is_match], dst[is_match]
        copies = tile["copies"].to_numpy()
        links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        roots = tile["node"].take(find_component_roots(src, dst, len(tile)))
        return pa.table(
            {"node": tile["node"], "links": links.astype(np.int64), "root": roots}
        ).filter(links > 0)

    part_pairs = graph.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    tiles = part_pairs.withColumns(
        {"searched": least("part", "other"), "asking": greatest("part", "other")}
    )
    return tiles.groupBy("cluster", "searched", "asking").applyInArrow(
        find_links, "node binary, links long, root binary"
    )


def _search_tile(
    tile: pa.Table,
    num_indexed: int,
    query_start: int,
    threshold: float,
    beam_width: int,
) -> tuple:
    """Query the graph of the first `num_indexed` rows with the rows from `query_start` on; return distinct pairs."""
    vectors = to_matrix(tile["vector"]).astype(np.float32)
    adjacency = tile["neighbours"].combine_chunks()
    neighbours = (
        pc.index_in(adjacency.flatten(), tile["node"].slice(0, num_indexed))
        .fill_null(-1)
        .to_numpy()
    )
    row_idx = pc.list_parent_indices(adjacency).to_numpy()
    graph = vamana.build_padded_adjacency(
        row_idx[neighbours >= 0], neighbours[neighbours >= 0], len(tile)
    )

    # Also seed each query with its own neighbours, so a dense group of vectors near a medoid cannot fill the beam.
    queries = np.arange(query_start, len(tile))
    medoids = np.tile(
        vamana.find_medoids(vectors[:num_indexed], threshold), (len(queries), 1)
    )
    seeds = np.hstack([medoids, graph[queries]])
    graph = graph[:num_indexed]
    radius = 2 - 2 * threshold + _SEARCH_TOLERANCE
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    for query, hit in vamana.range_search(
        vectors[:num_indexed], graph, seeds, vectors[queries], beam_width, radius
    ):
        is_candidate[queries[query], hit] = True
    return np.nonzero(np.tril(is_candidate | is_candidate.T, -1))


def _filter_to_first_shared_cluster(
    cluster: int, clusters: pa.ListArray, src: np.ndarray, dst: np.ndarray
) -> tuple:
    """Keep the pairs whose lowest shared cluster is `cluster`, so that no pair is counted twice."""
    cluster_ids = clusters.flatten().to_numpy()
    is_lower = cluster_ids < cluster
    row_idx = pc.list_parent_indices(clusters).to_numpy()[is_lower]
    lower_clusters = vamana.build_padded_adjacency(
        row_idx, np.unique(cluster_ids[is_lower], return_inverse=True)[1], len(clusters)
    )
    for column in lower_clusters.T:
        keep_mask = (column[src] < 0) | (lower_clusters[dst] != column[src, None]).all(
            axis=1
        )
        src, dst = src[keep_mask], dst[keep_mask]
    return src, dst


def _join_components_to_rows(
    df: DataFrame, points: DataFrame, link_counts: DataFrame, matches: DataFrame
) -> DataFrame:
    nodes = join_on_key(
        points.select("node", "copies", "least_id", col("node").alias("component")),
        link_counts,
        ["node"],
    )
    nodes = materialize(
        label_connected_components(
            nodes, "component", matches.selectExpr("node AS source", "root AS target")
        )
    )
    labelled = join_on_key(
        nodes,
        nodes.groupBy("component").agg(F.min("least_id").alias("name")),
        ["component"],
    )
    component_id = coalesce("name", "vec_id")
    return join_on_key(df.select("vec_id", "node"), labelled, ["node"]).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
