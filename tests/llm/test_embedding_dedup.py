import numpy as np
import pytest

from remitlake.llm import vamana, vector_shards
from remitlake.llm.embedding_dedup import GraphIndex, find_embedding_components
from remitlake.operators.components import find_component_roots
from remitlake.session import create_local_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(cluster_sizes, noise, seed=0):
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        unit(rng.normal(size=(len(cluster_sizes), 32))), cluster_sizes, axis=0
    )
    return unit(centroids + noise * unit(rng.normal(size=centroids.shape))).astype(
        np.float32
    )


def run_against_brute_force(spark, vectors, labels, index):
    df = create_local_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True),
        EMBEDDING_SCHEMA,
    )
    normalized = unit(vectors.astype(np.float64))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(len(vectors), dtype=bool)
    )
    return (
        find_embedding_components(df, 0.93, index).toPandas().sort_values("vec_id"),
        adjacency,
    )


def test_pruning_keeps_one_edge_per_direction():
    angles = np.radians([0, 10, 12, 14, -20])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = vamana.robust_prune(
        vectors,
        np.array([0]),
        np.array([[4, 3, 2, 1, 1, 0, -1]]),
        vamana.VamanaConfig(degree=4),
    )
    assert edges.tolist() == [[1, 4, -1, -1]]


def test_range_search_from_medoids_finds_more_neighbors_than_beam_width():
    vectors = np.random.default_rng(1).permutation(
        make_clustered_vectors([150, *[3] * 200], noise=0.2)
    )
    medoids = vamana.find_medoids(vectors, 0.93)
    config = vamana.VamanaConfig()
    graph = vamana.build(vectors, medoids, config)
    hits = vamana.range_search(
        vectors, graph, np.tile(medoids, (len(vectors), 1)), vectors, config.beam, 0.14
    )
    hit_counts = np.bincount(
        np.concatenate([query for query, _ in hits]), minlength=len(vectors)
    )
    assert (
        np.mean(hit_counts / (vectors @ vectors.T >= 0.93).sum(axis=1)) >= 0.9
        and hit_counts.max() > 140
    )


def test_matches_brute_force_with_exact_duplicates_and_cluster_larger_than_shard(spark):
    vectors = make_clustered_vectors([400, 30, *[2] * 50, *[1] * 300], noise=0.05)
    vectors = np.vstack([vectors, vectors[::9]])
    labels = np.arange(len(vectors)) % 5 // 4
    result, adjacency = run_against_brute_force(
        spark, vectors, labels, GraphIndex(cluster_rows=60)
    )
    assert result["n_links"].tolist() == adjacency.sum(axis=1).tolist()
    assert (
        result["component_id"].tolist()
        == find_component_roots(*np.nonzero(adjacency), len(vectors)).tolist()
    )


def test_low_recall_index_is_widened_until_recall_audit_passes(spark):
    vectors = make_clustered_vectors([3] * 700, noise=0.26)
    index = GraphIndex(overlap=1, cluster_rows=40)
    result, adjacency = run_against_brute_force(
        spark, vectors, np.zeros(len(vectors), int), index
    )
    assert (result["n_links"] <= adjacency.sum(axis=1)).all()
    assert result["audited_recall"].min() >= 0.9
    assert result["n_links"].sum() / adjacency.sum() == pytest.approx(
        result["audited_recall"].min(), abs=0.03
    )


def test_multilevel_clustering_bounds_shard_size_and_preserves_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_shards, "FAN_OUT", 8)
    vectors = make_clustered_vectors([2] * 600, noise=0.1)
    result, adjacency = run_against_brute_force(
        spark, vectors, np.zeros(len(vectors), int), GraphIndex(cluster_rows=60)
    )
    assert result["n_links"].sum() >= 0.97 * adjacency.sum()

    points = ((i.to_bytes(2), 0, vector) for i, vector in enumerate(vectors.tolist()))
    points = create_local_df(
        spark, points, "node binary, space long, vector array<double>"
    )
    shards_df = vector_shards.assign_overlapping_shards(
        points, overlap=3, cluster_rows=60, most_alike=0.93
    )
    assert collect_sorted_tuples(
        shards_df.groupBy("node").count().select("count").distinct()
    ) == [(3,)]
    assert shards_df.groupBy("cluster", "part").count().where("count > 200").isEmpty()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *((10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *((vec_id, [3e38, 1e38], 1) for vec_id in (2, 2, None)),
        (3, [3e-30, 1e-30], 1),
        (4, [3.0, 1.0, 0.0], 1),
        (5, [3.0, 1.0], 2),
        *((vec_id, [3.0, 1.0], None) for vec_id in (6, 7)),
    ]
    result_df = find_embedding_components(
        add_conflicting_columns(create_local_df(spark, rows, EMBEDDING_SCHEMA)), 0.93
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(4, 8), *range(10, 22)]
    ]
    duplicates = [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (3, 3, 2, False),
        (None, 3, 2, False),
    ]
    assert collect_sorted_tuples(result_df.drop("audited_recall")) == sorted(
        singletons + duplicates, key=repr
    )


def test_handles_empty_input(spark):
    assert find_embedding_components(
        create_local_df(spark, [], EMBEDDING_SCHEMA), 0.93
    ).isEmpty()
