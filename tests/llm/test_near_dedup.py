import random
from itertools import combinations

import numpy as np
import pytest

from remitlake.llm.darts import WeightedSet, compute_signatures
from remitlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from remitlake.llm.words import hash_words
from tests.llm.corpus import documents
from tests.support import collect_sorted_tuples


def make_distinct_words(start, count):
    return [f"w{number}" for number in range(start, start + count)]


def cluster_by_brute_force(texts):
    shingle_sets = [SimilarityConfig().shingles(text) for text in texts]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i].jaccard(shingle_sets[j]) >= 0.8:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


@pytest.mark.parametrize(
    "size, scale", [(3, 1.0), (50, 0.001), (50, 1000.0), (5000, 1.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    elements = np.sort(rng.integers(2**64, size=size, dtype=np.uint64))
    left, right = (
        WeightedSet(elements, scale * rng.exponential(size=size)) for _ in range(2)
    )
    exact_jaccard = (
        np.minimum(left.weights, right.weights).sum()
        / np.maximum(left.weights, right.weights).sum()
    )
    signatures = compute_signatures([left, right], 4000)
    assert left.jaccard(right) == pytest.approx(exact_jaccard)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        exact_jaccard, abs=0.03
    )
    assert (
        np.isfinite(signatures).all()
        and (compute_signatures([right], 4000)[0] == signatures[1]).all()
    )


def test_word_hashes_are_independent_of_case_punctuation_and_text_length():
    assert hash_words("«Ça», VA—bien!").tolist() == hash_words("ça va bien").tolist()
    assert (
        hash_words("seven " * 500_000).tolist()
        == hash_words("seven").tolist() * 500_000
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(3)
    # Variants of one text, edited so heavily that only some are similar to each other, and not to the cluster center.
    variants = [make_distinct_words(0, 200)]
    for variant_index in range(70):
        words = list(rng.choice(variants))
        for edit_index in range(rng.randint(1, 7)):
            words[rng.randrange(200)] = f"edit{variant_index}x{edit_index}"
        variants.append(words)
    # Texts that share a long prefix but fall below the similarity threshold. Every fifth also gets a near duplicate.
    overlapping = [
        make_distinct_words(1000, 100) + make_distinct_words(2000 + 50 * i, 20)
        for i in range(60)
    ]
    chain = [make_distinct_words(9000 + 8 * i, 100) for i in range(20)]
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *overlapping,
            *(words[:-2] for words in overlapping[::5]),
            *chain,
        ]
    ]
    actual = find_near_duplicate_clusters(documents(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.class_id for row in actual} == cluster_by_brute_force(texts)
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_distinct_words(0, 104),
        make_distinct_words(0, 84),
        make_distinct_words(500, 104),
        make_distinct_words(500, 83),
    ]
    clusters_df = find_near_duplicate_clusters(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted_tuples(
        clusters_df.select("doc_id", "class_id", "class_size")
    ) == [(0, 0, 2), (1, 0, 2), (2, 2, 1), (3, 3, 1)]


def test_drop_near_duplicates_keeps_one_unmodified_row_per_cluster(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=repr) == [
        1,
        3,
        4,
        5,
        6,
        7,
        7,
        None,
    ]
    assert set(collect_sorted_tuples(deduplicated_df)) <= set(
        collect_sorted_tuples(odd_documents)
    )


def test_drop_near_duplicates_handles_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).isEmpty()
