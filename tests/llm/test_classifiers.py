import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from remitlake.llm import jobs, text_cnn
from remitlake.llm.labelled import SampleLimit, sample, with_labels
from remitlake.llm.quality import fit_quality_classifier, fit_platt_scaling
from remitlake.llm.toxicity import calibrate_thresholds, fit_toxicity_filter
from remitlake.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import collect_sorted_tuples


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def toxicity_filter(spark):
    # "grobble" is a made-up word that stands in for a toxic term.
    rows = [
        (i, f"{prose(i, 30)} {'grobble' * (i % 4 == 0)} {prose(-i, 30)}")
        for i in range(400)
    ]
    return fit_toxicity_filter(
        documents(spark, rows),
        make_labels_df(spark, ((i, int(i % 4 == 0)) for i in range(400))),
    )


@pytest.mark.parametrize(
    "job, column, cut",
    [(jobs.toxicity_scores, "toxic", 0.5), (jobs.quality_scores, "quality", 0.3)],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, data_dir, job, column, cut
):
    input_dir = str(data_dir / "sf0.1")
    scores = (
        job(spark, input_dir)
        .join(jobs.read_table(spark, input_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        scores["score"].between(0, 1).all()
        and (scores["predicted"] == (scores["score"] >= cut)).all()
    )
    held_out = scores[scores["held_out"]]
    assert (held_out["predicted"] == held_out[column]).groupby(
        held_out[column]
    ).mean().min() >= 0.8


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_scores_ignore_held_out_labels_languages_and_sources(
    spark, sample_dir, tmp_path, job
):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_labels = {
        name: when(is_held_out, 1 - col(name)).otherwise(col(name))
        for name in ("toxic", "quality")
    }
    masked_metadata = {name: lit("unknown") for name in ("lang", "source")}
    for table, overrides in {
        "labels": flipped_labels,
        "documents": masked_metadata,
    }.items():
        modified_df = jobs.read_table(spark, sample_dir, table).withColumns(overrides)
        modified_df.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    before, after = (
        dict(job(spark, path).select("doc_id", "score").collect())
        for path in (sample_dir, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_invalid_labels_are_ignored_and_sample_respects_limits(spark):
    docs_df = documents(spark, [(i, f"{i:010d}") for i in range(100)])
    noisy_labels_df = make_labels_df(
        spark, [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (999, 1)]
    )
    assert collect_sorted_tuples(with_labels(docs_df, noisy_labels_df)) == [
        ("0000000000", 1)
    ]
    labelled_df = with_labels(
        docs_df.union(docs_df),
        make_labels_df(spark, ((i, int(i < 3)) for i in range(100))),
    )
    for limit in (
        SampleLimit(rows=5, text_bytes=1000),
        SampleLimit(rows=50, text_bytes=59),
    ):
        assert collect_sorted_tuples(
            sample(labelled_df, limit).groupBy("label").count()
        ) == [(0, 5), (1, 3)]


def test_gradients_match_finite_differences():
    texts = [
        text_cnn.hash_words_to_buckets(text) for text in ("a b c d", "e f", "", "g h i")
    ]
    labels = np.array([1, 0, 0, 1])
    model = text_cnn.train(texts, 1 - labels)
    embedding_indices, offsets = model.lay_out(texts)
    vectors = (
        np.random.default_rng(0).normal(size=model.embeddings[embedding_indices].shape)
        / 10
    )
    model.filters = [bank.astype(float) for bank in model.filters]

    def compute_loss():
        pooled = np.maximum.reduceat(model.convolve(vectors), offsets[:-1], axis=1)
        logits = model.activate(pooled.T) @ model.output + model.output_bias
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    dense_grads, input_grads = text_cnn.compute_gradients(
        model, vectors, offsets, labels
    )
    for values, grad in [
        *zip(model.filters, dense_grads, strict=False),
        (vectors, input_grads),
    ]:
        perturbation = np.random.default_rng(1).normal(size=values.shape) * 1e-8
        initial_loss = compute_loss()
        values += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (grad * perturbation).sum(), rel=1e-3
        )


def test_wider_filters_learn_word_order():
    phrases = ["you grobble", "grobble you"]
    texts = [
        text_cnn.hash_words_to_buckets(
            f"{prose(i, 4)} {phrases[i % 2]} {prose(i + 999, 4)}"
        )
        for i in range(600)
    ]
    labels = np.arange(600) % 2
    model = text_cnn.train(texts[:500], labels[:500])
    assert np.mean((model.predict(texts[500:]) >= 0.5) == labels[500:]) >= 0.9
    assert model.predict(texts[:9])[4] == pytest.approx(
        model.predict(texts[4:5])[0], abs=1e-6
    )


def test_thresholds_are_calibrated_per_language(spark):
    base_rows = [
        ("de", 0, 0.05),
        ("de", 1, 0.305),
        ("fr", 0, 0.705),
        ("fr", 1, 1.0),
        (None, 0, 0.1),
        (None, 1, 0.9),
    ]
    scored_df = create_local_df(
        spark, [*base_rows * 10, ("es", 1, 0.1)], "lang string, label int, score double"
    )
    assert dict(calibrate_thresholds(scored_df).collect()) == {
        "de": 0.3,
        "fr": 0.71,
        None: 0.5,
        "es": 0.5,
    }


def test_detects_toxic_word_at_end_of_long_text(spark, toxicity_filter):
    docs_df = documents(
        spark,
        [
            (1, prose(1, 300_000) + " “Grobble!”", "unseen"),
            (2, prose(1, 300_000), "unseen"),
        ],
    )
    assert collect_sorted_tuples(toxicity_filter.score(docs_df).drop("score")) == [
        (1, 0.5, True),
        (2, 0.5, False),
    ]
    assert [row.doc_id for row in toxicity_filter.keep_clean(docs_df).collect()] == [2]


def test_edge_case_rows_are_scored_and_retained(
    spark, toxicity_filter, odd_documents, no_documents
):
    assert collect_sorted_tuples(
        toxicity_filter.keep_clean(odd_documents)
    ) == collect_sorted_tuples(odd_documents)
    labels_df = make_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(9)))
    for fit in (fit_toxicity_filter, fit_quality_classifier):
        model = fit(odd_documents, labels_df)
        scores = model.score(odd_documents).select("doc_id", "score").collect()
        assert len(scores) == len(EDGE_CASE_ROWS) and all(
            0 <= score <= 1 for _, score in scores
        )
        assert dict(scores)[1] == pytest.approx(dict(scores)[2])
        assert model.score(no_documents).isEmpty()


@pytest.mark.parametrize(
    "fit, score", [(fit_toxicity_filter, 0.0), (fit_quality_classifier, 0.5)]
)
def test_empty_training_set_yields_default_score(
    spark, odd_documents, no_documents, fit, score
):
    assert {
        row.score
        for row in fit(no_documents, make_labels_df(spark, []))
        .score(odd_documents)
        .collect()
    } == {score}


def test_platt_scaling_recovers_known_coefficients():
    margins = np.linspace(-0.2, 0.2, 41)
    positive_weights = 1e6 * text_cnn.sigmoid(30 * margins - 1)
    coefficients = fit_platt_scaling(
        np.tile(margins, 2),
        np.repeat([1, 0], 41),
        np.concatenate([positive_weights, 1e6 - positive_weights]),
    )
    assert coefficients == pytest.approx((30, -1), rel=1e-3)
