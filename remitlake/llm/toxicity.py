"""Toxicity filtering with a convolutional text classifier and per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    sequence,
    struct,
    transform,
)

from remitlake.functions.labels import null_as_false
from remitlake.llm.frames import broadcast_model
from remitlake.llm.labelled import SampleLimit, sample, with_labels
from remitlake.llm.text_cnn import TextCnnConfig, TextCnn, train, hash_words_to_buckets
from remitlake.llm.words import iter_text_chunks, iter_strings
from remitlake.storage.scratch import materialize

TRAINING_SAMPLE_LIMIT = SampleLimit(rows=10_000, text_bytes=24_000_000)
DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100
# Regularizes toward the default threshold: each shift of 0.1 must eliminate one misclassification.
_THRESHOLD_SHIFT_PENALTY = 10


@dataclass(frozen=True)
class ToxicityFilter:
    """A trained model, bounded in size by the training sample limit, and its `thresholds` (`lang`, `threshold`)."""

    network: Broadcast[TextCnn]
    thresholds: DataFrame

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1), the language's `threshold` and `rejected` for each input row.

        The score depends only on the full `text`; null text is treated as empty. A null `lang` is treated as
        a separate language, and languages without labels use the default threshold. Scores at or above the
        threshold are rejected. Null ids and duplicate rows pass through, other columns are ignored, and
        empty input returns no rows.
        """
        classified = self._judge(documents.select("doc_id", "text", "lang"))
        return classified.select("row.doc_id", "score", "threshold", "rejected")

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """Return the rows that are not rejected, with all their columns."""
        return self._judge(documents).filter("NOT rejected").select("row.*")

    def _judge(self, documents: DataFrame) -> DataFrame:
        scored = documents.select(
            struct("*").alias("row"), _score_column(self.network).alias("score")
        )
        joined = scored.join(
            self.thresholds, col("row.lang").eqNullSafe(col("lang")), "left"
        )
        threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
        # Keep `rejected` non-nullable; otherwise filtering on it makes Spark rerun the scoring UDF for a null check.
        return joined.withColumns(
            {
                "threshold": threshold,
                "rejected": null_as_false(col("score") >= threshold),
            }
        )


def fit_toxicity_filter(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = TRAINING_SAMPLE_LIMIT,
    shape: TextCnnConfig = TextCnnConfig(),
) -> ToxicityFilter:
    """Fit a filter on the documents that have `labels` (`doc_id`, `label`).

    The model is trained on a sample limited by `bound`, and thresholds are calibrated on all labelled
    documents. With no toxic examples, every text scores 0.
    """
    labelled = with_labels(documents, labels, "lang")
    model = broadcast_model(
        documents.sparkSession, _train_model(sample(labelled, bound), shape)
    )
    scored = labelled.select("lang", "label", _score_column(model).alias("score"))
    return ToxicityFilter(model, materialize(calibrate_thresholds(scored)))


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the `threshold` per `lang` that minimizes misclassifications plus the shift penalty, using a `score` histogram."""
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    bin_counts = scored.groupBy("lang", "label", score_bin.alias("step")).count()
    histograms = bin_counts.groupBy("lang").agg(
        collect_list(struct("label", "step", "count")).alias("cells")
    )

    def evaluate_cutoff(cutoff: Column) -> Column:
        misclassified = F.filter(
            "cells", lambda cell: (cell.step >= cutoff) != (cell.label == 1)
        )
        num_errors = aggregate(
            misclassified, lit(0).cast("long"), lambda acc, cell: acc + cell["count"]
        )
        threshold = cutoff / _THRESHOLD_STEPS
        cost = num_errors + _THRESHOLD_SHIFT_PENALTY * F.abs(
            threshold - DEFAULT_THRESHOLD
        )
        return struct(cost.alias("cost"), threshold.alias("threshold"))

    best = array_min(
        transform(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)), evaluate_cutoff)
    )
    return histograms.select("lang", best["threshold"].alias("threshold"))


def _train_model(sampled: DataFrame, shape: TextCnnConfig) -> TextCnn:
    @arrow_udf("binary")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_words_to_buckets(text).tobytes() for text in iter_strings(texts)],
            pa.binary(),
        )

    examples = sorted(
        sampled.select("draw", "label", hash_texts("text").alias("words")).collect()
    )
    texts = [np.frombuffer(example.words, np.uint32) for example in examples]
    return train(texts, np.array([example.label for example in examples], int), shape)


def _score_column(model: Broadcast[TextCnn]) -> Column:
    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        chunk_scores = (
            model.value.predict([hash_words_to_buckets(text) for text in chunk])
            for chunk in iter_text_chunks(iter_strings(texts))
        )
        return pa.array(np.concatenate([np.empty(0), *chunk_scores]))

    return predict_toxicity("text")
