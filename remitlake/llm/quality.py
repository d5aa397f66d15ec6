"""Compression-based quality scoring.

One zstandard dictionary is trained on good text and one on bad text. A document's margin is the number of
bytes the good dictionary saves over the bad one, as a fraction of the document's size. A logistic regression,
fitted on labelled documents held out from both dictionaries, converts the margin to a probability.
The compression ratio is a second feature: a margin near zero is normal for a few words of prose, but
also for highly repetitive text that compresses well without a dictionary.
"""

from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, lit, pmod, xxhash64

from remitlake.llm.labelled import SampleLimit, sample, with_labels
from remitlake.llm.text_cnn import sigmoid
from remitlake.llm.words import iter_strings

DICTIONARY_SAMPLE_LIMIT = SampleLimit(rows=4_000, text_bytes=12_000_000)
DICTIONARY_BYTES = 112_640

_COMPRESSION_LEVEL = 3
# Smoothing term added to every text's size, because a few bytes saved on a very short text are just noise.
_DAMPING_BYTES = 64
# Features are rounded to this many decimal places to build the calibration histogram.
_DECIMAL_PLACES = {"margin": 3, "density": 2}


@dataclass(frozen=True)
class CompressionClassifier:
    bad_dictionary: bytes
    good_dictionary: bytes
    margin_weight: float = 0.0
    density_weight: float = 0.0
    intercept: float = 0.0

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `margin` and `score` (the probability that the full `text` is good) for each input row.

        Null or empty text has margin 0, and identical texts get the same score. Null ids and duplicate rows
        pass through, other columns are ignored, and empty input returns no rows.
        """
        logit = (
            col("margin") * self.margin_weight
            + col("density") * self.density_weight
            + self.intercept
        )
        return self.measure(documents, "doc_id").select(
            "doc_id", "margin", (1 / (1 + exp(-logit))).alias("score")
        )

    def measure(self, df: DataFrame, passthrough_col: str) -> DataFrame:
        """Compute each text's `margin` and `density` (compressed size over raw size, using the good dictionary)."""
        dictionaries = (self.bad_dictionary, self.good_dictionary)

        @arrow_udf("array<long>")
        def compute_sizes(texts: pa.Array) -> pa.Array:
            compress_bad, compress_good = (
                _build_compressor(dictionary).compress for dictionary in dictionaries
            )
            encoded = (text.encode() for text in iter_strings(texts))
            return pa.array(
                [
                    (len(raw), len(compress_bad(raw)), len(compress_good(raw)))
                    for raw in encoded
                ],
                pa.list_(pa.int64()),
            )

        raw_size, bad_size, good_size = (col("sizes")[i] for i in range(3))
        return df.select(passthrough_col, compute_sizes("text").alias("sizes")).select(
            passthrough_col,
            ((bad_size - good_size) / (raw_size + _DAMPING_BYTES)).alias("margin"),
            ((good_size + _DAMPING_BYTES / 2) / (raw_size + _DAMPING_BYTES)).alias(
                "density"
            ),
        )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = DICTIONARY_SAMPLE_LIMIT,
    size: int = DICTIONARY_BYTES,
) -> CompressionClassifier:
    """Fit a classifier on the documents that have `labels` (`doc_id`, `label`; 1 is good).

    The labelled documents are split in half. Dictionaries of `size` bytes are trained on a sample of one
    half, limited by `bound`, and all of the other half is used for calibration. With no labels, every
    text scores 0.5.
    """
    labelled = with_labels(documents, labels)
    # Split on the text hash so that duplicates of a training text cannot leak into the calibration set.
    is_training = pmod(xxhash64("text"), lit(2)) == 0
    sampled = sample(labelled.filter(is_training), bound)
    examples = sorted(
        sampled.select("draw", "label", col("text").cast("binary")).collect()
    )
    bad_dict, good_dict = (
        _train_dictionary(
            [bytes(row.text) for row in examples if row.label == label], size
        )
        for label in (0, 1)
    )

    features = CompressionClassifier(bad_dict, good_dict).measure(
        labelled.filter(~is_training), "label"
    )
    histogram = features.groupBy(
        *(F.round(*round_args) for round_args in _DECIMAL_PLACES.items()), "label"
    ).count()
    bins = np.array(sorted(histogram.collect())).reshape(-1, 4)
    return CompressionClassifier(
        bad_dict, good_dict, *fit_platt_scaling(bins[:, :2], bins[:, 2], bins[:, 3])
    )


def fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit a logistic regression to a histogram with damped Newton steps; return the weights, then the intercept.

    As in Platt (1999), the labels are smoothed so that the weights stay finite on perfectly separable data.
    """
    num_good = counts @ labels
    num_bad = counts @ (1 - labels)
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    inputs = np.column_stack([features, np.ones_like(counts)])

    def loss(coefs: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))

    coefs, step = np.zeros(inputs.shape[1]), np.ones(inputs.shape[1])
    while np.abs(step).max() > 1e-6:
        predicted = sigmoid(inputs @ coefs)
        hessian = inputs.T * (
            counts * predicted * (1 - predicted)
        ) @ inputs + 1e-9 * np.eye(len(coefs))
        step = np.linalg.solve(hessian, inputs.T @ (counts * (targets - predicted)))
        while loss(coefs + step) >= loss(coefs) and np.abs(step).max() > 1e-6:
            step /= 2
        coefs += step
    return coefs.tolist()


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw content if there is too little data or training fails."""
    content = b"\n".join(texts)
    if len(content) > 2 * size:
        with suppress(zstandard.ZstdError):
            return zstandard.train_dictionary(
                size, texts, k=256, d=8, level=_COMPRESSION_LEVEL
            ).as_bytes()
    return content[-size:]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=dict_data,
        write_dict_id=False,
        write_content_size=False,
    )
