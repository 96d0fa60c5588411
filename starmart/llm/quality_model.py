"""Quality classifier using regularised quadratic discriminant analysis on document-level text statistics.

High-quality prose occupies a narrow region of the feature space, while low-quality text deviates in many directions.
The classes are not linearly separable, but one Gaussian per class separates them. Class moments are aggregated in
Spark over all labelled documents; only the aggregates are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.llm.arrays import WordBatch
from starmart.llm.labels import clean_labels
from starmart.llm.tasks import apply_arrow_udf, sanitise_text

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "symbols",
    "stops",
    "capitals",
    "digits",
    "short_words",
    "stutters",
    "reused_words",
    "reused_lines",
)

_SYMBOLS = b"!#$%&*+<=>@[\\]^_`{|}~"
_PUNCTUATION = b".,;:?"
_SHORT_WORD_BYTES = 3

# Pseudo-count added to each ratio's denominator to smooth the ratios of very short texts.
_PLAIN_ITEMS = 10

_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Example count, mean and regularised covariance of one class."""

    examples: int
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def _factors(self) -> tuple[np.ndarray, float]:
        """The inverse Cholesky factor and half the log-determinant of the covariance."""
        lower = np.linalg.cholesky(self.covariance)
        return np.linalg.inv(lower), np.log(np.diag(lower)).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant shared by all classes."""
        whitening, half_log_determinant = self._factors
        whitened = np.einsum("ij,nj->ni", whitening, features - self.mean)
        return -half_log_determinant - (whitened**2).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def score(self, statistics: pa.Array) -> pa.Array:
        """Return the posterior probability of the ``good`` class for each row."""
        features = statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
        prior_log_odds = np.log((self.good.examples + 1) / (self.poor.examples + 1))
        log_odds = (
            self.good.log_density(features)
            - self.poor.log_density(features)
            + prior_log_odds
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the array column ``statistics``, holding the ``STATISTICS`` computed over each full text.

    Null or empty text yields all zeros.
    """
    statistics = apply_arrow_udf(
        docs.sparkSession, _compute_statistics, sanitise_text(text_col), "array<double>"
    )
    return docs.withColumn("statistics", statistics)


def fit_quality(
    features_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the model on the ``with_statistics`` rows labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the pooled diagonal by
    ``shrinkage`` (Friedman, 1989). If either class has no examples, every text gets the same score.
    """
    n_features = len(STATISTICS)
    features = [F.col("statistics")[index] for index in range(n_features)]
    rows, columns = np.triu_indices(n_features)
    moments = (
        features_df.select("doc_id", "statistics")
        .join(clean_labels(labels, label_col), "doc_id")
        .groupBy("label")
        .agg(
            F.count("*"),
            F.array(*map(F.avg, features)),
            F.array(
                *(
                    F.avg(features[row] * features[column])
                    for row, column in zip(rows, columns)
                )
            ),
        )
    )
    counts = [0, 0]
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    for label, count, mean, second_moments in moments.collect():
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            second_moments
        )
        covariances[label] -= np.outer(mean, mean)
    if not all(counts):
        return QualityModel(
            *(
                Gaussian(count, np.zeros(n_features), np.eye(n_features))
                for count in counts
            )
        )
    pooled = np.average(covariances, axis=0, weights=counts)
    regularised = (1 - shrinkage) * ((1 - pooling) * covariances + pooling * pooled)
    regularised += np.diag(shrinkage * np.diag(pooled) + _MIN_VARIANCE)
    return QualityModel(*map(Gaussian, counts, means, regularised))


def score_quality(
    features_df: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with a score from 0 to 1 for each row of the ``with_statistics`` output.

    Null and empty texts are scored like any other. Identical texts get identical scores, duplicate rows are
    preserved, and empty input returns no rows.
    """
    return features_df.withColumn(
        output_col,
        apply_arrow_udf(
            features_df.sparkSession, model.score, F.col("statistics"), "double"
        ),
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    """Compute ``STATISTICS`` per text, stabilising variance with log for sizes and arcsine square root for ratios."""
    content, offsets = arrays.flatten(texts)
    words = arrays.split_words(
        content, offsets, ~arrays.is_in(content, arrays.WHITESPACE)
    )
    lines = arrays.split_words(content, offsets, content != ord("\n"))
    lengths = pc.binary_length(words.distinct).to_numpy()[words.codes]
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    n_bytes = arrays.segment_sum(lengths, words.offsets)
    is_consecutive_repeat = np.diff(words.codes, prepend=-1, append=-1) == 0
    is_consecutive_repeat[words.offsets] = False

    def compute_ratio_feature(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + _PLAIN_ITEMS)))

    def compute_byte_ratio_feature(charset: bytes) -> np.ndarray:
        return compute_ratio_feature(
            np.diff(
                np.searchsorted(np.flatnonzero(arrays.is_in(content, charset)), offsets)
            ),
            n_bytes,
        )

    features = {
        "words": np.log1p(n_words),
        "word_length": np.log1p(n_bytes / np.maximum(n_words, 1)),
        "line_length": np.log1p(n_words / np.maximum(n_lines, 1)),
        "symbols": compute_byte_ratio_feature(_SYMBOLS),
        "stops": compute_byte_ratio_feature(_PUNCTUATION),
        "capitals": compute_byte_ratio_feature(arrays.UPPER_CASE),
        "digits": compute_byte_ratio_feature(arrays.DIGITS),
        "short_words": compute_ratio_feature(
            arrays.segment_sum(lengths <= _SHORT_WORD_BYTES, words.offsets), n_words
        ),
        "stutters": compute_ratio_feature(
            arrays.segment_sum(is_consecutive_repeat[:-1], words.offsets), n_words
        ),
        "reused_words": compute_ratio_feature(_count_duplicates(words), n_words),
        "reused_lines": compute_ratio_feature(_count_duplicates(lines), n_lines),
    }
    feature_matrix = np.column_stack([features[name] for name in STATISTICS])
    return pa.FixedSizeListArray.from_arrays(
        feature_matrix.ravel(), len(STATISTICS)
    ).cast(pa.list_(pa.float64()))


def _count_duplicates(items: WordBatch) -> np.ndarray:
    """Count the items in each text that duplicate an earlier item."""
    pairs = np.sort(
        arrays.get_parent_indices(items.offsets).astype(np.int64) * len(items.distinct)
        + items.codes
    )
    return arrays.segment_sum(np.diff(pairs, prepend=-1) == 0, items.offsets)
