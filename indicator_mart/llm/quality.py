"""Classify document quality using regularised quadratic discriminant analysis (QDA) on text features.

Based on Friedman, "Regularized Discriminant Analysis" (1989). Each class is modelled as a Gaussian over
a few transformed features. Its covariance is shrunk towards the pooled covariance and a diagonal matrix,
so a rare class or a constant feature cannot make it singular. Fitting needs only the per-class moments,
which Spark aggregates over all labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.llm.batches import (
    as_lists,
    as_matrix,
    encode_words,
    flatten_bytes,
    run_starts,
    text_slices,
)
from indicator_mart.llm.corpus import document_id, get_valid_labels, text_or_empty
from indicator_mart.workspace import materialize, temporary_tables

# The fraction of a text's bytes in each class is a feature. Lower-case and non-ASCII letters make up the rest.
_BYTE_CLASSES = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "line_breaks": b"\n",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_WORD_RATIOS = (
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_pairs",
)
STATISTICS = ("words", "word_length", *_WORD_RATIOS, *_BYTE_CLASSES)
# Smoothing terms added to the ratio denominators, so that very short texts do not produce extreme values.
_PRIOR_WORDS, _PRIOR_BYTES = 10, 60
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian, with its covariance pre-factored as ``cholesky @ cholesky.T``."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        mahalanobis = np.square(
            np.linalg.solve(self.cholesky, (features - self.mean).T)
        ).sum(axis=0)
        return self.log_prior - np.log(np.diag(self.cholesky)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """One density per training label. Scores are all 1 with no negative examples, and all 0 with only negatives."""

    classes: dict[int, ClassDensity]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row."""
        if len(self.classes) < 2:
            return np.full(len(features), float(0 not in self.classes))
        log_odds = self.classes[1].log_density(features) - self.classes[0].log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column) -> Column:
        """Apply ``probabilities`` to a feature column produced by ``text_statistics``."""

        @F.arrow_udf("double")
        def score_batch(rows: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(as_matrix(rows)))

        return score_batch(features)


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return one (doc_id, statistics) row per input row. All features are 0 for empty or null text."""
    return docs.select(
        document_id(), text_statistics(text_or_empty()).alias("statistics")
    )


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.25,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit on the ``extract_quality_features`` rows that ``labels`` marks 0 (bad) or 1 (good) in ``label_col``.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage`` is the
    weight of the overall feature variances. Null IDs, null labels and IDs with conflicting labels are
    ignored. Labels are deduplicated, but each duplicate document counts as a training example.
    """
    train_df = features_df.join(get_valid_labels(labels, label_col), "doc_id").select(
        "label", "statistics"
    )
    # Extracting features and aggregating in one task would need two Python workers per core, which executors retain.
    with temporary_tables(features_df.sparkSession):
        moments = _class_moments(materialize(train_df))
    if not moments:
        return QualityModel({})
    total, _, overall_cov = _summarize_moments(sum(moments.values()))
    summaries = {label: _summarize_moments(matrix) for label, matrix in moments.items()}
    pooled_cov = (
        sum(count * class_cov for count, _, class_cov in summaries.values()) / total
    )
    diagonal_cov = np.diag(np.maximum(np.diag(overall_cov), _MIN_VARIANCE))
    classes = {}
    for label, (count, mean, class_cov) in summaries.items():
        shrunk_cov = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + shrinkage * diagonal_cov
        classes[label] = ClassDensity(
            np.log(count / total), mean, np.linalg.cholesky(shrunk_cov)
        )
    return QualityModel(classes)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter to the rows whose full text scores at least ``min_score``, without a shuffle.

    Scores depend only on the text, so duplicates get the same result and IDs may be null. Null text scores as empty.
    """
    return docs.filter(model.score(text_statistics(text_or_empty())) >= min_score)


def text_statistics(text: Column) -> Column:
    """Compute ``STATISTICS`` for non-null text: log1p of word count and mean word length, arcsine sqrt of ratios."""

    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        features = np.vstack(
            [
                compute_statistics_matrix(texts[row_slice])
                for row_slice in text_slices(texts)
            ]
        )
        return as_lists(features.ravel(), np.full(len(features), len(STATISTICS)))

    return compute_features(text)


def compute_statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``STATISTICS``."""
    vocabulary, word_ids, doc_indices = encode_words(texts)
    lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]

    def sum_by_doc(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts))

    # The keys sort by document first, so ``doc_indices`` stays aligned with them after sorting.
    doc_word_keys = doc_indices * len(vocabulary) + word_ids
    distinct_starts = run_starts(np.sort(doc_word_keys))
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_word_freq,
        doc_indices[distinct_starts],
        np.diff(distinct_starts, append=len(word_ids)),
    )
    bigram_starts = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
    bigram_keys = np.sort(
        doc_word_keys[bigram_starts] * len(vocabulary) + word_ids[bigram_starts + 1]
    )

    num_words = sum_by_doc(doc_indices)
    word_counts = [
        sum_by_doc(doc_indices[lengths <= 3]),
        sum_by_doc(doc_indices[distinct_starts]),
        max_word_freq,
        sum_by_doc(doc_indices[1:][doc_word_keys[1:] == doc_word_keys[:-1]]),
        sum_by_doc(doc_indices[bigram_starts[1:]][bigram_keys[1:] == bigram_keys[:-1]]),
    ]
    size_features = np.column_stack(
        [num_words, sum_by_doc(doc_indices, lengths) / np.maximum(num_words, 1)]
    )
    ratios = np.hstack(
        [
            np.column_stack(word_counts) / (num_words + _PRIOR_WORDS)[:, None],
            _byte_class_ratios(texts),
        ]
    )
    return np.hstack([np.log1p(size_features), np.arcsin(np.sqrt(ratios))])


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        class_lookup[list(class_bytes)] = class_id
    data, offsets = flatten_bytes(texts)
    class_ids = class_lookup[data]
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]
    return np.column_stack(counts) / (np.diff(offsets) + _PRIOR_BYTES)[:, None]


def _class_moments(train_df: DataFrame) -> dict[int, np.ndarray]:
    """Sum the outer products of (1, statistics) per label, giving its count, feature sums and cross products."""
    dim = len(STATISTICS) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack(
                [np.ones(batch.num_rows), as_matrix(batch["statistics"])]
            )
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                sums = (rows[labels == label].T @ rows[labels == label]).ravel()
                yield pa.record_batch(
                    {
                        "label": np.full(len(sums), label),
                        "cell": np.arange(len(sums)),
                        "sum": sums,
                    }
                )

    sums_df = (
        train_df.mapInArrow(compute_partial_sums, "label int, cell long, sum double")
        .groupBy("label", "cell")
        .sum("sum")
    )
    moments: dict[int, np.ndarray] = {}
    for label, cell, value in sums_df.collect():
        moments.setdefault(label, np.zeros((dim, dim))).flat[cell] = value
    return moments


def _summarize_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance from a moment matrix."""
    count = moments[0, 0]
    mean = moments[0, 1:] / count
    return count, mean, moments[1:, 1:] / count - np.outer(mean, mean)
