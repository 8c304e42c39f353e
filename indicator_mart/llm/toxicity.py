"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each feature is the log-scaled, length-normalized
frequency of a hashed n-gram, so a single occurrence weighs less in a book than in a comment. Only n-grams whose
counts differ significantly between classes are selected; the rest would accumulate as noise in long texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from indicator_mart.llm.batches import as_lists, run_starts, text_slices
from indicator_mart.llm.corpus import document_id, get_valid_labels, text_or_empty
from indicator_mart.llm.scratch import scratch_space
from indicator_mart.workspace import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_CHARACTERS = 1 << 16
_MAX_BUFFERED_NGRAMS = 1 << 21
_SPACE = ord(" ")
# Rates are per _RATE_CHARACTERS characters. The prior is added to each length to avoid inflated rates in short texts.
_RATE_CHARACTERS, _PRIOR_CHARACTERS = 3000, 1000
_EXAMPLES_PER_TASK = 20_000
# Sentinel bucket that holds the number of examples in each class.
_TOTALS_BUCKET = -1


@dataclass(frozen=True)
class ToxicityOptions:
    """Training options. If there are more than ``max_examples`` labelled ids, they are downsampled by hash.

    An n-gram becomes a feature if its likelihood-ratio statistic (G) is at least ``min_evidence`` and among
    the ``max_features`` highest. ``smoothing`` is added to the minority class counts, and proportionally to
    the majority class counts. ``penalty`` is the L2 regularization strength relative to the summed log loss.
    """

    ngram_sizes: tuple[int, ...] = (4, 6, 8)
    hash_bits: int = 22
    max_examples: int = 200_000
    max_features: int = 50_000
    min_evidence: float = 10.0
    smoothing: float = 1.0
    penalty: float = 0.1


class Ngrams(NamedTuple):
    """Sparse n-gram ``counts`` sorted by (``rows``, ``buckets``), plus the length of each row's text."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    text_lengths: np.ndarray

    def rates(self) -> np.ndarray:
        """Return the feature values before scaling by the log-count ratios."""
        return np.log1p(
            self.counts
            * _RATE_CHARACTERS
            / (self.text_lengths[self.rows] + _PRIOR_CHARACTERS)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: log-odds are ``intercept`` plus the dot product of ``weights`` and the rates in ``buckets``."""

    options: ToxicityOptions
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bucket_mask = _bucket_mask(self.buckets, self.options)
            for texts in batches:
                log_odds = np.concatenate(
                    [
                        self._log_odds(texts[part], bucket_mask)
                        for part in text_slices(texts)
                    ]
                )
                yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return toxicity(text)

    def _log_odds(self, texts: pa.Array, bucket_mask: np.ndarray) -> np.ndarray:
        ngrams = find_ngrams(texts, self.options, bucket_mask)
        terms = (
            self.weights[np.searchsorted(self.buckets, ngrams.buckets)] * ngrams.rates()
        )
        return self.intercept + np.bincount(ngrams.rows, terms, len(texts))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    options: ToxicityOptions = ToxicityOptions(),
) -> ToxicityModel:
    """Fit a model on the full texts of the documents labelled 0 (clean) or 1 (toxic) in ``label_col``.

    Null ids, null labels and ids with conflicting labels are ignored. Duplicate labels count once, while
    duplicate documents count once per row. If no n-gram discriminates between the classes, as with a single
    class or no examples, every text scores the fraction of toxic examples with add-one smoothing.
    """
    with scratch_space(docs.sparkSession):
        sampled_labels = _sample_labels(
            materialize(get_valid_labels(labels, label_col)), options.max_examples
        )
        examples = docs.select(document_id(), text_or_empty()).join(
            F.broadcast(materialize(sampled_labels)), "doc_id"
        )
        counts = materialize(_count_ngrams(examples, options))
        n_clean, n_toxic = counts.where(F.col("bucket") == _TOTALS_BUCKET).select(
            "clean", "toxic"
        ).first() or (0, 0)
        buckets, ratios = _log_count_ratios(counts, n_clean, n_toxic, options)
        if not len(buckets):
            return ToxicityModel(
                options, buckets, ratios, float(np.log((n_toxic + 1) / (n_clean + 1)))
            )

        vectors = materialize(_scaled_vectors(examples, buckets, ratios, options))
        # Standardizing the features would undo their scaling.
        regression = LogisticRegression(
            regParam=options.penalty / (n_clean + n_toxic),
            standardization=False,
            maxIter=40,
        )
        model = regression.fit(
            vectors.coalesce(1 + (n_clean + n_toxic) // _EXAMPLES_PER_TASK)
        )
        return ToxicityModel(
            options, buckets, model.coefficients.toArray() * ratios, model.intercept
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one (doc_id, score) row per row of ``docs``, without a shuffle.

    Scores depend only on the full text, so duplicate rows get the same score and ids may be null. An empty
    or null text has no n-grams and is scored by the intercept alone.
    """
    return docs.select(document_id(), model.score(text_or_empty()).alias("score"))


def find_ngrams(
    texts: pa.Array, options: ToxicityOptions, bucket_mask: np.ndarray | None = None
) -> Ngrams:
    """Count hashed character n-grams within word boundaries, restricted to ``bucket_mask`` if given.

    Words are lowercased and padded with spaces. Control characters are treated as spaces.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(text) for text in padded])
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    keys = counts = np.zeros(0, np.int64)
    buffered_keys = []
    for start in range(0, len(characters), _CHUNK_CHARACTERS):
        if sum(map(len, buffered_keys)) > _MAX_BUFFERED_NGRAMS:
            (keys, counts), buffered_keys = (
                _merge_counts(keys, counts, buffered_keys),
                [],
            )
        chunk = slice(start, start + _CHUNK_CHARACTERS + max(options.ngram_sizes) - 1)
        buffered_keys += _chunk_ngrams(
            np.maximum(characters[chunk], _SPACE),
            text_indices[chunk],
            options,
            bucket_mask,
        )
    keys, counts = _merge_counts(keys, counts, buffered_keys)
    return Ngrams(
        keys >> options.hash_bits,
        keys & ((1 << options.hash_bits) - 1),
        counts,
        lengths,
    )


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, buffered_keys: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the occurrences in ``buffered_keys`` into the distinct ``keys`` and their ``counts``."""
    new_keys, new_counts = np.unique(np.concatenate(buffered_keys), return_counts=True)
    if not len(keys):
        return new_keys, new_counts
    keys, inverse = np.unique(np.concatenate([keys, new_keys]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([counts, new_counts])).astype(
        np.int64
    )


def _chunk_ngrams(
    characters: np.ndarray,
    text_indices: np.ndarray,
    options: ToxicityOptions,
    bucket_mask: np.ndarray | None,
) -> Iterator[np.ndarray]:
    """Yield packed (row, bucket) keys for the n-grams that start in a chunk sized to fit the CPU cache."""
    hashes = characters * _HASH_MULTIPLIER
    space_counts = np.cumsum(characters == _SPACE, dtype=np.int32)
    for size in range(2, max(options.ngram_sizes) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> np.uint64(29)) ^ characters[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in options.ngram_sizes:
            buckets = (hashes >> np.uint64(64 - options.hash_bits)).view(np.int64)
            is_valid = space_counts[: len(buckets)] == space_counts[size - 2 : -1]
            if bucket_mask is not None:
                is_valid &= bucket_mask[buckets]
            starts = np.flatnonzero(is_valid[:_CHUNK_CHARACTERS])
            yield text_indices[starts].astype(np.int64) << options.hash_bits | buckets[
                starts
            ]


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` ids with the smallest hashes, prefiltering by hash to reduce the sort input."""
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        labels.where(normalized_hash * labels.count() <= 2 * limit + 100)
        .orderBy(normalized_hash, "doc_id")
        .limit(limit)
    )


def _bucket_mask(buckets: np.ndarray, options: ToxicityOptions) -> np.ndarray:
    mask = np.zeros(1 << options.hash_bits, bool)
    mask[buckets] = True
    return mask


def _count_ngrams(examples: DataFrame, options: ToxicityOptions) -> DataFrame:
    """Return per-class document frequencies as (bucket, clean, toxic) rows, pre-aggregating in each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << options.hash_bits, np.int32)
        class_totals = np.zeros(2, np.int32)
        for batch in (
            batch[part] for batch in batches for part in text_slices(batch["text"])
        ):
            labels = batch["label"].to_numpy()
            ngrams = find_ngrams(batch["text"], options)
            np.add.at(counts, 2 * ngrams.buckets + labels[ngrams.rows], np.int32(1))
            np.add.at(class_totals, labels, 1)
        seen_buckets = np.flatnonzero(counts[0::2] | counts[1::2])
        clean_counts, toxic_counts = np.vstack(
            [class_totals, counts.reshape(-1, 2)[seen_buckets]]
        ).T
        yield pa.record_batch(
            {
                "bucket": np.append(_TOTALS_BUCKET, seen_buckets),
                "clean": clean_counts,
                "toxic": toxic_counts,
            }
        )

    partial_counts = examples.mapInArrow(
        count_partition, "bucket long, clean int, toxic int"
    )
    return partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _log_count_ratios(
    counts: DataFrame, n_clean: int, n_toxic: int, options: ToxicityOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by G-test and return their sorted buckets and toxic-to-clean log-count ratios."""
    if not n_clean or not n_toxic:
        return np.zeros(0, np.int64), np.zeros(0)

    def log_likelihood(hits: Column, trials: int) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0.0)
            for count in (hits, trials - hits)
        )

    unpooled_log_likelihood = log_likelihood(F.col("clean"), n_clean) + log_likelihood(
        F.col("toxic"), n_toxic
    )
    g_statistic = 2 * (
        unpooled_log_likelihood
        - log_likelihood(F.col("clean") + F.col("toxic"), n_clean + n_toxic)
    )
    smoothing_rate = options.smoothing / min(n_clean, n_toxic)
    ratio = F.log(
        (F.col("toxic") / n_toxic + smoothing_rate)
        / (F.col("clean") / n_clean + smoothing_rate)
    )
    features = (
        counts.where(F.col("bucket") != _TOTALS_BUCKET)
        .select("bucket", ratio.alias("ratio"), g_statistic.alias("evidence"))
        .where(F.col("evidence") >= options.min_evidence)
        .orderBy(F.desc("evidence"), "bucket")
        .limit(options.max_features)
        .toArrow()
        .sort_by("bucket")
    )
    return features["bucket"].to_numpy(), features["ratio"].to_numpy()


def _scaled_vectors(
    examples: DataFrame,
    buckets: np.ndarray,
    ratios: np.ndarray,
    options: ToxicityOptions,
) -> DataFrame:
    """Return (label, features) rows with sparse vectors of n-gram rates scaled by their log-count ratios."""
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_mask = _bucket_mask(buckets, options)
        for batch in (
            batch[part] for batch in batches for part in text_slices(batch["text"])
        ):
            ngrams = find_ngrams(batch["text"], options, bucket_mask)
            feature_indices = np.searchsorted(buckets, ngrams.buckets)
            lengths = np.bincount(ngrams.rows, minlength=batch.num_rows)
            vector_columns = [
                np.zeros(batch.num_rows, np.int8),
                np.full(batch.num_rows, len(buckets), np.int32),
                as_lists(feature_indices, lengths).cast(fields[2].type),
                as_lists(ratios[feature_indices] * ngrams.rates(), lengths).cast(
                    fields[3].type
                ),
            ]
            vectors = pa.StructArray.from_arrays(vector_columns, fields=fields)
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return examples.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )
