"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed document statistics. Its covariance is shrunk
towards the pooled covariance and then towards its own diagonal, so that a few dozen labels
are enough. Fitting is one aggregation over all labelled rows. The model stores the inverse Cholesky
factors, so scoring a document takes two small matrix products.

Edge cases: null and empty texts are scored normally, with all-zero statistics. Long texts are never
truncated. Rows without a label of 0 or 1 are ignored in training, and rows are not deduplicated. If a class
has no examples, every document gets the smoothed prior probability of label 1. Other columns are not read.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.batches import (
    NON_SPACE,
    build_byte_table,
    feature_hashes,
    find_words,
    concat_texts,
    apply_text_udf,
    mix_bits,
)

# Uppercase letters, digits, common prose punctuation, and all other ASCII punctuation.
_CHARACTER_CLASSES = [
    build_byte_table(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        ".,;:?'\"()-",
        "!#$%&*+/<=>@[\\]^_`{|}~",
    )
]
_SHORT_WORD_BYTES = 3
_N_STATISTICS = 10
_MOMENTS_SHAPE = (2, _N_STATISTICS + 1, _N_STATISTICS + 1)
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking each class covariance towards the pooled covariance, then towards its diagonal."""

    to_pooled: float = 0.05
    to_diagonal: float = 0.05

    def __post_init__(self):
        if not (0 <= self.to_pooled <= 1 and 0 <= self.to_diagonal <= 1):
            raise ValueError("to_pooled and to_diagonal must be from 0 to 1")


DEFAULT_SHRINKAGE = Shrinkage()


class Gaussian(NamedTuple):
    """A normal distribution, parameterised by its mean and the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    def log_density(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant that depends only on the dimension."""
        squared_distance = np.square((vectors - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - squared_distance / 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: the prior log-odds of label 1, and the class distributions if both labels were seen."""

    prior: float
    classes: tuple[Gaussian, Gaussian] | None

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1 given a ``text_statistics`` column."""

        @F.arrow_udf("double")
        def probability(vectors: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_as_matrix(vectors)))

        return probability(statistics)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of statistics."""
        log_odds = np.full(len(vectors), self.prior)
        if self.classes:
            log_odds += self.classes[1].log_density(vectors) - self.classes[
                0
            ].log_density(vectors)
        return np.exp(-np.logaddexp(0, -log_odds))


def text_statistics(text: Column) -> Column:
    """Compute ``document_statistics`` for a text column. Persist the result to fit and score with one text scan."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * _N_STATISTICS
        return pa.ListArray.from_arrays(offsets, document_statistics(texts).ravel())

    return apply_text_udf(compute_statistics, "array<double>", text)


def fit_quality_model(
    labelled_df: DataFrame, shrinkage: Shrinkage = DEFAULT_SHRINKAGE
) -> QualityModel:
    """Fit the classifier on all ``(statistics, label)`` rows."""
    moments = _compute_moments(labelled_df)
    counts = moments[:, 0, 0]
    prior = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        return QualityModel(prior, None)

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=counts)
    classes = []
    for mean, covariance in zip(means, covariances):
        covariance = covariance + shrinkage.to_pooled * (pooled - covariance)
        covariance += shrinkage.to_diagonal * (
            np.diag(np.diag(covariance)) - covariance
        )
        factor = np.linalg.cholesky(covariance + _VARIANCE_FLOOR * np.eye(len(mean)))
        classes.append(Gaussian(mean, np.linalg.inv(factor)))
    return QualityModel(prior, tuple(classes))


def _compute_moments(labelled_df: DataFrame) -> np.ndarray:
    """Sum the outer products of the vectors ``(1, *statistics)`` for each label."""
    label = F.col("label").cast("int")
    examples = labelled_df.filter(label.isin(0, 1)).select(label, "statistics")
    partial_sums = examples.mapInArrow(_partial_moments, "cell bigint, total double")
    moments = np.zeros(_MOMENTS_SHAPE)
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return moments


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_MOMENTS_SHAPE)
    for batch in batches:
        vectors, labels = (
            np.insert(_as_matrix(batch["statistics"]), 0, 1, axis=1),
            batch["label"].to_numpy(),
        )
        sums += [
            vectors[labels == label].T @ vectors[labels == label] for label in (0, 1)
        ]
    yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, _N_STATISTICS)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a feature vector per text, taking logs of counts and square roots of ratios to stabilise variance."""
    data, offsets = concat_texts(texts)
    words = find_words(data, offsets, NON_SPACE)
    text_indices = words.owners
    lengths = words.ends - words.starts
    hashes = feature_hashes(data, words.starts, words.ends)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    def flag_duplicates(keys: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort((text_indices.astype(np.uint64) << 44) | (keys >> 20))
        return np.diff(sorted_keys, prepend=~sorted_keys[:1]) == 0

    def lag_hashes(lag: int) -> np.ndarray:
        return np.where(
            np.arange(len(text_indices)) - lag >= words.offsets[text_indices],
            np.roll(hashes, lag),
            0,
        )

    ratios = [
        np.diff(
            np.searchsorted(
                np.flatnonzero(np.frombuffer(data.translate(byte_table), np.bool_)),
                offsets,
            )
        )
        / np.diff(offsets)
        for byte_table in _CHARACTER_CLASSES
    ]
    trigram_hashes = mix_bits(
        mix_bits(mix_bits(lag_hashes(2)) + lag_hashes(1)) + hashes
    )
    word_flags = [
        lengths <= _SHORT_WORD_BYTES,
        hashes == lag_hashes(1),
        flag_duplicates(hashes),
        flag_duplicates(trigram_hashes),
    ]
    ratios += map(average_over_words, word_flags)
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(average_over_words(lengths)),
            *np.sqrt(ratios),
        ]
    )
