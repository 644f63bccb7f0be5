"""Document-level toxicity scoring with a counterfactually regularised linear model.

Features are hashed words and word prefixes, which serve as language-independent stems. Each labelled
text that mentions an identity group is paired with counterfactuals that mention other groups. Training
penalises score differences within each pair, so the model learns toxic language rather than identity terms.

Feature extraction runs in Spark. The weights are fitted on a sample of untruncated texts, selected in
id-hash order until it reaches ``max_examples`` documents or ``max_sample_bytes`` of text. The few
non-zero weights are serialised with the scoring tasks.

Edge cases: null and empty texts are scored as having no features. Long texts are never truncated. Training
ignores rows without an id or without a 0/1 label. Rows are deduplicated by id, and an id is toxic if any of its
labels is 1. If either class is missing, every text gets the smoothed positive rate. Other columns are not read.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.batches import (
    ALPHANUMERIC,
    group_into_lists,
    feature_hashes,
    find_words,
    concat_texts,
    apply_text_udf,
    mix_bits,
)
from nextbuy.llm.corpus import text_or_empty
from nextbuy.llm.toxicity.identities import IDENTITY_TERMS, IdentitySwap
from nextbuy.llm.toxicity.solver import SparseMatrix, fit_weights, sigmoid
from nextbuy.operators.skew import repartition_for_parallelism
from nextbuy.sources.workspace import materialize, releasing_intermediates

_HASH_BITS = 22
_STEM_BYTES = (4, 6)
# Two feature indices are reserved: the intercept (always 1) and the text length.
_INTERCEPT, _LENGTH = _RESERVED = (0, 1)
_WORDS_PER_LENGTH_UNIT = 1000

_SPARSE_VECTOR_SCHEMA = "array<struct<feature: int, value: float>>"
_ENTRY_TYPE = pa.struct({"feature": pa.int32(), "value": pa.float32()})


@dataclass(frozen=True)
class ToxicitySettings:
    """Training sample limits and the strengths of the counterfactual and elastic-net penalties."""

    max_examples: int = 10_000
    max_sample_bytes: int = 32 << 20
    pairing: float = 4.0
    l1: float = 1.0
    l2: float = 0.5

    def __post_init__(self):
        if (
            min(self.max_examples, self.max_sample_bytes, self.l1, self.l2) <= 0
            or self.pairing < 0
        ):
            raise ValueError(
                "the sample's bounds, l1 and l2 must be positive, and pairing must not be negative"
            )


DEFAULT_TOXICITY = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature indices and their weights, covering the reserved features and all with a non-zero weight."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that each text is toxic."""
        return apply_text_udf(self._probabilities, "double", text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        vectors = _vectorise(texts, among=self.features)
        contributions = (
            vectors.values
            * self.weights[np.searchsorted(self.features, vectors.columns)]
        )
        return pa.array(sigmoid(np.bincount(vectors.rows, contributions, len(texts))))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = DEFAULT_TOXICITY,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the classifier to documents ``(doc_id, text)`` and their labels ``(doc_id, label)``."""
    vectorise = partial(_vectorise_with_counterfactuals, IdentitySwap(identity_terms))
    features_col = apply_text_udf(
        vectorise,
        f"struct<bag: {_SPARSE_VECTOR_SCHEMA}, changes: array<{_SPARSE_VECTOR_SCHEMA}>>",
        F.col("text"),
    )
    with releasing_intermediates():
        sample_df = _sample_labelled_documents(docs, labels, settings).select(
            "label", features_col.alias("described")
        )
        return _fit(sample_df.select("label", "described.*").toArrow(), settings)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    label = F.col("label").cast("int")
    id_hash = F.xxhash64("doc_id")
    valid_labels_df = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sampled_labels_df = F.broadcast(
        valid_labels_df.orderBy(id_hash).limit(settings.max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    texts_df = materialize(
        labelled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text")),
        "labelled-texts",
    )
    n_bytes = 0
    for hash_value, size in sorted(
        texts_df.select(id_hash, F.octet_length(text_or_empty())).collect()
    ):
        if (n_bytes := n_bytes + size) >= settings.max_sample_bytes:
            return repartition_for_parallelism(texts_df.filter(id_hash <= hash_value))
    return repartition_for_parallelism(texts_df)


def _fit(sample: pa.Table, settings: ToxicitySettings) -> ToxicityModel:
    targets = sample["label"].to_numpy()
    n_toxic = targets.sum()
    n_clean = len(targets) - targets.sum()
    if not n_toxic or not n_clean:
        return ToxicityModel(
            np.array(_RESERVED), np.array([math.log((n_toxic + 1) / (n_clean + 3)), 0])
        )
    vectors = sample["bag"]
    deltas = pc.list_flatten(sample["changes"])
    observed_features = [
        pc.unique(pc.struct_field(pc.list_flatten(lists), "feature"))
        for lists in (vectors, deltas)
    ]
    features = np.unique(np.concatenate([_RESERVED, *observed_features]))
    x = _as_matrix(vectors, features)
    penalty_factors = _compute_penalty_factors(x, targets, len(features))
    penalties = (
        settings.pairing,
        settings.l1 * penalty_factors,
        settings.l2 * penalty_factors**2,
    )
    weights = fit_weights(x, targets, _as_matrix(deltas, features), *penalties)
    selected = np.union1d(_RESERVED, np.flatnonzero(weights))
    return ToxicityModel(features[selected], weights[selected])


def _compute_penalty_factors(
    x: SparseMatrix, targets: np.ndarray, n_features: int
) -> np.ndarray:
    """Return per-feature penalty factors, lower for features more specific to toxic texts (Wang and Manning, 2012)."""
    positive_rate = targets.mean()
    doc_freq = np.bincount(x.columns, minlength=n_features)
    toxic_doc_freq = np.bincount(
        x.columns[(targets == 1)[x.rows]], minlength=n_features
    )
    log_ratio = np.log(
        (toxic_doc_freq / positive_rate + 8)
        / ((doc_freq - toxic_doc_freq) / (1 - positive_rate) + 8)
    )
    penalty_factors = 1 / np.maximum(log_ratio, 0.1) ** 2
    penalty_factors[[_INTERCEPT, _LENGTH]] = 0.01, 0.25
    return penalty_factors


def _extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and feature index of every word and word prefix, plus the word count of each text."""
    words = find_words(
        *concat_texts(pc.utf8_lower(_normalise_punctuation(texts))), ALPHANUMERIC
    )
    text_indices = [words.owners]
    hashes = [feature_hashes(words.data, words.starts, words.ends)]
    for n_bytes in _STEM_BYTES:
        eligible_words = np.flatnonzero(words.ends - words.starts >= n_bytes)
        starts = words.starts[eligible_words]
        text_indices.append(text_indices[0][eligible_words])
        hashes.append(mix_bits(feature_hashes(words.data, starts, starts + n_bytes)))
    features = (np.concatenate(hashes) >> (64 - _HASH_BITS)).view(np.int64)
    return (
        np.concatenate(text_indices),
        np.maximum(features, len(_RESERVED)),
        words.counts,
    )


def _normalise_punctuation(texts: pa.Array) -> pa.Array:
    """Replace typographic quotes, dashes and similar characters with spaces so they are not tokenised as part of a word."""
    return pc.replace_substring_regex(texts, r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " ")


def _vectorise(texts: pa.Array, among: np.ndarray | None = None) -> SparseMatrix:
    """Return a sparse matrix of log-scaled feature counts, with one row per text and entries in sorted order."""
    text_indices, features, n_words = _extract_hashed_features(texts)
    if among is not None:
        selected = np.flatnonzero(np.isin(features, among, kind="table"))
        text_indices = text_indices[selected]
        features = features[selected]
    reserved = (np.arange(len(texts))[:, None] << _HASH_BITS | _RESERVED).ravel()
    packed_keys, counts = np.unique(
        np.concatenate([reserved, text_indices << _HASH_BITS | features]),
        return_counts=True,
    )
    rows = packed_keys >> _HASH_BITS
    columns = packed_keys & (1 << _HASH_BITS) - 1
    counts = counts.astype(np.float32)
    counts[columns == _LENGTH] = n_words / _WORDS_PER_LENGTH_UNIT
    return SparseMatrix(rows, columns, np.log2(1 + counts), len(texts))


def _vectorise_with_counterfactuals(swap: IdentitySwap, texts: pa.Array) -> pa.Array:
    """Return each labelled text's feature vector and the feature deltas of its counterfactuals."""
    vectors = _vectorise(texts)
    _, term_features, term_lengths = _extract_hashed_features(
        pa.array(swap.terms, pa.string())
    )
    deltas: list[list] = [[] for _ in texts]
    for row in np.unique(
        vectors.rows[np.isin(vectors.columns, term_features[: term_lengths.sum()])]
    ):
        deltas[row] = _compute_counterfactual_deltas(texts[row].as_py(), swap)
    entries = pa.StructArray.from_arrays(
        [vectors.columns.astype(np.int32), vectors.values], fields=list(_ENTRY_TYPE)
    )
    columns = [
        group_into_lists(entries, vectors.rows, len(texts)),
        pa.array(deltas, pa.list_(pa.list_(_ENTRY_TYPE))),
    ]
    return pa.StructArray.from_arrays(columns, ["bag", "changes"])


def _compute_counterfactual_deltas(
    text: str, swap: IdentitySwap
) -> list[list[tuple[int, float]]]:
    """Return sparse feature deltas per counterfactual, scaled so a text's counterfactuals have a total weight of one."""
    vectors = _vectorise(pa.array([text, *swap.variants(text)]))
    features, columns = np.unique(vectors.columns, return_inverse=True)
    values = np.zeros((vectors.n_rows, len(features)))
    values[vectors.rows, columns] = vectors.values
    deltas = (values[1:] - values[0]) / math.sqrt(max(vectors.n_rows - 1, 1))
    return [
        list(zip(features[row != 0].tolist(), row[row != 0].tolist())) for row in deltas
    ]


def _as_matrix(vectors: pa.ChunkedArray, features: np.ndarray) -> SparseMatrix:
    """Build a sparse matrix with one row per vector and one column per feature."""
    entries = pc.list_flatten(vectors)
    rows = np.repeat(
        np.arange(len(vectors), dtype=np.int32),
        pc.list_value_length(vectors).to_numpy(),
    )
    columns = pc.index_in(
        pc.struct_field(entries, "feature"), pa.array(features, pa.int32())
    )
    return SparseMatrix(
        rows,
        columns.to_numpy(),
        pc.struct_field(entries, "value").to_numpy(),
        len(vectors),
    )
