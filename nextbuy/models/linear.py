"""Class-weighted ridge logistic regression on the same features as the tree model.

MLlib's optimiser scales every input by its standard deviation, even when the penalty applies to the raw
coefficients. With rare tokens it then needs hundreds of passes, and more as the data grows. This
implementation optimises on the raw scale, where the penalty keeps the problem well conditioned. Each pass is
one aggregation of the loss, gradient and Hessian, and it converges in about a dozen passes at any data size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import FEATURES, TEXT_FEATURES
from nextbuy.functions.numeric import sigmoid
from nextbuy.operators.features import (
    compute_class_weights,
    require_both_classes,
    distinct_tokens,
    class_weight_column,
)
from nextbuy.operators.skew import repartition_for_parallelism
from nextbuy.sources.workspace import create_local_dataframe

L2_PENALTY = 0.005
# Coefficients are sent to every task (64 MB at this limit). A larger vocabulary is rejected, not truncated.
MAX_TOKENS = 1 << 23

# Input order: intercept, age, then tokens by descending frequency.
_NUMERIC_INPUTS = ("intercept", "age")
_AGE_SCALE = 100
# The full Hessian is computed for this many leading inputs, and only the diagonal for the rest.
_COUPLED_INPUTS = 64
_LBFGS_HISTORY_SIZE = 10
_MAX_PASSES = 200
_TOLERANCE = 1e-8
_LOSS_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """The training vocabulary and one coefficient per input."""

    dictionary: CountVectorizerModel
    coefficients: np.ndarray


class _Objective(NamedTuple):
    """The penalised loss, gradient, Hessian diagonal and leading Hessian block for a coefficient vector."""

    loss: float
    gradient: np.ndarray
    own_curvature: np.ndarray
    coupled_curvature: np.ndarray

    def newton_step(self, gradient: np.ndarray) -> np.ndarray:
        n = len(self.coupled_curvature)
        return np.append(
            np.linalg.solve(self.coupled_curvature, gradient[:n]),
            (gradient / self.own_curvature)[n:],
        )


def fit_linear(train_df: DataFrame, penalty: float = L2_PENALTY) -> LinearModel:
    """Minimise the weighted mean log loss plus ``penalty`` times the sum of squared coefficients.

    The intercept is not penalised.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    counts = require_both_classes(train_df)
    weights = compute_class_weights(counts)
    total_weight = sum(weights[target] * n_rows for target, n_rows in counts.items())
    examples = _with_inputs(
        repartition_for_parallelism(train_df.select(*FEATURES, "target"))
    )
    vectorizer = CountVectorizer(
        inputCol="held", outputCol="indicators", vocabSize=MAX_TOKENS + 1
    ).fit(examples)
    n_tokens = len(vectorizer.vocabulary)
    if n_tokens > MAX_TOKENS:
        raise ValueError(
            f"the linear model takes at most {MAX_TOKENS:,} distinct tokens and values"
        )

    initial_coefficients = np.zeros(len(_NUMERIC_INPUTS) + n_tokens)
    initial_coefficients[0] = math.log(
        weights[1] * counts[1] / (weights[0] * counts[0])
    )
    weight = (class_weight_column(weights) / total_weight).alias("weight")
    encoded_df = (
        vectorizer.transform(examples)
        .select(_token_indices(), "scaled_age", "target", weight)
        .persist()
    )
    try:
        return LinearModel(
            vectorizer,
            _minimise_lbfgs(
                partial(_evaluate_objective, encoded_df, penalty), initial_coefficients
            ),
        )
    finally:
        encoded_df.unpersist()


def with_linear_scores(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``score``, the probability of target 1. Out-of-vocabulary tokens are ignored."""
    coefficients = model.coefficients

    @F.arrow_udf("double")
    def compute_margin(tokens: pa.Array, scaled_age: pa.Array) -> pa.Array:
        row_indices, input_indices, values = _build_sparse_entries(tokens, scaled_age)
        return pa.array(np.bincount(row_indices, values * coefficients[input_indices]))

    score = sigmoid(compute_margin(_token_indices(), "scaled_age")).alias("score")
    return model.dictionary.transform(_with_inputs(examples)).select(
        *examples.columns, score
    )


def coefficients_to_dataframe(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return one row per coefficient with its feature and token. The token is null for the intercept and age."""
    names = [(name, None) for name in _NUMERIC_INPUTS] + [
        name.split("=", 1) for name in model.dictionary.vocabulary
    ]
    rows = [
        (*name, value)
        for name, value in zip(names, model.coefficients.tolist(), strict=True)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, token string, coefficient double"
    )


def _with_inputs(examples: DataFrame) -> DataFrame:
    """Add ``held`` (the example's tokens, formatted as ``feature=token``) and ``scaled_age``."""

    def prefix_tokens(feature: str) -> Column:
        return F.transform(
            distinct_tokens(feature),
            lambda token: F.concat(F.lit(f"{feature}="), token),
        )

    scaled_age = F.coalesce(F.col("age") / _AGE_SCALE, F.lit(0.0))
    return examples.withColumns(
        {"held": F.concat(*map(prefix_tokens, TEXT_FEATURES)), "scaled_age": scaled_age}
    )


def _token_indices() -> Column:
    return F.unwrap_udt("indicators")["indices"].alias("tokens")


def _build_sparse_entries(
    tokens: pa.Array, scaled_age: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's design matrix in COO format: row indices, input indices and values."""
    row_indices = np.arange(len(tokens))
    token_indices = tokens.flatten().to_numpy() + len(_NUMERIC_INPUTS)
    return (
        np.concatenate(
            [row_indices, row_indices, pc.list_parent_indices(tokens).to_numpy()]
        ),
        np.concatenate(
            [np.zeros_like(row_indices), np.ones_like(row_indices), token_indices]
        ),
        np.concatenate(
            [np.ones(len(tokens)), scaled_age.to_numpy(), np.ones(len(token_indices))]
        ),
    )


def _evaluate_objective(
    rows: DataFrame, penalty: float, coefficients: np.ndarray
) -> _Objective:
    n_inputs = len(coefficients)
    n_coupled = min(len(coefficients), _COUPLED_INPUTS)
    partial_sums = rows.mapInArrow(
        partial(_compute_partition_objective, coefficients, n_coupled),
        "slot bigint, value double",
    )
    slots, values = partial_sums.groupBy("slot").sum("value").toArrow().columns
    sums = np.bincount(
        slots.to_numpy(), values.to_numpy(), 1 + 2 * n_inputs + n_coupled**2
    )
    (loss,), gradient, hessian_diagonal, hessian_block = np.split(
        sums, [1, 1 + n_inputs, 1 + 2 * n_inputs]
    )
    ridge = np.append(0, np.full(n_inputs - 1, 2 * penalty))
    return _Objective(
        loss + (ridge * coefficients**2).sum() / 2,
        gradient + ridge * coefficients,
        hessian_diagonal + ridge,
        hessian_block.reshape(n_coupled, n_coupled) + np.diag(ridge[:n_coupled]),
    )


def _compute_partition_objective(
    coefficients: np.ndarray, n_coupled: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's loss, gradient, Hessian diagonal and Hessian block into one sparse vector indexed by ``slot``."""
    sums = 0
    for batch in batches:
        row_indices, input_indices, values = _build_sparse_entries(
            batch["tokens"], batch["scaled_age"]
        )
        target = batch["target"].to_numpy()
        weight = batch["weight"].to_numpy()
        margin = np.bincount(row_indices, values * coefficients[input_indices])
        probability = np.exp(-np.logaddexp(0, -margin))
        gradient = weight * (probability - target)
        hessian = weight * probability * (1 - probability)
        # Inputs outside the Hessian block are written to an extra last row, which is dropped below.
        weighted_inputs = np.zeros((n_coupled + 1, batch.num_rows))
        weighted_inputs[np.minimum(input_indices, n_coupled), row_indices] = (
            values * np.sqrt(hessian)[row_indices]
        )
        components = (
            [(weight * np.logaddexp(0, (1 - 2 * target) * margin)).sum()],
            np.bincount(
                input_indices, values * gradient[row_indices], len(coefficients)
            ),
            np.bincount(
                input_indices, values**2 * hessian[row_indices], len(coefficients)
            ),
            (weighted_inputs @ weighted_inputs.T)[:-1, :-1].ravel(),
        )
        sums = sums + np.concatenate(components)
    if len(slots := np.flatnonzero(sums)):
        yield pa.record_batch({"slot": slots, "value": sums[slots]})


def _minimise_lbfgs(
    objective_fn: Callable[[np.ndarray], _Objective], coefficients: np.ndarray
) -> np.ndarray:
    """Run L-BFGS (Nocedal, 1980), preconditioned by the aggregated Hessian, halving the step if the loss increases."""
    current = objective_fn(coefficients)
    step_size = 1.0
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_PASSES):
        direction = -_compute_lbfgs_step(current.gradient, history, current)
        if -(direction * current.gradient).sum() < _TOLERANCE**2:
            return coefficients + direction
        step = step_size * direction
        candidate = objective_fn(coefficients + step)
        if candidate.loss <= current.loss + _LOSS_ROUNDING_TOLERANCE:
            history = [*history, (step, candidate.gradient - current.gradient)][
                -_LBFGS_HISTORY_SIZE:
            ]
            coefficients = coefficients + step
            current = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise ValueError(f"the linear model did not converge in {_MAX_PASSES} passes")


def _compute_lbfgs_step(
    gradient: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
    objective: _Objective,
) -> np.ndarray:
    """Compute the Newton step for ``gradient``, with L-BFGS corrections from previous steps and gradient changes."""
    if not history:
        return objective.newton_step(gradient)
    step, gradient_delta = history[-1]
    alpha = (step * gradient).sum() / (step * gradient_delta).sum()
    inner_step = _compute_lbfgs_step(
        gradient - alpha * gradient_delta, history[:-1], objective
    )
    return inner_step + step * (
        alpha - (gradient_delta * inner_step).sum() / (step * gradient_delta).sum()
    )
