"""Tree model inference: scoring, feature ablation and Shapley values.

All three are narrow transformations over Arrow batches. Each distinct condition is evaluated once per batch,
regardless of how many trees share it.
"""

import math
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.config import CATEGORICAL_COLUMNS, FEATURES
from nextbuy.functions.numeric import sigmoid
from nextbuy.functions.text import fill_missing
from nextbuy.models.trees import ExampleBatch, Tree, TreeModel
from nextbuy.operators.metrics import (
    compute_class_metrics,
    compute_overall_auc,
    roc_auc,
)
from nextbuy.operators.purchases import deduplicate_profiles, join_profiles
from nextbuy.sources.workspace import materialize, releasing_intermediates


def _map_examples(
    batch_fn: Callable[[ExampleBatch], Sequence[np.ndarray]], field_names: Sequence[str]
) -> Column:
    """Apply ``batch_fn`` to the features in an Arrow UDF and return the results as a struct of doubles."""

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def apply_model(features: pa.Array) -> pa.Array:
        values = batch_fn(ExampleBatch(pa.RecordBatch.from_struct_array(features)))
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in values], list(field_names)
        )

    return apply_model(F.struct(*FEATURES))


def with_scores(examples: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``margin``, ``score`` (the probability of target 1) and the binary ``prediction``."""
    margin = _map_examples(lambda batch: [model.margins(batch)], ["margin"])["margin"]
    scored = examples.withColumn("margin", margin)
    return scored.withColumns(
        {
            "score": sigmoid(F.col("margin")),
            "prediction": (F.col("margin") > 0).cast("int"),
        }
    )


def lookup_target_rates(model: TreeModel) -> Column:
    """Return a struct with the trained model's target encoding of each categorical column."""
    encodings = model.encodings

    @F.arrow_udf(", ".join(f"{name} double" for name in CATEGORICAL_COLUMNS))
    def lookup_rates(categories: pa.Array) -> pa.Array:
        rates = [
            encodings.rates_of(name, categories.field(name))
            for name in CATEGORICAL_COLUMNS
        ]
        return pa.StructArray.from_arrays(rates, list(CATEGORICAL_COLUMNS))

    return lookup_rates(
        F.struct(*[fill_missing(name).alias(name) for name in CATEGORICAL_COLUMNS])
    )


def materialize_margins(examples: DataFrame, model: TreeModel) -> DataFrame:
    """Materialize each example's ``split``, ``target`` and ``margin`` for reuse across metrics."""
    return materialize(
        with_scores(examples, model).select("split", "target", "margin"), "margins"
    )


def model_auc(examples: DataFrame, model: TreeModel) -> float | None:
    """Return the model's exact ROC-AUC on the examples, or None if either class is missing."""
    with releasing_intermediates():
        return compute_overall_auc(
            materialize_margins(examples, model).withColumnRenamed("margin", "score")
        )


def compute_metrics_by_split(margins: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``roc_auc`` and classification metrics per split from materialized margins."""
    scores = margins.select("split", "target", F.col("margin").alias("score"))
    metrics = roc_auc(scores, ["split"]).join(
        compute_class_metrics(scores, ["split"], threshold=0.0), "split"
    )
    return metrics.withColumn("n_rows", F.col("n_positive") + F.col("n_negative"))


def get_max_profile_scores(
    profiles: DataFrame, model: TreeModel, *extra_group_columns: str
) -> DataFrame:
    """Return each customer's highest ``margin`` and ``score`` across their profiles."""
    max_margins = (
        with_scores(profiles, model)
        .groupBy("user_id", *extra_group_columns)
        .agg(F.max("margin").alias("margin"))
    )
    return max_margins.withColumn("score", sigmoid(F.col("margin")))


def customer_scores(
    purchase_bags: DataFrame,
    users: DataFrame,
    model: TreeModel,
    *extra_group_columns: str,
) -> DataFrame:
    """Score customers from their bag-of-tokens purchase histories and their profiles in ``users``."""
    return get_max_profile_scores(
        join_profiles(purchase_bags, deduplicate_profiles(users)),
        model,
        *extra_group_columns,
    )


def _get_feature_bitmasks(tree: Tree) -> dict[str, int]:
    """Map each feature the tree splits on to a mask of the leaf index bits that its conditions set."""
    bitmasks: dict[str, int] = {}
    for position, condition in enumerate(tree.conditions):
        bitmasks[condition.feature] = bitmasks.get(condition.feature, 0) | 1 << position
    return bitmasks


def ablated_margins(model: TreeModel) -> Column:
    """Return a struct with the ``full`` margin and, per feature, the margin with its conditions forced to false."""
    model = model.as_symmetric()

    def compute_margins(batch: ExampleBatch) -> np.ndarray:
        margins = np.zeros((1 + len(FEATURES), batch.size))
        for tree, leaf_indices in model.walk(batch):
            bitmasks = _get_feature_bitmasks(tree)
            leaf_values = tree.leaves.take(leaf_indices)
            for margin, feature in zip(margins, (None, *FEATURES)):
                margin += (
                    tree.leaves.take(leaf_indices & ~np.uint8(bitmasks[feature]))
                    if feature in bitmasks
                    else leaf_values
                )
        return margins

    return _map_examples(compute_margins, ["full", *FEATURES])


def base_margin(model: TreeModel) -> float:
    """Return the margin of an example for which every split condition is false."""
    return float(sum(tree.leaves[0] for tree in model.trees))


def shapley_values(model: TreeModel) -> Column:
    """Return a struct with each feature's exact Shapley contribution to the margin, relative to ``base_margin``.

    Shapley values are additive across trees, and within a tree depend only on the leaf reached. They are
    precomputed per leaf, so each example needs one lookup per tree.
    """
    model = model.as_symmetric()
    shapley_tables = [_compute_shapley_by_leaf(tree) for tree in model.trees]

    def compute_contributions(batch: ExampleBatch) -> list[np.ndarray]:
        contributions = {feature: np.zeros(batch.size) for feature in FEATURES}
        for shapley_table, (_, leaf_indices) in zip(shapley_tables, model.walk(batch)):
            for feature, leaf_contributions in shapley_table.items():
                contributions[feature] += leaf_contributions.take(leaf_indices)
        return list(contributions.values())

    return _map_examples(compute_contributions, FEATURES)


def _compute_shapley_by_leaf(tree: Tree) -> dict[str, np.ndarray]:
    bitmasks = _get_feature_bitmasks(tree)
    leaf_indices = np.arange(len(tree.leaves))
    shapley_table = {}
    for feature, feature_mask in bitmasks.items():
        other_masks = [mask for name, mask in bitmasks.items() if name != feature]
        shapley_table[feature] = sum(
            (
                tree.leaves[leaf_indices & (sum(coalition) | feature_mask)]
                - tree.leaves[leaf_indices & sum(coalition)]
            )
            / (len(bitmasks) * math.comb(len(other_masks), size))
            for size in range(len(bitmasks))
            for coalition in combinations(other_masks, size)
        )
    return shapley_table
