"""Class-weighted gradient boosting on log loss, using histograms aggregated in Spark.

Every tree can split on any feature:

* ``age``, with bin edges derived from the data and missing values ordered first;
* gender, country and city, using *ordered* target encoding, which excludes an example's own label and
  lets a single split separate thousands of cities;
* one binary feature per token of each history column in the training set, regardless of frequency.

Each tree level takes at most one pass over the examples. MLlib's trees would process the whole vocabulary
for every example in that pass; this implementation only processes the few tokens each example contains.
Fitted splits are converted to raw feature values, so scoring needs no binning.
"""

from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.config import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    HISTORY_COLUMNS,
    KEY_COLUMNS,
    PROFILE_COLUMNS,
    SEED,
    TRAIN,
)
from nextbuy.models.encodings import Encodings, fit_encodings
from nextbuy.models.histograms import (
    NUM_BINS,
    FIRST_TOKEN_CELL,
    NUMERIC_FEATURES,
    BinnedExamples,
    Node,
    TrainSet,
)
from nextbuy.models.trees import MAX_DEPTH, MAX_TREES, Tree, TreeModel
from nextbuy.operators.features import (
    compute_class_weights,
    require_both_classes,
    compute_ordered_target_rates,
)
from nextbuy.session import run_concurrently
from nextbuy.sources.workspace import materialize, releasing_intermediates

_MISSING_AGE = -1e300
# As in MLlib, bin edges are computed from a sample of about this size. The trees are fitted on all examples.
_BINNING_SAMPLE_SIZE = NUM_BINS**2
# Differences in mean residual below this threshold are floating-point error.
_MIN_DIFFERENCE = 1e-12
# Number of likely root splits aggregated speculatively in the same pass as the root. Does not affect the fitted trees.
_GUESSES = 3
# Number of those splits for which the next level is also aggregated speculatively.
_MAX_SPECULATIVE_SPLITS = 1


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters."""

    rounds: int = 200
    depth: int = 3
    learning_rate: float = 0.05
    seed: int = SEED

    def __post_init__(self):
        if not 1 <= self.rounds <= MAX_TREES or not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"rounds must be from 1 to {MAX_TREES} and depth from 1 to {MAX_DEPTH}"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must be in (0, 1]")


DEFAULT_BOOSTING = BoostingSettings()


def fit_boosted_trees(train: DataFrame, settings: BoostingSettings) -> TreeModel:
    """Fit ``settings.rounds`` trees to the examples, with square-root-balanced class weights."""
    return fit_boosted_trees_per_setting(train, [settings])[0]


def fit_boosted_trees_per_setting(
    train: DataFrame, settings_grid: Sequence[BoostingSettings]
) -> list[TreeModel]:
    """Fit one model per entry in ``settings_grid``, sharing the encoded examples and every pass over them."""
    return _fit_boosted_models([train], settings_grid)


def fit_boosted_trees_per_dataset(
    train_dfs: Sequence[DataFrame], settings: BoostingSettings
) -> list[TreeModel]:
    """Fit one model per training set, each with its own encodings. Each pass covers all sets in a single Spark job."""
    return _fit_boosted_models(train_dfs, [settings])


def _fit_boosted_models(
    train_dfs: Sequence[DataFrame], settings_grid: Sequence[BoostingSettings]
) -> list[TreeModel]:
    with releasing_intermediates():
        train_sets = run_concurrently(
            train_dfs[0].sparkSession,
            [partial(_encode, train, settings_grid[0].seed) for train in train_dfs],
        )
        model_specs = list(product(train_sets, settings_grid))
        with BinnedExamples(train_sets, len(settings_grid)) as examples:
            fitted = _fit_trees(examples, model_specs)
    return [
        _to_raw_value_model(trees, train)
        for trees, (train, _) in zip(fitted, model_specs)
    ]


def _encode(train: DataFrame, seed: int) -> TrainSet:
    examples_df = train.select(
        _target_encoding_order(train, seed).alias("example_id"), *FEATURES, "target"
    )
    examples_df = materialize(examples_df, "train").withColumn("split", F.lit(TRAIN))
    class_counts = require_both_classes(examples_df)
    encodings = fit_encodings(
        examples_df, prior=class_counts[1] / sum(class_counts.values())
    )
    encoded_df = materialize(_build_model_inputs(examples_df, encodings), "encoded")
    return TrainSet(
        encoded_df,
        class_counts,
        encodings,
        _compute_bin_edges(encoded_df, class_counts, seed),
    )


def _to_raw_value_model(trees: Sequence[Tree], train: TrainSet) -> TreeModel:
    raw_value_trees = [
        tree._replace(conditions=tuple(map(train.condition, tree.conditions)))
        for tree in trees
    ]
    return TreeModel(tuple(raw_value_trees), train.encodings)


def _target_encoding_order(examples: DataFrame, seed: int) -> Column:
    """Return the sort key for ordered target encoding: ``example_id`` if present, otherwise a seeded hash."""
    if "example_id" in examples.columns:
        return F.col("example_id")
    keys = [name for name in KEY_COLUMNS if name in examples.columns] or [
        F.monotonically_increasing_id()
    ]
    return F.xxhash64(F.lit(seed), *keys, *PROFILE_COLUMNS)


def _build_model_inputs(examples_df: DataFrame, encodings: Encodings) -> DataFrame:
    """Return each example's id, numeric features, history columns and target."""

    def encode_category(category: str) -> Column:
        # Ordered target encoding of a constant column would only leak the example order to the trees.
        is_constant = (
            pc.sum(pc.equal(encodings.rates["feature"], category)).as_py() == 1
        )
        return (
            F.lit(encodings.prior) if is_constant else F.col(f"{category}_rate")
        ).alias(category)

    return examples_df.join(
        compute_ordered_target_rates(examples_df), "example_id"
    ).select(
        "example_id",
        F.coalesce("age", F.lit(_MISSING_AGE)).alias("age"),
        *map(encode_category, CATEGORICAL_COLUMNS),
        *HISTORY_COLUMNS,
        "target",
    )


def _compute_bin_edges(
    encoded_df: DataFrame, class_counts: Mapping[int, int], seed: int
) -> list[np.ndarray]:
    """Return the bin edges of each numeric feature in ascending order."""
    n_rows = sum(class_counts.values())
    weights = compute_class_weights(class_counts)
    is_sampled = (
        F.pmod(F.xxhash64(F.lit(seed), "example_id"), F.lit(n_rows))
        < _BINNING_SAMPLE_SIZE
    )
    sample = (
        encoded_df.filter(is_sampled)
        .groupBy(*NUMERIC_FEATURES, "target")
        .count()
        .toArrow()
    )
    weight = sample["count"].to_numpy() * np.where(
        sample["target"].to_numpy() == 1, weights[1], weights[0]
    )
    return [
        _weighted_quantile_edges(sample[name].to_numpy(), weight)
        for name in NUMERIC_FEATURES
    ]


def _weighted_quantile_edges(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent distinct values: all for up to ``NUM_BINS`` values, otherwise those at weighted quantiles."""
    # Sum the weights in ascending order so floating-point rounding does not depend on row order.
    order = weight.argsort()
    distinct, inverse_indices = np.unique(values[order], return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= NUM_BINS:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weight[order]).cumsum().tolist()
    edge_indices = []
    for index, (before, after) in enumerate(pairwise(cumulative_weights)):
        target_weight = (len(edge_indices) + 1) * cumulative_weights[-1] / NUM_BINS
        if abs(before - target_weight) < abs(after - target_weight):
            edge_indices.append(index)
    return midpoints[edge_indices]


def _fit_trees(
    examples: BinnedExamples, model_specs: Sequence[tuple[TrainSet, BoostingSettings]]
) -> list[list[Tree]]:
    """Fit each model's trees with histogram cells as conditions. Each pass adds a level or two to every unfinished model."""
    fitted: list[list[Tree]] = [[] for _ in model_specs]
    tree_builders, requested_nodes = {}, {}

    def start_tree(model_index: int, speculative_nodes: Sequence[Node]) -> None:
        tree_index, (train, settings) = (
            len(fitted[model_index]),
            model_specs[model_index],
        )
        if tree_index < settings.rounds:
            # On the half-log-odds scale, the first tree fits the signed labels (2 * residual) and the rest fit the gradient (4 * residual).
            step = 2 * (4 * settings.learning_rate if tree_index else 2)
            tree_builders[model_index] = _grow_tree(
                tree_index,
                settings.depth,
                step,
                compute_class_weights(train.counts),
                examples.unit,
                speculative_nodes,
            )
            requested_nodes[model_index] = next(tree_builders[model_index])

    for model_index in range(len(model_specs)):
        start_tree(model_index, [])
    while requested_nodes:
        for model_index, histograms in examples.histograms(requested_nodes).items():
            try:
                requested_nodes[model_index] = tree_builders[model_index].send(
                    histograms
                )
            except StopIteration as stop:
                del requested_nodes[model_index]
                tree, speculative_nodes = stop.value
                fitted[model_index].append(tree)
                examples.add(model_index, tree)
                start_tree(model_index, speculative_nodes)
    return fitted


def _grow_tree(
    number: int,
    depth: int,
    step: float,
    weights: Mapping[int, float],
    unit: float,
    speculative_nodes: Sequence[Node],
) -> Generator[list[Node], np.ndarray, tuple[Tree, list[Node]]]:
    """Grow a tree level by level, yielding the nodes to aggregate and receiving their histograms via ``send``.

    Only the smaller sibling is aggregated; the other is derived by histogram subtraction from the parent.
    ``speculative_nodes`` are aggregated with the root; a level needs no pass if they include all its smaller siblings.
    Returns the tree and the speculative nodes for the next tree.
    """
    tests: dict[Node, int] = {}
    means: dict[Node, float] = {}
    parent_histograms: dict[Node, np.ndarray | None] = {(): None}
    prefetched = yield from _request_histograms([(), *speculative_nodes])
    for _ in range(depth):
        level_histograms = {
            node: prefetched[node] for node in parent_histograms if node in prefetched
        }
        if missing_nodes := [
            node for node in parent_histograms if node not in prefetched
        ]:
            level_histograms |= yield from _request_histograms(missing_nodes)
        for node in filter(None, parent_histograms):
            cell, side = node[-1]
            level_histograms[*node[:-1], (cell, not side)] = (
                parent_histograms[node] - level_histograms[node]
            )
        parent_histograms = {}
        for node, histogram in level_histograms.items():
            means[node] = _compute_weight_and_mean(
                histogram[..., :NUM_BINS].sum(axis=-1), weights
            )[1]
            if split := _find_best_split(histogram, weights, unit):
                tests[node], child_sums = split
                children = [(*node, (tests[node], side)) for side in (False, True)]
                means |= {
                    child: _compute_weight_and_mean(sums, weights)[1]
                    for child, sums in zip(children, child_sums)
                }
                parent_histograms[
                    children[np.argmin([counts.sum() for counts, _ in child_sums])]
                ] = histogram
        if not parent_histograms:
            break
    tree = _build_tree(
        number, tests, {node: step * unit * mean for node, mean in means.items()}
    )
    speculative_nodes = _next_speculative_nodes(
        prefetched, partial(_predict_best_splits, tree, step, weights, unit)
    )
    return tree, [node for node in speculative_nodes if len(node) < depth]


def _request_histograms(
    nodes: list[Node],
) -> Generator[list[Node], np.ndarray, dict[Node, np.ndarray]]:
    histograms = yield nodes
    return dict(zip(nodes, np.moveaxis(histograms, 2, 0)))


def _next_speculative_nodes(
    histograms: Mapping[Node, np.ndarray],
    predict_splits: Callable[[np.ndarray, int], list[Node]],
) -> Iterator[Node]:
    """Yield the nodes the next tree is likely to need: the root's children, and grandchildren where histograms are available."""
    children = predict_splits(histograms[()], _GUESSES)
    yield from children
    for child in children[:_MAX_SPECULATIVE_SPLITS]:
        if child in histograms:
            ((cell, side),) = child
            for branch, histogram in (side, histograms[child]), (
                not side,
                histograms[()] - histograms[child],
            ):
                yield from (
                    ((cell, branch), *split) for split in predict_splits(histogram, 1)
                )


def _predict_best_splits(
    tree: Tree,
    step: float,
    weights: Mapping[int, float],
    unit: float,
    histogram: np.ndarray,
    n_splits: int,
) -> list[Node]:
    """Predict a node's best splits after this tree, at most one per feature, and return the smaller child of each."""
    gain, child_sums = _compute_split_gains(histogram, weights, unit)
    cells = np.arange(len(gain))
    feature_ids = np.where(cells < FIRST_TOKEN_CELL, cells // NUM_BINS, cells)
    # A probability changes by at most a quarter of the margin step, so discount the gain of the features just split on.
    gain[np.isin(feature_ids, feature_ids[list(tree.conditions)])] *= (
        1 - step / 4
    ) ** 2
    speculative_nodes = []
    while len(speculative_nodes) < n_splits and gain[cell := int(gain.argmax())] > 0:
        n_false, n_true = (counts[:, cell].sum() for counts, _ in child_sums)
        speculative_nodes.append(((cell, bool(n_true < n_false)),))
        gain[feature_ids == feature_ids[cell]] = 0
    return speculative_nodes


def _compute_weight_and_mean(
    sums: np.ndarray, weights: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the total weight and weighted mean residual from per-class counts and residual sums."""
    counts, residuals = sums
    weight = weights[0] * counts[0] + weights[1] * counts[1]
    return weight, (weights[1] * residuals[1] - weights[0] * residuals[0]) / np.where(
        weight > 0, weight, 1
    )


def _find_best_split(
    histogram: np.ndarray, weights: Mapping[int, float], unit: float
) -> tuple[int, list[np.ndarray]] | None:
    """Return the first cell with the highest gain and its false- and true-branch sums, or None if no gain is positive."""
    gain, child_sums = _compute_split_gains(histogram, weights, unit)
    cell = int(gain.argmax())
    return (cell, [sums[..., cell] for sums in child_sums]) if gain[cell] > 0 else None


def _compute_split_gains(
    histogram: np.ndarray, weights: Mapping[int, float], unit: float
) -> tuple[np.ndarray, Sequence[np.ndarray]]:
    """Return each cell's split gain (proportional to variance reduction) and its false- and true-branch sums."""
    cumulative_sums = (
        histogram[..., :FIRST_TOKEN_CELL]
        .reshape(2, 2, len(NUMERIC_FEATURES), NUM_BINS)
        .cumsum(axis=-1)
        .reshape(2, 2, -1)
    )
    total = cumulative_sums[..., -1:]
    true_sums = np.concatenate(
        [total - cumulative_sums, histogram[..., FIRST_TOKEN_CELL:]], axis=-1
    )
    child_sums = total - true_sums, true_sums
    (false_weight, false_mean), (true_weight, true_mean) = (
        _compute_weight_and_mean(sums, weights) for sums in child_sums
    )
    difference = abs(false_mean - true_mean) * unit
    return (
        false_weight * true_weight * difference**2 * (difference > _MIN_DIFFERENCE),
        child_sums,
    )


def _build_tree(
    number: int, tests: Mapping[Node, int], values: Mapping[Node, float]
) -> Tree:
    internal_nodes = sorted(tests)
    leaves = sorted(values.keys() - tests.keys())
    node_ids = {node: index for index, node in enumerate(internal_nodes)} | {
        node: ~index for index, node in enumerate(leaves)
    }
    branches = tuple(
        node_ids[*node, (tests[node], side)]
        for node in internal_nodes
        for side in (False, True)
    )
    return Tree(
        number,
        tuple(tests[node] for node in internal_nodes),
        np.array([values[node] for node in leaves]),
        branches,
    )
