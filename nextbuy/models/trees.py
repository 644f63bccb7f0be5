"""Boosted tree model with splits on named features, stored as small Parquet tables.

Each tree routes an example to a leaf, and the leaf values of all trees sum to the *margin*, the
log-odds of target 1. Unseen values are allowed. Two storage formats are supported: a table of symmetric
trees, such as ``saved_trees``, and the directory written by training, with ``trees`` and their encodings.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession

from nextbuy.config import (
    CATEGORICAL_COLUMNS,
    HISTORY_COLUMNS,
    MISSING,
    SEPARATOR,
    TEXT_FEATURES,
)
from nextbuy.models.encodings import Encodings, load_encodings
from nextbuy.sources import files
from nextbuy.sources.outputs import publishing
from nextbuy.sources.tables import read_path, read_table, get_table_schema
from nextbuy.sources.workspace import collect_at_most, create_local_dataframe

# The model is serialized with every task. These limits keep it to a few megabytes.
MAX_TREES = 10_000
MAX_DEPTH = 8

_TRAINED_TREES_SCHEMA = f"{get_table_schema('saved_trees')}, branches array<int>"


class Condition(NamedTuple):
    """A split condition on one feature.

    Tests whether a category equals or a history contains ``token``, or whether the age or a
    category's target rate exceeds the threshold ``border``.
    """

    feature: str
    token: str | None = None
    border: float | None = None


class Tree(NamedTuple):
    """The decision tree from one boosting round.

    Without ``branches`` it is symmetric: every condition is evaluated, and condition ``i`` adds ``2**i`` to
    the leaf index if true. Otherwise traversal starts at condition 0 and moves from condition ``i`` to
    ``branches[2 * i + outcome]``, which is a later condition or, if negative, the bitwise complement of a leaf index.
    """

    number: int
    conditions: tuple[Condition, ...]
    leaves: np.ndarray
    branches: tuple[int, ...] = ()

    def leaf_numbers(
        self, outcomes: Mapping[Condition, np.ndarray], batch_size: int
    ) -> np.ndarray:
        """Return the leaf index of each example, given the 0/1 outcomes of the conditions."""
        if not self.branches:
            leaf_indices = np.zeros(batch_size, np.uint8)
            for condition in reversed(self.conditions):
                leaf_indices += leaf_indices
                leaf_indices += outcomes[condition]
            return leaf_indices
        leaves_by_node = {
            ~leaf_index: np.array([leaf_index], np.uint8)
            for leaf_index in range(len(self.leaves))
        }
        for node, condition in reversed(list(enumerate(self.conditions))):
            if_false, if_true = (
                leaves_by_node.pop(child)
                for child in self.branches[2 * node : 2 * node + 2]
            )
            leaves_by_node[node] = if_false ^ outcomes[condition] * (if_false ^ if_true)
        return leaves_by_node[0]

    def symmetric_parts(self) -> Iterator["Tree"]:
        """Yield symmetric trees that sum to this one: itself if symmetric, else one per root-to-leaf path."""
        if not self.branches:
            yield self
            return
        stack = [(0, (), 0)]
        while stack:
            node, path, outcome_bits = stack.pop()
            if node < 0:
                yield Tree(
                    self.number,
                    path,
                    self.leaves[~node] * (np.arange(2 ** len(path)) == outcome_bits),
                )
                continue
            for outcome, child in enumerate(self.branches[2 * node : 2 * node + 2]):
                stack.append(
                    (
                        child,
                        (*path, self.conditions[node]),
                        outcome_bits | outcome << len(path),
                    )
                )


class TokenOccurrences(NamedTuple):
    """Dictionary-encoded tokens: row ``rows[i]`` of a batch contains the token ``vocabulary[codes[i]]``."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


class ExampleBatch:
    """An Arrow batch of examples within a task, with its text features tokenised once."""

    def __init__(self, batch: pa.RecordBatch):
        self.size = batch.num_rows
        self.age = batch["age"].cast(pa.float64()).to_numpy(zero_copy_only=False)
        self.holdings = {
            feature: self._tokenise(batch[feature], feature)
            for feature in TEXT_FEATURES
        }

    def _tokenise(self, text: pa.Array, feature: str) -> TokenOccurrences:
        values = text.fill_null(MISSING)
        row_indices = np.arange(self.size)
        if feature in HISTORY_COLUMNS:
            token_lists = pc.split_pattern(values, SEPARATOR)
            values = token_lists.flatten()
            row_indices = pc.list_parent_indices(token_lists).to_numpy()
        encoded = values.dictionary_encode()
        return TokenOccurrences(
            row_indices, encoded.indices.to_numpy(), encoded.dictionary
        )

    def rates(self, encodings: Encodings) -> dict[str, np.ndarray]:
        """Return each example's target rate for each categorical feature."""
        occurrences = {
            feature: self.holdings[feature] for feature in CATEGORICAL_COLUMNS
        }
        return {
            feature: encodings.rates_of(feature, occ.vocabulary)[occ.codes]
            for feature, occ in occurrences.items()
        }

    def evaluate(
        self, conditions: Sequence[Condition], encodings: Encodings | None
    ) -> np.ndarray:
        """Return a 0/1 matrix with one row per condition and one column per example. Conditions must be distinct."""
        # The extra last row collects tokens that match no condition, and is dropped on return.
        outcomes = np.zeros((len(conditions) + 1, self.size), np.uint8)
        for feature, occurrences in self.holdings.items():
            index_by_token = {
                c.token: index
                for index, c in enumerate(conditions)
                if c.feature == feature and c.border is None
            }
            positions = pc.index_in(
                occurrences.vocabulary,
                pa.array(list(index_by_token), occurrences.vocabulary.type),
            ).fill_null(len(index_by_token))
            condition_by_code = np.array([*index_by_token.values(), len(conditions)])[
                positions.to_numpy()
            ]
            outcomes[condition_by_code[occurrences.codes], occurrences.rows] = 1
        numeric_values = {
            "age": self.age,
            **(self.rates(encodings) if encodings else {}),
        }
        for index, condition in enumerate(conditions):
            if condition.border is not None:
                outcomes[index] = numeric_values[condition.feature] > condition.border
        return outcomes[:-1]


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble in boosting order, with the encodings it was trained on, if any."""

    trees: tuple[Tree, ...]
    encodings: Encodings | None = None

    @property
    def conditions(self) -> list[Condition]:
        """The distinct split conditions across all trees."""
        return list(
            dict.fromkeys(
                condition for tree in self.trees for condition in tree.conditions
            )
        )

    def up_to(self, tree_no: int) -> "TreeModel":
        """Return the model truncated to the trees up to and including ``tree_no``."""
        return TreeModel(
            tuple(tree for tree in self.trees if tree.number <= tree_no), self.encodings
        )

    def as_symmetric(self) -> "TreeModel":
        """Return a model with the same margins that uses only symmetric trees."""
        return TreeModel(
            tuple(part for tree in self.trees for part in tree.symmetric_parts()),
            self.encodings,
        )

    def walk(self, batch: ExampleBatch) -> Iterator[tuple[Tree, np.ndarray]]:
        """Yield each tree with the leaf index of every example in the batch."""
        conditions = self.conditions
        outcomes = dict(zip(conditions, batch.evaluate(conditions, self.encodings)))
        for tree in self.trees:
            yield tree, tree.leaf_numbers(outcomes, batch.size)

    def margins(self, batch: ExampleBatch) -> np.ndarray:
        """Return the log-odds of target 1 for each example."""
        margins = np.zeros(batch.size)
        for tree, leaf_indices in self.walk(batch):
            margins += tree.leaves.take(leaf_indices)
        return margins


def load_model(spark: SparkSession, path: str) -> TreeModel:
    """Load a saved model, raising an error if it is malformed."""
    if files.exists(spark, f"{path}/model"):
        raise ValueError(
            f"{path} holds all results of a training job; the model itself is {path}/model"
        )
    if files.exists(spark, f"{path}/trees"):
        return _build_model(
            spark.read.schema(_TRAINED_TREES_SCHEMA).parquet(f"{path}/trees"),
            load_encodings(spark, path),
        )
    return _build_model(read_path(spark, path, "saved_trees"))


def resolve_model(
    spark: SparkSession, source: str, model_path: str | None = None
) -> TreeModel:
    """Load the model from ``model_path`` if given, otherwise from the dataset's ``saved_trees`` table."""
    return (
        load_model(spark, model_path)
        if model_path
        else _build_model(read_table(spark, source, "saved_trees"))
    )


def _build_model(trees: DataFrame, encodings: Encodings | None = None) -> TreeModel:
    rows = sorted(
        collect_at_most(trees, MAX_TREES, "trees"), key=lambda row: row.tree_no
    )
    numeric_features = ("age", *CATEGORICAL_COLUMNS) if encodings else ("age",)
    return TreeModel(
        tuple(_parse_tree_row(row, numeric_features) for row in rows), encodings
    )


def _parse_tree_row(row: Row, numeric_features: Sequence[str]) -> Tree:
    branches = tuple(row.asDict().get("branches") or ())
    n_tests = len(row.tests)
    n_leaves = n_tests + 1 if branches else 2**n_tests
    if len(row.leaves) != n_leaves or n_leaves > 2**MAX_DEPTH or None in row.leaves:
        raise ValueError(
            f"tree {row.tree_no} needs a depth of at most {MAX_DEPTH} and a leaf for each outcome"
        )
    if branches and sorted(branches) != [*range(-n_leaves, 0), *range(1, n_tests)]:
        raise ValueError(
            f"tree {row.tree_no} needs one branch to each leaf and to each test but the first"
        )
    conditions = []
    for feature, token, threshold in row.tests:
        if (
            feature not in (*numeric_features, *TEXT_FEATURES)
            or (threshold if feature in numeric_features else token) is None
        ):
            raise ValueError(
                f"tree {row.tree_no} has a test that can't be applied: {(feature, token, threshold)}"
            )
        conditions.append(
            Condition(feature, border=threshold)
            if feature in numeric_features
            else Condition(feature, token)
        )
    return Tree(row.tree_no, tuple(conditions), np.array(row.leaves), branches)


def save_model(spark: SparkSession, model: TreeModel, path: str) -> None:
    """Publish a model in the format that ``load_model`` reads."""
    rows = [
        (t.number, [tuple(c) for c in t.conditions], t.leaves.tolist(), t.branches)
        for t in model.trees
    ]
    with publishing(spark, path) as staging_path:
        if model.encodings:
            create_local_dataframe(spark, rows, _TRAINED_TREES_SCHEMA).write.parquet(
                f"{staging_path}/trees"
            )
            model.encodings.save(spark, staging_path)
        else:
            create_local_dataframe(
                spark, [row[:-1] for row in rows], get_table_schema("saved_trees")
            ).write.parquet(staging_path)
