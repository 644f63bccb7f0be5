"""Validate model training and feature attribution against naive reference implementations."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from nextbuy.config import CATEGORICAL_COLUMNS, FEATURES, HISTORY_COLUMNS
from nextbuy.models.boosting import BoostingSettings, fit_boosted_trees
from nextbuy.models.learning_curve import auc_by_round, find_best_round
from nextbuy.models.next_brand import HABIT_PRIOR, TRANSITION_PRIOR
from nextbuy.models.trees import Condition, ExampleBatch, load_model, save_model
from nextbuy.plans.scoring.stored_model import (
    feature_importance,
    saved_model_predictions,
    score_attributions,
)
from nextbuy.plans.training.customers import next_brand_model
from nextbuy.plans.training.selection import logistic_baseline
from nextbuy.sources.tables import read_table, table_path
from tests.comparing import group_rows_by, read_json, collect_rows, read_relation
from tests.shops import to_arrow_table, read_rows, write_tables


def held(example: dict) -> set[tuple[str, str]]:
    text = {
        name: "NA" if example[name] is None else example[name]
        for name in (*CATEGORICAL_COLUMNS, *HISTORY_COLUMNS)
    }
    history_tokens = {
        (name, token)
        for name in HISTORY_COLUMNS
        for token in text[name].split(";")
        if token
    }
    return history_tokens | {(name, text[name]) for name in CATEGORICAL_COLUMNS}


def holds(condition: Condition, example: dict) -> bool:
    if condition.feature == "age":
        return example["age"] is not None and example["age"] > condition.border
    if condition.border is not None:
        return example[f"{condition.feature}_rate"] > condition.border
    return (condition.feature, condition.token) in held(example)


def get_leaf_index(tree, example: dict, features=FEATURES) -> int:
    return sum(
        2**i
        for i, c in enumerate(tree.conditions)
        if c.feature in features and holds(c, example)
    )


def compute_targets_and_weights(examples: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    targets = np.array([example["target"] for example in examples])
    class_counts = np.bincount(targets)
    return targets, np.sqrt(class_counts.max() / class_counts)[targets]


def get_decision_path(tree, example: dict) -> list[int]:
    """Return the nodes an example visits in a trained tree, from root to leaf."""
    path = [0 if tree.branches else -1]
    while path[-1] >= 0:
        path.append(
            tree.branches[2 * path[-1] + holds(tree.conditions[path[-1]], example)]
        )
    return path


def with_ordered_target_encoding(examples: list[dict]) -> list[dict]:
    prior = np.mean([example["target"] for example in examples])
    targets_by_category = defaultdict(list)
    for example in sorted(examples, key=lambda example: example["example_id"]):
        for name in CATEGORICAL_COLUMNS:
            previous_targets = targets_by_category[
                name, "NA" if example[name] is None else example[name]
            ]
            example[f"{name}_rate"] = (sum(previous_targets) + prior) / (
                len(previous_targets) + 1
            )
            previous_targets.append(example["target"])
    return examples


def plain(model) -> list:
    return [
        (tree.number, tree.conditions, tree.leaves.tolist(), tree.branches)
        for tree in model.trees
    ]


def test_splits_maximize_gain_and_leaves_match_gradient_step(
    spark, awkward_shop, tmp_path
):
    examples = with_ordered_target_encoding(read_rows(awkward_shop, "examples")[:240])
    examples_df = read_table(
        spark, write_tables(tmp_path, examples=examples), "examples"
    )
    model = fit_boosted_trees(
        examples_df, BoostingSettings(rounds=8, depth=3, learning_rate=0.1)
    )
    assert [tree.number for tree in model.trees] == list(range(8))

    numeric_cols = {
        "age": "age",
        **{name: f"{name}_rate" for name in CATEGORICAL_COLUMNS},
    }
    numeric_splits = {
        Condition(name, border=row[col])
        for row in examples
        for name, col in numeric_cols.items()
        if row[col]
    }
    token_splits = {
        Condition(*token)
        for row in examples
        for token in held(row)
        if token[0] in HISTORY_COLUMNS
    }
    candidates = [
        *numeric_splits,
        *token_splits,
        Condition("age", border=0.0),
        Condition("age", border=-math.inf),
    ]
    candidate_masks = np.array(
        [[holds(condition, row) for row in examples] for condition in candidates]
    )
    targets, weights = compute_targets_and_weights(examples)
    margins = np.zeros(len(examples))
    for tree in model.trees:
        # The first tree fits the -1/+1 labels; later trees fit the gradient with respect to half the log-odds.
        residuals, step = (
            (4 * (targets - 1 / (1 + np.exp(-margins))), 0.1)
            if tree.number
            else (2.0 * targets - 1, 1)
        )

        def node_score(mask: np.ndarray) -> np.ndarray:
            return (mask @ (weights * residuals)) ** 2 / np.maximum(
                mask @ weights, 1e-9
            )

        paths = [get_decision_path(tree, example) for example in examples]
        for node, condition in enumerate(tree.conditions):
            in_node, split_mask = np.array(
                [
                    [node in path, holds(condition, row)]
                    for path, row in zip(paths, examples)
                ]
            ).T
            best_score = (
                node_score(in_node & candidate_masks)
                + node_score(in_node & ~candidate_masks)
            ).max()
            assert node_score(in_node & split_mask) + node_score(
                in_node & ~split_mask
            ) == pytest.approx(best_score)
        leaf = np.array([~path[-1] for path in paths])
        assert tree.leaves == pytest.approx(
            2
            * step
            * np.bincount(leaf, weights * residuals)
            / np.bincount(leaf, weights)
        )
        margins += tree.leaves[leaf]


def test_model_is_independent_of_input_partitioning(spark, small_shop):
    examples_df = read_table(spark, small_shop, "examples")
    settings = BoostingSettings(rounds=12)
    assert plain(
        fit_boosted_trees(examples_df.repartition(5, "city"), settings)
    ) == plain(fit_boosted_trees(examples_df, settings))


def test_predictions_and_attributions_match_decision_paths(
    spark, awkward_shop, tmp_path
):
    model = fit_boosted_trees(
        read_table(spark, awkward_shop, "examples"), BoostingSettings(rounds=5, depth=4)
    )
    save_model(spark, model, str(tmp_path))
    rates = {
        (row["feature"], row["token"]): row["rate"]
        for row in model.encodings.rates.to_pylist()
    }
    expected = {}
    for example in read_rows(awkward_shop, "examples"):
        example |= {
            f"{name}_rate": rates[name, value]
            for name, value in held(example)
            if name in CATEGORICAL_COLUMNS
        }
        expected[example["example_id"]] = sum(
            tree.leaves[~get_decision_path(tree, example)[-1]] for tree in model.trees
        )
    predictions_df = saved_model_predictions(spark, awkward_shop, str(tmp_path))
    assert dict(
        predictions_df.select("example_id", "margin").collect()
    ) == pytest.approx(expected)
    attributions = score_attributions(spark, awkward_shop, str(tmp_path)).collect()
    assert {row.example_id: sum(row[1:]) for row in attributions} == pytest.approx(
        expected
    )


@pytest.mark.parametrize(("youngest", "border"), [(0, 47.5), (130, 177.5)])
def test_learns_numeric_age_threshold_in_any_range(spark, tmp_path, youngest, border):
    examples = [
        {"example_id": n, "age": float(youngest + n % 80), "target": int(n % 80 > 47)}
        for n in range(400)
    ]
    source = write_tables(
        tmp_path, examples=[*examples, {"example_id": 400, "age": None, "target": 0}]
    )
    (tree,) = fit_boosted_trees(
        read_table(spark, source, "examples"), BoostingSettings(rounds=1, depth=1)
    ).trees
    assert tree.conditions == (Condition("age", border=border),)


def test_tree_can_split_on_rare_token(spark, tmp_path):
    examples = [
        {"example_id": n, "brand": "Gorse", "target": 0} for n in range(200_000)
    ]
    examples += [{"example_id": -n, "brand": "Gorse;Rare", "target": 1} for n in (1, 2)]
    examples_df = read_table(
        spark, write_tables(tmp_path, examples=examples), "examples"
    ).drop("example_id")
    (tree,) = fit_boosted_trees(examples_df, BoostingSettings(rounds=1, depth=1)).trees
    assert tree.conditions == (Condition("brand", "Rare"),)


def test_strong_signal_for_rare_class_converges_without_overshooting(spark, tmp_path):
    aster_buyers = [{"brand": "Aster", "target": int(n < 30)} for n in range(1_000)]
    gorse_buyers = [{"brand": "Gorse", "target": int(n < 10)} for n in range(39_000)]
    examples_df = read_table(
        spark, write_tables(tmp_path, examples=aster_buyers + gorse_buyers), "examples"
    ).drop("example_id")
    model = fit_boosted_trees(
        examples_df, BoostingSettings(rounds=100, depth=1, learning_rate=0.1)
    )

    aster_batch = ExampleBatch(
        to_arrow_table("examples", aster_buyers[:1]).to_batches()[0]
    )
    margins = np.concatenate(
        [model.up_to(tree.number).margins(aster_batch) for tree in model.trees]
    )
    optimal_margin = math.log(math.sqrt(39_960 / 40) * 30 / 970)
    assert (
        margins[-1] == pytest.approx(optimal_margin, abs=0.01)
        and margins.max() < optimal_margin + 0.01
    )


def test_training_requires_both_classes(spark, tmp_path):
    source = write_tables(
        tmp_path,
        examples=[{"example_id": n, "split": "train", "target": 0} for n in range(9)],
    )
    with pytest.raises(ValueError, match="both targets"):
        fit_boosted_trees(read_table(spark, source, "examples"), BoostingSettings())
    with pytest.raises(ValueError, match="both targets"):
        logistic_baseline(spark, source)


@pytest.mark.parametrize("wrong", [{"rounds": 0}, {"depth": 9}, {"learning_rate": 0.0}])
def test_rejects_invalid_boosting_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        BoostingSettings(**wrong)


def test_rejects_malformed_model(spark, tmp_path):
    tree = {
        "tree_no": 0,
        "tests": [{"feature": "age", "border": 30.0}],
        "leaves": [0.1, 0.2, 0.3],
    }
    with pytest.raises(ValueError, match="tree 0"):
        load_model(
            spark, table_path(write_tables(tmp_path, saved_trees=[tree]), "saved_trees")
        )


def test_auc_by_round_is_independent_of_band_size(spark, awkward_shop):
    model = load_model(spark, table_path(awkward_shop, "saved_trees"))
    examples_df = read_table(spark, awkward_shop, "examples")
    assert auc_by_round(model, examples_df, band_rows=40) == auc_by_round(
        model, examples_df
    )


def test_best_round_is_first_on_ties_and_last_without_auc():
    assert find_best_round({0: 0.6, 1: 0.7, 2: 0.7, 3: 0.65}) == 1
    assert find_best_round({0: None, 1: None}) == 1


def test_attributions_match_shapley_formula(spark, awkward_shop):
    model = load_model(spark, table_path(awkward_shop, "saved_trees"))
    examples = read_rows(awkward_shop, "examples")
    actual = {
        row["example_id"]: row
        for row in collect_rows(score_attributions(spark, awkward_shop))
    }
    assert len(actual) == len(examples)

    leaf_indices = [
        np.array([get_leaf_index(tree, example) for example in examples])
        for tree in model.trees
    ]

    def compute_margins(features) -> np.ndarray:
        bitmasks = [
            sum(2**i for i, c in enumerate(tree.conditions) if c.feature in features)
            for tree in model.trees
        ]
        return sum(
            tree.leaves[leaf & mask]
            for tree, leaf, mask in zip(model.trees, leaf_indices, bitmasks)
        )

    subsets = [
        frozenset(subset)
        for size in range(8)
        for subset in itertools.combinations(FEATURES, size)
    ]
    margins = {subset: compute_margins(subset) for subset in subsets}
    permutations = list(itertools.permutations(FEATURES))
    assert [
        actual[example["example_id"]]["base_margin"] for example in examples
    ] == pytest.approx(margins[frozenset()])
    importance = {
        row["feature"]: row["importance"]
        for row in collect_rows(feature_importance(spark, awkward_shop))
    }
    for feature in FEATURES:
        coalitions = [
            frozenset(permutation[: permutation.index(feature)])
            for permutation in permutations
        ]
        shapley_values = sum(
            margins[subset | {feature}] - margins[subset] for subset in coalitions
        ) / len(permutations)
        attributions = [
            actual[example["example_id"]][f"by_{feature}"] for example in examples
        ]
        assert attributions == pytest.approx(shapley_values, abs=1e-11)
        assert importance[feature] == pytest.approx(abs(shapley_values).mean())


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop"])
def test_logistic_baseline_matches_newton_solution(spark, request, tmp_path, shop):
    source = request.getfixturevalue(shop)
    examples = read_rows(source, "examples")
    is_train = np.array([example["split"] == "train" for example in examples])
    train_examples = list(itertools.compress(examples, is_train))
    vocab = sorted(set().union(*map(held, train_examples)))
    design_matrix = np.array(
        [
            [*map(held(row).__contains__, vocab), (row["age"] or 0) / 100, 1]
            for row in examples
        ]
    )
    targets, weights = compute_targets_and_weights(train_examples)
    x = design_matrix[is_train]
    weights = weights / weights.sum()
    ridge = np.array([0.01] * (len(vocab) + 1) + [0])
    coefficients = np.zeros(len(ridge))
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ coefficients))
        hessian = x.T * (weights * p * (1 - p)) @ x + np.diag(ridge)
        coefficients -= np.linalg.solve(
            hessian, x.T @ (weights * (p - targets)) + ridge * coefficients
        )

    actual = {
        row["example_id"]: row["score"]
        for row in collect_rows(logistic_baseline(spark, source, str(tmp_path)))
    }
    expected = 1 / (1 + np.exp(-design_matrix @ coefficients))
    assert [actual[example["example_id"]] for example in examples] == pytest.approx(
        expected, abs=1e-6
    )
    stored = {
        (row[0], row[1]): row[2]
        for row in spark.read.parquet(str(tmp_path / "coefficients")).collect()
    }
    assert stored == pytest.approx(
        dict(zip([*vocab, ("age", None), ("intercept", None)], coefficients)), abs=1e-5
    )


def test_recommendations_match_brute_force_ranking(spark, awkward_shop, as_if_large):
    purchases = sorted(
        read_relation(awkward_shop, "numbered_purchases"),
        key=lambda row: row["position"],
    )
    histories = {
        user: [row["brand"] for row in rows]
        for user, rows in group_rows_by(purchases, "user_id").items()
    }
    train_histories = {
        user: brands[:-1] or brands for user, brands in histories.items()
    }
    popularity = Counter(itertools.chain(*train_histories.values()))
    transitions = Counter(
        pair
        for brands in train_histories.values()
        for pair in itertools.pairwise(brands)
    )
    origin_counts = Counter(origin for origin, _ in transitions.elements())

    def score(history: list[str], brand: str) -> float:
        prior = popularity[brand] / popularity.total()
        transition_prob = (
            transitions[history[-1], brand] + TRANSITION_PRIOR * prior
        ) / (origin_counts[history[-1]] + TRANSITION_PRIOR)
        return (history.count(brand) + HABIT_PRIOR * transition_prob) / (
            len(history) + HABIT_PRIOR
        )

    actual = group_rows_by(
        collect_rows(next_brand_model(spark, awkward_shop).orderBy("position")),
        "user_id",
    )
    assert set(actual) == {
        user for user, brands in histories.items() if len(brands) > 1
    }
    for user, rows in actual.items():
        top_brands = sorted(
            (-score(train_histories[user], brand), brand) for brand in popularity
        )[:3]
        assert [(row["position"], row["brand"]) for row in rows] == list(
            enumerate((brand for _, brand in top_brands), 1)
        )
        assert [row["score"] for row in rows] == pytest.approx(
            [-negated_score for negated_score, _ in top_brands]
        )
        assert {row["actual_brand"] for row in rows} == {histories[user][-1]}


def test_recommendation_hit_rate_is_at_least_twice_best_seller_baseline(
    spark, medium_shop, tmp_path
):
    recommendations = collect_rows(next_brand_model(spark, medium_shop, str(tmp_path)))
    best_sellers = dict(
        Counter(
            row["brand"] for row in read_relation(medium_shop, "purchases")
        ).most_common(3)
    )
    hits = sum(row["brand"] == row["actual_brand"] for row in recommendations)
    assert hits >= 2 * sum(
        row["actual_brand"] in best_sellers
        for row in recommendations
        if row["position"] == 1
    )
    assert read_json(tmp_path / "report.json")["hit_rate"] == pytest.approx(
        3 * hits / len(recommendations)
    )
