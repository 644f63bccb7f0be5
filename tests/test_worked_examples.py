"""Test reports on small datasets against hand-calculated expected values."""

from datetime import datetime
from math import exp, log, sqrt

import pytest

from nextbuy.models.trees import Condition, load_model
from nextbuy.operators.skew import MIN_SLICE_ROWS, find_skewed_keys
from nextbuy.plans.behaviour.brands import target_reach_probability
from nextbuy.plans.behaviour.labels import next_order_labels
from nextbuy.plans.behaviour.visits import time_to_next_purchase
from nextbuy.plans.evaluation.audiences import model_agreement
from nextbuy.plans.evaluation.score_quality import (
    best_f1_threshold,
    log_loss_by_model,
    segment_auc,
    threshold_curve,
)
from nextbuy.plans.features.diagnostics import split_balance_report
from nextbuy.plans.features.encoding import encoded_feature_sets, token_dictionary
from nextbuy.plans.preparation.inspection import source_quality_report
from nextbuy.plans.scoring import stored_model
from nextbuy.plans.shop import ShopDataset
from tests.shops import session_settings, write_tables


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


def assert_rows_equal(df, *expected: tuple) -> None:
    actual = sorted(map(tuple, df.collect()))
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sorted(expected)):
        assert row == tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected_row
        )


@pytest.fixture(scope="module")
def scores(tmp_path_factory) -> str:
    log_rows = table(
        "score_id model_name user_id scored_at score target",
        (1, "a", 1, make_timestamp(1), 0.9, 1),
        (2, "a", 2, make_timestamp(1), 0.6, 0),
        (3, "a", 3, make_timestamp(1), 0.4, 1),
        (4, "a", 4, make_timestamp(1), 0.4, 0),
        (5, "a", None, make_timestamp(1), 0.1, 0),
        (6, "b", 1, make_timestamp(2), 0.2, 0),
        (7, "b", 2, make_timestamp(2), 1.0, 0),
        (8, "b", 3, make_timestamp(2), 0.2, None),
        (9, "b", 1, None, 0.7, None),
    )
    users = table(
        "id country",
        (1, "North"),
        (1, "North"),
        (2, "North"),
        (3, "North"),
        (3, "South"),
        (4, "South"),
    )
    return write_tables(
        tmp_path_factory.mktemp("scores"), score_log=log_rows, users=users
    )


def test_threshold_curve(spark, scores):
    assert_rows_equal(
        threshold_curve(spark, scores),
        ("a", 0.9, 1, 0, 1.0, 0.5, 0.0),
        ("a", 0.6, 1, 1, 0.5, 0.5, 1 / 3),
        ("a", 0.4, 2, 2, 0.5, 1.0, 2 / 3),
        ("a", 0.1, 2, 3, 0.4, 1.0, 1.0),
        ("b", 1.0, 0, 1, 0.0, None, 0.5),
        ("b", 0.2, 0, 2, 0.0, None, 1.0),
    )


def test_best_f1_threshold(spark, scores):
    assert_rows_equal(
        best_f1_threshold(spark, scores),
        ("a", 0.9, 1, 1, 2 / 3, 0.5),
        ("b", 1.0, 1, 0, 0.0, 0.0),
    )


def test_log_loss(spark, scores):
    positive_loss = -log(0.9 * 0.4)
    negative_loss = -log(0.4 * 0.6 * 0.9)
    weight = sqrt(3 / 2)
    assert_rows_equal(
        log_loss_by_model(spark, scores),
        (
            "a",
            5,
            (positive_loss + negative_loss) / 5,
            (weight * positive_loss + negative_loss) / (2 * weight + 3),
        ),
        ("b", 2, -log(0.8e-15) / 2, -log(0.8e-15) / 2),
    )


def test_segment_auc(spark, scores):
    assert_rows_equal(
        segment_auc(spark, scores),
        ("a", "NA", 1, 0, None),
        ("a", "North", 3, 2, 0.5),
        ("a", "South", 2, 1, 0.5),
        ("b", "North", 2, 0, None),
    )


def test_model_agreement(spark, scores):
    # Customers scored by both models rank 3, 2, 1 under model "a" and 1.5, 3, 1.5 under model "b".
    assert_rows_equal(
        model_agreement(spark, scores), ("a", "b", 3, 1, (0.7 + 0.4 + 0.2) / 3, 0.0)
    )


@pytest.fixture(scope="module")
def examples(tmp_path_factory) -> str:
    rows = table(
        "example_id split gender city age brand target",
        (1, "train", "F", "b", 25.0, "x;y;x", 1),
        (2, "train", "M", "a", 35.0, "y;;z", 0),
        (3, "train", "M", "", None, "", 0),
        (4, "validation", "F", "a", 25.0, "x", 1),
        (5, "validation", "F", "new", 45.0, "new;z", 0),
        (6, "test", "M", "b", 45.0, "x", 1),
        (7, "test", None, "b", 45.0, None, 0),
    )
    trees = table(
        "tree_no tests leaves",
        (0, [{"feature": "brand", "token": "x"}], [-1.0, 1.0]),
        (1, [{"feature": "age", "border": 40.0}], [0.0, 3.0]),
    )
    return write_tables(
        tmp_path_factory.mktemp("examples"), examples=rows, saved_trees=trees
    )


def test_writes_token_dictionary(spark, examples, tmp_path):
    token_dictionary(spark, examples, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "dictionary")),
        ("brand", "y", 0, 2, 2),
        ("brand", "x", 1, 1, 2),
        ("brand", "z", 2, 1, 1),
        ("category", "NA", 0, 3, 3),
        ("department", "NA", 0, 3, 3),
    )


def test_encoded_feature_sets(spark, examples):
    assert_rows_equal(
        encoded_feature_sets(spark, examples),
        (1, "train", 25.0, 1, 0, 2, [0, 1], [0], [0], 1, sqrt(2)),
        (2, "train", 35.0, 0, 0, 1, [0, 2], [0], [0], 0, 1.0),
        (3, "train", None, 0, 0, 0, [], [0], [0], 0, 1.0),
        (4, "validation", 25.0, 1, 0, 1, [1], [0], [0], 1, sqrt(2)),
        (5, "validation", 45.0, 1, 0, -1, [2], [0], [0], 0, 1.0),
        (6, "test", 45.0, 0, 0, 2, [1], [0], [0], 1, sqrt(2)),
        (7, "test", 45.0, -1, 0, 2, [], [0], [0], 0, 1.0),
    )


def test_split_balance_report(spark, examples):
    def compute_psi(*shares: tuple[float, float]) -> float:
        return sum(
            (split_share - train_share) * log(split_share / train_share)
            for split_share, train_share in shares
        )

    assert_rows_equal(
        split_balance_report(spark, examples)
        .filter("split = 'validation'")
        .drop("split"),
        ("gender", 2, compute_psi((5 / 6, 3 / 8), (1 / 6, 5 / 8))),
        ("country", 1, 0.0),
        (
            "city",
            4,
            compute_psi((3 / 8, 0.3), (1 / 8, 0.3), (1 / 8, 0.3), (3 / 8, 0.1)),
        ),
        ("age", 4, compute_psi((3 / 8, 0.3), (1 / 8, 0.3), (1 / 8, 0.3), (3 / 8, 0.1))),
        ("target", 2, compute_psi((1 / 2, 3 / 8), (1 / 2, 5 / 8))),
    )


def test_feature_ablation(spark, examples):
    unused_features = [
        (feature, 0, 1.0, 1.0)
        for feature in ("gender", "country", "city", "department", "category")
    ]
    ablation_df = stored_model.feature_ablation_auc(spark, examples)
    assert_rows_equal(
        ablation_df, ("brand", 1, 1.0, 0.5), ("age", 1, 1.0, 1.0), *unused_features
    )


def test_writes_training_log(spark, examples, tmp_path):
    stored_model.saved_model_learning_curve(spark, examples, str(tmp_path))
    correct_loss = log(1 + exp(-1))
    misclassified_loss = log(1 + exp(2))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "training_log")),
        (0, correct_loss, correct_loss, 1.0),
        (
            1,
            correct_loss,
            (sqrt(2) * correct_loss + misclassified_loss) / (sqrt(2) + 1),
            0.0,
        ),
    )


def test_writes_model_truncated_at_best_round(spark, examples, tmp_path):
    result_df = stored_model.best_round_truncation(spark, examples, str(tmp_path))
    assert_rows_equal(
        result_df, *[(split, 0, 1.0, 1.0) for split in ("train", "validation", "test")]
    )
    (tree,) = load_model(spark, str(tmp_path / "model")).trees
    assert (tree.conditions, tree.leaves.tolist()) == (
        (Condition("brand", "x"),),
        [-1.0, 1.0],
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    items = table(
        "id user_id product_id status created_at loaded_at",
        (1, 1, 1, "Placed", make_timestamp(1), make_timestamp(1, 1)),
        (2, 1, 2, "Placed", make_timestamp(3), make_timestamp(5)),
        (3, 1, 1, "Placed", make_timestamp(5), make_timestamp(5)),
        (4, 1, 3, "Placed", make_timestamp(5, 1), make_timestamp(6, 1)),
        (5, 2, 1, "Placed", make_timestamp(2), make_timestamp(2)),
        (5, 2, 1, "Placed", make_timestamp(2), make_timestamp(2)),
        (6, 3, 9, "Cancelled", make_timestamp(2), make_timestamp(2)),
        (7, None, None, None, None, make_timestamp(9)),
    )
    tree = {
        "tree_no": 0,
        "tests": [
            {"feature": "brand", "token": "B"},
            {"feature": "age", "border": 30.0},
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        order_items=items,
        users=table(
            "id age created_at",
            (1, None, make_timestamp(1)),
            (1, 40, make_timestamp(4)),
            (2, 20, make_timestamp(3)),
        ),
        products=table("id brand", (1, "A"), (2, "B"), (3, "C;B")),
        target_brands=table("brand", ("B",), ("C",)),
        saved_trees=[tree | {"leaves": [-4.0, -3.0, 0.0, 2.0]}],
    )


def test_source_quality_report(spark, shop):
    issue_counts = dict(source_quality_report(spark, shop).collect())
    assert issue_counts.pop("item_before_signup") == 2
    assert list(issue_counts.values()) == [1] * 13


def test_target_reach_probability(spark, shop):
    # A transitions to A, the target B, or the terminal state C;B, each with probability 1/3. B transitions to A.
    assert_rows_equal(
        target_reach_probability(spark, shop).filter("horizon <= 3"),
        *[
            ("A", horizon, probability)
            for horizon, probability in enumerate([1 / 3, 4 / 9, 13 / 27], 1)
        ],
        *[
            ("B", horizon, probability)
            for horizon, probability in enumerate([0.0, 1 / 3, 4 / 9], 1)
        ],
        *[("C;B", horizon, 0.0) for horizon in (1, 2, 3)],
    )


def test_time_to_next_purchase(spark, shop):
    assert_rows_equal(
        time_to_next_purchase(spark, shop),
        ("first", 2, 2, 1, 0, 0.5),
        ("first", 3, 1, 0, 1, 0.5),
        ("repeat", 0, 2, 0, 1, 0.0),
        ("repeat", 2, 1, 1, 0, 1.0),
    )


def test_score_backfill_uses_only_previously_loaded_data(spark, shop, tmp_path):
    stored_model.backfill_score_history(spark, shop, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "score_history")),
        (2, 1, make_timestamp(3), 1, 0.0, 0.5, 1),
        (3, 1, make_timestamp(5), 1, 0.0, 0.5, 0),
        (4, 1, make_timestamp(5, 1), 3, 2.0, 1 / (1 + exp(-2)), 1),
    )


@pytest.mark.parametrize("copies, n_heavy", [(1, 0), (40, 4)])
def test_order_labels_handle_duplicates_nulls_and_ties(
    spark, tmp_path, copies, n_heavy
):
    items = table(
        "id user_id order_id product_id created_at status",
        # Order 12 has the latest item, but order 11 started later. Item 1 and product 3 are both duplicated.
        (1, 1, 12, 3, make_timestamp(1), "Complete"),
        (1, 1, 12, 3, make_timestamp(1), "Complete"),
        (2, 1, 12, None, make_timestamp(9), "Complete"),
        (3, 1, 10, 4, make_timestamp(2), "Complete"),
        (4, 1, 11, 3, make_timestamp(3), "Complete"),
        (5, 1, 11, 1, make_timestamp(4), "Complete"),
        # These orders have tied timestamps and reuse another customer's order IDs.
        (6, 2, 10, 1, make_timestamp(1), "Complete"),
        (7, 2, 10, 99, make_timestamp(1), "Complete"),
        (8, 2, 11, 2, make_timestamp(1), "Complete"),
        # Only order 30 is valid; the remaining rows are cancelled or have a null in a required column.
        (9, 3, 30, 1, make_timestamp(1), "Complete"),
        (10, 3, None, 1, make_timestamp(2), "Complete"),
        (11, 3, 31, 1, None, "Complete"),
        (12, 3, 32, 1, make_timestamp(3), None),
        (13, 3, 33, 1, make_timestamp(4), "Cancelled"),
        (14, 4, None, 1, make_timestamp(1), "Complete"),
        (15, None, 50, 1, make_timestamp(1), "Complete"),
        (16, None, 51, 1, make_timestamp(2), "Complete"),
    )
    products = table(
        "id brand", (1, "Aster"), (2, None), (3, "aster;Elm"), (3, "Elm"), (4, "")
    )
    source = write_tables(
        tmp_path,
        order_items=items * copies,
        products=products,
        target_brands=[{"brand": "Aster"}],
    )
    with session_settings(spark, {MIN_SLICE_ROWS[0]: "8"}):
        assert (
            len(find_skewed_keys(ShopDataset(spark, source).purchases, ["user_id"]))
            == n_heavy
        )
        assert_rows_equal(
            next_order_labels(spark, source),
            (1, 11, 2, 6 * copies, ["", "Elm", "NA", "aster;Elm"], 1),
            (2, 11, 1, 2 * copies, ["Aster", "NA"], 0),
        )


def test_order_labels_are_empty_for_empty_input(spark, tmp_path):
    assert_rows_equal(
        next_order_labels(
            spark, write_tables(tmp_path, order_items=[], products=[], target_brands=[])
        )
    )
