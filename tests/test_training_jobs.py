"""Tests for the training jobs: holdout performance, saved artifacts and data leakage."""

import itertools
import random
from collections import Counter
from datetime import datetime
from statistics import fmean

import pytest

from nextbuy.config import CATEGORICAL_COLUMNS, SPLITS
from nextbuy.models.boosting import BoostingSettings
from nextbuy.models.trees import load_model
from nextbuy.plans.evaluation.run_metrics import open_metrics_table
from nextbuy.plans.preparation.dataset import (
    build_training_dataset,
    compact_training_dataset,
)
from nextbuy.plans.preparation.hand_over import split_dataset_csv
from nextbuy.plans.scoring.stored_model import (
    best_round_truncation,
    evaluate_saved_model,
    saved_model_predictions,
    score_customers_saved_model,
)
from nextbuy.plans.training import end_to_end
from nextbuy.plans.training.classifier import (
    train_and_save_model,
    train_with_target_statistics,
)
from nextbuy.plans.training.customers import (
    out_of_time_validation,
    train_and_score_customers,
)
from nextbuy.plans.training.hand_over import split_train_evaluate_csv
from nextbuy.plans.training.selection import (
    cross_validated_scores,
    tune_boosting_settings,
)
from tests.comparing import (
    assert_tables_equal,
    group_rows_by,
    pairwise_auc,
    read_json,
    collect_rows,
    read_relation,
)
from tests.shops import read_rows, write_tables

QUICK_BOOSTING_SETTINGS = BoostingSettings(rounds=20)
SHORT_BOOSTING_SETTINGS = BoostingSettings(rounds=60)


def collect_scores_by(key_column: str, df) -> dict:
    return {row[key_column]: row["score"] for row in collect_rows(df)}


@pytest.fixture(scope="module")
def training(spark, medium_shop, tmp_path_factory):
    """Run a training job with the default settings and return its output directory and predictions."""
    output_dir = tmp_path_factory.mktemp("training")
    return output_dir, train_and_save_model(spark, medium_shop, str(output_dir))


def test_classifier_exceeds_minimum_holdout_auc(training):
    output_dir, result_df = training
    splits = group_rows_by(collect_rows(result_df), "split")
    assert pairwise_auc(splits["test"]) > 0.7
    label_aucs = [pairwise_auc(splits[split], "prediction") for split in SPLITS]
    assert read_json(output_dir / "scores.json") == pytest.approx(
        dict(zip(("train", "eval", "test"), label_aucs))
    )


def test_saved_model_uses_best_round_and_reproduces_scores(
    spark, medium_shop, training
):
    output_dir, result_df = training
    curve = collect_rows(
        spark.read.parquet(str(output_dir / "training_log")).orderBy("tree_no")
    )
    assert (
        len(curve) == 200
        and curve[-1]["train_logloss"]
        < curve[100]["train_logloss"]
        < curve[0]["train_logloss"]
    )
    best_round = max(curve, key=lambda point: point["validation_auc"])
    assert (
        len(load_model(spark, str(output_dir / "model")).trees)
        == best_round["tree_no"] + 1
    )
    assert pairwise_auc(
        group_rows_by(collect_rows(result_df), "split")["validation"]
    ) == pytest.approx(best_round["validation_auc"])

    reloaded_df = saved_model_predictions(spark, medium_shop, str(output_dir / "model"))
    assert_tables_equal(reloaded_df.drop("margin").toArrow(), result_df.toArrow())


def test_evaluation_writes_report_without_overwriting_model(
    spark, medium_shop, training
):
    output_dir, result_df = training
    (metrics,) = collect_rows(
        evaluate_saved_model(
            spark, medium_shop, str(output_dir), str(output_dir / "model")
        )
    )
    assert metrics["roc_auc"] == pytest.approx(
        pairwise_auc(group_rows_by(collect_rows(result_df), "split")["test"])
    )
    assert (
        read_json(output_dir / "evaluation.json") | {"n_rows": metrics["n_rows"]}
        == metrics
    )
    with pytest.raises(ValueError, match="must not be, or lie inside"):
        evaluate_saved_model(
            spark, medium_shop, str(output_dir / "model"), str(output_dir / "model")
        )
    with pytest.raises(ValueError, match="must not be, or lie inside"):
        best_round_truncation(
            spark, medium_shop, str(output_dir), str(output_dir / "model")
        )


def test_test_split_targets_do_not_leak_into_scores(spark, small_shop, tmp_path):
    examples = read_rows(small_shop, "examples")
    flipped = [
        row | {"target": 1 - row["target"]} if row["split"] == "test" else row
        for row in examples
    ]
    sources = small_shop, write_tables(tmp_path, examples=flipped)
    results = [
        train_and_save_model(spark, source, settings=QUICK_BOOSTING_SETTINGS)
        for source in sources
    ]
    assert collect_scores_by("example_id", results[0]) == collect_scores_by(
        "example_id", results[1]
    )


def test_cross_validation_returns_out_of_fold_scores(spark, medium_shop, tmp_path):
    examples = [
        row | {"example_id": -row["example_id"]}
        for row in read_rows(medium_shop, "examples")
    ]
    flipped = [
        row | {"target": 1 - row["target"]} if row["example_id"] % 5 == 2 else row
        for row in examples
    ]
    source = write_tables(tmp_path / "a", examples=examples)
    result_df = cross_validated_scores(
        spark, source, str(tmp_path / "out"), QUICK_BOOSTING_SETTINGS
    )
    flipped_result_df = cross_validated_scores(
        spark,
        write_tables(tmp_path / "b", examples=flipped),
        settings=QUICK_BOOSTING_SETTINGS,
    )
    assert collect_scores_by(
        "example_id", result_df.filter("fold = 2")
    ) == collect_scores_by("example_id", flipped_result_df.filter("fold = 2"))

    rows = collect_rows(result_df)
    expected_folds = {
        row["example_id"]: row["example_id"] % 5
        for row in examples
        if row["split"] != "test"
    }
    assert {row["example_id"]: row["fold"] for row in rows} == expected_folds
    mean_auc = fmean(map(pairwise_auc, group_rows_by(rows, "fold").values()))
    assert 0.68 < mean_auc < 0.9
    assert read_json(tmp_path / "out/report.json")["mean_auc"] == pytest.approx(
        mean_auc
    )


def test_tuning_tests_and_saves_only_best_trial(spark, medium_shop, tmp_path):
    trials = collect_rows(
        tune_boosting_settings(
            spark, medium_shop, str(tmp_path), QUICK_BOOSTING_SETTINGS
        )
    )
    assert [(trial["depth"], trial["learning_rate"]) for trial in trials] == [
        (3, 0.03),
        (3, 0.1),
        (6, 0.03),
        (6, 0.1),
    ]
    best_trial = max(trials, key=lambda trial: trial["validation_auc"])
    assert [
        trial for trial in trials if trial["is_best"] or trial["test_auc"] is not None
    ] == [best_trial]
    saved_settings = read_json(tmp_path / "settings.json")
    assert [
        saved_settings["depth"],
        saved_settings["learning_rate"],
        saved_settings["kept_trees"],
    ] == list(best_trial.values())[:3]
    splits = group_rows_by(
        collect_rows(
            saved_model_predictions(spark, medium_shop, str(tmp_path / "model"))
        ),
        "split",
    )
    assert pairwise_auc(splits["test"]) == pytest.approx(best_trial["test_auc"])


def test_scores_every_buyer_using_full_purchase_history(spark, medium_shop, tmp_path):
    result_df = train_and_score_customers(
        spark, medium_shop, str(tmp_path), SHORT_BOOSTING_SETTINGS
    )
    purchases_by_user = group_rows_by(
        read_relation(medium_shop, "purchases"), "user_id"
    )
    results_by_user = {row["user_id"]: row for row in collect_rows(result_df)}
    assert {
        user_id: row["n_purchases"] for user_id, row in results_by_user.items()
    } == {user_id: len(p) for user_id, p in purchases_by_user.items()}
    target_buyers = {
        user_id
        for user_id, purchases in purchases_by_user.items()
        if any(purchase["is_target"] for purchase in purchases)
    }
    target_buyer_mean, other_buyer_mean = (
        fmean(results_by_user[user_id]["score"] for user_id in group)
        for group in (target_buyers, set(purchases_by_user) - target_buyers)
    )
    assert target_buyer_mean > 1.3 * other_buyer_mean
    rescored_df = score_customers_saved_model(
        spark, medium_shop, model_path=str(tmp_path / "model")
    )
    assert collect_scores_by("user_id", rescored_df) == collect_scores_by(
        "user_id", result_df
    )


def test_post_cutoff_purchases_determine_targets_but_not_scores(
    spark, medium_shop, tmp_path
):
    result_df = out_of_time_validation(
        spark, medium_shop, str(tmp_path / "out"), QUICK_BOOSTING_SETTINGS
    )
    target_brands = {
        row["brand"] for row in read_relation(medium_shop, "target_brands")
    }
    expected = {}
    for user_id, purchases in group_rows_by(
        read_relation(medium_shop, "numbered_purchases"), "user_id"
    ).items():
        future_purchases = [
            purchase
            for purchase in purchases
            if purchase["created_at"] >= datetime(2024, 7, 1)
        ]
        if 0 < len(future_purchases) < len(purchases):
            next_purchase = min(
                future_purchases, key=lambda purchase: purchase["position"]
            )
            expected[user_id] = int(
                next_purchase["brand"].split(";")[-1] in target_brands
            )
    rows = collect_rows(result_df)
    assert {row["user_id"]: row["target"] for row in rows} == expected
    assert read_json(tmp_path / "out/report.json")["future_roc_auc"] == pytest.approx(
        pairwise_auc(rows)
    )
    assert 0.62 < pairwise_auc(rows) < 0.92

    tables = {
        table: read_rows(medium_shop, table)
        for table in ("order_items", "users", "products", "target_brands")
    }
    for item in tables["order_items"]:
        if item["created_at"] and item["created_at"] >= datetime(2024, 7, 1):
            item["product_id"] = 1
    modified_result_df = out_of_time_validation(
        spark,
        write_tables(tmp_path / "other", **tables),
        settings=QUICK_BOOSTING_SETTINGS,
    )
    assert collect_scores_by("user_id", modified_result_df) == collect_scores_by(
        "user_id", result_df
    )


def test_learns_from_high_cardinality_city_feature(spark, tmp_path):
    rng = random.Random(0)
    cities = rng.choices(range(2_000), k=60_000)
    examples = [
        {"example_id": n, "split": SPLITS[max(n % 10 - 7, 0)], "city": f"city {city}"}
        | {"target": int(rng.random() < (0.9 if city % 2 else 0.1))}
        for n, city in enumerate(cities)
    ]
    result_df = train_and_save_model(
        spark,
        write_tables(tmp_path, examples=examples),
        settings=BoostingSettings(rounds=5),
    )
    assert pairwise_auc(collect_rows(result_df.filter("split = 'test'"))) > 0.88


def test_saved_target_rates_use_all_and_only_training_examples(spark, awkward_shop):
    examples = {row["example_id"]: row for row in read_rows(awkward_shop, "examples")}
    for example in examples.values():
        example |= {name: "NA" for name in CATEGORICAL_COLUMNS if example[name] is None}
    train_rows = [row for row in examples.values() if row["split"] == "train"]
    prior = fmean(row["target"] for row in train_rows)
    rows = collect_rows(
        train_with_target_statistics(
            spark, awkward_shop, settings=BoostingSettings(rounds=3)
        )
    )
    assert sorted(row["example_id"] for row in rows) == sorted(examples)
    for row, name in itertools.product(rows, CATEGORICAL_COLUMNS):
        category_targets = [
            train_row["target"]
            for train_row in train_rows
            if train_row[name] == examples[row["example_id"]][name]
        ]
        assert row[f"{name}_rate"] == pytest.approx(
            (sum(category_targets) + prior) / (len(category_targets) + 1)
        )


def test_csv_pipeline_metrics_match_saved_predictions(spark, awkward_shop, tmp_path):
    rows = collect_rows(
        split_train_evaluate_csv(
            spark, awkward_shop, str(tmp_path), BoostingSettings(rounds=5)
        )
    )
    valid_rows = (
        split_dataset_csv(spark, awkward_shop)
        .select("line_id", "split", "target")
        .collect()
    )
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(valid_rows)

    test_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "training/predictions")).filter(
            "split = 'test'"
        )
    )
    confusion_matrix = Counter((row["target"], row["prediction"]) for row in test_rows)
    tp = confusion_matrix[1, 1]
    fp = confusion_matrix[0, 1]
    fn = confusion_matrix[1, 0]
    metrics = {
        "roc_auc": pairwise_auc(test_rows),
        "accuracy": 1 - (fp + fn) / len(test_rows),
        "precision": tp / max(tp + fp, 1),
        "recall": tp / (tp + fn),
        "f1_score": 2 * tp / (2 * tp + fp + fn),
    }
    assert read_json(tmp_path / "evaluation/evaluation.json") == pytest.approx(metrics)
    for row in rows:
        expected = (
            pytest.approx(metrics) if row["split"] == "test" else dict.fromkeys(metrics)
        )
        assert {name: row[name] for name in metrics} == expected


def test_run_saves_full_histories_unless_compact_is_enabled(
    spark, small_shop, tmp_path, as_if_large
):
    def run_pipeline(**kwargs):
        end_to_end.end_to_end_training_run(
            spark, small_shop, str(tmp_path), BoostingSettings(rounds=5), **kwargs
        )
        return [
            spark.read.parquet(str(tmp_path / name)).toArrow()
            for name in ("dataset", "training/model/trees")
        ]

    full_dataset, model_from_full = run_pipeline()
    assert_tables_equal(
        full_dataset, build_training_dataset(spark, small_shop).toArrow()
    )
    compact_dataset, model_from_compact = run_pipeline(compact=True)
    assert_tables_equal(
        compact_dataset, compact_training_dataset(spark, small_shop).toArrow()
    )
    assert read_json(tmp_path / "dataset/_stage.json")["inputs"]["compact"]
    assert_tables_equal(model_from_compact, model_from_full)


def test_shared_metrics_table_requires_run_id(spark, small_shop, tmp_path):
    with pytest.raises(ValueError, match="needs a run_id"):
        end_to_end.end_to_end_training_run(
            spark, small_shop, metrics_table=str(tmp_path)
        )


def test_run_resumes_after_stage_failure_and_restarts_when_fresh_is_set(
    spark, medium_shop, tmp_path, monkeypatch
):
    def run_pipeline(**kwargs):
        return end_to_end.end_to_end_training_run(
            spark,
            medium_shop,
            str(tmp_path),
            QUICK_BOOSTING_SETTINGS,
            run_id=7,
            **kwargs,
        )

    def get_completed_stages() -> dict:
        return {
            path.parent.name: read_json(path)["output"]
            for path in tmp_path.glob("*/_stage.json")
        }

    def fail_after_partial_write(folder, examples, settings):
        examples.limit(1).write.parquet(f"{folder}/model")
        raise RuntimeError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="lost the cluster"
    ):
        patch.setattr(end_to_end, "train_into", fail_after_partial_write)
        run_pipeline()
    stages_before_resume = get_completed_stages()
    assert (
        set(stages_before_resume) == {"dataset", "splits"}
        and not (tmp_path / "training").exists()
    )

    summary = {row["split"]: row for row in collect_rows(run_pipeline())}
    stages_after_resume = get_completed_stages()
    assert (
        stages_before_resume.items() < stages_after_resume.items()
        and len(stages_after_resume) == 4
    )
    split_rows = collect_rows(spark.read.parquet(str(tmp_path / "splits")))
    assert {split: row["n_rows"] for split, row in summary.items()} == Counter(
        row["split"] for row in split_rows
    )
    assert (
        0.62
        < (summary["validation"]["roc_auc"] + summary["test"]["roc_auc"]) / 2
        < 0.95
    )

    run_pipeline()
    assert get_completed_stages() == stages_after_resume
    run_pipeline(fresh=True)
    assert (
        len(get_completed_stages()) == 4
        and not get_completed_stages().items() & stages_after_resume.items()
    )
    logged_metrics = (
        open_metrics_table(spark, str(tmp_path / "metrics_table")).read().collect()
    )
    assert sorted(tuple(row)[:3] for row in logged_metrics) == [
        (7, "test_auc", summary["test"]["label_auc"]),
        (7, "train_auc", summary["train"]["label_auc"]),
        (7, "val_auc", summary["validation"]["label_auc"]),
    ]
