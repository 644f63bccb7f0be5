"""Tests for metrics against hand-computed values, and for approximations and calibration against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from nextbuy.operators import calibration, metrics, sketches
from nextbuy.plans.behaviour.brands import approx_brand_buyers
from nextbuy.plans.evaluation.audiences import offer_audience
from nextbuy.plans.evaluation.score_quality import (
    approx_roc_auc,
    approx_score_cutoffs,
    calibrated_customer_scores,
    isotonic_score_calibration,
)
from nextbuy.plans.features.encoding import approx_frequent_tokens
from nextbuy.sources.workspace import create_local_dataframe
from tests.comparing import (
    assert_tables_equal,
    group_rows_by,
    pairwise_auc,
    collect_rows,
    read_relation,
)
from tests.shops import session_settings

parametrize_shops = pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])


def create_scores_df(spark, pairs):
    return create_local_dataframe(
        spark,
        [("m", *pair) for pair in pairs],
        "model string, score double, target int",
    )


def test_class_metrics_with_few_predicted_positives(spark):
    pairs = [(0.9, 1)] * 3 + [(0.9, 0)] * 5 + [(0.5, 1)] * 475 + [(0.1, 0)] * 3375
    (actual,) = collect_rows(
        metrics.compute_class_metrics(create_scores_df(spark, pairs), ["model"])
    )
    assert [actual[name] for name in ("tp", "fp", "fn", "tn")] == [3, 5, 475, 3375]
    assert [
        actual[name]
        for name in ("accuracy", "precision", "recall", "f1_score", "label_auc")
    ] == pytest.approx(
        [0.8755832037, 0.375, 0.0062761506, 0.012345679, (3 / 478 + 3375 / 3380) / 2],
        abs=1e-10,
    )


def test_precision_recall_and_f1_are_zero_without_predicted_positives(spark):
    (actual,) = collect_rows(
        metrics.compute_class_metrics(
            create_scores_df(spark, [(0.2, 0), (0.3, 1)]), ["model"]
        )
    )
    assert (actual["precision"], actual["recall"], actual["f1_score"]) == (0, 0, 0)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], 0.875),
        ([(0.0, 0), (-0.0, 1)], 0.5),
        ([(0.3, 1)], None),
        ([], None),
    ],
)
def test_roc_auc_gives_ties_half_credit(spark, pairs, expected):
    assert metrics.compute_overall_auc(create_scores_df(spark, pairs)) == expected


def test_pair_counts_beyond_64_bits_do_not_overflow(spark):
    large_count = 10**12
    counts = [
        ("m", 0.1, large_count, 3 * large_count),
        ("m", 0.9, 3 * large_count, large_count),
    ]
    schema = "model string, score double, n_positive bigint, n_negative bigint"
    bands_df = metrics.score_counts_to_bands(
        create_local_dataframe(spark, counts, schema)
    )
    assert metrics.compute_band_auc(
        metrics.merge_bands(bands_df, ["model"], "score")
    ).first().roc_auc == pytest.approx(0.75)


@parametrize_shops
def test_approx_auc_is_within_tolerance_with_exact_class_counts(spark, request, shop):
    source = request.getfixturevalue(shop)
    scores_by_model = group_rows_by(
        read_relation(source, "labelled_scores"), "model_name"
    )
    actual = collect_rows(approx_roc_auc(spark, source))
    assert sorted(row["model_name"] for row in actual) == sorted(scores_by_model)
    for row in actual:
        class_counts = Counter(
            score["target"] for score in scores_by_model[row["model_name"]]
        )
        assert (row["n_positive"], row["n_negative"]) == (
            class_counts[1],
            class_counts[0],
        )
        expected = (
            pytest.approx(pairwise_auc(scores_by_model[row["model_name"]]), abs=0.002)
            if len(class_counts) == 2
            else None
        )
        assert row["approx_auc"] == expected


def test_approx_auc_handles_tightly_clustered_and_tied_scores(spark):
    rng = random.Random(0)
    targets = [int(rng.random() < 0.1) for _ in range(120_000)]
    scores_df = create_scores_df(
        spark, [(rng.choice([0.5, 0.5 + 1e-12 * rng.gauss(t, 1)]), t) for t in targets]
    ).repartition(6)
    estimate = sketches.estimate_auc(scores_df, ["model"]).first().approx_auc
    assert estimate == pytest.approx(metrics.compute_overall_auc(scores_df), abs=0.002)


@parametrize_shops
def test_cutoffs_are_observed_scores_within_rank_tolerance(spark, request, shop):
    source = request.getfixturevalue(shop)
    scores_by_model = group_rows_by(
        [row for row in read_relation(source, "score_log") if row["score"] is not None],
        "model_name",
    )
    actual = collect_rows(approx_score_cutoffs(spark, source))
    assert len(actual) == 5 * len(scores_by_model)
    for row in actual:
        scores = np.array(
            [score["score"] for score in scores_by_model[row["model_name"]]]
        )
        quantile = row["percentile"] / 100
        assert row["n_scores"] == len(scores) and row["cutoff"] in scores
        assert (scores < row["cutoff"]).mean() <= quantile + 0.001 and (
            scores <= row["cutoff"]
        ).mean() >= quantile - 0.001


@parametrize_shops
def test_approx_buyer_counts_are_within_tolerance(spark, request, shop):
    source = request.getfixturevalue(shop)
    purchases_by_brand_year = defaultdict(list)
    for purchase in read_relation(source, "purchases"):
        for year in (purchase["created_at"].year, None):
            purchases_by_brand_year[purchase["brand"], year].append(purchase)
    actual = collect_rows(approx_brand_buyers(spark, source))
    assert Counter((row["brand"], row["year"]) for row in actual) == Counter(
        list(purchases_by_brand_year)
    )
    for row in actual:
        purchases = purchases_by_brand_year[row["brand"], row["year"]]
        assert (row["is_target"], row["n_purchases"]) == (
            purchases[0]["is_target"] == 1,
            len(purchases),
        )
        assert row["approx_buyers"] == pytest.approx(
            len(group_rows_by(purchases, "user_id")), rel=0.05, abs=2
        )


def assert_frequent_tokens_listed(actual: list[dict], occurrences: list[dict]) -> None:
    counts = Counter((row["feature"], row["token"]) for row in occurrences)
    totals = Counter(row["feature"] for row in occurrences)
    actual_by_key = {(row["feature"], row["token"]): row for row in actual}
    assert {key for key, n in counts.items() if n >= 0.005 * totals[key[0]]} <= set(
        actual_by_key
    )
    for key, row in actual_by_key.items():
        assert (
            row["total_occurrences"] == totals[key[0]]
            and counts[key] >= 0.004 * totals[key[0]]
        )
        assert abs(row["approx_occurrences"] - counts[key]) <= 0.001 * totals[key[0]]


@parametrize_shops
def test_finds_frequent_tokens(spark, request, shop):
    source = request.getfixturevalue(shop)
    occurrences = [
        row
        for row in read_relation(source, "token_occurrences")
        if row["is_history"] and row["split"] == "train"
    ]
    assert_frequent_tokens_listed(
        collect_rows(approx_frequent_tokens(spark, source)), occurrences
    )


def test_finds_frequent_tokens_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(0)
    tokens = [str(int(rng.paretovariate(0.5)) if n % 2 else -n) for n in range(200_000)]
    occurrences_df = create_local_dataframe(
        spark, [("brand", token) for token in tokens], "feature string, token string"
    )
    actual = collect_rows(
        sketches.estimate_frequent_tokens(occurrences_df.repartition(4), 0.0045)
    )
    assert_frequent_tokens_listed(actual, collect_rows(occurrences_df))


@pytest.mark.parametrize("sliced", [False, True])
def test_isotonic_calibration_matches_max_min_formula(
    spark, request, awkward_shop, tmp_path, sliced
):
    if sliced:
        request.getfixturevalue("as_if_large")
    actual = collect_rows(
        isotonic_score_calibration(spark, awkward_shop, str(tmp_path))
    )
    targets = defaultdict(list)
    for row in read_relation(awkward_shop, "labelled_scores"):
        targets[row["model_name"], row["score"]].append(row["target"])
    expected_counts = [
        (*point, len(labels), sum(labels)) for point, labels in targets.items()
    ]
    assert sorted(tuple(row.values())[:4] for row in actual) == sorted(expected_counts)
    assert spark.read.parquet(str(tmp_path / "calibration")).count() == len(actual)

    for points in group_rows_by(actual, "model_name").values():
        points.sort(key=lambda point: point["score"])
        cum_rows, cum_positives = (
            np.cumsum([0, *[point[name] for point in points]])
            for name in ("n_rows", "n_positive")
        )
        for index, point in enumerate(points):
            start, end = np.ix_(range(index + 1), range(index + 1, len(points) + 1))
            rates = (cum_positives[end] - cum_positives[start]) / (
                cum_rows[end] - cum_rows[start]
            )
            assert point["calibrated"] == pytest.approx(rates.min(axis=1).max())


def test_saved_calibration_is_applied_as_step_function(
    spark, awkward_shop, as_if_large, tmp_path
):
    steps = [
        ("busy", 0.2, 0.1),
        ("busy", 0.3, 0.1),
        ("busy", 0.7, 0.4),
        ("coarse", 0.5, 0.25),
    ]
    create_local_dataframe(
        spark, steps, "model_name string, score double, calibrated double"
    ).write.parquet(str(tmp_path / "map"))
    actual = collect_rows(
        calibrated_customer_scores(spark, awkward_shop, str(tmp_path / "map"))
    )
    assert len(actual) == len(read_relation(awkward_shop, "current_scores"))
    for row in actual:
        expected_by_model = {
            "busy": 0.4 if row["score"] >= 0.7 else 0.1,
            "coarse": 0.25,
        }
        assert row["calibrated"] == expected_by_model.get(row["model_name"])


def test_audience_is_unchanged_above_window_limit_and_partitioned_by_model(
    spark, awkward_shop, as_if_large, tmp_path
):
    expected = offer_audience(spark, awkward_shop, str(tmp_path), size=12).toArrow()
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}
    ):
        assert_tables_equal(
            offer_audience(spark, awkward_shop, size=12).toArrow(), expected
        )
    assert spark.read.parquet(str(tmp_path / "audiences/model=busy")).count() == 12


def test_pooling_non_increasing_runs_merges_most_scores_and_preserves_totals():
    scores = np.linspace(0, 1, 200_000)
    labels = (np.random.default_rng(0).random(len(scores)) < scores).astype(int)
    blocks = calibration._pool_non_increasing_runs(
        pd.DataFrame({"score": scores, "n_rows": 1, "n_positive": labels})
    )
    assert len(blocks) < 1_000 and blocks[["n_rows", "n_positive"]].sum().tolist() == [
        len(scores),
        labels.sum(),
    ]
