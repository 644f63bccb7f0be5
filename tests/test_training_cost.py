"""Tests for training cost: Spark jobs per tree and memory usage per example."""

import gc
import tracemalloc
import uuid
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from nextbuy.config import FEATURES, HISTORY_COLUMNS, SPLITS
from nextbuy.models import boosting, histograms, learning_curve, scoring
from nextbuy.models.boosting import (
    BoostingSettings,
    fit_boosted_trees,
    fit_boosted_trees_per_setting,
    fit_boosted_trees_per_dataset,
)
from nextbuy.models.encodings import Encodings
from nextbuy.models.scoring import lookup_target_rates
from nextbuy.models.trees import Condition, Tree, TreeModel
from nextbuy.plans.training.classifier import (
    train_and_save_model,
    train_with_target_statistics,
)
from nextbuy.plans.training.customers import (
    out_of_time_validation,
    train_and_score_customers,
)
from nextbuy.plans.training.end_to_end import end_to_end_training_run
from nextbuy.plans.training.hand_over import split_train_evaluate_csv
from nextbuy.plans.training.selection import (
    cross_validated_scores,
    tune_boosting_settings,
)
from nextbuy.sources.tables import read_table
from nextbuy.sources.workspace import create_local_dataframe
from nextbuy.streaming.retraining import stream_retrain_and_promote
from tests.shops import to_arrow_table, write_tables
from tests.test_models import plain


@pytest.fixture(scope="module")
def shop_of_many_brands(tmp_path_factory) -> str:
    """Write synthetic data: 2,000 customers with three unique brands each; a third then buy a target brand."""
    customer_targets = {n: int(n % 3 == 0) for n in range(2_000)}
    brand_history = {
        n: ";".join(f"brand {4 * n + position}" for position in range(3))
        for n in customer_targets
    }
    lines = [
        ",".join([*FEATURES, "target"]),
        *(f"F,X,Y,30,{brand_history[n]},D,C,{t}" for n, t in customer_targets.items()),
    ]
    return write_tables(
        tmp_path_factory.mktemp("many brands"),
        examples=[
            {
                "example_id": n,
                "split": SPLITS[max(n % 10 - 7, 0)],
                "brand": brand_history[n],
                "target": target,
            }
            for n, target in customer_targets.items()
        ],
        dataset_csv=[{"line_id": n, "line": line} for n, line in enumerate(lines, 1)],
        users=[{"id": n} for n in customer_targets],
        products=[
            {"id": n, "brand": f"brand {n}"}
            for n in range(-1, 4 * len(customer_targets))
        ],
        target_brands=[{"brand": "brand -1"}],
        order_items=[
            {
                "id": n,
                "order_id": n,
                "user_id": n // 4,
                "product_id": -1 if n % 4 == 3 and customer_targets[n // 4] else n,
            }
            | {
                "status": "Shipped",
                "created_at": datetime(2024, 1, 1 + n % 4),
                "loaded_at": datetime(2024, 2, 1),
            }
            for n in range(4 * len(customer_targets))
        ],
    )


def count_spark_jobs_per_round(spark, job, source: str) -> float:
    def count_jobs(rounds: int) -> int:
        context = spark.sparkContext
        job_group_id = uuid.uuid4().hex
        context.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            job(spark, source, settings=BoostingSettings(rounds=rounds, depth=3))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(job_group_id))

    return (count_jobs(9) - count_jobs(1)) / 8


def test_all_folds_share_one_spark_job_per_tree_level(spark, small_shop):
    assert count_spark_jobs_per_round(spark, cross_validated_scores, small_shop) < 2 * 3


def test_fitting_datasets_jointly_matches_fitting_separately(spark, awkward_shop):
    examples_df = read_table(spark, awkward_shop, "examples")
    settings = BoostingSettings(rounds=5)
    datasets = [
        examples_df.filter("example_id % 4 = 0"),
        examples_df.filter("example_id % 4 != 0"),
    ]
    assert list(map(plain, fit_boosted_trees_per_dataset(datasets, settings))) == [
        plain(fit_boosted_trees(train_df, settings)) for train_df in datasets
    ]


def test_model_is_independent_of_partitioning_block_size_and_checkpointing(
    spark, awkward_shop, monkeypatch
):
    examples_df = read_table(spark, awkward_shop, "examples")
    settings = BoostingSettings(rounds=4)
    expected = plain(fit_boosted_trees(examples_df, settings))
    size_overrides = {
        "_ROWS_WORTH_A_TASK": 50,
        "_BLOCK_ROWS": 16,
        "_BYTES_BINNED_AT_ONCE": 1,
        "_MOST_BYTES_TO_COLLECT": 1,
    }
    for name, value in (
        size_overrides | {"_PASSES_PER_UPDATE": 2, "_PASSES_PER_CHECKPOINT": 4}
    ).items():
        monkeypatch.setattr(histograms, name, value)
    assert plain(fit_boosted_trees(examples_df, settings)) == expected


def test_fits_examples_without_tokens(spark, tmp_path):
    empty_history = {"brand": "", "department": ";", "category": ""}
    examples = [
        {"example_id": n, "age": float(n), "target": int(n > 5), **empty_history}
        for n in range(10)
    ]
    examples_df = read_table(
        spark, write_tables(tmp_path, examples=examples), "examples"
    )
    (tree,) = fit_boosted_trees(examples_df, BoostingSettings(rounds=1)).trees
    assert tree.conditions == (("age", None, 5.5),) and tree.leaves == pytest.approx(
        [-2, 2]
    )


def test_all_trials_share_one_spark_job_per_level_of_the_deepest_tree(
    spark, small_shop
):
    assert count_spark_jobs_per_round(spark, tune_boosting_settings, small_shop) < 2 * 6


def test_fitting_trials_jointly_matches_fitting_separately(spark, small_shop):
    examples_df = read_table(spark, small_shop, "examples")
    trials = [
        BoostingSettings(rounds=3, depth=2),
        BoostingSettings(rounds=4, depth=5, learning_rate=0.3),
    ]
    assert list(map(plain, fit_boosted_trees_per_setting(examples_df, trials))) == [
        plain(fit_boosted_trees(examples_df, trial)) for trial in trials
    ]


@pytest.mark.parametrize(
    "job",
    [
        cross_validated_scores,
        train_and_score_customers,
        train_and_save_model,
        stream_retrain_and_promote,
        end_to_end_training_run,
        train_with_target_statistics,
        out_of_time_validation,
        split_train_evaluate_csv,
    ],
)
def test_token_features_are_cached_in_sparse_format(spark, shop_of_many_brands, job):
    def get_cached_bytes_by_rdd() -> dict[int, int]:
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    initial_cache_sizes = get_cached_bytes_by_rdd()
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, shop_of_many_brands, settings=BoostingSettings(rounds=3)
        )
        while wait([future], timeout=0.05).not_done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for rdd_id, size in get_cached_bytes_by_rdd().items()
                    if rdd_id not in initial_cache_sizes
                ),
            )
        future.result()
    # A dense matrix with one byte per (example, token) pair would exceed 7 MB.
    assert 0 < peak_bytes < 2_000_000


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record the nodes requested in each histogram pass over the examples."""
    requested_nodes = []
    original_histograms = histograms.BinnedExamples.histograms

    def histograms_spy(examples, nodes):
        requested_nodes.append(dict(nodes))
        return original_histograms(examples, nodes)

    monkeypatch.setattr(histograms.BinnedExamples, "histograms", histograms_spy)
    return requested_nodes


def test_speculative_root_split_reduces_passes_without_changing_trees(
    spark, small_shop, passes, monkeypatch
):
    examples_df = read_table(spark, small_shop, "examples")
    trials = [
        BoostingSettings(rounds=10, depth=2),
        BoostingSettings(rounds=10, learning_rate=0.03),
    ]
    speculative_models = list(
        map(plain, fit_boosted_trees_per_setting(examples_df, trials))
    )
    assert len(passes) <= 25
    monkeypatch.setattr(boosting, "_GUESSES", 0)
    assert (
        list(map(plain, fit_boosted_trees_per_setting(examples_df, trials)))
        == speculative_models
    )


def test_node_histogram_does_not_allocate_for_tokens_of_rows_outside_node():
    n_rows = 2_000
    tokens = [f"token {n}" for n in range(100)]
    numeric_columns = dict.fromkeys(
        histograms.NUMERIC_FEATURES, np.arange(n_rows, dtype=float)
    )
    rows = pa.table(
        numeric_columns | dict.fromkeys(HISTORY_COLUMNS, [";".join(tokens)] * n_rows)
    )
    vocabulary = pa.Table.from_pylist(
        [
            {"feature": name, "token": token}
            for name in HISTORY_COLUMNS
            for token in tokens
        ]
    )
    block = histograms._build_block(
        rows, 1, [np.array([4.5])] * len(numeric_columns), vocabulary, [0]
    )
    five_row_node = ((0, False),)
    n_cells = histograms.FIRST_TOKEN_CELL + len(vocabulary)
    gc.freeze()
    tracemalloc.start()
    try:
        (sums,) = histograms._compute_partition_histograms(
            {0: [five_row_node]}, [[]], n_cells, 0.25, [block]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.unfreeze()
    counts, residuals = sums[0][:, 1, 0, histograms.FIRST_TOKEN_CELL :]
    assert set(counts) == {5} and set(residuals) == {10}
    assert peak_bytes < n_rows * len(vocabulary)


def test_histogram_pass_leaves_few_objects_for_gc_to_scan():
    try:
        list(
            histograms._compute_partition_histograms(
                {0: [()]}, [[]], histograms.FIRST_TOKEN_CELL, 1.0, []
            )
        )
        n_objects = len(gc.get_objects())
    finally:
        gc.unfreeze()
    assert n_objects < 1_000


@pytest.mark.parametrize(
    "job",
    [
        train_and_score_customers,
        train_and_save_model,
        stream_retrain_and_promote,
        end_to_end_training_run,
        train_with_target_statistics,
        out_of_time_validation,
        split_train_evaluate_csv,
    ],
)
def test_training_takes_fewer_passes_than_total_tree_levels(
    spark, small_shop, passes, job
):
    job(spark, small_shop, settings=BoostingSettings(rounds=6, depth=2))
    assert 6 <= len(passes) < 6 * 2


@pytest.mark.parametrize("node", [(), ((0, True),)], ids=["root", "child"])
def test_histogram_pass_does_not_allocate_buffer_for_all_token_occurrences(node):
    n_rows = 4_000
    tokens = [f"token {n}" for n in range(100)]
    numeric_columns = dict.fromkeys(histograms.NUMERIC_FEATURES, np.ones(n_rows))
    rows = pa.table(
        numeric_columns | dict.fromkeys(HISTORY_COLUMNS, [";".join(tokens)] * n_rows)
    )
    vocabulary = pa.Table.from_pylist(
        [
            {"feature": name, "token": token}
            for name in HISTORY_COLUMNS
            for token in tokens
        ]
    )
    block = histograms._build_block(
        rows, 1, [np.array([0.5])] * len(numeric_columns), vocabulary, [0]
    )
    tracemalloc.start()
    try:
        sums = histograms._compute_block_histograms(
            block, [node], block.holds, block.margins[0].__getitem__, 0.25
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    counts, residuals = sums[:, 0, histograms.FIRST_TOKEN_CELL :]
    assert counts.tolist() == [n_rows] * len(vocabulary) and set(residuals) == {
        2 * n_rows
    }
    assert peak_bytes < 4 * n_rows * len(vocabulary)


@pytest.mark.parametrize(
    "job",
    [
        train_and_save_model,
        out_of_time_validation,
        split_train_evaluate_csv,
    ],
)
def test_histogram_passes_read_from_deserialized_cache(
    spark, small_shop, monkeypatch, job
):
    storage_levels = []
    original_histograms = histograms.BinnedExamples.histograms

    def histograms_spy(examples, nodes):
        sums = original_histograms(examples, nodes)
        storage_levels.append(examples._blocks.getStorageLevel())
        return sums

    monkeypatch.setattr(histograms.BinnedExamples, "histograms", histograms_spy)
    job(spark, small_shop, settings=BoostingSettings(rounds=1))
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )


def test_speculative_second_level_split_allows_single_pass_trees(
    spark, medium_shop, passes, monkeypatch
):
    examples_df = read_table(spark, medium_shop, "examples")
    settings = BoostingSettings(rounds=12, learning_rate=0.01)
    speculative_model = plain(fit_boosted_trees(examples_df, settings))
    assert len(passes) < 2 * settings.rounds
    monkeypatch.setattr(boosting, "_GUESSES", 0)
    assert plain(fit_boosted_trees(examples_df, settings)) == speculative_model


def test_partition_losses_are_aggregated_per_tree_and_split_across_batches():
    leaves = [np.array([-0.3, 800.0]), np.array([0.1, -0.2])]
    model = TreeModel(
        tuple(
            Tree(n, (Condition("age", border=4.5),), values)
            for n, values in enumerate(leaves)
        )
    )
    examples = [
        {"split": SPLITS[n % 2], "age": float(n), "target": int(n % 3 == 0)}
        for n in range(10)
    ]
    table = to_arrow_table("examples", examples).append_column(
        "weight", pa.array(np.arange(1.0, 11))
    )
    loss_sums = pa.Table.from_batches(
        learning_curve._compute_partition_losses(model, table.to_batches(3))
    ).to_pylist()

    assert sorted((row["tree_no"], row["split"]) for row in loss_sums) == [
        (n, s) for n in (0, 1) for s in SPLITS[:2]
    ]
    for row in loss_sums:
        ages = np.arange(SPLITS.index(row["split"]), 10, 2)
        margins = sum(leaves[: row["tree_no"] + 1])[(ages > 4.5).astype(int)]
        losses = np.logaddexp(0, np.where(ages % 3 == 0, -margins, margins))
        assert (row["loss"], row["weight"]) == pytest.approx(
            ((ages + 1) @ losses, sum(ages + 1)), rel=1e-12
        )


def test_target_rate_lookup_does_not_require_history_columns(spark):
    rate_rows = [("gender", "F", 0.1), ("country", "F", 0.2), ("city", "NA", 0.3)]
    rates = pa.table(dict(zip(("feature", "token", "rate"), zip(*rate_rows))))
    model = TreeModel((), Encodings(0.5, rates, rates.select(["feature", "token"])[:0]))
    rows = [("F", "F", None), ("f", None, "NA"), (None, "F", "F")]
    profiles_df = create_local_dataframe(
        spark, rows, "gender string, country string, city string"
    )
    actual = [
        tuple(row[0])
        for row in profiles_df.select(lookup_target_rates(model)).collect()
    ]
    assert actual == [(0.1, 0.2, 0.3), (0.5, 0.5, 0.3), (0.5, 0.2, 0.5)]


def test_out_of_time_validation_trains_on_all_customers_and_scores_only_returning_ones(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: 40 customers buy twice before the cutoff; four of them and one new customer buy after it.
    purchases = [(user_id, month) for user_id in range(40) for month in (1, 2)] + [
        (user_id, 8) for user_id in (0, 1, 2, 3, 99)
    ]
    source = write_tables(
        tmp_path,
        users=[{"id": user_id, "age": 20 + 30 * (user_id % 2)} for user_id in range(40)]
        + [{"id": 2, "age": 50}],
        products=[{"id": n, "brand": f"brand {n}"} for n in (0, 1)],
        target_brands=[{"brand": "brand 1"}],
        order_items=[
            {
                "id": n,
                "user_id": user_id,
                "product_id": user_id % 2,
                "status": "Shipped",
            }
            | dict.fromkeys(("created_at", "loaded_at"), datetime(2024, month, 1))
            for n, (user_id, month) in enumerate(purchases)
        ],
    )
    train_row_counts = []
    scored_user_ids = []
    original_encode = boosting._encode
    original_with_scores = scoring.with_scores

    def encode_spy(train, seed):
        train_row_counts.append(train.count())
        return original_encode(train, seed)

    def with_scores_spy(profiles, model):
        scored_user_ids.extend(row.user_id for row in profiles.collect())
        return original_with_scores(profiles, model)

    monkeypatch.setattr(boosting, "_encode", encode_spy)
    monkeypatch.setattr(scoring, "with_scores", with_scores_spy)
    rows = sorted(
        out_of_time_validation(
            spark, source, settings=BoostingSettings(rounds=2)
        ).collect()
    )
    assert [(row.user_id, row.target) for row in rows] == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    assert train_row_counts == [32] and sorted(scored_user_ids) == [0, 1, 2, 2, 3]
