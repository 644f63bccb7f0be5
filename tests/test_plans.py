"""Test the physical plan properties needed to scale to large tables."""

import re
from collections import Counter

import pytest

from nextbuy.operators.changes import get_score_upserts, get_two_latest_scores
from nextbuy.operators.features import compute_ordered_target_rates
from nextbuy.operators.histories import build_bags_with_last_purchase, labelled_examples
from nextbuy.operators.purchases import order_purchases_by_customer
from nextbuy.operators.ranking import current_scores, get_top_customers
from nextbuy.operators.skew import (
    MIN_SLICE_ROWS,
    get_shuffle_parallelism,
    repartition_for_parallelism,
)
from nextbuy.operators.splitting import stratified_split
from nextbuy.plans.behaviour.labels import (
    next_order_labels,
    point_in_time_dataset,
    rolling_purchase_labels,
)
from nextbuy.plans.evaluation.audiences import score_outcome_backtest
from nextbuy.plans.evaluation.score_quality import roc_auc_by_model
from nextbuy.plans.preparation.extract import (
    last_purchase_label,
    purchase_extract,
    purchase_sequences,
)
from nextbuy.plans.scoring.stored_model import (
    saved_model_predictions,
    score_attributions,
)
from nextbuy.plans.shop import ShopDataset
from nextbuy.sources.csv_files import get_split_paths, write_splits
from nextbuy.sources.tables import read_table
from nextbuy.sources.workspace import materialize
from tests.shops import session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\n.*\nArguments: (\w+(?:\(.*?\))?)", plan)


def test_dataset_prunes_columns_pushes_down_filters_and_avoids_python_udfs(
    spark, small_shop, plan_of
):
    shop = ShopDataset(spark, small_shop)
    plan = plan_of(
        labelled_examples(shop.purchases, shop.users, shop.products, shop.target_brands)
    )
    assert "Not(EqualTo(status,Cancelled))" in plan
    assert not re.search(
        "order_id|loaded_at|retail_price|Python|Arrow|rangepartitioning", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        purchase_sequences,
        last_purchase_label,
        rolling_purchase_labels,
        point_in_time_dataset,
        score_outcome_backtest,
    ],
)
def test_per_customer_jobs_shuffle_once(spark, small_shop, plan_of, job):
    assert find_shuffles(plan_of(job(spark, small_shop))) == [
        "hashpartitioning(user_id, 8)"
    ]


def test_order_labels_sort_and_shuffle_once_without_brand_column(
    spark, small_shop, plan_of
):
    plan = plan_of(next_order_labels(spark, small_shop))
    assert (
        find_shuffles(plan)
        == [f"hashpartitioning(user_id, {get_shuffle_parallelism(spark)})"]
        and plan.count(") Sort\n") == 1
    )
    assert (
        ") Exchange\nInput [4]: [order_id, user_id, product_id, purchased_at]" in plan
    )


def test_only_skewed_customers_shuffle_by_order_and_labels_are_unchanged(
    spark, small_shop, plan_of
):
    baseline_df = next_order_labels(spark, small_shop)
    order_shuffle = "hashpartitioning(user_id, order_id, 8)"
    with session_settings(spark, {MIN_SLICE_ROWS[0]: "8"}):
        skewed_df = next_order_labels(spark, small_shop)
    assert order_shuffle in find_shuffles(
        plan_of(skewed_df)
    ) and order_shuffle not in find_shuffles(plan_of(baseline_df))
    assert sorted(skewed_df.collect()) == sorted(baseline_df.collect())


def test_bags_are_not_shuffled_by_product_without_skew(spark, small_shop, plan_of):
    shop = ShopDataset(spark, small_shop)
    plan = plan_of(
        build_bags_with_last_purchase(shop.purchases, shop.users, shop.products)
    )
    assert [
        shuffle
        for shuffle in find_shuffles(plan)
        if re.search("known_id|product_id", shuffle)
    ] == []


def test_skewed_customers_are_preaggregated_and_bags_are_unchanged(
    spark, small_shop, plan_of
):
    shop = ShopDataset(spark, small_shop)
    baseline_df = build_bags_with_last_purchase(
        shop.purchases, shop.users, shop.products
    )
    with session_settings(spark, {MIN_SLICE_ROWS[0]: "8"}):
        skewed_df = build_bags_with_last_purchase(
            shop.purchases, shop.users, shop.products
        )
    assert "hashpartitioning(user_id, product_id, 8)" in find_shuffles(
        plan_of(skewed_df)
    )
    assert Counter(skewed_df.collect()) == Counter(baseline_df.collect())


def test_target_rates_are_partitioned_by_join_key(spark, small_shop, plan_of):
    plan = plan_of(
        compute_ordered_target_rates(read_table(spark, small_shop, "examples"))
    )
    assert "hashpartitioning(example_id, 8)" in find_shuffles(plan)


@pytest.mark.parametrize("job", [saved_model_predictions, score_attributions])
def test_scoring_is_single_narrow_arrow_transformation(spark, small_shop, plan_of, job):
    plan = plan_of(job(spark, small_shop))
    assert not find_shuffles(plan) and plan.count("apply_model(") == 1


def test_stratified_split_does_not_shuffle(spark, small_shop, plan_of):
    examples_df = read_table(spark, small_shop, "examples")
    assert not find_shuffles(
        plan_of(stratified_split(examples_df, ["example_id"]).examples)
    )


def test_stratified_split_hashes_each_example_once(spark, small_shop, plan_of):
    examples_df = read_table(spark, small_shop, "examples")
    assert (
        plan_of(stratified_split(examples_df, ["example_id"]).examples).count("md5(")
        == 1
    )


def test_audience_limit_is_applied_before_shuffle(spark, small_shop, plan_of):
    plan = plan_of(
        get_top_customers(
            current_scores(read_table(spark, small_shop, "score_log")), 500
        )
    )
    assert re.search(r"row_number\(\), 500, Partial", plan)


def test_skewed_keys_are_shuffled_by_slice_or_salt(
    spark, awkward_shop, as_if_large, plan_of
):
    assert "hashpartitioning(model_name, _slice, 8)" in find_shuffles(
        plan_of(roc_auc_by_model(spark, awkward_shop))
    )
    assert "hashpartitioning(user_id, _slice, 8)" in find_shuffles(
        plan_of(rolling_purchase_labels(spark, awkward_shop))
    )
    assert "Left keys [2]: [user_id, _salt]" in plan_of(
        purchase_extract(spark, awkward_shop)
    )


def track_evaluations(spark, df):
    """Return an instrumented DataFrame with the same rows and a function reporting its evaluation count."""
    n_rows = df.count()
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: n_read.value / n_rows


def test_skewed_histories_scan_once_after_sampling(spark, small_shop, as_if_large):
    shop = ShopDataset(spark, small_shop)
    assert order_purchases_by_customer(shop.purchases).has_heavy_groups
    purchases_df, get_scan_count = track_evaluations(spark, shop.purchases)
    labelled_examples(
        purchases_df, shop.users, shop.products, shop.target_brands
    ).collect()
    assert get_scan_count() == 2


def test_three_splits_are_written_in_one_scan(spark, small_shop, tmp_path):
    examples_df, get_scan_count = track_evaluations(
        spark, read_table(spark, small_shop, "examples")
    )
    write_splits(examples_df, get_split_paths(str(tmp_path)))
    assert get_scan_count() == 1 and {path.name for path in tmp_path.iterdir()} == {
        "train",
        "validation",
        "test",
    }


def test_repartitioning_small_table_does_not_trigger_scan(spark, medium_shop):
    items_df, get_scan_count = track_evaluations(
        spark, read_table(spark, medium_shop, "order_items")
    )
    assert (
        repartition_for_parallelism(items_df) is not items_df and get_scan_count() == 0
    )


def test_stored_scores_are_filtered_to_batch_with_broadcast_semi_join(
    spark, small_shop, plan_of
):
    log_df = read_table(spark, small_shop, "score_log")
    plan = plan_of(
        get_score_upserts(
            materialize(get_two_latest_scores(log_df), "stored"),
            log_df.filter("score_id < 50"),
        )
    )
    assert "BroadcastHashJoin LeftSemi" in plan
