"""Jobs that train on raw order lines and produce per-customer predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import EXAMPLE_KEY
from nextbuy.models import next_brand
from nextbuy.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from nextbuy.models.scoring import get_max_profile_scores
from nextbuy.models.training import train
from nextbuy.models.trees import TreeModel
from nextbuy.operators.histories import (
    build_bags_with_last_purchase,
    extract_label_from_history,
)
from nextbuy.operators.labels import build_first_purchase_targets
from nextbuy.operators.metrics import compute_overall_auc
from nextbuy.operators.splitting import stratified_split
from nextbuy.plans.shop import ShopDataset
from nextbuy.sources.outputs import publish_table, publish_metrics
from nextbuy.sources.workspace import (
    materialize,
    resolve_output_folder,
    releasing_intermediates,
)

HOLDOUT_START_DATE = date(2024, 7, 1)


def train_and_score_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train on repeat customers, then score every customer with purchases using their full history.

    The score is the probability that their next purchase is of a target brand. Writes the ``model``
    with its training log and settings, and the ``scores`` table.
    """
    folder = resolve_output_folder(spark, output, "customer-scores")
    shop = ShopDataset(spark, source)
    with releasing_intermediates():
        customers = materialize(
            build_bags_with_last_purchase(shop.purchases, shop.users, shop.products),
            "customers",
        )
        scores = get_max_profile_scores(
            customers,
            _train_customer_model(shop, customers, settings, folder),
            "n_purchases",
        )
        return publish_table(scores.drop("margin"), f"{folder}/scores")


def out_of_time_validation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    cutoff: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train and score on purchases before ``cutoff``, then evaluate on each customer's first purchase on or after it."""
    folder = resolve_output_folder(spark, output, "out-of-time")
    shop = ShopDataset(spark, source)
    is_before_cutoff = F.col("purchased_at") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    holdout_labels = build_first_purchase_targets(
        shop.purchases.filter(~is_before_cutoff), shop.products, shop.target_brands
    )
    with releasing_intermediates():
        histories = build_bags_with_last_purchase(
            shop.purchases.filter(is_before_cutoff), shop.users, shop.products
        )
        # Both sides are still partitioned by customer, so joining the holdout labels here avoids a shuffle.
        customers = materialize(
            histories.join(holdout_labels, "user_id", "left"), "customers"
        )
        model = _train_customer_model(shop, customers.drop("target"), settings, folder)
        scores = get_max_profile_scores(
            customers.filter(F.isnotnull("target")), model, "target"
        )
        holdout_scores = publish_table(scores.drop("margin"), f"{folder}/scores")
    publish_metrics(
        spark,
        {"future_roc_auc": compute_overall_auc(holdout_scores)},
        f"{folder}/report.json",
    )
    return holdout_scores


def _train_customer_model(
    shop: ShopDataset, customers: DataFrame, settings: BoostingSettings, folder: str
) -> TreeModel:
    examples = extract_label_from_history(customers, shop.target_brands)
    split = stratified_split(examples, EXAMPLE_KEY, settings.seed, with_test=False)
    training_result = train(materialize(split.examples, "examples"), settings)
    training_result.save(shop.spark, folder)
    return training_result.model


def next_brand_model(
    spark: SparkSession, source: str, output: str | None = None, n_brands: int = 3
) -> DataFrame:
    """Rank the brands each repeat customer is likely to buy next, and compare them with their held-out last purchase.

    Writes the ``model``, the ``recommendations``, and ``report.json`` with the hit rate: the share of
    customers whose actual brand is among their recommendations.
    """
    folder = resolve_output_folder(spark, output, "next-brand")
    shop = ShopDataset(spark, source)
    with releasing_intermediates():
        training_lines = materialize(
            next_brand.build_training_lines(shop.purchases, shop.products),
            "learning-lines",
        )
        model = next_brand.fit_brand_model(training_lines).save(f"{folder}/model")
        recommendations = publish_table(
            next_brand.recommend(training_lines, model, n_brands),
            f"{folder}/recommendations",
        )
    n_customers = F.count_if(F.col("position") == 1)
    hit_rate = F.try_divide(
        F.count_if(F.col("brand") == F.col("actual_brand")), n_customers
    )
    metrics_row = recommendations.agg(
        n_customers.alias("customers"), hit_rate.alias("hit_rate")
    ).first()
    publish_metrics(spark, metrics_row.asDict(), f"{folder}/report.json")
    return recommendations
