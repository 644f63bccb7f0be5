"""Alternatives to labelling customers by their last order line, and a leakage audit of that label."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators import habits, labels
from nextbuy.plans.shop import ShopDataset

QUARTER_STARTS = (
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
)


def point_in_time_dataset(
    spark: SparkSession, source: str, cutoffs: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Build point-in-time examples as of each cutoff date, labelled by the next purchase.

    A purchase is visible only once it has been both made and loaded, so late-arriving rows can't leak in.
    """
    shop = ShopDataset(spark, source)
    return labels.build_examples_as_of(
        shop.purchases, shop.products, shop.target_brands, cutoffs
    )


def rolling_purchase_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label every purchase after a customer's first, using only earlier purchases for features."""
    shop = ShopDataset(spark, source)
    return labels.build_rolling_labels(
        shop.purchases, shop.products, shop.target_brands
    )


def next_order_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label customers by their entire last order, so that none of its lines leak into the features."""
    shop = ShopDataset(spark, source)
    return labels.build_last_order_labels(
        shop.purchases, shop.products, shop.target_brands
    )


def label_leakage_audit(spark: SparkSession, source: str) -> DataFrame:
    """Flag repeat customers whose label has a duplicate or same-order line in the history, or needs a tie-break."""
    shop = ShopDataset(spark, source)
    return labels.compute_leakage_flags(
        shop.purchases, shop.products, shop.target_brands
    )


def history_price_features(spark: SparkSession, source: str) -> DataFrame:
    """Build price and tenure features for each repeat customer, excluding the purchase used as the label."""
    shop = ShopDataset(spark, source)
    return habits.build_price_features(shop.purchases, shop.users, shop.products)
