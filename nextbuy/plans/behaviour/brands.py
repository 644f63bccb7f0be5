"""Jobs that analyse brand-switching behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.operators.habits import get_favourite_brands
from nextbuy.operators.purchases import join_products_with_defaults
from nextbuy.operators.sketches import estimate_distinct_buyers
from nextbuy.operators.transitions import compute_reach_probabilities, count_transitions
from nextbuy.plans.shop import ShopDataset


def brand_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Compute brand transition counts and probabilities between consecutive purchases."""
    shop = ShopDataset(spark, source)
    return count_transitions(shop.purchases, shop.products)


def target_reach_probability(
    spark: SparkSession, source: str, max_horizon: int = 10
) -> DataFrame:
    """Compute the probability that a brand's buyer buys a target brand within 1 to ``max_horizon`` purchases."""
    shop = ShopDataset(spark, source)
    return compute_reach_probabilities(
        shop.purchases, shop.products, shop.target_brands, max_horizon
    )


def favourite_brand_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Predict each repeat customer's last brand as their most frequent prior brand, as a baseline for models."""
    shop = ShopDataset(spark, source)
    return get_favourite_brands(shop.purchases, shop.products, shop.target_brands)


def approx_brand_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each brand's distinct buyers per year and overall, to size the audience for an offer."""
    shop = ShopDataset(spark, source)
    buyers = estimate_distinct_buyers(
        join_products_with_defaults(shop.purchases, shop.products)
    )
    is_target = F.col("brand").isin(shop.target_brands).alias("is_target")
    return buyers.select("brand", "year", is_target, "n_purchases", "approx_buyers")
