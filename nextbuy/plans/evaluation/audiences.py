"""Customer-level jobs on logged scores: audience selection, model agreement and backtesting."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.functions.text import safe_folder_name
from nextbuy.operators import ranking
from nextbuy.operators.backtest import join_next_purchase
from nextbuy.plans.shop import ShopDataset
from nextbuy.sources.outputs import publish_table
from nextbuy.sources.tables import read_table
from nextbuy.sources.workspace import resolve_output_folder


def offer_audience(
    spark: SparkSession, source: str, output: str | None = None, size: int = 500
) -> DataFrame:
    """Write each model's top ``size`` customers by latest score to ``audiences``, partitioned by model."""
    top_customers = ranking.get_top_customers(
        ranking.current_scores(read_table(spark, source, "score_log")), size
    )
    audiences = top_customers.select(
        "model_name", "position", "user_id", "score", "scored_at"
    )
    audiences = audiences.withColumn("model", safe_folder_name(audiences["model_name"]))
    output_path = f"{resolve_output_folder(spark, output, 'audiences')}/audiences"
    return publish_table(audiences, output_path, partition_by="model").drop("model")


def model_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compare each model pair's latest scores on shared customers, as a check before replacing a model."""
    return ranking.compute_model_agreement(
        ranking.current_scores(read_table(spark, source, "score_log"))
    )


def score_outcome_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Join each logged score to the customer's next purchase to evaluate it against the actual outcome."""
    shop = ShopDataset(spark, source)
    score_log = read_table(spark, source, "score_log")
    return join_next_purchase(
        score_log, shop.purchases, shop.products, shop.target_brands
    )
