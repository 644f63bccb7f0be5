"""Streaming tables derived from order lines. Customers, products and the model are static."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.models.scoring import customer_scores
from nextbuy.models.trees import resolve_model
from nextbuy.operators.histories import build_bags
from nextbuy.operators.purchases import (
    PURCHASE_ORDER,
    join_products_with_defaults,
    build_extract,
    is_target,
    filter_by_status,
    filter_purchases,
)
from nextbuy.operators.skew import broadcast_if_small
from nextbuy.plans.preparation.extract import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from nextbuy.plans.shop import ShopDataset
from nextbuy.sources.tables import stream_table
from nextbuy.sources.workspace import resolve_output_folder
from nextbuy.streaming.runner import (
    CATCH_UP,
    StreamSettings,
    deduplicate_stream,
    materialize_stream,
)

_LINE_COLUMNS = ("user_id", "product_id", *PURCHASE_ORDER)


def _read_item_stream(shop: ShopDataset, settings: StreamSettings) -> DataFrame:
    return stream_table(
        shop.spark, shop.source, "order_items", settings.files_per_batch
    )


def _read_purchase_stream(shop: ShopDataset, settings: StreamSettings) -> DataFrame:
    """Return the deduplicated purchase stream with product attributes and ``is_target``."""
    deduplicated = deduplicate_stream(
        filter_purchases(_read_item_stream(shop, settings)).select(*_LINE_COLUMNS),
        "item_id",
    )
    return join_products_with_defaults(deduplicated, shop.products).withColumn(
        "is_target", is_target(F.col("brand"), shop.target_brands)
    )


def _filter_users_for_batch(batch_df: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``users`` to those in the micro-batch, so that a small batch never shuffles the full table."""
    return users.join(
        broadcast_if_small(batch_df.select(F.col("user_id").alias("id")).distinct()),
        "id",
        "left_semi",
    )


def stream_purchase_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Append deduplicated, non-cancelled order lines, enriched with customer and product attributes."""
    shop = ShopDataset(spark, source)

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        enriched = build_extract(
            batch_df, _filter_users_for_batch(batch_df, shop.users), shop.products
        )
        return enriched.select(
            "item_id", "user_id", "purchased_at", *PRODUCT_COLUMNS, *CUSTOMER_COLUMNS
        )

    deduplicated = deduplicate_stream(
        filter_by_status(_read_item_stream(shop, pace)).select(*_LINE_COLUMNS),
        "item_id",
    )
    return materialize_stream(
        deduplicated,
        resolve_output_folder(spark, output, "extract-stream"),
        pace,
        finish=enrich_batch,
    )


def stream_customer_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Maintain each customer's purchase counts, latest brand and label, regardless of arrival order."""
    purchases = _read_purchase_stream(ShopDataset(spark, source), pace)
    latest_purchase = F.max(F.struct(*PURCHASE_ORDER, "brand", "is_target"))
    customer_state = purchases.groupBy("user_id").agg(
        F.count("*").alias("n_purchases"),
        F.sum("is_target").alias("n_target"),
        latest_purchase["purchased_at"].alias("last_at"),
        latest_purchase["brand"].alias("last_brand"),
        F.when(F.count("*") > 1, latest_purchase["is_target"]).alias("target"),
    )
    return materialize_stream(
        customer_state,
        resolve_output_folder(spark, output, "customer-state"),
        pace,
        key=("user_id",),
    )


def stream_customer_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamSettings = CATCH_UP,
    model_path: str | None = None,
) -> DataFrame:
    """Rescore customers with the stored model as their purchases arrive.

    Per-customer state is the set of what they purchased. It is bounded by the catalogue size and
    unaffected by duplicate order lines, so no deduplication state is needed.
    """
    shop = ShopDataset(spark, source)
    model = resolve_model(spark, source, model_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return customer_scores(
            batch_df, _filter_users_for_batch(batch_df, shop.users), model
        ).select("user_id", "score")

    customer_bags = build_bags(
        filter_purchases(_read_item_stream(shop, pace)), shop.products
    )
    return materialize_stream(
        customer_bags,
        resolve_output_folder(spark, output, "score-stream"),
        pace,
        ("user_id",),
        score_batch,
    )


def stream_daily_target_share(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Track the target brands' purchase share by day and department; late rows update their day's totals."""
    purchases = _read_purchase_stream(ShopDataset(spark, source), pace)
    daily_share = purchases.groupBy(
        F.col("purchased_at").cast("date").alias("day"), "department"
    ).agg(
        F.count("*").alias("n_purchases"),
        F.sum("is_target").alias("n_target"),
        F.avg("is_target").alias("target_share"),
    )
    return materialize_stream(
        daily_share,
        resolve_output_folder(spark, output, "daily-share"),
        pace,
        key=("day", "department"),
    )
