"""Standalone jobs for each transformation step from order lines to purchase histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import EXCLUDED_STATUS, HISTORY_COLUMNS, PROFILE_COLUMNS
from nextbuy.operators import purchases
from nextbuy.operators.histories import build_sequence_segments, build_sequences
from nextbuy.operators.labels import get_last_purchases
from nextbuy.plans.shop import ShopDataset
from nextbuy.sources.outputs import publish_metrics
from nextbuy.sources.workspace import resolve_output_folder

PRODUCT_COLUMNS = ("brand", "category", "department", "retail_price")
CUSTOMER_COLUMNS = ("gender", "age", "country", "city")


def purchase_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    excluded_status: str = EXCLUDED_STATUS,
) -> DataFrame:
    """Return all non-cancelled order lines, joined with their customer and product attributes.

    Lines with unmatched or null join keys are kept, and duplicate ``users`` rows fan out the matching
    lines. The row count is written to ``report.json``.
    """
    shop = ShopDataset(spark, source, excluded_status)
    folder = resolve_output_folder(spark, output, "extract")
    publish_metrics(
        spark,
        {"extracted_rows": purchases.extract_size(shop.lines, shop.users)},
        f"{folder}/report.json",
    )
    return purchases.build_extract(shop.lines, shop.users, shop.products).select(
        "user_id",
        *PRODUCT_COLUMNS,
        "gender",
        "age",
        "user_created_at",
        "country",
        "city",
        "purchased_at",
    )


def extract_preview(spark: SparkSession, source: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows of the extract in a deterministic order."""
    shop = ShopDataset(spark, source)
    preview = purchases.get_first_extract_rows(
        shop.lines, shop.users, shop.products, n_rows
    )
    return preview.select(
        "position",
        "item_id",
        "user_id",
        "purchased_at",
        *PRODUCT_COLUMNS,
        *CUSTOMER_COLUMNS,
    )


def purchase_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each customer's timestamped rows in the extract. This count identifies repeat customers."""
    shop = ShopDataset(spark, source)
    return purchases.count_purchases(shop.lines, shop.users)


def recurrent_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Return the extract for repeat customers, with purchase counts added and missing strings filled."""
    shop = ShopDataset(spark, source)
    lines = purchases.get_repeat_customer_lines(shop.lines, shop.users, shop.products)
    return lines.select(
        "item_id",
        "user_id",
        "n_purchases",
        "purchased_at",
        *PROFILE_COLUMNS,
        *HISTORY_COLUMNS,
        "retail_price",
    )


def purchase_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Build the full brand, department and category sequences for each customer with purchases, oldest first."""
    shop = ShopDataset(spark, source)
    return build_sequences(shop.purchases, shop.products)


def purchase_sequence_segments(
    spark: SparkSession, source: str, length: int = 100
) -> DataFrame:
    """Build the full sequences in numbered segments of ``length`` purchases to support accounts of any size."""
    shop = ShopDataset(spark, source)
    return build_sequence_segments(shop.purchases, shop.products, length)


def last_purchase_label(
    spark: SparkSession, source: str, target_brands: Sequence[str] | None = None
) -> DataFrame:
    """Return each repeat customer's last purchase, labelled by whether its brand is a target brand."""
    shop = ShopDataset(spark, source, chosen_brands=target_brands)
    return get_last_purchases(shop.purchases, shop.products, shop.target_brands)
