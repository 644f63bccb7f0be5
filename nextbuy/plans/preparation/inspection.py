"""Profiling and data quality checks for the source tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.operators.quality import compute_funnel, run_quality_checks
from nextbuy.plans.shop import ShopDataset
from nextbuy.session import run_concurrently
from nextbuy.sources.tables import SCHEMAS, has_table, read_raw_table, read_table


def table_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List the shop tables that exist in ``source``, with their actual columns and row counts."""
    existing_tables = [table for table in SCHEMAS if has_table(spark, source, table)]
    if not existing_tables:
        raise FileNotFoundError(f"{source} holds none of the shop's tables")
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [
                partial(_describe_table, spark, source, table)
                for table in existing_tables
            ],
        ),
    )


def _describe_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    df = read_raw_table(spark, source, table)
    return df.agg(
        F.lit(table).alias("table_name"),
        F.lit(df.columns).alias("column_names"),
        F.count("*").alias("n_rows"),
    )


def source_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Count null and unmatched keys, duplicates, late-arriving rows, and delimiters inside product values."""
    shop = ShopDataset(spark, source)
    return run_quality_checks(
        shop.items,
        shop.users,
        shop.products,
        read_table(spark, source, "target_brands"),
    )


def dataset_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows and customers remaining after each stage from raw order lines to examples."""
    shop = ShopDataset(spark, source)
    return compute_funnel(shop.items, shop.users)
