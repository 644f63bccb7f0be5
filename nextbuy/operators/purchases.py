"""Filter order lines and enrich them with customer and product attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.config import (
    CATEGORICAL_COLUMNS,
    EXCLUDED_STATUS,
    HISTORY_COLUMNS,
    MISSING,
    PROFILE_COLUMNS,
    TEXT_FEATURES,
)
from nextbuy.functions.numeric import total
from nextbuy.functions.text import fill_missing
from nextbuy.operators.ordered import SLICE, OrderedGroups
from nextbuy.operators.skew import broadcast_if_small, many_to_many_join
from nextbuy.sources.workspace import materialize

# Lines in the same order often share a timestamp, so item_id is the tie-breaker.
PURCHASE_ORDER = ("purchased_at", "item_id")


def filter_by_status(
    items: DataFrame, excluded_status: str = EXCLUDED_STATUS
) -> DataFrame:
    """Drop order lines whose status is ``excluded_status`` or null."""
    filtered = items.filter(F.col("status") != excluded_status).drop("status")
    return filtered.withColumnsRenamed({"id": "item_id", "created_at": "purchased_at"})


def filter_purchases(
    items: DataFrame, excluded_status: str = EXCLUDED_STATUS
) -> DataFrame:
    """Filter by status and drop lines with a null customer or timestamp. Duplicates are preserved."""
    return filter_by_status(items, excluded_status).filter(
        F.isnotnull("user_id") & F.isnotnull("purchased_at")
    )


def order_purchases_by_customer(purchases: DataFrame) -> OrderedGroups:
    """Group purchases by customer in chronological order."""
    return OrderedGroups(purchases, ["user_id"], PURCHASE_ORDER)


def is_target(brand: Column, target_brands: Sequence[str]) -> Column:
    """Return 1 if the brand exactly matches a target brand, else 0."""
    return brand.isin(list(target_brands)).cast("int")


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join the product columns, leaving nulls for unknown products."""
    return lines.join(
        broadcast_if_small(products.withColumnRenamed("id", "product_id")),
        "product_id",
        "left",
    )


def join_products_with_defaults(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join the product columns, filling a missing brand, department or category with ``NA``."""
    return join_products(lines, products).fillna(MISSING, list(HISTORY_COLUMNS))


def prepare_ordered_lines(
    purchases: DataFrame, products: DataFrame, *extra_cols: str
) -> tuple[OrderedGroups, DataFrame]:
    """Return the ordered customer groups and the lines with ``COPIES`` and product columns, ready for ``annotate``."""
    lines = purchases.select("user_id", "product_id", *PURCHASE_ORDER, *extra_cols)
    groups = order_purchases_by_customer(lines)
    return groups, groups.with_slice(
        join_products_with_defaults(groups.fold_copies(lines), products)
    )


def join_users(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Left join the customer columns, producing one row per matching ``users`` row, or nulls if unmatched."""
    return many_to_many_join(lines, _rename_user_columns(users), ["user_id"], "left")


def _rename_user_columns(users: DataFrame) -> DataFrame:
    return users.withColumnsRenamed({"id": "user_id", "created_at": "user_created_at"})


def build_extract(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich lines with all customer and product attributes. Product text is joined after the shuffle."""
    return join_products(
        join_users(lines.select("user_id", "product_id", *PURCHASE_ORDER), users),
        products,
    )


def count_rows_per_user(users: DataFrame) -> DataFrame:
    """Count the ``users`` rows per id as ``user_rows``, the join fan-out for that customer's lines."""
    return users.groupBy(F.col("id").alias("user_id")).agg(
        F.count("*").alias("user_rows")
    )


def extract_size(lines: DataFrame, users: DataFrame) -> int:
    """Compute the extract's row count from per-customer counts, without running the full join."""
    duplicate_ids = count_rows_per_user(users).filter(F.col("user_rows") > 1)
    counts = (
        lines.groupBy("user_id")
        .count()
        .join(duplicate_ids, "user_id", "left")
        .fillna(1, ["user_rows"])
    )
    return counts.agg(total(F.col("count") * F.col("user_rows"))).first()[0]


def get_first_extract_rows(
    lines: DataFrame, users: DataFrame, products: DataFrame, n_rows: int
) -> DataFrame:
    """Return the extract's first ``n_rows`` rows by timestamp, item id and profile, numbered by ``position``.

    Every line produces at least one row, so only the first ``n_rows`` lines need to be joined.
    """
    order_cols = [
        F.asc_nulls_last(name) for name in (*PURCHASE_ORDER, *PROFILE_COLUMNS)
    ]
    first_lines = (
        lines.select("user_id", "product_id", *PURCHASE_ORDER)
        .orderBy(*order_cols[:2])
        .limit(n_rows)
    )
    matched_users = _rename_user_columns(users).join(
        F.broadcast(first_lines.select("user_id")), "user_id", "left_semi"
    )
    first_rows = (
        join_products(first_lines.join(matched_users, "user_id", "left"), products)
        .orderBy(*order_cols)
        .limit(n_rows)
    )
    return first_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_cols))
    )


def count_purchases(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Compute ``n_purchases``, each customer's number of extract rows with a non-null timestamp."""
    line_counts = (
        lines.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.count("purchased_at").alias("n_dated"))
    )
    counts = line_counts.join(count_rows_per_user(users), "user_id", "left").fillna(
        1, ["user_rows"]
    )
    return counts.select(
        "user_id", (F.col("n_dated") * F.col("user_rows")).alias("n_purchases")
    )


def get_repeat_customer_lines(
    lines: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the extract for customers with multiple purchases, adding ``n_purchases`` and filling missing text."""
    repeat_customers = count_purchases(lines, users).filter(F.col("n_purchases") > 1)
    customers = join_users(
        materialize(repeat_customers, "repeat-customers"), users.drop("created_at")
    )
    projected_lines = lines.select("user_id", "product_id", *PURCHASE_ORDER)
    customer_lines = many_to_many_join(projected_lines, customers, ["user_id"], "inner")
    return join_products(customer_lines, products).fillna(MISSING, list(TEXT_FEATURES))


def deduplicate_profiles(users: DataFrame) -> DataFrame:
    """Return one row per customer and distinct profile, normalised for model input.

    ``profile_rows`` counts the ``users`` rows per id and profile, and ``user_rows`` counts them per id.
    """
    profile_cols = [
        *[fill_missing(name).alias(name) for name in CATEGORICAL_COLUMNS],
        F.col("age").cast("double").alias("age"),
    ]
    profiles = users.groupBy(F.col("id").alias("user_id"), *profile_cols).agg(
        F.count("*").alias("profile_rows")
    )
    return profiles.withColumn(
        "user_rows", F.sum("profile_rows").over(Window.partitionBy("user_id"))
    )


def join_profiles(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join per-customer aggregates with the output of ``deduplicate_profiles``.

    An unmatched customer is treated as having one ``users`` row of missing values. If profiles were
    replicated across the slices of skewed accounts, the join key also includes ``SLICE``.
    """
    joined = customers.join(
        profiles,
        [name for name in ("user_id", SLICE) if name in profiles.columns],
        "left",
    )
    return joined.fillna(
        {
            **dict.fromkeys(CATEGORICAL_COLUMNS, MISSING),
            "profile_rows": 1,
            "user_rows": 1,
        }
    )
