"""Strategies for labelling customers by their next purchase.

All brand lists are deduplicated, so their size is bounded by the catalogue regardless of purchase volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.functions.text import last_token
from nextbuy.operators.ordered import (
    COPIES,
    SLICE,
    OrderedGroups,
    max_over,
    nearest_non_null,
    sum_over,
)
from nextbuy.operators.purchases import (
    PURCHASE_ORDER,
    join_products_with_defaults,
    is_target,
    prepare_ordered_lines,
)
from nextbuy.operators.skew import (
    broadcast_if_small,
    find_skewed_keys,
    key_hash_in,
    get_shuffle_parallelism,
)
from nextbuy.sources.workspace import materialize


def get_last_purchases(
    purchases: DataFrame, products: DataFrame, target_brands: Sequence[str]
) -> DataFrame:
    """Return each repeat customer's last purchase and whether its brand is a target brand."""
    customers = purchases.groupBy("user_id").agg(
        F.count("*").alias("n_purchases"),
        F.max(F.struct(*PURCHASE_ORDER, "product_id")).alias("last"),
    )
    last_purchases = customers.filter(F.col("n_purchases") > 1).select(
        "user_id", "n_purchases", "last.*"
    )
    return join_products_with_defaults(last_purchases, products).select(
        "user_id",
        "n_purchases",
        "item_id",
        "purchased_at",
        last_token("brand").alias("last_brand"),
        is_target(last_token("brand"), target_brands).alias("target"),
    )


def build_first_purchase_targets(
    purchases: DataFrame, products: DataFrame, target_brands: Sequence[str]
) -> DataFrame:
    """Derive each customer's ``target`` from their earliest purchase."""
    first_purchases = purchases.groupBy("user_id").agg(
        F.min_by("product_id", F.struct(*PURCHASE_ORDER)).alias("product_id")
    )
    target = is_target(last_token("brand"), target_brands)
    return join_products_with_defaults(first_purchases, products).select(
        "user_id", target.alias("target")
    )


def build_examples_as_of(
    purchases: DataFrame,
    products: DataFrame,
    target_brands: Sequence[str],
    cutoffs: Sequence[date],
) -> DataFrame:
    """Build point-in-time examples from the data loaded before each cutoff, labelled by the next purchase.

    Each cutoff uses conditional aggregates, so all cutoffs share a single shuffle.
    """
    purchase = F.struct(*PURCHASE_ORDER, "brand")
    snapshots = []
    for cutoff in cutoffs:
        cutoff_ts = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        is_available = (F.col("purchased_at") < cutoff_ts) & (
            F.col("loaded_at") < cutoff_ts
        )
        snapshot = F.struct(
            cutoff_ts.cast("date").alias("cutoff"),
            F.count_if(is_available).alias("n_history"),
            F.sort_array(F.collect_set(F.when(is_available, F.col("brand")))).alias(
                "brands"
            ),
            F.max(F.when(is_available, purchase))["brand"].alias("last_brand"),
            F.min(F.when(F.col("purchased_at") >= cutoff_ts, purchase))["brand"].alias(
                "next_brand"
            ),
        )
        snapshots.append(snapshot)
    customers = (
        join_products_with_defaults(purchases, products)
        .groupBy("user_id")
        .agg(F.array(*snapshots).alias("views"))
    )
    is_example = (F.col("n_history") > 0) & F.isnotnull("next_brand")
    examples = customers.select("user_id", F.inline("views")).filter(is_example)
    target = is_target(F.col("next_brand"), target_brands).alias("target")
    return examples.select(
        "cutoff", "user_id", "n_history", "brands", "last_brand", target
    )


def build_rolling_labels(
    purchases: DataFrame, products: DataFrame, target_brands: Sequence[str]
) -> DataFrame:
    """Build one example per purchase after a customer's first, with features from their prior purchases."""
    groups, lines = prepare_ordered_lines(purchases, products)
    lines = _mark_new_brands(groups, lines).withColumn(
        "target", is_target(F.col("brand"), target_brands)
    )
    lines = groups.annotate(
        lines.withColumn("is_known_brand", 1 - F.col("is_new_brand")),
        "is_known_brand",
        n_earlier=sum_over(COPIES, "before"),
        n_earlier_target=sum_over(F.col(COPIES) * F.col("target"), "before"),
        n_earlier_brands=sum_over("is_new_brand", "before"),
        previous_at=nearest_non_null("purchased_at", "before"),
        previous_brand=nearest_non_null("brand", "before"),
    )

    # For every copy after the first, the previous purchase is the same line.
    copy_index = F.col("copy")
    gap_seconds = (F.col("purchased_at") - F.col("previous_at")).cast("bigint")
    examples = groups.unfold_copies(lines, "copy").select(
        "user_id",
        (F.col("n_earlier") + copy_index + 1).alias("position"),
        "item_id",
        (F.col("n_earlier_target") + copy_index * F.col("target")).alias(
            "n_prior_target"
        ),
        (F.col("n_earlier_brands") + F.least(copy_index, F.col("is_new_brand"))).alias(
            "n_prior_brands"
        ),
        F.when(copy_index == 0, F.col("previous_brand"))
        .otherwise(F.col("brand"))
        .alias("previous_brand"),
        F.when(copy_index == 0, gap_seconds).otherwise(0).alias("gap_seconds"),
        "target",
    )
    return examples.filter(F.col("position") > 1)


def _mark_new_brands(groups: OrderedGroups, lines: DataFrame) -> DataFrame:
    """Add ``is_new_brand``: 1 on a customer's first line of each brand, else 0."""
    brand_window = Window.partitionBy(*groups.task_key, "brand").orderBy(
        *PURCHASE_ORDER
    )
    is_new = (F.row_number().over(brand_window) == 1).cast("int")
    flagged = lines.repartition(*groups.task_key).withColumn("is_new_brand", is_new)
    if not groups.has_heavy_groups:
        return flagged
    first_slices = (
        lines.filter(groups.is_heavy)
        .groupBy("user_id", "brand")
        .agg(F.min(SLICE).alias(SLICE))
    )
    first_slices = materialize(first_slices, "first-slices").withColumn(
        "in_first_slice", F.lit(True)
    )
    flagged = flagged.join(
        broadcast_if_small(first_slices), [*groups.task_key, "brand"], "left"
    )
    is_first_slice = ~groups.is_heavy | F.isnotnull("in_first_slice")
    return flagged.withColumn(
        "is_new_brand", F.when(is_first_slice, F.col("is_new_brand")).otherwise(0)
    )


def build_last_order_labels(
    purchases: DataFrame, products: DataFrame, target_brands: Sequence[str]
) -> DataFrame:
    """Label customers with multiple orders by their entire last order, with features from prior orders.

    Pre-aggregating before the shuffle by customer only shrinks skewed accounts, so only those use
    multi-stage aggregation.
    """
    order_lines = purchases.filter(F.isnotnull("order_id"))
    skewed_keys = find_skewed_keys(purchases, ["user_id"])
    is_skewed = key_hash_in(["user_id"], skewed_keys)
    labelled = _build_order_labels_single_shuffle(
        order_lines.filter(~is_skewed), products, target_brands
    )
    if not skewed_keys:
        return labelled
    return labelled.unionByName(
        _build_order_labels_multi_stage(
            order_lines.filter(is_skewed), products, target_brands
        )
    )


def _build_order_labels_single_shuffle(
    purchases: DataFrame, products: DataFrame, target_brands: Sequence[str]
) -> DataFrame:
    """Build labels by shuffling the narrow rows by customer before joining products. All windows share one sort."""
    order_window = Window.partitionBy("user_id", "order_id")
    customer_window = Window.partitionBy("user_id").orderBy("order_id")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Without an explicit partition count, Spark coalesces by byte size and each task sorts more of these small rows.
    shuffled = purchases.repartition(
        get_shuffle_parallelism(purchases.sparkSession), "user_id"
    )
    with_order_time = shuffled.withColumn(
        "ordered_at", F.min("purchased_at").over(order_window)
    )

    # The maximum of this struct is a line of the last order, with a target brand if that order has one.
    sort_key = F.struct(
        "ordered_at",
        "order_id",
        is_target(F.col("brand"), target_brands).alias("target"),
    )
    is_first_line = ~F.col("order_id").eqNullSafe(
        F.lag("order_id").over(customer_window)
    )
    lines = join_products_with_defaults(with_order_time, products)
    lines = lines.withColumns(
        {"last": F.max(sort_key).over(unbounded_window), "opens_order": is_first_line}
    )
    prior_lines = lines.filter(F.col("order_id") != F.col("last.order_id"))
    return prior_lines.groupBy("user_id").agg(
        F.max("last.order_id").alias("last_order_id"),
        F.count_if("opens_order").alias("n_prior_orders"),
        F.count("*").alias("n_prior_purchases"),
        F.sort_array(F.collect_set("brand")).alias("prior_brands"),
        F.max("last.target").alias("target"),
    )


def _build_order_labels_multi_stage(
    purchases: DataFrame, products: DataFrame, target_brands: Sequence[str]
) -> DataFrame:
    """Build labels by aggregating by order, then brand, then customer, so no task processes an entire account."""
    lines = join_products_with_defaults(purchases, products)
    orders = lines.groupBy("user_id", "order_id").agg(
        F.min("purchased_at").alias("ordered_at"),
        F.count("*").alias("n_lines"),
        F.max(is_target(F.col("brand"), target_brands)).alias("target"),
        F.collect_set("brand").alias("brands"),
    )

    # Count each order under only one of its brands. A brand is prior if its earliest order isn't the last order.
    order = F.struct("ordered_at", "order_id", "n_lines", "target").alias("order")
    is_first_brand = F.col("index") == 0
    per_brand = (
        orders.select("user_id", order, F.posexplode("brands").alias("index", "brand"))
        .groupBy("user_id", "brand")
        .agg(
            F.min("order")["order_id"].alias("first_order_id"),
            F.max("order").alias("last"),
            F.count_if(is_first_brand).alias("n_orders"),
            F.sum(F.when(is_first_brand, F.col("order.n_lines"))).alias("n_lines"),
        )
    )
    customers = per_brand.groupBy("user_id").agg(
        F.max("last").alias("last"),
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_lines").alias("n_lines"),
        F.collect_list(F.struct("brand", "first_order_id")).alias("brands"),
    )
    prior_brands = F.filter(
        "brands", lambda brand: brand["first_order_id"] != F.col("last.order_id")
    )
    return customers.filter(F.col("n_orders") > 1).select(
        "user_id",
        F.col("last.order_id").alias("last_order_id"),
        (F.col("n_orders") - 1).alias("n_prior_orders"),
        (F.col("n_lines") - F.col("last.n_lines")).alias("n_prior_purchases"),
        F.sort_array(prior_brands["brand"]).alias("prior_brands"),
        "last.target",
    )


def compute_leakage_flags(
    purchases: DataFrame, products: DataFrame, target_brands: Sequence[str]
) -> DataFrame:
    """Flag potential label leakage for each repeat customer.

    The flags indicate whether the label's line is duplicated, shares an order with other lines, or
    has the same timestamp as a line with a different target.
    """
    groups, lines = prepare_ordered_lines(purchases, products, "order_id")
    lines = lines.withColumn("target", is_target(F.col("brand"), target_brands))
    lines = groups.annotate(
        lines,
        label=max_over(F.struct(*PURCHASE_ORDER, "order_id", "target"), "overall"),
    )
    is_label = F.col("item_id") == F.col("label.item_id")
    has_same_timestamp = F.col("purchased_at") == F.col("label.purchased_at")
    flags = {
        "is_repeated": F.sum(F.when(is_label, F.col(COPIES))) > 1,
        "shares_order": F.count_if(
            ~is_label & (F.col("order_id") == F.col("label.order_id"))
        )
        > 0,
        "tie_decides": F.count_if(
            has_same_timestamp & (F.col("target") != F.col("label.target"))
        )
        > 0,
    }
    customers = lines.groupBy("user_id").agg(
        F.sum(COPIES).alias("n_purchases"),
        F.max("label.item_id").alias("label_item_id"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    return customers.filter(F.col("n_purchases") > 1).select(
        "user_id", F.col("label_item_id").alias("item_id"), *flags
    )
