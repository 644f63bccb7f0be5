"""Backtest logged scores against customers' subsequent purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.operators.ordered import OrderedGroups, nearest_non_null
from nextbuy.operators.purchases import join_products_with_defaults, is_target
from nextbuy.operators.skew import many_to_many_join

CONVERSION_DAYS = 30


def join_next_purchase(
    score_log: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    target_brands: Sequence[str],
) -> DataFrame:
    """Match each score with its customer's first purchase strictly after it.

    This as-of join unions scores and purchases into one timeline per customer, avoiding a many-to-many join.
    Purchases sort first on timestamp ties, so they never match a score with the same timestamp.
    Consecutive duplicates of a score are deduplicated by keeping the last one.
    """
    order_cols = ["at", "is_score", "id"]
    scores = score_log.dropna(subset=["user_id", "scored_at", "score"])
    scores = scores.select(
        "user_id", "scored_at", F.lit(True), "score_id", "model_name", "score"
    )
    purchase_events = purchases.select(
        "user_id", "purchased_at", F.lit(False), "item_id", "product_id"
    )
    events = scores.toDF("user_id", *order_cols, "model_name", "score").unionByName(
        purchase_events.toDF("user_id", *order_cols, "product_id"),
        allowMissingColumns=True,
    )
    ordered_groups = OrderedGroups(events, ["user_id"], order_cols)
    purchase = F.when(~F.col("is_score"), F.struct("at", "id", "product_id"))
    score_id = F.when(F.col("is_score"), F.col("id"))
    next_values = {
        "next": nearest_non_null(purchase, "after"),
        "twin": nearest_non_null(score_id, "after"),
    }
    matched = ordered_groups.annotate(ordered_groups.fold_copies(events), **next_values)
    matched = matched.filter(F.col("is_score") & ~F.col("id").eqNullSafe(F.col("twin")))
    return join_products_with_defaults(
        matched.withColumn("product_id", F.col("next.product_id")), products
    ).select(
        F.col("id").alias("score_id"),
        "model_name",
        "score",
        F.col("next.id").alias("next_item_id"),
        F.col("next.at").alias("next_purchased_at"),
        F.when(F.isnotnull("next"), is_target(F.col("brand"), target_brands)).alias(
            "outcome"
        ),
    )


def conversion_period(timestamp_col: str) -> Column:
    """Return the index of the ``CONVERSION_DAYS``-day period that contains the timestamp."""
    return F.floor(F.unix_date(F.col(timestamp_col).cast("date")) / CONVERSION_DAYS)


def compute_conversions(offers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Join each offer to its customer's purchases in the following ``CONVERSION_DAYS`` days.

    Matching purchases fall in the offer's period or the next, so the range join becomes an equi-join
    on the period and only compares rows that are close in time.
    """
    period = conversion_period("scored_at")
    offers = offers.withColumn("period", F.explode(F.array(period, period + 1)))
    purchases = purchases.withColumn("period", conversion_period("purchased_at"))
    window_end = F.col("scored_at") + F.expr(f"INTERVAL {CONVERSION_DAYS} DAYS")
    in_window = (F.col("purchased_at") > F.col("scored_at")) & (
        F.col("purchased_at") <= window_end
    )
    matches = many_to_many_join(
        purchases, offers, ["user_id", "period"], "inner"
    ).filter(in_window)
    return matches.select(
        "score_id", "item_id", "model_name", "user_id", "scored_at", "purchased_at"
    )
