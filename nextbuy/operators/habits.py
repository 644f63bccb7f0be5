"""Brand and price features of repeat customers, computed from all their purchases except the last."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.functions.numeric import total
from nextbuy.operators.ordered import COPIES, sum_over
from nextbuy.operators.purchases import is_target, prepare_ordered_lines


def _hold_out_last_purchase(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Add the counts needed to hold out each customer's last purchase.

    ``n_later`` is the number of purchases after a line. ``n_history`` is the number of times the
    line occurs, excluding the customer's last purchase.
    """
    ordered_groups, lines = prepare_ordered_lines(purchases, products)
    lines = ordered_groups.annotate(lines, n_later=sum_over(COPIES, "after"))
    return lines.withColumn(
        "n_history", F.col(COPIES) - (F.col("n_later") == 0).cast("int")
    )


def build_price_features(
    purchases: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute price statistics and tenure for each repeat customer, excluding their last purchase."""
    history = _hold_out_last_purchase(purchases, products).filter(
        F.col("n_history") > 0
    )
    price = F.col("retail_price")
    is_latest = F.col("n_later") <= 1
    n_priced = total(F.when(price.isNotNull(), F.col("n_history")))
    customer_stats = history.groupBy("user_id").agg(
        F.sum("n_history").alias("n_purchases"),
        n_priced.alias("n_priced"),
        F.try_divide(F.sum(price * F.col("n_history")), n_priced).alias("mean_price"),
        F.max(price).alias("max_price"),
        F.max(F.when(is_latest, price)).alias("last_price"),
        F.max("purchased_at").cast("date").alias("last_day"),
    )
    signup_dates = users.groupBy(F.col("id").alias("user_id")).agg(
        F.min("created_at").cast("date").alias("first_day")
    )
    return customer_stats.join(signup_dates, "user_id", "left").select(
        "user_id",
        F.col("n_purchases").alias("n_history"),
        "n_priced",
        "mean_price",
        "max_price",
        "last_price",
        F.datediff("last_day", "first_day").alias("tenure_days"),
    )


def get_favourite_brands(
    purchases: DataFrame, products: DataFrame, target_brands: Sequence[str]
) -> DataFrame:
    """Compare each repeat customer's most frequent earlier brand with the brand of their last purchase.

    Ties are broken in favour of the most recently purchased brand.
    """
    in_history = F.col("n_history") > 0
    brand_stats = (
        _hold_out_last_purchase(purchases, products)
        .groupBy("user_id", "brand")
        .agg(
            F.sum("n_history").alias("n"),
            F.max(F.when(in_history, -F.col("n_later"))).alias("freshness"),
            F.bool_or(F.col("n_later") == 0).alias("is_last"),
        )
    )
    customer_stats = brand_stats.groupBy("user_id").agg(
        F.max_by("brand", F.struct("n", "freshness")).alias("predicted_brand"),
        F.max_by("brand", "is_last").alias("actual_brand"),
        F.sum("n").alias("n_history"),
        F.sum(F.col("n") * is_target(F.col("brand"), target_brands)).alias("n_target"),
    )
    return customer_stats.filter(in_history).select(
        "user_id",
        "predicted_brand",
        "actual_brand",
        (F.col("predicted_brand") == F.col("actual_brand")).alias("is_hit"),
        (F.col("n_target") / F.col("n_history")).alias("target_share"),
        is_target(F.col("actual_brand"), target_brands).alias("target"),
    )
