"""Data quality checks for source table issues that silently change the examples."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.config import EXCLUDED_STATUS, HISTORY_COLUMNS, PROFILE_COLUMNS, SEPARATOR
from nextbuy.functions.numeric import total
from nextbuy.operators.purchases import deduplicate_profiles, join_products
from nextbuy.operators.skew import lookup_join

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def run_quality_checks(
    items: DataFrame, users: DataFrame, products: DataFrame, target_brands: DataFrame
) -> DataFrame:
    """Return one row per ``check_name`` with its violation count, including checks with no violations."""
    has_separator = F.concat_ws("", *HISTORY_COLUMNS).contains(SEPARATOR)
    checks = [
        _check_items(items, users, products),
        _run_checks(items, item_repeated=F.count("*") - F.count_distinct("id")),
        _check_users(users),
        _run_checks(products, product_separator=F.count_if(has_separator)),
        _run_checks(
            target_brands.join(products, "brand", "left_anti"),
            target_unstocked=F.count("*"),
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def _run_checks(df: DataFrame, **checks: Column) -> DataFrame:
    violation_counts = df.agg(
        *[count_expr.alias(name) for name, count_expr in checks.items()]
    )
    return violation_counts.unpivot([], list(checks), "check_name", "n_found")


def _check_items(items: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    sign_ups = users.groupBy(F.col("id").alias("user_id")).agg(
        F.min("created_at").alias("signed_up_at"), F.lit(True).alias("known_user")
    )
    lines = lookup_join(items.drop("id", "order_id"), sign_ups, ["user_id"], "left")
    return _run_checks(
        join_products(lines, products.select("id", F.lit(True).alias("known_product"))),
        item_null_user=F.count_if(F.isnull("user_id")),
        item_null_product=F.count_if(F.isnull("product_id")),
        item_null_status=F.count_if(F.isnull("status")),
        item_null_time=F.count_if(F.isnull("created_at")),
        item_unknown_user=F.count_if(F.isnotnull("user_id") & F.isnull("known_user")),
        item_unknown_product=F.count_if(
            F.isnotnull("product_id") & F.isnull("known_product")
        ),
        item_before_signup=F.count_if(F.col("created_at") < F.col("signed_up_at")),
        item_late=F.count_if(
            F.col("loaded_at") > F.col("created_at") + F.expr(LATE_ARRIVAL_THRESHOLD)
        ),
    )


def _check_users(users: DataFrame) -> DataFrame:
    profile_counts = users.groupBy("id", *PROFILE_COLUMNS).count()
    user_counts = profile_counts.groupBy("id").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_profiles"),
        F.sum(F.when(F.isnull("age"), F.col("count"))).alias("n_ageless"),
    )
    return _run_checks(
        user_counts,
        user_repeated=total(F.col("n_rows") - 1),
        user_conflicting=F.count_if(F.col("n_profiles") > 1),
        user_null_age=total("n_ageless"),
    )


def compute_funnel(
    items: DataFrame, users: DataFrame, excluded_status: str = EXCLUDED_STATUS
) -> DataFrame:
    """Count the rows and customers remaining after each stage of building the dataset.

    Stage sizes are computed by multiplying per-customer counts, which avoids joining or shuffling order lines.
    """
    is_included = F.col("status") != excluded_status
    line_counts = items.groupBy("user_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_included).alias("n_kept"),
        F.count_if(
            is_included & F.isnotnull("user_id") & F.isnotnull("created_at")
        ).alias("n_usable"),
    )
    user_counts = (
        deduplicate_profiles(users)
        .groupBy("user_id")
        .agg(F.sum("profile_rows").alias("user_rows"), F.count("*").alias("n_profiles"))
    )
    customers = line_counts.join(user_counts, "user_id", "left").fillna(
        1, ["user_rows", "n_profiles"]
    )

    usable_count = F.col("n_usable") * F.col("user_rows")
    rows_by_stage = {
        "source": F.col("n_lines"),
        "not_cancelled": F.col("n_kept"),
        "joined": F.col("n_kept") * F.col("user_rows"),
        "usable": usable_count,
        "recurrent": F.when(usable_count > 1, usable_count),
        "examples": F.when(usable_count > 1, F.col("n_profiles")),
    }
    stages = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(stage).alias("stage"),
            total(n_rows).alias("n_rows"),
            F.count_if((n_rows > 0) & F.isnotnull("user_id")).alias("n_users"),
        )
        for step, (stage, n_rows) in enumerate(rows_by_stage.items(), start=1)
    ]
    return customers.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))
