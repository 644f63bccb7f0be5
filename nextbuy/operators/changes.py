"""Compute changes from late-arriving updates. Results are unaffected by ordering, batching or replays."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.operators.purchases import (
    PURCHASE_ORDER,
    join_products_with_defaults,
    is_target,
    filter_purchases,
)
from nextbuy.operators.skew import broadcast_if_small, lookup_join

LINE_COLUMNS = ("order_id", "user_id", "product_id", "status", "created_at")
SCORE_KEY = ("model_name", "user_id")

_LINE_VERSION_COLUMNS = ("updated_at", "last_update_id")
_SCORE_COLUMNS = ("scored_at", "score_id", "score")


def split_into_batches(
    df: DataFrame, sequence_col: str, n_batches: int
) -> Iterator[DataFrame]:
    """Split a log into consecutive batches of roughly equal size that together cover every row."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        df.agg(F.percentile_approx(sequence_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    remaining = df
    for boundary in boundaries or []:
        yield remaining.filter(F.col(sequence_col) <= boundary)
        remaining = df.filter(F.col(sequence_col) > boundary)
    yield remaining


def build_initial_lines(items: DataFrame) -> DataFrame:
    """Deduplicate order lines and add null version columns to match the merged table's schema."""
    null_version_cols = {
        "updated_at": F.lit(None).cast("timestamp_ntz"),
        "last_update_id": F.lit(None).cast("bigint"),
    }
    return items.select("id", *LINE_COLUMNS).distinct().withColumns(null_version_cols)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per order line in the merged table's schema. Null timestamps sort as oldest."""
    version = F.struct(
        "updated_at", F.col("update_id").alias("last_update_id"), *LINE_COLUMNS
    )
    latest = updates.groupBy(F.col("item_id").alias("id")).agg(
        F.max(version).alias("line")
    )
    return latest.select(
        "id", *[f"line.{name}" for name in (*LINE_COLUMNS, *_LINE_VERSION_COLUMNS)]
    )


def get_line_upserts(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each line's latest update if it is newer than any stored version.

    Only previously updated lines can be newer than an update, so only those are compared.
    """
    stored_versions = lines.filter(F.isnotnull("last_update_id")).select(
        "id", F.struct(*_LINE_VERSION_COLUMNS).alias("stored")
    )
    candidates = get_latest_updates(updates).join(stored_versions, "id", "left")
    return candidates.filter(
        F.isnull("stored") | (F.struct(*_LINE_VERSION_COLUMNS) > F.col("stored"))
    ).drop("stored")


def get_affected_customers(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the customers referenced by an update or by the stored version of an updated line."""
    updated_ids = updates.select(F.col("item_id").alias("id")).distinct()
    current_customers = lines.join(updated_ids, "id", "left_semi").select("user_id")
    return current_customers.unionByName(updates.select("user_id")).dropna().distinct()


def find_changed_labels(
    items: DataFrame,
    updates: DataFrame,
    products: DataFrame,
    target_brands: Sequence[str],
) -> DataFrame:
    """Return the customers whose label differs before and after the updates.

    Each line is flagged as part of the old snapshot, the new one or both, so one aggregation gives both labels.
    """
    latest_updates = get_latest_updates(updates).select("id", *LINE_COLUMNS)
    replaced_ids = latest_updates.select("id", F.lit(True).alias("is_replaced"))
    old_lines = lookup_join(
        items.select("id", *LINE_COLUMNS), replaced_ids, ["id"], "left"
    )
    old_lines = old_lines.withColumns(
        {"in_old": F.lit(True), "in_new": F.isnull("is_replaced")}
    ).drop("is_replaced")
    lines = old_lines.unionByName(
        latest_updates.withColumns({"in_old": F.lit(False), "in_new": F.lit(True)})
    )
    purchases = join_products_with_defaults(filter_purchases(lines), products)
    purchases = purchases.withColumn("target", is_target(F.col("brand"), target_brands))

    def compute_label(in_snapshot: Column) -> Column:
        # Duplicates share an id, so a customer has multiple purchases only if their min and max ids differ.
        item_id = F.when(in_snapshot, F.col("item_id"))
        last_purchase = F.max(F.when(in_snapshot, F.struct(*PURCHASE_ORDER, "target")))
        return F.when(F.min(item_id) < F.max(item_id), last_purchase["target"])

    old_target = F.col("old_target")
    new_target = F.col("new_target")
    labels = purchases.groupBy("user_id").agg(
        compute_label(F.col("in_old")).alias("old_target"),
        compute_label(F.col("in_new")).alias("new_target"),
    )
    change_type = (
        F.when(old_target.isNull(), "added")
        .when(new_target.isNull(), "removed")
        .otherwise("flipped")
    )
    return labels.filter(~old_target.eqNullSafe(new_target)).withColumn(
        "change", change_type
    )


def get_two_latest_scores(score_log: DataFrame) -> DataFrame:
    """Collect the two latest scores per model and customer into ``recent``, latest first.

    Spark applies the window limit within each task before the shuffle, so customers with many scores cause no skew.
    """
    scores = (
        score_log.dropna(subset=["user_id", "score"])
        .select(*SCORE_KEY, *_SCORE_COLUMNS)
        .distinct()
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*SCORE_KEY).orderBy(*map(F.desc, _SCORE_COLUMNS))
    )
    latest = scores.withColumn("age", recency_rank).filter(F.col("age") <= 2)
    return latest.groupBy(*SCORE_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*_SCORE_COLUMNS)), asc=False).alias(
            "recent"
        )
    )


def get_score_upserts(stored: DataFrame, score_log: DataFrame) -> DataFrame:
    """Return the rows to upsert into a ``get_two_latest_scores`` table for a new batch of scores."""
    affected = stored.join(
        broadcast_if_small(score_log.select(*SCORE_KEY).distinct()),
        list(SCORE_KEY),
        "left_semi",
    )
    joined = get_two_latest_scores(score_log).join(
        affected.withColumnRenamed("recent", "stored"), list(SCORE_KEY), "left"
    )
    merged = F.slice(
        F.sort_array(
            F.array_union("recent", F.coalesce("stored", "recent")), asc=False
        ),
        1,
        2,
    )
    return (
        joined.withColumn("recent", merged)
        .filter(~F.col("recent").eqNullSafe(F.col("stored")))
        .drop("stored")
    )
