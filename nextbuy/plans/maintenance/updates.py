"""Incremental updates to stored tables. Each job can be safely interrupted at any point and rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.operators import changes
from nextbuy.operators.histories import labelled_examples
from nextbuy.operators.purchases import filter_purchases
from nextbuy.operators.skew import lookup_join
from nextbuy.plans.shop import ShopDataset
from nextbuy.session import run_concurrently
from nextbuy.sources.stored_table import StoredTable
from nextbuy.sources.tables import read_table
from nextbuy.sources.workspace import (
    materialize,
    resolve_output_folder,
    releasing_intermediates,
)


def _open_lines_table(shop: ShopDataset, folder: str) -> StoredTable:
    """Open the ``lines`` table in ``folder``, initializing it from ``order_items`` if it does not exist."""
    lines_table = StoredTable(shop.spark, f"{folder}/lines", key=["id"])
    if not lines_table.exists():
        lines_table.overwrite(changes.build_initial_lines(shop.items))
    return lines_table


def merge_item_updates(
    spark: SparkSession, source: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Upsert cancellations, corrections and new order lines into the ``lines`` table in batches.

    The latest update to a line replaces the entire row. Stale updates that arrive out of order are ignored.
    """
    lines_table = _open_lines_table(
        ShopDataset(spark, source), resolve_output_folder(spark, output, "merged")
    )
    for batch in changes.split_into_batches(
        read_table(spark, source, "item_updates"), "update_id", n_batches
    ):
        lines_table.upsert(changes.get_line_upserts(lines_table.read(), batch))
    return lines_table.read().drop("updated_at")


def refresh_training_dataset(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Keep the ``dataset`` table in sync with ``lines``, rebuilding examples for affected customers only."""
    folder = resolve_output_folder(spark, output, "refreshed")
    shop = ShopDataset(spark, source)

    def build_examples(items: DataFrame) -> DataFrame:
        return labelled_examples(
            filter_purchases(items), shop.users, shop.products, shop.target_brands
        )

    lines_table = _open_lines_table(shop, folder)
    dataset_table = StoredTable(spark, f"{folder}/dataset", key=["user_id"])
    current_lines = lines_table.read()
    updates = read_table(spark, source, "item_updates")
    if not dataset_table.exists():
        dataset_table.overwrite(build_examples(current_lines))

    with releasing_intermediates():
        line_upserts, affected_customers = run_concurrently(
            spark,
            [
                lambda: materialize(
                    changes.get_line_upserts(current_lines, updates), "newer-lines"
                ),
                lambda: materialize(
                    changes.get_affected_customers(current_lines, updates),
                    "touched-customers",
                ),
            ],
        )
        unchanged_lines = lookup_join(
            current_lines, affected_customers, ["user_id"], "left_semi"
        ).join(line_upserts, "id", "left_anti")
        affected_customer_lines = materialize(
            unchanged_lines.unionByName(line_upserts), "touched-lines"
        )

        # Upsert the dataset first: until the lines are updated, a rerun can still find a reassigned line's previous customer.
        dataset_table.upsert(
            build_examples(affected_customer_lines), clear=affected_customers
        )
        lines_table.upsert(line_upserts)
    return dataset_table.read()


def label_changes_after_updates(spark: SparkSession, source: str) -> DataFrame:
    """Return the customers whose label is added, removed or flipped by the late-arriving updates."""
    shop = ShopDataset(spark, source)
    updates = read_table(spark, source, "item_updates")
    return changes.find_changed_labels(
        shop.items, updates, shop.products, shop.target_brands
    )


def upsert_latest_scores(
    spark: SparkSession, source: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Upsert each customer's latest and previous score per model into ``latest_scores`` in batches."""
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output, 'latest-scores')}/latest_scores",
        key=changes.SCORE_KEY,
    )
    for batch in changes.split_into_batches(
        read_table(spark, source, "score_log"), "score_id", n_batches
    ):
        if table.exists():
            table.upsert(changes.get_score_upserts(table.read(), batch))
        else:
            table.overwrite(changes.get_two_latest_scores(batch))
    latest = F.get("recent", 0)
    previous = F.get("recent", 1)
    latest_columns = [
        latest[name].alias(name) for name in ("score_id", "scored_at", "score")
    ]
    return table.read().select(
        *changes.SCORE_KEY, *latest_columns, previous["score"].alias("previous_score")
    )
