"""Continuous retraining on order lines, promoting a challenger only if it outperforms the serving model.

Two holdout sets of customers are permanently assigned by a hash of their id. The validation set selects
a challenger's best boosting round. The test set compares the challenger with the serving model and is
never used to train or tune either.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import SPLITS, TEST
from nextbuy.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from nextbuy.models.scoring import model_auc
from nextbuy.models.training import train
from nextbuy.models.trees import load_model
from nextbuy.operators.histories import (
    build_bags_with_last_purchase,
    extract_label_from_history,
)
from nextbuy.operators.purchases import PURCHASE_ORDER, filter_purchases
from nextbuy.operators.splitting import filter_split, assign_stable_split
from nextbuy.plans.shop import ShopDataset
from nextbuy.sources.stored_table import StoredTable
from nextbuy.sources.tables import stream_table
from nextbuy.sources.workspace import (
    create_local_dataframe,
    materialize,
    resolve_output_folder,
    releasing_intermediates,
)
from nextbuy.streaming.runner import (
    CATCH_UP,
    StreamSettings,
    append_batch_idempotently,
    deduplicate_stream,
    run_stream,
)

log = logging.getLogger(__name__)

DECISIONS_SCHEMA = (
    "batch_id bigint, n_purchases bigint, decision string, n_examples bigint,"
    " challenger_auc double, serving_auc double, serving_batch_id bigint, last_trained_on bigint"
)


class Decision(NamedTuple):
    """The outcome of one micro-batch: ``promoted``, ``kept``, or ``waiting`` for more data."""

    batch_id: int
    n_purchases: int
    decision: str
    n_examples: int | None = None
    challenger_auc: float | None = None
    serving_auc: float | None = None
    serving_batch_id: int | None = None
    last_trained_on: int = 0


def stream_retrain_and_promote(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamSettings = CATCH_UP,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    min_growth: float = 0.0,
) -> DataFrame:
    """Stream ``order_items``, retrain after each micro-batch with new purchases, and promote only a better model.

    ``min_growth`` (e.g. 0.1) defers retraining until the purchase count has grown by more than that fraction.
    """
    order_items = stream_table(spark, source, "order_items", pace.files_per_batch)
    folder = resolve_output_folder(spark, output, "serving")
    return retrain_on_stream(
        order_items, ShopDataset(spark, source), folder, pace, settings, min_growth
    )


def retrain_on_stream(
    order_items: DataFrame,
    shop: ShopDataset,
    folder: str,
    pace: StreamSettings = CATCH_UP,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    min_growth: float = 0.0,
) -> DataFrame:
    """Retrain on any stream of order lines and return the decisions table, with one row per micro-batch.

    A model is saved before the decision that references it. Promotion takes effect when the decision
    is committed, so an interruption at any point leaves a complete model serving. A positive
    ``min_growth`` bounds the total training cost to a constant multiple of the latest run's cost.
    """
    purchases_table = StoredTable(shop.spark, f"{folder}/purchases")
    decisions_table = _get_decisions_table(shop.spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(purchases_table, batch_df, batch_id)
        if decisions_table.has_batch(batch_id):
            return
        all_purchases = purchases_table.read()
        previous_decision = _get_latest_decision(decisions_table)
        unchanged_fields = {
            "serving_batch_id": previous_decision.serving_batch_id,
            "last_trained_on": previous_decision.last_trained_on,
        }
        decision = Decision(
            batch_id, all_purchases.count(), "waiting", **unchanged_fields
        )
        if decision.n_purchases > (1 + min_growth) * previous_decision.last_trained_on:
            with releasing_intermediates():
                decision = _train_and_evaluate_challenger(
                    decision, all_purchases, shop, folder, settings
                )
        log.info("%s", decision)
        decisions_table.upsert(
            create_local_dataframe(shop.spark, [decision], DECISIONS_SCHEMA), batch_id
        )

    purchase_stream = filter_purchases(order_items, shop.excluded_status).select(
        "user_id", "product_id", *PURCHASE_ORDER
    )
    run_stream(
        deduplicate_stream(purchase_stream, "item_id"),
        "append",
        process_batch,
        folder,
        pace,
    )
    return (
        decisions_table.read()
        if decisions_table.exists()
        else create_local_dataframe(shop.spark, [], DECISIONS_SCHEMA)
    )


def get_serving_model_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the current serving model, or None before the first promotion."""
    batch_id = _get_latest_decision(
        _get_decisions_table(spark, folder)
    ).serving_batch_id
    return None if batch_id is None else f"{_get_model_path(folder, batch_id)}/model"


def _get_decisions_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/decisions", key=["batch_id"])


def _get_model_path(folder: str, batch_id: int) -> str:
    return f"{folder}/models/{batch_id}"


def _get_latest_decision(decisions_table: StoredTable) -> Decision:
    if not decisions_table.exists():
        return Decision(-1, 0, "waiting")
    return Decision(
        **decisions_table.read().orderBy(F.desc("batch_id")).first().asDict()
    )


def _train_and_evaluate_challenger(
    pending_decision: Decision,
    purchases: DataFrame,
    shop: ShopDataset,
    folder: str,
    settings: BoostingSettings,
) -> Decision:
    """Train and save a challenger, then compare its test AUC with the serving model's.

    Return ``pending_decision`` unchanged unless every split contains both classes.
    """
    labelled = extract_label_from_history(
        build_bags_with_last_purchase(purchases, shop.users, shop.products),
        shop.target_brands,
    )
    examples = materialize(assign_stable_split(labelled, settings.seed), "examples")
    class_counts = [
        row["count"] for row in examples.groupBy("split", "target").count().collect()
    ]
    if len(class_counts) < 2 * len(SPLITS):
        return pending_decision

    challenger = train(examples, settings)
    challenger.save(shop.spark, _get_model_path(folder, pending_decision.batch_id))
    challenger_auc = model_auc(filter_split(examples, TEST), challenger.model)
    serving_auc = None
    if pending_decision.serving_batch_id is not None:
        serving_model = load_model(
            shop.spark,
            f"{_get_model_path(folder, pending_decision.serving_batch_id)}/model",
        )
        serving_auc = model_auc(filter_split(examples, TEST), serving_model)
    should_promote = serving_auc is None or challenger_auc > serving_auc
    return pending_decision._replace(
        decision="promoted" if should_promote else "kept",
        n_examples=sum(class_counts),
        challenger_auc=challenger_auc,
        serving_auc=serving_auc,
        serving_batch_id=(
            pending_decision.batch_id
            if should_promote
            else pending_decision.serving_batch_id
        ),
        last_trained_on=pending_decision.n_purchases,
    )
