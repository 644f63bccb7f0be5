"""Streaming tables derived from the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import DECISION_THRESHOLD
from nextbuy.operators.backtest import conversion_period, compute_conversions
from nextbuy.operators.metrics import confusion_counts, with_class_metrics
from nextbuy.operators.purchases import (
    PURCHASE_ORDER,
    join_products_with_defaults,
    filter_purchases,
)
from nextbuy.operators.skew import lookup_join
from nextbuy.plans.shop import ShopDataset
from nextbuy.sources.stored_table import StoredTable
from nextbuy.sources.tables import stream_table
from nextbuy.sources.workspace import (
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
    materialize_stream,
)

# Windows align to the Unix epoch, a Thursday; the four-day offset makes them start on Mondays.
FOUR_WEEK_SLIDING_WINDOW = {
    "windowDuration": "28 days",
    "slideDuration": "7 days",
    "startTime": "4 days",
}

_OFFER_COLUMNS = ("score_id", "model_name", "user_id", "scored_at")
_PURCHASE_COLUMNS = ("user_id", *PURCHASE_ORDER)


def stream_model_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Monitor each model's mean score, precision and recall over sliding four-week windows."""
    score_log = stream_table(spark, source, "score_log", pace.files_per_batch)
    scores = deduplicate_stream(
        score_log.filter(F.isnotnull("scored_at") & F.isnotnull("score")).drop(
            "user_id"
        ),
        "score_id",
    )
    window_stats = scores.groupBy(
        "model_name", F.window("scored_at", **FOUR_WEEK_SLIDING_WINDOW)
    ).agg(
        F.count("*").alias("n_scores"),
        F.count("target").alias("n_labelled"),
        F.avg("score").alias("mean_score"),
        *confusion_counts(F.col("score") > DECISION_THRESHOLD),
    )
    metrics = with_class_metrics(window_stats).withColumn(
        "window_start", F.col("window.start").cast("date")
    )
    metric_columns = ("n_scores", "n_labelled", "mean_score", "precision", "recall")
    metrics = metrics.select("model_name", "window_start", *metric_columns)
    return materialize_stream(
        metrics,
        resolve_output_folder(spark, output, "monitor"),
        pace,
        key=("model_name", "window_start"),
    )


def stream_offer_conversions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Join each score above the threshold to the customer's target-brand purchases in the next 30 days.

    Either side can arrive first and arbitrarily late, so both are stored in the ``history`` table and
    each micro-batch is joined to the history from the same and adjacent periods. Unlike a stream-stream
    join, this can spread a skewed customer across tasks and avoids a state lookup per match.
    """
    folder = resolve_output_folder(spark, output, "conversions")
    history_table = StoredTable(spark, f"{folder}/history")
    conversions_table = StoredTable(spark, f"{folder}/table")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(
            history_table,
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            batch_id,
        )
        if not conversions_table.has_batch(batch_id):
            with releasing_intermediates():
                conversions_table.append(
                    _get_new_conversions(batch_id, history_table.read()), batch_id
                )

    events = _union_offers_and_purchases(ShopDataset(spark, source), pace)
    run_stream(events, "append", process_batch, folder, pace)
    if not conversions_table.exists():
        empty_df = spark.createDataFrame([], events.schema)
        return _match_offers_to_purchases(empty_df, empty_df)
    return conversions_table.read()


def _union_offers_and_purchases(shop: ShopDataset, pace: StreamSettings) -> DataFrame:
    """Union the deduplicated offer and target-brand purchase streams, adding a ``period`` column."""
    score_log = stream_table(shop.spark, shop.source, "score_log", pace.files_per_batch)
    offers = (
        score_log.filter(F.col("score") > DECISION_THRESHOLD)
        .select(*_OFFER_COLUMNS)
        .dropna()
    )
    offers = deduplicate_stream(offers, "score_id").withColumn(
        "period", conversion_period("scored_at")
    )

    order_items = stream_table(
        shop.spark, shop.source, "order_items", pace.files_per_batch
    )
    purchases = join_products_with_defaults(
        filter_purchases(order_items), shop.products
    ).filter(F.col("brand").isin(shop.target_brands))
    purchases = deduplicate_stream(purchases.select(*_PURCHASE_COLUMNS), "item_id")
    return offers.unionByName(
        purchases.withColumn("period", conversion_period("purchased_at")),
        allowMissingColumns=True,
    )


def _get_new_conversions(batch_id: int, history: DataFrame) -> DataFrame:
    """Return the offer-purchase matches whose last-arriving event is in this batch."""
    if batch_id == 0:
        return _match_offers_to_purchases(history, history)
    new_events = materialize(
        history.filter(F.col("batch_id") == batch_id), "new-events"
    )
    # The number of periods is bounded by the date range, so they are safe to collect.
    # The filters are pushed down to the scan and skip most history files.
    nearby_periods = sorted(
        {
            row.period + offset
            for row in new_events.select("period").distinct().collect()
            for offset in (-1, 0, 1)
        }
    )
    candidate_events = history.filter(
        (F.col("batch_id") < batch_id) & F.col("period").isin(nearby_periods)
    )
    prior_events = materialize(
        lookup_join(
            candidate_events,
            new_events.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        ),
        "old-events",
    )
    return _match_offers_to_purchases(
        new_events, new_events.unionByName(prior_events)
    ).union(_match_offers_to_purchases(prior_events, new_events))


def _match_offers_to_purchases(
    offer_events: DataFrame, purchase_events: DataFrame
) -> DataFrame:
    offers = offer_events.filter(F.isnotnull("score_id")).select(*_OFFER_COLUMNS)
    return compute_conversions(
        offers,
        purchase_events.filter(F.isnotnull("item_id")).select(*_PURCHASE_COLUMNS),
    )
