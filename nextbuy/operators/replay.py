"""Point-in-time reconstruction of a customer's history just before each purchase."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.config import HISTORY_COLUMNS, SEPARATOR
from nextbuy.operators.features import explode_distinct_tokens
from nextbuy.operators.ordered import OrderedGroups, nearest_non_null, sum_over
from nextbuy.operators.purchases import join_products_with_defaults
from nextbuy.sources.workspace import materialize

# Purchases sort first on timestamp ties, so simultaneous events can't leak into their history.
_PURCHASE, _ARRIVAL, _NEW_MARGIN = range(3)


def compute_point_in_time_margins(
    purchases: DataFrame,
    products: DataFrame,
    model_tokens: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each distinct purchase that has a history, with ``n_history`` and the ``margin`` for that history.

    A purchase's history is the customer's purchases that were both made and loaded strictly before it.
    The margin can change only when one of the ``model_tokens`` first enters the history, so only those change
    points are passed to ``score_fn``: at most one per token, regardless of the customer's purchase count.
    """
    known_at = F.greatest("purchased_at", "loaded_at").alias("known_at")
    lines = purchases.select(
        "item_id", "user_id", "product_id", "purchased_at", known_at
    ).distinct()
    lines = materialize(lines, "distinct-purchases")
    margins = materialize(
        score_fn(_build_cumulative_bags(lines, products, model_tokens)),
        "changing-margins",
    )

    def to_events(
        df: DataFrame, time_col: str, event_type: int, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            "user_id",
            F.col(time_col).alias("at"),
            F.lit(event_type).alias("kind"),
            *extra_cols
        )

    timeline = (
        to_events(lines, "purchased_at", _PURCHASE, "item_id", "product_id")
        .unionByName(
            to_events(lines, "known_at", _ARRIVAL, "item_id"), allowMissingColumns=True
        )
        .unionByName(
            to_events(margins, "known_at", _NEW_MARGIN, "margin"),
            allowMissingColumns=True,
        )
    )
    replayed = OrderedGroups(timeline, ["user_id"], ["at", "kind", "item_id"]).annotate(
        timeline,
        n_history=sum_over((F.col("kind") == _ARRIVAL).cast("int"), "before"),
        last_margin=nearest_non_null("margin", "before"),
    )
    return replayed.filter(
        (F.col("kind") == _PURCHASE) & (F.col("n_history") > 0)
    ).selectExpr(
        "item_id",
        "user_id",
        "product_id",
        "at AS purchased_at",
        "n_history",
        "last_margin AS margin",
    )


def _build_cumulative_bags(
    lines: DataFrame, products: DataFrame, model_tokens: DataFrame
) -> DataFrame:
    """Snapshot each customer's bags of model tokens at their earliest ``known_at`` and whenever a token is added."""
    tokens = explode_distinct_tokens(
        join_products_with_defaults(lines, products),
        HISTORY_COLUMNS,
        "user_id",
        "known_at",
    )
    matched_tokens = tokens.join(
        F.broadcast(model_tokens), ["feature", "token"], "semi"
    )
    arrivals = matched_tokens.unionByName(
        lines.select("user_id", "known_at"), allowMissingColumns=True
    )
    first_seen = arrivals.groupBy("user_id", "feature", "token").agg(
        F.min("known_at").alias("known_at")
    )
    window = Window.partitionBy("user_id").orderBy("known_at")
    bags = [
        F.array_join(
            F.collect_list(F.when(F.col("feature") == name, F.col("token"))).over(
                window
            ),
            SEPARATOR,
        )
        for name in HISTORY_COLUMNS
    ]
    snapshots = first_seen.select(
        "user_id",
        "known_at",
        *[bag.alias(name) for name, bag in zip(HISTORY_COLUMNS, bags)]
    )
    return snapshots.distinct()
