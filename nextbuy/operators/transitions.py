"""Brand-to-brand purchase transitions, modelled as a Markov chain."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.functions.numeric import ratio_or_zero
from nextbuy.operators.ordered import COPIES, nearest_non_null
from nextbuy.operators.purchases import prepare_ordered_lines
from nextbuy.operators.skew import broadcast_if_small
from nextbuy.sources.workspace import materialize


def explode_transitions(next_brand: Column, n_copies: Column) -> Column:
    """Explode an order line into ``to_brand`` and ``n`` rows.

    Each line contributes one transition to the next brand, plus a self-transition for each duplicate.
    """
    next_transition = F.struct(
        next_brand.alias("to_brand"), F.lit(1).cast("bigint").alias("n")
    )
    self_transition = F.struct(
        F.col("brand").alias("to_brand"), (n_copies - 1).alias("n")
    )
    return F.inline(
        F.when(n_copies > 1, F.array(next_transition, self_transition)).otherwise(
            F.array(next_transition)
        )
    )


def _build_transitions(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Build transitions between each customer's consecutive purchases. ``to_brand`` is null after the last one."""
    groups, lines = prepare_ordered_lines(purchases, products)
    lines = groups.annotate(lines, next_brand=nearest_non_null("brand", "after"))
    transitions = explode_transitions(F.col("next_brand"), F.col(COPIES))
    return lines.select("user_id", F.col("brand").alias("from_brand"), transitions)


def count_transitions(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the transition count, distinct customer count and transition probability for each brand pair."""
    transitions = _build_transitions(purchases, products).filter(
        F.isnotnull("to_brand")
    )
    counts = transitions.groupBy("from_brand", "to_brand").agg(
        F.sum("n").alias("n_transitions"), F.count_distinct("user_id").alias("n_users")
    )
    total_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_brand"))
    return counts.withColumn("probability", F.col("n_transitions") / total_outgoing)


def compute_reach_probabilities(
    purchases: DataFrame,
    products: DataFrame,
    target_brands: Sequence[str],
    max_horizon: int,
) -> DataFrame:
    """Compute the probability of reaching a target brand from each brand within 1 to ``max_horizon`` steps.

    Purchases are read once. Each additional horizon costs one join against the transition matrix.
    """
    edges = (
        _build_transitions(purchases, products)
        .groupBy("from_brand", "to_brand")
        .agg(F.sum("n").alias("n"))
    )
    edges = materialize(edges, "transitions")
    weight = F.when(F.isnotnull("to_brand"), F.col("n"))
    hit_probability = F.when(
        F.col("to_brand").isin(list(target_brands)), 1.0
    ).otherwise(F.col("probability"))
    probability = ratio_or_zero(F.sum(weight * hit_probability), F.sum(weight)).alias(
        "probability"
    )

    horizon_dfs = []
    reach_edges = edges.withColumn("probability", F.lit(0.0))
    for horizon in range(1, max_horizon + 1):
        reach = materialize(
            reach_edges.groupBy(F.col("from_brand").alias("brand")).agg(probability),
            "reach",
        )
        horizon_dfs.append(
            reach.select("brand", F.lit(horizon).alias("horizon"), "probability")
        )
        reach_edges = edges.join(
            broadcast_if_small(reach.withColumnRenamed("brand", "to_brand")),
            "to_brand",
            "left",
        )
    return reduce(DataFrame.union, horizon_dfs)
