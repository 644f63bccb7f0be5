"""Single-pass estimates using Spark's mergeable sketches. Only sketches are shuffled, not input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.functions.numeric import total, integer_divide
from nextbuy.operators.metrics import (
    compute_band_auc,
    merge_bands,
    score_counts_to_bands,
)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With n quantiles per class, the AUC error is at most 1 / n + 2 / QUANTILE_ACCURACY, here 0.0012.
AUC_QUANTILES = 1_000
# 2^14 registers give a standard error of 0.8% on a distinct count.
HLL_REGISTER_BITS = 14
# Tracking this many tokens bounds each count's error at 0.05% of total occurrences.
TRACKED_TOKENS = 6_000

_CLASSES = {"n_positive": 1, "n_negative": 0}


def estimate_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return exact class counts and ``approx_auc``, the ROC-AUC of evenly spaced per-class quantiles.

    The quantiles are observed scores, so the estimate holds for both tightly clustered and heavily tied scores.
    """
    levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / AUC_QUANTILES}D' for i in range(AUC_QUANTILES))})"
    )
    class_stats = scored.groupBy(*group_cols, "target").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("score", levels, QUANTILE_ACCURACY).alias("quantiles"),
    )
    quantiles = class_stats.select(
        *group_cols, "target", "n_rows", F.explode("quantiles").alias("score")
    )

    # Weight each quantile by its class size, so exact class counts can be recovered without another pass.
    weights = {
        name: total(F.when(F.col("target") == target, F.col("n_rows")))
        for name, target in _CLASSES.items()
    }
    points = quantiles.groupBy(*group_cols, "score").agg(
        *[weight.alias(name) for name, weight in weights.items()]
    )
    class_counts = [
        integer_divide(F.col(name), F.lit(AUC_QUANTILES)).alias(name)
        for name in _CLASSES
    ]
    estimates = compute_band_auc(
        merge_bands(score_counts_to_bands(points), group_cols, "score")
    )
    return estimates.select(
        *group_cols, *class_counts, F.col("roc_auc").alias("approx_auc")
    )


def estimate_cutoffs(
    scored: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate score at each percentile as ``cutoff``, with the exact score count."""
    levels = [percentile / 100 for percentile in percentiles]
    aggregated = scored.groupBy(*group_cols).agg(
        F.lit(list(percentiles)).alias("percentile"),
        F.count("*").alias("n_scores"),
        F.percentile_approx("score", levels, QUANTILE_ACCURACY).alias("cutoff"),
    )
    cutoffs = aggregated.select(
        *group_cols, "n_scores", F.inline(F.arrays_zip("percentile", "cutoff"))
    )
    return cutoffs.select(*group_cols, "percentile", "n_scores", "cutoff")


def estimate_distinct_buyers(purchases: DataFrame) -> DataFrame:
    """Count purchases and estimate distinct buyers per brand and ``year``. A null year marks the all-years rollup."""
    yearly = purchases.groupBy("brand", F.year("purchased_at").alias("year")).agg(
        F.count("*").alias("n_purchases"),
        F.hll_sketch_agg("user_id", HLL_REGISTER_BITS).alias("buyers"),
    )
    return yearly.groupingSets([("brand", "year"), ("brand",)], "brand", "year").agg(
        F.sum("n_purchases").alias("n_purchases"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )


def estimate_frequent_tokens(occurrences: DataFrame, min_share: float) -> DataFrame:
    """Return the tokens whose estimated count is at least ``min_share`` of their feature's occurrences."""
    aggregated = occurrences.groupBy("feature").agg(
        _approx_top_k("token", int(1 / min_share) + 1).alias("top"),
        F.count("*").alias("total_occurrences"),
    )
    top_tokens = aggregated.select(
        "feature",
        F.inline("top").alias("token", "approx_occurrences"),
        "total_occurrences",
    )
    return top_tokens.filter(
        F.col("approx_occurrences") >= min_share * F.col("total_occurrences")
    )


def _approx_top_k(column: str, k: int) -> Column:
    return F.call_function(
        "approx_top_k", F.col(column), F.lit(k), F.lit(max(TRACKED_TOKENS, k))
    )
