"""Ranking evaluation: ROC and PR curves, thresholds, gains, confidence intervals and model agreement.

Inputs are the same as in ``metrics``: a DataFrame with a ``score`` column, and the grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.config import DECISION_THRESHOLD
from nextbuy.functions.numeric import (
    ratio_or_zero,
    deterministic_sum,
    total,
    integer_divide,
)
from nextbuy.operators.metrics import count_classes_by_score
from nextbuy.operators.ordered import COPIES, OrderedGroups, sum_over
from nextbuy.operators.skew import lookup_join
from nextbuy.sources.workspace import materialize

Z_SCORE_95 = 1.96
MIN_CLASS_ROWS_FOR_INTERVAL = 10


def _compute_cumulative_counts(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count ``tp`` and ``fp`` at or above each distinct score, plus the group's ``positives`` and ``negatives``."""
    counts = OrderedGroups(scored, group_cols, ["score"]).annotate(
        count_classes_by_score(scored, group_cols),
        aggregated_from=scored.withColumns(
            {"n_positive": F.col("target"), "n_negative": 1 - F.col("target")}
        ),
        positives_above=sum_over("n_positive", "after"),
        negatives_above=sum_over("n_negative", "after"),
        positives=sum_over("n_positive", "overall"),
        negatives=sum_over("n_negative", "overall"),
    )
    return counts.withColumns(
        {
            "tp": F.col("positives_above") + F.col("n_positive"),
            "fp": F.col("negatives_above") + F.col("n_negative"),
        }
    )


def compute_curve_points(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return _compute_cumulative_counts(scored, group_cols).select(
        *group_cols,
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide("tp", "positives").alias("recall"),
        F.try_divide("fp", "negatives").alias("false_positive_rate"),
    )


def find_best_threshold(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the highest score threshold that maximizes F1, along with the F1 at the default threshold."""
    n_selected = F.col("tp") + F.col("fp")
    candidate = F.struct(
        ratio_or_zero(2 * F.col("tp"), n_selected + F.col("positives")).alias(
            "f1_score"
        ),
        F.col("score").alias("threshold"),
        n_selected.alias("n_selected"),
        "tp",
    )
    above_default_threshold = F.col("score") > DECISION_THRESHOLD
    default_tp = total(F.when(above_default_threshold, F.col("n_positive")))
    default_fp = total(F.when(above_default_threshold, F.col("n_negative")))
    default_f1 = ratio_or_zero(
        2 * default_tp, default_tp + default_fp + F.sum("n_positive")
    )
    points = _compute_cumulative_counts(scored, group_cols)
    best = points.groupBy(*group_cols).agg(
        F.max(candidate).alias("best"), default_f1.alias("default_f1")
    )
    return best.select(
        *group_cols,
        "best.threshold",
        "best.n_selected",
        "best.tp",
        "best.f1_score",
        "default_f1",
    )


def compute_decile_gains(
    scored: DataFrame, group_cols: Sequence[str], tie_break: str
) -> DataFrame:
    """Compute row count, positives, cumulative gain and lift per decile. Decile 1 has the highest scores."""
    df = scored.select(
        *group_cols, "score", (-F.col("score")).alias("descending"), tie_break, "target"
    )
    groups = OrderedGroups(df, group_cols, ["descending", tie_break])
    ranked = groups.annotate(
        groups.fold_copies(df),
        start=sum_over(COPIES, "before"),
        n=sum_over(COPIES, "overall"),
    )

    # Duplicate rows occupy the ranks [start, end), which may span several deciles.
    start = F.col("start")
    end = F.col("start") + F.col(COPIES)
    n = F.col("n")
    decile = F.col("decile")
    spanned_deciles = F.sequence(
        integer_divide(10 * start, n) + 1, integer_divide(10 * (end - 1), n) + 1
    )
    decile_start, decile_end = (
        integer_divide(boundary * n + 9, F.lit(10)) for boundary in (decile - 1, decile)
    )
    rows_in_decile = F.least(end, decile_end) - F.greatest(start, decile_start)
    deciles = (
        ranked.withColumn("decile", F.explode(spanned_deciles))
        .groupBy(*group_cols, "decile")
        .agg(
            F.sum(rows_in_decile).alias("n_rows"),
            F.sum(rows_in_decile * F.col("target")).alias("n_positive"),
            F.min("score").alias("min_score"),
        )
    )

    group_window = Window.partitionBy(*group_cols)
    positives = F.sum("n_positive").over(group_window)
    base_rate = positives / F.sum("n_rows").over(group_window)
    return deciles.withColumns(
        {
            "decile": decile.cast("int"),
            "captured": F.try_divide(
                F.sum("n_positive").over(group_window.orderBy("decile")), positives
            ),
            "lift": F.try_divide(F.col("n_positive") / F.col("n_rows"), base_rate),
        }
    )


def compute_auc_interval(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC-AUC with its standard error and 95% confidence interval, following DeLong et al. (1988).

    A row's placement value is the fraction of the opposite class it is correctly ranked against. The standard
    error is derived from the variance of the placement values in each class, so no resampling is needed.
    """
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    negatives_outranked = F.col("negatives") - F.col("fp") + negatives / 2
    positive_placement = F.try_divide(negatives_outranked, "negatives")
    negative_placement = F.try_divide(F.col("tp") - positives / 2, "positives")
    sums = (
        _compute_cumulative_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            deterministic_sum(positives * negatives_outranked, decimals=1).alias(
                "wins"
            ),
            deterministic_sum(positives * positive_placement**2, decimals=20).alias(
                "positive_squares"
            ),
            deterministic_sum(negatives * negative_placement**2, decimals=20).alias(
                "negative_squares"
            ),
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
        )
    )
    auc = F.col("wins") / (positives.cast("double") * negatives)

    def variance_of_mean(sum_squares_col: str, n_rows: Column) -> Column:
        return F.greatest(F.col(sum_squares_col) / n_rows - auc**2, F.lit(0.0)) / (
            n_rows - 1
        )

    std_err = F.sqrt(
        variance_of_mean("positive_squares", positives)
        + variance_of_mean("negative_squares", negatives)
    )
    return sums.filter(
        F.least(positives, negatives) >= MIN_CLASS_ROWS_FOR_INTERVAL
    ).select(
        *group_cols,
        positives,
        negatives,
        auc.alias("roc_auc"),
        std_err.alias("std_error"),
        F.greatest(auc - Z_SCORE_95 * std_err, F.lit(0.0)).alias("ci_low"),
        F.least(auc + Z_SCORE_95 * std_err, F.lit(1.0)).alias("ci_high"),
    )


def current_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest ``score`` and its ``scored_at`` per model and customer. Null timestamps sort as oldest."""
    valid_scores = score_log.filter(F.isnotnull("user_id") & F.isnotnull("score"))
    latest_record = F.max(F.struct("scored_at", "score_id", "score")).alias("last")
    latest_scores = valid_scores.groupBy("model_name", "user_id").agg(latest_record)
    return latest_scores.select("model_name", "user_id", "last.score", "last.scored_at")


def get_top_customers(scores: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-scoring customers per model, with their rank in ``position``.

    For a small ``top_n``, Spark's window group limit keeps only that many rows per model in each task before
    the shuffle. The optimization doesn't apply to larger values, so those are ranked in slices.
    """
    if top_n <= int(
        scores.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank_window = Window.partitionBy("model_name").orderBy(
            F.desc("score"), "user_id"
        )
        ranked = scores.withColumn("position", F.row_number().over(rank_window))
    else:
        df = materialize(scores, "current-scores").withColumn(
            "descending", -F.col("score")
        )
        groups = OrderedGroups(df, ["model_name"], ["descending", "user_id"])
        ranked = groups.annotate(df, ahead=sum_over(F.lit(1), "before")).withColumn(
            "position", F.col("ahead") + 1
        )
    return ranked.filter(F.col("position") <= top_n).select(
        *scores.columns, F.col("position").cast("int")
    )


def compute_model_agreement(scores: DataFrame) -> DataFrame:
    """Compute disagreements, mean absolute difference and Spearman correlation per model pair on shared customers.

    ``scores`` has one row per model and customer, so each collected array is bounded by the number of models.
    """
    by_user = scores.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("model_name", "score"))).alias("all")
    )
    exploded = by_user.select("all", F.posexplode("all").alias("index", "a"))
    pairs = exploded.select(
        "a", F.explode(F.slice("all", F.col("index") + 2, F.size("all"))).alias("b")
    )
    pair_cols = ["model_a", "model_b"]
    shared = pairs.select("a.model_name", "b.model_name", "a.score", "b.score").toDF(
        *pair_cols, "score_a", "score_b"
    )
    shared = materialize(shared, "shared-customers")

    ranks = materialize(
        _compute_centred_ranks(
            shared.unpivot(pair_cols, None, "side", "score"), [*pair_cols, "side"]
        ),
        "score-ranks",
    )
    for score_col, rank_col in (("score_a", "rank_a"), ("score_b", "rank_b")):
        side_ranks = (
            ranks.filter(F.col("side") == score_col)
            .select(*pair_cols, "score", "rank")
            .toDF(*pair_cols, score_col, rank_col)
        )
        shared = lookup_join(shared, side_ranks, [*pair_cols, score_col], "inner")

    score_a, score_b, rank_a, rank_b = map(
        F.col, ("score_a", "score_b", "rank_a", "rank_b")
    )
    return shared.groupBy(*pair_cols).agg(
        F.count("*").alias("n_users"),
        F.count_if(
            (score_a > DECISION_THRESHOLD) != (score_b > DECISION_THRESHOLD)
        ).alias("n_disagree"),
        F.avg(F.abs(score_a - score_b)).alias("mean_gap"),
        F.try_divide(
            F.sum(rank_a * rank_b), F.sqrt(F.sum(rank_a**2) * F.sum(rank_b**2))
        ).alias("rank_correlation"),
    )


def _compute_centred_ranks(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the average ``rank`` of each distinct score, centred on the mean rank of its group."""
    counts = scores.groupBy(*group_cols, "score").count()
    ranked = OrderedGroups(scores, group_cols, ["score"]).annotate(
        counts,
        aggregated_from=scores.withColumn("count", F.lit(1)),
        below=sum_over("count", "before"),
        n=sum_over("count", "overall"),
    )
    return ranked.select(
        *group_cols,
        "score",
        (F.col("below") + (F.col("count") - F.col("n")) / 2).alias("rank"),
    )
