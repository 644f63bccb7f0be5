"""Binary classification metrics, computed per group.

Functions take a DataFrame with a non-null ``score`` and a ``target`` of 0 or 1, plus the names of
the grouping columns, such as a model or a split. Ranking metrics first aggregate to one row per
distinct score, so tied scores add no cost regardless of their number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.config import DECISION_THRESHOLD
from nextbuy.functions.numeric import ratio_or_zero, total
from nextbuy.operators.ordered import SLICE, OrderedGroups

MIN_PROBABILITY = 1e-15
CALIBRATION_BINS = 10


def confusion_counts(predicted: Column) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``, ignoring rows with a null target."""
    actual = F.col("target") == 1
    conditions = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
        "tn": ~predicted & ~actual,
    }
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def with_class_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, F1 and ``label_auc``, the ROC-AUC of the hard predictions."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            "label_auc": (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2,
        }
    )


def compute_class_metrics(
    scored: DataFrame, group_cols: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute confusion counts and derived metrics, predicting 1 for scores strictly above ``threshold``."""
    return with_class_metrics(
        scored.groupBy(*group_cols).agg(*confusion_counts(F.col("score") > threshold))
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions for ``n_positive`` and ``n_negative``."""
    return [
        F.count_if(F.col("target") == 1).alias("n_positive"),
        F.count_if(F.col("target") == 0).alias("n_negative"),
    ]


def count_classes_by_score(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_positive`` and ``n_negative`` per group and distinct score."""
    return scored.groupBy(*group_cols, "score").agg(*class_counts())


def roc_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ``roc_auc`` with ``n_positive`` and ``n_negative``; the AUC is null if a class is absent.

    The AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting as
    half. Pairs are counted without being materialized.
    """
    groups = OrderedGroups(scored, group_cols, ["score"])
    bands = merge_bands(
        score_counts_to_bands(
            groups.with_slice(count_classes_by_score(scored, group_cols))
        ),
        groups.task_key,
        "score",
    )
    if groups.has_heavy_groups:
        bands = merge_bands(bands, group_cols, SLICE)
    return compute_band_auc(bands)


def compute_overall_auc(scored: DataFrame) -> float | None:
    """Return the exact ROC-AUC over all rows, or None if either class is absent."""
    auc_row = roc_auc(scored.withColumn("everyone", F.lit(0)), ["everyone"]).first()
    return auc_row.roc_auc if auc_row else None


def score_counts_to_bands(counts: DataFrame) -> DataFrame:
    """Convert each distinct score to a *band*, a score range.

    ``wins`` counts the concordant pairs within a band, with ties counting as half.
    """
    return counts.withColumn("wins", F.col("n_positive") / 2 * F.col("n_negative"))


def merge_bands(bands: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Merge the bands of each key into a single band. Each key's bands must fit in one task."""
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_lower_negatives = F.coalesce(
        F.sum("n_negative").over(preceding_window), F.lit(0)
    ).cast("double")
    updated_bands = bands.withColumn(
        "wins", F.col("wins") + F.col("n_positive") * n_lower_negatives
    )
    return updated_bands.groupBy(*key_cols).agg(
        *[F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")]
    )


def compute_band_auc(bands: DataFrame) -> DataFrame:
    """Replace each band's ``wins`` with its ``roc_auc``."""
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return bands.withColumn("roc_auc", F.try_divide("wins", n_pairs)).drop("wins")


def compute_log_loss(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute mean log loss, unweighted and with square-root-balanced class weights, in one aggregation."""
    is_positive = F.col("target") == 1
    likelihood = F.when(is_positive, F.col("score")).otherwise(1 - F.col("score"))
    loss = -F.log(F.greatest(likelihood, F.lit(MIN_PROBABILITY)))
    class_totals = scored.groupBy(*group_cols).agg(
        *class_counts(),
        total(F.when(is_positive, loss)).alias("positive_loss"),
        total(F.when(~is_positive, loss)).alias("negative_loss"),
    )
    # Each row in a class of size n has weight sqrt(max_n / n), and sqrt(max_n) cancels out of the weighted mean.
    sqrt_n_positive = F.sqrt("n_positive")
    sqrt_n_negative = F.sqrt("n_negative")
    positive_loss = F.col("positive_loss")
    negative_loss = F.col("negative_loss")
    weighted_loss = ratio_or_zero(positive_loss, sqrt_n_positive) + ratio_or_zero(
        negative_loss, sqrt_n_negative
    )
    n_rows = F.col("n_positive") + F.col("n_negative")
    return class_totals.select(
        *group_cols,
        n_rows.alias("n_rows"),
        ((positive_loss + negative_loss) / n_rows).alias("log_loss"),
        (weighted_loss / (sqrt_n_positive + sqrt_n_negative)).alias(
            "weighted_log_loss"
        ),
    )


def compute_reliability_curve(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the mean score, observed positive rate and Brier score in ten equal-width probability bins."""
    score_bin = F.least(
        F.floor(CALIBRATION_BINS * F.col("score")), F.lit(CALIBRATION_BINS - 1)
    )
    return scored.groupBy(*group_cols, score_bin.cast("int").alias("bin")).agg(
        F.count("*").alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.avg("target").alias("target_rate"),
        F.avg((F.col("score") - F.col("target")) ** 2).alias("brier"),
    )
