"""Model quality metrics computed from the labelled rows of the score log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import MISSING
from nextbuy.functions.text import fill_missing
from nextbuy.operators import metrics, ranking, sketches
from nextbuy.operators.calibration import apply_calibration, fit_isotonic
from nextbuy.operators.skew import lookup_join
from nextbuy.sources.outputs import publish_table
from nextbuy.sources.tables import read_table
from nextbuy.sources.workspace import materialize, resolve_output_folder

BY_MODEL = ("model_name",)
PERCENTILES = (50, 75, 90, 95, 99)


def _read_labelled_scores(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "score_log").filter(
        F.isnotnull("score") & F.isnotnull("target")
    )


def confusion_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall, F1 and hard-label AUC per model."""
    return metrics.compute_class_metrics(_read_labelled_scores(spark, source), BY_MODEL)


def roc_auc_by_model(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact ROC-AUC of each model's predicted probabilities."""
    return metrics.roc_auc(_read_labelled_scores(spark, source), BY_MODEL)


def segment_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact ROC-AUC per model and country to identify underperforming segments.

    A customer with profiles in several countries counts once in each. Unknown customers are grouped under ``NA``.
    """
    users = read_table(spark, source, "users")
    countries = users.select(
        F.col("id").alias("user_id"), fill_missing("country").alias("country")
    ).distinct()
    scores = _read_labelled_scores(spark, source).select(
        "user_id", *BY_MODEL, "score", "target"
    )
    scores_with_country = (
        lookup_join(scores, countries, ["user_id"], "left")
        .fillna(MISSING, ["country"])
        .drop("user_id")
    )
    aucs = metrics.roc_auc(
        materialize(scores_with_country, "located-scores"), [*BY_MODEL, "country"]
    )
    n_rows = (F.col("n_positive") + F.col("n_negative")).alias("n_rows")
    return aucs.select(*BY_MODEL, "country", n_rows, "n_positive", "roc_auc")


def approx_roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each model's ROC-AUC to within 0.002 using quantile sketches, for logs too large to rank."""
    return sketches.estimate_auc(_read_labelled_scores(spark, source), BY_MODEL)


def auc_confidence_interval(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 95% ROC-AUC confidence interval for each model with at least ten rows per class."""
    return ranking.compute_auc_interval(_read_labelled_scores(spark, source), BY_MODEL)


def log_loss_by_model(spark: SparkSession, source: str) -> DataFrame:
    """Compute the unweighted and class-weighted log loss per model."""
    return metrics.compute_log_loss(_read_labelled_scores(spark, source), BY_MODEL)


def threshold_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves, with one point per distinct score."""
    return ranking.compute_curve_points(_read_labelled_scores(spark, source), BY_MODEL)


def best_f1_threshold(spark: SparkSession, source: str) -> DataFrame:
    """Find the decision threshold that maximizes each model's F1, and report the F1 at the default of 0.5."""
    return ranking.find_best_threshold(_read_labelled_scores(spark, source), BY_MODEL)


def gains_by_decile(spark: SparkSession, source: str) -> DataFrame:
    """Count the target-brand buyers captured in each score decile per model."""
    return ranking.compute_decile_gains(
        _read_labelled_scores(spark, source), BY_MODEL, tie_break="score_id"
    )


def calibration_bins(spark: SparkSession, source: str) -> DataFrame:
    """Compare predicted and observed rates to measure how much class weighting has inflated the scores."""
    return metrics.compute_reliability_curve(
        _read_labelled_scores(spark, source), BY_MODEL
    )


def isotonic_score_calibration(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit an isotonic score-to-probability mapping per model and write it to ``calibration``."""
    calibration = fit_isotonic(_read_labelled_scores(spark, source), BY_MODEL)
    return publish_table(
        calibration,
        f"{resolve_output_folder(spark, output, 'calibration')}/calibration",
    )


def calibrated_customer_scores(
    spark: SparkSession, source: str, calibration_path: str | None = None
) -> DataFrame:
    """Return each customer's latest score per model, with its calibrated purchase probability.

    The calibration is loaded from ``calibration_path`` if given, and otherwise fitted on the score log.
    """
    calibration = (
        spark.read.parquet(calibration_path)
        if calibration_path
        else isotonic_score_calibration(spark, source)
    )
    latest_scores = materialize(
        ranking.current_scores(read_table(spark, source, "score_log")), "current-scores"
    )
    return apply_calibration(latest_scores, calibration, BY_MODEL).select(
        *BY_MODEL, "user_id", "scored_at", "score", "calibrated"
    )


def approx_score_cutoffs(
    spark: SparkSession, source: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each model's percentile score cutoffs for offer targeting, including unlabelled rows."""
    scored = read_table(spark, source, "score_log").filter(F.isnotnull("score"))
    return sketches.estimate_cutoffs(scored, BY_MODEL, percentiles)
