"""Job that runs splitting, training and evaluation, passing data between steps through files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import TEST, TRAIN, VALIDATION
from nextbuy.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from nextbuy.plans.preparation.hand_over import split_dataset_csv
from nextbuy.plans.scoring.stored_model import EMPTY_EVALUATION, evaluate_on_file
from nextbuy.plans.training.classifier import train_on_files
from nextbuy.sources.csv_files import get_split_paths
from nextbuy.sources.workspace import resolve_output_folder


def split_train_evaluate_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    csv_files: bool = False,
) -> DataFrame:
    """Split a CSV dataset into three files, train on those files, and evaluate the saved model on the test file.

    The steps are ``split_dataset_csv``, ``train_on_files`` and ``evaluate_on_file``. They write ``splits``,
    ``training`` and ``evaluation`` under ``output`` and share only file paths. Returns the score of every
    valid record, with the five test metrics populated on the test rows.
    """
    folder = resolve_output_folder(spark, output, "hand-over")
    paths = get_split_paths(f"{folder}/splits")
    split_dataset_csv(
        spark, source, f"{folder}/splits", seed=settings.seed, csv_files=csv_files
    )
    predictions = train_on_files(
        spark,
        paths[TRAIN],
        paths[VALIDATION],
        paths[TEST],
        f"{folder}/training",
        settings,
    )
    evaluation = evaluate_on_file(
        spark, f"{folder}/training/model", paths[TEST], f"{folder}/evaluation"
    ).first()

    is_test = F.col("split") == TEST
    metric_cols = [
        F.when(is_test, evaluation[name]).cast("double").alias(name)
        for name in EMPTY_EVALUATION
    ]
    return predictions.select(
        "line_id", "split", "target", "score", "prediction", *metric_cols
    )
