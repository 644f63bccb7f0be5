"""Model selection: cross-validation, hyperparameter tuning and a logistic regression baseline."""

import statistics
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import TEST, TRAIN
from nextbuy.models import linear
from nextbuy.models.boosting import (
    DEFAULT_BOOSTING,
    BoostingSettings,
    fit_boosted_trees_per_dataset,
)
from nextbuy.models.scoring import model_auc, with_scores
from nextbuy.models.training import train_models
from nextbuy.operators.metrics import roc_auc
from nextbuy.operators.splitting import filter_split
from nextbuy.sources.outputs import publish_table, publish_metrics
from nextbuy.sources.tables import read_table
from nextbuy.sources.workspace import create_local_dataframe, resolve_output_folder

TRIALS_SCHEMA = "depth int, learning_rate double, best_round int, validation_auc double, is_best boolean, test_auc double"


def cross_validated_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    n_folds: int = 5,
) -> DataFrame:
    """Compute out-of-fold scores for all non-test examples and report the ROC-AUC per fold.

    Each model keeps all its boosting rounds, since selecting a round on the held-out fold would leak its labels.
    """
    folder = resolve_output_folder(spark, output, "cross-validation")
    examples = read_table(spark, source, "examples").filter(F.col("split") != TEST)
    examples = examples.withColumn(
        "fold", F.pmod("example_id", F.lit(n_folds)).cast("int")
    )
    models = fit_boosted_trees_per_dataset(
        [examples.filter(F.col("fold") != fold) for fold in range(n_folds)], settings
    )
    scored_folds = [
        with_scores(examples.filter(F.col("fold") == fold), model)
        for fold, model in enumerate(models)
    ]
    scored_examples = reduce(DataFrame.union, scored_folds).select(
        "example_id", "fold", "target", "score"
    )
    scores = publish_table(scored_examples, f"{folder}/scores")
    auc_by_fold = dict(
        sorted(roc_auc(scores, ["fold"]).select("fold", "roc_auc").dropna().collect())
    )
    metrics = {
        **{f"fold_{fold}_auc": auc for fold, auc in auc_by_fold.items()},
        "mean_auc": statistics.fmean(auc_by_fold.values()) if auc_by_fold else None,
        "auc_std_deviation": (
            statistics.stdev(auc_by_fold.values()) if len(auc_by_fold) > 1 else None
        ),
    }
    publish_metrics(spark, metrics, f"{folder}/report.json")
    return scores


def tune_boosting_settings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.03, 0.1),
) -> DataFrame:
    """Grid search depth and learning rate on the validation split; test and save only the best model.

    Ties are broken by lower depth, then by lower learning rate.
    """
    examples = read_table(spark, source, "examples")
    grid = product(sorted(depths), sorted(learning_rates))
    trials = train_models(
        examples,
        [replace(settings, depth=depth, learning_rate=rate) for depth, rate in grid],
    )
    best_trial = max(trials, key=lambda trial: trial.validation_auc or 0.0)
    best_trial.save(spark, resolve_output_folder(spark, output, "tuning"))
    test_auc = model_auc(filter_split(examples, TEST), best_trial.model)
    rows = [
        (
            trial.settings.depth,
            trial.settings.learning_rate,
            trial.n_trees,
            trial.validation_auc,
            trial is best_trial,
            test_auc if trial is best_trial else None,
        )
        for trial in trials
    ]
    return create_local_dataframe(spark, rows, TRIALS_SCHEMA)


def logistic_baseline(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    penalty: float = linear.L2_PENALTY,
) -> DataFrame:
    """Score all examples with a regularised logistic regression and save its ``coefficients`` by feature name.

    The fit has a unique solution, which makes it a reproducible baseline for the boosted trees.
    """
    examples = read_table(spark, source, "examples")
    model = linear.fit_linear(filter_split(examples, TRAIN), penalty)
    publish_table(
        linear.coefficients_to_dataframe(spark, model),
        f"{resolve_output_folder(spark, output, 'linear')}/coefficients",
    )
    return linear.with_linear_scores(examples, model).select(
        "example_id", "split", "score"
    )
