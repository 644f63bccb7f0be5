"""Jobs that train the classifier using existing train, validation and test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import CATEGORICAL_COLUMNS, KEY_COLUMNS, TEST, TRAIN, VALIDATION
from nextbuy.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from nextbuy.models.scoring import lookup_target_rates, with_scores
from nextbuy.models.training import train
from nextbuy.models.trees import load_model
from nextbuy.operators.metrics import compute_class_metrics
from nextbuy.sources.csv_files import read_splits
from nextbuy.sources.outputs import publish_table, publish_metrics
from nextbuy.sources.tables import read_table
from nextbuy.sources.workspace import (
    materialize,
    resolve_output_folder,
    releasing_intermediates,
)

# Maps each split to its key in scores.json.
SCORE_KEYS = {TRAIN: "train", VALIDATION: "eval", TEST: "test"}


def train_and_save_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Fit the class-weighted boosted classifier on ``examples``, save it, and score all three splits.

    Writes ``model`` (truncated to its best validation round, with its encodings), ``settings.json``,
    ``training_log``, ``predictions``, and ``scores.json`` with each split's hard-label ROC-AUC.
    """
    folder = resolve_output_folder(spark, output, "training")
    return train_into(folder, read_table(spark, source, "examples"), settings).drop(
        "margin"
    )


def train_with_target_statistics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train and save the classifier, and return each example's saved target rates with its score.

    The trees are fitted on rates that exclude each example's own label. The saved rates returned here
    are computed from all train examples. Both the rates and the scores come from the reloaded model.
    """
    folder = resolve_output_folder(spark, output, "training")
    examples = read_table(spark, source, "examples")
    train_into(folder, examples, settings)
    model = load_model(spark, f"{folder}/model")
    scored = with_scores(examples, model).withColumn(
        "rates", lookup_target_rates(model)
    )
    rate_columns = [
        F.col("rates")[name].alias(f"{name}_rate") for name in CATEGORICAL_COLUMNS
    ]
    return scored.select("example_id", "split", "target", *rate_columns, "score")


def train_on_files(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    test_path: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train and save the classifier from three CSV files or folders, such as those written by the split jobs."""
    with releasing_intermediates():
        examples = read_splits(
            spark, {TRAIN: train_path, VALIDATION: validation_path, TEST: test_path}
        )
        return train_into(
            resolve_output_folder(spark, output, "training"),
            materialize(examples, "examples"),
            settings,
        )


def train_into(
    folder: str, examples: DataFrame, settings: BoostingSettings
) -> DataFrame:
    """Train on pre-split examples, write all artifacts to ``folder``, and return the reloaded model's predictions."""
    spark = examples.sparkSession
    train(examples, settings).save(spark, folder)
    key_columns = [name for name in KEY_COLUMNS if name in examples.columns]
    scored = with_scores(examples, load_model(spark, f"{folder}/model"))
    scored = scored.select(
        *key_columns, "split", "target", "margin", "score", "prediction"
    )
    predictions = publish_table(scored, f"{folder}/predictions")

    split_predictions = predictions.filter(predictions["split"].isin(*SCORE_KEYS))
    label_auc = dict(
        compute_class_metrics(split_predictions, ["split"])
        .select("split", "label_auc")
        .collect()
    )
    publish_metrics(
        spark,
        {key: label_auc.get(split) for split, key in SCORE_KEYS.items()},
        f"{folder}/scores.json",
    )
    return predictions
