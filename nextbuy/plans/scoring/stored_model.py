"""Jobs that use a saved model without retraining it.

The model is loaded from the dataset's ``saved_trees`` table or from a ``model`` folder written by a training job.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import FEATURES, TEST, TEXT_FEATURES, VALIDATION
from nextbuy.functions.numeric import sigmoid
from nextbuy.functions.text import last_token
from nextbuy.models import scoring
from nextbuy.models.learning_curve import (
    auc_by_round,
    find_best_round,
    curve_to_dataframe,
    compute_learning_curve,
)
from nextbuy.models.trees import TreeModel, load_model, resolve_model, save_model
from nextbuy.operators.histories import build_bags
from nextbuy.operators.metrics import roc_auc
from nextbuy.operators.purchases import join_products_with_defaults, is_target
from nextbuy.operators.replay import compute_point_in_time_margins
from nextbuy.operators.splitting import filter_split
from nextbuy.plans.shop import ShopDataset
from nextbuy.sources.csv_files import read_examples
from nextbuy.sources.outputs import (
    publish_table,
    publish_metrics,
    require_disjoint_paths,
)
from nextbuy.sources.tables import CATALOG_PREFIX, read_table, table_path
from nextbuy.sources.workspace import (
    create_local_dataframe,
    materialize,
    resolve_output_folder,
    releasing_intermediates,
)

# Evaluation report metrics, with the defaults used for an empty test split.
EMPTY_EVALUATION = {
    "roc_auc": None,
    "accuracy": None,
    "precision": 0.0,
    "recall": 0.0,
    "f1_score": 0.0,
}


def _load_model_checked(
    spark: SparkSession, source: str, model_path: str | None, *output_paths: str
) -> TreeModel:
    """Load the model after checking that no output path overlaps the model path."""
    if model_path or not source.startswith(CATALOG_PREFIX):
        require_disjoint_paths(
            spark, model_path or table_path(source, "saved_trees"), *output_paths
        )
    return resolve_model(spark, source, model_path)


def evaluate_saved_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """ROC-AUC, accuracy, precision, recall and F1 on the test examples, also as ``evaluation.json``."""
    output_path = (
        f"{resolve_output_folder(spark, output, 'evaluation')}/evaluation.json"
    )
    model = _load_model_checked(spark, source, model_path, output_path)
    return _evaluate(
        model, filter_split(read_table(spark, source, "examples"), TEST), output_path
    )


def evaluate_on_file(
    spark: SparkSession, model_path: str, test_path: str, output: str | None = None
) -> DataFrame:
    """Evaluate a stored model on a CSV file or folder of examples, and write ``evaluation.json``."""
    output_path = (
        f"{resolve_output_folder(spark, output, 'evaluation')}/evaluation.json"
    )
    require_disjoint_paths(spark, model_path, test_path, output_path)
    with releasing_intermediates():
        test_examples = read_examples(spark, test_path).withColumn("split", F.lit(TEST))
        return _evaluate(load_model(spark, model_path), test_examples, output_path)


def _evaluate(
    model: TreeModel, test_examples: DataFrame, output_path: str
) -> DataFrame:
    spark = test_examples.sparkSession
    with releasing_intermediates():
        metrics_row = scoring.compute_metrics_by_split(
            scoring.materialize_margins(test_examples, model)
        ).first()
    metrics_row = metrics_row or {"n_rows": 0, **EMPTY_EVALUATION}
    metrics = {name: metrics_row[name] for name in EMPTY_EVALUATION}
    publish_metrics(spark, metrics, output_path)
    schema = ", ".join(["n_rows bigint", *[f"{name} double" for name in metrics]])
    return create_local_dataframe(
        spark, [(metrics_row["n_rows"], *metrics.values())], schema
    )


def saved_model_predictions(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Return the margin, probability and predicted class for each example."""
    scored = scoring.with_scores(
        read_table(spark, source, "examples"),
        _load_model_checked(spark, source, model_path),
    )
    return scored.select(
        "example_id", "split", "target", "margin", "score", "prediction"
    )


def score_customers_saved_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score every customer with purchases from raw order lines, and publish the ``scores`` table."""
    output_path = f"{resolve_output_folder(spark, output, 'customer-scores')}/scores"
    model = _load_model_checked(spark, source, model_path, output_path)
    shop = ShopDataset(spark, source)
    return publish_table(
        scoring.customer_scores(
            build_bags(shop.purchases, shop.products), shop.users, model
        ),
        output_path,
    )


def backfill_score_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Backfill each customer's point-in-time score just before each purchase, with the actual outcome.

    Only purchases made and loaded by that time are used, so later purchases never change a row. Publishes
    the ``score_history`` table.
    """
    output_path = (
        f"{resolve_output_folder(spark, output, 'score-history')}/score_history"
    )
    model = _load_model_checked(spark, source, model_path, output_path)
    shop = ShopDataset(spark, source)
    condition_tokens = create_local_dataframe(
        spark,
        [condition[:2] for condition in model.conditions],
        "feature string, token string",
    )

    def compute_margins(histories: DataFrame) -> DataFrame:
        return scoring.customer_scores(histories, shop.users, model, "known_at").drop(
            "score"
        )

    with releasing_intermediates():
        margins = compute_point_in_time_margins(
            shop.purchases, shop.products, condition_tokens, compute_margins
        )
        score_history = join_products_with_defaults(margins, shop.products).select(
            *margins.drop("product_id").columns,
            sigmoid(F.col("margin")).alias("score"),
            is_target(last_token("brand"), shop.target_brands).alias("target"),
        )
        return publish_table(score_history, output_path)


def saved_model_learning_curve(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Compute train loss, validation loss and validation ROC-AUC per boosting round, and write ``training_log``."""
    output_path = (
        f"{resolve_output_folder(spark, output, 'learning-curve')}/training_log"
    )
    curve = compute_learning_curve(
        _load_model_checked(spark, source, model_path, output_path),
        read_table(spark, source, "examples"),
    )
    return publish_table(curve_to_dataframe(spark, curve), output_path)


def best_round_truncation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Save a copy of the model truncated to its best validation round, and report each split's AUCs."""
    output_path = f"{resolve_output_folder(spark, output, 'shortened')}/model"
    model = _load_model_checked(spark, source, model_path, output_path)
    examples = read_table(spark, source, "examples")
    best_round = find_best_round(
        auc_by_round(model, filter_split(examples, VALIDATION))
    )
    save_model(spark, model.up_to(best_round), output_path)
    split_metrics = scoring.compute_metrics_by_split(
        scoring.materialize_margins(examples, model.up_to(best_round))
    )
    return split_metrics.select(
        "split",
        F.lit(best_round).cast("bigint").alias("best_tree_no"),
        "roc_auc",
        "label_auc",
    )


def feature_ablation_auc(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Compare the full model's test ROC-AUC with its ROC-AUC when each feature's split conditions are forced to false."""
    model = _load_model_checked(spark, source, model_path)
    test_examples = filter_split(read_table(spark, source, "examples"), TEST)
    margins = test_examples.select(
        "target", scoring.ablated_margins(model).alias("margins")
    ).select("target", "margins.*")
    aucs = roc_auc(
        materialize(margins, "ablations").unpivot("target", None, "without", "score"),
        ["without"],
    )

    condition_counts = Counter(
        condition.feature for tree in model.trees for condition in tree.conditions
    )
    feature_structs = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.lit(condition_counts[feature]).cast("bigint").alias("n_tests"),
            F.col("aucs")["full"].alias("full_auc"),
            F.col("aucs")[feature].alias("ablated_auc"),
        )
        for feature in FEATURES
    ]
    auc_map = aucs.agg(
        F.map_from_entries(F.collect_list(F.struct("without", "roc_auc"))).alias("aucs")
    )
    return auc_map.select(F.inline(F.array(*feature_structs)))


def score_attributions(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Decompose each example's margin into a base margin plus the exact Shapley value of each feature."""
    model = _load_model_checked(spark, source, model_path)
    attributions = read_table(spark, source, "examples").select(
        "example_id", scoring.shapley_values(model).alias("by")
    )
    return attributions.select(
        "example_id",
        F.lit(scoring.base_margin(model)).alias("base_margin"),
        *[
            F.col("by")[feature].alias(f"by_{feature}")
            for feature in ("age", *TEXT_FEATURES)
        ],
    )


def feature_importance(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Compute each feature's importance as its mean absolute Shapley value on the margin scale."""
    attributions = score_attributions(spark, source, model_path)
    mean_abs_values = attributions.agg(
        *[F.avg(F.abs(f"by_{feature}")).alias(feature) for feature in FEATURES]
    )
    importances = mean_abs_values.withColumn("all", sum(map(F.col, FEATURES))).unpivot(
        "all", FEATURES, "feature", "importance"
    )
    return importances.select(
        "feature", "importance", F.try_divide("importance", "all").alias("share")
    )
