"""Resumable pipeline that builds and splits the dataset, trains a model and logs its metrics."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import EXAMPLE_KEY, EXCLUDED_STATUS, SPLITS
from nextbuy.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from nextbuy.models.scoring import compute_metrics_by_split
from nextbuy.operators.parsing import METRIC_NAMES
from nextbuy.operators.splitting import stratified_split
from nextbuy.plans.evaluation.run_metrics import METRICS_SCHEMA, open_metrics_table
from nextbuy.plans.shop import ShopDataset
from nextbuy.plans.training.classifier import train_into
from nextbuy.sources import files
from nextbuy.sources.outputs import publishing, publish_metrics
from nextbuy.sources.tables import EXAMPLE_COLUMNS, as_ddl
from nextbuy.sources.workspace import (
    create_local_dataframe,
    resolve_output_folder,
    releasing_intermediates,
)

log = logging.getLogger(__name__)

DATASET_SCHEMA = as_ddl({"user_id": "bigint", **EXAMPLE_COLUMNS})


class _PipelineRun:
    """Runs pipeline stages, publishing each stage's output folder on completion.

    Each stage records the ID of the upstream output it was built from. Rerunning a stage therefore
    invalidates all downstream stages, even if the run is interrupted before reaching them.
    """

    def __init__(self, spark: SparkSession, folder: str, fresh: bool):
        self._spark = spark
        self._folder = folder
        self._fresh = fresh
        self._previous_output: str | None = None

    def stage(self, name: str, write_fn: Callable[[str], object], **parameters) -> None:
        """Call ``write_fn`` with a staging path, unless the stage already completed with the same inputs."""
        destination = f"{self._folder}/{name}"
        inputs = {"built_on": self._previous_output, **parameters}
        manifest = None
        if not self._fresh and files.exists(self._spark, f"{destination}/_stage.json"):
            manifest = files.read_json(self._spark, f"{destination}/_stage.json")
        if manifest and manifest["inputs"] == inputs:
            log.info("stage %s is already finished", name)
        else:
            manifest = {"output": uuid.uuid4().hex, "inputs": inputs}
            with releasing_intermediates(), publishing(
                self._spark, destination
            ) as staging:
                write_fn(staging)
                files.create_json(self._spark, f"{staging}/_stage.json", manifest)
        self._previous_output = manifest["output"]


def end_to_end_training_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    excluded_status: str = EXCLUDED_STATUS,
    target_brands: Sequence[str] | None = None,
    compact: bool = False,
    run_id: int | None = None,
    metrics_table: str | None = None,
    fresh: bool = False,
) -> DataFrame:
    """Train and save a model from the raw tables, log its metrics, and return the metrics per split.

    The stages write ``dataset``, ``splits``, ``training`` and ``metrics`` under ``output``, each reading
    the previous stage's output. Rerunning with the same ``output`` skips completed stages unless
    ``fresh`` is set; changing the boosting settings retrains on the existing splits. Metrics are logged
    under ``run_id`` in the run's own table, or in a shared ``metrics_table``, which requires an explicit
    ``run_id``. If ``compact`` is set, the dataset matches that of ``compact_training_dataset``.
    """
    if metrics_table and run_id is None:
        raise ValueError(
            "a shared metrics_table needs a run_id, or runs would overwrite each other's scores"
        )
    run_id = 1 if run_id is None else run_id
    folder = resolve_output_folder(spark, output, "run")
    shop = ShopDataset(spark, source, excluded_status, target_brands)

    def build_dataset(staging: str) -> None:
        shop.examples(compact).write.parquet(staging)

    def split_dataset(staging: str) -> None:
        dataset = spark.read.schema(DATASET_SCHEMA).parquet(f"{folder}/dataset")
        split_result = stratified_split(dataset, EXAMPLE_KEY, settings.seed)
        split_result.examples.write.parquet(staging, partitionBy="split")
        publish_metrics(spark, split_result.sizes, f"{staging}/_sizes.json")

    def train_model(staging: str) -> None:
        train_into(
            staging,
            spark.read.schema(f"{DATASET_SCHEMA}, split string").parquet(
                f"{folder}/splits"
            ),
            settings,
        )

    def log_metrics(staging: str) -> None:
        scores = files.read_json(spark, f"{folder}/training/scores.json")
        metrics = {metric: scores[key] for key, metric in METRIC_NAMES.items()}
        df = create_local_dataframe(
            spark,
            [(run_id, metric, value, None) for metric, value in metrics.items()],
            METRICS_SCHEMA,
        )
        open_metrics_table(spark, metrics_table or f"{folder}/metrics_table").upsert(df)
        publish_metrics(spark, metrics, f"{staging}/metrics.json")

    run = _PipelineRun(spark, folder, fresh)
    sorted_brands = None if target_brands is None else sorted(target_brands)
    dataset_params = {
        "source": source.rstrip("/"),
        "excluded": excluded_status,
        "brands": sorted_brands,
    }
    run.stage("dataset", build_dataset, **dataset_params, compact=compact)
    run.stage("splits", split_dataset)
    run.stage("training", train_model, **asdict(settings))
    run.stage("metrics", log_metrics, run_id=run_id, metrics_table=metrics_table)

    split_metrics = compute_metrics_by_split(
        spark.read.parquet(f"{folder}/training/predictions")
    )
    all_splits = spark.range(1).select(F.explode(F.lit(list(SPLITS))).alias("split"))
    summary = all_splits.join(split_metrics, "split", "left").fillna(
        0, ["n_rows", "n_positive"]
    )
    return summary.select("split", "n_rows", "n_positive", "roc_auc", "label_auc")
