"""Training workflow for jobs: fit on the train split, select the best validation round and save the result."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import TRAIN
from nextbuy.models.boosting import BoostingSettings, fit_boosted_trees_per_setting
from nextbuy.models.learning_curve import (
    CurvePoint,
    find_best_round,
    curve_to_dataframe,
    compute_learning_curve,
)
from nextbuy.models.trees import TreeModel, save_model
from nextbuy.operators.splitting import filter_split
from nextbuy.session import run_concurrently
from nextbuy.sources.outputs import publish_json, publish_table

log = logging.getLogger(__name__)

LOG_EVERY = 10


@dataclass(frozen=True)
class TrainedModel:
    """A model truncated to its best round, with its settings and full learning curve."""

    model: TreeModel
    settings: BoostingSettings
    curve: list[CurvePoint]

    @property
    def n_trees(self) -> int:
        """The number of trees in the truncated model."""
        return len(self.model.trees)

    @property
    def validation_auc(self) -> float | None:
        """The validation ROC-AUC of the truncated model."""
        return self.curve[self.n_trees - 1].validation_auc

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Publish ``model``, ``training_log`` and ``settings.json`` in the folder."""
        settings = {
            **asdict(self.settings),
            "kept_trees": self.n_trees,
            "validation_auc": self.validation_auc,
        }
        write_tasks = [
            partial(save_model, spark, self.model, f"{output_dir}/model"),
            partial(
                publish_table,
                curve_to_dataframe(spark, self.curve),
                f"{output_dir}/training_log",
            ),
            partial(publish_json, spark, settings, f"{output_dir}/settings.json"),
        ]
        run_concurrently(spark, write_tasks)


def train(examples: DataFrame, settings: BoostingSettings) -> TrainedModel:
    """Fit boosted trees on the train split and truncate to the best validation round. Test rows aren't read."""
    return train_models(examples, [settings])[0]


def train_models(
    examples: DataFrame, settings_grid: Sequence[BoostingSettings]
) -> list[TrainedModel]:
    """Train one model per entry in ``settings_grid``, concurrently."""
    models = fit_boosted_trees_per_setting(filter_split(examples, TRAIN), settings_grid)
    tasks = [
        partial(_truncate_to_best_round, model, settings, examples)
        for model, settings in zip(models, settings_grid)
    ]
    return run_concurrently(examples.sparkSession, tasks)


def _truncate_to_best_round(
    model: TreeModel, settings: BoostingSettings, examples: DataFrame
) -> TrainedModel:
    curve = compute_learning_curve(model, examples)
    for point in curve[::LOG_EVERY]:
        rounded = [value and round(value, 4) for value in point]
        log.info(
            "tree %d: train loss %s, validation loss %s, validation ROC-AUC %s",
            *rounded,
        )
    best_model = model.up_to(
        find_best_round({point.tree_no: point.validation_auc for point in curve})
    )
    return TrainedModel(best_model, settings, curve)
