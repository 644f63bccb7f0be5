"""Learning curves: log loss and exact validation ROC-AUC after each boosting round.

A single scan accumulates the tree outputs and evaluates every round. Losses are pre-aggregated per
partition. For the AUC, each task emits its distinct margins as arrays, one per round and *band* (range of
margins), so a round shuffles a few rows per batch rather than one per example. Each band is then ranked by
one task. Bands are based on sampled quantiles and contain about ``BAND_ROWS`` examples, or more if needed
to stay within ``MAX_BANDS``. This keeps the sample and the band boundaries small at any data size.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import FEATURES, SEED, TRAIN, VALIDATION
from nextbuy.models.trees import MAX_TREES, ExampleBatch, TreeModel
from nextbuy.operators.features import (
    compute_class_weights,
    count_classes,
    class_weight_column,
)
from nextbuy.operators.metrics import compute_band_auc, merge_bands
from nextbuy.operators.skew import repartition_for_parallelism
from nextbuy.operators.splitting import filter_split
from nextbuy.session import run_concurrently
from nextbuy.sources.workspace import collect_at_most, create_local_dataframe

BAND_ROWS = 4_000_000
MAX_BANDS = 8_192
CURVE_SCHEMA = "tree_no bigint, train_logloss double, validation_logloss double, validation_auc double"

_SAMPLES_PER_BAND = 32
_LOSSES_SCHEMA = "tree_no bigint, split string, loss double, weight double"
_MARGINS_SCHEMA = "tree_no bigint, band int, margins array<double>, positives array<int>, negatives array<int>"
_BAND_SCHEMA = (
    "tree_no bigint, band int, n_positive bigint, n_negative bigint, wins double"
)


class CurvePoint(NamedTuple):
    """Metrics after one boosting round; None where undefined because a split is empty or has only one class."""

    tree_no: int
    train_logloss: float | None
    validation_logloss: float | None
    validation_auc: float | None


def compute_learning_curve(model: TreeModel, examples: DataFrame) -> list[CurvePoint]:
    """Compute class-weighted train and validation log loss, and validation ROC-AUC, after each tree."""
    losses, aucs = run_concurrently(
        examples.sparkSession,
        [
            partial(_compute_loss_by_round, model, examples),
            partial(auc_by_round, model, filter_split(examples, VALIDATION)),
        ],
    )
    return [
        CurvePoint(
            tree_no,
            losses.get((tree_no, TRAIN)),
            losses.get((tree_no, VALIDATION)),
            auc,
        )
        for tree_no, auc in aucs.items()
    ]


def curve_to_dataframe(spark: SparkSession, curve: list[CurvePoint]) -> DataFrame:
    """Convert the learning curve to a DataFrame with one row per tree."""
    return create_local_dataframe(spark, curve, CURVE_SCHEMA)


def find_best_round(aucs: dict[int, float | None]) -> int:
    """Return the earliest round with the highest validation ROC-AUC, or the last round if no AUC is defined."""
    valid_aucs = {tree_no: auc for tree_no, auc in aucs.items() if auc is not None}
    return (
        min(valid_aucs, key=lambda tree_no: (-valid_aucs[tree_no], tree_no))
        if valid_aucs
        else max(aucs)
    )


def _iter_staged_margins(
    model: TreeModel, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's number and the batch's cumulative margins after that tree."""
    margins = np.zeros(batch.num_rows)
    for tree, leaf_indices in model.walk(ExampleBatch(batch)):
        margins = margins + tree.leaves.take(leaf_indices)
        yield tree.number, margins


def _compute_loss_by_round(
    model: TreeModel, examples: DataFrame
) -> dict[tuple[int, str], float]:
    """Compute weighted mean log loss by tree and split. A class missing from the train split gets weight 1."""
    class_counts = count_classes(filter_split(examples, TRAIN))
    weight = F.coalesce(
        class_weight_column(compute_class_weights(class_counts)), F.lit(1.0)
    ).alias("weight")
    weighted_df = examples.filter(F.col("split").isin(TRAIN, VALIDATION)).select(
        *FEATURES, "split", "target", weight
    )
    partial_sums = repartition_for_parallelism(weighted_df).mapInArrow(
        partial(_compute_partition_losses, model), _LOSSES_SCHEMA
    )
    mean_losses = partial_sums.groupBy("tree_no", "split").agg(
        F.sum("loss") / F.sum("weight")
    )
    return {
        (tree_no, split): loss
        for tree_no, split, loss in collect_at_most(
            mean_losses, 2 * MAX_TREES, "losses"
        )
    }


def _compute_partition_losses(
    model: TreeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum one partition's weighted losses and example weights by tree and split."""
    tree_numbers = pa.array([tree.number for tree in model.trees], pa.int64())
    sums = defaultdict(lambda: np.zeros((2, len(tree_numbers))))
    for batch in batches:
        sign, splits = (
            1.0 - 2 * batch["target"].to_numpy(),
            batch["split"].dictionary_encode(),
        )
        split_names = splits.dictionary.to_pylist()
        weights = (
            np.equal.outer(np.arange(len(split_names)), splits.indices.to_numpy())
            * batch["weight"].to_numpy()
        )
        losses = [
            weights @ _softplus(sign * margins)
            for _, margins in _iter_staged_margins(model, batch)
        ]
        for split_index, split in enumerate(split_names):
            sums[split][0] += [round_losses[split_index] for round_losses in losses]
            sums[split][1] += weights[split_index].sum()
    for split, (loss, weight) in sums.items():
        split_names = pa.repeat(split, len(tree_numbers))
        yield pa.record_batch(
            {
                "tree_no": tree_numbers,
                "split": split_names,
                "loss": loss,
                "weight": weight,
            }
        )


def _softplus(values: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + exp(values))`` without overflow. NumPy vectorises these operations, but not ``logaddexp``."""
    return np.maximum(values, 0) + np.log1p(np.exp(-abs(values)))


def auc_by_round(
    model: TreeModel, examples: DataFrame, band_rows: int = BAND_ROWS
) -> dict[int, float | None]:
    """Compute the exact ROC-AUC on the examples after each tree, keyed by tree number."""
    labeled_df = examples.select(*FEATURES, "target")
    n_rows = examples.count()
    borders = (
        _estimate_band_boundaries(
            model, labeled_df, max(band_rows, n_rows // MAX_BANDS)
        )
        if n_rows > band_rows
        else {}
    )
    margin_counts = repartition_for_parallelism(labeled_df).mapInArrow(
        partial(_count_margins_by_band, model, borders), _MARGINS_SCHEMA
    )
    band_stats = margin_counts.groupBy("tree_no", "band").applyInArrow(
        _count_concordant_pairs, _BAND_SCHEMA
    )
    aucs = compute_band_auc(merge_bands(band_stats, ["tree_no"], "band")).select(
        "tree_no", "roc_auc"
    )
    return {tree.number: None for tree in model.trees} | dict(
        collect_at_most(aucs, MAX_TREES, "rounds")
    )


def _estimate_band_boundaries(
    model: TreeModel, examples: DataFrame, band_rows: int
) -> dict[int, np.ndarray]:
    """Estimate each round's band boundaries from the margins of a few sampled rows per band."""
    sample = (
        examples.sample(min(1.0, _SAMPLES_PER_BAND / band_rows), seed=SEED)
        .toArrow()
        .combine_chunks()
    )
    return {
        tree_no: np.unique(np.sort(margins)[_SAMPLES_PER_BAND::_SAMPLES_PER_BAND])
        for batch in sample.to_batches()
        for tree_no, margins in _iter_staged_margins(model, batch)
    }


def _count_margins_by_band(
    model: TreeModel, borders: dict[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct margins and their class counts by round and band, for each batch of a partition."""
    for batch in batches:
        target = batch["target"].to_numpy()
        for tree_no, margins in _iter_staged_margins(model, batch):
            distinct_margins, positives, negatives = _count_by_margin(
                margins, target, 1 - target
            )
            bands, starts = np.unique(
                np.searchsorted(borders.get(tree_no, []), distinct_margins),
                return_index=True,
            )
            offsets = pa.array([*starts, len(distinct_margins)], pa.int32())
            yield pa.record_batch(
                {
                    "tree_no": np.full(len(bands), tree_no),
                    "band": bands.astype(np.int32),
                    "margins": pa.ListArray.from_arrays(offsets, distinct_margins),
                    "positives": pa.ListArray.from_arrays(
                        offsets, positives.astype(np.int32)
                    ),
                    "negatives": pa.ListArray.from_arrays(
                        offsets, negatives.astype(np.int32)
                    ),
                }
            )


def _count_by_margin(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, ...]:
    distinct_margins, inverse = np.unique(margins, return_inverse=True)
    return (
        distinct_margins,
        np.bincount(inverse, positives),
        np.bincount(inverse, negatives),
    )


def _count_concordant_pairs(band: pa.Table) -> pa.Table:
    """Count the positives, negatives and concordant pairs in one band. Ties count as half a pair."""
    columns = [
        pc.list_flatten(band[name]).to_numpy()
        for name in ("margins", "positives", "negatives")
    ]
    _, positives, negatives = _count_by_margin(*columns)
    return pa.table(
        {
            "tree_no": band["tree_no"][:1],
            "band": band["band"][:1],
            "n_positive": [int(positives.sum())],
            "n_negative": [int(negatives.sum())],
            "wins": [(positives * (negatives.cumsum() - negatives / 2)).sum()],
        }
    )
