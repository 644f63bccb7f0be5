"""Isotonic regression of labels on scores, for all groups at once.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Each slice of a
group's scores is therefore pooled in its own task, and a second pass pools only the remaining blocks.
Few blocks remain: their rates are distinct fractions, and m rows can produce about m^(2/3) of those.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.operators.metrics import count_classes_by_score
from nextbuy.operators.ordered import OrderedGroups, max_over
from nextbuy.operators.skew import lookup_join
from nextbuy.sources.workspace import materialize


def fit_isotonic(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_positive`` and the fitted ``calibrated`` probability per group and distinct score."""
    n_rows = (F.col("n_positive") + F.col("n_negative")).alias("n_rows")
    points = materialize(
        count_classes_by_score(scored, group_cols).select(
            *group_cols, "score", n_rows, "n_positive"
        ),
        "points",
    )
    ordered_groups = OrderedGroups(points, group_cols, ["score"])
    sliced = ordered_groups.with_slice(points)
    blocks = sliced.groupBy(*ordered_groups.task_key).applyInPandas(
        _pool_adjacent_violators, sliced.schema
    )
    if ordered_groups.has_heavy_groups:
        blocks = materialize(
            blocks.groupBy(*group_cols).applyInPandas(
                _pool_adjacent_violators, sliced.schema
            ),
            "blocks",
        )
    steps = blocks.select(
        *group_cols,
        "score",
        (F.col("n_positive") / F.col("n_rows")).alias("calibrated")
    )
    return _lookup_calibrated_values(points, steps, ordered_groups)


def apply_calibration(
    scores: DataFrame, calibration: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``calibrated`` to new scores, using the nearest fitted score at or below each one.

    Scores below the fitted range get the lowest calibrated value; groups without a calibration get null.
    """
    lower_bounds = calibration.groupBy(*group_cols).agg(
        F.lit(-math.inf).alias("score"), F.min("calibrated").alias("calibrated")
    )
    steps = (
        calibration.groupBy(*group_cols, "calibrated")
        .agg(F.min("score").alias("score"))
        .unionByName(lower_bounds)
    )
    lookup = _lookup_calibrated_values(
        scores.select(*group_cols, "score").distinct(),
        steps,
        OrderedGroups(scores, group_cols, ["score"]),
    )
    return lookup_join(
        scores,
        materialize(lookup, "calibrated-values"),
        [*group_cols, "score"],
        "inner",
    )


def _lookup_calibrated_values(
    points: DataFrame, steps: DataFrame, ordered_groups: OrderedGroups
) -> DataFrame:
    """Assign each distinct score the value of the last step that starts at or below it."""
    combined = points.unionByName(
        steps.withColumnRenamed("calibrated", "step"), allowMissingColumns=True
    )
    combined = combined.withColumn("is_point", F.isnull("step"))
    # Step values are non-decreasing, so the running maximum is the last step's value.
    fitted = ordered_groups.annotate(
        combined, "is_point", calibrated=max_over("step", "before")
    )
    return fitted.where("is_point").select(*points.columns, "calibrated")


def _pool_non_increasing_runs(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge runs of sorted blocks with non-increasing rates in vectorised passes.

    Stops when a pass would remove fewer than 10% of the blocks.
    """
    while True:
        row_counts = blocks["n_rows"].to_numpy()
        positive_counts = blocks["n_positive"].to_numpy()
        run_starts = np.flatnonzero(
            np.diff(positive_counts / row_counts, prepend=-1) > 0
        )
        if len(run_starts) > 0.9 * len(blocks):
            return blocks
        sums = {
            "n_rows": np.add.reduceat(row_counts, run_starts),
            "n_positive": np.add.reduceat(positive_counts, run_starts),
        }
        blocks = blocks.iloc[run_starts].assign(**sums)


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks until their rates are strictly increasing; each block keeps its lowest score."""
    blocks = _pool_non_increasing_runs(blocks.sort_values("score"))
    pooled: list[tuple[int, int, int]] = []
    for start, (n_rows, n_positive) in enumerate(
        zip(blocks["n_rows"].tolist(), blocks["n_positive"].tolist())
    ):
        while pooled and pooled[-1][2] * n_rows >= n_positive * pooled[-1][1]:
            start, prev_n_rows, prev_n_positive = pooled.pop()
            n_rows = n_rows + prev_n_rows
            n_positive = n_positive + prev_n_positive
        pooled.append((start, n_rows, n_positive))
    starts, row_counts, positive_counts = map(list, zip(*pooled))
    return blocks.iloc[starts].assign(n_rows=row_counts, n_positive=positive_counts)
