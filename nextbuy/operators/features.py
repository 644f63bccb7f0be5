"""Tokenisation, token dictionaries and feature encoding. All fitting uses train rows only.

Dictionaries have no size limit. They are joined as tables, and broadcast only when
their stored size is small enough.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.config import CATEGORICAL_COLUMNS, HISTORY_COLUMNS, TRAIN
from nextbuy.functions.text import fill_missing, split_history
from nextbuy.operators.metrics import class_counts
from nextbuy.operators.ordered import OrderedGroups, sum_over
from nextbuy.operators.skew import lookup_join
from nextbuy.operators.splitting import filter_split
from nextbuy.sources.workspace import materialize

UNSEEN_ID = -1


def count_classes(examples: DataFrame) -> dict[int, int]:
    """Count the examples in each target class, omitting empty classes."""
    n_positive, n_negative = examples.agg(*class_counts()).first()
    return {target: n for target, n in ((0, n_negative), (1, n_positive)) if n}


def require_both_classes(train: DataFrame) -> dict[int, int]:
    """Return the class counts of the training examples, raising ``ValueError`` if either class is missing."""
    counts = count_classes(train)
    if len(counts) < 2:
        raise ValueError("training needs examples of both targets")
    return counts


def compute_class_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Compute square-root-balanced class weights: sqrt(majority class count / class count)."""
    return {target: math.sqrt(max(counts.values()) / n) for target, n in counts.items()}


def class_weight_column(weights: Mapping[int, float]) -> Column:
    """Return each row's class weight, or null if its class has no weight."""
    negative_weight, positive_weight = (
        F.lit(weights.get(target)).cast("double") for target in (0, 1)
    )
    return F.when(F.col("target") == 0, negative_weight).when(
        F.col("target") == 1, positive_weight
    )


def compute_class_balance(examples: DataFrame) -> DataFrame:
    """Compute the row count, share and training weight of each class in each split."""
    counts = examples.groupBy("split", "target").agg(F.count("*").alias("n_rows"))
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split"))
    weights = compute_class_weights(count_classes(filter_split(examples, TRAIN)))
    return counts.withColumns({"share": share, "weight": class_weight_column(weights)})


def _unpivot_features(
    examples: DataFrame, keep_cols: Sequence[str], token_arrays: Mapping[str, Column]
) -> DataFrame:
    """Unpivot to one row per example and feature, with the feature's array in ``tokens``."""
    entries = [
        F.struct(F.lit(name).alias("feature"), tokens.alias("tokens"))
        for name, tokens in token_arrays.items()
    ]
    return examples.select(*keep_cols, F.inline(F.array(*entries)))


def distinct_tokens(feature: str) -> Column:
    """Return a history feature's distinct tokens, or a categorical value as a single-element array."""
    return (
        F.array_distinct(split_history(feature))
        if feature in HISTORY_COLUMNS
        else F.array(fill_missing(feature))
    )


def explode_distinct_tokens(
    examples: DataFrame, features: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Explode to one row per example, ``feature`` and distinct ``token``, retaining ``keep_cols``."""
    unpivoted = _unpivot_features(
        examples, keep_cols, {name: distinct_tokens(name) for name in features}
    )
    return unpivoted.select(*keep_cols, "feature", F.explode("tokens").alias("token"))


def token_occurrences(examples: DataFrame) -> DataFrame:
    """Explode to one row per occurrence of a ``token`` in a history ``feature``."""
    unpivoted = _unpivot_features(
        examples, [], {name: split_history(name) for name in HISTORY_COLUMNS}
    )
    return unpivoted.select("feature", F.explode("tokens").alias("token"))


def compute_token_usage(examples: DataFrame) -> DataFrame:
    """Compute the frequency and recency of each history token per example; recency 1 is the most recent.

    Sorting a history groups equal tokens into runs, latest first. A run's length gives the frequency and its
    first entry the recency, so no shuffle is needed and the sort dominates the cost of a long history.
    """
    unpivoted = _unpivot_features(
        examples,
        ["example_id"],
        {name: F.reverse(split_history(name)) for name in HISTORY_COLUMNS},
    )
    entries = F.arrays_zip(
        F.col("tokens").alias("token"),
        F.sequence(F.lit(1), F.size("tokens")).alias("recency"),
    )
    sorted_histories = unpivoted.filter(F.size("tokens") > 0).withColumn(
        "entries", F.sort_array(entries)
    )

    def is_run_start(index: Column) -> Column:
        return ~F.get("entries", index)["token"].eqNullSafe(
            F.get("entries", index - 1)["token"]
        )

    def summarise_run(start: Column, run_index: Column) -> Column:
        first_entry = F.get("entries", start)
        end = F.coalesce(F.get("starts", run_index + 1), F.size("entries"))
        return F.struct(first_entry["token"], end - start, first_entry["recency"])

    runs = sorted_histories.withColumn(
        "starts", F.filter(F.sequence(F.lit(0), F.size("entries") - 1), is_run_start)
    )
    usage = F.inline(F.transform("starts", summarise_run)).alias(
        "token", "occurrences", "recency"
    )
    return runs.select("example_id", "feature", usage)


def fit_dictionary(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign zero-based ids to each feature's train tokens, by descending example count and then code point."""
    token_arrays = {
        name: split_history(name) if name in HISTORY_COLUMNS else distinct_tokens(name)
        for name in features
    }
    unpivoted = _unpivot_features(
        filter_split(examples, TRAIN),
        [],
        {name: F.sort_array(tokens) for name, tokens in token_arrays.items()},
    )
    occurrences = unpivoted.select(
        "feature", "tokens", F.posexplode("tokens").alias("index", "token")
    )
    is_first_in_example = ~F.get("tokens", F.col("index") - 1).eqNullSafe(
        F.col("token")
    )
    counts = occurrences.groupBy("feature", "token").agg(
        F.count_if(is_first_in_example).alias("n_examples"),
        F.count("*").alias("n_occurrences"),
    )
    counts = materialize(counts, "token-counts").withColumn(
        "rarity", -F.col("n_examples")
    )
    ranked = OrderedGroups(counts, ["feature"], ["rarity", "token"]).annotate(
        counts, rank=sum_over(F.lit(1), "before")
    )
    return ranked.select(
        "feature",
        "token",
        F.col("rank").cast("int").alias("token_id"),
        "n_examples",
        "n_occurrences",
    )


def encode(
    examples: DataFrame, dictionary: DataFrame, weights: Mapping[int, float]
) -> DataFrame:
    """Encode text features as dictionary token ids and add each example's class weight."""
    keep_cols = ["example_id", "split", "age", "target"]
    tokens = explode_distinct_tokens(
        examples, [*CATEGORICAL_COLUMNS, *HISTORY_COLUMNS], *keep_cols
    )
    indexed_tokens = lookup_join(
        tokens,
        dictionary.select("feature", "token", "token_id"),
        ["feature", "token"],
        "left",
    )

    def get_token_id(feature: str) -> Column:
        return F.when(F.col("feature") == feature, F.col("token_id"))

    categorical_aggs = {
        f"{name}_id": F.coalesce(F.max(get_token_id(name)), F.lit(UNSEEN_ID))
        for name in CATEGORICAL_COLUMNS
    }
    history_aggs = {
        f"{name}_ids": F.sort_array(F.collect_list(get_token_id(name)))
        for name in HISTORY_COLUMNS
    }
    encoded = indexed_tokens.groupBy(*keep_cols).agg(
        *[
            expr.alias(name)
            for name, expr in {**categorical_aggs, **history_aggs}.items()
        ]
    )
    weight = class_weight_column(weights).alias("weight")
    return encoded.select(
        "example_id", "split", "age", *categorical_aggs, *history_aggs, "target", weight
    )


def train_target_rate(examples: DataFrame) -> Column:
    """Return the mean target of the train split as a scalar subquery; null if there are no train rows."""
    return filter_split(examples, TRAIN).agg(F.avg("target")).scalar()


def compute_ordered_target_rates(examples: DataFrame) -> DataFrame:
    """Target-encode each category using the smoothed target rate of earlier train rows with the same value.

    This is the ordered target statistic of Prokhorenkova et al. (2018), which excludes a row's own label
    to avoid target leakage. Held-out rows sort after all train rows and contribute nothing, so one
    running sum covers all splits.
    """
    is_train = F.col("split") == TRAIN
    tokens = explode_distinct_tokens(
        examples, CATEGORICAL_COLUMNS, "example_id", "split", "target"
    ).withColumn("is_held_out", ~is_train)
    # Put the token first because Spark sorts fastest when the leading sort key has high cardinality.
    running_counts = OrderedGroups(
        tokens, ["token", "feature"], ["is_held_out", "example_id"]
    ).annotate(
        tokens,
        n_peers=sum_over(is_train.cast("int"), "before"),
        n_positive=sum_over(F.when(is_train, F.col("target")), "before"),
    )
    rates = running_counts.withColumn(
        "rate",
        (F.col("n_positive") + train_target_rate(examples)) / (F.col("n_peers") + 1),
    )
    # An example's rates come from different tasks, so partial aggregation doesn't help. Joins on id reuse this shuffle.
    by_example = rates.repartition("example_id").groupBy("example_id", "split")
    return by_example.agg(
        *[
            F.max(F.when(F.col("feature") == name, F.col("rate"))).alias(f"{name}_rate")
            for name in CATEGORICAL_COLUMNS
        ]
    )
