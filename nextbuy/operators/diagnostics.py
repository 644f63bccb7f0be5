"""Model-independent dataset diagnostics: token lift, coverage, drift and target rates by segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.config import CATEGORICAL_COLUMNS, HISTORY_COLUMNS, TEXT_FEATURES, TRAIN
from nextbuy.functions.numeric import total
from nextbuy.functions.text import fill_missing
from nextbuy.operators.features import explode_distinct_tokens, train_target_rate
from nextbuy.operators.skew import lookup_join
from nextbuy.operators.splitting import filter_split
from nextbuy.sources.workspace import collect_at_most, materialize

MAX_SPLITS = 100
AGE_BAND_YEARS = 10
BIN_SMOOTHING = 0.5


def _label_counts() -> list[Column]:
    return [
        F.count("*").alias("n_examples"),
        F.count_if(F.col("target") == 1).alias("n_positive"),
    ]


def _age_band() -> Column:
    return AGE_BAND_YEARS * F.floor(F.col("age") / AGE_BAND_YEARS)


def compute_token_lift(examples: DataFrame) -> DataFrame:
    """Compute each history token's target rate in the train split and its lift over the overall rate."""
    tokens = explode_distinct_tokens(
        filter_split(examples, TRAIN), HISTORY_COLUMNS, "target"
    )
    rate = F.col("n_positive") / F.col("n_examples")
    counts = tokens.groupBy("feature", "token").agg(*_label_counts())
    return counts.withColumns(
        {"target_rate": rate, "lift": F.try_divide(rate, train_target_rate(examples))}
    )


def compute_unseen_token_coverage(examples: DataFrame) -> DataFrame:
    """Count tokens unseen in train, and the examples containing them, per held-out split and feature."""
    token_key = ["feature", "token"]
    group_cols = ["split", "feature"]
    held_out = examples.filter(F.col("split") != TRAIN)
    seen_in_train = F.bool_or(F.col("split") == TRAIN).alias("is_seen")
    vocabulary = (
        explode_distinct_tokens(examples, TEXT_FEATURES, "split")
        .groupBy(*token_key)
        .agg(seen_in_train)
    )
    unseen = materialize(
        vocabulary.filter(~F.col("is_seen")).select(*token_key), "unseen-tokens"
    )

    affected = lookup_join(
        explode_distinct_tokens(held_out, TEXT_FEATURES, "split", "example_id"),
        unseen,
        token_key,
        "left_semi",
    )
    counts = affected.groupBy(*group_cols).agg(
        F.count_distinct("example_id").alias("n_affected"),
        F.count_distinct("token").alias("n_unseen"),
    )
    split_sizes = held_out.groupBy("split").agg(F.count("*").alias("n_examples"))
    all_groups = split_sizes.withColumn(
        "feature", F.explode(F.lit(list(TEXT_FEATURES)))
    )
    return all_groups.join(counts, group_cols, "left").fillna(0)


def compute_population_stability(examples: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each held-out split against train, per feature."""
    bins = materialize(_compute_smoothed_bins(examples), "bins")
    totals = bins.groupBy("split", "feature").agg(
        F.count("*").alias("n_bins"),
        F.sum("in_split").alias("split_total"),
        F.sum("in_train").alias("train_total"),
    )
    share = F.col("in_split") / F.col("split_total")
    train_share = F.col("in_train") / F.col("train_total")
    psi = F.sum((share - train_share) * F.log(share / train_share)).alias(
        "stability_index"
    )
    # Safe to broadcast: the totals have one row per split and feature, at most 5 * MAX_SPLITS.
    return (
        bins.join(F.broadcast(totals), ["split", "feature"])
        .groupBy("split", "feature", "n_bins")
        .agg(psi)
    )


def _compute_smoothed_bins(examples: DataFrame) -> DataFrame:
    """Compute smoothed bin counts for each held-out split and for train, over the bins present in either."""
    is_train = F.col("split") == TRAIN
    held_out_splits = collect_at_most(
        examples.filter(~is_train).select("split").distinct(), MAX_SPLITS, "splits"
    )
    bin_exprs = {
        **{name: fill_missing(name) for name in CATEGORICAL_COLUMNS},
        "age": _age_band(),
        "target": F.col("target"),
    }
    binned = examples.select(
        "split", *[expr.cast("string").alias(name) for name, expr in bin_exprs.items()]
    )
    bin_counts = (
        binned.unpivot("split", None, "feature", "bin")
        .groupBy("split", "feature", "bin")
        .count()
    )

    # Replicate the train bins for every comparison; a held-out split's bins are used only in its own.
    all_comparisons = F.lit([row.split for row in held_out_splits]).cast(
        "array<string>"
    )
    exploded = bin_counts.withColumn(
        "comparison",
        F.explode(F.when(is_train, all_comparisons).otherwise(F.array("split"))),
    )
    return exploded.groupBy(F.col("comparison").alias("split"), "feature", "bin").agg(
        (total(F.when(~is_train, F.col("count"))) + BIN_SMOOTHING).alias("in_split"),
        (total(F.when(is_train, F.col("count"))) + BIN_SMOOTHING).alias("in_train"),
    )


def compute_segment_rates(examples: DataFrame) -> DataFrame:
    """Compute the target rate for every combination of gender, country and age band, with all subtotals.

    Pre-aggregating to the finest grain keeps the cube from expanding every example into eight rows.
    """
    dimensions = {
        "gender": fill_missing("gender"),
        "country": fill_missing("country"),
        "age_band": _age_band(),
    }
    segment_counts = examples.groupBy(
        *[expr.alias(name) for name, expr in dimensions.items()]
    ).agg(*_label_counts())
    cube = segment_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n_examples").alias("n_examples"),
        F.sum("n_positive").alias("n_positive"),
    )
    rate = (F.col("n_positive") / F.col("n_examples")).alias("target_rate")
    return cube.select("level", *dimensions, "n_examples", "n_positive", rate)
