"""Jobs that encode text features as model-agnostic numeric features."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import HISTORY_COLUMNS, TEXT_FEATURES, TRAIN
from nextbuy.operators import features
from nextbuy.operators.sketches import estimate_frequent_tokens
from nextbuy.operators.skew import repartition_for_parallelism
from nextbuy.operators.splitting import filter_split
from nextbuy.sources.outputs import publish_table
from nextbuy.sources.tables import read_table
from nextbuy.sources.workspace import resolve_output_folder


def split_class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute each split's class counts and shares, and the square-root-balanced weights used in training."""
    return features.compute_class_balance(read_table(spark, source, "examples"))


def history_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Tokenize each example's three history columns and compute each token's frequency and recency."""
    return features.compute_token_usage(
        repartition_for_parallelism(read_table(spark, source, "examples"))
    )


def token_dictionary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Index each history column's tokens in the train split and write the mapping to ``dictionary``."""
    dictionary = features.fit_dictionary(
        read_table(spark, source, "examples"), HISTORY_COLUMNS
    )
    return publish_table(
        dictionary, f"{resolve_output_folder(spark, output, 'dictionary')}/dictionary"
    )


def encoded_feature_sets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit and save a ``dictionary`` on train, then encode all splits as numeric features with labels and weights."""
    examples = read_table(spark, source, "examples")
    folder = resolve_output_folder(spark, output, "feature-sets")
    dictionary = publish_table(
        features.fit_dictionary(examples, TEXT_FEATURES), f"{folder}/dictionary"
    )
    weights = features.compute_class_weights(
        features.count_classes(filter_split(examples, TRAIN))
    )
    return features.encode(repartition_for_parallelism(examples), dictionary, weights)


def category_target_encoding(spark: SparkSession, source: str) -> DataFrame:
    """Encode gender, country and city as smoothed target rates, using only earlier train examples to avoid leakage."""
    return features.compute_ordered_target_rates(read_table(spark, source, "examples"))


def approx_frequent_tokens(
    spark: SparkSession, source: str, min_share: float = 0.0045
) -> DataFrame:
    """Find frequent train tokens for a size-limited dictionary without counting the long tail.

    Estimated shares have an absolute error of at most 0.0005. By default, every token with at least 0.5%
    of its history column's occurrences is therefore included, and every token below 0.4% is excluded.
    """
    train = filter_split(read_table(spark, source, "examples"), TRAIN)
    return estimate_frequent_tokens(features.token_occurrences(train), min_share)
