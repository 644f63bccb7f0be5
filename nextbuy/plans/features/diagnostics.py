"""Diagnostic reports on the examples and their splits."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators import diagnostics
from nextbuy.sources.tables import read_table


def token_target_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute the target lift of each brand, department and category token in the purchase histories."""
    return diagnostics.compute_token_lift(read_table(spark, source, "examples"))


def unseen_value_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Measure the share of tokens and values in the held-out splits that are absent from the train split."""
    return diagnostics.compute_unseen_token_coverage(
        read_table(spark, source, "examples")
    )


def split_balance_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute each feature's population stability index for validation and test against train; 0 means no drift."""
    return diagnostics.compute_population_stability(
        read_table(spark, source, "examples")
    )


def target_rate_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of target-brand buyers by gender, country and age band, with all subtotals.

    ``level`` is a bitmask of the aggregated dimensions: 4 for gender, 2 for country and 1 for age band.
    """
    return diagnostics.compute_segment_rates(read_table(spark, source, "examples"))
