"""Parse raw records from upstream jobs into typed rows, with a reason for each rejected record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.config import TEXT_FEATURES
from nextbuy.functions.records import (
    parse_csv_fields,
    parse_json_numbers,
    parse_plain_number,
)
from nextbuy.functions.text import normalise_missing
from nextbuy.operators.skew import repartition_for_parallelism
from nextbuy.sources.tables import EXAMPLE_COLUMNS

ACCEPTED = "ok"

# Maps the keys in a training run's score file to their logged metric names.
METRIC_NAMES = {"train": "train_auc", "eval": "val_auc", "test": "test_auc"}


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines into ``fields``, an array of eight strings, or null if the line is malformed."""
    return repartition_for_parallelism(lines).withColumn(
        "fields", parse_csv_fields(F.col("line"), len(EXAMPLE_COLUMNS))
    )


def parse_examples(records: DataFrame) -> DataFrame:
    """Convert the ``fields`` of dataset records to typed columns and add a validation ``outcome``.

    The outcome is ``malformed``, ``header``, ``bad_target`` or ``ok``. Accepted records contain the
    parsed values, and rejected records keep their raw ``line`` instead.
    """
    raw_fields = {
        name: F.get("fields", position) for position, name in enumerate(EXAMPLE_COLUMNS)
    }
    outcome = (
        F.when(F.isnull("fields"), "malformed")
        .when(F.col("fields") == F.lit(list(EXAMPLE_COLUMNS)), "header")
        .when(~raw_fields["target"].isin("0", "1"), "bad_target")
        .otherwise(ACCEPTED)
    )
    parsed_fields = {
        **{name: normalise_missing(raw_fields[name]) for name in TEXT_FEATURES},
        "age": parse_plain_number(raw_fields["age"]),
        "target": raw_fields["target"].try_cast("int"),
    }
    is_accepted = F.col("outcome") == ACCEPTED
    return records.withColumn("outcome", outcome).select(
        "line_id",
        "outcome",
        *[
            F.when(is_accepted, parsed_fields[name]).alias(name)
            for name in EXAMPLE_COLUMNS
        ],
        F.when(~is_accepted, F.col("line")).alias("line"),
    )


def parse_run_reports(reports: DataFrame) -> DataFrame:
    """Parse ``scores`` from each report's JSON body and add a validation ``outcome``.

    The outcome is ``malformed`` (not a single JSON object), ``missing_score`` (a score is absent or
    non-numeric), ``out_of_range`` or ``ok``.
    """
    scores = F.array(*[F.col("scores")[key] for key in METRIC_NAMES])
    outcome = (
        F.when(F.isnull("scores"), "malformed")
        .when(F.exists(scores, F.isnull), "missing_score")
        .when((F.array_min(scores) < 0) | (F.array_max(scores) > 1), "out_of_range")
        .otherwise(ACCEPTED)
    )
    parsed = repartition_for_parallelism(reports).withColumn(
        "scores", parse_json_numbers(F.col("body"), list(METRIC_NAMES))
    )
    return parsed.withColumn("outcome", outcome)


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return parsed.filter(F.col("outcome") == ACCEPTED)


def filter_rejected(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the rejected records, with their outcome as ``reason``."""
    return parsed.filter(F.col("outcome") != ACCEPTED).select(
        *columns, F.col("outcome").alias("reason")
    )


def get_latest_run_metrics(parsed: DataFrame) -> DataFrame:
    """Return three metric rows per run from its latest valid report. A null ``finished_at`` sorts as oldest."""
    latest_reports = (
        filter_accepted(parsed)
        .groupBy("run_id")
        .agg(F.max(F.struct("finished_at", "report_id", "scores")).alias("last"))
    )
    metric_cols = [
        F.col("last.scores")[key].alias(metric) for key, metric in METRIC_NAMES.items()
    ]
    wide_df = latest_reports.select("run_id", "last.report_id", *metric_cols)
    long_df = wide_df.unpivot(
        ["run_id", "report_id"], list(METRIC_NAMES.values()), "metric", "value"
    )
    return long_df.select("run_id", "metric", "value", "report_id")
