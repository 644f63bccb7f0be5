"""Metrics table with the train, validation and test AUC of each training run."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators.parsing import (
    get_latest_run_metrics,
    parse_run_reports,
    filter_rejected,
)
from nextbuy.sources.outputs import publish_table
from nextbuy.sources.stored_table import StoredTable
from nextbuy.sources.tables import read_table
from nextbuy.sources.workspace import materialize, resolve_output_folder

METRICS_SCHEMA = "run_id bigint, metric string, value double, report_id bigint"


def open_metrics_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the metrics table, keyed by ``run_id`` so that logging a run again replaces its rows."""
    return StoredTable(spark, path, key=["run_id"])


def log_run_metrics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each run's latest valid report into ``metrics`` and write invalid reports to ``rejected``."""
    output_folder = resolve_output_folder(spark, output, "run-metrics")
    parsed_reports = materialize(
        parse_run_reports(read_table(spark, source, "run_reports")), "reports"
    )
    rejected_reports = filter_rejected(
        parsed_reports, "report_id", "run_id", "finished_at", "body"
    )
    metrics_table = open_metrics_table(spark, f"{output_folder}/metrics")
    publish_table(rejected_reports, f"{output_folder}/rejected")
    metrics_table.upsert(get_latest_run_metrics(parsed_reports))
    return metrics_table.read()
