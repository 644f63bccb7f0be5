"""Publish job outputs without exposing partial writes to readers.

Each output is staged next to its destination and renamed into place once complete. The previous
output is backed up under ``_replaced`` in the same parent folder, where Spark's readers ignore it.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from itertools import permutations
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nextbuy.sources import files

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"


@contextmanager
def _staged_overwrite(spark: SparkSession, destination: str) -> Iterator[str]:
    existing_names = files.list_names(spark, destination)
    if existing_names and _SUCCESS_MARKER not in existing_names:
        raise FileExistsError(
            f"{destination} holds files that are not the output of a job"
        )
    parent, name = files.qualify_path(spark, destination).rsplit("/", 1)
    with files.TempFolder(spark, parent, "_staging") as staging:
        yield f"{staging}/{name}"
        with ExitStack() as rollback:
            if files.exists(spark, destination):
                backup_path = f"{parent}/_replaced/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
                files.move(spark, destination, backup_path)
                rollback.callback(files.move, spark, backup_path, destination)
            files.move(spark, f"{staging}/{name}", destination)
            rollback.pop_all()


@contextmanager
def publishing(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield a staging folder that is renamed to ``destination`` if the block succeeds."""
    with _staged_overwrite(spark, destination) as staging:
        yield staging
        if not files.exists(spark, f"{staging}/{_SUCCESS_MARKER}"):
            files.create_file(spark, f"{staging}/{_SUCCESS_MARKER}")


def publish_table(
    rows: DataFrame, destination: str, partition_by: str | None = None
) -> DataFrame:
    """Publish ``rows`` as Parquet and return a DataFrame that reads the published files."""
    spark = rows.sparkSession
    with publishing(spark, destination) as staging:
        rows.write.parquet(staging, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(destination)


def publish_json(spark: SparkSession, content: Any, destination: str) -> None:
    """Publish a small JSON document."""
    with _staged_overwrite(spark, destination) as staging:
        files.create_json(spark, staging, content)


def publish_metrics(
    spark: SparkSession, metrics: Mapping[str, Any], destination: str
) -> None:
    """Log job metrics with floats rounded to two decimals, and publish the unrounded values as JSON."""
    for name, value in metrics.items():
        log.info("%s: %s", name, f"{value:.2f}" if isinstance(value, float) else value)
    publish_json(spark, dict(metrics), destination)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any path equals or is nested inside another."""
    for outer, inner in permutations(paths, 2):
        if f"{files.qualify_path(spark, inner)}/".startswith(
            f"{files.qualify_path(spark, outer)}/"
        ):
            raise ValueError(f"{inner} must not be, or lie inside, {outer}")
