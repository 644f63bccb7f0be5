"""Tests for reading a dataset from a Spark catalog database instead of a directory."""

import pytest

from nextbuy.plans.preparation.dataset import build_training_dataset
from nextbuy.plans.preparation.inspection import table_inventory
from nextbuy.plans.scoring.stored_model import evaluate_saved_model
from nextbuy.sources.tables import table_path
from nextbuy.streaming.purchases import stream_daily_target_share
from tests.comparing import assert_matches_sql_definition
from tests.shops import generate_edge_case_tables, append_table_file


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write test tables, register them in the ``shop`` database and return their directory."""
    path = tmp_path_factory.mktemp("catalog")
    spark.sql("CREATE DATABASE shop")
    for table, rows in generate_edge_case_tables(seed=4).items():
        append_table_file(path, table, rows)
        spark.catalog.createTable(f"shop.{table}", table_path(str(path), table))
    return str(path)


@pytest.mark.parametrize(
    "job",
    [
        table_inventory,
        build_training_dataset,
        evaluate_saved_model,
        stream_daily_target_share,
    ],
)
def test_jobs_read_catalog_tables(spark, folder, job):
    assert_matches_sql_definition(job(spark, "catalog:shop"), job, folder)
