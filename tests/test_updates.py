"""Stored tables converge to the same state regardless of update order, batching, replays or interruptions."""

import random
from pathlib import Path

import pytest

from nextbuy.operators.changes import split_into_batches
from nextbuy.plans.evaluation.run_metrics import log_run_metrics
from nextbuy.plans.maintenance.updates import (
    merge_item_updates,
    refresh_training_dataset,
    upsert_latest_scores,
)
from nextbuy.sources.stored_table import StoredTable
from nextbuy.sources.tables import read_table
from tests.comparing import assert_matches_sql_definition
from tests.shops import generate_edge_case_tables, write_tables


def test_batches_contain_each_row_exactly_once(spark, awkward_shop):
    score_log_df = read_table(spark, awkward_shop, "score_log").select("score_id")
    batches = [
        batch.collect() for batch in split_into_batches(score_log_df, "score_id", 7)
    ]
    assert len(batches) == 7 and sorted(
        row for batch in batches for row in batch
    ) == sorted(score_log_df.collect())


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (merge_item_updates, "item_updates"),
        (refresh_training_dataset, "item_updates"),
        (upsert_latest_scores, "score_log"),
    ],
)
def test_out_of_order_overlapping_batches_match_single_load(spark, tmp_path, job, log):
    tables = generate_edge_case_tables(seed=2)
    shuffled_rows = random.Random(0).sample(tables[log], len(tables[log]))
    one_third = len(shuffled_rows) // 3
    for batch_index, batch in enumerate(
        [shuffled_rows[: 2 * one_third], shuffled_rows[one_third:]]
    ):
        result_df = job(
            spark,
            write_tables(tmp_path / str(batch_index), **tables | {log: batch}),
            str(tmp_path / "out"),
        )
    assert_matches_sql_definition(
        result_df, job, write_tables(tmp_path / "whole", **tables)
    )


def test_rerun_completes_refresh_interrupted_between_table_upserts(
    spark, small_shop, tmp_path, monkeypatch
):
    original_upsert = StoredTable.upsert

    def fail_lines_upsert(table, *args, **kwargs):
        if Path(table.path).name == "lines":
            raise RuntimeError("stopped")
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(StoredTable, "upsert", fail_lines_upsert)
        refresh_training_dataset(spark, small_shop, str(tmp_path))
    existing_data_dirs = set((tmp_path / "dataset").glob("rows-*"))
    result_df = refresh_training_dataset(spark, small_shop, str(tmp_path))
    assert_matches_sql_definition(result_df, refresh_training_dataset, small_shop)

    (new_data_dir,) = set((tmp_path / "dataset").glob("rows-*")) - existing_data_dirs
    updates, items = (
        read_table(spark, small_shop, table).collect()
        for table in ("item_updates", "order_items")
    )
    updated_ids = {update.item_id for update in updates}
    affected_user_ids = {update.user_id for update in updates} | {
        item.user_id for item in items if item.id in updated_ids
    }
    assert {
        row.user_id for row in spark.read.parquet(str(new_data_dir)).collect()
    } == affected_user_ids - {None}


def test_log_run_metrics_upserts_by_run_id(spark, tmp_path):
    def log_reports(batch_name: str, *reports: tuple[int, int, float]):
        rows = [
            {
                "report_id": report_id,
                "run_id": run_id,
                "body": f'{{"train": {auc}, "eval": {auc}, "test": {auc}}}',
            }
            for report_id, run_id, auc in reports
        ]
        return log_run_metrics(
            spark,
            write_tables(tmp_path / batch_name, run_reports=rows),
            str(tmp_path / "out"),
        )

    log_reports("first", (1, 10, 0.6), (2, 20, 0.7))
    metrics_df = log_reports("second", (3, 20, 0.8), (4, 30, 1.8))
    assert (
        sorted((row.run_id, row.value) for row in metrics_df.collect())
        == [(10, 0.6)] * 3 + [(20, 0.8)] * 3
    )
    (rejected_row,) = spark.read.parquet(str(tmp_path / "out/rejected")).collect()
    assert (rejected_row.report_id, rejected_row.reason) == (4, "out_of_range")
