"""Streams lose and repeat nothing, in whatever order rows arrive and wherever they are stopped."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from nextbuy.models.boosting import BoostingSettings
from nextbuy.models.scoring import model_auc
from nextbuy.models.training import train
from nextbuy.models.trees import load_model
from nextbuy.sources import files
from nextbuy.sources.stored_table import StoredTable
from nextbuy.streaming import purchases, retraining, scores
from nextbuy.streaming.retraining import (
    get_serving_model_path,
    stream_retrain_and_promote,
)
from nextbuy.streaming.runner import StreamSettings
from tests.comparing import (
    assert_matches_sql_definition,
    group_rows_by,
    collect_rows,
    read_relation,
)
from tests.shops import (
    generate_edge_case_tables,
    append_table_file,
    read_rows,
    write_tables,
)

TABLE_JOBS = [
    purchases.stream_purchase_extract,
    purchases.stream_customer_state,
    purchases.stream_customer_scores,
    purchases.stream_daily_target_share,
    scores.stream_model_monitor,
    scores.stream_offer_conversions,
]
ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)


@pytest.mark.parametrize("job", TABLE_JOBS, ids=lambda job: job.__name__)
def test_shuffled_arrivals_and_a_stop_right_after_a_commit(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables(seed=3)
    logs = {name: tables.pop(name) for name in ("order_items", "score_log")}
    source = write_tables(tmp_path / "shop", **tables)
    output = str(tmp_path / "out")
    for rows in logs.values():
        random.Random(0).shuffle(rows)

    def arrive(part: int) -> None:
        for name, rows in logs.items():
            append_table_file(tmp_path / "shop", name, rows[part::3])

    move = files.move

    def commit_and_stop(*arguments):
        move(*arguments)
        raise RuntimeError("stopped before the stream noted the batch")

    arrive(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(files, "move", commit_and_stop)
        job(spark, source, output, ONE_FILE_PER_BATCH)
    arrive(1)
    arrive(2)
    assert_matches_sql_definition(
        job(spark, source, output, ONE_FILE_PER_BATCH), job, source
    )


def test_a_stream_with_nothing_to_read_gives_no_rows_and_leaves_the_session_as_it_was(
    spark, tmp_path
):
    (tmp_path / "score_log.parquet").mkdir()
    settings = spark.conf.getAll
    result = scores.stream_model_monitor(spark, str(tmp_path))
    assert result.columns[:2] == ["model_name", "window_start"] and result.isEmpty()
    assert spark.conf.getAll == settings


def test_a_table_without_its_checkpoint_is_not_continued(spark, small_shop, tmp_path):
    StoredTable(spark, str(tmp_path / "table")).append(spark.range(1), batch_id=0)
    with pytest.raises(FileExistsError, match="no checkpoint"):
        purchases.stream_purchase_extract(spark, small_shop, str(tmp_path))


def test_a_model_is_promoted_only_if_it_beats_the_serving_one(
    spark, medium_shop, tmp_path
):
    static = {
        table: read_rows(medium_shop, table)
        for table in ("users", "products", "target_brands")
    }
    source = write_tables(tmp_path / "shop", **static)
    output = str(tmp_path / "out")
    items = sorted(
        read_rows(medium_shop, "order_items"), key=lambda item: item["loaded_at"]
    )
    stump = BoostingSettings(rounds=1, depth=1)
    decent = BoostingSettings(rounds=40)

    assert get_serving_model_path(spark, output) is None
    for n_arrived, settings in [
        (3, stump),
        (8_000, stump),
        (8_100, decent),
        (16_000, decent),
        (len(items), stump),
    ]:
        append_table_file(tmp_path / "shop", "order_items", items[:n_arrived])
        decisions = stream_retrain_and_promote(
            spark, source, output, settings=settings, min_growth=0.1
        )

    found = collect_rows(decisions.orderBy("batch_id"))
    assert [row["decision"] for row in found] == [
        "waiting",
        "promoted",
        "waiting",
        "promoted",
        "kept",
    ]
    assert [row["serving_batch_id"] for row in found] == [None, 1, 1, 3, 3]
    assert [row["challenger_auc"] > row["serving_auc"] for row in found[3:]] == [
        True,
        False,
    ]
    assert found[-1]["n_purchases"] == len(
        group_rows_by(read_relation(medium_shop, "purchases"), "id")
    )
    assert len(load_model(spark, get_serving_model_path(spark, output)).trees) > 1


def test_every_delivery_retrains_and_round_and_promotion_use_other_customers(
    spark, small_shop, tmp_path, monkeypatch
):
    in_training, in_contest = set(), set()

    def train_and_note(examples, settings):
        in_training.update(
            row.user_id for row in examples.filter("split != 'test'").collect()
        )
        return train(examples, settings)

    def measure_and_note(examples, model):
        in_contest.update(row.user_id for row in examples.collect())
        return model_auc(examples, model)

    monkeypatch.setattr(retraining, "train", train_and_note)
    monkeypatch.setattr(retraining, "model_auc", measure_and_note)
    static = {
        table: read_rows(small_shop, table)
        for table in ("users", "products", "target_brands")
    }
    source = write_tables(tmp_path / "shop", **static)
    items = read_rows(small_shop, "order_items")
    for delivery in (items[:-20], items[-20:]):
        append_table_file(tmp_path / "shop", "order_items", delivery)
        decisions = stream_retrain_and_promote(
            spark, source, str(tmp_path / "out"), settings=BoostingSettings(3)
        )

    first, second = collect_rows(decisions.orderBy("batch_id"))
    assert (
        first["last_trained_on"]
        < second["last_trained_on"]
        == len(group_rows_by(read_relation(small_shop, "purchases"), "id"))
    )
    assert in_training and in_contest and not in_training & in_contest
