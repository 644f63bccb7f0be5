"""Test that splits are exact, stratified, deterministic and assigned by key alone within each class."""

import hashlib
import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from nextbuy.config import SPLITS
from nextbuy.definitions import sql_definition
from nextbuy.operators.splitting import ClassTooSmallError, stratified_split
from nextbuy.plans.preparation.dataset import (
    build_training_dataset,
    prepare_split_files,
)
from nextbuy.plans.preparation.hand_over import parse_dataset_csv, split_dataset_csv
from nextbuy.sources.csv_files import read_splits, get_split_paths
from tests.comparing import (
    assert_matches_sql_definition,
    assert_tables_equal,
    read_json,
    collect_rows,
    run_sql,
)


def compute_expected_split_counts(n_rows: int, n_positive: int) -> Counter:
    """Return the expected row count per (split, target), computed with exact fractions."""

    def round_half_down(value: Fraction) -> int:
        return math.ceil(value - Fraction(1, 2))

    n_holdout = math.ceil(Fraction(n_rows, 5))
    n_holdout_positive = round_half_down(Fraction(n_holdout * n_positive, n_rows))
    n_test = math.ceil(Fraction(n_holdout, 2))
    n_test_positive = round_half_down(Fraction(n_test * n_holdout_positive, n_holdout))
    sizes = {
        "train": n_rows - n_holdout,
        "validation": n_holdout - n_test,
        "test": n_test,
    }
    positives = dict(
        zip(
            SPLITS,
            (
                n_positive - n_holdout_positive,
                n_holdout_positive - n_test_positive,
                n_test_positive,
            ),
        )
    )
    return +Counter(
        {(s, 1): positives[s] for s in SPLITS}
        | {(s, 0): sizes[s] - positives[s] for s in SPLITS}
    )


def assert_split_counts(rows: list[dict]) -> None:
    expected = compute_expected_split_counts(
        len(rows), sum(row["target"] for row in rows)
    )
    assert Counter((row["split"], row["target"]) for row in rows) == expected


def create_labelled_df(spark, n_rows: int, n_positive: int):
    return spark.range(n_rows).withColumn(
        "target", (F.col("id") < n_positive).cast("int")
    )


@pytest.mark.parametrize(
    ("n_rows", "n_positive"),
    [(4, 2), (5, 0), (7, 5), (20, 5), (30, 15), (60_001, 7_777)],
)
def test_class_counts_per_split_are_exact(spark, n_rows, n_positive):
    split = stratified_split(create_labelled_df(spark, n_rows, n_positive), ["id"])
    rows = collect_rows(split.examples)
    assert_split_counts(rows)
    assert +Counter(split.sizes) == Counter(row["split"] for row in rows)


def test_split_matches_hash_order_within_each_class(spark):
    def hash_key(row: dict) -> str:
        return hashlib.md5(f'{{"seed":7,"id":{row["id"]}}}'.encode()).hexdigest()

    rows = collect_rows(
        stratified_split(
            create_labelled_df(spark, 20_000, 3_000).repartition(5), ["id"], seed=7
        ).examples
    )
    for target in (0, 1):
        splits_in_hash_order = [
            row["split"]
            for row in sorted(rows, key=hash_key)
            if row["target"] == target
        ]
        assert splits_in_hash_order == sorted(
            splits_in_hash_order, key=["test", "validation", "train"].index
        )
    holdout_counts_by_id_range = Counter(
        row["id"] // 2_000 for row in rows if row["split"] != "train"
    )
    assert all(320 < n < 480 for n in holdout_counts_by_id_range.values())


def test_validation_gets_20_percent_without_test_split(spark):
    rows = collect_rows(
        stratified_split(
            create_labelled_df(spark, 100, 20), ["id"], with_test=False
        ).examples
    )
    expected = {
        ("train", 0): 64,
        ("train", 1): 16,
        ("validation", 0): 16,
        ("validation", 1): 4,
    }
    assert Counter((row["split"], row["target"]) for row in rows) == expected


def test_empty_input_produces_empty_splits(spark):
    assert stratified_split(
        create_labelled_df(spark, 0, 0), ["id"]
    ).sizes == dict.fromkeys(SPLITS, 0)


def test_rejects_class_with_single_row(spark):
    with pytest.raises(ClassTooSmallError, match="only one example has target 1"):
        stratified_split(create_labelled_df(spark, 50, 1), ["id"])


def test_rejects_non_unique_key(spark):
    with pytest.raises(ValueError, match="doesn't tell the examples apart"):
        stratified_split(create_labelled_df(spark, 50, 20), ["target"])


def test_preparation_job_splits_full_dataset_and_overwrites_files_on_rerun(
    spark, small_shop, tmp_path
):
    first_run_rows = collect_rows(
        prepare_split_files(spark, small_shop, str(tmp_path), seed=1)
    )
    result_df = prepare_split_files(spark, small_shop, str(tmp_path))
    assert_matches_sql_definition(
        result_df.drop("split"), build_training_dataset, small_shop
    )
    rows = collect_rows(result_df)
    assert_split_counts(rows)

    def count_assignments(split_rows):
        return Counter((row["user_id"], row["split"]) for row in split_rows)

    assert (
        count_assignments(
            collect_rows(read_splits(spark, get_split_paths(str(tmp_path))))
        )
        == count_assignments(rows)
        != count_assignments(first_run_rows)
    )
    assert (
        Counter(row["split"] for row in rows).items()
        < read_json(tmp_path / "report.json").items()
    )


def test_csv_dataset_is_split_and_rejected_records_are_saved(
    spark, awkward_shop, tmp_path
):
    paths = {split: str(tmp_path / f"{split}.csv") for split in SPLITS}
    result_df = split_dataset_csv(
        spark, awkward_shop, str(tmp_path / "job"), *paths.values()
    )
    parsed = run_sql(awkward_shop, sql_definition(parse_dataset_csv))
    outcomes = dict(zip(parsed["line_id"].to_pylist(), parsed["outcome"].to_pylist()))
    accepted = parsed.filter(
        [outcome == "ok" for outcome in outcomes.values()]
    ).drop_columns("outcome")

    assert_tables_equal(result_df.drop("split").toArrow(), accepted)
    assert_split_counts(collect_rows(result_df))
    assert_tables_equal(read_splits(spark, paths).toArrow(), result_df.toArrow())
    reasons = {
        row["line_id"]: row["reason"]
        for row in collect_rows(spark.read.parquet(str(tmp_path / "job/rejected")))
    }
    assert reasons == {
        line_id: outcome for line_id, outcome in outcomes.items() if outcome != "ok"
    }
