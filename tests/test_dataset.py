"""Tests for building training examples from order lines, using hand-written rows."""

import csv
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from nextbuy.config import EXAMPLE_KEY, HISTORY_COLUMNS
from nextbuy.operators import histories
from nextbuy.operators.histories import (
    build_bags_with_last_purchase,
    extract_label_from_history,
    labelled_examples,
)
from nextbuy.plans.preparation.dataset import (
    build_training_dataset,
    compact_training_dataset,
    prepare_split_files,
)
from nextbuy.plans.preparation.hand_over import split_dataset_csv
from nextbuy.plans.shop import ShopDataset
from nextbuy.sources import files
from nextbuy.sources.tables import MissingColumnsError
from nextbuy.sources.workspace import get_shared_folder
from tests.comparing import group_rows_by, read_json, collect_rows, read_relation
from tests.shops import to_arrow_table, write_tables

HANES, DIESEL, HURLEY, TWO_PIECES, UNKNOWN = range(5)
PRODUCTS = [
    {"id": product_id, "brand": brand, "department": "Men", "category": "Shirts"}
    for product_id, brand in {
        HANES: "Hanes",
        DIESEL: "Diesel",
        HURLEY: "Hurley",
        TWO_PIECES: "Big;Diesel",
    }.items()
]
USERS = [
    *[
        {"id": user_id, "gender": "F", "age": 30, "country": "Norland", "city": "Ashby"}
        for user_id in (*range(12), 11)
    ],
    {"id": 10, "gender": "F", "age": 30, "country": "Norland", "city": "Brede"},
]
# Order lines per customer as (day, product, status), sorted by line ID.
ORDER_LINES = {
    0: [(1, HANES, "Placed")],
    1: [(1, HANES, "Placed"), (2, DIESEL, "Placed")],
    2: [(3, HURLEY, "Placed"), (1, DIESEL, "Placed"), (2, HANES, "Placed")],
    3: [(1, HURLEY, "Placed"), (1, HANES, "Placed")],
    4: [(1, HANES, "Placed"), (2, HURLEY, "Returned"), (3, DIESEL, "Cancelled")],
    5: [(1, HANES, "Placed"), (2, DIESEL, None)],
    6: [(1, HANES, "Placed"), (None, DIESEL, "Placed")],
    7: [(1, UNKNOWN, "Placed"), (2, None, "cancelled"), (3, DIESEL, "Placed")],
    8: [(1, HANES, "Placed"), (2, TWO_PIECES, "Placed")],
    10: [(1, HANES, "Placed")],
    11: [(1, HURLEY, "Placed"), (2, DIESEL, "Placed")],
    99: [(1, HANES, "Placed"), (2, HURLEY, "Placed")],
    None: [(1, HANES, "Placed"), (2, DIESEL, "Placed")],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    lines = [
        (user_id, *line)
        for user_id, user_lines in ORDER_LINES.items()
        for line in user_lines
    ]
    items = [
        {"id": n, "user_id": user_id, "product_id": product, "status": status}
        | {"created_at": day and datetime(2024, 1, day)}
        for n, (user_id, day, product, status) in enumerate(lines)
    ]
    return write_tables(
        tmp_path_factory.mktemp("rules"),
        order_items=items[::-1],
        users=USERS,
        products=PRODUCTS,
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("dataset")


@pytest.fixture(scope="module")
def examples(spark, source, output):
    return group_rows_by(
        collect_rows(build_training_dataset(spark, source, str(output))), "user_id"
    )


@pytest.mark.parametrize(
    ("user_id", "expected"),
    [
        pytest.param(0, [], id="one purchase gives no example"),
        pytest.param(1, [("Hanes", 1)], id="the last purchase is the label"),
        pytest.param(2, [("Diesel;Hanes", 0)], id="purchases are put in time order"),
        pytest.param(3, [("Hurley", 1)], id="the line id orders equal times"),
        pytest.param(4, [("Hanes", 0)], id="a cancelled line is no purchase"),
        pytest.param(5, [], id="a line without status is no purchase"),
        pytest.param(6, [], id="an undated line is no purchase"),
        pytest.param(7, [("NA;NA", 1)], id="unknown products keep their place"),
        pytest.param(8, [("Hanes;Big", 1)], id="a separator in a brand cuts it"),
        pytest.param(
            10, [("", 1), ("", 1)], id="conflicting profiles give an example each"
        ),
        pytest.param(
            11,
            [("Hurley;Hurley;Diesel", 1)],
            id="a repeated profile repeats each purchase",
        ),
        pytest.param(None, [], id="lines without a customer are dropped"),
    ],
)
def test_history_and_label(examples, user_id, expected):
    assert [
        (row["brand"], row["target"]) for row in examples.get(user_id, [])
    ] == expected


def test_unknown_customer_has_missing_profile_values(examples):
    (example,) = examples[99]
    assert [example[name] for name in ("gender", "country", "city", "age")] == [
        "NA",
        "NA",
        "NA",
        None,
    ]


def test_writes_csv_and_reports_extracted_row_count(examples, source, output):
    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in (output / "dataset").glob("*.csv")
    ]
    assert {tuple(part[0]) for part in parts} == {
        (*EXAMPLE_KEY, *HISTORY_COLUMNS, "target")
    }
    assert sum(len(part) - 1 for part in parts) == sum(map(len, examples.values()))
    assert read_json(output / "report.json") == {
        "extracted_rows": len(read_relation(source, "extracted_lines"))
    }


def test_excluded_status_and_target_brands_are_configurable(spark, source):
    dataset_df = build_training_dataset(
        spark, source, excluded_status="Returned", target_brands=["Hurley"]
    )
    actual = {
        row["user_id"]: (row["brand"], row["target"])
        for row in collect_rows(dataset_df)
    }
    assert (actual[2], actual[4]) == (("Diesel;Hanes", 1), ("Hanes", 0))


def test_missing_column_raises_with_column_name(spark, tmp_path):
    source = write_tables(tmp_path, order_items=[], products=PRODUCTS)
    pq.write_table(
        to_arrow_table("users", USERS).drop_columns("city"), tmp_path / "users.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match=r"users\.parquet lacks the column\(s\) city"
    ):
        build_training_dataset(spark, source)


def test_bags_and_sequences_have_same_tokens_and_labels(spark, awkward_shop):
    def count_normalised_examples(examples_df):
        return Counter(
            (
                *map(row.get, EXAMPLE_KEY),
                *[frozenset(row[name].split(";")) - {""} for name in HISTORY_COLUMNS],
                row["target"],
            )
            for row in collect_rows(examples_df)
        )

    shop = ShopDataset(spark, awkward_shop)
    tables = shop.purchases, shop.users, shop.products
    bag_examples_df = extract_label_from_history(
        build_bags_with_last_purchase(*tables), shop.target_brands
    )
    assert count_normalised_examples(bag_examples_df) == count_normalised_examples(
        labelled_examples(*tables, shop.target_brands)
    )


def test_compact_history_tokens_are_sorted_and_deduplicated(spark, awkward_shop):
    for row in collect_rows(compact_training_dataset(spark, awkward_shop)):
        assert all(
            row[name].split(";") == sorted(set(row[name].split(";")))
            for name in HISTORY_COLUMNS
        )


def test_oversized_history_raises_with_account_id(
    spark, awkward_shop, as_if_large, monkeypatch
):
    monkeypatch.setattr(histories, "MAX_HISTORY_BYTES", 3_000)
    with pytest.raises(
        ValueError, match=r"account [13] has [\d,]+ bytes.*compact_training_dataset"
    ):
        build_training_dataset(spark, awkward_shop)


def test_dataset_jobs_leave_no_intermediate_tables(spark, awkward_shop, as_if_large):
    intermediate_dir = f"{get_shared_folder(spark)}/intermediate"
    tables_before = files.list_names(spark, intermediate_dir)
    for job in (build_training_dataset, prepare_split_files, split_dataset_csv):
        assert (
            job(spark, awkward_shop).count()
            and files.list_names(spark, intermediate_dir) == tables_before
        )
