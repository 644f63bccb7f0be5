"""Test strict CSV and JSON parsing, and text preservation across CSV round trips.

The corrupt records in this file are synthetic test data.
"""

import csv
import io
import itertools
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nextbuy.config import TEXT_FEATURES
from nextbuy.functions.records import parse_csv_fields, parse_plain_number
from nextbuy.functions.text import MISSING_MARKERS
from nextbuy.operators.parsing import parse_run_reports
from nextbuy.plans.preparation.hand_over import (
    examples_csv_round_trip,
    split_dataset_csv,
)
from nextbuy.sources import csv_records
from nextbuy.sources.csv_files import read_examples
from nextbuy.sources.csv_records import read_raw_records
from nextbuy.sources.tables import MissingColumnsError
from nextbuy.sources.workspace import create_local_dataframe
from tests.comparing import collect_rows
from tests.shops import LARGE_DATA_CONF, session_settings, write_tables

CSV_HEADER = "gender,country,city,age,brand,department,category,target"


def evaluate(spark, expression, texts) -> dict:
    return dict(
        create_local_dataframe(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def test_csv_records_follow_rfc_4180(spark):
    escaped_quotes = '""' * 100_000
    expected = {
        "a,b,c": ["a", "b", "c"],
        ",,": ["", "", ""],
        ' a ,"",\\': [" a ", "", "\\"],
        '"a,b","c""d","e\r\nf"': ["a,b", 'c"d', "e\r\nf"],
        '"a\\","""",","': ["a\\", '"', ","],
        f'a,"{escaped_quotes}",c': ["a", '"' * 100_000, "c"],
    } | dict.fromkeys(
        [
            None,
            "",
            "a,b",
            "a,b,c,",
            'a,b,"c',
            'a,b"x,c',
            '"a"x,b,c',
            ' "a",b,c',
            "a,b\n,c",
            "a,b,c\r",
        ]
    )
    assert evaluate(spark, parse_csv_fields(F.col("text"), 3), expected) == expected


def test_age_parsing_accepts_only_plain_decimals(spark):
    invalid_values = [
        "",
        " 41",
        "41\n",
        "4e1",
        "+4",
        "4.",
        ".5",
        "NaN",
        "4O",
        "٤١",
        "41d",
        None,
    ]
    expected = {"41": 41.0, "-1.5": -1.5, "007.50": 7.5} | dict.fromkeys(invalid_values)
    assert evaluate(spark, parse_plain_number(F.col("text")), expected) == expected


def test_report_must_be_single_json_object_with_three_scores(spark):
    valid = '{"train": 1, "eval": 5e-1, "test": 0.25}'

    def with_test_score(*values: str) -> list[str]:
        return [valid.replace("0.25", value) for value in values]

    trailing = [
        f"{valid}{suffix}"
        for suffix in (
            " x",
            valid,
            f",{valid}",
            "]",
            "}",
            ',"more":1',
            ',"closed":true}',
        )
    ]
    unparsable = [
        None,
        "",
        " ",
        "null",
        "0.5",
        valid[:-1],
        f"[{valid}]",
        valid.replace('"', "'"),
        valid.replace("}", ",}"),
    ]
    expected = {
        **dict.fromkeys(
            [
                valid,
                f"\n {valid}\t\n",
                valid.replace("{", '{"x": {"test": 9}, "x": [1e999], '),
            ],
            "ok",
        ),
        **dict.fromkeys(
            [*trailing, *unparsable, *with_test_score("NaN", "00.2")], "malformed"
        ),
        **dict.fromkeys(
            with_test_score('"0.25"', "null", "true", "[0.25]"), "missing_score"
        ),
        **dict.fromkeys(
            [valid.replace("test", "Test"), f'{{"inner": {valid}}}'], "missing_score"
        ),
        **dict.fromkeys(with_test_score("1.0001", "-0.1"), "out_of_range"),
    }
    reports_df = create_local_dataframe(
        spark, [(body,) for body in expected], "body string"
    )
    assert (
        dict(parse_run_reports(reports_df).select("body", "outcome").collect())
        == expected
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    alphabet = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        ";",
        "'",
        "\x00",
        "\ufeff",
        "\u2028",
        "𝐙",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    texts += [*MISSING_MARKERS, None, "None", " null", "null;null", "long;" * 500_000]
    ages = itertools.cycle([None, 0.1 + 0.2, -1.5, 1e-7, 1e21])
    examples = [
        {"example_id": n, "split": "train", "age": age, "target": n % 2}
        | dict.fromkeys(TEXT_FEATURES, text)
        for n, (text, age) in enumerate(zip(texts, ages))
    ]
    result_df = examples_csv_round_trip(
        spark, write_tables(tmp_path, examples=examples), str(tmp_path / "out")
    )

    actual = {row["example_id"]: row for row in collect_rows(result_df)}
    assert len(actual) == len(examples)
    for example, text in zip(examples, texts):
        cleaned = "NA" if text is None or text in MISSING_MARKERS else text
        assert actual[example["example_id"]] == example | dict.fromkeys(
            TEXT_FEATURES, cleaned
        )

    csv.field_size_limit(1 << 30)
    for path in (tmp_path / "out/train").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            assert all(
                row["city"] == (texts[int(row["example_id"])] or "")
                for row in csv.DictReader(file)
            )


def test_external_csv_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "test.csv"
    path.write_bytes(
        b'age,city,country,gender,brand,department,category,target\r\nNA,"A, B",null,F,x;y,,n/a,1\r\n'
    )
    (row,) = collect_rows(read_examples(spark, str(path)))
    assert list(row.values()) == ["F", "NA", "A, B", None, "x;y", "NA", "NA", 1]


@pytest.mark.parametrize(
    "record", ["F,a,b,30,x,y,z,2", "F,a,b,30,x,y,z,", "F,a,b,30,x,y,z,1,1", "F,a,b"]
)
def test_malformed_training_file_fails_on_read(spark, tmp_path, record):
    (tmp_path / "train.csv").write_text(f"{CSV_HEADER}\n{record}\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_examples(spark, str(tmp_path / "train.csv")).collect()


def test_rejects_file_with_missing_feature_columns(spark, tmp_path):
    (tmp_path / "train.csv").write_text("gender,target\nF,1\n")
    with pytest.raises(MissingColumnsError, match="country, city, age"):
        read_examples(spark, str(tmp_path / "train.csv"))


def test_plain_csv_files_can_be_split(spark, tmp_path):
    (tmp_path / "in").mkdir()
    records = [f'F,Norland,"Two\nLines",{n},Aster,null,,{n % 2}' for n in range(20)]
    (tmp_path / "in/a.csv").write_text(
        "\n".join([CSV_HEADER, *records[:8], "F,cut off", CSV_HEADER]) + "\n"
    )
    (tmp_path / "in/b.csv").write_text(
        "\n".join([CSV_HEADER, *records[8:], "F,a,b,30,x,y,z,yes"]) + "\n"
    )
    rows = collect_rows(
        split_dataset_csv(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), csv_files=True
        )
    )

    assert {row["line_id"]: row["age"] for row in rows} == {
        n + (1 if n < 8 else 3): n for n in range(20)
    }
    assert {(row["city"], row["department"], row["category"]) for row in rows} == {
        ("Two\nLines", "NA", "NA")
    }
    assert sorted(
        map(tuple, spark.read.parquet(str(tmp_path / "out/rejected")).collect())
    ) == [
        (9, "F,cut off", "malformed"),
        (10, CSV_HEADER, "header"),
        (23, "F,a,b,30,x,y,z,yes", "bad_target"),
    ]


@pytest.mark.parametrize("city", ['A, "B"', 'Three\n"short"\r\nlines'])
def test_single_file_is_read_in_multiple_partitions(spark, tmp_path, city):
    path = tmp_path / "dataset.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [
                CSV_HEADER.split(","),
                *[
                    ["F", "Norland", city, n, "Aster", "Men", "Shirts", n % 2]
                    for n in range(1, 300)
                ],
            ]
        )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, LARGE_DATA_CONF | small_partition_conf):
        assert (
            read_examples(spark, str(path))
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 4
        )
        rows = collect_rows(split_dataset_csv(spark, str(path), csv_files=True))
    assert sorted((row["line_id"], row["age"], row["city"]) for row in rows) == [
        (n, n, city) for n in range(1, 300)
    ]


def test_malformed_lines_are_rejected_with_raw_text_without_losing_valid_records(
    spark, tmp_path
):
    cities = ['"Two\nLines"' if n % 7 == 0 else "Ashby" for n in range(100)]
    records = [
        f"F,N,{city},{n},Aster,Men,Shirts,{n % 2}" for n, city in enumerate(cities)
    ]
    malformed_lines = {10: 'F,N,"Cut off', 30: 'F,5" N,"Cut off', 31: 'F,N,"'}
    malformed_lines |= {50: 'F,N,To"w"n,1,a,b,c,0', 70: 'F,N,"To"wn,1,a,b,c,0'}
    for index, line in malformed_lines.items():
        records.insert(index, line)
    (tmp_path / "in.csv").write_text("\n".join([CSV_HEADER, *records]))
    rows = collect_rows(
        split_dataset_csv(
            spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), csv_files=True
        )
    )

    assert sorted((row["age"], row["city"]) for row in rows) == [
        (n, city.strip('"')) for n, city in enumerate(cities)
    ]
    rejected_rows = spark.read.parquet(str(tmp_path / "out/rejected")).collect()
    assert sorted(rejected_rows) == [
        (index + 1, line, "malformed") for index, line in malformed_lines.items()
    ]


def test_detects_record_boundaries_when_closing_quotes_resemble_opening_quotes(
    spark, tmp_path, as_if_large
):
    rng, records = random.Random(0), []
    for _ in range(400):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            "".join(rng.choices('\n\n,"a', k=rng.randrange(3))) for _ in range(2)
        )
        records.append(buffer.getvalue().removesuffix("\r\n"))
    (tmp_path / "in.csv").write_text("\n".join(records))
    assert [
        row.line
        for row in sorted(
            read_raw_records(spark, str(tmp_path / "in.csv"), 2).collect()
        )
    ] == records


def test_record_reassembly_does_not_sort_lines_without_quotes(
    spark, tmp_path, monkeypatch
):
    sorted_row_counts = []
    original_ordered_groups = csv_records.OrderedGroups

    def spy_ordered_groups(rows, group, order):
        sorted_row_counts.append(rows.count())
        return original_ordered_groups(rows, group, order)

    monkeypatch.setattr(csv_records, "OrderedGroups", spy_ordered_groups)
    unquoted = [f"{n},plain" for n in range(200)]
    multi_block_record = "\n".join(['0,"begins', *unquoted, "", 'ends"'])
    files = {
        "a.csv": [*unquoted, multi_block_record, *unquoted, '1,"cut'],
        "b.csv": ['off"', *unquoted, multi_block_record],
    }
    for name, records in files.items():
        (tmp_path / name).write_text("\n".join(records))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = sorted(read_raw_records(spark, str(tmp_path), 2).collect())
    assert [row.line for row in actual] == files["a.csv"] + files["b.csv"]
    # Each file has three lines containing a quote, which divide it into four segments.
    assert sorted_row_counts == [6, 8]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n")
    (tmp_path / "b.csv").write_text(",".join(sorted(CSV_HEADER.split(","))))
    with pytest.raises(ValueError, match="doesn't begin with the header"):
        split_dataset_csv(spark, str(tmp_path), csv_files=True)
