"""Helpers for building small test datasets. All names, records and reports are synthetic."""

import csv
import io
import json
import random
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from nextbuy.config import CATEGORICAL_COLUMNS, HISTORY_COLUMNS
from nextbuy.operators.skew import MIN_SLICE_ROWS
from nextbuy.sources.tables import EXAMPLE_COLUMNS, SCHEMAS

_SPLIT_CONDITION_TYPE = pa.struct(
    {"feature": pa.string(), "token": pa.string(), "border": pa.float64()}
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    SCHEMAS["saved_trees"]["tests"]: pa.list_(_SPLIT_CONDITION_TYPE),
}

# Force the large-data code paths on tiny tables: sliced groups, salted joins, no automatic broadcast joins.
LARGE_DATA_CONF = {MIN_SLICE_ROWS[0]: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}

TARGETS = ["Aster", "Birch", "Céleste"]
CATEGORICAL_VALUES = {
    "gender": ["F", "M", "f", "", "NA", None],
    "country": ["Norland", "Norland ", "Sud, Isles of", "NA", None],
    "city": [
        "Ashby",
        'Old "Town"',
        "null",
        "None",
        "Back\\",
        "Two\nLines",
        "Two\r\nLines",
        " Pad ",
        "NA",
        None,
    ],
    "brand": [
        *TARGETS,
        "aster",
        "Aster ",
        "Dune;Birch",
        "Aster;Elm",
        "Fir;",
        "",
        "NA",
        "Ｚed",
        "𝐙ed",
        "Gorse",
        None,
    ],
    "department": ["Womenswear", "Menswear", "", None],
    "category": ["Shirts", "Belts; Braces", "Hats, Caps", "Gloves", None],
}


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily set Spark config values. The keys are unset on exit, so they must not already be set."""
    with ExitStack() as stack:
        for name, value in settings.items():
            spark.conf.set(name, value)
            stack.callback(spark.conf.unset, name)
        yield


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
        ),
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), data_dir / f"{table}.parquet")
    return str(data_dir)


def append_table_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(source: str, table: str) -> list[dict]:
    """Read all rows of a Parquet table as dicts."""
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a complete shop dataset with nulls, ties, duplicate keys and unusual strings.

    The data is skewed: one account and the duplicates of one order line, one profile and one score
    each make up a large share of their table.
    """
    rng = random.Random(seed)
    timestamps = _generate_edge_case_timestamps(rng)
    items = [
        _line(rng, timestamps) | {"id": n - 50, "loaded_at": rng.choice(timestamps)}
        for n in rng.sample(range(400), 400)
    ]
    duplicated_item = items[0] | {
        "id": 999,
        "user_id": 3,
        "product_id": 0,
        "status": "Placed",
        "created_at": timestamps[3],
    }
    updates = [
        _line(rng, timestamps)
        | {
            "update_id": n,
            "item_id": rng.randrange(300, 380),
            "updated_at": _maybe(rng, timestamps[:4]),
        }
        for n in range(120)
    ]
    users = [_generate_user(rng, timestamps, rng.randrange(-2, 70)) for _ in range(80)]
    scores = [_generate_score(rng, timestamps, n) for n in range(500)]
    duplicated_score = scores[0] | {
        "score_id": 999,
        "model_name": "busy",
        "user_id": 3,
        "score": 0.7,
        "target": 1,
    }
    examples = [
        _generate_example(rng)
        | {"example_id": 7 * n - 300, "split": _choose_split(rng)}
        for n in range(400)
    ]
    return {
        "order_items": [*items, *rng.choices(items, k=40), *[duplicated_item] * 200],
        "users": [
            *users,
            *rng.choices(users, k=15),
            *[_generate_user(rng, timestamps, 1)] * 2,
            *[_generate_user(rng, timestamps, 5)] * 40,
        ],
        "products": [_generate_product(rng, n) for n in range(40)],
        "target_brands": [{"brand": brand} for brand in TARGETS],
        "item_updates": [*updates, *rng.choices(updates, k=20)],
        "examples": examples,
        "dataset_csv": [
            {"line_id": n, "line": _generate_csv_line(rng)} for n in range(300)
        ],
        "saved_trees": [
            _generate_tree(rng, tree_no) for tree_no in rng.sample(range(12), 12)
        ],
        "score_log": [*scores, *rng.choices(scores, k=40), *[duplicated_score] * 200],
        "run_reports": [_generate_report(rng, timestamps, n) for n in range(120)],
    }


def _maybe(rng: random.Random, values):
    return None if rng.random() < 0.08 else rng.choice(values)


def _generate_edge_case_timestamps(rng: random.Random) -> list[datetime]:
    """Generate a small pool of timestamps, including cutoffs, a Monday at midnight and a time in a DST gap."""
    boundaries = [
        datetime(2024, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 4, 1),
        datetime(2024, 7, 1),
    ]
    epsilon = timedelta(microseconds=1)
    offsets = [
        -epsilon,
        epsilon,
        timedelta(hours=24),
        timedelta(hours=24) + epsilon,
        timedelta(30),
        timedelta(30) + epsilon,
    ]
    random_timestamps = [
        datetime(2023, 6, 1) + timedelta(seconds=rng.uniform(0, 5e7)) for _ in range(20)
    ]
    return [
        *boundaries,
        *[boundary + offset for boundary in boundaries for offset in offsets],
        *random_timestamps,
    ]


def _generate_customer_id(rng: random.Random) -> int | None:
    return 1 if rng.random() < 0.3 else _maybe(rng, range(-2, 80))


def _line(rng: random.Random, timestamps: list[datetime]) -> dict:
    return {
        "order_id": _maybe(rng, range(6)),
        "user_id": _generate_customer_id(rng),
        "product_id": _maybe(rng, range(43)),
        "status": _maybe(
            rng,
            [
                "Placed",
                "Shipped",
                "Delivered",
                "Returned",
                "Cancelled",
                "cancelled",
                "",
            ],
        ),
        "created_at": _maybe(rng, timestamps),
    }


def _generate_user(
    rng: random.Random, timestamps: list[datetime], user_id: int
) -> dict:
    profile = {
        name: rng.choice(CATEGORICAL_VALUES[name]) for name in CATEGORICAL_COLUMNS
    }
    age = _maybe(rng, [-1, 0, 19, 30, 31, 64, 999])
    return profile | {"id": user_id, "age": age, "created_at": _maybe(rng, timestamps)}


def _generate_product(rng: random.Random, product_id: int) -> dict:
    attributes = {
        name: CATEGORICAL_VALUES[name][product_id % len(CATEGORICAL_VALUES[name])]
        for name in HISTORY_COLUMNS
    }
    return attributes | {
        "id": product_id,
        "retail_price": _maybe(rng, [0.0, 9.99, 24.5, 1e12]),
    }


def _choose_split(rng: random.Random) -> str:
    return rng.choice(["train", "train", "train", "validation", "test"])


def _generate_example(rng: random.Random) -> dict:
    def generate_value(feature: str) -> str | None:
        return (
            f"rare {rng.randrange(200)}"
            if rng.random() < 0.1
            else rng.choice(CATEGORICAL_VALUES[feature])
        )

    def generate_history(feature: str) -> str | None:
        return _maybe(
            rng,
            [
                ";".join(
                    generate_value(feature) or ""
                    for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8]))
                )
            ],
        )

    example = {name: generate_value(name) for name in CATEGORICAL_COLUMNS} | {
        name: generate_history(name) for name in HISTORY_COLUMNS
    }
    positive_rate = 0.6 if "Aster" in (example["brand"] or "").split(";") else 0.15
    age = _maybe(rng, [-0.5, 0.0, 19.0, 30.0, 30.5, 64.0, 999.0])
    return example | {"age": age, "target": int(rng.random() < positive_rate)}


def _generate_csv_line(rng: random.Random) -> str | None:
    example = _generate_example(rng)
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(map(example.get, EXAMPLE_COLUMNS))
    line = buffer.getvalue().removesuffix("\r\n")
    # Synthetic records that are deliberately malformed.
    malformed_lines = [
        None,
        "",
        ",".join(EXAMPLE_COLUMNS),
        line[: rng.randrange(len(line))],
        f"{line},1",
        'a"b,,,1,,,,0',
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.2 else line


def _generate_tree(rng: random.Random, tree_no: int) -> dict:
    def generate_condition(feature: str) -> dict:
        if feature == "age":
            return {"feature": feature, "border": rng.choice([-1.0, 19.0, 30.0])}
        return {
            "feature": feature,
            "token": rng.choice(
                [*filter(None, CATEGORICAL_VALUES[feature]), "NA", " Braces"]
            ),
        }

    conditions = [
        generate_condition(rng.choice([*CATEGORICAL_VALUES, "age", "brand"]))
        for _ in range(1 + tree_no % 6)
    ]
    return {
        "tree_no": tree_no,
        "tests": conditions,
        "leaves": [rng.randrange(-8, 9) / 16 for _ in range(2 ** len(conditions))],
    }


def _generate_score(
    rng: random.Random, timestamps: list[datetime], score_id: int
) -> dict:
    model = rng.choice(
        ["busy", "busy", "busy", "coarse", "constant", "one/class", "", "Ｚ", "𝐙" * 200]
    )
    discrete_scores = {"coarse": [0.0, 0.1, 0.3, 0.5, 0.7, 1.0], "constant": [0.5]}
    scores = discrete_scores.get(model, [rng.random(), round(rng.random(), 1)])
    return {
        "score_id": score_id,
        "model_name": model,
        "user_id": _generate_customer_id(rng),
        "scored_at": _maybe(rng, timestamps),
        "score": _maybe(rng, scores),
        "target": _maybe(rng, [0] if model == "one/class" else [0, 0, 1]),
    }


def _generate_report(
    rng: random.Random, timestamps: list[datetime], report_id: int
) -> dict:
    scores = {
        key: rng.choice([0, 1, rng.random(), rng.random()])
        for key in ("train", "eval", "test")
    }
    body = json.dumps(scores | {"notes": {"test": 7}}, indent=rng.choice([None, 2]))
    # Synthetic reports that are deliberately malformed.
    invalid_score_bodies = [
        json.dumps(scores | {"eval": value})
        for value in ("0.5", None, 1.5, -0.1, float("nan"), True)
    ]
    malformed_bodies = [
        None,
        "",
        body[:-1],
        f"[{body}]",
        f"{body} {body}",
        body.replace("eval", "Eval"),
        *invalid_score_bodies,
    ]
    return {
        "report_id": report_id,
        "run_id": rng.randrange(40),
        "finished_at": rng.choice([None, *timestamps[:2]]),
        "body": rng.choice(malformed_bodies) if rng.random() < 0.5 else body,
    }
