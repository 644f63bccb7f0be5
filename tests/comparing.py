"""Helpers for comparing job output with the result of a reference SQL query."""

import json
import math
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nextbuy.definitions import sql_definition, with_shared_ctes
from nextbuy.sources.tables import SCHEMAS


def run_sql(source: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``source``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(source, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def read_relation(source: str, name: str) -> list[dict]:
    """Return all rows of a table or a shared CTE such as ``purchases``."""
    return run_sql(source, with_shared_ctes(f"FROM {name}")).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def assert_matches_sql_definition(result: DataFrame, job, source: str) -> None:
    """Assert that ``result`` has the same schema and rows as the job's SQL definition run on ``source``."""
    assert_tables_equal(result.toArrow(), run_sql(source, sql_definition(job)))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats to nine significant digits."""
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} differs from {expected_row}"


def _get_column_types(table: pa.Table) -> list[str]:
    return [
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


def _get_sorted_rows(table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]

    def sort_key(row: dict):
        non_float_key = repr(
            [value for name, value in row.items() if name not in float_columns]
        )
        return non_float_key, [
            -math.inf if row[name] is None else row[name] for name in float_columns
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def pairwise_auc(rows: list[dict], score: str = "score") -> float:
    """Compute ROC-AUC by brute force over all (positive, negative) pairs."""
    positives = np.array([row[score] for row in rows if row["target"] == 1])[:, None]
    negatives = np.array([row[score] for row in rows if row["target"] == 0])
    return float(((positives > negatives) + (positives == negatives) / 2).mean())


def group_rows_by(rows: list[dict], key: str) -> dict:
    """Group rows by the value of the ``key`` column."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(groups)


def read_json(path: Path):
    """Read and parse a JSON file."""
    return json.loads(path.read_text())
