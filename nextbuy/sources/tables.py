"""Schemas and batch and streaming readers for the shop's source tables.

A dataset is identified by its ``source``: either a folder with one ``<table>.parquet`` per table, or
``catalog:<database>`` for tables registered in the session catalog, such as warehouse tables.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import DEFAULT_TARGET_BRANDS
from nextbuy.sources import files
from nextbuy.sources.workspace import collect_at_most

CATALOG_PREFIX = "catalog:"
MAX_TARGET_BRANDS = 10_000

_ORDER_LINE_COLUMNS = {
    "order_id": "bigint",
    "user_id": "bigint",
    "product_id": "bigint",
    "status": "string",
    "created_at": "timestamp_ntz",
}
EXAMPLE_COLUMNS = {
    "gender": "string",
    "country": "string",
    "city": "string",
    "age": "double",
    "brand": "string",
    "department": "string",
    "category": "string",
    "target": "int",
}
SCHEMAS = {
    "order_items": {
        "id": "bigint",
        **_ORDER_LINE_COLUMNS,
        "loaded_at": "timestamp_ntz",
    },
    "users": {
        "id": "bigint",
        "gender": "string",
        "age": "int",
        "created_at": "timestamp_ntz",
        "country": "string",
        "city": "string",
    },
    "products": {
        "id": "bigint",
        "brand": "string",
        "category": "string",
        "department": "string",
        "retail_price": "double",
    },
    "target_brands": {"brand": "string"},
    "item_updates": {
        "update_id": "bigint",
        "item_id": "bigint",
        **_ORDER_LINE_COLUMNS,
        "updated_at": "timestamp_ntz",
    },
    "examples": {"example_id": "bigint", "split": "string", **EXAMPLE_COLUMNS},
    "dataset_csv": {"line_id": "bigint", "line": "string"},
    "saved_trees": {
        "tree_no": "bigint",
        "tests": "array<struct<feature: string, token: string, border: double>>",
        "leaves": "array<double>",
    },
    "score_log": {
        "score_id": "bigint",
        "model_name": "string",
        "user_id": "bigint",
        "scored_at": "timestamp_ntz",
        "score": "double",
        "target": "int",
    },
    "run_reports": {
        "report_id": "bigint",
        "run_id": "bigint",
        "finished_at": "timestamp_ntz",
        "body": "string",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns, which Spark would otherwise read as nulls."""


def require_columns(
    path: str, actual_cols: Sequence[str], required_cols: Sequence[str]
) -> None:
    """Raise ``MissingColumnsError`` with the path and column names if any required columns are missing."""
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{path} lacks the column(s) {', '.join(missing_cols)}"
        )


def as_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def get_table_schema(table: str) -> str:
    """Return the declared schema of a source table as a DDL string."""
    return as_ddl(SCHEMAS[table])


def table_path(source: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder within a dataset."""
    return f"{source.rstrip('/')}/{table}.parquet"


def get_stored_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the top-level column names of a Parquet table, in stored order."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    return _read_footer_columns(spark, path, files.get_modification_time(spark, path))


@lru_cache(maxsize=256)
def _read_footer_columns(
    spark: SparkSession, path: str, modified_at: int
) -> tuple[str, ...]:
    """Read column names from the Parquet footer. This runs a Spark job, so it is cached until the path is modified."""
    return tuple(spark.read.parquet(path).columns)


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data at any path with the declared schema of ``table``."""
    require_columns(path, get_stored_columns(spark, path), list(SCHEMAS[table]))
    return (
        spark.read.schema(get_table_schema(table)).parquet(path).select(*SCHEMAS[table])
    )


def _get_catalog_name(source: str, table: str) -> str | None:
    return (
        f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
        if source.startswith(CATALOG_PREFIX)
        else None
    )


def _cast_to_schema(df: DataFrame, qualified_name: str, table: str) -> DataFrame:
    require_columns(qualified_name, df.columns, list(SCHEMAS[table]))
    return df.select(
        *[F.col(column).cast(dtype) for column, dtype in SCHEMAS[table].items()]
    )


def has_table(spark: SparkSession, source: str, table: str) -> bool:
    """Return whether the table exists in the dataset."""
    if qualified_name := _get_catalog_name(source, table):
        return spark.catalog.tableExists(qualified_name)
    return files.exists(spark, table_path(source, table))


def read_raw_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table without enforcing its declared schema."""
    if qualified_name := _get_catalog_name(source, table):
        return spark.table(qualified_name)
    return spark.read.parquet(table_path(source, table))


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    if qualified_name := _get_catalog_name(source, table):
        return _cast_to_schema(spark.table(qualified_name), qualified_name, table)
    return read_path(spark, table_path(source, table), table)


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a stream, processing files as they arrive, oldest first."""
    # By default, the file source skips files more than a week older than the newest file.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if qualified_name := _get_catalog_name(source, table):
        return _cast_to_schema(reader.table(qualified_name), qualified_name, table)

    path = table_path(source, table)
    is_folder = files.is_folder(spark, path)
    if not is_folder or any(
        not entry.startswith(("_", ".")) for entry in files.list_names(spark, path)
    ):
        require_columns(path, get_stored_columns(spark, path), list(SCHEMAS[table]))
    if not is_folder:
        # The file source requires a folder or glob pattern, so use a glob for a single-file table.
        path = table_path(source, f"{{{table}}}")
    return reader.schema(get_table_schema(table)).parquet(path).select(*SCHEMAS[table])


def read_target_brands(
    spark: SparkSession, source: str, override: Sequence[str] | None = None
) -> list[str]:
    """Return ``override`` if given, falling back to the ``target_brands`` table and then the default brands."""
    if override is not None:
        return list(override)
    if not has_table(spark, source, "target_brands"):
        return list(DEFAULT_TARGET_BRANDS)
    brands = read_table(spark, source, "target_brands").dropna()
    return [
        row.brand for row in collect_at_most(brands, MAX_TARGET_BRANDS, "target brands")
    ]
