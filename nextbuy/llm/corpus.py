"""Corpus table schemas, and helpers for reading the tables and joining per-document results back to them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.sources.tables import read_raw_table, require_columns

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "string", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a corpus table, selecting and casting the columns declared in its schema."""
    raw_df = read_raw_table(spark, source, table)
    require_columns(f"{table} of {source}", raw_df.columns, list(SCHEMAS[table]))
    return raw_df.select(
        *[F.col(column).cast(data_type) for column, data_type in SCHEMAS[table].items()]
    )


def document_key(*extra_columns: str) -> Column:
    """Build a compact surrogate key, aliased ``key``, that sorts by ``doc_id`` with nulls last.

    Ids may be null or duplicated, so the key also includes a hash of the text and any extra columns
    that a per-document result depends on. Rows with the same key are duplicates of one document.
    """
    hash_inputs = [
        expr
        for name in ("text", *extra_columns)
        for expr in (F.isnull(name), F.col(name))
    ]
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id,
        F.xxhash64(*hash_inputs).alias("content"),
    ).alias("key")


def join_findings(
    docs: DataFrame, join_key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join documents with a materialized table of per-document results on ``key``.

    The document columns are nested in the ``row`` struct to avoid name collisions. The results grow
    with the corpus and are never broadcast. A shuffle hash join shuffles the texts once without sorting.
    """
    return docs.select(join_key, F.struct("*").alias("row")).join(
        results.hint("shuffle_hash"), "key", how
    )


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda in ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
