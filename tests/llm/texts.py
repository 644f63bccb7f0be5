"""Helpers for building small test corpora. All texts are synthetic."""

import random

from nextbuy.llm.corpus import SCHEMAS
from nextbuy.llm.filler import generate_word
from nextbuy.sources.tables import as_ddl
from nextbuy.sources.workspace import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Ünï ÇODE 𝐙 x y",
    "a\x00b",
    "same same same same same",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "fingerprint",
    "runs",
    "kept",
    "x",
    "origin",
    "_salt",
    "matches",
    "leads",
    "a.b",
]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate a single line of random sentences."""
    words = [generate_word(rng, common_share=0.35) for _ in range(n_words)]
    return " ".join(
        f"{' '.join(words[start : start + 12]).capitalize()}."
        for start in range(0, n_words, 12)
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    records = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return create_local_dataframe(
        spark, records, as_ddl(SCHEMAS["documents"])
    ).repartition(3)


def with_conflicting_columns(df):
    """Add a column for each name in ``CONFLICTING_COLUMN_NAMES``, with that name as its value."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_columns_preserved(result_df, source_df):
    """Assert that column names and types match the source and the conflicting columns are unchanged."""
    assert result_df.dtypes == source_df.dtypes
    assert all(
        row[name] == name
        for row in result_df.collect()
        for name in CONFLICTING_COLUMN_NAMES
    )
