"""Feature encodings fitted on the training set: target rates for categorical columns and the history token vocabulary."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import CATEGORICAL_COLUMNS, HISTORY_COLUMNS
from nextbuy.operators.features import explode_distinct_tokens
from nextbuy.session import run_concurrently
from nextbuy.sources import files

# Encodings are serialised with the model. Above this many entries, training fails rather than truncating them.
MAX_ENCODING_ENTRIES = 2_000_000

_RATES_SCHEMA = "feature string, token string, rate double"
_DICTIONARY_SCHEMA = "feature string, token string"


@dataclass(frozen=True)
class Encodings:
    """The training set's mean target, target ``rate`` per categorical value, and history token vocabulary."""

    prior: float
    rates: pa.Table
    dictionary: pa.Table

    def rates_of(self, feature: str, values: pa.Array) -> np.ndarray:
        """Look up the target rate of each value of a categorical feature, using the prior for unseen values."""
        feature_rates = self.rates.filter(pc.equal(self.rates["feature"], feature))
        indices = pc.index_in(
            values, feature_rates["token"].combine_chunks().cast(values.type)
        )
        return feature_rates["rate"].take(indices).fill_null(self.prior).to_numpy()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``prior.json``, ``rates`` and ``dictionary`` into the folder."""

        def write_table(name: str, table: pa.Table, schema: str) -> None:
            spark.createDataFrame(table, schema).coalesce(1).write.parquet(
                f"{folder}/{name}"
            )

        files.create_json(spark, f"{folder}/prior.json", self.prior)
        tables = ("rates", self.rates, _RATES_SCHEMA), (
            "dictionary",
            self.dictionary,
            _DICTIONARY_SCHEMA,
        )
        run_concurrently(spark, [partial(write_table, *table) for table in tables])


def fit_encodings(train: DataFrame, prior: float) -> Encodings:
    """Fit the vocabulary and smoothed target rates: ``(s + prior) / (n + 1)`` for a value with ``s`` positives in ``n`` examples."""
    rate = ((F.sum("target") + prior) / (F.count("*") + 1)).alias("rate")
    rates_df = (
        explode_distinct_tokens(train, CATEGORICAL_COLUMNS, "target")
        .groupBy("feature", "token")
        .agg(rate)
    )
    return _collect_encodings(
        prior, rates_df, explode_distinct_tokens(train, HISTORY_COLUMNS).distinct()
    )


def load_encodings(spark: SparkSession, folder: str) -> Encodings:
    """Load encodings written by ``Encodings.save``."""
    return _collect_encodings(
        files.read_json(spark, f"{folder}/prior.json"),
        spark.read.schema(_RATES_SCHEMA).parquet(f"{folder}/rates"),
        spark.read.schema(_DICTIONARY_SCHEMA).parquet(f"{folder}/dictionary"),
    )


def _collect_encodings(
    prior: float, rates_df: DataFrame, dictionary_df: DataFrame
) -> Encodings:
    def collect_table(df: DataFrame) -> pa.Table:
        table = df.limit(MAX_ENCODING_ENTRIES + 1).toArrow()
        if len(table) > MAX_ENCODING_ENTRIES:
            raise ValueError(
                f"expected at most {MAX_ENCODING_ENTRIES:,} category values and as many tokens, but found more"
            )
        return table.sort_by([("feature", "ascending"), ("token", "ascending")])

    return Encodings(
        prior,
        *run_concurrently(
            rates_df.sparkSession,
            [partial(collect_table, rates_df), partial(collect_table, dictionary_df)],
        ),
    )
