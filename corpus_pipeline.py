"""Pipeline from raw documents to packed tokens: ``python corpus_pipeline.py run --source DATA --output FOLDER``.

Every stage takes ``(spark, docs, source)`` and processes the full output of the previous stage. All but the
last preserve the input columns, including extra ones. The first two stages drop null or empty texts. For
later stages, see each operator's docstring for how it handles those texts, other nulls, duplicate rows,
very long texts and empty tables.
"""

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.cli import main
from nextbuy.llm.corpus import read_corpus
from nextbuy.llm.decontamination.matching import drop_contaminated
from nextbuy.llm.jobs import SEQUENCE_LENGTH
from nextbuy.llm.line_dedup import remove_repeated_runs
from nextbuy.llm.near_duplicates.groups import drop_near_duplicates
from nextbuy.llm.packing.pieces import tokenise_and_split
from nextbuy.llm.packing.sequences import assign_sequences
from nextbuy.llm.quality.rules import drop_low_quality
from nextbuy.sources.outputs import publish_table
from nextbuy.sources.workspace import resolve_output_folder, releasing_intermediates

log = logging.getLogger("nextbuy.llm.pipeline")


def quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that are too short, highly repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Remove duplicate runs of lines, recompute ``n_chars``, and drop documents that end up blank."""
    deduped_df = remove_repeated_runs(docs).filter(F.col("text").rlike(r"\S"))
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that contain text from the dataset's ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, source, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence."""
    packed_df = assign_sequences(
        tokenise_and_split(docs, SEQUENCE_LENGTH), SEQUENCE_LENGTH
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table and return the packed chunks.

    Each stage's output is published as Parquet in a folder named after the stage, and read back by the next stage.
    """
    output_folder = resolve_output_folder(spark, output, "corpus")
    docs = read_corpus(spark, source, "documents")
    for name, stage in STAGES:
        with releasing_intermediates():
            docs = publish_table(stage(spark, docs, source), f"{output_folder}/{name}")
        log.info("%s: %d rows", name, docs.count())
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs=[run], program="corpus_pipeline.py"))
