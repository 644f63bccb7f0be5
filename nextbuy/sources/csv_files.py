"""Read and write examples as CSV with a header and RFC 4180 quoting, the interchange format between jobs."""

import csv
from collections import defaultdict
from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import KEY_COLUMNS, SPLITS, TEXT_FEATURES
from nextbuy.functions.records import parse_csv_fields
from nextbuy.functions.text import normalise_missing
from nextbuy.operators.ordered import OrderedGroups, sum_over
from nextbuy.operators.skew import broadcast_if_small
from nextbuy.session import run_concurrently
from nextbuy.sources import files
from nextbuy.sources.csv_records import read_raw_records
from nextbuy.sources.outputs import publishing
from nextbuy.sources.tables import EXAMPLE_COLUMNS, require_columns
from nextbuy.sources.workspace import materialize

RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # If unset, the parser defaults this to NUL and drops NULs adjacent to quotes and line breaks.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_split_paths(folder: str) -> dict[str, str]:
    """Return the path of each split under ``folder``."""
    return {split: f"{folder}/{split}" for split in SPLITS}


def write_examples(examples: DataFrame, destination: str) -> None:
    """Publish examples as CSV with any key columns first, then the features, then the target."""
    with publishing(examples.sparkSession, destination) as staging:
        _build_csv_writer(examples).csv(staging)


def write_splits(examples: DataFrame, paths: Mapping[str, str]) -> None:
    """Write one CSV output per split, publishing only after all are written so the splits stay consistent.

    Outputs in the same parent folder are written in one pass over the examples and then renamed.
    """
    spark = examples.sparkSession
    staging_by_parent = defaultdict(dict)
    with ExitStack() as stack:
        for split, path in paths.items():
            parent = files.qualify_path(spark, path).rpartition("/")[0]
            staging_by_parent[parent][split] = stack.enter_context(
                publishing(spark, path)
            )
        for parent, staging_by_split in staging_by_parent.items():
            with files.TempFolder(spark, parent, "_staging") as temp_folder:
                _build_csv_writer(
                    examples.filter(F.col("split").isin(*staging_by_split)), "split"
                ).csv(temp_folder)
                for split, staging in staging_by_split.items():
                    if files.exists(spark, f"{temp_folder}/split={split}"):
                        files.move(spark, f"{temp_folder}/split={split}", staging)
                    else:
                        _build_csv_writer(examples.limit(0)).csv(staging)


def _build_csv_writer(examples: DataFrame, *partition_by: str) -> DataFrameWriter:
    key_cols = [name for name in KEY_COLUMNS if name in examples.columns]
    writer = examples.select(
        *key_cols, *EXAMPLE_COLUMNS, *partition_by
    ).write.partitionBy(*partition_by)
    return writer.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no CSV file or folder at {path}")
    header = next(csv.reader(spark.read.text(path).first() or [""]))
    require_columns(path, header, list(EXAMPLE_COLUMNS))
    return header


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read examples from a CSV file or folder, normalising missing text values to ``NA``.

    Columns are matched by name and cast to their declared types. A malformed record fails the read.
    """
    header = _read_header(spark, path)
    key_cols = [name for name in KEY_COLUMNS if name in header]
    raw_cols = {name: F.get("fields", index) for index, name in enumerate(header)}
    # Wrapping in explode prevents Spark from reparsing the record for every column and predicate.
    fields = F.explode(F.array(parse_csv_fields(F.col("line"), len(header)))).alias(
        "fields"
    )
    records = (
        read_raw_records(spark, path, len(header))
        .filter(F.col("line") != "")
        .select("line", fields)
    )

    error_msg = F.format_string(
        "%s has a broken record or a target other than 0 or 1: %.200s",
        F.lit(path),
        "line",
    )
    is_example = F.when(raw_cols["target"].isin("0", "1"), True).when(
        F.col("fields") == F.lit(header), False
    )
    typed_cols = {
        **{
            name: F.nullif(raw_cols[name], F.lit("")).cast("bigint")
            for name in key_cols
        },
        **{name: normalise_missing(raw_cols[name]) for name in TEXT_FEATURES},
        "age": F.nanvl(raw_cols["age"].try_cast("double"), F.lit(None)),
        "target": raw_cols["target"].cast("int"),
    }
    examples = records.filter(is_example.otherwise(F.raise_error(error_msg)))
    return examples.withColumns(typed_cols).select(*key_cols, *EXAMPLE_COLUMNS)


def read_splits(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one CSV input per split into a single DataFrame with a ``split`` column."""
    split_dfs = run_concurrently(
        spark, [partial(read_examples, spark, path) for path in paths.values()]
    )
    tagged_dfs = [
        df.withColumn("split", F.lit(split)) for split, df in zip(paths, split_dfs)
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV input permissively, keeping malformed records instead of failing.

    Returns each record's 1-based ``line_id`` (ordered by file name and position, excluding headers), its
    raw text as ``line``, and its eight example ``fields`` (null if the record doesn't match the header).
    """
    header = _read_header(spark, path)
    records = read_raw_records(spark, path, len(header))
    fields = parse_csv_fields(F.col("line"), len(header))
    first_record = F.min(F.struct("place", "line"))
    headers = materialize(
        records.groupBy("file")
        .agg(first_record.alias("first"))
        .select("file", "first.*"),
        "headers",
    )
    if mismatch := headers.filter(~fields.eqNullSafe(F.lit(header))).first():
        raise ValueError(
            f"{mismatch.file} doesn't begin with the header {','.join(header)}"
        )

    data = records.join(
        broadcast_if_small(headers), ["file", "place"], "anti"
    ).withColumn("input", F.lit(0))
    numbered = OrderedGroups(data, ["input"], ["file", "place"]).annotate(
        data, earlier=sum_over(F.lit(1), "before")
    )
    parsed = numbered.select(
        (F.col("earlier") + 1).alias("line_id"), "line", fields.alias("fields")
    )
    ordered_fields = F.array(
        *[F.get("fields", header.index(name)) for name in EXAMPLE_COLUMNS]
    )
    return parsed.withColumn("fields", F.when(F.isnotnull("fields"), ordered_fields))
