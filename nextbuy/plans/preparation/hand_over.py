"""Jobs that read, validate, split and write datasets exchanged as CSV."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import SEED, TEST, TRAIN, VALIDATION
from nextbuy.operators.parsing import (
    filter_accepted,
    parse_examples,
    filter_rejected,
    with_parsed_fields,
)
from nextbuy.operators.splitting import stratified_split
from nextbuy.sources.csv_files import (
    read_records,
    read_splits,
    get_split_paths,
    write_splits,
)
from nextbuy.sources.outputs import (
    publish_table,
    publish_metrics,
    require_disjoint_paths,
)
from nextbuy.sources.tables import EXAMPLE_COLUMNS, read_table
from nextbuy.sources.workspace import resolve_output_folder, releasing_intermediates


def parse_dataset_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse ``dataset_csv`` into typed rows in ``parsed``, and also write invalid rows to ``rejected`` with a reason."""
    records = with_parsed_fields(read_table(spark, source, "dataset_csv"))
    return _parse_and_write(
        resolve_output_folder(spark, output, "parsed"), records
    ).drop("line")


def _parse_and_write(folder: str, records: DataFrame) -> DataFrame:
    parsed = publish_table(parse_examples(records), f"{folder}/parsed")
    publish_table(filter_rejected(parsed, "line_id", "line"), f"{folder}/rejected")
    return parsed


def split_dataset_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_path: str | None = None,
    validation_path: str | None = None,
    test_path: str | None = None,
    seed: int = SEED,
    csv_files: bool = False,
) -> DataFrame:
    """Split a CSV dataset 80/10/10, stratified by class, into three CSV outputs.

    ``source`` is a dataset with the raw records in ``dataset_csv`` or, if ``csv_files`` is set, a CSV file
    or folder. The parsed and rejected records, the report, and any split without an explicit path are
    written under ``output``.
    """
    folder = resolve_output_folder(spark, output, "splits")
    path_overrides = {TRAIN: train_path, VALIDATION: validation_path, TEST: test_path}
    paths = {
        split: path_overrides[split] or default
        for split, default in get_split_paths(folder).items()
    }
    input_paths = [source] if csv_files else []
    require_disjoint_paths(
        spark, *input_paths, *paths.values(), f"{folder}/parsed", f"{folder}/rejected"
    )
    with releasing_intermediates():
        records = (
            read_records(spark, source)
            if csv_files
            else with_parsed_fields(read_table(spark, source, "dataset_csv"))
        )
        parsed = _parse_and_write(folder, records)
    split = stratified_split(
        filter_accepted(parsed).select("line_id", *EXAMPLE_COLUMNS), ["line_id"], seed
    )
    write_splits(split.examples, paths)
    publish_metrics(spark, split.sizes, f"{folder}/report.json")
    return split.examples


def examples_csv_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the three splits as CSV and read them back the same way as the training job.

    Missing-value markers are normalized to ``NA``; all other strings are preserved exactly.
    """
    paths = get_split_paths(resolve_output_folder(spark, output, "hand-over"))
    write_splits(read_table(spark, source, "examples"), paths)
    return read_splits(spark, paths).select("example_id", "split", *EXAMPLE_COLUMNS)
