"""Jobs that build the labelled dataset from the raw tables and split it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import EXAMPLE_KEY, EXCLUDED_STATUS, SEED
from nextbuy.operators.purchases import extract_size
from nextbuy.operators.splitting import stratified_split
from nextbuy.plans.shop import ShopDataset
from nextbuy.session import run_concurrently
from nextbuy.sources.csv_files import get_split_paths, write_examples, write_splits
from nextbuy.sources.outputs import publish_table, publish_metrics
from nextbuy.sources.workspace import resolve_output_folder, releasing_intermediates


def build_training_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    excluded_status: str = EXCLUDED_STATUS,
    target_brands: Sequence[str] | None = None,
) -> DataFrame:
    """Build one labelled example per repeat customer, written as CSV to ``dataset`` and as Parquet to ``examples``.

    Each customer's purchases are sorted chronologically. The last purchase determines the target (1 for a
    target brand), and the earlier ones form the brand, department and category histories.
    """
    return _write_dataset(
        ShopDataset(spark, source, excluded_status, target_brands),
        output,
        compact=False,
    )


def compact_training_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    excluded_status: str = EXCLUDED_STATUS,
    target_brands: Sequence[str] | None = None,
) -> DataFrame:
    """Write the training dataset to ``dataset`` with each history's tokens deduplicated and sorted by code point.

    It produces an identical model, and row size is bounded by the catalogue size. Use it when an account's
    full history would exceed Spark's 2 GB limit for a single string.
    """
    return _write_dataset(
        ShopDataset(spark, source, excluded_status, target_brands), output, compact=True
    )


def prepare_split_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    excluded_status: str = EXCLUDED_STATUS,
    target_brands: Sequence[str] | None = None,
    seed: int = SEED,
    compact: bool = False,
) -> DataFrame:
    """Build the dataset and write it as ``train``, ``validation`` and ``test`` CSV outputs.

    The 80/10/10 split is stratified by class and deterministic for a given seed, regardless of input order
    or partitioning. If ``compact`` is set, histories are built as in ``compact_training_dataset``.
    """
    folder = resolve_output_folder(spark, output, "splits")
    dataset, n_extracted = _build_and_publish_dataset(
        ShopDataset(spark, source, excluded_status, target_brands), compact, folder
    )
    split = stratified_split(dataset, EXAMPLE_KEY, seed)
    write_splits(split.examples, get_split_paths(folder))
    publish_metrics(
        spark, {"extracted_rows": n_extracted, **split.sizes}, f"{folder}/report.json"
    )
    return split.examples


def _write_dataset(shop: ShopDataset, output: str | None, compact: bool) -> DataFrame:
    folder = resolve_output_folder(shop.spark, output, "dataset")
    dataset, n_extracted = _build_and_publish_dataset(shop, compact, folder)
    write_examples(dataset, f"{folder}/dataset")
    publish_metrics(
        shop.spark, {"extracted_rows": n_extracted}, f"{folder}/report.json"
    )
    return dataset


def _build_and_publish_dataset(
    shop: ShopDataset, compact: bool, folder: str
) -> tuple[DataFrame, int]:
    """Publish the dataset to ``examples`` and return it with the row count of the underlying extract."""

    def publish_examples() -> DataFrame:
        with releasing_intermediates():
            return publish_table(shop.examples(compact), f"{folder}/examples")

    return tuple(
        run_concurrently(
            shop.spark,
            [publish_examples, partial(extract_size, shop.lines, shop.users)],
        )
    )
