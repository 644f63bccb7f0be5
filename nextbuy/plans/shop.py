"""Shared access to the shop's source tables and commonly derived DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import EXCLUDED_STATUS
from nextbuy.operators.histories import compact_examples, labelled_examples
from nextbuy.operators.purchases import filter_by_status, filter_purchases
from nextbuy.sources.tables import read_table, read_target_brands


@dataclass(frozen=True)
class ShopDataset:
    """The shop dataset at ``source``. Each table is loaded lazily on first access."""

    spark: SparkSession
    source: str
    excluded_status: str = EXCLUDED_STATUS
    chosen_brands: Sequence[str] | None = None

    @cached_property
    def items(self) -> DataFrame:
        """All order lines."""
        return read_table(self.spark, self.source, "order_items")

    @cached_property
    def users(self) -> DataFrame:
        """Customer profiles, which may contain duplicate IDs."""
        return read_table(self.spark, self.source, "users")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalogue."""
        return read_table(self.spark, self.source, "products")

    @cached_property
    def target_brands(self) -> list[str]:
        """The brands targeted by the offer."""
        return read_target_brands(self.spark, self.source, self.chosen_brands)

    @property
    def lines(self) -> DataFrame:
        """Non-cancelled order lines."""
        return filter_by_status(self.items, self.excluded_status)

    @property
    def purchases(self) -> DataFrame:
        """Non-cancelled order lines with a non-null customer ID and timestamp."""
        return filter_purchases(self.items, self.excluded_status)

    def examples(self, compact: bool = False) -> DataFrame:
        """Build one labelled example per repeat customer and profile; ``compact`` uses token bags instead of sequences."""
        build_examples = compact_examples if compact else labelled_examples
        return build_examples(
            self.purchases, self.users, self.products, self.target_brands
        )
