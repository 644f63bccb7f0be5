"""Skew-aware window functions over ordered groups of any size.

A standard window processes each group in one task, which fails on skewed keys such as the shared
checkout account or the dominant model in a score log. ``OrderedGroups`` range-partitions skewed
("heavy") groups into contiguous slices at sampled boundaries. Each slice is windowed in its own
task, and the other slices' partial aggregates are joined from a table with one row per slice.
Non-skewed groups are not split, so rows are still shuffled only once, and the results match those
of a standard window.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nextbuy.operators.skew import (
    MAX_SLICE_ROWS,
    SAMPLES_PER_SLICE,
    key_hash_in,
    slice_sample,
)

SLICE = "_slice"
COPIES = "copies"

# Enough for two trillion rows in skewed groups.
MAX_CUTS = 1 << 18

_POSITION = "_place"
_COPIES_PER_BLOCK = 1 << 16
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

WindowFrame = Literal["before", "after", "overall"]


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a group's rows strictly before or after the current row, or over the entire group.

    ``merge`` combines the result within the current slice with the result over the other slices.
    """

    value: Column | str
    frame: WindowFrame
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    follows_order: bool = False


def sum_over(value: Column | str, frame: WindowFrame) -> WindowAggregate:
    """Build an aggregate for the sum of ``value`` over the frame, or 0 if the frame is empty."""
    return WindowAggregate(
        value,
        frame,
        F.sum,
        lambda local, cross_slice: F.coalesce(local, F.lit(0))
        + F.coalesce(cross_slice, F.lit(0)),
    )


def max_over(value: Column | str, frame: WindowFrame) -> WindowAggregate:
    """Build an aggregate for the maximum non-null ``value`` in the frame, or null if there is none."""
    return WindowAggregate(value, frame, F.max, F.greatest)


def nearest_non_null(
    value: Column | str, frame: Literal["before", "after"]
) -> WindowAggregate:
    """Build an aggregate for the previous or next non-null ``value``, or null if there is none."""
    return WindowAggregate(
        value,
        frame,
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        follows_order=True,
    )


class OrderedGroups:
    """Range partitioning for the groups of ``df``, sorted ascending by ``order_cols``.

    A row's slice depends only on its group and order columns. The partitioning therefore applies to
    any DataFrame derived from ``df`` that keeps those columns, and is deterministic across task retries.
    Rows that tie on those columns must be exact duplicates.
    """

    def __init__(
        self, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ):
        self.group = list(group_cols)
        self.order = list(order_cols)
        self._place = F.struct(F.xxhash64(*group_cols).alias("key"), *order_cols)
        self._heavy_keys, self._cuts = self._sample_cuts(df)
        if len(self._cuts) > MAX_CUTS:
            raise ValueError(
                f"heavy groups need more than {MAX_CUTS:,} slices; raise {MAX_SLICE_ROWS[0]}"
            )

    @property
    def has_heavy_groups(self) -> bool:
        """Whether any group is skewed and therefore split into slices."""
        return bool(self._heavy_keys)

    @property
    def has_heavy_copies(self) -> bool:
        """Whether duplicates of a single row fill a slice. Range boundaries cannot separate them."""
        return len(set(self._cuts)) < len(self._cuts)

    @property
    def is_heavy(self) -> Column:
        """Whether a row belongs to a skewed group."""
        return (
            key_hash_in(self.group, self._heavy_keys)
            if self.has_heavy_groups
            else F.lit(False)
        )

    @property
    def task_key(self) -> list[str]:
        """The partition key columns. Rows with the same key are processed by one task."""
        return [*self.group, SLICE] if self.has_heavy_groups else self.group

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, which increases with the sort order in skewed groups and is 0 in all others.

        A binary search counts the boundaries below each row. Using one projection per step keeps
        the search inside generated code.
        """
        if SLICE in df.columns:
            return df
        df = df.withColumns(
            {SLICE: F.lit(0), _POSITION: F.when(self.is_heavy, self._place)}
        )
        boundaries_schema = ArrayType(df.schema[_POSITION].dataType)
        for stride in [
            1 << bit for bit in reversed(range(len(self._cuts).bit_length()))
        ]:
            midpoints = F.from_json(
                F.lit(f"[{','.join(self._cuts[stride - 1 :: 2 * stride])}]"),
                boundaries_schema,
                _TIMESTAMP_FORMAT_OPTIONS,
            )
            in_upper_half = F.when(
                F.get(midpoints, SLICE) < F.col(_POSITION), 1
            ).otherwise(0)
            df = df.withColumn(SLICE, 2 * F.col(SLICE) + in_upper_half)
        return df.drop(_POSITION)

    def in_every_slice(self, df: DataFrame) -> DataFrame:
        """Replicate each group-level row across every ``SLICE`` of its group."""
        slice_ranges: dict[str, list[int]] = {}
        for index, boundary in enumerate(self._cuts):
            slice_ranges.setdefault(str(json.loads(boundary)["key"]), [index, index])[
                1
            ] = (index + 1)
        slice_range = F.from_json(
            F.lit(json.dumps(slice_ranges)), "map<string, array<int>>"
        )[F.xxhash64(*self.group).cast("string")]
        slices = F.when(
            self.is_heavy, F.sequence(slice_range[0], slice_range[1])
        ).otherwise(F.array(F.lit(0)))
        return df.withColumn(SLICE, F.explode(slices))

    def fold_copies(self, df: DataFrame) -> DataFrame:
        """Add ``COPIES``, the number of input rows each row represents. Collapse duplicates only where necessary."""
        with_unit_count = df.withColumn(COPIES, F.lit(1).cast("bigint"))
        if not self.has_heavy_copies:
            return with_unit_count
        deduplicated = (
            df.filter(self.is_heavy)
            .groupBy(*df.columns)
            .agg(F.count("*").alias(COPIES))
        )
        return with_unit_count.filter(~self.is_heavy).unionByName(deduplicated)

    def unfold_copies(self, df: DataFrame, index_col: str) -> DataFrame:
        """Undo ``fold_copies``, indexing each row's copies from 0. Large counts are repartitioned in blocks."""
        if not self.has_heavy_copies:
            return df.withColumn(index_col, F.lit(0))
        last_index = F.col(COPIES) - 1
        blocks = df.withColumn(
            index_col,
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_BLOCK))),
        )
        blocks = blocks.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *self.task_key, index_col
        )
        block_end = F.least(last_index, F.col(index_col) + _COPIES_PER_BLOCK - 1)
        return blocks.withColumn(index_col, F.explode(F.sequence(index_col, block_end)))

    def annotate(
        self,
        df: DataFrame,
        *tie_break: str,
        aggregated_from: DataFrame | None = None,
        **measures: WindowAggregate,
    ) -> DataFrame:
        """Add one column per measure. Duplicates are consecutive, ordered by ``tie_break`` if given.

        If ``df`` holds sums computed from ``aggregated_from``, slice totals are computed directly from
        that source so that the aggregation runs only once.
        """
        df = self.with_slice(df)
        order_cols = [*self.order, *tie_break]
        local_aggs = {
            name: m.aggregate(m.value).over(
                _build_window(self.task_key, order_cols, m.frame)
            )
            for name, m in measures.items()
        }
        annotated = df.withColumns(
            {
                name: m.merge(local_aggs[name], F.lit(None))
                for name, m in measures.items()
            }
        )
        if not self.has_heavy_groups:
            return annotated

        # Safe to broadcast: one row per slice, and at most 2 * MAX_CUTS slices.
        cross_slice_df = F.broadcast(
            self._across_slices(
                df if aggregated_from is None else aggregated_from, measures
            )
        )
        merged = {}
        for name, measure in measures.items():
            cross_slice = F.col("_others")[name]
            is_unbounded = measure.frame == "overall"
            merged[name] = (
                F.coalesce(cross_slice, name)
                if is_unbounded
                else measure.merge(F.col(name), cross_slice)
            )
        joined = annotated.join(
            cross_slice_df, F.struct(*self.task_key) == F.col("_task"), "left"
        )
        return joined.withColumns(merged).drop("_task", "_others")

    def _across_slices(
        self, df: DataFrame, measures: dict[str, WindowAggregate]
    ) -> DataFrame:
        slices = self.with_slice(df.filter(self.is_heavy)).groupBy(*self.task_key)
        slice_totals = slices.agg(
            *[
                self._whole_slice(measure).alias(name)
                for name, measure in measures.items()
            ]
        )
        cross_slice_aggs = [
            m.aggregate(n).over(_build_window(self.group, [SLICE], m.frame)).alias(n)
            for n, m in measures.items()
        ]
        return slice_totals.select(
            F.struct(*self.task_key).alias("_task"),
            F.struct(*cross_slice_aggs).alias("_others"),
        )

    def _whole_slice(self, measure: WindowAggregate) -> Column:
        if not measure.follows_order:
            return measure.aggregate(measure.value)
        agg_func = F.max_by if measure.frame == "before" else F.min_by
        return agg_func(
            measure.value, F.when(F.isnotnull(measure.value), F.struct(*self.order))
        )

    def _sample_cuts(self, df: DataFrame) -> tuple[list[int], list[str]]:
        """Return the skewed groups' key hashes and their slice boundaries as JSON, in ascending boundary order."""
        rank = F.row_number().over(
            Window.partitionBy(f"{_POSITION}.key").orderBy(_POSITION)
        )
        boundaries_json = F.transform(
            F.sort_array(F.collect_list(_POSITION)),
            lambda position: F.to_json(position, _TIMESTAMP_FORMAT_OPTIONS),
        )
        with slice_sample(df.select(*self.group, *self.order), self.group) as sample:
            if sample is None:
                return [], []
            ranked = sample.select(self._place.alias(_POSITION)).withColumn(
                "rank", rank
            )
            boundaries = ranked.filter(F.col("rank") % SAMPLES_PER_SLICE == 0)
            return boundaries.agg(
                F.collect_set(f"{_POSITION}.key"), boundaries_json
            ).first()


def _build_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], frame: WindowFrame
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols)
    if frame == "overall":
        return window
    # Spark re-aggregates a shrinking frame for every row, so "after" uses an expanding frame in descending order.
    direction = F.asc if frame == "before" else F.desc
    return window.orderBy(*map(direction, order_cols)).rowsBetween(
        Window.unboundedPreceding, -1
    )
