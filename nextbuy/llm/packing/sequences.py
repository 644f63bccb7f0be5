"""Assign each piece to a sequence and an offset within it.

Planning on the driver needs only the length histogram, at most ``capacity`` rows. The packing plan
has a numbered *slot* for every piece, sorted by length. Spark numbers the pieces in the same order and
looks up each slot in the plan. Frequent lengths are salted so that their numbering is spread across tasks.

Edge cases: pieces are identified by a surrogate key, so null or duplicate ids are safe and duplicate rows
are each assigned a slot. Empty input yields no sequences. A length that is null or outside 1 to ``capacity``
raises an error. Other columns pass through, except that ``sequence_id`` and ``offset`` are overwritten.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.llm.batches import sizes_to_offsets
from nextbuy.llm.packing.configurations import Configuration, plan_sequences
from nextbuy.operators.skew import get_shuffle_parallelism
from nextbuy.sources.workspace import (
    collect_at_most,
    create_local_dataframe,
    materialize,
)

_MIN_ROWS_PER_SHARE = 128


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset``, both 0-based, to rows with ``doc_id``, ``piece`` and ``length``."""
    keyed = pieces.select(
        F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")
    )
    materialized = materialize(keyed, "pieces")
    length = F.coalesce("row.length", F.lit(0)).cast("int").alias("length")
    piece_metadata = materialized.select("key", "row.doc_id", "row.piece", length)
    histogram = dict(
        collect_at_most(
            piece_metadata.groupBy("length").count(), capacity, "lengths of pieces"
        )
    )
    assignment = _locate_slot(plan_sequences(histogram, capacity), F.col("slot"))
    assignments = _assign_slots(piece_metadata, histogram).select(
        "key", assignment.alias("place")
    )

    row = (
        F.col("row")
        .withField("sequence_id", F.col("place.sequence_id"))
        .withField("offset", F.col("place.offset"))
    )
    return (
        materialized.join(assignments.hint("shuffle_hash"), "key")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _assign_slots(piece_metadata: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``slot``, a 0-based global index of the pieces ordered by length."""
    spark = piece_metadata.sparkSession
    rows_per_bucket = max(
        _MIN_ROWS_PER_SHARE,
        sum(histogram.values()) / (4 * get_shuffle_parallelism(spark)),
    )
    buckets_per_length = [
        (length, math.ceil(count / rows_per_bucket))
        for length, count in histogram.items()
    ]
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.col("n_shares")).alias("share")
    # Both broadcast tables have at most one row per length plus four per shuffle partition.
    salted = piece_metadata.join(
        F.broadcast(
            create_local_dataframe(
                spark, buckets_per_length, "length int, n_shares bigint"
            )
        ),
        "length",
    )
    salted = salted.select("*", salt)
    bucket_sizes = sorted(salted.groupBy("length", "share").count().collect())
    first_slots = sizes_to_offsets([row["count"] for row in bucket_sizes]).tolist()
    offset_rows = [
        (row.length, row.share, first_slot)
        for row, first_slot in zip(bucket_sizes, first_slots)
    ]
    bucket_offsets = F.broadcast(
        create_local_dataframe(
            spark, offset_rows, "length int, share bigint, first bigint"
        )
    )
    with_offsets = salted.join(bucket_offsets, ["length", "share"])
    bucket_window = Window.partitionBy("length", "share").orderBy(
        "doc_id", "piece", "key"
    )
    return with_offsets.withColumn(
        "slot", F.col("first") + F.row_number().over(bucket_window) - 1
    )


def _locate_slot(plan: Mapping[Configuration, int], slot: Column) -> Column:
    """Find a slot's sequence and offset by binary search, as slots are contiguous per length and configuration."""
    groups, first_sequence = [], 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, count in configuration:
            groups.append((length, first_sequence, n_sequences, count, offset))
            offset += length * count
        first_sequence += n_sequences
    lengths, first_sequences, sequence_counts, counts, offsets = (
        np.array(sorted(groups), np.int64).reshape(-1, 5).T
    )
    first_slots = sizes_to_offsets(sequence_counts * counts)

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def lookup_assignments(slots: pa.Array) -> pa.Array:
        group = np.searchsorted(first_slots, slots.to_numpy(), side="right") - 1
        sequence_idx, piece_idx = np.divmod(
            slots.to_numpy() - first_slots[group], counts[group]
        )
        assignments = {
            "sequence_id": first_sequences[group] + sequence_idx,
            "offset": offsets[group] + piece_idx * lengths[group],
        }
        return pa.record_batch(assignments).to_struct_array()

    return lookup_assignments(slot)
