"""Link all fingerprints within a Hamming radius of each other without an all-pairs comparison.

Split the 64 bits into ``m`` fields. Two fingerprints that differ in at most ``r`` bits match on at least
``m - r`` whole fields (Manku et al., 2007), so they share a *bucket* for some combination of that many
fields. More fields mean more shuffled rows but smaller buckets; ``m`` is derived from the number of
fingerprints and never affects the result.

The unit of work within a task is a *cell*. A normal bucket is one cell. A skewed bucket is hashed into
tiles, and each pair of tiles forms a cell, which spreads the work across tasks without missing any links.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.near_duplicates.bit_sliced import link_within_cells
from nextbuy.operators.skew import lookup_join, get_shuffle_parallelism
from nextbuy.sources.workspace import materialize

TILE_SIZE = 8192

_MEAN_BUCKET_SIZE = 1024
_MAX_MASKS = 128


def build_bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius match under at least one."""
    n_fields = radius + 1
    while (
        n_fingerprints > _MEAN_BUCKET_SIZE * 2 ** (64 * (n_fields - radius) / n_fields)
        and math.comb(n_fields + 1, radius) <= _MAX_MASKS
    ):
        n_fields += 1
    # Interleave the fields so that the bits that vary within a bucket come early in every comparison.
    field_masks = [
        sum(1 << bit for bit in range(field, 64, n_fields)) for field in range(n_fields)
    ]
    masks = [sum(subset) for subset in combinations(field_masks, n_fields - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(node, neighbour)`` edges with the same connectivity as linking all pairs within the radius.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. Each cell emits at
    most one edge per member, regardless of how many of its pairs match.
    """
    masks = build_bucket_masks(fingerprints.count(), radius)
    buckets = F.array(
        *[
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        ]
    )
    bucketed = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))

    tile_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    skewed_buckets = materialize(
        tile_counts.filter(F.col("n_tiles") > 2), "crowded-buckets"
    )
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("n_tiles"))
    other_tiles = F.array_remove(F.sequence(F.lit(0), F.col("n_tiles") - 1), tile)
    tile_pairs = F.transform(
        other_tiles,
        lambda t: F.xxhash64("bucket", F.least(tile, t), F.greatest(tile, t)),
    )
    cells = F.explode(F.coalesce(tile_pairs, F.array("bucket"))).alias("cell")

    members = lookup_join(bucketed, skewed_buckets, ["bucket"], "left").select(
        cells, "fingerprint"
    )
    by_cell = members.repartition(
        get_shuffle_parallelism(members.sparkSession), "cell"
    ).sortWithinPartitions(members.columns)
    return by_cell.mapInArrow(
        partial(_link_cells, radius), "node bigint, neighbour bigint"
    )


def _link_cells(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _rebatch_by_cell(batches):
        roots = link_within_cells(
            fingerprints.view(np.uint64),
            np.searchsorted(cells, cells, side="right"),
            radius,
        )
        non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "node": fingerprints[non_root_idx],
                "neighbour": fingerprints[roots[non_root_idx]],
            }
        )


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches so that no cell is split across batches."""
    cells = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        cells = np.append(cells, batch["cell"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        if last_cell_start := np.searchsorted(cells, cells[-1]):
            yield cells[:last_cell_start], fingerprints[:last_cell_start]
            cells = cells[last_cell_start:]
            fingerprints = fingerprints[last_cell_start:]
    if len(cells):
        yield cells, fingerprints
