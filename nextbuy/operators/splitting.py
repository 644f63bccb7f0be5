"""An exact, stratified, deterministic split that neither sorts nor shuffles the examples.

Each example is assigned the MD5 hash of the seed and its key, and the lowest hashes in each class are
held out. The boundary that fills a class's quota is found by counting hashes by prefix, extending the
prefix by three hex digits per pass. Assigning a split is then a per-row comparison.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.config import SEED, TEST, TRAIN, VALIDATION

HELD_OUT_ONE_IN = 5

_DIGITS_PER_PASS = 3
_SPLIT_HASH = "_lot"
_HASH_DIGITS = 32
_HEX_UPPER_BOUND = "g"


class ClassTooSmallError(ValueError):
    """A class has too few examples to appear on both sides of a split."""


@dataclass(frozen=True)
class Split:
    """Examples with their ``split`` column, and the number of rows in each split."""

    examples: DataFrame
    sizes: dict[str, int]


@dataclass(frozen=True)
class _SplitBoundary:
    """A class's split boundary, located after the first ``offset`` of its hashes that start with ``prefix``."""

    split: str
    target: int
    prefix: str
    offset: int


def compute_stratified_quotas(
    counts: Mapping[int, int], denominator: int
) -> dict[int, int]:
    """Return the row count per class for a ``1 / denominator`` sample.

    The total is rounded up, and the positive count is rounded half down.
    """
    n_rows = counts[0] + counts[1]
    sample_size = -(-n_rows // denominator)
    positives = (
        (2 * sample_size * counts[1] + n_rows - 1) // (2 * n_rows) if n_rows else 0
    )
    return {0: sample_size - positives, 1: positives}


def stratified_split(
    examples: DataFrame,
    key_cols: Sequence[str],
    seed: int = SEED,
    with_test: bool = True,
) -> Split:
    """Split each class 80/10/10, or 80/20 into train and validation if ``with_test`` is false.

    ``key_cols`` must uniquely identify each example. The key and target columns are scanned several
    times, so pass a materialized table.
    """
    split_hash = F.md5(F.to_json(F.struct(F.lit(seed).alias("seed"), *key_cols)))
    hashes = examples.select("target", split_hash.alias("lot"))
    histogram = _count_by_prefix(hashes, _DIGITS_PER_PASS)
    counts = _sum_class_counts(histogram)
    held_out_quota = compute_stratified_quotas(counts, HELD_OUT_ONE_IN)
    test_quota = (
        compute_stratified_quotas(held_out_quota, 2) if with_test else {0: 0, 1: 0}
    )

    quotas = ((TEST, test_quota), (VALIDATION, held_out_quota))
    boundaries = [
        _SplitBoundary(split, target, "", n)
        for split, quota in quotas
        for target, n in quota.items()
    ]
    n_test = sum(test_quota.values())
    n_held_out = sum(held_out_quota.values())
    # Put the hash in its own column so it is computed once, rather than once per boundary comparison.
    split_name = _assign_split(
        F.col(_SPLIT_HASH), _resolve_boundaries(boundaries, hashes, histogram)
    )
    return Split(
        examples.withColumn(_SPLIT_HASH, split_hash)
        .withColumn("split", split_name)
        .drop(_SPLIT_HASH),
        {
            TRAIN: sum(counts.values()) - n_held_out,
            VALIDATION: n_held_out - n_test,
            TEST: n_test,
        },
    )


def _count_by_prefix(
    hashes: DataFrame, prefix_length: int
) -> list[tuple[str, int, int]]:
    counts = (
        hashes.groupBy(F.substring("lot", 1, prefix_length), "target").count().toArrow()
    )
    return sorted(zip(*counts.to_pydict().values()), key=lambda entry: entry[0])


def _sum_class_counts(histogram: list[tuple[str, int, int]]) -> dict[int, int]:
    counts = {0: 0, 1: 0}
    for _, target, n_rows in histogram:
        if target not in counts:
            raise ValueError(f"target must be 0 or 1, but found {target}")
        counts[target] += n_rows
    for target, n_rows in counts.items():
        if n_rows == 1:
            raise ClassTooSmallError(
                f"only one example has target {target}; a stratified split needs two"
            )
    return counts


def _resolve_boundaries(
    boundaries: list[_SplitBoundary],
    hashes: DataFrame,
    histogram: list[tuple[str, int, int]],
) -> list[_SplitBoundary]:
    """Extend each boundary's prefix until the number of hashes below it equals the class's quota."""
    prefix_length = _DIGITS_PER_PASS
    while True:
        boundaries = [
            _refine_boundary(boundary, histogram) if boundary.offset else boundary
            for boundary in boundaries
        ]
        unresolved_prefixes = [
            boundary.prefix for boundary in boundaries if boundary.offset
        ]
        if not unresolved_prefixes:
            return boundaries
        if prefix_length >= _HASH_DIGITS:
            raise ValueError("the split key doesn't tell the examples apart")
        candidate_hashes = hashes.filter(
            F.substring("lot", 1, prefix_length).isin(unresolved_prefixes)
        )
        prefix_length += _DIGITS_PER_PASS
        histogram = _count_by_prefix(candidate_hashes, prefix_length)


def _refine_boundary(
    boundary: _SplitBoundary, histogram: list[tuple[str, int, int]]
) -> _SplitBoundary:
    offset = boundary.offset
    for prefix, target, n_rows in histogram:
        if target == boundary.target and prefix.startswith(boundary.prefix):
            if offset < n_rows:
                return _SplitBoundary(boundary.split, target, prefix, offset)
            offset -= n_rows
    return _SplitBoundary(
        boundary.split, boundary.target, boundary.prefix + _HEX_UPPER_BOUND, 0
    )


def _assign_split(split_hash: Column, boundaries: list[_SplitBoundary]) -> Column:
    name = F.lit(TRAIN)
    for bound in reversed(boundaries):
        name = F.when(
            (F.col("target") == bound.target) & (split_hash < bound.prefix), bound.split
        ).otherwise(name)
    return name


def assign_stable_split(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a hash-based ``split`` of about 80/10/10. A customer's assignment never changes as the data grows."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(2 * HELD_OUT_ONE_IN))
    return examples.withColumn(
        "split",
        F.when(bucket == 0, VALIDATION).when(bucket == 1, TEST).otherwise(TRAIN),
    )


def filter_split(examples: DataFrame, split: str) -> DataFrame:
    """Return the examples in the given split."""
    return examples.filter(F.col("split") == split)
