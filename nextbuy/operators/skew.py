"""Skew-aware joins.

A *slice* is the portion of a table that one task should process. A key with more rows than a slice is
*skewed*. Skewed keys are detected by sampling a few rows per slice. The sample only affects
partitioning, so results don't depend on it.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import SEED
from nextbuy.functions.numeric import total

# Session config keys and their defaults.
MIN_SLICE_ROWS = ("spark.nextbuy.minSliceRows", 50_000)
MAX_SLICE_ROWS = ("spark.nextbuy.maxSliceRows", 8_000_000)

SAMPLES_PER_SLICE = 32

_SLICES_PER_TASK = 4
_WIDE_ROW_BYTES = 256
_BYTES_PER_ROW_GROUP = 16 << 20
_MIN_BYTES_PER_TASK = 192 << 10
_SALT = "_salt"
_MATCHED = "_matched"


def _get_int_conf(rows: DataFrame, setting: tuple[str, int]) -> int:
    name, default = setting
    return int(rows.sparkSession.conf.get(name, str(default)))


def _get_input_bytes(rows: DataFrame) -> float:
    """Return the total size of the input files in bytes, or infinity if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    if any(scan.nodeName() != "LogicalRelation" for scan in scans):
        return math.inf
    return sum(scan.relation().sizeInBytes() for scan in scans)


def _is_broadcastable(rows: DataFrame) -> bool:
    return (
        _get_input_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a stored table, or a subset or aggregate of one, if its files are within Spark's threshold."""
    return F.broadcast(rows) if _is_broadcastable(rows) else rows


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a small table before expensive per-row work, since too few input files would leave cores idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = _get_input_bytes(rows)
    if n_bytes > cores * _BYTES_PER_ROW_GROUP:
        return rows
    n_partitions = min(cores, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(n_partitions)
        if n_partitions > len(rows.inputFiles())
        else rows
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def slice_sample(rows: DataFrame, key: Sequence[str]) -> Iterator[DataFrame | None]:
    """Yield a sample of about ``SAMPLES_PER_SLICE`` rows per slice, or None if no ``key`` is skewed.

    Slice size scales with the table, between ``MIN_SLICE_ROWS`` and ``MAX_SLICE_ROWS``. The table is scanned
    once, using the sampling fraction for the smallest slices its size on disk allows. The sample also provides
    a row count estimate, and is then downsampled to match the final slice size.
    """
    n_slices = _SLICES_PER_TASK * get_shuffle_parallelism(rows.sparkSession)
    n_bytes = _get_input_bytes(rows)
    min_rows = _get_int_conf(rows, MIN_SLICE_ROWS)
    max_rows = _get_int_conf(rows, MAX_SLICE_ROWS)
    if n_bytes < math.inf:
        min_rows = max(min_rows, n_bytes / _WIDE_ROW_BYTES / n_slices)
    fraction = min(1.0, SAMPLES_PER_SLICE / min(min_rows, max_rows))
    sample = rows.sample(fraction, seed=SEED).persist()
    try:
        counts = (
            sample.groupBy(*key)
            .count()
            .agg(total("count"), F.coalesce(F.max("count"), F.lit(0)))
            .first()
        )
        n_rows, max_key_rows = (n_sampled / fraction for n_sampled in counts)
        slice_rows = min(max(min_rows, n_rows / n_slices), max_rows)
        downsampled = sample.sample(
            min(1.0, SAMPLES_PER_SLICE / slice_rows / fraction), seed=SEED + 1
        )
        yield downsampled if max_key_rows > slice_rows else None
    finally:
        sample.unpersist()


def key_hash_in(columns: Sequence[str], hashes: Collection[int]) -> Column:
    """Return a predicate that checks whether the ``xxhash64`` of ``columns`` is in ``hashes``."""
    if not hashes:
        return F.lit(False)
    # A SQL expression needs a single JVM call, whereas ``isin`` makes several per value.
    names = ", ".join(f"`{name}`" for name in columns)
    values = ", ".join(f"{value}L" for value in hashes)
    return F.expr(f"xxhash64({names}) IN ({values})")


def find_skewed_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the hash of each skewed key to the number of tasks its rows should be distributed across."""
    with slice_sample(rows.select(*key), key) as sample:
        if sample is None:
            return {}
        counts = (
            sample.groupBy(F.xxhash64(*key))
            .count()
            .filter(F.col("count") >= SAMPLES_PER_SLICE)
        )
        return {
            key_hash: math.ceil(2 * n_sampled / SAMPLES_PER_SLICE)
            for key_hash, n_sampled in counts.collect()
        }


def _with_salt(
    rows: DataFrame,
    key: Sequence[str],
    to_salt: Collection[int],
    to_replicate: Collection[int],
    n: int,
) -> DataFrame:
    """Add a salt column based on each row's key hash.

    Rows whose hash is in ``to_salt`` get one of ``n`` salts, those in ``to_replicate`` are replicated across
    all salts, and the rest get salt 0.
    """
    # Hashing the partition ID also distributes exact duplicates, and is deterministic across task retries.
    row_salt = F.pmod(F.hash(*rows.columns, F.spark_partition_id()), F.lit(n))
    salted = rows.withColumn(
        _SALT, F.when(key_hash_in(key, to_salt), row_salt).otherwise(0)
    )
    if not to_replicate:
        return salted
    salts = F.when(
        key_hash_in(key, to_replicate), F.sequence(F.lit(0), F.lit(n - 1))
    ).otherwise(F.array(_SALT))
    return salted.withColumn(_SALT, F.explode(salts))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join (inner, left, semi or anti) rows whose join keys, including nulls, may be skewed.

    A small ``lookup`` is broadcast. Otherwise, rows with skewed keys are salted across tasks and
    only their matching rows in ``lookup`` are replicated; all other keys are joined as usual. The join
    keys must have the same types on both sides.
    """
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return _salted_join(rows, find_skewed_keys(rows, on), lookup, {}, on, how)


def shuffle_hash_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Like ``lookup_join``, for a lookup that scales with ``rows``: use shuffle hash, not broadcast or sort-merge."""
    return _salted_join(
        rows, find_skewed_keys(rows, on), lookup.hint("shuffle_hash"), {}, on, how
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Like ``lookup_join``, but also handle skew on the right side. Supports inner and left joins."""
    if _is_broadcastable(right):
        return left.join(F.broadcast(right), list(on), how)
    right = right.dropna(subset=list(on))
    skewed_left = find_skewed_keys(left, on)
    skewed_right = {
        key: n
        for key, n in find_skewed_keys(right, on).items()
        if key not in skewed_left
    }
    joined = _salted_join(
        left,
        skewed_left,
        right.withColumn(_MATCHED, F.lit(True)),
        skewed_right,
        on,
        how,
    )
    # A key that is skewed on the right always has matches, so drop the unmatched rows from its empty salt buckets.
    return joined.filter(F.isnotnull(_MATCHED) | ~key_hash_in(on, skewed_right)).drop(
        _MATCHED
    )


def _salted_join(
    left: DataFrame,
    skewed_left: dict,
    right: DataFrame,
    skewed_right: dict,
    on: Sequence[str],
    how: str,
) -> DataFrame:
    if not skewed_left and not skewed_right:
        return left.join(right, list(on), how)
    n_salts = max((skewed_left | skewed_right).values())
    left = _with_salt(left, on, skewed_left, skewed_right, n_salts)
    right = _with_salt(right, on, skewed_right, skewed_left, n_salts)
    return left.join(right, [*on, _SALT], how).drop(_SALT)
