"""Shared streaming utilities for row deduplication and idempotent micro-batch commits."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nextbuy.session import is_local
from nextbuy.sources import files
from nextbuy.sources.stored_table import StoredTable
from nextbuy.sources.workspace import get_shared_folder

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_session_settings_lock = Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Batch size and trigger settings. Without an ``interval`` (e.g. ``1 minute``), the query stops once caught up."""

    files_per_batch: int = 1_000
    interval: str | None = None


CATCH_UP = StreamSettings()


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on ``id_column``, no matter how late duplicates arrive.

    Streaming deduplication shuffles all rows with the same id to one task, so duplicates within each
    Arrow batch are dropped before the shuffle. This keeps a hot key from overloading a single task.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(drop_local_duplicates, stream_df.schema).dropDuplicates(
        [id_column]
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply default configs to queries started inside the block, without overriding session settings."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _session_settings_lock, ExitStack() as stack:
        for name, value in defaults.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield


def run_stream(
    stream_df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    settings: StreamSettings,
) -> None:
    """Run a streaming query that calls ``process_batch`` on each micro-batch and checkpoints under ``folder``."""
    spark = stream_df.sparkSession
    checkpoint_path = f"{folder}/checkpoint"
    if not files.exists(spark, checkpoint_path):
        # Without a checkpoint, batch ids restart at 0 and would be mistaken for already committed batches.
        if any(
            StoredTable(spark, f"{folder}/{name}").exists()
            for name in files.list_names(spark, folder)
        ):
            raise FileExistsError(
                f"{folder} holds stored tables but no checkpoint; start in a new folder"
            )
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _use_state_store_defaults(spark):
        query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _commit_replayed_batch_state(batch_df: DataFrame) -> None:
    """Write an already stored batch to the noop sink, since streaming state is only committed if the batch runs."""
    batch_df.write.format("noop").mode("append").save()


def append_batch_idempotently(
    table: StoredTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch to the table unless it has already been committed."""
    if table.has_batch(batch_id):
        _commit_replayed_batch_state(batch_df)
    else:
        table.append(batch_df, batch_id)


def materialize_stream(
    stream_df: DataFrame,
    folder: str,
    settings: StreamSettings,
    key: tuple[str, ...] = (),
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write the stream to the stored table at ``{folder}/table`` and return its contents.

    Rows are upserted on ``key`` if one is given, and appended otherwise. The batch id is committed
    together with the rows, so a batch replayed after a restart is skipped.
    ``finish`` is an optional transformation applied to each micro-batch before it is written.
    """
    spark = stream_df.sparkSession
    table = StoredTable(spark, f"{folder}/table", key)
    commit = table.upsert if key else table.append

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            _commit_replayed_batch_state(batch_df)
        elif finish is None:
            commit(batch_df, batch_id)
        else:
            # A stateful batch must run exactly once. Stage it in storage so it can be sampled and re-planned.
            with files.TempFolder(
                spark, f"{get_shared_folder(spark)}/intermediate", "batch"
            ) as staging_path:
                batch_df.write.parquet(staging_path)
                commit(
                    finish(spark.read.schema(batch_df.schema).parquet(staging_path)),
                    batch_id,
                )

    run_stream(stream_df, "update" if key else "append", write_batch, folder, settings)
    if not table.exists():
        empty_df = spark.createDataFrame([], stream_df.schema)
        return finish(empty_df) if finish else empty_df
    return table.read()
