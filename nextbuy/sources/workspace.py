"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result that several steps read is written there as Parquet. That cuts its lineage, survives the
loss of any executor, and gives later steps column pruning and a known size.
"""

import atexit
import logging
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextbuy.session import is_local
from nextbuy.sources.files import TempFolder

log = logging.getLogger(__name__)

_session_temp_folders: list[TempFolder] = []
_intermediates: ContextVar[list[TempFolder]] = ContextVar(
    "intermediates", default=_session_temp_folders
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the library's subfolder of the checkpoint directory, which is accessible from every node."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nextbuy-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/nextbuy"


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return a job's output folder, defaulting to a new one under the shared folder."""
    folder = (
        output.rstrip("/")
        if output
        else TempFolder(spark, f"{get_shared_folder(spark)}/outputs", job_name).path
    )
    log.info("writing to %s", folder)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so that it is computed only once."""
    return _materialize_in_scope(df, label, _intermediates.get())


def materialize_with_cleanup(
    build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it created."""
    outer_scope = _intermediates.get()
    with releasing_intermediates():
        return _materialize_in_scope(build_df(), label, outer_scope)


def _materialize_in_scope(
    df: DataFrame, label: str, scope: list[TempFolder]
) -> DataFrame:
    spark = df.sparkSession
    folder = TempFolder(spark, f"{get_shared_folder(spark)}/intermediate", label)
    scope.append(folder)
    df.write.parquet(folder.path, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote inside the block.

    Tables written outside such a block are kept until the process exits, because the DataFrames
    returned by a job may still read them.
    """
    folders: list[TempFolder] = []
    token = _intermediates.set(folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in folders:
            folder.remove()


@atexit.register
def _cleanup_at_exit() -> None:
    with suppress(Py4JError, ConnectionError):
        while _session_temp_folders:
            _session_temp_folders.pop().remove()


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}, but found more")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, using Arrow to avoid a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(1)
