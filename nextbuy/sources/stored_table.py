"""A versioned Parquet table with atomic commits, for jobs that update a result incrementally.

Each write goes to a new folder and is committed through a small numbered JSON manifest that lists
the table's folders. An interrupted write therefore leaves either the old or the new version. Upserts
are merge-on-read: only changed rows are written, so the cost scales with the batch rather than the
table. Accumulated deltas are compacted into a single delta, and the full table is rewritten only
once they exceed ``MAX_PENDING_SHARE`` of the base size.

Concurrent writers are not supported. Unreferenced folders are retained for in-flight readers.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextbuy.sources import files

MAX_PENDING_CHANGES = 16
MAX_PENDING_SHARE = 0.25
MAX_APPENDED_FOLDERS = 256

_DELETED = "_deleted"
_STEP = "_step"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    key: list[str] = field(default_factory=list)
    schema: dict | None = None
    base: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    last_batch: int = -1


class StoredTable:
    """A versioned table stored at ``path``. Keyed tables support upserts; unkeyed tables support appends.

    The key is persisted in the table metadata, so ``key`` is only needed when creating the table.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        manifests = [
            name
            for name in files.list_names(spark, f"{self.path}/_versions")
            if name.endswith(".json")
        ]
        self._version = _Version(key=list(key))
        if manifests:
            self._version = _Version(
                **files.read_json(spark, f"{self.path}/_versions/{manifests[-1]}")
            )
        self.key = self._version.key
        if key and list(key) != self.key:
            raise ValueError(
                f"the table at {self.path} has the key {self.key}, not {list(key)}"
            )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._version.number > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether micro-batch ``batch_id`` has already been committed."""
        return batch_id <= self._version.last_batch

    def read(self) -> DataFrame:
        """Return a snapshot of the last committed version. Later commits don't affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"there is no stored table at {self.path}")
        snapshot = self._scan(self._version.base)
        if self._version.changes:
            unchanged = snapshot.join(
                self._scan(self._version.changes).select(*self.key),
                self.key,
                "left_anti",
            )
            snapshot = (
                self._latest_changes().filter(F.isnull(_DELETED)).unionByName(unchanged)
            )
        return snapshot.drop(_DELETED)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(schema=df.schema.jsonValue(), base=[self._write(df)], changes=[])

    def append(self, df: DataFrame, batch_id: int = -1) -> None:
        """Append rows to an unkeyed table."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        self._commit(
            batch_id,
            schema=df.schema.jsonValue(),
            base=[*self._version.base, self._write(df)],
        )
        if len(self._version.base) > MAX_APPENDED_FOLDERS:
            self._fold_appends()

    def upsert(
        self, df: DataFrame, batch_id: int = -1, clear: DataFrame | None = None
    ) -> None:
        """Insert or replace all rows for each key in ``df``, and delete existing rows for the keys in ``clear``.

        Key columns must not be null.
        """
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        if not self.exists():
            self._commit(batch_id, schema=df.schema.jsonValue(), base=[self._write(df)])
            return
        delta = df
        if clear is not None:
            delta = df.unionByName(
                clear.select(*self.key, F.lit(True).alias(_DELETED)),
                allowMissingColumns=True,
            )
        self._commit(
            batch_id,
            schema=df.schema.jsonValue(),
            changes=[*self._version.changes, self._write(delta)],
        )
        if len(self._version.changes) > MAX_PENDING_CHANGES:
            self._fold_changes()

    def compact(self) -> None:
        """Rewrite the table into a single folder so that reads don't require a join."""
        self.overwrite(self.read())

    def unused_folders(self) -> list[str]:
        """Return the folders left by superseded or uncommitted writes, for retention cleanup."""
        referenced = {*self._version.base, *self._version.changes}
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("rows-") and name not in referenced
        ]

    def _latest_changes(self) -> DataFrame:
        """Return each changed key's rows and tombstone from the latest delta containing that key."""
        deltas = [
            self._scan([name]).withColumn(_STEP, F.lit(i))
            for i, name in enumerate(self._version.changes)
        ]
        changes = reduce(DataFrame.unionByName, deltas)
        if len(deltas) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc(_STEP))
            )
            changes = changes.withColumn(_STEP, recency_rank).filter(F.col(_STEP) == 1)
        return changes.drop(_STEP)

    def _fold_changes(self) -> None:
        if self._size(self._version.changes) > MAX_PENDING_SHARE * self._size(
            self._version.base
        ):
            self.compact()
        else:
            self._commit(changes=[self._write(self._latest_changes())])

    def _fold_appends(self) -> None:
        """Compact the smaller half of the folders so that large ones are rarely rewritten."""
        by_size = sorted(
            self._version.base, key=lambda name: self._size([name]), reverse=True
        )
        midpoint = len(by_size) // 2
        self._commit(
            base=[
                *by_size[:midpoint],
                self._write(self._scan(by_size[midpoint:]).drop(_DELETED)),
            ]
        )

    def _size(self, folder_names: Sequence[str]) -> int:
        return sum(
            files.size_in_bytes(self.spark, f"{self.path}/{name}")
            for name in folder_names
        )

    def _scan(self, folder_names: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._version.schema).add(_DELETED, "boolean")
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in folder_names]
        )

    def _write(self, df: DataFrame) -> str:
        folder = files.TempFolder(self.spark, self.path, "rows").path
        df.write.parquet(folder)
        return folder.rsplit("/", 1)[1]

    def _commit(self, batch_id: int = -1, **updates) -> None:
        version_number = self._version.number + 1
        last_batch = max(batch_id, self._version.last_batch)
        version = replace(
            self._version, number=version_number, last_batch=last_batch, **updates
        )
        with files.TempFolder(self.spark, self.path, "_staging") as staging:
            files.create_json(self.spark, f"{staging}/version", asdict(version))
            files.move(
                self.spark,
                f"{staging}/version",
                f"{self.path}/_versions/{version_number:012d}.json",
            )
        self._version = version
