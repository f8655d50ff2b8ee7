"""Parquet tables with atomic, manifest-based commits.

Spark stages every write in a new folder. The write is committed by publishing a small, versioned
manifest that lists the table's folders, so readers never see a partial write and a failed job
leaves the table unchanged. A table supports one writer at a time. Superseded folders are retained
for in-flight readers; `retired_folders` lists them for a retention policy to expire.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from itertools import count
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.files import CommitLog, HadoopPath, ManagedDirectory
from postpulse.sinks.folders import empty_dataframe

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    last_batch: int = -1
    schema: dict | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)

    def includes(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.last_batch


class _Table:
    """Base class for reads and commits. `schema` applies until the table's first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.path = path
        self._spark = spark
        self._root = HadoopPath(spark, path)
        self._declared_schema = schema
        self._manifests = CommitLog(self._root / "_manifests")

    def exists(self) -> bool:
        return self._manifests.newest() > 0

    def current_folders(self) -> list[str]:
        """Return the Parquet folders referenced by the current manifest."""
        return self._folders(self._current())

    def retired_folders(self) -> list[str]:
        """Return folders that were superseded or never committed.

        Call only while no job is writing, or the result will include in-progress writes.
        """
        all_folders = []
        for write_dir in (
            self._root / "data" / name for name in (self._root / "data").names()
        ):
            all_folders += _partition_folders(write_dir) or [str(write_dir)]
        return sorted(set(all_folders) - set(self.current_folders()))

    def _current(self) -> _Manifest:
        version = self._manifests.newest()
        return _Manifest(**self._manifests.read(version)) if version else _Manifest()

    def _folders(
        self, manifest: _Manifest, partitions: Collection[str] | None = None
    ) -> list[str]:
        return [
            f"{self._root}/{folder}"
            for name, folders in manifest.partitions.items()
            if partitions is None or name in partitions
            for folder in folders
        ]

    def _scan(
        self, manifest: _Manifest, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            if manifest.schema
            else self._declared_schema
        )
        if schema is None:
            raise FileNotFoundError(f"No table has been written at {self._root}.")
        paths = self._folders(manifest, partitions)
        if not paths:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _stage(self, rows: DataFrame, *partition_by: str) -> list[str]:
        """Write rows without committing, and return the output folder or its partition folders."""
        write_dir = ManagedDirectory(self._spark, f"{self._root}/data", "change")
        rows.write.partitionBy(*partition_by).parquet(str(write_dir))
        staged_folders = (
            _partition_folders(write_dir) if partition_by else [str(write_dir)]
        )
        if not staged_folders:
            write_dir.remove()
        return [folder.removeprefix(f"{self._root}/") for folder in staged_folders]

    def _commit(
        self,
        base: _Manifest,
        schema: StructType,
        partitions: dict[str, list[str]],
        batch_id: int | None = None,
    ) -> None:
        last_batch = base.last_batch if batch_id is None else batch_id
        manifest = _Manifest(
            base.version + 1, last_batch, schema.jsonValue(), partitions
        )
        self._manifests.write(manifest.version, asdict(manifest))


class VersionedTable(_Table):
    """A table that supports atomic full-table and partition overwrites."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._scan(self._current(), partitions)

    def partitions(self) -> list[str]:
        return sorted(self._current().partitions)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        base = self._current()
        self._commit(base, rows.schema, {"all": self._stage(rows)})

    def replace_partitions(
        self,
        rows: DataFrame,
        partition: Column,
        replaced: Collection[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the partitions present in `rows`. `partition` is a date or numeric expression.

        Partitions listed in `replaced` are dropped even if they have no new rows. `verify` receives
        the staged data before the commit and can raise to abort it. Each task writes one file per
        partition that it has rows for, so cluster `rows` by partition first.
        """
        base = self._current()
        folders = self._stage(rows.withColumn("part", partition), "part")
        staged = {folder.rpartition("=")[2]: [folder] for folder in folders}
        if verify:
            verify(
                self._scan(_Manifest(schema=rows.schema.jsonValue(), partitions=staged))
            )
        retained = {
            name: paths
            for name, paths in base.partitions.items()
            if name not in replaced
        }
        self._commit(base, rows.schema, retained | staged)


class UpsertTable(_Table):
    """A keyed, merge-on-read table whose upsert cost scales with batch size, not table size.

    `merge` reduces rows with the table's schema to one per key, and must give the same result
    regardless of how they are batched; without it, the table is append-only. Each batch is written
    to its own folder, and `read` merges them. `compact` limits the folder count and may run on
    another thread concurrently with upserts. Files are sorted by the first column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform = unchanged,
        fan_in: int = 8,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._fan_in = fan_in
        self._committing = Lock()

    def read(self, key_filter: Transform = unchanged) -> DataFrame:
        """Return one row per key. `key_filter` can select a subset of keys before the merge."""
        manifest = self._current()
        stored_df = self._scan(manifest)
        num_folders = len(self._folders(manifest))
        if not num_folders:
            return stored_df
        return (
            self._merge(key_filter(stored_df))
            if num_folders > 1
            else key_filter(stored_df)
        )

    def includes(self, batch_id: int | None) -> bool:
        return self._current().includes(batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Merge rows into the table, skipping micro-batches that are already committed."""
        if not self.includes(batch_id):
            self._add(self._merge(rows), generation=0, batch_id=batch_id)

    def compact(self, row_filter: Transform = unchanged) -> None:
        """Compact each generation with at least `fan_in` folders into one next-generation folder.

        A row is rewritten once per generation, and the folder count grows only logarithmically.
        Rows excluded by `row_filter` are dropped from the compacted output.
        """
        for generation in count():
            manifest = self._current()
            if generation > max(map(int, manifest.partitions), default=-1):
                return
            folders = manifest.partitions.get(str(generation), [])
            if len(folders) >= self._fan_in:
                merged_df = self._merge(
                    row_filter(self._scan(manifest, [str(generation)]))
                )
                self._add(
                    merged_df.repartitionByRange(merged_df.columns[0]),
                    generation + 1,
                    folders,
                )

    def _add(
        self,
        rows: DataFrame,
        generation: int,
        replaced: Collection[str] = (),
        batch_id: int | None = None,
    ) -> None:
        staged_folders = self._stage(rows.sortWithinPartitions(rows.columns[0]))
        with self._committing:
            base = self._current()
            generations = {
                name: [folder for folder in folders if folder not in replaced]
                for name, folders in base.partitions.items()
            }
            generations.setdefault(str(generation), []).extend(staged_folders)
            self._commit(base, rows.schema, generations, batch_id)


def sum_by_key(*keys: str) -> Transform:
    """Return a merge function that groups by `keys` and sums every non-key column."""

    def merge(rows: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in rows.columns if name not in keys
        )
        return rows.groupBy(*keys).agg(*sum_exprs)

    return merge


def _partition_folders(write_dir: HadoopPath) -> list[str]:
    return [
        f"{write_dir}/{name}" for name in write_dir.names() if name.startswith("part=")
    ]
