"""A Parquet table that supports upserts and deletes by key."""

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterdeal.operators.skew import skew_join, with_group_aggregates
from afterdeal.workspace import glob_paths, create_small_dataframe

# Folder kinds, in write order within a version. The names sort in the same order.
_CHANGES = "changes"
_COMPACTED = "compacted"
_SNAPSHOT = "snapshot"

BUCKETS = 8


def hash_bucket_expr(column: str, num_buckets: int = BUCKETS) -> str:
    """Return a ``partition`` expression that buckets rows by the hash of one column."""
    return f"pmod(xxhash64({column}), {num_buckets})"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a snapshot plus versioned change sets, each in its own folder.

    A merge writes only the changed rows. ``partition`` is a SQL expression over the keys, fixed
    for the life of the table; each partition is read, and compacted after ``compact_every``
    change sets, independently. A folder is committed once it has a ``_SUCCESS`` marker, so an
    interrupted write is invisible, and rewriting a version overwrites it. Concurrent writers are
    not supported. Data superseded by a snapshot or compaction is never read and may be expired.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: str | None = None
    compact_every: int = 16

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._complete())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to the partitions of the rows in ``near``."""
        return self._current(self._folders_near(near))

    def settled_and_current(
        self, near: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the base rows (each partition's last snapshot or compaction) and the current rows.

        The base rows need no join with the change sets, so reading them avoids a shuffle.
        """
        folders = self._folders_near(near)
        return self._settled(folders), self._current(folders)

    def changes(self, version: int) -> DataFrame:
        """Return the change set of one version, including ``_version`` and ``_deleted``."""
        return self._open([self._folder(version, _CHANGES)])

    def replace(self, df: DataFrame, prepartitioned: bool = False) -> None:
        """Overwrite the table with ``df``, shuffling by partition unless ``prepartitioned``."""
        self._write(
            df.select(self._columns), self._next_version(), _SNAPSHOT, prepartitioned
        )

    def merge(
        self, df: DataFrame, version: int | None = None, deleted: Column | None = None
    ) -> None:
        """Upsert ``df``, replacing all stored rows for its keys. ``deleted`` marks tombstones.

        Streaming jobs pass their batch ID as ``version``, so replaying a batch is idempotent.
        """
        if version is None:
            version = self._next_version()
        changes_df = df.select(
            *self._columns,
            F.lit(version).cast("bigint").alias("_version"),
            (F.lit(False) if deleted is None else deleted).alias("_deleted"),
        )
        self._write(changes_df, version, _CHANGES)
        active = self._live().values()
        to_compact = [
            folders
            for folders in active
            if sum(map(_is_changes_partition, folders)) >= self.compact_every
        ]
        if to_compact:
            # Keep the latest tombstones so that an empty partition is still written.
            tombstones_df = self._open([folders[-1] for folders in to_compact]).where(
                "_deleted"
            )
            current_df = self._current(chain.from_iterable(to_compact))
            self._write(
                tombstones_df.unionByName(current_df, True), version, _COMPACTED
            )

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}.{kind}"

    def _open(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _deleted boolean"
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _folders_near(self, near: DataFrame | None) -> list[str]:
        active = self._live()
        if near is not None and self.partition:
            partitions = (
                near.selectExpr(f"concat('part=', {self.partition})")
                .distinct()
                .collect()
            )
            active = {name: active.get(name, []) for (name,) in partitions}
        return list(chain.from_iterable(active.values()))

    def _settled(self, folders: Sequence[str]) -> DataFrame:
        base_df = self._open(
            [folder for folder in folders if not _is_changes_partition(folder)]
        )
        return base_df.where("_deleted IS NULL").select(self._columns)

    def _current(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        base_df = self._settled(folders)
        if not (change_folders := list(filter(_is_changes_partition, folders))):
            return base_df
        latest_df = changes_df = self._open(change_folders)
        if len(set(map(posixpath.dirname, change_folders))) > 1:
            latest_df = with_group_aggregates(
                changes_df, self.keys, self._columns, _newest=F.max("_version")
            )
            latest_df = latest_df.where("_version = _newest")
        unchanged_df = skew_join(
            base_df, changes_df.select(*self.keys).distinct(), self.keys, "left_anti"
        )
        return (
            latest_df.where("NOT _deleted")
            .select(base_df.columns)
            .unionByName(unchanged_df)
        )

    def _write(
        self, df: DataFrame, version: int, kind: str, prepartitioned: bool = False
    ) -> None:
        writer = df.write
        if self.partition:
            partitioned_df = df.withColumn("part", F.expr(self.partition))
            partitioned_df = (
                partitioned_df
                if prepartitioned
                else partitioned_df.hint("rebalance", "part")
            )
            writer = partitioned_df.write.option(
                "partitionOverwriteMode", "static"
            ).partitionBy("part")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.mode("overwrite").parquet(self._folder(version, kind))

    def _complete(self) -> list[str]:
        return [
            *map(posixpath.dirname, glob_paths(self.spark, self.path, "*/_SUCCESS"))
        ]

    def _live(self) -> dict[str, list[str]]:
        """Map each partition to its latest base folder, if any, and subsequent change folders."""
        committed, active = set(self._complete()), {}
        latest_snapshot = max(
            (folder for folder in committed if folder.endswith(_SNAPSHOT)), default=""
        )
        unpartitioned_folders = [f"{folder}/" for folder in sorted(committed)]
        folders = (
            glob_paths(self.spark, self.path, "*/part=*")
            if self.partition
            else unpartitioned_folders
        )
        for folder in folders:
            version_folder, name = posixpath.split(folder)
            if version_folder in committed and version_folder >= latest_snapshot:
                active[name] = (
                    [*active.get(name, []), folder]
                    if _is_changes_partition(folder)
                    else [folder]
                )
        return active

    def _next_version(self) -> int:
        versions = (
            posixpath.basename(folder).split(".")[0] for folder in self._complete()
        )
        return max(map(int, versions), default=-1) + 1


def _is_changes_partition(partition_folder: str) -> bool:
    return posixpath.dirname(partition_folder).endswith(_CHANGES)
