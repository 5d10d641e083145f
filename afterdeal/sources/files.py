"""List and read raw files from a directory tree or an archive table.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and
hold the whole listing on the driver. Every file in a delivery must be accounted for, so
directory trees are listed and read on the executors using pyarrow filesystems.
"""

import posixpath
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.operators.skew import repartition_across_cores
from afterdeal.workspace import (
    make_folder,
    materialize,
    qualify_path,
    create_small_dataframe,
)

Batches = Iterator[pa.RecordBatch]

_LISTING_SCHEMA = "file_path string, size_bytes bigint"
_CONTENT_SCHEMA = "file_path string, file_bytes binary"

# A delivery is usually two levels deep, so a single pass lists it completely.
_LEVELS_PER_PASS = 2

# Each unpacked path segment gets a type suffix, so empty segments and ".." become ordinary names
# and a file never collides with a folder of the same name. Long names are split into subfolders.
_FOLDER_MARK = "+"
_FILE_MARK = "="
_CONTINUED_MARK = "-"
_MAX_NAME_CHARS = 60


@dataclass(frozen=True)
class FileSet:
    """A set of files keyed by relative ``file_path``.

    ``entries`` holds each file's ``size_bytes``, plus any columns that ``load`` needs to
    return ``file_path`` and ``file_bytes`` for a subset of the entries.
    """

    entries: DataFrame
    load: Callable[[DataFrame], DataFrame]

    @classmethod
    def in_table(cls, archive_df: DataFrame) -> "FileSet":
        """Create a file set from a table of ``file_path`` and ``file_bytes``."""
        entries_df = archive_df.withColumn(
            "size_bytes", F.length("file_bytes").cast("bigint")
        )
        return cls(
            entries_df,
            lambda df: repartition_across_cores(
                df.select(archive_df.columns), "file_path"
            ),
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "FileSet":
        """Create a file set from a point-in-time recursive listing of ``folder``."""
        root = qualify_path(spark, folder)
        expand_folders = partial(_expand_folders, root)
        listing_df = create_small_dataframe(spark, [("", None)], _LISTING_SCHEMA)
        while True:
            for _ in range(_LEVELS_PER_PASS):
                listing_df = repartition_across_cores(listing_df).mapInArrow(
                    expand_folders, _LISTING_SCHEMA
                )
            listing_df = materialize(listing_df)
            if listing_df.where(F.col("size_bytes").isNull()).isEmpty():
                break
        entries_df = listing_df.withColumn("location", F.col("file_path"))
        read_files = partial(_read_files, root)
        return cls(
            entries_df,
            lambda df: repartition_across_cores(df).mapInArrow(
                read_files, _CONTENT_SCHEMA
            ),
        )

    @classmethod
    def unpacked(cls, archive_df: DataFrame, folder: str) -> "FileSet":
        """Extract an archive table into ``folder``, escaping paths to prevent path traversal."""
        spark = archive_df.sparkSession
        make_folder(spark, folder)
        write_files = partial(_write_files, qualify_path(spark, folder))
        repartition_across_cores(archive_df, "file_path").mapInArrow(
            write_files, "file_path string"
        ).count()
        extracted = cls.in_folder(spark, folder)
        return cls(
            extracted.entries.withColumn(
                "file_path", _unescape_path(F.col("location"))
            ),
            extracted.load,
        )

    @property
    def listing(self) -> DataFrame:
        return self.entries.select("file_path", "size_bytes")

    def read(self, path_filter: Column) -> DataFrame:
        """Load the ``file_bytes`` of files matching ``path_filter``, partitioned across all cores."""
        return self.load(self.entries.where(path_filter))


def _escape_path(path: str) -> str:
    def split_long_name(name: str) -> str:
        offsets = range(0, len(name), _MAX_NAME_CHARS)
        return f"{_CONTINUED_MARK}/".join(
            name[i : i + _MAX_NAME_CHARS] for i in offsets
        )

    segments = path.replace("%", "%25").replace("\0", "%00").split("/")
    return f"{_FOLDER_MARK}/".join(map(split_long_name, segments)) + _FILE_MARK


def _unescape_path(location: Column) -> Column:
    marker_pattern = rf"[{_CONTINUED_MARK}]/|[{_FOLDER_MARK}](?=/)|[{_FILE_MARK}]\z"
    path = F.replace(
        F.regexp_replace(location, marker_pattern, ""), F.lit("%00"), F.lit("\0")
    )
    return F.replace(path, F.lit("%25"), F.lit("%"))


def _open_filesystem(root: str) -> fs.FileSystem:
    """Return a filesystem rooted at the Hadoop path ``root``."""
    uri = re.sub(r"^s3[an]:", "s3:", quote(root, safe=":/@"))
    filesystem, path = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(path, filesystem)


def _expand_folders(root: str, batches: Batches) -> Batches:
    """Replace each folder (an entry with a null size) with its direct children."""
    filesystem = _open_filesystem(root)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for folder in batch.filter(batch["size_bytes"].is_null())[
            "file_path"
        ].to_pylist():
            children = filesystem.get_file_info(fs.FileSelector(folder))
            entries = [
                e
                for e in children
                if e.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            sizes = [entry.size if entry.is_file else None for entry in entries]
            yield pa.record_batch(
                [[entry.path for entry in entries], sizes], schema=batch.schema
            )


def _read_files(root: str, batches: Batches) -> Batches:
    filesystem = _open_filesystem(root)
    for batch in batches:
        for path, location in zip(
            batch["file_path"].to_pylist(), batch["location"].to_pylist()
        ):
            with filesystem.open_input_stream(location, compression=None) as stream:
                yield pa.record_batch(
                    {"file_path": [path], "file_bytes": [stream.read()]}
                )


def _write_files(root: str, batches: Batches) -> Batches:
    filesystem = _open_filesystem(root)
    for batch in batches:
        for path, content in zip(
            map(_escape_path, batch["file_path"].to_pylist()), batch["file_bytes"]
        ):
            if folder := posixpath.dirname(path):
                filesystem.create_dir(folder)
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_py())
        yield batch.select(["file_path"])
