"""Checkpoint and output locations, and utilities for running Spark jobs."""

import ctypes
import logging
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_TRIM_COMMAND = "systemTrimNativeHeap"

T = TypeVar("T")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` as config overrides, leaving the original unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can access and that survives executor loss.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only a local session
    falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder shared by all executors."
            )
        folder = tempfile.mkdtemp(prefix="afterdeal-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    folder = f"{get_shared_folder(spark)}/afterdeal/{uuid.uuid4().hex}"
    log.info("Writing to %s", folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint(eager=True)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, (partial(materialize, frame) for frame in frames)
    )


def release_driver_memory(spark: SparkSession) -> None:
    """Release unused memory from the driver's Python process and JVM to the OS.

    Their allocators retain freed memory, which after many jobs can use hundreds of megabytes of a
    container's limit. JVMs that do not support ``jcmd System.trim_native_heap`` are skipped.
    """
    pa.default_memory_pool().release_unused()
    jvm = spark._jvm
    try:
        mbean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        arguments[0], arguments[1] = mbean_name, _TRIM_COMMAND
        # Py4J resolves methods on an object's class, but here only its interface is public.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServerConnection"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    except Py4JError as error:
        log.debug("The JVM keeps its freed memory: %s", error)


def release_executor_memory(spark: SparkSession) -> None:
    """Release unused memory from executors and their Python workers to the OS.

    The JVM heap shrinks only after a full GC, and a Python worker retains its peak allocation.
    One task is submitted per core, so an executor that is busy with other jobs may get none.
    """

    def trim_worker_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)
        yield from batches

    cores = spark.sparkContext.defaultParallelism
    gc_expr = F.java_method(F.lit("java.lang.System"), F.lit("gc")).alias("collected")
    gc_df = spark.range(cores, numPartitions=cores).select(gc_expr)
    gc_df.mapInArrow(trim_worker_memory, gc_df.schema).collect()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority that Spark resolves it to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a single file on any Hadoop file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob ``pattern``, on any Hadoop file system."""
    escaped_folder = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in folder
    )
    file_system, glob = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as coefficients."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
