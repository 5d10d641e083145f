"""DataFrame helpers for passing Arrow batches to NumPy and assigning unique row keys."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from afterdeal.llm.ragged import sizes_to_offsets, run_starts
from afterdeal.workspace import materialize, clone_session

# Intermediate arrays use tens of bytes per byte of text, so batches are sliced to this size.
SLICE_BYTES = 4 * 2**20
_BYTES_PER_ROW = 256

_MAX_TASKS = 4096

ROW_KEY = "_row_key"

T = TypeVar("T")


def sanitize_text(text_col: str) -> Column:
    """Cast to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def iter_slices(values: pa.Array, n_bytes: int | None = None) -> Iterator[slice]:
    """Iterate over slices of about ``n_bytes`` (default ``SLICE_BYTES``), never splitting a row."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    starts = np.flatnonzero(
        run_starts(sizes_to_offsets(sizes)[:-1] // (n_bytes or SLICE_BYTES))
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def with_arrow_batch_limits(df: DataFrame, **limits: int) -> DataFrame:
    """Return ``df`` in a cloned session with the given ``limits`` on Python's Arrow batches."""
    conf = {
        f"spark.sql.execution.arrow.{name}": str(limit)
        for name, limit in limits.items()
    }
    session = clone_session(df.sparkSession, conf)
    view = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Map ``func`` over slices of ``df``, sized by ``text``, to produce the ``schema`` columns."""
    names = StructType.fromDDL(schema).names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                yield pa.record_batch(list(func(batch[chunk])), names=names)

    return df.mapInArrow(map_batches, schema)


def with_computed_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``input_col``.

    Only ``input_col`` leaves the JVM. Existing columns with the same names are replaced.
    """
    fields = StructType.fromDDL(schema)

    @F.arrow_udf(fields)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_slices(values):
                yield pa.StructArray.from_arrays(
                    list(func(values[chunk])), names=fields.names
                )

    result = compute_columns(input_col)
    return df.withColumns({name: result[name] for name in fields.names})


def group_by_bucket(df: DataFrame, bucket_col: str, n_buckets: int) -> GroupedData:
    """Group rows by ``bucket_col``, which holds zero-based ids of bounded-size buckets.

    Each bucket gets its own task, up to the larger of ``_MAX_TASKS`` and the session's shuffle
    partition count. Beyond that, buckets are spread evenly and processed one at a time per task.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(n_buckets, max(n_partitions, _MAX_TASKS))
    return df.repartitionById(n_tasks, bucket_col).groupBy(bucket_col)


def with_row_key(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``ROW_KEY``, a unique 64-bit integer key.

    Uses ``id_col`` if its values are unique, non-null integers. Otherwise, surrogate keys are
    generated and the result is materialized to keep them stable.
    """
    if isinstance(df.schema[id_col].dataType, IntegralType):
        id_counts = df.groupBy(F.col(id_col).alias("id")).count()
        if not id_counts.where("id IS NULL OR count > 1").count():
            return df.withColumn(ROW_KEY, F.col(id_col).cast("bigint"))
    return materialize(df.withColumn(ROW_KEY, F.monotonically_increasing_id()))


class WorkerCachedValue(Generic[T]):
    """A bounded-size broadcast, deserialized once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]
