"""Shared sources, sinks and query execution helpers for streaming jobs.

A job checkpoints its offsets and state in ``output_dir`` and writes each micro-batch under its
batch ID. Restarting with the same folder resumes from the checkpoint. Writes are idempotent:
a retried batch overwrites its earlier output.
"""

import math
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.operators.skew import broadcast_if_small
from afterdeal.sources.portfolio import SCHEMAS, read_table
from afterdeal.workspace import (
    is_local,
    glob_paths,
    materialize,
    clone_session,
    create_small_dataframe,
)

# Minimum batch count and approximate maximum batch size when replaying historical data.
REPLAY_BATCHES = 3
REPLAY_ROWS_PER_BATCH = 1_000_000_000

# By default Spark ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


def get_stream_session(spark: SparkSession) -> SparkSession:
    """Return a session for stateful streams, capping local shuffle partitions at the core count.

    Each state partition writes files in every batch, and Spark never coalesces small state
    partitions. The caller's session is not modified.
    """
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and int(spark.conf.get(conf_key)) > cores:
        return clone_session(spark, {conf_key: str(cores)})
    return spark


def read_feed_stream(
    spark: SparkSession, data_dir: str, output_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Stream postings from the Parquet files that land in ``landing_dir``.

    Without ``landing_dir``, replay the stored ``ledger_feed`` table, as for a backfill. Each run
    ingests the table's files that are new or modified since the previous run.
    """
    if landing_dir:
        reader = get_stream_session(spark).readStream.schema(SCHEMAS["ledger_feed"])
        return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(landing_dir)
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    feed_df = read_table(spark, data_dir, "ledger_feed").withColumn(
        "source", F.struct(*metadata_cols)
    )
    return replay_new_sources(feed_df, "source", f"{output_dir}/replayed_feed").drop(
        "source"
    )


def replay_new_sources(
    rows: DataFrame,
    source_col: str,
    replay_dir: str,
    rows_per_batch: int = REPLAY_ROWS_PER_BATCH,
) -> DataFrame:
    """Stage rows with an unseen ``source_col`` value in ``replay_dir``, then stream that folder.

    Staged files are never rewritten, so a resumed stream sees the same files.
    """
    spark = rows.sparkSession
    staged_dirs = [*map(posixpath.dirname, glob_paths(spark, replay_dir, "*/_SUCCESS"))]
    if staged_dirs:
        seen_df = (
            spark.read.schema(rows.schema)
            .parquet(*staged_dirs)
            .select(source_col)
            .distinct()
        )
        rows = rows.join(
            broadcast_if_small(materialize(seen_df)), source_col, "left_anti"
        )
    n_rows = rows.count()
    n_batches = max(REPLAY_BATCHES, n_rows // rows_per_batch)
    if n_rows or not staged_dirs:
        staged_dirs.append(f"{replay_dir}/{len(staged_dirs):010d}")
        writer = rows.write.option("maxRecordsPerFile", math.ceil(n_rows / n_batches))
        writer.mode("overwrite").parquet(staged_dirs[-1])
    n_files = len(glob_paths(spark, staged_dirs[-1], "part-*"))
    reader = (
        get_stream_session(spark)
        .readStream.schema(rows.schema)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
    )
    reader = reader.option("maxFilesPerTrigger", max(1, n_files // n_batches))
    return reader.parquet(replay_dir, recursiveFileLookup=True)


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key`` without a watermark. Rows that share a key must be equal.

    Duplicates are first dropped within each input partition, so that a hot key does not
    overload the single task that holds its state.
    """
    tagged_df = stream_df.withColumn("_split", F.spark_partition_id())
    return (
        tagged_df.dropDuplicates([*key, "_split"])
        .drop("_split")
        .dropDuplicates(list(key))
    )


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    interval: str | None = None,
) -> None:
    """Pass each micro-batch of new or updated rows, with its batch ID, to ``write_batch``.

    Block until all available input is processed. With a trigger ``interval`` such as
    ``"5 minutes"``, keep polling for input until the query is stopped.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/checkpoints/{name}")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a batch to its own ``batch_id`` partition of a Parquet table."""
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_appended(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Return all rows written by ``append_batch``, or an empty DataFrame if no batch has run."""
    if not glob_paths(spark, table_dir, "batch_id=0"):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(table_dir).drop("batch_id")
