"""Incremental exact deduplication of a corpus using stateful Structured Streaming.

For each digest, RocksDB stores the occurrence count, the row to retain, and the location of the
first occurrence. State never expires and contains no text. When a digest repeats, the new row and
the first occurrence are read back from their files and compared in full. Hash collisions are then
resolved by grouping on the raw bytes. Everything runs in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterdeal.operators.hot_keys import HotKeys
from afterdeal.operators.skew import (
    broadcast_if_small,
    skew_join,
    with_group_aggregates,
)
from afterdeal.streaming.runtime import (
    UNLIMITED_FILE_AGE,
    append_batch,
    read_appended,
    run_stream,
    get_stream_session,
)
from afterdeal.workspace import materialize, resolve_output_folder, clone_session

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Avoid preallocating megabytes of disk per state partition that may never be used.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Avoid leaving each state partition's database open on its executor after the stream stops.
_UNLOAD_STATE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return F.sha2(content, 256)


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates the Parquet file or directory ``source``, whose files must be immutable.

    State and logs are stored in ``work_dir``. Restarting with the same directory processes only
    new files. Texts are compared byte for byte, with null treated as empty. Each duplicate group
    retains exactly one row: the one with the largest id. Null ids sort first, and ties go to the
    last row in storage order. Other columns are ignored, and an empty source yields empty results.
    """

    spark: SparkSession
    source: str
    schema: StructType
    work_dir: str
    id_col: str = "doc_id"
    text_col: str = "text"
    digest: Callable[[Column], Column] = sha256
    batch_bytes: int = 2**35

    @classmethod
    def of_files(
        cls, spark: SparkSession, source: str, work_dir: str | None = None, **options
    ) -> "DedupStream":
        """Create a stream that reads existing Parquet files in place."""
        schema = spark.read.parquet(source).schema
        return cls(
            spark, source, schema, resolve_output_folder(spark, work_dir), **options
        )

    @classmethod
    def of_frame(cls, docs: DataFrame, **options) -> "DedupStream":
        """Create a stream from a DataFrame, writing it to Parquet first so rows have locators."""
        work_dir = resolve_output_folder(docs.sparkSession)
        docs.write.parquet(f"{work_dir}/documents", compression="zstd")
        return cls(
            docs.sparkSession, f"{work_dir}/documents", docs.schema, work_dir, **options
        )

    def catch_up(self, interval: str | None = None) -> "DedupStream":
        """Process all new files. If ``interval`` is set, keep polling for more."""
        conf = (
            _ROCKSDB_STATE_CONF
            if interval
            else _ROCKSDB_STATE_CONF | _UNLOAD_STATE_CONF
        )
        session = clone_session(get_stream_session(self.spark), conf)
        reader = session.readStream.schema(self.schema)
        reader = reader.options(
            maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=self.batch_bytes
        )
        # A streaming source only accepts a single file if its path is a glob pattern.
        parent_dir, sep, name = self.source.rstrip("/").rpartition("/")
        events = self._events(reader.parquet(f"{parent_dir}{sep}{{{name}}}"))
        run_stream(events, self._store_batch, self.work_dir, "digests", interval)
        return self

    def decisions(self) -> DataFrame:
        """Return each processed row's id, ``keep_id``, ``group_size``, ``kept`` and ``digest``."""
        return self._decided().select(
            F.col("id").alias(self.id_col),
            F.col("keeper.id").alias("keep_id"),
            F.col("copies").alias("group_size"),
            (F.col("keeper.locator") == F.col("locator")).alias("kept"),
            "digest",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all source columns."""
        retained = self._decided().where("keeper.locator = locator")
        return self._fetch(_row_masks(retained)).select("document.*")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.source)

    def _located(self, docs: DataFrame) -> DataFrame:
        content = F.coalesce(F.col(self.text_col).cast("binary"), F.lit(b""))
        meta = docs.metadataColumn("_metadata")
        return docs.select(
            self.digest(content).alias("digest"),
            F.col(self.id_col).alias("id"),
            F.struct(meta.file_path.alias("file"), meta.row_index.alias("row")).alias(
                "locator"
            ),
            content.alias("content"),
            F.struct("*").alias("document"),
        )

    def _events(self, docs: DataFrame) -> DataFrame:
        """Return one event per input row, plus one with ``copies`` set per state update."""
        # Both event types reuse this small shuffle, so the text is scanned only once.
        new_rows = (
            self._located(docs).select("digest", "id", "locator").repartition("locator")
        )
        by_digest = new_rows.withColumn("seen_at", F.current_timestamp()).groupBy(
            "digest"
        )
        first_occurrence = F.min(F.struct("seen_at", "locator")).alias("original")
        state = by_digest.agg(*_group_aggregates(), first_occurrence)
        return new_rows.unionByName(state, allowMissingColumns=True)

    def _store_batch(self, events: DataFrame, batch_id: int) -> None:
        """Log the batch and detect hash collisions by comparing repeats to the first occurrence."""
        append_batch(events, f"{self.work_dir}/events", batch_id)
        events = self.spark.read.parquet(f"{self.work_dir}/events/batch_id={batch_id}")
        dupes = events.where("copies > 1").select("digest", "original.locator")
        new_rows = events.where("copies IS NULL").select("digest", "locator")
        masks = _row_masks(
            skew_join(new_rows, dupes, ["digest"], "left_semi").unionByName(dupes)
        )
        checks = (
            self._fetch(masks)
            .groupBy("digest")
            .agg(
                F.count("*").alias("rows"),
                (F.min("content") != F.max("content")).alias("differs"),
            )
        )
        checks = materialize(checks)
        if (
            checks.agg(F.sum("rows")).first()
            != masks.agg(F.sum(F.bit_count("mask"))).first()
        ):
            raise RuntimeError(
                f"Files that were read from {self.source} are no longer there."
            )
        append_batch(
            checks.where("differs").select("digest"), self._collisions_dir, batch_id
        )

    def _fetch(self, masks: DataFrame) -> DataFrame:
        """Read the source rows selected by ``masks``, opening only the files that contain them."""
        files = [row.file for row in masks.select("file").distinct().collect()]
        docs = self._stored()
        df = self._located(
            docs.where(docs.metadataColumn("_metadata").file_path.isin(files))
        )
        joined = df.select("*", *_block_key()).join(
            broadcast_if_small(masks), ["file", "block"]
        )
        return joined.where("getbit(mask, int(locator.row % 64)) = 1")

    def _decided(self) -> DataFrame:
        schema = self._events(self._stored()).schema.toNullable().toDDL()
        events = read_appended(self.spark, f"{self.work_dir}/events", schema)
        records = events.where("copies IS NULL").select("digest", "id", "locator")
        groups = (
            events.where("copies IS NOT NULL")
            .groupBy("digest")
            .agg(F.max("copies").alias("copies"), F.max("keeper").alias("keeper"))
        )
        by_digest = HotKeys.find("digest", records).join(records, groups)
        collisions = read_appended(self.spark, self._collisions_dir, "digest string")
        if collisions.isEmpty():
            return by_digest
        colliding = self._fetch(
            _row_masks(skew_join(records, collisions, ["digest"], "left_semi"))
        )
        group_size, retained_row = _group_aggregates()
        by_content = with_group_aggregates(
            colliding,
            ["content"],
            spread_by=["locator"],
            copies=group_size,
            keeper=retained_row,
        )
        non_colliding = skew_join(by_digest, collisions, ["digest"], "left_anti")
        return non_colliding.unionByName(by_content.select(non_colliding.columns))

    @property
    def _collisions_dir(self) -> str:
        return f"{self.work_dir}/collisions"


def _group_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("copies"), F.max(F.struct("id", "locator")).alias(
        "keeper"
    )


def _block_key() -> tuple[Column, Column]:
    return F.col("locator.file").alias("file"), F.shiftright("locator.row", 6).alias(
        "block"
    )


def _row_masks(df: DataFrame) -> DataFrame:
    """Encode the distinct ``locator`` values of ``df`` as one bitmask per 64 rows of a file."""
    bit = F.expr("shiftleft(1L, int(locator.row % 64))")
    return materialize(df.groupBy(*_block_key()).agg(F.bit_or(bit).alias("mask")))
