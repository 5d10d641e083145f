import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from afterdeal.llm.exact_dedup import DedupStream, sha256
from tests.llm.corpora import create_partitioned_df
from tests.support import collect_sorted_rows


def length_digest(content):
    """Return the content length as a deliberately weak digest to force hash collisions."""
    return F.length(content).cast("string")


def write_landing_file(directory, file_name: str, texts: dict) -> None:
    directory.mkdir(exist_ok=True)
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        directory / file_name,
    )


@pytest.mark.parametrize("digest", [sha256, length_digest])
def test_recovers_state_on_restart_and_compares_bytes_on_digest_match(
    spark, tmp_path, monkeypatch, digest
):
    source_dir = tmp_path / "docs 100%"
    write_landing_file(
        source_dir, "1.parquet", {5: "same", 1: "same", 2: "only once", 3: "abc"}
    )
    stream = DedupStream.of_files(
        spark, str(source_dir), str(tmp_path / "work"), digest=digest
    )
    stream.catch_up()
    write_landing_file(
        source_dir, "2.parquet", {4: "same", 9: "abc", 7: "Same", 8: "ONLY ONCE"}
    )

    original_store_batch = DedupStream._store_batch

    def store_then_fail(*args):
        original_store_batch(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DedupStream, "_store_batch", store_then_fail)
        stream.catch_up()
    assert collect_sorted_rows(stream.catch_up().decisions().drop("digest")) == [
        (1, 5, 3, False),
        (2, 2, 1, True),
        (3, 9, 2, False),
        (4, 5, 3, False),
        (5, 5, 3, True),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 2, True),
    ]
    offsets = (tmp_path / "work/checkpoints/digests/offsets/0").read_text()
    assert "RocksDB" in offsets
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_handles_edge_case_rows_column_name_collisions_and_hot_key(scattered):
    long_text = "long " * 400_000
    rows = [(1, None), (2, ""), (None, "a"), (3, "a"), (3, "a"), (None, "b"), (4, "a ")]
    rows += [(5, long_text), (6, long_text), (7, long_text + "!")]
    rows += [(i, "hot") for i in range(100, 400)]
    colliding_cols = dict.fromkeys(["digest", "locator", "_metadata", "file"], F.lit(0))
    stream = DedupStream.of_frame(
        create_partitioned_df(scattered, rows).withColumns(colliding_cols)
    ).catch_up()
    expected = [(None, "b"), (2, ""), (3, "a"), (4, "a ")]
    expected += [(6, long_text), (7, long_text + "!"), (399, "hot")]
    assert collect_sorted_rows(stream.survivors()) == [
        (*row, 0, 0, 0, 0) for row in expected
    ]


def test_catch_up_closes_state_stores(spark):
    fd_dir = Path(f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/fd")

    def get_open_lock_files() -> set[str]:
        files = map(os.path.realpath, fd_dir.iterdir())
        return {
            file for file in files if "StateStoreId" in file and file.endswith("LOCK")
        }

    locks_before = get_open_lock_files()
    stream = DedupStream.of_frame(
        create_partitioned_df(spark, [(1, "same"), (2, "same")])
    ).catch_up()
    assert get_open_lock_files() <= locks_before
    assert collect_sorted_rows(stream.survivors()) == [(2, "same")]


def test_empty_input_returns_no_rows(spark):
    stream = DedupStream.of_frame(create_partitioned_df(spark, [])).catch_up()
    assert (
        collect_sorted_rows(stream.decisions())
        == collect_sorted_rows(stream.survivors())
        == []
    )
