import re
from pathlib import Path

from afterdeal import workspace


def test_release_driver_memory_returns_freed_memory_to_os(spark):
    status_path = Path(
        f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/status"
    )

    def read_anon_rss_kb() -> int:
        return int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1])

    # Each Deflater uses 64 KB off-heap. The few left open fragment native memory,
    # which stops the freed blocks from being returned to the OS automatically.
    deflater_cls = spark._jvm.java.util.zip.Deflater
    deflaters = [deflater_cls() for _ in range(2000)]
    open_deflaters = deflaters[::20]
    del deflaters[::20]
    for deflater in deflaters:
        deflater.end()
    rss_before_kb = read_anon_rss_kb()
    workspace.release_driver_memory(spark)
    released_kb = rss_before_kb - read_anon_rss_kb()
    for deflater in open_deflaters:
        deflater.end()
    assert released_kb > 50_000


def test_release_driver_memory_tolerates_unsupported_trim_command(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(workspace, "_TRIM_COMMAND", "noSuchCommand")
    with caplog.at_level("DEBUG", workspace.log.name):
        workspace.release_driver_memory(spark)
    assert "keeps its freed memory" in caplog.text


def test_release_executor_memory_triggers_garbage_collection(spark):
    jvm = spark._jvm
    referent = jvm.java.lang.Object()
    weak_ref = jvm.java.lang.ref.WeakReference(referent)
    # Once the object survives a full GC, only another full GC can reclaim it.
    jvm.java.lang.System.gc()
    spark.sparkContext._gateway.detach(referent)
    for _ in range(10):
        workspace.release_executor_memory(spark)
        if weak_ref.refersTo(None):
            break
    assert weak_ref.refersTo(None)
