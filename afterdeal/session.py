"""SparkSession setup with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and housekeeping, never results.
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join, which avoids sorting, if all build-side partitions fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Write several table partitions concurrently instead of sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # One analysis compiles several hundred generated classes, many shared between its reports.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to a session, and per-session class loaders would force recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("afterdeal")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
