"""Test helpers for comparing results and running the reference SQL definitions."""

from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from afterdeal.definitions import build_definition_sql
from afterdeal.operators import components, hot_keys, skew


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` against the tables in ``data_dir``."""
    return evaluated(build_definition_sql(name), data_dir)


@cache
def evaluated(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and cache the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def to_pandas(table) -> pd.DataFrame:
    """Convert a Spark, Arrow or pandas table to a pandas DataFrame."""
    if isinstance(table, pd.DataFrame):
        return table
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pandas()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match within ``tolerance``, counting duplicates and ignoring order."""

    def sort_rows(table) -> pd.DataFrame:
        pdf = to_pandas(table)
        float_pdf = pdf.select_dtypes("float")
        sort_keys = pdf.drop(columns=float_pdf.columns).join(
            (float_pdf + 1e-6 / 3).astype("float32")
        )
        return pdf.loc[
            sort_keys.sort_values(list(sort_keys.columns)).index
        ].reset_index(drop=True)

    pd.testing.assert_frame_equal(
        sort_rows(actual),
        sort_rows(expected),
        check_dtype=False,
        rtol=tolerance,
        atol=10 * tolerance,
    )


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def as_if_large(spark):
    """Simulate large inputs on small data: hot keys, many batches, and no broadcast joins."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(components, "EDGES_PER_TASK", 50)
        patch.setattr(hot_keys, "HOT_FROM_ROWS", 3)
        patch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        yield


def get_final_plan(df) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    rows_per_partition = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()
