"""CSV and Parquet writers. Each overwrites its previous output and returns the written data."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from afterdeal.sources.portfolio import table_path
from afterdeal.workspace import run_concurrently, resolve_output_folder

# Quotes are doubled and whitespace is preserved. Null is an empty field; an empty string is "".
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Without a custom nullValue, Spark would also read "" as null. This sentinel is a
# Unicode noncharacter, which cannot occur in a workbook.
_UNUSED_NULL_MARKER = chr(0xFFFF)


def write_export(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``rows`` to the folder ``name`` as CSV files, each with a header."""
    path = f"{resolve_output_folder(rows.sparkSession, output_dir)}/{name}"
    rows.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)
    return read_export(rows.sparkSession, path, rows.schema)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export back with exactly the values that were written."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        path, multiLine=True, nullValue=_UNUSED_NULL_MARKER, mode="FAILFAST"
    )


def write_table(
    rows: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as the Parquet table ``name``."""
    spark = rows.sparkSession
    path = table_path(resolve_output_folder(spark, output_dir), name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def write_exports(
    reports: Mapping[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Write several CSV exports concurrently to one folder."""
    return _write_concurrently(write_export, reports, output_dir)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Write several Parquet tables concurrently to one folder."""
    return _write_concurrently(write_table, tables, output_dir)


def _write_concurrently(
    write_fn: Callable[..., DataFrame],
    outputs: Mapping[str, DataFrame],
    output_dir: str | None,
) -> dict[str, DataFrame]:
    spark = next(iter(outputs.values())).sparkSession
    folder = resolve_output_folder(spark, output_dir)
    write_tasks = (partial(write_fn, df, folder, name) for name, df in outputs.items())
    return dict(zip(outputs, run_concurrently(spark, write_tasks)))
