"""Schemas and readers for the analysis input tables."""

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import DEAL_ATTRIBUTES
from afterdeal.operators.year_blocks import pack_month_columns
from afterdeal.sources.keyed_table import KeyedTable
from afterdeal.sources.layout import STANDARD_LAYOUT, Layout

# The monthly tables are omitted because their month columns are inferred from the files.
SCHEMAS = {
    "deals": "deal_id bigint, register_book string, row_pos int, deal_name string, deal_date date, "
    + ", ".join(f"{name} double" for name in DEAL_ATTRIBUTES),
    "name_map": "practice string, deal_id bigint",
    "sheets": "workbook string, sheet_pos int, sheet string, sheet_state string",
    "cells": "workbook string, sheet string, row_idx int, col_idx int, "
    "num_value double, text_value string, date_value date",
    "sheet_map": "workbook string, sheet string, deal_id bigint",
    "ledger_feed": "posting_id bigint, posted_at timestamp_ntz, practice string, "
    "period_date date, measure string, amount double, memo string",
    "source_files": "file_path string, file_bytes binary",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a folder."""
    return f"{folder}/{name}.parquet"


def workbook_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    """Return the ``sheets`` or ``cells`` table, keyed so jobs can upsert individual workbooks."""
    return KeyedTable(spark, f"{folder}/{name}", SCHEMAS[name], ["workbook"])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    if (
        name in ("sheets", "cells")
        and (table := workbook_table(spark, data_dir, name)).exists()
    ):
        return table.read()
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


class Portfolio:
    """A group's deals, monthly figures and practice sheets. Tables are loaded lazily."""

    def __init__(
        self, load_table: Callable[[str], DataFrame], layout: Layout = STANDARD_LAYOUT
    ):
        """``load_table`` returns a table by name; pass ``spark.table`` to read from a catalog."""
        self._table = cache(load_table)
        self.layout = layout

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, layout: Layout = STANDARD_LAYOUT
    ) -> "Portfolio":
        """Load a portfolio from the Parquet tables in ``data_dir``."""
        return cls(lambda name: read_table(spark, data_dir, name), layout)

    @property
    def deals(self) -> DataFrame:
        return self._table("deals")

    @property
    def name_map(self) -> DataFrame:
        return self._table("name_map")

    @property
    def sheets(self) -> DataFrame:
        return self._table("sheets")

    @property
    def cells(self) -> DataFrame:
        return self._table("cells")

    @property
    def sheet_map(self) -> DataFrame:
        return self._table("sheet_map")

    @property
    def ledger_feed(self) -> DataFrame:
        return self._table("ledger_feed")

    @property
    def reported_dates(self) -> DataFrame:
        """The practice and reported acquisition date of every row in the revenue table."""
        return self._table("revenue_wide").select("practice", "reported_date")

    def monthly_lines(self, *measures: str) -> DataFrame:
        """Union the given monthly tables as: practice, workbook, reported_date, measure, years.

        Each table stores its amounts either as one ``m_YYYY_MM`` column per month or already
        packed into ``years``, an array of ``(year, amounts)`` structs.
        """
        return reduce(DataFrame.unionByName, map(self._lines, measures))

    def named_lines(self, *measures: str) -> DataFrame:
        """Return the ``monthly_lines`` with a non-null practice."""
        return self.monthly_lines(*measures).where(F.col("practice").isNotNull())

    def _lines(self, measure: str) -> DataFrame:
        wide_df = self._table(f"{measure}_wide")
        columns = wide_df.columns
        reported_date = (
            F.col("reported_date") if "reported_date" in columns else F.lit(None)
        )
        years = F.col("years") if "years" in columns else pack_month_columns(columns)
        return wide_df.select(
            "practice",
            "workbook",
            reported_date.cast("date").alias("reported_date"),
            F.lit(measure).alias("measure"),
            years.alias("years"),
        )
