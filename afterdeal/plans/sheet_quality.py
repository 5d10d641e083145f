"""Data quality checks for practice sheet and crosswalk issues that the reports do not detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.functions.text import parse_number
from afterdeal.operators.grids import SHEET_KEY
from afterdeal.operators.skew import skew_join, with_group_aggregates
from afterdeal.plans.sheets import (
    explode_figures_by_year,
    filter_practice_sheets,
    with_figures,
)
from afterdeal.sources.layout import (
    FIRST_YEAR_LABEL,
    PRICE_CELL,
    SHEET_MEASURES,
    YEAR_FIGURES,
    YEAR_TABLE,
)
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_export, write_table
from afterdeal.workspace import materialize


def cast_numeric_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse figures stored as text into numbers, and reject non-numeric values.

    Rejected cells are written to the ``rejected_cells`` table with their positions. With
    ``strict``, the job then fails if any cell was rejected.
    """
    portfolio = Portfolio.read(spark, data_dir)
    text_cells = portfolio.cells.where(
        (YEAR_FIGURES.holds_cell() | PRICE_CELL.holds_cell())
        & F.col("text_value").isNotNull()
        & F.col("num_value").isNull()
    )
    parsed = materialize(
        text_cells.join(
            filter_practice_sheets(portfolio.sheets), SHEET_KEY, "left_semi"
        )
        .select(*SHEET_KEY, "row_idx", "col_idx", "text_value")
        .withColumn("parsed_value", parse_number(F.col("text_value")))
    )
    is_invalid = F.col("parsed_value").isNull()
    rejected = write_table(
        parsed.where(is_invalid).drop("parsed_value"), output_dir, "rejected_cells"
    )
    if strict and (example := rejected.first()):
        raise ValueError(
            f"{rejected.count()} cells hold no number, such as {example.asDict()}."
        )
    return parsed.withColumn(
        "status", F.when(is_invalid, "rejected").otherwise("number")
    )


def copied_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find practice sheets that duplicate another sheet's figures and would be double-counted.

    Sheets with only zeros and blanks are ignored. Every member of a duplicate group is listed
    with the group's first sheet.
    """
    portfolio = Portfolio.read(spark, data_dir)
    sheets = with_figures(filter_practice_sheets(portfolio.sheets), portfolio.cells)
    grouped = with_group_aggregates(
        sheets.where(F.exists("figures", lambda value: value != 0)),
        keys=["figures"],
        spread_by=SHEET_KEY,
        first=F.min(F.struct("workbook", "sheet_pos", "sheet")),
        group_size=F.count("*"),
    )
    return grouped.where(F.col("group_size") > 1).select(
        *SHEET_KEY,
        F.col("first.workbook").alias("first_workbook"),
        F.col("first.sheet").alias("first_sheet"),
        "group_size",
    )


def recover_shifted_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five-year tables that are offset from their expected rows and extract their figures.

    The row offset is derived from the topmost occurrence of the first-year label.
    """
    portfolio = Portfolio.read(spark, data_dir)
    cells = portfolio.cells
    is_label = (F.col("col_idx") == YEAR_TABLE.cols[0]) & (
        F.col("text_value") == FIRST_YEAR_LABEL
    )
    shifted_sheets = (
        cells.where(is_label)
        .groupBy(SHEET_KEY)
        .agg((F.min("row_idx") - YEAR_FIGURES.rows[0]).alias("row_shift"))
        .where(F.col("row_shift") != 0)
        .join(filter_practice_sheets(portfolio.sheets), SHEET_KEY)
    )
    realigned_cells = skew_join(cells, shifted_sheets, SHEET_KEY).withColumn(
        "row_idx", F.col("row_idx") - F.col("row_shift")
    )
    sheet_years = explode_figures_by_year(with_figures(shifted_sheets, realigned_cells))
    return sheet_years.select(*SHEET_KEY, "rel_year", "row_shift", *SHEET_MEASURES)


def refresh_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the crosswalk with new practice sheets added and all existing deal IDs preserved.

    ``status`` classifies each entry for the maintainer as ``new``, ``stale`` (no matching
    practice sheet), ``unassigned``, in ``conflict`` with another entry, or ``kept``.
    """
    portfolio = Portfolio.read(spark, data_dir)
    entries = portfolio.sheet_map.where(F.col("sheet").isNotNull()).distinct()
    conflict_flags = entries.groupBy(SHEET_KEY).agg(
        F.coalesce(F.min("deal_id") != F.max("deal_id"), F.lit(False)).alias(
            "in_conflict"
        )
    )
    all_sheets = conflict_flags.join(
        filter_practice_sheets(portfolio.sheets), SHEET_KEY, "full"
    )
    status = (
        F.when(F.col("sheet_pos").isNull(), "stale")
        .when(F.col("deal_id").isNull(), "unassigned")
        .when(F.col("in_conflict"), "conflict")
        .otherwise("kept")
    )
    existing_entries = skew_join(entries, all_sheets, SHEET_KEY).withColumn(
        "status", status
    )
    new_entries = all_sheets.where(F.col("in_conflict").isNull()).withColumn(
        "status", F.lit("new")
    )
    refreshed = existing_entries.unionByName(new_entries, allowMissingColumns=True)
    return write_export(
        refreshed.select(*SHEET_KEY, "deal_id", "status"), output_dir, "crosswalk"
    )
