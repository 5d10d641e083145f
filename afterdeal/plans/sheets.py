"""Extraction of the five years of financial figures entered on each practice sheet."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.functions.finance import zero_to_null
from afterdeal.operators.grids import SHEET_KEY, CellRange, scan_range
from afterdeal.operators.skew import top_n_per_group, skew_join, disable_broadcast
from afterdeal.operators.split_window import SplitWindow, group_sum, sum_before
from afterdeal.operators.tallies import COPIES, expand, tally
from afterdeal.plans.deals import priced_deals
from afterdeal.sources.layout import (
    PRICE_CELL,
    SHEET_MEASURES,
    SHEET_YEARS,
    STANDARD_LAYOUT,
    YEAR_FIGURES,
    YEAR_TABLE,
    Layout,
)
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_exports
from afterdeal.workspace import materialize


def filter_practice_sheets(
    sheets: DataFrame, overviews: int = STANDARD_LAYOUT.overviews
) -> DataFrame:
    """Return each workbook's visible sheets, excluding the first ``overviews`` of them.

    Anti-joining the few overview sheets avoids ranking all sheets of a large workbook in one task.
    """
    visible_sheets = sheets.where(F.col("sheet_state") == "visible").select(
        *SHEET_KEY, "sheet_pos"
    )
    overview_sheets = top_n_per_group(
        visible_sheets, ["workbook"], ["sheet_pos", "sheet"], overviews
    )
    return visible_sheets.join(
        disable_broadcast(overview_sheets), SHEET_KEY, "left_anti"
    )


def with_figures(
    sheets: DataFrame, cells: DataFrame, cell_range: CellRange = YEAR_FIGURES
) -> DataFrame:
    """Add ``figures``, an array of the values in each sheet's five-year table in row-major order.

    Text cells are not parsed. The array itself is null if the range has no numeric cells.
    """
    numeric_cells = cells.where(
        cell_range.holds_cell() & F.col("num_value").isNotNull()
    )
    pivot_sql = ", ".join(
        f"max(num_value) FILTER (WHERE row_idx = {row} AND col_idx = {col})"
        for row in cell_range.rows
        for col in cell_range.cols
    )
    figures = numeric_cells.groupBy(SHEET_KEY).agg(
        F.expr(f"array({pivot_sql})").alias("figures")
    )
    return sheets.join(figures, SHEET_KEY, "left")


def get_figure(measure: str, rel_year: Column | int) -> Column:
    """Return the element of ``figures`` for the given measure and relative year."""
    return F.col("figures")[
        rel_year * len(SHEET_MEASURES) + SHEET_MEASURES.index(measure)
    ]


def explode_figures_by_year(sheets: DataFrame) -> DataFrame:
    """Explode ``figures`` into five rows, each with a ``rel_year`` and one column per measure."""
    sheet_years = sheets.withColumn(
        "rel_year", F.explode(F.sequence(F.lit(0), F.lit(SHEET_YEARS - 1)))
    )
    measures = {
        measure: get_figure(measure, F.col("rel_year")) for measure in SHEET_MEASURES
    }
    return sheet_years.withColumns(measures).drop("figures")


def build_sheet_series(
    sheets: DataFrame, cells: DataFrame, layout: Layout
) -> DataFrame:
    """Return five yearly rows per practice sheet, including sheets not mapped to a deal."""
    return explode_figures_by_year(_extract_sheet_figures(sheets, cells, layout)).drop(
        "sheet_pos"
    )


def map_sheets_to_deals(portfolio: Portfolio) -> DataFrame:
    """Join practice sheet figures to deals via the crosswalk, with entry counts in ``COPIES``."""
    assigned_entries = portfolio.sheet_map.where(F.col("deal_id").isNotNull())
    sheets = _extract_sheet_figures(portfolio.sheets, portfolio.cells, portfolio.layout)
    return skew_join(tally(assigned_entries, *SHEET_KEY, "deal_id"), sheets, SHEET_KEY)


def _extract_sheet_figures(
    sheets: DataFrame, cells: DataFrame, layout: Layout
) -> DataFrame:
    return with_figures(
        filter_practice_sheets(sheets, layout.overviews), cells, layout.figures
    )


def build_measure_exports(mapped_sheets: DataFrame) -> dict[str, DataFrame]:
    """Build one report per measure, keyed by export name, with one column per year."""
    sheets = expand(mapped_sheets)
    return {
        f"sheet_{measure}": sheets.select(
            *SHEET_KEY,
            "deal_id",
            F.lit(measure).alias("measure"),
            *(
                get_figure(measure, year).alias(f"year_{year}")
                for year in range(SHEET_YEARS)
            ),
        )
        for measure in SHEET_MEASURES
    }


def select_practice_sheets(
    spark: SparkSession, data_dir: str, overviews: int = STANDARD_LAYOUT.overviews
) -> DataFrame:
    """Select each workbook's practice sheets: the visible sheets after the overviews."""
    return filter_practice_sheets(Portfolio.read(spark, data_dir).sheets, overviews)


def extract_sheet_series(
    spark: SparkSession, data_dir: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Extract five years of figures from every practice sheet, without mapping sheets to deals."""
    portfolio = Portfolio.read(spark, data_dir, layout)
    return build_sheet_series(portfolio.sheets, portfolio.cells, portfolio.layout)


def sheet_metrics(
    spark: SparkSession, data_dir: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Extract five years of revenue, actual and expected EBITDA per sheet, with its deal ID.

    Each crosswalk entry produces five rows, even for an empty sheet. Zeros are preserved.
    """
    sheet_years = explode_figures_by_year(
        expand(map_sheets_to_deals(Portfolio.read(spark, data_dir, layout)))
    )
    return sheet_years.select(*SHEET_KEY, "deal_id", "rel_year", *SHEET_MEASURES)


def sheet_metrics_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Export the sheets' revenue, actual and expected EBITDA with one column per year."""
    exports = build_measure_exports(
        materialize(map_sheets_to_deals(Portfolio.read(spark, data_dir, layout)))
    )
    return reduce(DataFrame.union, write_exports(exports, output_dir).values())


def modeled_ebitda(
    spark: SparkSession, data_dir: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """List five years of actual sheet EBITDA for every priced entry of a deal with a sheet."""
    portfolio = Portfolio.read(spark, data_dir, layout)
    entry_counts = (
        priced_deals(portfolio).groupBy("deal_id").agg(F.count("*").alias("n_entries"))
    )
    sheets = skew_join(map_sheets_to_deals(portfolio), entry_counts, ["deal_id"])
    sheet_years = explode_figures_by_year(
        expand(sheets.withColumn(COPIES, F.col(COPIES) * F.col("n_entries")))
    )
    return sheet_years.select(
        "deal_id", "rel_year", F.col("ebitda").alias("modeled_ebitda")
    )


def implied_multiple(
    spark: SparkSession, data_dir: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Divide the price on each practice sheet by each year's expected EBITDA.

    An expected EBITDA of zero is treated as null.
    """
    portfolio = Portfolio.read(spark, data_dir, layout)
    prices = portfolio.cells.where(PRICE_CELL.holds_cell()).select(
        *SHEET_KEY, F.col("num_value").alias("price")
    )
    sheets = _extract_sheet_figures(portfolio.sheets, portfolio.cells, portfolio.layout)
    return explode_figures_by_year(sheets.join(prices, SHEET_KEY, "left")).select(
        *SHEET_KEY,
        "rel_year",
        "price",
        zero_to_null(F.col("expected_ebitda")).alias("expected_ebitda"),
        F.try_divide("price", "expected_ebitda").alias("implied_multiple"),
    )


def flatten_series(
    spark: SparkSession, data_dir: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Flatten each priced deal's sheet EBITDA into one list, ordered by year and then by sheet.

    The list is returned as one row per element. Positions are computed from each sheet's
    offset within its deal, so the list is never built in memory.
    """
    portfolio = Portfolio.read(spark, data_dir, layout)
    priced_deal_ids = priced_deals(portfolio).select("deal_id").distinct()
    sheets = skew_join(
        map_sheets_to_deals(portfolio), priced_deal_ids, ["deal_id"], "left_semi"
    )
    window = SplitWindow(["deal_id"], ["workbook", "sheet_pos", "sheet"])
    with_offsets = window.apply(
        window.cut(sheets),
        n_before=sum_before(F.col(COPIES)),
        n_sheets=group_sum(F.col(COPIES)),
    )
    position = (
        F.col("rel_year") * F.col("n_sheets") + F.col("n_before") + F.col("copy_no")
    )
    return explode_figures_by_year(expand(with_offsets, number_as="copy_no")).select(
        "deal_id",
        position.cast("int").alias("list_pos"),
        "ebitda",
        (F.col("n_sheets") * SHEET_YEARS).cast("int").alias("list_length"),
    )


def scan_cell_range(
    spark: SparkSession, data_dir: str, address: str | None = None
) -> DataFrame:
    """Read a cell range from every practice sheet as a table, using its first row as the header.

    ``address`` is a range such as ``B8:E13`` and defaults to the five-year table.
    """
    portfolio = Portfolio.read(spark, data_dir)
    cell_range = CellRange.of(address) if address else YEAR_TABLE
    return scan_range(
        filter_practice_sheets(portfolio.sheets), portfolio.cells, cell_range
    )
