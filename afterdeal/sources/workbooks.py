"""Validate delivered workbooks and extract their tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterdeal.functions.text import file_name
from afterdeal.operators.grids import SHEET_KEY, SheetTable, read_sheet_table
from afterdeal.operators.skew import broadcast_if_small
from afterdeal.operators.year_blocks import aggregate_by_month
from afterdeal.sources.files import FileSet
from afterdeal.sources.layout import (
    FIRST_MONTH_COLUMN,
    PRACTICE_COLUMN,
    REPORTED_DATE_COLUMN,
    STANDARD_LAYOUT,
    Layout,
    Requirement,
)
from afterdeal.sources.sinks import write_table
from afterdeal.sources.xlsx import (
    Selection,
    extract_cells,
    parse_workbooks,
    extract_sheets,
)

ALL_CELLS = (Selection(),)

_LINE_COLUMNS = ["workbook", "row_idx", "measure", "practice", "reported_date"]


class Workbooks:
    """All sheets and the selected cells of a set of workbooks, parsed once into a Parquet table.

    A corrupt sheet yields no cells. Corruption in unselected sheets is not detected.
    """

    def __init__(
        self,
        files_df: DataFrame,
        selections: Sequence[Selection] = ALL_CELLS,
        layout: Layout = STANDARD_LAYOUT,
    ):
        """``files_df`` holds the ``file_path`` and ``file_bytes`` of each workbook."""
        self._layout = layout
        self._parts = valid_df = write_table(
            parse_workbooks(files_df, selections), None, "parts"
        )
        corrupt_df = self._parts.where(
            "fault IS NOT NULL AND sheet IS NOT NULL"
        ).select(SHEET_KEY)
        if corrupt_df.count():
            valid_df = valid_df.join(
                broadcast_if_small(corrupt_df), SHEET_KEY, "left_anti"
            )
        self.sheets = extract_sheets(self._parts)
        self.cells = extract_cells(valid_df)

    @classmethod
    def for_requirement(
        cls, files: FileSet, requirement: Requirement, layout: Layout
    ) -> "Workbooks":
        """Parse only the required sheet from the files that ``requirement`` applies to."""
        selection = Selection(requirement.file, requirement.sheet, requirement.areas)
        return cls(
            files.read(file_name("file_path") == requirement.file), [selection], layout
        )

    def paths(self) -> DataFrame:
        """Return every distinct ``workbook`` path, including unreadable workbooks."""
        return self._parts.select("workbook").distinct()

    def unreadable(self, sheet_filter: Column | bool = True) -> DataFrame:
        """Return the file_path, status and detail of each unreadable file.

        A file is unreadable if it is corrupt or has a corrupt sheet matching ``sheet_filter``.
        """
        corrupt_df = self._parts.where(
            F.isnotnull("fault") & (F.isnull("sheet") | sheet_filter)
        )
        return corrupt_df.groupBy(F.col("workbook").alias("file_path")).agg(
            F.lit("unreadable").alias("status"), F.min("fault").alias("detail")
        )

    def faults(self, requirements: Sequence[Requirement]) -> DataFrame:
        """Return the files that are unreadable or missing a required sheet or header.

        Only a register's required sheets are read, so corruption in its other sheets is ignored.
        """
        sheet = F.col("sheet")
        has_file_name = file_name("workbook").isin
        sheet_checks = {
            f"sheet '{r.sheet}'": (r.file, sheet == r.sheet) for r in requirements
        }
        header_checks = {
            f"header '{text}' on '{r.sheet}'": (
                r.file,
                (sheet == r.sheet) & _is_label(r, text),
            )
            for r in requirements
            for text in r.labels
        }

        def match_items(df: DataFrame, checks: dict) -> DataFrame:
            item = F.coalesce(
                *(F.when(condition, name) for name, (_, condition) in checks.items())
            )
            return df.select("workbook", item.alias("item"))

        def get_missing_items(checks: dict) -> Column:
            required = (
                F.when(has_file_name(file), name) for name, (file, _) in checks.items()
            )
            return F.array_except(F.array_compact(F.array(*required)), "found")

        on_required_sheet = sheet.isin([r.sheet for r in requirements])
        text_cells_df = self.cells.where(on_required_sheet & F.isnotnull("text_value"))
        status = F.when(
            F.size(get_missing_items(sheet_checks)) > 0, "missing_sheet"
        ).otherwise("missing_header")
        incomplete_df = (
            match_items(self.sheets, sheet_checks)
            .union(match_items(text_cells_df, header_checks).dropna())
            .groupBy("workbook")
            .agg(F.collect_set("item").alias("found"))
            .withColumn("lacking", get_missing_items(sheet_checks | header_checks))
            .where(F.size("lacking") > 0)
            .select(
                "workbook",
                status,
                F.concat(F.lit("lacks "), F.array_join("lacking", ", ")),
            )
        )
        unreadable_df = self.unreadable(
            on_required_sheet | ~has_file_name(self._layout.register_file)
        )
        join_condition = F.col("workbook") == F.col("file_path")
        return unreadable_df.union(
            incomplete_df.join(unreadable_df, join_condition, "left_anti")
        )

    def deal_master(self) -> DataFrame:
        """Return all register deals with a total consideration, with their workbook and row_idx."""
        return self._register_table(self._layout.deal_table).dropna(
            subset="total_consideration"
        )

    def name_map(self) -> DataFrame:
        """Return the name map entries that have a practice or an ID, across all registers."""
        table = self._layout.name_table
        return self._register_table(table).dropna(how="all", subset=list(table.fields))

    def monthly_figures(self) -> DataFrame:
        """Return one row per numeric cell in the month columns of the monthly blocks."""
        figures_df = self._block_lines().select(*_LINE_COLUMNS, F.inline("figures"))
        cell_key = ["workbook", "row_idx", "col_idx"]
        return figures_df.select(
            *cell_key, *(name for name in figures_df.columns if name not in cell_key)
        )

    def monthly_lines(self) -> DataFrame:
        """Return each block row that has a practice or an amount, packing amounts into ``years``."""
        amounts = aggregate_by_month(
            "sum(amount) FILTER (WHERE month(month_start) = {month} + 1)"
        )
        year_block = F.when(F.col("year").isNotNull(), F.struct("year", "amounts"))
        return (
            self._block_lines()
            .select(*_LINE_COLUMNS, F.inline_outer("figures"))
            .dropna(how="all", subset=["practice", "amount"])
            .groupBy(*_LINE_COLUMNS, F.year("month_start").alias("year"))
            .agg(amounts.alias("amounts"))
            .groupBy(_LINE_COLUMNS)
            .agg(F.sort_array(F.collect_list(year_block)).alias("years"))
        )

    def _register_table(self, table: SheetTable) -> DataFrame:
        is_register = file_name("workbook") == self._layout.register_file
        return read_sheet_table(self.cells.where(is_register), table)

    def _block_column(self, offset: int) -> Column:
        """Return the column index at ``offset`` from the practice name column of a row's block."""
        blocks = self._layout.blocks.items()
        return F.coalesce(
            *(F.when(F.col("measure") == m, a.cols[0] + offset) for m, a in blocks)
        )

    def _block_rows(self) -> DataFrame:
        """Aggregate monthly block cells into rows with ``practice``, ``dates`` and ``numbers``."""
        requirement = self._layout.monthly_data
        blocks = self._layout.blocks
        cells_df = self.cells.where(
            (file_name("workbook") == requirement.file)
            & (F.col("sheet") == requirement.sheet)
        )
        measure = F.coalesce(
            *(F.when(area.holds_cell(), name) for name, area in blocks.items())
        )
        label = F.coalesce(
            *(F.when(_is_label(requirement, text), text) for text in requirement.labels)
        )
        is_practice_column = F.col("col_idx") == self._block_column(PRACTICE_COLUMN)
        practice = F.when(is_practice_column, F.col("text_value"))

        def collect_non_null(column: str) -> Column:
            return F.collect_list(
                F.when(F.isnotnull(column), F.struct("col_idx", column))
            )

        return (
            cells_df.withColumn("measure", measure)
            .where(F.col("measure").isNotNull())
            .groupBy("row_idx", "workbook", "measure")
            .agg(
                F.max(practice).alias("practice"),
                F.count(label).alias("n_labels"),
                F.map_from_entries(collect_non_null("date_value")).alias("dates"),
                collect_non_null("num_value").alias("numbers"),
            )
        )

    def _block_lines(self) -> DataFrame:
        """Return each block's data rows, with the values of the month columns in ``figures``."""

        def get_header_month(col_idx: Column) -> Column:
            month = F.trunc(F.try_element_at("dates", col_idx), "month")
            return F.when(col_idx >= self._block_column(FIRST_MONTH_COLUMN), month)

        def build_figure(cell: Column) -> Column:
            return F.struct(
                cell["col_idx"].alias("col_idx"),
                F.get("months", cell["col_idx"]).alias("month_start"),
                cell["num_value"].alias("amount"),
            )

        is_header = F.col("n_labels") > 0
        width = max(area.cols.stop for area in self._layout.blocks.values())
        months = F.when(
            is_header, F.transform(F.sequence(F.lit(0), F.lit(width)), get_header_month)
        )
        reported_date = F.try_element_at(
            "dates", self._block_column(REPORTED_DATE_COLUMN)
        )
        figures = F.filter(
            F.transform("numbers", build_figure), lambda f: f["month_start"].isNotNull()
        )
        # The layout limits these window partitions to a few hundred rows per workbook.
        return (
            self._block_rows()
            .withColumn(
                "n_headers", F.sum("n_labels").over(Window.partitionBy("workbook"))
            )
            .where(F.col("n_headers") == len(self._layout.blocks))
            .withColumn(
                "months", F.max(months).over(Window.partitionBy("workbook", "measure"))
            )
            .where(~is_header)
            .withColumn(
                "reported_date", F.when(F.col("measure") == "revenue", reported_date)
            )
            .select(*_LINE_COLUMNS, figures.alias("figures"))
        )


def _is_label(requirement: Requirement, text: str) -> Column:
    return requirement.labels[text].holds_cell() & (F.col("text_value") == text)
