"""Extract tables from the cells of many spreadsheets at once.

Cells are filtered by position during the scan, so every group is bounded by the size of the
cell range, regardless of the size of the sheet or workbook.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdeal.functions.text import to_exact_long

SHEET_KEY = ["workbook", "sheet"]


def column_index(letters: str) -> int:
    """Convert spreadsheet column letters to a 0-based index: A is 0 and AA is 26."""
    return reduce(lambda acc, letter: acc * 26 + int(letter, 36) - 9, letters, 0) - 1


@dataclass(frozen=True)
class CellRange:
    """A rectangular cell range with 0-based row and column indices."""

    rows: range
    cols: range

    @classmethod
    def of(cls, address: str) -> "CellRange":
        """Parse an A1-style address, such as the range ``B8:E13`` or the single cell ``F5``."""
        match = re.fullmatch(r"([A-Z]+)(\d+)(?::([A-Z]+)(\d+))?", address)
        if not match:
            raise ValueError(f"{address!r} is no cell range.")
        left, top, right, bottom = match.groups()
        return cls(
            range(int(top) - 1, int(bottom or top)),
            range(column_index(left), column_index(right or left) + 1),
        )

    def holds_cell(self) -> Column:
        """Return a predicate matching the rows of the cells table that fall in this range."""
        in_rows = F.col("row_idx").between(self.rows[0], self.rows[-1])
        return in_rows & F.col("col_idx").between(self.cols[0], self.cols[-1])


@dataclass(frozen=True)
class Field:
    """A column definition: the exact header to match and the expected cell type."""

    header: str
    kind: Literal["id", "number", "text", "date"] = "number"


@dataclass(frozen=True)
class SheetTable:
    """The layout of a table on a named sheet. Columns may appear in any order."""

    sheet: str
    headers: CellRange
    body: CellRange
    fields: Mapping[str, Field]


def scan_range(
    sheets_df: DataFrame, cells_df: DataFrame, cell_range: CellRange
) -> DataFrame:
    """Read ``cell_range`` from each sheet in ``sheets_df``, using its first row as the header.

    Returns one row per sheet, ``row_no`` and column, including blank cells. A column
    without a header is named ``Unnamed: <col_idx>``, and duplicate headers get the
    suffixes ``.1``, ``.2`` and so on.
    """
    top, left = cell_range.rows[0], cell_range.cols[0]

    def to_flat_index(row: Column | int, col: Column) -> Column:
        return col + row * cell_range.cols.stop

    def get_header(col: Column) -> Column:
        header_text = F.try_element_at("grid", to_flat_index(top, col))["text_value"]
        return F.coalesce(header_text, F.concat(F.lit("Unnamed: "), col.cast("string")))

    def deduplicate_header(name: Column, i: Column) -> Column:
        n_duplicates = F.array_size(
            F.filter(F.slice("titles", 1, i), lambda other: other == name)
        )
        header = F.concat_ws(
            ".", name, F.when(n_duplicates > 0, n_duplicates.cast("string"))
        )
        return F.struct((i + left).alias("col_idx"), header.alias("header"))

    content = F.struct("num_value", "text_value", "date_value")
    entry = F.struct(to_flat_index(F.col("row_idx"), F.col("col_idx")), content)
    grids_df = (
        cells_df.where(cell_range.holds_cell())
        .groupBy(SHEET_KEY)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("grid"))
    )
    cell = F.try_element_at(
        "grid", to_flat_index(F.col("row_no") + top + 1, F.col("col_idx"))
    )
    return (
        sheets_df.join(grids_df, SHEET_KEY, "left")
        .withColumn(
            "titles",
            F.transform(
                F.sequence(F.lit(left), F.lit(cell_range.cols[-1])), get_header
            ),
        )
        .select(*SHEET_KEY, "grid", F.inline(F.transform("titles", deduplicate_header)))
        .withColumn(
            "row_no", F.explode(F.sequence(F.lit(0), F.lit(len(cell_range.rows) - 2)))
        )
        .withColumn("cell", cell)
        .select(*SHEET_KEY, "row_no", "col_idx", "header", "cell.*")
    )


def locate_headers(cells_df: DataFrame, table: SheetTable) -> DataFrame:
    """Return the leftmost column index of each ``table`` header per workbook, or null if absent."""
    headers_df = cells_df.where(
        (F.col("sheet") == table.sheet) & table.headers.holds_cell()
    )
    return headers_df.groupBy("workbook").agg(
        *(
            F.min(F.when(F.col("text_value") == field.header, F.col("col_idx"))).alias(
                name
            )
            for name, field in table.fields.items()
        )
    )


def read_sheet_table(cells_df: DataFrame, table: SheetTable) -> DataFrame:
    """Return one typed row per workbook and ``row_idx``, skipping workbooks missing any header."""
    col_indices_df = locate_headers(cells_df, table).dropna()
    body_df = cells_df.where((F.col("sheet") == table.sheet) & table.body.holds_cell())
    agg_exprs = (
        F.max(F.when(F.col("col_idx") == F.col(name), _typed_value(field))).alias(name)
        for name, field in table.fields.items()
    )
    return (
        body_df.join(col_indices_df, "workbook")
        .groupBy("workbook", "row_idx")
        .agg(*agg_exprs)
    )


def _typed_value(field: Field) -> Column:
    """Return the cell value if it has the type ``field`` expects, otherwise null."""
    if field.kind == "id":
        return to_exact_long(F.col("num_value"))
    return F.col(
        {"number": "num_value", "text": "text_value", "date": "date_value"}[field.kind]
    )
