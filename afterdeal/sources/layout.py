"""Layout of the delivered files: file and sheet names, cell ranges and headers."""

from collections.abc import Mapping
from dataclasses import dataclass

from afterdeal.operators.grids import CellRange, Field, SheetTable


@dataclass(frozen=True)
class Requirement:
    """A sheet required in files of a given name, with its label positions and ranges to read."""

    file: str
    sheet: str
    labels: Mapping[str, CellRange]
    areas: tuple[CellRange, ...]

    @classmethod
    def for_table(cls, file: str, table: SheetTable) -> "Requirement":
        labels = {field.header: table.headers for field in table.fields.values()}
        return cls(file, table.sheet, labels, (table.headers, table.body))


# Column-to-header mappings for the two register tables.
DEAL_FIELDS = {
    "deal_id": Field("Acquisition #", "id"),
    "deal_name": Field("Practices in deal", "text"),
    "deal_date": Field("Deal date", "date"),
    "total_consideration": Field("Total consideration"),
    "multiple_paid": Field("Multiple paid"),
    "chairs": Field("# chairs / surgeries"),
    "revenue_split": Field("Revenue split at acq."),
    "multiple_5y": Field("5Y multiple"),
    "sites": Field("Sites in deal"),
    "earn_out_period": Field("Earn out period"),
    "deferred_payment": Field("Deferred payment"),
}
NAME_FIELDS = {"practice": Field("REVENUE", "text"), "deal_id": Field("Deal ID", "id")}

# The header row of a monthly block has the block label above the practice names and the months
# above the amounts. Column offsets are relative to the practice name column.
BLOCK_LABELS = {
    "revenue": "REVENUE",
    "gross_profit": "GROSS PROFIT",
    "ebitda": "EBITDA",
}
PRACTICE_COLUMN = 0
REPORTED_DATE_COLUMN = 1
FIRST_MONTH_COLUMN = 3

# A practice sheet has a table covering the five years after the deal, with one numeric column
# for each of these measures.
YEAR_TABLE = CellRange.of("B8:E13")
YEAR_FIGURES = CellRange.of("C9:E13")
SHEET_MEASURES = ("revenue", "ebitda", "expected_ebitda")
SHEET_YEARS = len(YEAR_FIGURES.rows)
FIRST_YEAR_LABEL = "Year 1"
PRICE_CELL = CellRange.of("F5")

# Required crosswalk CSV headers.
CROSSWALK_SHEET_HEADER = "Name"
CROSSWALK_ID_HEADER = "Deal ID"


@dataclass(frozen=True)
class Layout:
    """The three files in a delivered folder, and the sheets and ranges to read from them.

    The row between the deal master's header and its data rows is a sample entry, not a deal.
    Practice sheets are the visible sheets after the first ``overviews`` visible sheets.
    """

    register_file: str = "register.xlsx"
    summaries_file: str = "summaries.xlsx"
    crosswalk_file: str = "crosswalk.csv"
    deal_sheet: str = "Deal master"
    deal_headers: str = "C4:W4"
    deal_rows: str = "C6:W166"
    name_sheet: str = "Name map"
    name_headers: str = "A4:FA4"
    name_rows: str = "A5:FA145"
    monthly_sheet: str = "Monthly data"
    revenue_block: str = "B4:EY145"
    gross_profit_block: str = "B155:EY296"
    ebitda_block: str = "B307:EY448"
    overviews: int = 12
    year_figures: str = "C9:E13"

    def __post_init__(self):
        if (len(self.figures.rows), len(self.figures.cols)) != (
            SHEET_YEARS,
            len(SHEET_MEASURES),
        ):
            raise ValueError("year_figures must span five rows and three columns.")

    @property
    def file_names(self) -> list[str]:
        return [self.register_file, self.summaries_file, self.crosswalk_file]

    @property
    def deal_table(self) -> SheetTable:
        headers = CellRange.of(self.deal_headers)
        body = CellRange.of(self.deal_rows)
        return SheetTable(self.deal_sheet, headers, body, DEAL_FIELDS)

    @property
    def name_table(self) -> SheetTable:
        headers = CellRange.of(self.name_headers)
        body = CellRange.of(self.name_rows)
        return SheetTable(self.name_sheet, headers, body, NAME_FIELDS)

    @property
    def blocks(self) -> dict[str, CellRange]:
        """The cell range of each measure on the monthly sheet."""
        addresses = (self.revenue_block, self.gross_profit_block, self.ebitda_block)
        return dict(zip(BLOCK_LABELS, map(CellRange.of, addresses)))

    @property
    def figures(self) -> CellRange:
        return CellRange.of(self.year_figures)

    @property
    def deal_master(self) -> Requirement:
        return Requirement.for_table(self.register_file, self.deal_table)

    @property
    def name_map(self) -> Requirement:
        return Requirement.for_table(self.register_file, self.name_table)

    @property
    def monthly_data(self) -> Requirement:
        labels = {
            BLOCK_LABELS[measure]: CellRange(area.rows[:1], area.cols[:1])
            for measure, area in self.blocks.items()
        }
        areas = tuple(self.blocks.values())
        return Requirement(self.summaries_file, self.monthly_sheet, labels, areas)

    @property
    def requirements(self) -> list[Requirement]:
        return [self.deal_master, self.name_map, self.monthly_data]


STANDARD_LAYOUT = Layout()
