"""Helpers to build small XLSX files, and a naive reference reader for deliveries."""

import csv
import io
import re
from datetime import date, timedelta
from functools import cache
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile, is_zipfile

import pyarrow.parquet as pq

from afterdeal.sources.layout import DEAL_FIELDS

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

DEAL_HEADERS = [field.header for field in DEAL_FIELDS.values()]
BLOCKS = {
    3: ("REVENUE", "revenue"),
    154: ("GROSS PROFIT", "gross_profit"),
    306: ("EBITDA", "ebitda"),
}


def build_xlsx(
    sheets: dict, states=None, strings="", formats=(0, 14), from_1904=False
) -> bytes:
    """Build an XLSX workbook. Each sheet is raw row XML or a dict keyed by (row, column).

    ``formats`` gives the built-in number format ID or custom format code for each cell style.
    """

    def build_relationships_xml(*targets: tuple) -> str:
        items = (
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    state_attrs = {name: f'state="{value}"' for name, value in (states or {}).items()}
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} {state_attrs.get(name, "")} r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    format_ids = [
        200 + i if isinstance(code, str) else code for i, code in enumerate(formats)
    ]
    formats_xml = "".join(
        f'<numFmt numFmtId="{i}" formatCode={quoteattr(code)}/>'
        for i, code in zip(format_ids, formats)
        if isinstance(code, str)
    )
    styles_xml = "".join(f'<xf numFmtId="{i}"/>' for i in format_ids)
    # Number the worksheet parts in reverse tab order to simulate reordered tabs.
    parts = [f"xl/worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    members = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            *(("worksheet", f"/{part}") for part in parts),
            ("styles", "styles.xml"),
            ("sharedStrings", "../xl/texts.xml"),
        ),
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}><numFmts>{formats_xml}</numFmts>"
        f"<cellXfs>{styles_xml}</cellXfs></styleSheet>",
        "xl/texts.xml": f"<sst {_MAIN_XMLNS}>{strings}</sst>",
    }
    for part, content in zip(parts, sheets.values()):
        rows = content if isinstance(content, str) else _rows_xml(content)
        members[part] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
    return build_zip(members)


def build_zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _column_letters(column: int) -> str:
    return (_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
        ord("A") + column % 26
    )


def _rows_xml(grid: dict) -> str:
    def cell_xml(row: int, column: int, value) -> str:
        tag_start = f'<c r="{_column_letters(column)}{row + 1}"'
        if isinstance(value, str):
            return f'{tag_start} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return f'{tag_start} s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        return f"{tag_start}><v>{value}</v></c>"

    return "".join(
        f"<row>{cell_xml(*coord, value)}</row>" for coord, value in sorted(grid.items())
    )


class PlainDelivery:
    """Reference reader that parses the sample delivery file by file in plain Python."""

    def __init__(self, files: dict[str, bytes]):
        self.files = files
        self.sheets, self.grids = [], {}
        for path, content in files.items():
            if path.endswith(".xlsx") and is_zipfile(io.BytesIO(content)):
                self._read_workbook(path, ZipFile(io.BytesIO(content)))

    @classmethod
    @cache
    def of(cls, data_dir: str) -> "PlainDelivery":
        rows = pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()
        return cls({row["file_path"]: row["file_bytes"] for row in rows})

    def _read_workbook(self, path: str, archive: ZipFile) -> None:
        def find_elements(member: str, tag: str) -> list:
            if member not in archive.namelist():
                return []
            return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

        def get_text(node, tag: str) -> str:
            return "".join(
                t.firstChild.data
                for t in node.getElementsByTagName(tag)
                if t.firstChild
            )

        def read_attr_map(member: str, tag: str, key: str, value: str) -> dict:
            return {
                node.getAttribute(key): node.getAttribute(value)
                for node in find_elements(member, tag)
            }

        targets = read_attr_map(
            "xl/_rels/workbook.xml.rels", "Relationship", "Id", "Target"
        )
        format_codes = read_attr_map(
            "xl/styles.xml", "numFmt", "numFmtId", "formatCode"
        )
        format_ids = [
            s.getAttribute("numFmtId")
            for s in find_elements("xl/styles.xml", "cellXfs")[0].childNodes
        ]
        strings = [
            get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
        ]
        from_1904 = (
            find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
            == "1"
        )
        column_indices = {_column_letters(column): column for column in range(702)}

        def parse_cell(cell):
            cell_type = cell.getAttribute("t")
            raw_value = get_text(cell, "v")
            format_id = format_ids[int(cell.getAttribute("s") or 0)]
            if cell_type in ("s", "str", "inlineStr"):
                return (
                    strings[int(raw_value)]
                    if cell_type == "s"
                    else raw_value + get_text(cell, "t")
                )
            if cell_type == "e":
                return None
            if format_id in ("14", "17") or "yyyy" in format_codes.get(format_id, ""):
                epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 30)
                return epoch + timedelta(float(raw_value))
            return float(raw_value)

        for position, sheet in enumerate(find_elements("xl/workbook.xml", "sheet")):
            name = sheet.getAttribute("name")
            self.sheets.append(
                (path, position, name, sheet.getAttribute("state") or "visible")
            )
            grid = self.grids[path, name] = {}
            for cell in find_elements(
                "xl/" + targets[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
            ):
                if cell.firstChild:
                    letters, row = re.fullmatch(
                        r"(\D+)(\d+)", cell.getAttribute("r")
                    ).groups()
                    grid[int(row) - 1, column_indices[letters]] = parse_cell(cell)

    def cells(self) -> list[tuple]:
        return [
            (
                *sheet_key,
                *coord,
                *(_value_if_instance(dtype, value) for dtype in (float, str, date)),
            )
            for sheet_key, grid in self.grids.items()
            for coord, value in grid.items()
        ]

    def deals(self) -> list[tuple]:
        schema = dict(zip(DEAL_HEADERS, [int, str, date] + [float] * 8))
        rows = self._table("Deal master", range(5, 166), range(2, 23), schema)
        return [row for row in rows if row[5] is not None]

    def names(self) -> list[tuple]:
        rows = self._table(
            "Name map", range(4, 145), range(157), {"REVENUE": str, "Deal ID": int}
        )
        return [row for row in rows if row[2:] != (None, None)]

    def _table(
        self, sheet_name: str, rows: range, columns: range, schema: dict
    ) -> list[tuple]:
        records = []
        for path, grid in self._sheets_called("register.xlsx", sheet_name):
            column_by_header = {
                grid.get((3, column)): column for column in reversed(columns)
            }
            if set(schema) <= set(column_by_header):
                records += [
                    (
                        path,
                        row,
                        *(
                            _value_if_instance(
                                dtype, grid.get((row, column_by_header[h]))
                            )
                            for h, dtype in schema.items()
                        ),
                    )
                    for row in rows
                ]
        return records

    def lines(self) -> list[tuple]:
        """Return (workbook, row, measure, practice, reported date, [(column, month, amount)]) rows."""
        records = []
        for path, grid in self._sheets_called("summaries.xlsx", "Monthly data"):
            if any(
                grid.get((header_row, 1)) != label
                for header_row, (label, _) in BLOCKS.items()
            ):
                continue
            for header_row, (_, measure) in BLOCKS.items():
                for row in range(header_row + 1, header_row + 142):
                    monthly_values = [
                        (
                            column,
                            grid[header_row, column].replace(day=1),
                            grid[row, column],
                        )
                        for column in range(4, 155)
                        if isinstance(grid.get((row, column)), float)
                        and isinstance(grid.get((header_row, column)), date)
                    ]
                    reported_date = (
                        _value_if_instance(date, grid.get((row, 2)))
                        if measure == "revenue"
                        else None
                    )
                    records.append(
                        (
                            path,
                            row,
                            measure,
                            _value_if_instance(str, grid.get((row, 1))),
                            reported_date,
                            monthly_values,
                        )
                    )
        return records

    def crosswalk(self) -> list[tuple]:
        return [
            (
                path.replace("crosswalk.csv", "summaries.xlsx"),
                row["Name"] or None,
                int(float(raw_deal_id)),
            )
            for path, content in self.files.items()
            if path.endswith("/crosswalk.csv")
            for row in csv.DictReader(
                io.StringIO(content.decode("utf-8-sig"), newline="")
            )
            if re.fullmatch(r"\d+(\.0+)?", raw_deal_id := row.get("Deal ID") or "")
        ]

    def _sheets_called(self, file_name: str, sheet_name: str) -> list[tuple]:
        grids = self.grids.items()
        return [
            (path, grid)
            for (path, name), grid in grids
            if path.endswith(f"/{file_name}") and name == sheet_name
        ]


def _value_if_instance(dtype: type, value):
    if dtype is int:
        return int(value) if isinstance(value, float) and value.is_integer() else None
    return value if isinstance(value, dtype) else None
