"""Read XLSX workbooks into DataFrames of sheets and typed cells.

A workbook is a zip archive and is not splittable, so parsing is parallelized by file. Python
only unzips the sheets that a job needs and streams their raw values from the XML. Spark
expressions then convert those values to dates, numbers or text.
"""

import io
import posixpath
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, reduce
from itertools import islice
from operator import or_
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from afterdeal.operators.grids import CellRange, column_index

# IDs of the built-in date number formats.
DATE_FORMAT_IDS = (14, 15, 16, 17, 22)
# Matches literals in a format code: quoted text, bracketed settings and escaped characters.
_FORMAT_LITERALS = r'"[^"]*"|\[[^\]]*\]|[\\_*].'

_CELL_TYPE = pa.struct(
    {
        "row_idx": pa.int32(),
        "col_idx": pa.int32(),
        "kind": pa.string(),
        "style": pa.int32(),
        "stored": pa.string(),
    }
)
_PART_SCHEMA = pa.schema(
    {
        "workbook": pa.string(),
        "fault": pa.string(),
        "sheet_pos": pa.int32(),
        "sheet": pa.string(),
        "sheet_state": pa.string(),
        "from_1904": pa.bool_(),
        "formats": pa.list_(pa.struct({"id": pa.int32(), "code": pa.string()})),
        "part_no": pa.int32(),
        "cells": pa.list_(_CELL_TYPE),
    }
)
_CELLS_PER_PART = 20_000

# The maximum sheet dimensions that XLSX allows.
_WHOLE_SHEET = CellRange.of("A1:XFD1048576")

# Exceptions raised when unzipping and parsing corrupt, encrypted or non-XLSX files.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    OverflowError,
    RuntimeError,
)


@dataclass(frozen=True)
class Selection:
    """Cell ranges (``areas``) to read, by ``file`` and ``sheet`` name. None matches any name."""

    file: str | None = None
    sheet: str | None = None
    areas: tuple[CellRange, ...] = (_WHOLE_SHEET,)

    def applies_to(self, path: str, sheet: str) -> bool:
        return self.file in (None, posixpath.basename(path)) and self.sheet in (
            None,
            sheet,
        )


def parse_workbooks(files_df: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """Parse files into *parts*: part 0 holds a sheet's metadata, later parts hold chunks of cells.

    A task keeps one part and one workbook's shared strings in memory at a time. A corrupt file
    yields a single row with ``fault`` set. A corrupt sheet ends with such a row, which
    invalidates its cells.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                parts = _parts(path, content.as_py(), selections)
                yield from _batch_parts(
                    _capture_parse_errors(
                        parts, "no readable XLSX workbook", workbook=path
                    )
                )

    return files_df.mapInArrow(parse_batches, from_arrow_schema(_PART_SCHEMA))


def extract_sheets(parts_df: DataFrame) -> DataFrame:
    """Return one row per sheet with its tab position, including hidden and empty sheets."""
    metadata_df = parts_df.where(F.col("part_no") == 0)
    return metadata_df.select("workbook", "sheet_pos", "sheet", "sheet_state")


def extract_cells(parts_df: DataFrame) -> DataFrame:
    """Return one row per populated cell. Booleans become 1 or 0; error cells have null values."""
    cell_type = F.col("kind")
    raw_value = F.col("stored")
    num_value = F.when(cell_type.isin("n", "b"), raw_value.try_cast("double"))
    date_value = F.when(
        (cell_type == "n") & F.get("shows_date", "style"), _serial_to_date(num_value)
    ).when(cell_type == "d", raw_value.try_cast("date"))
    is_plain_number = F.isnull("date_value") & (F.abs(num_value) < float("inf"))
    return (
        parts_df.withColumn("shows_date", F.transform("formats", _is_date_format))
        .select("workbook", "sheet", "from_1904", "shows_date", F.inline("cells"))
        .withColumn("date_value", date_value)
        .select(
            "workbook",
            "sheet",
            "row_idx",
            "col_idx",
            F.when(is_plain_number, num_value).alias("num_value"),
            F.when(cell_type.isin("s", "str", "inlineStr"), raw_value).alias(
                "text_value"
            ),
            "date_value",
        )
    )


def _is_date_format(number_format: Column) -> Column:
    is_custom_date = F.regexp_replace(
        number_format["code"], _FORMAT_LITERALS, ""
    ).rlike("(?i)[dmy]")
    return F.coalesce(is_custom_date, number_format["id"].isin(*DATE_FORMAT_IDS))


def _serial_to_date(serial: Column) -> Column:
    """Convert an Excel serial number to a date, or null outside the years 1 to 9999."""

    def to_epoch_days(year: int, month: int, day: int) -> int:
        return (date(year, month, day) - date(1970, 1, 1)).days

    # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch_offset = (
        F.when(F.col("from_1904"), to_epoch_days(1904, 1, 1))
        .when((serial >= 1) & (serial < 60), to_epoch_days(1899, 12, 31))
        .otherwise(to_epoch_days(1899, 12, 30))
    )
    epoch_days = F.floor(serial).cast("double") + epoch_offset
    is_in_range = epoch_days.between(
        to_epoch_days(1, 1, 1), to_epoch_days(9999, 12, 31)
    )
    return F.when(is_in_range, F.date_from_unix_date(epoch_days.try_cast("int")))


def _capture_parse_errors(
    parts: Iterator[dict], error_prefix: str, **place: str
) -> Iterator[dict]:
    try:
        yield from parts
    except _CORRUPT_FILE_ERRORS as error:
        yield {**place, "fault": f"{error_prefix}: {error!r}"}


def _batch_parts(parts: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Combine small parts into Arrow batches, flushing at about the size of one full part."""
    buffer, buffer_size = [], 0
    for part in parts:
        buffer.append(part)
        buffer_size += 1 + len(part.get("cells", ())) + len(part.get("formats", ()))
        if buffer_size >= _CELLS_PER_PART:
            yield pa.RecordBatch.from_pylist(buffer, _PART_SCHEMA)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _PART_SCHEMA)


def _parts(
    path: str, content: bytes, selections: Sequence[Selection]
) -> Iterator[dict]:
    archive = ZipFile(io.BytesIO(content))

    def read_xml(member: str | None) -> ElementTree.Element:
        return ElementTree.fromstring(archive.read(member) if member else "<absent/>")

    def read_relationships(member: str) -> dict[str, str]:
        """Return the archive paths that ``member`` references, by relationship ID and by type."""
        folder, name = posixpath.split(member)
        return {
            key: posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/")
            for rel in read_xml(posixpath.join(folder, "_rels", f"{name}.rels"))
            for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
        }

    workbook_member = read_relationships("")["officeDocument"]
    workbook = read_xml(workbook_member)
    rels = read_relationships(workbook_member)
    strings_xml, styles_xml = (
        read_xml(selections and rels.get(rel_type))
        for rel_type in ("sharedStrings", "styles")
    )
    shared_strings = [_parse_rich_text(item) for item in strings_xml.iterfind("{*}si")]
    strings_xml.clear()
    format_codes = {
        f.get("numFmtId"): f.get("formatCode")
        for f in styles_xml.iterfind("{*}numFmts/*")
    }
    format_ids = [
        style.get("numFmtId", "0") for style in styles_xml.iterfind("{*}cellXfs/*")
    ]
    date_systems = {
        settings.get("date1904") for settings in workbook.iterfind("{*}workbookPr")
    }
    format_metadata = {
        "from_1904": not date_systems.isdisjoint({"1", "true"}),
        "formats": [
            (int(format_id), format_codes.get(format_id)) for format_id in format_ids
        ],
    }

    def read_cell_chunks(
        tab: ElementTree.Element, areas: list[CellRange], sheet_key: dict
    ) -> Iterator[dict]:
        (rel_id,) = (value for name, value in tab.items() if name.endswith("}id"))
        cells = _filter_and_deduplicate_cells(
            areas, _parse_sheet_cells(archive.open(rels[rel_id]), shared_strings)
        )
        for part_no, chunk in enumerate(
            iter(lambda: list(islice(cells, _CELLS_PER_PART)), []), 1
        ):
            yield {**sheet_key, **format_metadata, "part_no": part_no, "cells": chunk}

    tabs = workbook.findall("{*}sheets/{*}sheet")
    if not tabs or len({tab.attrib["name"] for tab in tabs}) < len(tabs):
        raise ValueError("it has no sheets, or several of one name")
    for position, tab in enumerate(tabs):
        sheet_key, state = {"workbook": path, "sheet": tab.get("name")}, tab.get(
            "state", "visible"
        )
        yield {**sheet_key, "sheet_pos": position, "sheet_state": state, "part_no": 0}
        if sheet_selections := [
            s for s in selections if s.applies_to(path, sheet_key["sheet"])
        ]:
            areas = [area for selection in sheet_selections for area in selection.areas]
            error_prefix = f"sheet '{sheet_key['sheet']}' is damaged"
            yield from _capture_parse_errors(
                read_cell_chunks(tab, areas, sheet_key), error_prefix, **sheet_key
            )


def _filter_and_deduplicate_cells(
    areas: list[CellRange], cells: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the cells within ``areas``, keeping the first occurrence of each address."""
    area_masks = [
        (area.rows, (1 << area.cols.stop) - (1 << area.cols.start)) for area in areas
    ]
    seen_masks = defaultdict(int)
    last_row = None
    selected_mask = 0
    for cell in cells:
        row, column = cell[:2]
        if row != last_row:
            last_row = row
            selected_mask = reduce(
                or_, (mask for rows, mask in area_masks if row in rows), 0
            )
        if (
            column in _WHOLE_SHEET.cols
            and (bit := 1 << column) & ~seen_masks[row] & selected_mask
        ):
            seen_masks[row] |= bit
            yield cell


def _parse_sheet_cells(
    sheet_xml: io.BufferedIOBase, shared_strings: list[str]
) -> Iterator[tuple]:
    """Yield populated cells. A row or cell without an address follows the previous one."""
    row_idx = -1
    cached_column_index = cache(column_index)
    for _, row in ElementTree.iterparse(sheet_xml):
        if not row.tag.endswith("}row"):
            continue
        namespace = row.tag.removesuffix("row")
        row_idx = int(row.get("r", row_idx + 2)) - 1
        col_idx = -1
        for cell in row.findall(f"{namespace}c"):
            col_idx += 1
            if address := cell.get("r"):
                letters = address.rstrip("0123456789")
                row_idx = int(address[len(letters) :]) - 1
                col_idx = cached_column_index(letters)
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(f"{namespace}v")
            if (
                cell_type == "inlineStr"
                and (inline := cell.find(f"{namespace}is")) is not None
            ):
                raw_value = _parse_rich_text(inline)
            elif cell_type == "str" and raw_value is not None:
                raw_value = _unescape(raw_value)
            elif not raw_value:
                continue
            elif cell_type == "s":
                raw_value = shared_strings[int(raw_value)]
            yield row_idx, col_idx, cell_type, int(cell.get("s", 0)), raw_value
        row.clear()


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic guides."""
    text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return "".join(_unescape(node.text or "") for node in text_nodes)


def _unescape(text: str) -> str:
    """Decode escapes like ``_x000D_``, which XLSX uses for UTF-16 code units XML cannot store."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
