"""Tests for workbook and crosswalk ingestion. All corrupt files are synthetic."""

import io
from collections import Counter
from datetime import date
from zipfile import ZipFile

import pytest
from pyspark.sql import functions as F

from afterdeal.operators.grids import CellRange
from afterdeal.plans import intake
from afterdeal.sources.files import FileSet
from afterdeal.sources.layout import Layout
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.workbooks import Workbooks
from afterdeal.sources.xlsx import Selection, parse_workbooks
from tests.deliveries import BLOCKS, DEAL_HEADERS, PlainDelivery, build_xlsx, build_zip
from tests.portfolios import write_portfolio
from tests.support import collect_sorted_rows

MASTER_HEADERS = {(3, 2 + i): header for i, header in enumerate(DEAL_HEADERS)}
NAME_HEADERS = {(3, 0): "Deal ID", (3, 156): "REVENUE"}
BLOCK_LABELS = {(top, 1): label for top, (label, _) in BLOCKS.items()}
CORRUPT_SHEET = '<row><c t="s"><v>5</v></c></row>'


def parse(spark, *contents: bytes) -> Workbooks:
    files = [(f"book{i}", content) for i, content in enumerate(contents)]
    return Workbooks(
        spark.createDataFrame(files, "file_path string, file_bytes binary")
    )


def values(workbooks: Workbooks) -> list[tuple]:
    """Return each cell's (number, text, date), sorted by file, sheet, row and column."""
    return [row[4:] for row in collect_sorted_rows(workbooks.cells)]


def run(job, spark, tmp_path, files: dict):
    data_dir = write_portfolio(tmp_path / "data", source_files=files.items())
    return collect_sorted_rows(job(spark, data_dir, str(tmp_path / "out")))


def read_output_rows(spark, tmp_path, table: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / f"{table}.parquet")).select(*columns)
    )


def test_cell_range_parses_a1_notation():
    assert CellRange.of("C9") == CellRange(range(8, 9), range(2, 3))
    assert CellRange.of("Z1:FA3") == CellRange(range(3), range(25, 157))
    with pytest.raises(ValueError):
        CellRange.of("9C")


def test_parses_all_cell_types(spark):
    shared_strings = (
        '<si><t xml:space="preserve"> 12 </t></si>'
        "<si><r><t>R&amp;</t></r><r><rPr><b/></rPr><t>D</t></r><rPh><t>guide</t></rPh></si>"
        "<si><t>a_x000D_b_x005F_x0041__xD83E__xDDB7_</t></si><si><t/></si>"
    )
    cells_xml = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c><c t="s"><v>3</v></c>'
        '<c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c>'
        '<c t="str" s="1"><f>A1</f><v>42</v></c><c><f>1+1</f><v>2.5E0</v></c>'
        '<c t="b" s="1"><v>1</v></c><c t="e"><v>#DIV/0!</v></c>'
        '<c t="d"><v>2020-02-29T10:00:00</v></c><c s="1"/><c><f>A1</f></c><c><v/></c>'
    )
    expected_texts = [" 12 ", "R&D", "a\rb_x0041_\N{TOOTH}", "", "inline", "42"]
    assert values(
        parse(
            spark, build_xlsx({"S": f"<row>{cells_xml}</row>"}, strings=shared_strings)
        )
    ) == [
        *((None, text, None) for text in expected_texts),
        (2.5, None, None),
        (1.0, None, None),
        (None, None, None),
        (None, None, date(2020, 2, 29)),
    ]


def test_missing_cell_address_is_inferred_from_previous_cell(spark):
    rows_xml = '<row r="9"><c r="AA9"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    cells = parse(spark, build_xlsx({"S": rows_xml})).cells.select(
        "row_idx", "col_idx", "num_value"
    )
    assert collect_sorted_rows(cells) == [(8, 26, 1.0), (8, 27, 2.0), (9, 0, 3.0)]


def test_dates_are_detected_from_number_format(spark):
    date_formats = [14, 17, 22, "dd\\ mmm", "YYYY", '[$-409]d"th"']
    non_date_formats = [
        0,
        18,
        "General",
        '0.0" years"',
        "#,##0;[Red]\\-0",
        "0\\m",
        "0_m",
    ]
    cells_xml = "".join(
        f'<c s="{i}"><v>43831.9</v></c>'
        for i in range(len(date_formats + non_date_formats))
    )
    workbook = build_xlsx(
        {"S": f"<row>{cells_xml}</row>"}, formats=date_formats + non_date_formats
    )
    expected = [(None, None, date(2020, 1, 1))] * len(date_formats)
    expected += [(43831.9, None, None)] * len(non_date_formats)
    assert values(parse(spark, workbook)) == expected


def test_supports_1900_and_1904_date_systems(spark):
    row_xml = (
        "<row>"
        + "".join(f'<c s="1"><v>{n}</v></c>' for n in (1, 59, 61, 1e30))
        + "</row>"
    )
    actual = values(
        parse(
            spark,
            build_xlsx({"S": row_xml}),
            build_xlsx({"S": row_xml}, from_1904=True),
        )
    )
    assert [date_value or num_value for num_value, _, date_value in actual] == [
        *(date(1900, 1, 1), date(1900, 2, 28), date(1900, 3, 1), 1e30),
        *(date(1904, 1, 2), date(1904, 2, 29), date(1904, 3, 2), 1e30),
    ]


def test_large_sheet_is_listed_once_and_fully_parsed(spark):
    workbooks = parse(
        spark, build_xlsx({"S": "<row><c><v>1</v></c></row>" * 45_000, "Empty": ""})
    )
    assert [row[2] for row in collect_sorted_rows(workbooks.sheets)] == ["S", "Empty"]
    assert workbooks.cells.select("row_idx").distinct().count() == 45_000


def test_invalid_workbook_yields_only_an_error(spark):
    valid_file = build_xlsx({"S": {(0, 0): 1}})
    archive = ZipFile(io.BytesIO(build_xlsx({"S": {(0, 0): 1}, "Twin": {(0, 0): 2}})))
    duplicate_sheet_file = build_zip(
        {n: archive.read(n).replace(b'"Twin"', b'"S"') for n in archive.namelist()}
    )
    invalid_files = [
        b"",
        b"plain text",
        valid_file[:-40],
        build_zip({"a.txt": "no workbook"}),
        build_xlsx({}),
        duplicate_sheet_file,
    ]
    workbooks = parse(spark, valid_file, *invalid_files)
    assert [
        row[0]
        for row in collect_sorted_rows(workbooks.sheets)
        + collect_sorted_rows(workbooks.cells)
    ] == ["book0", "book0"]
    assert workbooks.unreadable().count() == len(invalid_files)


def test_corrupt_sheet_cells_are_dropped_without_affecting_other_sheets(spark):
    corrupt_at_end = "<row><c><v>1</v></c></row>" * 25_000 + CORRUPT_SHEET
    workbooks = parse(
        spark,
        build_xlsx({"Late": corrupt_at_end, "Cut": "<row><c>", "Fine": {(0, 0): 1}}),
    )
    assert [row[2] for row in collect_sorted_rows(workbooks.sheets)] == [
        "Late",
        "Cut",
        "Fine",
    ]
    assert [row[1] for row in collect_sorted_rows(workbooks.cells)] == ["Fine"]
    (error,) = workbooks.unreadable().collect()
    assert error.detail.startswith("sheet 'Cut' is damaged")


def test_parser_returns_only_selected_cells(spark):
    workbook = build_xlsx({"A": {(0, 0): 1, (1, 1): 2, (1, 2): 3}, "B": {(1, 1): 4}})
    files_df = spark.createDataFrame(
        [("x/book", workbook)], "file_path string, file_bytes binary"
    )
    single_cell = Selection("book", "A", (CellRange.of("B2"),))
    for selections, expected in [((), []), ([single_cell], [("2",)])]:
        parsed = parse_workbooks(files_df, selections)
        assert collect_sorted_rows(parsed.select(F.explode("cells.stored"))) == expected


def test_ingests_nested_hidden_and_special_character_paths(spark, tmp_path):
    workbook = build_xlsx({"A & <B>": {}, " x ": {}}, states={" x ": "veryHidden"})
    paths = [
        ".old/_a.xlsx",
        "a/b/c/50% [x]: {y}*.xlsx",
        "top.xlsx",
        "\N{TOOTH} +/a#?.xlsx",
    ]
    files = dict.fromkeys([*paths, "a/UPPER.XLSX"], workbook) | {"a/empty.xlsx": b""}
    sheets = [(0, "A & <B>", "visible"), (1, " x ", "veryHidden")]
    actual = run(intake.ingest_workbook_sheets, spark, tmp_path, files)
    assert actual == [(path, *sheet) for path in paths for sheet in sheets]
    rejected = read_output_rows(
        spark, tmp_path, "rejected_files", "file_path", "status"
    )
    assert rejected == [("a/empty.xlsx", "unreadable")]


def test_reingesting_workbook_overwrites_only_its_cells(spark, tmp_path):
    workbook = build_xlsx({"S": {(5, 5): 1}})
    output_dir = str(tmp_path / "out")
    deliveries = {
        "first 100%": dict.fromkeys(["a.xlsx", "b.xlsx", "c.xlsx"], workbook),
        "second": {"a.xlsx": build_xlsx({"S": {(0, 0): 3}}), "c.xlsx": workbook[:50]},
    }
    for name, files in deliveries.items():
        (tmp_path / name).mkdir()
        for path, content in files.items():
            (tmp_path / name / path).write_bytes(content)
        cells = intake.ingest_workbook_cells(
            spark, "", output_dir, str(tmp_path / name)
        )
    assert [row[:5] for row in collect_sorted_rows(cells)] == [
        ("a.xlsx", "S", 0, 0, 3),
        ("b.xlsx", "S", 5, 5, 1),
    ]
    assert collect_sorted_rows(
        Portfolio.read(spark, output_dir).cells
    ) == collect_sorted_rows(cells)


def test_unpacking_round_trips_arbitrary_paths_without_path_traversal(spark, tmp_path):
    paths = [
        "../out.txt",
        "/abs",
        "a//notes.txt",
        "a",
        "a/",
        "",
        "./x-/+=",
        "%00\0",
        "é" * 300,
    ]
    files = sorted((path, path.encode()) for path in paths)
    files_df = spark.createDataFrame(files, "file_path string, file_bytes binary")
    assert (
        collect_sorted_rows(
            FileSet.unpacked(files_df, str(tmp_path / "tree")).read(F.lit(True))
        )
        == files
    )
    assert [path.name for path in tmp_path.iterdir()] == ["tree"]


def test_ingesting_workbook_migrates_existing_plain_table(spark, tmp_path):
    files = [("new.xlsx", build_xlsx({"S": {(0, 0): 2}}))]
    data_dir = write_portfolio(
        tmp_path, cells=[("old.xlsx", "S", 0, 0, 1.0)], source_files=files
    )
    cells = intake.ingest_workbook_cells(spark, data_dir, data_dir)
    assert [row[0] for row in collect_sorted_rows(cells)] == ["new.xlsx", "old.xlsx"]


def test_deal_master_enforces_cell_range_and_types(spark, tmp_path):
    body = {(row, 5): 100 for row in (4, 5, 165, 166)} | {
        (6, 5): 0,
        (7, 5): "100",
        (8, 2): 9,
    }
    body |= {
        (5, 2): 7,
        (5, 3): "Elm",
        (5, 4): date(2015, 1, 2),
        (3, 20): "Acquisition #",
        (5, 20): 8,
    }
    body |= {(6, 2): 7.5, (6, 3): 1, (6, 4): 42000, (165, 2): 2.0**63}
    incomplete_headers = {
        position: text
        for position, text in MASTER_HEADERS.items()
        if text != "Deal date"
    }
    files = {
        "a/register.xlsx": build_xlsx({"Deal master": MASTER_HEADERS | body}),
        "b/register.xlsx": build_xlsx(
            {"Deal master": incomplete_headers | body | {(3, 23): "Deal date"}}
        ),
        "c/register.xlsx": build_xlsx({"Deal Master": MASTER_HEADERS | body}),
        "d/old register.xlsx": build_xlsx({"Deal master": MASTER_HEADERS | body}),
    }
    assert [
        row[:6] for row in run(intake.load_deal_master, spark, tmp_path, files)
    ] == [
        ("a/register.xlsx", 5, 7, "Elm", date(2015, 1, 2), 100.0),
        ("a/register.xlsx", 6, None, None, None, 0.0),
        ("a/register.xlsx", 165, None, None, None, 100.0),
    ]
    header_error, sheet_error = read_output_rows(
        spark, tmp_path, "rejected_files", "file_path", "status", "detail"
    )
    assert header_error == (
        "b/register.xlsx",
        "missing_header",
        "lacks header 'Deal date' on 'Deal master'",
    )
    assert sheet_error[:2] == ("c/register.xlsx", "missing_sheet")


def test_name_map_ignores_other_sheets(spark, tmp_path):
    body = {
        (4, 0): 1,
        (4, 156): " Elm ",
        (5, 0): "2",
        (6, 156): "Ash",
        (144, 0): 3,
        (145, 0): 4,
    }
    files = {
        "a/register.xlsx": build_xlsx(
            {"Name map": NAME_HEADERS | body, "Notes": CORRUPT_SHEET}
        )
    }
    rows = [row[1:] for row in run(intake.load_name_map, spark, tmp_path, files)]
    assert rows == [(4, " Elm ", 1), (6, "Ash", None), (144, None, 3)]


def test_monthly_blocks_load_numeric_cells_under_date_headers(spark, tmp_path):
    month_end = date(2015, 6, 30)
    grid = BLOCK_LABELS | {
        (3, 3): month_end,
        (3, 4): month_end,
        (3, 5): "Total",
        (306, 154): month_end,
        (306, 155): month_end,
    }
    grid |= {
        (4, 1): "Elm",
        (4, 2): month_end,
        (4, 3): 9,
        (4, 4): 0,
        (4, 5): 9,
        (5, 4): "n/a",
        (145, 4): 9,
    }
    grid |= {(447, 1): 5, (447, 2): month_end, (447, 154): -3, (447, 155): 9}
    files = {
        "a/summaries.xlsx": build_xlsx({"Monthly data": grid}),
        "b/summaries.xlsx": build_xlsx(
            {"Monthly data": grid | {(154, 1): "Gross profit"}}
        ),
    }
    assert run(intake.load_monthly_blocks, spark, tmp_path, files) == [
        ("a/summaries.xlsx", 4, 4, "revenue", "Elm", month_end, date(2015, 6, 1), 0.0),
        ("a/summaries.xlsx", 447, 154, "ebitda", None, None, date(2015, 6, 1), -3.0),
    ]


def test_monthly_blocks_handle_custom_layout_and_duplicate_cell_addresses(
    spark, tmp_path
):
    def make_label_cell(row: int, text: str) -> str:
        return f'<c r="A{row}" t="inlineStr"><is><t>{text}</t></is></c>'

    month_cell = '<c r="D1" s="1"><v>43831</v></c>'
    amount_cell = '<c r="D2"><v>{}</v></c>'
    rows = [
        make_label_cell(1, "REVENUE") + month_cell * 2,
        make_label_cell(2, "Elm") + amount_cell.format(5) + amount_cell.format(6),
    ]
    rows += [make_label_cell(3, "GROSS PROFIT"), make_label_cell(5, "EBITDA")]
    workbook = build_xlsx({"Months": "".join(f"<row>{row}</row>" for row in rows)})
    layout = Layout(
        summaries_file="m.xlsx",
        monthly_sheet="Months",
        revenue_block="A1:D2",
        gross_profit_block="A3:D4",
        ebitda_block="A5:D6",
    )
    data_dir = write_portfolio(tmp_path, source_files=[("m.xlsx", workbook)])
    assert collect_sorted_rows(
        intake.load_monthly_blocks(spark, data_dir, layout=layout)
    ) == [("m.xlsx", 1, 3, "revenue", "Elm", None, date(2020, 1, 1), 5.0)]


def test_crosswalks_are_read_by_header_and_bad_records_quarantined(spark, tmp_path):
    valid_records = '12.0,"x,\r\n""y""", Elm \r\n\r\n007,,\r\n,,Ash\r\n5\r\n5\r\n'
    valid_records += '9223372036854775807,,"a\nb"\r\n'
    invalid_ids = ["-1", "12.", "12.5", "1e3", "3 ", "9223372036854775808", "tbc"]
    csv_text = (
        "Deal ID,Comment,Name\r\n"
        + valid_records
        + "".join(f"{id_text},,Oak\r\n" for id_text in invalid_ids)
    )
    files = {
        "a/crosswalk.csv": csv_text.encode("utf-8-sig"),
        "b/crosswalk.csv": b"Name,Deal\nElm,1\n",
        "c/crosswalk.csv": b"Name,Deal ID\nCaf\xe9,1\n",
    }
    assert run(intake.load_sheet_crosswalk, spark, tmp_path, files) == [
        ("a/summaries.xlsx", *entry)
        for entry in [
            (None, 5),
            (None, 5),
            (None, 7),
            (" Elm ", 12),
            ("a\nb", 2**63 - 1),
        ]
    ]
    quarantined = read_output_rows(spark, tmp_path, "rejected_records", "id_text")
    assert quarantined == [(id_text,) for id_text in invalid_ids]
    assert read_output_rows(
        spark, tmp_path, "rejected_files", "file_path", "status"
    ) == [
        ("b/crosswalk.csv", "missing_header"),
        ("c/crosswalk.csv", "unreadable"),
    ]


def test_validation_reports_first_error_per_file(spark, tmp_path):
    register = {
        "Deal master": MASTER_HEADERS,
        "Name map": NAME_HEADERS,
        "Notes": CORRUPT_SHEET,
    }
    cases = {
        "a/crosswalk.csv": (b"Deal ID,Name", "ok"),
        "a/register.xlsx": (build_xlsx(register), "ok"),
        "a/summaries.xlsx": (build_xlsx({"Monthly data": BLOCK_LABELS}), "ok"),
        "b/crosswalk.csv": (b"", "missing_header"),
        "b/register.xlsx": (build_xlsx({"Deal master": {}}), "missing_sheet"),
        "b/summaries.xlsx": (
            build_xlsx({"Monthly data": {}, "Other": BLOCK_LABELS}),
            "missing_header",
        ),
        "c/d/Register.xlsx": (b"x", "unexpected_file"),
        "c/d/crosswalk.csv": (b"\xff", "unreadable"),
        "c/d/register.xlsx": (None, "missing_file"),
        "c/d/summaries.xlsx": (b"", "unreadable"),
        "e/crosswalk.csv": (None, "missing_file"),
        "e/register.xlsx": (
            build_xlsx(register | {"Name map": CORRUPT_SHEET}),
            "unreadable",
        ),
        "e/summaries.xlsx": (build_xlsx({"Elm": CORRUPT_SHEET}), "unreadable"),
    }
    files = {
        path: content for path, (content, _) in cases.items() if content is not None
    }
    report = run(intake.validate_source_files, spark, tmp_path, files)
    assert [row[:3] for row in report] == [
        (path, status, None if content is None else len(content))
        for path, (content, status) in cases.items()
    ]
    assert all((status == "ok") == (detail is None) for _, status, _, detail in report)


def _expected_figures(delivery: PlainDelivery) -> list[tuple]:
    return [
        (path, row, column, measure, practice, reported, month, amount)
        for path, row, measure, practice, reported, figures in delivery.lines()
        for column, month, amount in figures
    ]


@pytest.mark.parametrize(
    "job, plain",
    [
        (intake.ingest_workbook_sheets, lambda delivery: delivery.sheets),
        (intake.ingest_workbook_cells, PlainDelivery.cells),
        (intake.load_deal_master, PlainDelivery.deals),
        (intake.load_name_map, PlainDelivery.names),
        (intake.load_monthly_blocks, _expected_figures),
        (intake.load_sheet_crosswalk, PlainDelivery.crosswalk),
    ],
)
def test_sample_delivery_matches_reference_reader(spark, sample_dir, job, plain):
    expected = plain(PlainDelivery.of(sample_dir))
    assert expected
    assert Counter(collect_sorted_rows(job(spark, sample_dir))) == Counter(expected)
