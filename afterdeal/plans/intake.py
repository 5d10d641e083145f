"""Ingest a delivery of workbooks and crosswalks into tables.

Each job reads the directory tree ``input_dir`` if it is given, and otherwise the files
stored in the ``source_files`` table. An invalid file never fails a job: it is recorded with
the reason in the ``rejected_files`` table, and the rest of its folder is still processed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import MEASURES
from afterdeal.functions.text import file_name, folder_prefix
from afterdeal.sources.crosswalks import (
    get_sheet_assignments,
    parse_crosswalks,
    rejected_records,
)
from afterdeal.sources.files import FileSet
from afterdeal.sources.layout import STANDARD_LAYOUT, Layout
from afterdeal.sources.portfolio import Portfolio, read_table, workbook_table
from afterdeal.sources.sinks import write_table, write_tables
from afterdeal.sources.workbooks import ALL_CELLS, Workbooks
from afterdeal.sources.xlsx import Selection
from afterdeal.workspace import (
    run_concurrently,
    glob_paths,
    materialize,
    materialize_all,
    resolve_output_folder,
)


def open_delivery(
    spark: SparkSession,
    data_dir: str,
    input_dir: str | None,
    file_filter: Column | bool = True,
) -> FileSet:
    """Open ``input_dir`` if given, or unpack the matching ``source_files`` into a new folder."""
    if input_dir:
        return FileSet.in_folder(spark, input_dir)
    source_files = read_table(spark, data_dir, "source_files").where(F.lit(file_filter))
    return FileSet.unpacked(source_files, resolve_output_folder(spark))


def store_portfolio(
    files: FileSet, tables_dir: str, layout: Layout = STANDARD_LAYOUT
) -> Portfolio:
    """Parse a full delivery and write the portfolio tables and their audit tables."""
    spark = files.listing.sparkSession
    workbooks, records = _parse_input_files(files, ALL_CELLS, layout)
    # Position 0 is the register's example row, directly above the deals.
    row_pos = F.col("row_idx") - layout.deal_table.body.rows[0] + 1
    deals = workbooks.deal_master().withColumn("row_pos", row_pos).drop("row_idx")

    def write_registers() -> None:
        _write_output_tables(
            tables_dir,
            deals=deals.withColumnRenamed("workbook", "register_book"),
            name_map=workbooks.name_map(),
            sheet_map=get_sheet_assignments(records, layout.summaries_file),
            rejected_records=rejected_records(records),
        )

    def write_lines_and_report() -> None:
        report = _validate_files(files, workbooks, records, layout)
        lines, report = materialize_all(workbooks.monthly_lines(), report)
        _write_output_tables(
            tables_dir,
            **{
                f"{name}_wide": lines.where(F.col("measure") == name)
                for name in MEASURES
            },
            validation_report=report,
            rejected_files=report.where(F.col("status") != "ok").drop("size_bytes"),
        )

    write_sheets = partial(
        workbook_table(spark, tables_dir, "sheets").replace, workbooks.sheets
    )
    write_cells = partial(
        workbook_table(spark, tables_dir, "cells").replace, workbooks.cells
    )
    run_concurrently(
        spark, [write_lines_and_report, write_registers, write_sheets, write_cells]
    )
    return Portfolio.read(spark, tables_dir, layout)


def _open(spark: SparkSession, data_dir: str, input_dir: str | None) -> FileSet:
    if input_dir:
        return FileSet.in_folder(spark, input_dir)
    return FileSet.in_table(read_table(spark, data_dir, "source_files"))


def _read_all_workbooks(
    spark: SparkSession, data_dir: str, input_dir: str | None
) -> DataFrame:
    is_workbook = F.col("file_path").endswith(".xlsx")
    return open_delivery(spark, data_dir, input_dir, is_workbook).read(is_workbook)


def _is_crosswalk(layout: Layout) -> Column:
    return file_name("file_path") == layout.crosswalk_file


def _read_crosswalk_records(files: FileSet, layout: Layout) -> DataFrame:
    return materialize(parse_crosswalks(files.read(_is_crosswalk(layout))))


def _parse_input_files(
    files: FileSet, selections: Sequence[Selection], layout: Layout
) -> tuple[Workbooks, DataFrame]:
    is_workbook = file_name("file_path").isin(
        layout.register_file, layout.summaries_file
    )
    read_workbooks = partial(Workbooks, files.read(is_workbook), selections, layout)
    read_records = partial(_read_crosswalk_records, files, layout)
    return tuple(
        run_concurrently(files.listing.sparkSession, [read_workbooks, read_records])
    )


def _get_crosswalk_errors(records: DataFrame) -> DataFrame:
    return records.where(F.col("status").isNotNull()).select(
        "file_path", "status", "detail"
    )


def _validate_files(
    files: FileSet, workbooks: Workbooks, records: DataFrame, layout: Layout
) -> DataFrame:
    expected_files = (
        files.listing.select(folder_prefix("file_path").alias("folder"))
        .distinct()
        .withColumn("name", F.explode(F.lit(layout.file_names)))
        .select(F.concat("folder", "name").alias("file_path"))
    )
    errors = workbooks.faults(layout.requirements).union(_get_crosswalk_errors(records))
    is_missing = F.col("size_bytes").isNull()
    is_unexpected = ~file_name("file_path").isin(layout.file_names)
    status = F.when(is_missing, "missing_file").when(is_unexpected, "unexpected_file")
    detail = F.when(is_missing, "the folder lacks this file").when(
        is_unexpected, "no job reads this file"
    )
    return (
        files.listing.join(expected_files, "file_path", "full")
        .join(errors, "file_path", "left")
        .select(
            "file_path",
            F.coalesce(status, "status", F.lit("ok")).alias("status"),
            "size_bytes",
            F.coalesce(detail, "detail").alias("detail"),
        )
    )


def _write_output_tables(output_dir: str | None, **tables: DataFrame) -> DataFrame:
    """Write the tables to one folder and return the first as it was stored."""
    return next(iter(write_tables(tables, output_dir).values()))


def _upsert_by_workbook(
    workbooks: Workbooks, df: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    """Replace these workbooks' rows in ``table_name``, leaving all other rows unchanged."""
    spark = df.sparkSession
    folder = resolve_output_folder(spark, output_dir)
    table = workbook_table(spark, folder, table_name)
    if not table.exists() and glob_paths(spark, folder, f"{table_name}.parquet"):
        # Migrate an externally written plain Parquet table, since it will no longer be read.
        table.replace(read_table(spark, folder, table_name))
    if table.exists():
        # A delete marker per file also clears workbooks that have become empty or unreadable.
        changes = df.unionByName(workbooks.paths(), allowMissingColumns=True)
        table.merge(changes, deleted=F.col("sheet").isNull())
    else:
        table.replace(df)
    write_table(workbooks.unreadable(), folder, "rejected_files")
    return table.read()


def ingest_workbook_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
) -> DataFrame:
    """Ingest every sheet of every workbook in a directory tree, with position and visibility."""
    workbooks = Workbooks(
        _read_all_workbooks(spark, data_dir, input_dir), selections=()
    )
    return _upsert_by_workbook(workbooks, workbooks.sheets, output_dir, "sheets")


def ingest_workbook_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
) -> DataFrame:
    """Ingest a directory tree of workbooks into one table of typed cells.

    Formulas yield their cached results. Cells are upserted by workbook: reloading a workbook
    replaces only its own cells, so later deliveries can be incremental. For duplicate cell
    addresses the first cell is kept, and a corrupt sheet does not affect the other sheets.
    """
    workbooks = Workbooks(_read_all_workbooks(spark, data_dir, input_dir))
    return _upsert_by_workbook(workbooks, workbooks.cells, output_dir, "cells")


def validate_source_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Validate that each input folder has the required files, sheets and headers.

    The report has one row for every file that is present or expected.
    """
    files = _open(spark, data_dir, input_dir)
    labels = [
        Selection(r.file, r.sheet, (*r.labels.values(),)) for r in layout.requirements
    ]
    integrity_check = Selection(layout.summaries_file, areas=())
    workbooks, records = _parse_input_files(files, [*labels, integrity_check], layout)
    return _write_output_tables(
        output_dir, validation_report=_validate_files(files, workbooks, records, layout)
    )


def load_deal_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Load the priced deals from every register. Cells of the wrong type become null."""
    files = _open(spark, data_dir, input_dir)
    workbooks = Workbooks.for_requirement(files, layout.deal_master, layout)
    rejected = workbooks.faults([layout.deal_master])
    return _write_output_tables(
        output_dir, deal_master=workbooks.deal_master(), rejected_files=rejected
    )


def load_name_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Load the practice-to-deal mapping from every register, without normalizing names."""
    files = _open(spark, data_dir, input_dir)
    workbooks = Workbooks.for_requirement(files, layout.name_map, layout)
    rejected = workbooks.faults([layout.name_map])
    return _write_output_tables(
        output_dir, name_map=workbooks.name_map(), rejected_files=rejected
    )


def load_monthly_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Load the three stacked monthly blocks of every summary workbook into a long-format table."""
    files = _open(spark, data_dir, input_dir)
    workbooks = Workbooks.for_requirement(files, layout.monthly_data, layout)
    rejected = workbooks.faults([layout.monthly_data])
    return _write_output_tables(
        output_dir, monthly_figures=workbooks.monthly_figures(), rejected_files=rejected
    )


def load_sheet_crosswalk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Load the sheet-to-deal crosswalks from a directory tree.

    Records without an id are dropped. Records with an invalid id go to ``rejected_records``.
    """
    files = open_delivery(spark, data_dir, input_dir, _is_crosswalk(layout))
    records = _read_crosswalk_records(files, layout)
    return _write_output_tables(
        output_dir,
        sheet_map=get_sheet_assignments(records, layout.summaries_file),
        rejected_files=_get_crosswalk_errors(records),
        rejected_records=rejected_records(records),
    )
