"""A streaming job that extracts practice sheets from workbooks as they land in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.functions.text import file_name
from afterdeal.plans.sheets import build_sheet_series
from afterdeal.sources.files import FileSet
from afterdeal.sources.layout import STANDARD_LAYOUT, Layout
from afterdeal.sources.portfolio import read_table
from afterdeal.sources.workbooks import Workbooks
from afterdeal.sources.xlsx import Selection
from afterdeal.streaming.runtime import (
    append_batch,
    read_appended,
    replay_new_sources,
    run_stream,
)
from afterdeal.workspace import resolve_output_folder

SERIES_SCHEMA = (
    "workbook string, sheet string, rel_year int, revenue double, ebitda double, "
    "expected_ebitda double"
)
_FILES_PER_BATCH = 100_000


def stream_workbook_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interval: str | None = None,
    staging_folder: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Append the five-year figures from incoming summary workbooks to ``sheet_series``.

    As in the batch loaders, every path is processed once. Files must appear atomically, so uploads
    can be prepared in a top-level ``staging_folder``, which is ignored. Corrupt files are recorded
    in ``rejected_workbooks``. Without ``landing_dir``, replay the files stored in ``source_files``.
    """
    folder = resolve_output_folder(spark, output_dir)
    should_ingest = file_name("file_path") == layout.summaries_file
    if staging_folder:
        should_ingest &= ~F.col("file_path").startswith(f"{staging_folder.strip('/')}/")

    def ingest_new_files() -> None:
        # Spark's file source skips some names and all empty files, so stream the listing instead.
        if landing_dir:
            files = FileSet.in_folder(spark, landing_dir)
        else:
            files = FileSet.in_table(read_table(spark, data_dir, "source_files"))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            workbooks = Workbooks(
                files.load(batch_df), [Selection(areas=(layout.figures,))]
            )
            series_df = build_sheet_series(workbooks.sheets, workbooks.cells, layout)
            append_batch(series_df, f"{folder}/sheet_series", batch_id)
            append_batch(
                workbooks.unreadable(), f"{folder}/rejected_workbooks", batch_id
            )

        entries_df = files.entries.where(should_ingest)
        new_files_df = replay_new_sources(
            entries_df, "file_path", f"{folder}/arrivals", _FILES_PER_BATCH
        )
        run_stream(new_files_df, process_batch, folder, "workbook_series")

    if interval:
        timer_df = spark.readStream.format("rate").load()
        run_stream(
            timer_df,
            lambda *_: ingest_new_files(),
            resolve_output_folder(spark),
            "ticks",
            interval,
        )
    else:
        ingest_new_files()
    return read_appended(spark, f"{folder}/sheet_series", SERIES_SCHEMA)
