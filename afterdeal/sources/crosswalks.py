"""Parse the hand-edited crosswalk CSV files that map practice sheets to deals.

Column order varies by file, and a file may have the wrong encoding. Spark's CSV source
applies one column order to all files and masks invalid bytes, so each file is parsed
separately into the schema declared here.
"""

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from afterdeal.functions.text import folder_prefix, parse_id
from afterdeal.sources.layout import CROSSWALK_ID_HEADER, CROSSWALK_SHEET_HEADER

RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "status": pa.string(),
        "detail": pa.string(),
        "record_no": pa.int64(),
        "sheet": pa.string(),
        "id_text": pa.string(),
    }
)


def parse_crosswalks(files_df: DataFrame) -> DataFrame:
    """Return one row of raw strings per record. An invalid file yields one ``status`` row."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                rows = [
                    {"file_path": path, **record}
                    for record in _parse_records(content.as_py())
                ]
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return files_df.mapInArrow(parse_batches, from_arrow_schema(RECORD_SCHEMA))


def get_sheet_assignments(records_df: DataFrame, summaries_file: str) -> DataFrame:
    """Return the workbook, sheet and deal_id of every record with a valid ID."""
    return records_df.select(
        F.concat(folder_prefix("file_path"), F.lit(summaries_file)).alias("workbook"),
        "sheet",
        parse_id(F.col("id_text")).alias("deal_id"),
    ).where(F.col("deal_id").isNotNull())


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the records whose ID is non-null but invalid, with the rejection reason."""
    id_text = F.col("id_text")
    return records_df.where(id_text.isNotNull() & parse_id(id_text).isNull()).select(
        "file_path",
        "record_no",
        "sheet",
        "id_text",
        F.lit("the id is no whole number within 64 bits").alias("detail"),
    )


def _parse_records(content: bytes) -> Iterator[dict]:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as error:
        yield {"status": "unreadable", "detail": f"not UTF-8: {error}"}
        return
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    header = next(rows, [])
    required = {"sheet": CROSSWALK_SHEET_HEADER, "id_text": CROSSWALK_ID_HEADER}
    if missing := [
        f"header '{name}'" for name in required.values() if name not in header
    ]:
        yield {"status": "missing_header", "detail": f"lacks {', '.join(missing)}"}
        return
    indices = {column: header.index(name) for column, name in required.items()}
    for record_no, fields in enumerate(rows, start=1):
        values = {
            column: fields[i] or None
            for column, i in indices.items()
            if i < len(fields)
        }
        yield {"record_no": record_no, **values}
