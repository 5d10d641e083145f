"""Round-trip audit to verify that chat formatting preserves every turn and training target."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterdeal.llm.chat import INSTRUCT, ChatTemplate

_AUDIT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, fault string"
)


def audit_chats(chats_df: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Summarize each ``format_chats`` conversation using only its formatted text and loss mask.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the loss, and ``fault``
    is the first validation error, if any. Hashing is order-dependent, so each conversation is
    processed by a single task, but its turns are streamed rather than held in memory together.
    """
    schema = StructType(
        [chats_df.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        conversations = groupby(turns, key=itemgetter("conv_id"))
        rows = (
            {"conv_id": key, **_compute_digests(group, template)}
            for key, group in conversations
        )
        while chunk := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    def run_audit(df: DataFrame) -> DataFrame:
        turns_df = df.select("conv_id", "position", "segments", "fault").repartition(
            "conv_id"
        )
        return turns_df.sortWithinPartitions("conv_id", "position").mapInArrow(
            audit_partition, schema
        )

    # Audit unsplit conversations separately: straight after formatting, they need no extra shuffle.
    return run_audit(chats_df.where("NOT divided")).union(
        run_audit(chats_df.where("divided"))
    )


def _compute_digests(turns: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "fault": None}
    for turn in turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            row["n_turns"] += 1
        loss_text = template.unescape(
            "".join(s["text"] for s in turn["segments"] if s["loss"])
        )
        loss_hash.update(loss_text.encode())
        row["loss_chars"] += len(loss_text)
        row["formatted_chars"] += len(formatted)
        row["fault"] = row["fault"] or turn["fault"]
    return {
        **row,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
