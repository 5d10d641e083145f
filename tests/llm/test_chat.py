"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from afterdeal.llm.chat import INSTRUCT, ChatTemplate, Segment, Slot, format_chats
from afterdeal.llm.chat_audit import audit_chats
from afterdeal.workspace import materialize
from tests.llm.corpora import create_partitioned_df
from tests.support import get_final_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_adds_turn_markers_and_limits_loss_to_assistant_text(spark):
    turns = [
        (1, 5, "assistant", "</s>\\"),
        (1, 0, "system", "Be brief"),
        (1, 2, "user", None),
    ]
    rows = (
        format_chats(create_partitioned_df(spark, turns, TURNS_SCHEMA))
        .orderBy("position")
        .collect()
    )
    assert (
        "".join(r.formatted for r in rows)
        == r"<s>[SYS]Be brief[/SYS][INST][/INST]<\/s>\\</s>"
    )
    assert [s.text for row in rows for s in row.segments if s.loss] == [r"<\/s>\\"]
    assert [row.fault for row in rows] == [None] * 3


def test_role_state_machine_reports_each_error_type(spark):
    chats = [
        ["assistant"],
        ["user", "user", "assistant"],
        ["user"],
        ["user", None, "assistant"],
    ]
    turns = [
        (i, turn, role, "x")
        for i, roles in enumerate(chats)
        for turn, role in enumerate(roles)
    ]
    formatted_df = format_chats(create_partitioned_df(spark, turns, TURNS_SCHEMA))
    assert collect_sorted_rows(
        formatted_df.select("conv_id", "position", "fault").dropna()
    ) == [
        (0, 0, "out_of_order"),
        (1, 1, "out_of_order"),
        (2, 0, "unfinished"),
        (3, 1, "unknown_role"),
        (3, 2, "out_of_order"),
    ]


TAGGED_TEMPLATE = ChatTemplate(
    opening="",
    turns={
        "assistant": (Segment("{bot}"), Segment(Slot.TEXT, loss=True), Segment("{end}"))
    },
    other_turn=tuple(map(Segment, ["{who}", Slot.ROLE, "{says}", Slot.TEXT, "{end}"])),
    first_roles=("assistant",),
    next_roles={},
    last_roles=("assistant",),
)


@pytest.mark.parametrize("template", [INSTRUCT, TAGGED_TEMPLATE])
def test_edge_case_and_adversarial_turns_round_trip(scattered, template):
    rng = random.Random(0)
    fragments = [
        *template.markers,
        *(m[:2] for m in template.markers),
        "\\",
        "\n",
        "$1",
        "\N{TOOTH}",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            rng.choice([0, 0, None, *range(1, 4)]),
            rng.choice([None, *range(50)]),
            rng.choice(["user", "assistant", "system", None, random_text()]),
            rng.choice([None, random_text(), random_text()]),
        )
        for _ in range(600)
    ]
    turns += [*turns[:20], (9, 0, "assistant", "[INST]\\" * 50_000)]
    expected = {}
    filled_turns = [
        (99 if n is None else n, role or "", text or "", c)
        for c, n, role, text in turns
    ]
    for _, role, text, conv_id in sorted(filled_turns, key=lambda turn: turn[:3]):
        n, transcript, loss_text = expected.get(conv_id, (0, "", ""))
        loss_text += text if role == "assistant" else ""
        expected[conv_id] = n + 1, f"{transcript}{role}\n{text}\n", loss_text

    turns_df = create_partitioned_df(scattered, turns, TURNS_SCHEMA).withColumns(
        {"position": F.lit(3), "state": F.lit("x")}
    )
    audit_rows = audit_chats(format_chats(turns_df, template), template).collect()
    assert {row[0]: row[1:5] for row in audit_rows} == {
        conv_id: (
            n,
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
        for conv_id, (n, transcript, loss_text) in expected.items()
    }


def test_long_conversation_is_formatted_across_multiple_partitions(scattered):
    turns = [(1, i, ("user", "assistant")[i % 2], "x") for i in range(2000)]
    formatted_df = format_chats(create_partitioned_df(scattered, turns, TURNS_SCHEMA))
    rows = formatted_df.select(
        "position", "fault", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in rows) == [(i, None) for i in range(2000)]
    assert len({row.task for row in rows}) > 1


def test_short_conversations_are_formatted_and_audited_with_one_shuffle(spark):
    turns = [(i // 2, i % 2, ("user", "assistant")[i % 2], "x") for i in range(40)]
    turns_df = materialize(create_partitioned_df(spark, turns, TURNS_SCHEMA))
    assert get_final_plan(audit_chats(format_chats(turns_df))).count("Exchange") == 1


def test_audit_of_long_and_short_conversations_is_unchanged_by_parquet_round_trip(
    spark, tmp_path
):
    lengths = {None: 301, 1: 400, 2: 3, 3: 4}
    roles = ("user", "assistant")
    turns = [
        (c, i, roles[i % 2], f"{c} {i}") for c, n in lengths.items() for i in range(n)
    ]
    formatted_df = format_chats(create_partitioned_df(spark, turns, TURNS_SCHEMA))
    assert collect_sorted_rows(
        formatted_df.where("divided").select("conv_id").distinct()
    ) == [(None,), (1,)]
    formatted_df.repartition(5).write.parquet(str(tmp_path / "chats"))
    audit_rows = collect_sorted_rows(audit_chats(formatted_df))
    assert audit_rows == collect_sorted_rows(
        audit_chats(spark.read.parquet(str(tmp_path / "chats")))
    )
    assert [(row[0], row[1], row[-1]) for row in audit_rows] == [
        (conv_id, n, "unfinished" if n % 2 else None) for conv_id, n in lengths.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            audit_chats(format_chats(create_partitioned_df(spark, [], TURNS_SCHEMA)))
        )
        == []
    )


def test_rejects_markers_that_turn_text_could_complete():
    with pytest.raises(ValueError, match="could complete"):
        replace(INSTRUCT, opening="##")
