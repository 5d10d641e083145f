"""Format conversations as training text with turn markers, escaped content and a loss mask.

A template defines a finite-state machine whose state is the role of the previous turn. Each turn
is one transition, which is validated against the machine and emits that role's segments.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from enum import Enum
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterdeal.llm.frames import sanitize_text
from afterdeal.operators.hot_keys import HotKeys
from afterdeal.operators.split_window import (
    SplitWindow,
    lead_value,
    lag_value,
    sum_before,
)

_ESCAPE = "\\"


class Slot(Enum):
    """Template placeholders for the fields of a turn. Values are the source column names."""

    ROLE = "role"
    TEXT = "text"


@dataclass(frozen=True)
class Segment:
    """A literal marker or a slot, and whether it contributes to the training loss."""

    content: str | Slot
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The format of each role's turns and the allowed role transitions.

    ``turns`` maps each role to its segments, with ``other_turn`` as the fallback for unlisted
    roles. Every conversation is prefixed with ``opening``. A valid conversation starts with one of
    ``first_roles``, follows the transitions in ``next_roles`` and ends with one of ``last_roles``.
    """

    opening: str
    turns: Mapping[str, tuple[Segment, ...]]
    other_turn: tuple[Segment, ...]
    first_roles: tuple[str, ...]
    next_roles: Mapping[str, tuple[str, ...]]
    last_roles: tuple[str, ...]

    def __post_init__(self):
        if any(len(marker) < 2 or _ESCAPE in marker for marker in self.markers):
            raise ValueError("A marker needs two characters or more, and no backslash.")
        for marker, other in product(self.markers, repeat=2):
            suffixes = (marker[start:] for start in range(marker == other, len(marker)))
            if any(
                other.startswith(suffix) or suffix.startswith(other)
                for suffix in suffixes
            ):
                raise ValueError(f"A text beside {other!r} could complete {marker!r}.")
        if any(isinstance(segments[-1].content, Slot) for segments in self._all_turns):
            raise ValueError("Every turn must end with a marker.")

    @property
    def markers(self) -> list[str]:
        """The template's control strings, which never occur in escaped text."""
        contents = {
            segment.content for segments in self._all_turns for segment in segments
        }
        return sorted(c for c in {self.opening, *contents} if c and isinstance(c, str))

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each marker."""
        marker_starts = "|".join(
            f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self.markers
        )
        return F.regexp_replace(text, rf"\\|{marker_starts}", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` pairs from a formatted conversation or a run of its turns."""
        slot_pattern = rf"(?:(?!{'|'.join(map(re.escape, self.markers))}).)*+"

        def to_regex(content: str | Slot) -> str:
            is_marker = isinstance(content, str)
            return (
                re.escape(content)
                if is_marker
                else f"(?P<{content.value}>{slot_pattern})"
            )

        def compile_turn(segments: tuple[Segment, ...]) -> re.Pattern:
            return re.compile(
                "".join(to_regex(segment.content) for segment in segments), re.DOTALL
            )

        patterns = list(
            zip([*self.turns, None], map(compile_turn, self._all_turns), strict=True)
        )
        offset = len(self.opening) if formatted.startswith(self.opening) else 0
        while offset < len(formatted):
            matches = (
                (role, m) for role, p in patterns if (m := p.match(formatted, offset))
            )
            role, turn_match = next(matches, (None, None))
            if not turn_match:
                raise ValueError(f"No turn begins at character {offset}.")
            role = self.unescape(turn_match["role"]) if role is None else role
            yield role, self.unescape(turn_match["text"])
            offset = turn_match.end()

    @property
    def _all_turns(self) -> list[tuple[Segment, ...]]:
        return [*self.turns.values(), self.other_turn]


INSTRUCT = ChatTemplate(
    opening="<s>",
    turns={
        "system": (Segment("[SYS]"), Segment(Slot.TEXT), Segment("[/SYS]")),
        "user": (Segment("[INST]"), Segment(Slot.TEXT), Segment("[/INST]")),
        "assistant": (Segment(Slot.TEXT, loss=True), Segment("</s>")),
    },
    other_turn=tuple(
        map(Segment, ["[ROLE]", Slot.ROLE, "[SAYS]", Slot.TEXT, "[/ROLE]"])
    ),
    first_roles=("system", "user"),
    next_roles={"system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    last_roles=("assistant",),
)


def format_chats(turns_df: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Other input columns are ignored. Returns one row per turn with ``conv_id``, a 0-based
    ``position``, ``segments`` as an array of ``(text, loss)``, their concatenation ``formatted``,
    and ``fault``. ``fault`` is null, ``unknown_role``, ``out_of_order``, or ``unfinished`` if the
    last turn's role cannot end a conversation. Invalid turns are still formatted.

    Regular conversations are shuffled once. The few with very many turns (hot keys) are split
    across tasks and flagged as ``divided``.

    Null texts and roles are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Rows with a null ``turn`` sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Empty input produces empty output.
    """
    sanitized_df = turns_df.select(
        "conv_id",
        F.struct(F.col("turn").isNull().alias("missing"), "turn").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    segments_df = _with_turn_state(sanitized_df).select(
        "conv_id",
        "position",
        _build_segments(template).alias("segments"),
        _validation_error(template).alias("fault"),
        "divided",
    )
    return segments_df.withColumn("formatted", F.array_join("segments.text", ""))


def _with_turn_state(df: DataFrame) -> DataFrame:
    """Add ``position``, ``state`` (the previous role), ``next_role`` and ``divided`` columns."""
    # Unlike conv_id, its hash is never null, so a null ID can also be detected as a hot key.
    key = F.xxhash64("conv_id")
    hot_keys = HotKeys.find("key", df.select(key.alias("key"))).in_rows
    is_hot = key.isin(list(hot_keys))
    order_cols = ["turn", "role", "text"]

    window = Window.partitionBy("conv_id").orderBy(*order_cols)
    regular_df = df.where(~is_hot).select(
        "*",
        (F.row_number().over(window) - 1).cast("bigint").alias("position"),
        F.lag("role").over(window).alias("state"),
        F.lead("role").over(window).alias("next_role"),
        F.lit(False).alias("divided"),
    )
    if not hot_keys:
        return regular_df
    split_window = SplitWindow(["conversation"], order_cols)
    hot_df = split_window.apply(
        split_window.cut(
            df.where(is_hot).withColumn("conversation", F.struct("conv_id"))
        ),
        position=sum_before(F.lit(1)),
        state=lag_value(F.col("role")),
        next_role=lead_value(F.col("role")),
    )
    return regular_df.union(
        hot_df.withColumn("divided", F.lit(True)).select(regular_df.columns)
    )


def _validation_error(template: ChatTemplate) -> Column:
    role, state = F.col("role"), F.col("state")
    is_allowed = F.when(state.isNull(), role.isin(*template.first_roles))
    for prev_role, next_roles in template.next_roles.items():
        is_allowed = is_allowed.when(state == prev_role, role.isin(*next_roles))
    is_last = F.col("next_role").isNull()
    return (
        F.when(~role.isin(*template.turns), "unknown_role")
        .when(~is_allowed.otherwise(False), "out_of_order")
        .when(is_last & ~role.isin(*template.last_roles), "unfinished")
    )


def _build_segments(template: ChatTemplate) -> Column:
    def render(segment: Segment) -> Column:
        content = segment.content
        text = (
            F.lit(content)
            if isinstance(content, str)
            else template.escape(F.col(content.value))
        )
        return F.struct(text.alias("text"), F.lit(segment.loss).alias("loss"))

    turn = F.array(*map(render, template.other_turn))
    for role, segments in template.turns.items():
        turn = F.when(F.col("role") == role, F.array(*map(render, segments))).otherwise(
            turn
        )
    opening = F.array(render(Segment(template.opening)))
    return F.concat(F.slice(opening, 1, (F.col("position") == 0).cast("int")), turn)
