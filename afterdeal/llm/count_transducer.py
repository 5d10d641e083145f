"""A byte-level BPE tokenizer compiled into a single transition table that emits token counts.

The pre-tokenizer, which splits text into pieces (special tokens, contractions, and runs of letters,
digits, symbols or whitespace), is composed with the BPE merge transducer. Their product has
far more states than any corpus visits, so transitions are compiled lazily on first use.
"""

from enum import IntEnum

import numpy as np

from afterdeal.llm.merge_transducer import PIECE_START, MergeState, MergeTransducer
from afterdeal.llm.vocabulary import Vocabulary

# End-of-text sentinel: flushes pending tokens and returns to START. Never occurs in valid UTF-8.
END = 0xFF
START = 1

# Each state takes 1 KiB of the table. Above this limit, it is cleared between batches and rebuilt.
MAX_STATES = 2**17

# English contraction suffixes that the byte-level split pattern treats as separate pieces.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class _PieceKind(IntEnum):
    """The type of the current piece, which determines the characters that can extend it."""

    CLOSED = 0
    LEADING_SPACE = 1
    LETTERS = 2
    DIGITS = 3
    SYMBOLS = 4
    SPACES = 5


class CountTransducer:
    """Token-counting transducer. Each state is (piece kind, merge state, lookahead buffer)."""

    def __init__(self, tokenizer_file: str):
        vocabulary = Vocabulary.read(tokenizer_file)
        settings = vocabulary.settings
        pre_tokenizer_config = settings["pre_tokenizer"] or {}
        if (
            settings["normalizer"]
            or settings["model"]["end_of_word_suffix"]
            or not pre_tokenizer_config.get("use_regex")
            or pre_tokenizer_config["add_prefix_space"]
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer."
            )
        self._splitter = vocabulary.tokenizer.pre_tokenizer
        self._specials = sorted(
            map(str.encode, vocabulary.special_ids), key=len, reverse=True
        )
        self._merges = MergeTransducer(vocabulary)
        self._reset()

    def trim(self) -> None:
        """Reset the table if it exceeds MAX_STATES, invalidating all state ids except START."""
        if len(self._states) > MAX_STATES:
            self._reset()

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process each row of bytes from its own state and return final states and token counts."""
        counts = np.zeros(len(chunks), np.int32)
        row_offsets = states.astype(np.int32) << 8
        for column in np.ascontiguousarray(chunks.T):
            slots = row_offsets | column
            transitions = self._table.take(slots)
            if not transitions.all():
                for slot in np.unique(slots[transitions == 0]).tolist():
                    self._compile(slot)
                transitions = self._table.take(slots)
            counts += transitions & 0xFF
            row_offsets = transitions & ~0xFF
        return row_offsets >> 8, counts

    def _reset(self) -> None:
        initial_state = (_PieceKind.CLOSED, PIECE_START, b"")
        self._states, self._numbers = [None, initial_state], {initial_state: START}
        self._table = np.zeros(2 << 8, np.int32)
        self._classes: dict[bytes, _PieceKind] = {}

    def _compile(self, slot: int) -> None:
        """Fill ``table[state << 8 | byte]`` with ``next state << 8 | tokens emitted``."""
        next_state, n_tokens = self._advance(*self._states[slot >> 8], slot & 0xFF)
        if n_tokens > 0xFF:
            raise ValueError("This tokenizer looks too far ahead to be compiled.")
        state_id = self._numbers.setdefault(next_state, len(self._states))
        if state_id == len(self._states):
            self._states.append(next_state)
            if state_id << 8 == len(self._table):
                self._table = np.pad(self._table, (0, max(state_id // 2, 4096) << 8))
        self._table[slot] = state_id << 8 | n_tokens

    def _advance(
        self, kind: _PieceKind, merge_state: MergeState, buffer: bytes, byte: int
    ) -> tuple[tuple, int]:
        n_tokens, buffer = 0, buffer + bytes([byte])
        while buffer and not _is_proper_prefix(buffer, self._specials):
            if delimiter := self._stop_at(buffer):
                n_tokens += self._merges.finish(merge_state) + (delimiter[0] != END)
                kind = _PieceKind.CLOSED
                merge_state = PIECE_START
                buffer = buffer[len(delimiter) :]
                continue
            decision = self._decide(kind, buffer)
            if decision is None:
                break
            unit, continues_piece, kind = decision
            if not continues_piece:
                n_tokens += self._merges.finish(merge_state)
                merge_state = PIECE_START
            for unit_byte in unit:
                merge_state, count = self._merges.step(merge_state, unit_byte)
                n_tokens += count
            buffer = buffer[len(unit) :]
        return (kind, merge_state, buffer), n_tokens

    def _decide(
        self, kind: _PieceKind, buffer: bytes
    ) -> tuple[bytes, bool, _PieceKind] | None:
        """Return the next bytes, whether they extend the current piece, and their piece kind.

        Return None if more lookahead is needed.
        """
        char = _first_character(buffer)
        if char is None:
            return None
        char_kind = self._class_of(char)
        if char_kind == _PieceKind.SPACES:
            rest = buffer[len(char) :]
            next_char = _first_character(rest)
            if next_char is None or _is_proper_prefix(rest, self._specials):
                return None
            if self._stop_at(rest) or self._class_of(next_char) == _PieceKind.SPACES:
                return char, kind == _PieceKind.SPACES, char_kind
            return (
                char,
                False,
                _PieceKind.LEADING_SPACE if char == b" " else _PieceKind.CLOSED,
            )
        if kind in (char_kind, _PieceKind.LEADING_SPACE):
            return char, True, char_kind
        if contraction := next(filter(buffer.startswith, _CONTRACTIONS), None):
            return contraction, False, _PieceKind.CLOSED
        return (
            None
            if _is_proper_prefix(buffer, _CONTRACTIONS)
            else (char, False, char_kind)
        )

    def _stop_at(self, data: bytes) -> bytes | None:
        """Return the special token or END sentinel at the start of ``data``, if any."""
        return (
            data[:1]
            if data[0] == END
            else next(filter(data.startswith, self._specials), None)
        )

    def _class_of(self, char: bytes) -> _PieceKind:
        """Classify ``char`` by probing the pre-tokenizer, so as to match its Unicode version."""
        if char not in self._classes:
            text, self._classes[char] = char.decode(errors="replace"), _PieceKind.SPACES
            probes = {
                "a": _PieceKind.LETTERS,
                "1": _PieceKind.DIGITS,
                "!": _PieceKind.SYMBOLS,
            }
            for probe, kind in probes.items():
                if len(self._splitter.pre_tokenize_str(probe + text)) == 1:
                    self._classes[char] = kind
        return self._classes[char]


def _is_proper_prefix(prefix: bytes, strings: list[bytes] | tuple[bytes, ...]) -> bool:
    return any(string != prefix and string.startswith(prefix) for string in strings)


def _first_character(data: bytes) -> bytes | None:
    """Return the first UTF-8 sequence, or None if it is incomplete.

    A malformed sequence is truncated before the first invalid continuation byte.
    """
    if not data:
        return None
    size = (
        1 + (data[0] >= 0xC0) + (data[0] >= 0xE0) + (data[0] >= 0xF0)
        if data[0] != END
        else 1
    )
    for i in range(1, min(size, len(data))):
        if data[i] & 0xC0 != 0x80:
            return data[:i]
    return data[:size] if len(data) >= size else None
