"""A deterministic transducer, built from byte-level BPE merges, that counts tokens.

A token sequence is a valid BPE encoding if and only if every adjacent pair is, so valid
encodings form a regular language (Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA", 2024). Over bytes, that automaton is nondeterministic because the current token
is not yet known. This module applies the subset construction: a state holds all active hypotheses
with their pending token counts, and a transition emits the count common to all of them.
"""

from bisect import bisect_left
from collections import defaultdict

from afterdeal.llm.vocabulary import Vocabulary, byte_symbols

# A state is (last token if the piece ended here, pending token count in that case, hypotheses).
# A hypothesis is (token prefix read so far, candidate token bitmask, pending token count).
MergeState = tuple[int | None, int, tuple]
PIECE_START: MergeState = (None, 0, ())


class MergeTransducer:
    """Counts the tokens in a single piece of text.

    Tokens are indexed in lexicographic byte order, so tokens sharing a prefix form a contiguous
    range. Token sets are stored as bitmasks relative to the start of that range.
    """

    def __init__(self, vocabulary: Vocabulary):
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        id_to_bytes = {
            i: bytes(map(symbol_to_byte.get, token))
            for token, i in vocabulary.ids.items()
        }
        self._tokens = sorted(id_to_bytes.values())
        token_to_index = {token: i for i, token in enumerate(self._tokens)}
        merges = [
            [token_to_index[id_to_bytes[i]] for i in rule]
            for rule in vocabulary.merges.tolist()
        ]
        self._made_by = {
            merged: (rank, right) for rank, (_, right, merged) in enumerate(merges)
        }
        if any(
            self._made_by[merged][0] != rank or max(map(self._birth, parts)) >= rank
            for rank, (*parts, merged) in enumerate(merges)
        ):
            raise ValueError("Each token must come from one merge of earlier tokens.")

        self._barred = self._list_barred(merges)
        self._usable = [1] * 256
        for rank, (left, right, merged) in enumerate(merges):
            left_byte = self._tokens[left][0]
            right_byte = self._tokens[right][0]
            if self._usable[left_byte] & self._bit(left) and (
                self._followers(left, right_byte, rank) & self._bit(right)
            ):
                self._usable[left_byte] |= self._bit(merged)

    def step(self, state: MergeState, byte: int) -> tuple[MergeState, int]:
        """Consume one byte and return the next state and the number of tokens emitted."""
        last_token, n_pending, hypotheses = state
        new_hypothesis = (
            b"",
            self._followers(last_token, byte, len(self._made_by)),
            n_pending + 1,
        )
        active = []
        for prefix, candidates, count in (*hypotheses, new_hypothesis):
            next_prefix = prefix + bytes([byte])
            start = bisect_left(self._tokens, next_prefix)
            end = bisect_left(self._tokens, next_prefix + b"\xff\xff", start)
            if prefix:
                candidates >>= start - bisect_left(self._tokens, prefix)
            candidates &= (1 << (end - start)) - 1
            if candidates & 1 and self._tokens[start] == next_prefix:
                last_token = start
                n_pending = count
                candidates = candidates - 1
            if candidates:
                active.append((next_prefix, candidates, count))
        n_emitted = min([n_pending, *(count for _, _, count in active)])
        hypotheses = tuple(
            (prefix, token_mask, count - n_emitted)
            for prefix, token_mask, count in active
        )
        return (last_token, n_pending - n_emitted, hypotheses), n_emitted

    @staticmethod
    def finish(state: MergeState) -> int:
        """Return the number of tokens emitted at the end of the piece."""
        return state[1]

    def _birth(self, token: int) -> int:
        return self._made_by[token][0] if token in self._made_by else -1

    def _bit(self, token: int) -> int:
        return 1 << (token - bisect_left(self._tokens, self._tokens[token][:1]))

    def _list_barred(self, merges: list[list[int]]) -> dict[tuple[int, int], list]:
        """For each merge, find the tokens whose first symbol at that rank is its right operand."""
        disallowed = defaultdict(list)
        descendants = defaultdict(int)
        for rank, (left, right, merged) in reversed(list(enumerate(merges))):
            descendants[left] |= descendants.pop(merged, 0) | self._bit(merged)
            token_mask = descendants[right] | self._bit(right)
            disallowed[left, self._tokens[right][0]].append((rank, token_mask))
        return dict(disallowed)

    def _followers(self, token: int | None, byte: int, before_rank: int) -> int:
        """Return a bitmask of the tokens starting with ``byte`` that may follow ``token``.

        A token is excluded if a merge ranked below ``before_rank`` would cross the boundary.
        """
        allowed = self._usable[byte]
        while token is not None:
            for rank, token_mask in self._barred.get((token, byte), ()):
                if rank < before_rank:
                    allowed &= ~token_mask
            before_rank, token = self._made_by.get(token, (0, None))
        return allowed
