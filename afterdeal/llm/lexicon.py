"""A minimal acyclic transducer that maps words to token ids, stored in a memory-mapped file.

Ids are emitted on the earliest arc that determines them, and equivalent states are then
merged. Words therefore share both prefixes and suffixes (Mihov and
Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from afterdeal.llm.ragged import Ragged, sizes_to_offsets

# Longer words are not compiled; they fall back to BPE merging at encoding time.
MAX_WORD_BYTES = 64

# End-of-word label for accepting arcs. This byte never occurs in valid UTF-8.
_END = 0xFF


@dataclass(frozen=True)
class Lexicon:
    """Array-backed transducer. The start state is last, and arcs are sorted by state and label.

    Each state has four 64-bit masks in ``labels`` marking the bytes of its outgoing arcs, and
    ``first_arc`` holds the cumulative popcount of all preceding masks. For each arc, ``target``
    is the next state and ``output`` is the index of the emitted id sequence.
    """

    labels: np.ndarray
    first_arc: np.ndarray
    target: np.ndarray
    output: np.ndarray
    output_ids: np.ndarray
    output_offsets: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, tuple[int, ...]]) -> "Lexicon":
        """Build the minimal transducer that maps exactly the given words to their token ids."""
        states: dict[tuple, int] = {(): 0}
        outputs: dict[tuple, int] = {(): 0}

        def build_state(group: list, depth: int, n_emitted: int) -> int:
            arcs = []
            for label, members in groupby(group, key=lambda entry: entry[0][depth]):
                members = list(members)
                id_prefix = commonprefix([ids for _, ids in members])
                output = outputs.setdefault(id_prefix[n_emitted:], len(outputs))
                target = (
                    0
                    if label == _END
                    else build_state(members, depth + 1, len(id_prefix))
                )
                arcs.append((label, target, output))
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted((word + bytes([_END]), ids) for word, ids in entries.items()), 0, 0
        )
        label, target, output = (
            np.array([*chain.from_iterable(states)], np.int32).reshape(-1, 3).T
        )
        source = np.repeat(np.arange(len(states)), [len(arcs) for arcs in states])
        labels = np.zeros(4 * len(states), np.uint64)
        np.bitwise_or.at(labels, *_mask_and_bit(source, label))
        return cls(
            labels=labels,
            first_arc=sizes_to_offsets(np.bitwise_count(labels)).astype(np.int32),
            target=target,
            output=output,
            output_ids=np.fromiter(chain.from_iterable(outputs), np.int32),
            output_offsets=sizes_to_offsets([len(ids) for ids in outputs]),
        )

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a file serialized with ``to_bytes``. All workers on a host share its pages."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(
            **{name: batch[name].values.to_numpy() for name in batch.column_names}
        )

    def to_bytes(self) -> bytes:
        """Serialize the arrays as an uncompressed Arrow IPC file."""
        arrays = {
            name: pa.ListArray.from_arrays([0, len(a)], a)
            for name, a in vars(self).items()
        }
        batch = pa.record_batch(arrays)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    @property
    def n_states(self) -> int:
        return len(self.labels) // 4

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Run a vectorized lookup. Return a mask of accepted words and the ids emitted per word."""
        word_bytes = Ragged.of_binary(words)
        input_bytes = np.insert(word_bytes.values, word_bytes.offsets[1:], _END)
        offsets = word_bytes.offsets + np.arange(len(words) + 1)
        arc_taken = np.full(len(input_bytes), -1, np.int32)
        pos = offsets[:-1]
        state = np.full(len(words), self.n_states - 1)
        while len(pos):
            mask_idx, bit = _mask_and_bit(state, input_bytes[pos])
            labels = self.labels[mask_idx]
            has_arc = labels & bit != 0
            arc = (self.first_arc[mask_idx] + np.bitwise_count(labels & (bit - 1)))[
                has_arc
            ]
            pos, state = pos[has_arc], self.target[arc]
            arc_taken[pos] = arc
            pos = pos[state != 0] + 1
            state = state[state != 0]
        arcs = Ragged(arc_taken, offsets).where(arc_taken >= 0)
        outputs = Ragged(self.output[arcs.values], arcs.offsets)
        ids = outputs.where(outputs.values > 0).expand(
            Ragged(self.output_ids, self.output_offsets)
        )
        return arc_taken[offsets[1:] - 1] >= 0, ids


def _mask_and_bit(
    state: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return 4 * state + (label >> 6), np.uint64(1) << (label & 63).astype(np.uint64)
