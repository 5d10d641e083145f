"""Exact token counting with a finite-state transducer, without materializing the tokens.

Texts are split into fixed-size chunks that run through the transducer in lockstep. Each chunk
yields a map from its possible entry states to its exit state and token count. A parallel prefix
scan composes the maps, so one very long text is counted as quickly as many short ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.llm.count_transducer import END, START, CountTransducer
from afterdeal.llm.frames import WorkerCachedValue, with_computed_columns, sanitize_text
from afterdeal.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

CHUNK_BYTES = 256

# The state depends mostly on recent input, so this many preceding bytes usually determine a
# chunk's entry state.
_LOOK_BACK = 24


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) columns.

    Counts match the ``tokenizers`` library without added BOS or EOS tokens. A special token in the
    text counts as one token. Null text is treated as empty: zero bytes and zero tokens. Rows are
    counted independently and without truncation. Existing columns of the same name are replaced.
    """
    transducer = WorkerCachedValue(docs.sparkSession, CountTransducer(tokenizer_file))

    def compute_counts(texts: pa.Array) -> tuple:
        encoded = Ragged.of_binary(texts)
        return encoded.sizes, count_batch(transducer.get(), encoded)

    counts_df = with_computed_columns(
        docs, sanitize_text(text_col), compute_counts, "n_bytes bigint, n_tokens bigint"
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def count_batch(
    transducer: CountTransducer, texts: Ragged, chunk_bytes: int = CHUNK_BYTES
) -> np.ndarray:
    """Count the tokens in each row of UTF-8 bytes."""
    transducer.trim()
    chunk_offsets = sizes_to_offsets(texts.sizes // chunk_bytes + 1)
    padded = np.full(chunk_offsets[-1] * chunk_bytes, END, np.uint8)
    padded[concat_ranges(chunk_offsets[:-1] * chunk_bytes, texts.sizes)] = texts.values
    running_totals = _prefix_scan(
        *_build_state_maps(transducer, padded.reshape(-1, chunk_bytes))
    )
    return np.diff(running_totals[chunk_offsets[1:] - 1], prepend=0)


def _build_state_maps(
    transducer: CountTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each chunk's entry states to the next chunk's entry slot and the emitted token count.

    Each chunk starts with a speculative entry state. Every new exit state is added as an entry
    state of the next chunk until a fixed point is reached. The maps then contain the actual path.
    """
    predicted_states, _ = transducer.run(
        np.full(len(chunks) - 1, START), chunks[:-1, -_LOOK_BACK:]
    )
    states = np.append(START, predicted_states)[:, None]
    transitions, counts = np.zeros((2, *states.shape), np.int64)
    chunk, slot = np.arange(len(chunks)), np.zeros(len(chunks), np.int64)
    while len(chunk):
        exit_states, counts[chunk, slot] = transducer.run(
            states[chunk, slot], chunks[chunk]
        )
        chunk, slot, exit_states = (
            a[chunk + 1 < len(chunks)] for a in (chunk, slot, exit_states)
        )
        matches = states[chunk + 1] == exit_states[:, None]
        is_new = ~matches.any(axis=1)
        free_slot = np.count_nonzero(states[chunk + 1], axis=1)
        next_slot = np.where(is_new, free_slot, matches.argmax(axis=1))
        transitions[chunk, slot] = next_slot
        if next_slot.max(initial=0) == states.shape[1]:
            padding = ((0, 0), (0, 1))
            states, transitions, counts = (
                np.pad(a, padding) for a in (states, transitions, counts)
            )
        chunk, slot = chunk[is_new] + 1, next_slot[is_new]
        states[chunk, slot] = exit_states[is_new]
    return transitions, counts


def _prefix_scan(transitions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk by composing maps at doubling strides."""
    stride = 1
    while stride < len(counts):
        slots = transitions[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], slots, axis=1
        )
        transitions[stride:] = np.take_along_axis(transitions[stride:], slots, axis=1)
        stride *= 2
    return counts[:, 0]
