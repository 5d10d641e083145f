"""Language identification with a byte-level recurrent network.

Each text is split into consecutive windows, without truncation. A bidirectional network classifies
every byte, and the per-byte probabilities are averaged per document (based on Kocmi and Bojar,
"LanideNN: Multilingual Language Identification on Character Window", 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.llm.byte_gru import PAD, ByteGru, TrainingConfig
from afterdeal.llm.frames import with_computed_columns, sanitize_text
from afterdeal.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_WINDOWS_PER_TEXT = 8

# Inference batch size, chosen so that the hidden states fit in the CPU cache.
_WINDOWS_PER_BATCH = 2048


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``network`` labels index ``languages``; it is None if that is empty."""

    languages: tuple[str, ...]
    network: ByteGru | None

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        max_windows: int = 20_000,
        training: TrainingConfig = TrainingConfig(),
    ) -> "LanguageModel":
        """Train on at most ``max_windows`` distinct windows, roughly balanced across languages.

        Rows with a null label or no letters are ignored. If no rows remain, the model is empty
        and classifies every text as undetermined.
        """
        labelled_df = docs.select(
            F.col(label_col).cast("string").alias("label"),
            sanitize_text(text_col).alias("text"),
        ).where("label IS NOT NULL")
        sample = _sample_windows(labelled_df, max_windows)
        if not len(sample):
            return cls((), None)
        languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
        windows, _ = _split_into_windows(
            Ragged.of_binary(sample["window"].combine_chunks())
        )
        return cls(
            tuple(languages), ByteGru.fit(windows, labels, len(languages), training)
        )

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred`` and its mean per-byte probability ``score``.

        Texts that are null or have no letters get ``und`` with score 0. Ties are broken
        alphabetically. Each prediction depends only on the row's text. Existing columns with
        the same names are overwritten.
        """

        def predict_batch(texts: pa.Array) -> tuple:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probs = np.zeros((len(texts), 1 + len(self.languages)))
            if self.network:
                probs[has_letter, 1:] = self.pool(texts.filter(has_letter))
            names = pa.array([UNDETERMINED, *self.languages])
            return names.take(probs.argmax(axis=1)), probs.max(axis=1).round(6)

        return with_computed_columns(
            docs,
            sanitize_text(text_col),
            predict_batch,
            "lang_pred string, score double",
        )

    def label_bytes(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``byte_langs``, the language of each UTF-8 byte as an index into ``languages``.

        Useful for locating language switches in mixed text. Null or empty text gives an empty array.
        """
        if not self.network:
            raise ValueError("The model has learned no language.")

        def label_batch(texts: pa.Array) -> tuple:
            encoded = Ragged.of_binary(texts)
            windows, _ = _split_into_windows(encoded)
            labels = np.zeros(windows.shape, np.int16)
            for batch_slice in _batch_slices(windows):
                labels[batch_slice] = (
                    self.network.probabilities(windows[batch_slice]).argmax(axis=1).T
                )
            return (Ragged(labels[windows != PAD], encoded.offsets).to_lists(),)

        return with_computed_columns(
            docs, sanitize_text(text_col), label_batch, "byte_langs array<smallint>"
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool the per-byte language probabilities of each text. Texts must be non-empty."""
        windows, text_indices = _split_into_windows(Ragged.of_binary(texts))
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_slice in _batch_slices(windows):
            window_sums = self.network.probabilities(windows[batch_slice]).sum(axis=0)
            np.add.at(totals, text_indices[batch_slice], window_sums.T.astype(float))
        return totals / totals.sum(axis=1, keepdims=True)


def _split_into_windows(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows of ``WINDOW_BYTES`` and the index of each window's source text."""
    window_counts = -(-texts.sizes // WINDOW_BYTES)
    window_offsets = sizes_to_offsets(window_counts)
    padded = np.full(window_offsets[-1] * WINDOW_BYTES, PAD, np.uint8)
    padded[concat_ranges(window_offsets[:-1] * WINDOW_BYTES, texts.sizes)] = (
        texts.values
    )
    return padded.reshape(-1, WINDOW_BYTES), np.repeat(
        np.arange(len(texts)), window_counts
    )


def _batch_slices(windows: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _WINDOWS_PER_BATCH)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH)
    ]


def _sample_windows(labelled_df: DataFrame, max_windows: int) -> pa.Table:
    """Sample windows at any offset by content hash, so the result is independent of partitioning."""
    label_counts = dict(labelled_df.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    if not label_counts:
        return pa.table({})
    texts_per_label = max_windows / len(label_counts) / _WINDOWS_PER_TEXT
    fractions = F.map_from_arrays(
        F.lit(list(label_counts)),
        F.lit([texts_per_label / n for n in label_counts.values()]),
    )
    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52 < fractions[F.col("label")]
    )
    sampled_df = labelled_df.where(is_sampled & F.col("text").rlike(_LETTER)).select(
        "label",
        F.col("text").cast("binary"),
        F.explode(F.sequence(F.lit(1), F.lit(_WINDOWS_PER_TEXT))).alias("draw"),
    )
    n_positions = F.greatest(F.length("text") - WINDOW_BYTES + 1, F.lit(1))
    start = F.pmod(F.hash("text", "draw"), n_positions) + 1
    windows_df = sampled_df.select(
        "label", F.substring("text", start, WINDOW_BYTES).alias("window")
    )
    shuffled_df = windows_df.distinct().orderBy(F.xxhash64("window"), "window", "label")
    return shuffled_df.limit(max_windows).toArrow()
