"""BM25 retrieval with corpus-wide statistics and a per-shard inverted index."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterdeal.llm.frames import WorkerCachedValue, iter_slices
from afterdeal.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from afterdeal.llm.word_bpe import WordBpe
from afterdeal.llm.words import Words, hash_strings

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75

# Quantizing weights to this step makes sums exact in any order, so identical texts tie.
_WEIGHT_QUANTIZATION_STEP = 2.0**-30

# Document frequencies are counted by term hash, in a table of this fixed size.
_TERM_SLOTS = 2**20

# Three corpus-level counters follow that table. Tasks emit it in _PARTS chunks.
_DOCUMENTS, _WORDS, _BYTES = range(_TERM_SLOTS, _TERM_SLOTS + 3)
_PARTS = 1024

# Postings are stored as a dense row for terms in more than this fraction of a shard's documents.
_DENSE_FRACTION = 1 / 16


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics that keep scores consistent across shards."""

    n_documents: int
    n_words: int
    n_bytes: int
    idf: np.ndarray

    @classmethod
    def measure(
        cls, df: DataFrame, tokenizer: WorkerCachedValue[WordBpe]
    ) -> "CorpusStatistics":
        """Compute the statistics by counting per partition and summing the counts by chunk."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_BYTES + 1, np.int64)
            columns = (batch["text"] for batch in batches)
            for texts in (
                column[part] for column in columns for part in iter_slices(column)
            ):
                words = tokenizer.get().words(texts)
                doc_freq = np.bincount(
                    words.codes.tally()[0].values, minlength=len(words.distinct)
                )
                np.add.at(
                    counts, _hash_to_slots(hash_strings(words.distinct)), doc_freq
                )
                counts[_DOCUMENTS] += len(texts)
                counts[_WORDS] += len(words.codes.values)
                counts[_BYTES] += len(Ragged.of_binary(texts).values)
            if counts[_DOCUMENTS]:
                parts = [part.tobytes() for part in np.array_split(counts, _PARTS)]
                yield pa.record_batch({"part": np.arange(_PARTS), "counts": parts})

        def sum_counts(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                rows = Ragged.of_binary(batch["counts"], np.int64).values.reshape(
                    len(batch), -1
                )
                total = total + rows.sum(axis=0)
            yield pa.record_batch(
                {"part": [key[0].as_py()], "counts": [total.tobytes()]}
            )

        schema = "part bigint, counts binary"
        partial_counts_df = df.select("text").mapInArrow(count_partition, schema)
        totals_df = partial_counts_df.groupBy("part").applyInArrow(sum_counts, schema)
        parts = [
            np.frombuffer(part, np.int64) for _, part in sorted(totals_df.collect())
        ]
        parts = parts or [np.zeros(_BYTES + 1, np.int64)]
        n_documents, n_words, n_bytes = parts[-1][-3:].tolist()
        idf = np.concatenate([_idf(part, n_documents) for part in parts])
        return cls(n_documents, n_words, n_bytes, idf[:_TERM_SLOTS])

    def idf_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the inverse document frequency of each term hash."""
        return self.idf[_hash_to_slots(hashes)]

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the length-normalized ``k1`` for documents with the given word counts.

        This is the term frequency at which a term reaches half its maximum weight.
        """
        relative_length = doc_lengths * (self.n_documents / max(self.n_words, 1))
        return _K1 * (1 - _B + _B * relative_length)


class InvertedIndex:
    """Maps each term in a shard to the documents containing it and its BM25 weight in each."""

    def __init__(self, words: Words, stats: CorpusStatistics):
        self._terms_of, weights = weighted_terms(words, stats)
        term_ids = self._terms_of.values
        doc_ids = self._terms_of.owners
        n_docs = len(words.codes)

        doc_freq = np.bincount(term_ids, minlength=len(words.distinct))
        is_dense = doc_freq > _DENSE_FRACTION * n_docs
        self._dense_row = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((is_dense.sum(), n_docs), np.float32)
        dense_mask = is_dense[term_ids]
        self._dense[self._dense_row[term_ids[dense_mask]], doc_ids[dense_mask]] = (
            weights[dense_mask]
        )

        sparse_indices = np.flatnonzero(~dense_mask)
        term_order = (
            np.sort(term_ids[sparse_indices] << 32 | sparse_indices) & 0xFFFFFFFF
        )
        self._sizes = np.where(is_dense, 0, doc_freq)
        self._starts = sizes_to_offsets(self._sizes)
        self._documents = doc_ids[term_order]
        self._weights = weights[term_order]

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every document in the shard, using all terms of ``query_doc`` as the query."""
        terms = self._terms_of[query_doc]
        dense_rows = self._dense_row[terms]
        scores = self._dense[dense_rows[dense_rows >= 0]].sum(axis=0, dtype=float)
        postings = concat_ranges(self._starts[terms], self._sizes[terms])
        return scores + np.bincount(
            self._documents[postings], self._weights[postings], len(scores)
        )


def weighted_terms(words: Words, stats: CorpusStatistics) -> tuple[Ragged, np.ndarray]:
    """Return the distinct terms of each document and a parallel array of their BM25 weights."""
    terms, term_freq = words.codes.tally()
    idf = stats.idf_of(hash_strings(words.distinct))
    damping = stats.damping(words.codes.sizes)
    return terms, term_weights(idf[terms.values], term_freq, damping[terms.owners])


def term_weights(
    idf: np.ndarray, term_freq: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Compute quantized BM25 weights from IDF, term frequency and document ``damping``."""
    weights = idf * (term_freq * (_K1 + 1) / (term_freq + damping))
    return (
        np.ceil(weights / _WEIGHT_QUANTIZATION_STEP) * _WEIGHT_QUANTIZATION_STEP
    ).astype(np.float32)


def _idf(counts: np.ndarray, n_documents: int) -> np.ndarray:
    doc_freq = np.minimum(counts, n_documents)
    return np.log1p((n_documents - doc_freq + 0.5) / (doc_freq + 0.5)).astype(
        np.float32
    )


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % _TERM_SLOTS).astype(np.int64)
