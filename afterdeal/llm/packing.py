"""Packing of related documents into training sequences using lexical retrieval.

Each sequence starts with a seed document and is filled with its top unused BM25 neighbours from the
whole corpus. A document that overflows is split, and its remainder seeds the next sequence. Sequences
thus form a chain in which only the last needs padding. A single-shard corpus is packed as one chain
in one task. Larger corpora build several chains at once, querying all shards with a batch of seeds.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from afterdeal.llm.bm25 import CorpusStatistics, InvertedIndex
from afterdeal.llm.corpus_index import CorpusIndex, Shard
from afterdeal.llm.frames import (
    ROW_KEY,
    WorkerCachedValue,
    group_by_bucket,
    with_arrow_batch_limits,
    iter_slices,
    sanitize_text,
    with_row_key,
)
from afterdeal.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from afterdeal.llm.vocabulary import ID_FORMAT
from afterdeal.llm.word_bpe import WordBpe
from afterdeal.llm.words import Words

_PIECE_SCHEMA = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_SHARD_SCHEMA = "shard binary, first_key bigint, ceiling double"

# Per-document overhead added to the text size, which limits how many tiny documents fit in a shard.
_BYTES_PER_DOCUMENT = 512

# Size of the batches within which texts are sorted by length before sharding.
_SORTED_BYTES = 28 * 2**20

# More chains mean fewer passes over the index, but each chain adds padding and work per pass.
_SEQUENCES_PER_CHAIN = 128
_MAX_CHAINS = 1024

# Over-fetch this many neighbours per seed, since other chains may use some of them first.
_SPARE_NEIGHBOURS = 128


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into ``window``-token sequences.

    Returns one row per piece: the document id, ``start`` within the document, ``length``, ``ids`` as
    little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.

    Null or empty text is encoded as just ``end_id``, and long documents span as many sequences as
    needed. Every row is packed, even if its id is null or duplicated. Ties between neighbours go to
    the smallest id. Other columns are ignored, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window holds at least one token.")
    texts_df = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    spark = docs.sparkSession
    keyed_df = with_row_key(texts_df, "id")
    tokenizer = WorkerCachedValue(spark, WordBpe(tokenizer_file))
    stats = CorpusStatistics.measure(keyed_df, tokenizer)
    cached_stats = WorkerCachedValue(spark, stats)

    def encode(texts: pa.Array) -> tuple[Words, Ragged]:
        bpe = tokenizer.get()
        words = bpe.words(texts)
        ids = words.codes.expand(bpe.merge(words.distinct))
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return words, Ragged(terminated_ids, sizes_to_offsets(ids.sizes + 1))

    def build_piece_table(
        doc_ids: pa.Array, ids: Ragged, pieces: Iterator[tuple]
    ) -> pa.Table:
        doc_idx, start, length, sequence, offset = np.array(list(pieces)).T
        piece_tokens = Ragged(
            ids.values[concat_ranges(ids.offsets[doc_idx] + start, length)],
            sizes_to_offsets(length),
        )
        columns = [
            doc_ids.take(doc_idx),
            start,
            length,
            piece_tokens.to_binary(ID_FORMAT),
        ]
        return pa.table(
            [*columns, ids.sizes[doc_idx], sequence, offset], names=schema.names
        )

    def pack_single_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(ROW_KEY)
        words, ids = encode(table["text"].combine_chunks())
        pieces = fill_windows(
            ids.sizes.tolist(), InvertedIndex(words, cached_stats.get()).scores, window
        )
        return build_piece_table(table["id"], ids, pieces)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_sort_longest_first, batches):
            for row_slice in iter_slices(batch["text"], shard_bytes):
                words, ids = encode(batch["text"][row_slice])
                shard = Shard.build(
                    batch[ROW_KEY][row_slice].to_numpy(),
                    ids.sizes,
                    words,
                    cached_stats.get(),
                )
                row = [shard.to_bytes()], shard.keys[:1], [shard.ceilings.mean()]
                yield pa.record_batch(
                    list(row), names=["shard", "first_key", "ceiling"]
                )

    def split_assigned_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            _, ids = encode(chunk["text"])
            assignments = zip(
                ids.sizes.tolist(), chunk["chain"].to_pylist(), chunk["at"].to_pylist()
            )
            pieces = (
                (doc_idx, start, length, chain << 32 | sequence, offset)
                for doc_idx, (size, chain, position) in enumerate(assignments)
                for start, length, sequence, offset in _split_into_pieces(
                    size, position, window
                )
            )
            yield from build_piece_table(chunk["id"], ids, pieces).to_batches()

    id_field = StructField(id_col, keyed_df.schema["id"].dataType)
    schema = StructType([id_field, *StructType.fromDDL(_PIECE_SCHEMA)])
    n_shards = (
        1 + (stats.n_bytes + stats.n_documents * _BYTES_PER_DOCUMENT) // shard_bytes
    )
    if n_shards == 1:
        single_shard_df = keyed_df.withColumn("shard", F.lit(0))
        return group_by_bucket(single_shard_df, "shard", 1).applyInArrow(
            pack_single_shard, schema
        )
    coalesced_df = keyed_df.drop("id").coalesce(spark.sparkContext.defaultParallelism)
    shards_df = with_arrow_batch_limits(
        coalesced_df, maxBytesPerBatch=_SORTED_BYTES
    ).mapInArrow(build_shards, _SHARD_SCHEMA)
    index = CorpusIndex(shards_df.sortWithinPartitions(F.desc("ceiling")))
    n_chains = max(
        n_shards, int(index.lengths.sum()) // (window * _SEQUENCES_PER_CHAIN)
    )
    chains, positions = build_chains(index, min(n_chains, _MAX_CHAINS), window)
    assignments_df = spark.createDataFrame(
        pa.table({ROW_KEY: index.keys, "chain": chains, "at": positions})
    )
    return keyed_df.join(assignments_df.hint("shuffle_hash"), ROW_KEY).mapInArrow(
        split_assigned_docs, schema
    )


def build_chains(
    index: CorpusIndex, n_chains: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's chain and the position of its first token in that chain.

    Chains are processed round-robin, each filling its current sequence with the top unused documents.
    If a seed's fetched neighbours run out, its sequence stays open and it is queried again.
    """
    lengths = index.lengths
    unused = np.ones(len(index.keys), bool)
    chains, positions = np.zeros((2, len(unused)), np.int64)
    seeds, chain_lengths = np.zeros((2, n_chains), np.int64)
    seed_candidates = (doc_idx for doc_idx in np.argsort(index.keys) if unused[doc_idx])

    def append_to_chain(doc_idx: int, chain: int) -> bool:
        """Append a document to a chain and return whether it fills the current sequence."""
        remaining = window - chain_lengths[chain] % window
        unused[doc_idx], chains[doc_idx], positions[doc_idx] = (
            False,
            chain,
            chain_lengths[chain],
        )
        chain_lengths[chain] += lengths[doc_idx]
        if remaining == window or lengths[doc_idx] > remaining:
            seeds[chain] = doc_idx
        return lengths[doc_idx] >= remaining

    while True:
        for chain in range(n_chains):
            while (
                chain_lengths[chain] % window == 0
                and (doc_idx := next(seed_candidates, None)) is not None
            ):
                append_to_chain(doc_idx, chain)
        if not unused.any():
            return chains, positions
        top_k = _SPARE_NEIGHBOURS + int(window / lengths[unused].mean())
        neighbours = index.neighbours(seeds, unused, top_k)
        for chain in range(n_chains):
            for doc_idx in neighbours[chain][unused[neighbours[chain]]]:
                if append_to_chain(doc_idx, chain):
                    break


def fill_windows(
    lengths: list[int], score_fn: Callable[[int], np.ndarray], window: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack a single chain, yielding ``(doc_idx, start, length, sequence, offset)`` per piece."""
    used = np.zeros(len(lengths), bool)
    seed, scores, chain_length = 0, None, 0
    for _ in lengths:
        if chain_length % window == 0:
            doc_idx = int(used.argmin())
        else:
            scores = score_fn(seed) if scores is None else scores
            scores[used] = -1
            doc_idx = int(scores.argmax())
        used[doc_idx] = True
        for start, length, sequence, offset in _split_into_pieces(
            lengths[doc_idx], chain_length, window
        ):
            if offset == 0:
                seed, scores = doc_idx, None
            yield doc_idx, start, length, sequence, offset
        chain_length += lengths[doc_idx]


def _sort_longest_first(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort rows by text length, descending.

    Long texts score highest, so their shards are exhausted early and later searches can skip them.
    """
    return batch.take(
        pc.array_sort_indices(pc.binary_length(batch["text"]), order="descending")
    )


def _split_into_pieces(
    size: int, at: int, window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Split ``size`` tokens at chain position ``at`` into ``(start, length, sequence, offset)``."""
    start = 0
    while start < size:
        sequence, offset = divmod(at + start, window)
        length = min(size - start, window - offset)
        yield start, length, sequence, offset
        start += length
