"""Represent documents as globally ordered sets of word n-grams, keeping only shared shingles.

A shingle unique to one document adds to its set size but not to any overlap, so it only needs to
be counted. Shingles that occur in exactly the same documents are interchangeable, so they are
merged into one *token* weighted by their count. This compresses a pair of near-duplicates to a
few tokens while preserving every intersection size. Tokens sort by ascending frequency.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.llm.frames import WorkerCachedValue, group_by_bucket, map_slices
from afterdeal.llm.frequent import most_frequent
from afterdeal.llm.ragged import Ragged, sizes_to_offsets, run_starts
from afterdeal.llm.words import Words, hash_strings, hash_integers
from afterdeal.workspace import materialize

# Target number of postings per bucket when shuffling by shingle.
BUCKET_POSTINGS = 1_500_000

# A shingle is hot if its document count in one batch reaches the threshold and it is among the
# MAX_HOT_SHINGLES most frequent such shingles. Its postings are spread across all buckets to
# avoid skew. Neither setting affects the computed overlaps.
HOT_SHINGLE_BATCH_THRESHOLD = 8
MAX_HOT_SHINGLES = 1_000_000


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored as ``sizes`` (``node, size``) and ``shared`` (``node, token, weight``)."""

    sizes: DataFrame
    shared: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, n_words: int) -> "ShingleSets":
        """Build from rows of a unique ``node`` and a ``text`` in two passes and one large shuffle."""
        profile_df = materialize(_profile_shingles(texts, n_words))
        sizes = profile_df.where("is_node").selectExpr("key AS node", "count AS size")
        frequent = (
            profile_df.where("NOT is_node")
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
        hot = most_frequent(frequent, "count", MAX_HOT_SHINGLES)
        hot_counts = pd.Series(
            hot["count"].to_numpy(), hot["key"].to_numpy().view(np.uint64)
        )
        n_postings = sizes.agg(F.sum("size")).first()[0] or 0
        n_buckets = 1 + n_postings // BUCKET_POSTINGS
        shared = _build_shared_tokens(
            texts, n_words, WorkerCachedValue(texts.sparkSession, hot_counts), n_buckets
        )
        return cls(sizes, shared)


def hash_shingles(texts: pa.Array, n_words: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n_words``
    words yields one shingle, and a text with no words yields none.
    """
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so shingles never cross text boundaries and short texts fill a shingle.
    ends = np.repeat(words.codes.offsets[1:], n_words)
    padded = np.insert(hash_strings(words.distinct)[words.codes.values], ends, 0)
    hashes = padded[: len(padded) - n_words].copy()
    for offset in range(1, n_words):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
        hashes += padded[offset : offset + len(hashes)]
    starts = words.codes.starts + n_words * np.arange(len(texts))
    counts = np.maximum(words.codes.sizes - n_words + 1, words.codes.sizes > 0)
    rows = [
        np.sort(hashes[start : start + n])
        for start, n in zip(starts, counts, strict=True)
    ]
    shingles = Ragged(np.concatenate(rows), sizes_to_offsets(counts))
    is_first = run_starts(shingles.values)
    is_first[shingles.starts[counts > 0]] = True
    return shingles.where(is_first)


def _profile_shingles(texts: DataFrame, n_words: int) -> DataFrame:
    """Return each node's set size and each batch's frequent shingles with their counts."""

    def profile_batch(batch: pa.RecordBatch) -> tuple:
        shingles = hash_shingles(batch["text"], n_words)
        hashes, counts = np.unique(shingles.values, return_counts=True)
        frequent = counts >= HOT_SHINGLE_BATCH_THRESHOLD
        keys = np.concatenate(
            [batch["node"].to_numpy(), hashes[frequent].view(np.int64)]
        )
        return (
            np.arange(len(keys)) < len(batch),
            keys,
            np.append(shingles.sizes, counts[frequent]),
        )

    return map_slices(texts, profile_batch, "is_node boolean, key bigint, count bigint")


def _build_shared_tokens(
    texts: DataFrame,
    n_words: int,
    hot_counts: WorkerCachedValue[pd.Series],
    n_buckets: int,
) -> DataFrame:
    """Shuffle all postings, packed by bucket at just over 8 bytes each, and build the tokens."""

    def partition_postings(batch: pa.RecordBatch) -> tuple:
        shingles = hash_shingles(batch["text"], n_words)
        hashes = shingles.values
        nodes = np.repeat(batch["node"].to_numpy(), shingles.sizes)
        bucket_keys = hashes.copy()
        is_hot = hot_counts.get().index.get_indexer(hashes) >= 0
        bucket_keys[is_hot] = hash_integers(nodes[is_hot])
        buckets = ((bucket_keys >> 32) * n_buckets >> 32).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        hashes = hashes[order]
        nodes = nodes[order]
        bucket_offsets = np.append(np.flatnonzero(run_starts(buckets)), len(order))
        runs = np.flatnonzero(run_starts(buckets) | run_starts(nodes))
        bucket_run_offsets = np.searchsorted(runs, bucket_offsets)
        return (
            buckets[bucket_offsets[:-1]].astype(np.int32),
            Ragged(hashes, bucket_offsets).to_binary("<u8"),
            Ragged(nodes[runs], bucket_run_offsets).to_binary("<i8"),
            Ragged(np.diff(runs, append=len(order)), bucket_run_offsets).to_binary(
                "<i4"
            ),
        )

    def build_bucket_tokens(bucket: pa.Table) -> pa.Table:
        hashes, nodes, run_lengths = (
            Ragged.of_binary(bucket[name].combine_chunks(), dtype).values
            for name, dtype in (("hashes", "<u8"), ("nodes", "<i8"), ("runs", "<i4"))
        )
        return _postings_to_tokens(
            hashes, np.repeat(nodes, run_lengths), hot_counts.get()
        )

    postings_df = map_slices(
        texts,
        partition_postings,
        "bucket int, hashes binary, nodes binary, runs binary",
    )
    buckets = group_by_bucket(postings_df, "bucket", n_buckets)
    return buckets.applyInArrow(
        build_bucket_tokens, "node bigint, token bigint, weight bigint"
    )


def _postings_to_tokens(
    hashes: np.ndarray, nodes: np.ndarray, hot_counts: pd.Series
) -> pa.Table:
    """Emit one token per hot shingle, and merge other shared shingles by their document set."""
    hot_idx = hot_counts.index.get_indexer(hashes)
    is_hot = hot_idx >= 0
    hot_nodes = nodes[is_hot]
    hot_tokens = _encode_token(hot_counts.to_numpy()[hot_idx[is_hot]], hashes[is_hot])

    order = np.argsort(hashes)
    order = order[~is_hot[order]]
    postings = Ragged(
        nodes[order], np.append(np.flatnonzero(run_starts(hashes[order])), len(order))
    )
    postings = postings.take(np.flatnonzero(postings.sizes > 1))
    fingerprints = np.add.reduceat(hash_integers(postings.values), postings.starts)
    _, first_idx, weights = np.unique(
        fingerprints, return_index=True, return_counts=True
    )
    postings = postings.take(first_idx)
    tokens = _encode_token(postings.sizes, fingerprints[first_idx])
    return pa.table(
        {
            "node": np.append(postings.values, hot_nodes),
            "token": np.append(tokens[postings.owners], hot_tokens),
            "weight": np.append(weights[postings.owners], np.ones_like(hot_nodes)),
        }
    )


def _encode_token(doc_counts: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Pack 7 bits of log document frequency followed by the top 56 bits of the hash ``name``."""
    log_frequency = np.minimum(3 * np.log2(doc_counts + 0.5), 127).astype(np.int64)
    return log_frequency << 56 | (name >> 8).astype(np.int64)
