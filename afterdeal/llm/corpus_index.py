"""Exact BM25 search over a corpus, broadcasting each query to all shards of a stored index."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from afterdeal.llm.bm25 import CorpusStatistics, term_weights
from afterdeal.llm.frames import with_arrow_batch_limits
from afterdeal.llm.ragged import Ragged, sizes_to_offsets, run_starts, concat_ranges
from afterdeal.llm.words import Words, hash_strings
from afterdeal.workspace import materialize

# Terms in more than this fraction of the queries are scored by dense matrix multiplication.
_DENSE_FRACTION = 1 / 8
_MAX_DENSE_WORDS = 2048

# For all other terms, query posting lists are read in padded runs of this length.
_RUN_LENGTH = 4

# Batch sizes for scoring documents and accumulating their runs. The latter is approximate.
_DOCUMENTS_PER_BATCH = 256
_RUNS_PER_BATCH = 2**13

# A shard's term ids are local to pages of this size, so that each id fits in two bytes.
_PAGE_TERMS = 2**16

# With more tasks than this, results are partially merged on the executors before collection.
_RESULTS_AT_ONCE = 16

# Results are sent and merged in blocks of this many seeds, which bounds the memory for sorting.
_SEEDS_PER_BLOCK = 128

_NO_MATCHES = (np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0))


class Queries:
    """Inverted index from ``terms`` to the queries containing them. Reusable across shards."""

    def __init__(self, terms: pd.Index, queries: Ragged):
        self.terms, self._n_queries = terms, len(queries)
        pairs = np.sort(queries.values << 32 | queries.owners)
        sizes = np.bincount(queries.values, minlength=len(terms))
        postings = Ragged(pairs & 0xFFFFFFFF, sizes_to_offsets(sizes))

        dense_terms = np.flatnonzero(sizes > _DENSE_FRACTION * len(queries))
        dense_terms = dense_terms[np.argsort(-sizes[dense_terms])[:_MAX_DENSE_WORDS]]
        self._dense_row = np.full(len(terms), len(dense_terms), np.int16)
        self._dense_row[dense_terms] = np.arange(len(dense_terms))
        self._dense = np.zeros((len(dense_terms), len(queries)))
        dense = postings.take(dense_terms)
        self._dense[dense.owners, dense.values] = 1

        # Spread padding over several dummy columns, as additions to one column would run serially.
        sizes[dense_terms] = 0
        self._n_runs = -(-sizes // _RUN_LENGTH)
        self._first_run = sizes_to_offsets(self._n_runs)
        pad = np.arange(_RUN_LENGTH) + len(queries)
        self._runs = np.tile(
            pad.astype(np.min_scalar_type(pad[-1])), (self._first_run[-1], 1)
        )
        positions = concat_ranges(self._first_run[:-1] * _RUN_LENGTH, sizes)
        self._runs.ravel()[positions] = postings.values[
            concat_ranges(postings.starts, sizes)
        ]

    @classmethod
    def of(cls, term_hashes: Ragged) -> "Queries":
        """Build the index from the term hashes of each query."""
        term_ids, terms = pd.factorize(term_hashes.values)
        return cls(pd.Index(terms), Ragged(term_ids, term_hashes.offsets))

    def scores(self, docs: Ragged, weights: np.ndarray) -> np.ndarray:
        """Return document-by-query scores for ``docs`` given as weighted indices into ``terms``."""
        n_dense = len(self._dense)
        width = self._n_queries + _RUN_LENGTH
        doc_idx = docs.owners
        weights = weights.astype(float)
        dense_weights = np.zeros((len(docs), n_dense + 1))
        dense_weights.ravel()[
            doc_idx * (n_dense + 1) + self._dense_row.take(docs.values)
        ] = weights
        scores = np.zeros((len(docs), width))
        np.matmul(
            dense_weights[:, :n_dense], self._dense, out=scores[:, : self._n_queries]
        )

        first_run = self._first_run.take(docs.values)
        n_runs = self._n_runs.take(docs.values)
        run_offsets = sizes_to_offsets(n_runs)[docs.offsets]
        row_offsets = np.arange(len(docs)) * width
        sizes = np.diff(run_offsets) * _RUN_LENGTH
        batch_starts = np.flatnonzero(
            run_starts(run_offsets[:-1] // _RUNS_PER_BATCH)
        ).tolist()
        for start, end in zip(batch_starts, [*batch_starts[1:], len(docs)]):
            span = slice(docs.offsets[start], docs.offsets[end])
            cells = np.repeat(row_offsets[start:end], sizes[start:end])
            cells += self._runs.take(
                concat_ranges(first_run[span], n_runs[span]), axis=0
            ).ravel()
            np.add.at(
                scores.ravel(),
                cells,
                np.repeat(weights[span], n_runs[span] * _RUN_LENGTH),
            )
        return scores[:, : self._n_queries]


@dataclass(frozen=True)
class Shard:
    """Forward index from documents to their hashed ``terms``, with ``keys`` and ``lengths``.

    ``sizes`` holds the term count per document and page. Page-local term ids (``numbers``) and
    term frequencies (``repeats``) follow the same order. This is more compact than storing weights.
    ``ceilings`` holds the sum of each document's weights, an upper bound on its scores.
    """

    keys: np.ndarray
    lengths: np.ndarray
    damping: np.ndarray
    ceilings: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    sizes: np.ndarray
    numbers: np.ndarray
    repeats: np.ndarray

    @classmethod
    def build(
        cls,
        keys: np.ndarray,
        lengths: np.ndarray,
        words: Words,
        corpus_stats: CorpusStatistics,
    ) -> "Shard":
        terms, (postings, tf) = hash_strings(words.distinct), words.codes.tally()
        n_pages, (pages, ids) = 1 + len(terms) // _PAGE_TERMS, divmod(
            postings.values, _PAGE_TERMS
        )
        sizes = np.bincount(
            postings.owners * n_pages + pages, minlength=len(keys) * n_pages
        )
        idf = corpus_stats.idf_of(terms)
        damping = corpus_stats.damping(words.codes.sizes)
        weights = term_weights(idf[postings.values], tf, damping[postings.owners])
        return cls(
            keys=keys,
            lengths=lengths,
            damping=damping,
            ceilings=np.bincount(postings.owners, weights, len(keys)),
            terms=terms,
            idf=idf,
            sizes=sizes.astype(np.int32).reshape(-1, n_pages),
            numbers=ids.astype(np.uint16),
            repeats=tf.astype(np.min_scalar_type(tf.max(initial=0))),
        )

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    def terms_of(self, mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the key and term hashes of each document selected by ``mask``."""
        postings, _ = self._postings(np.flatnonzero(mask))
        return (
            (key, self.terms[postings[i]])
            for i, key in enumerate(self.keys[mask].tolist())
        )

    def scores(self, terms: pd.Index, queries: Ragged, mask: np.ndarray) -> np.ndarray:
        """Return query-by-document scores for the documents selected by ``mask``.

        Queries are given as indices into ``terms``.
        """
        blocks = (
            scores for _, scores in self.scored_blocks(Queries(terms, queries), mask)
        )
        return np.concatenate([np.zeros((0, len(queries))), *blocks]).T

    def scored_blocks(
        self, queries: Queries, mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of keys and per-query scores for the documents selected by ``mask``."""
        selected_rows = np.flatnonzero(mask)
        term_lookup = None
        if self.sizes[selected_rows].sum() > len(self.terms):
            term_lookup = queries.terms.get_indexer(self.terms)
        for start in range(0, len(selected_rows), _DOCUMENTS_PER_BATCH):
            rows = selected_rows[start : start + _DOCUMENTS_PER_BATCH]
            postings, idx = self._postings(rows)
            if term_lookup is None:
                query_term_ids = queries.terms.get_indexer(
                    self.terms.take(postings.values)
                )
            else:
                query_term_ids = term_lookup.take(postings.values)
            hits = np.flatnonzero(query_term_ids >= 0)
            matched_terms = Ragged(
                query_term_ids.take(hits), np.searchsorted(hits, postings.offsets)
            )
            idf = self.idf.take(postings.values.take(hits))
            tf = self.repeats.take(idx.take(hits))
            weights = term_weights(
                idf, tf, np.repeat(self.damping[rows], matched_terms.sizes)
            )
            yield self.keys[rows], queries.scores(matched_terms, weights)

    def _postings(self, rows: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return the given documents' indices into ``terms`` and their storage positions."""
        sizes = self.sizes[rows]
        totals = sizes.sum(axis=1)
        n_pages = sizes.shape[1]
        positions = concat_ranges(
            sizes_to_offsets(self.sizes.ravel())[rows * n_pages], totals
        )
        pages = np.repeat(
            np.tile(np.arange(n_pages) * _PAGE_TERMS, len(rows)), sizes.ravel()
        )
        return (
            Ragged(pages + self.numbers.take(positions), sizes_to_offsets(totals)),
            positions,
        )


class CorpusIndex:
    """Materialized table of serialized shards, each identified by its ``first_key``.

    Document indices refer to positions in ``keys`` and ``lengths``.
    """

    def __init__(self, shards: DataFrame):
        self._context = shards.sparkSession.sparkContext
        materialized = with_arrow_batch_limits(
            materialize(shards), maxRecordsPerBatch=1
        )
        self._stored = materialized.coalesce(self._context.defaultParallelism)
        metadata = self._visit(
            lambda shards: ((shard.keys, shard.lengths) for shard in shards)
        )
        keys, lengths = zip(*_unpickle_rows(metadata.toArrow()))
        self.keys = np.concatenate(keys)
        self.lengths = np.concatenate(lengths)
        self._numbers = pd.Index(self.keys)
        self._starts = sizes_to_offsets([len(shard_keys) for shard_keys in keys])[:-1]

    def neighbours(
        self, seeds: np.ndarray, candidate_mask: np.ndarray, depth: int
    ) -> Ragged:
        """Return the top ``depth`` candidates per seed, ordered by descending score, then key."""
        masks = self._by_shard(candidate_mask)
        broadcast = self._context.broadcast(
            (self.keys[seeds], self._terms_of(seeds), masks)
        )
        n_seeds = len(seeds)

        def search(shards: Iterator[Shard]) -> Iterator[tuple]:
            seed_keys, pickled_terms, masks = broadcast.value
            masked_shards = (
                (shard, _unpack_shard_mask(shard, masks)) for shard in shards
            )
            top = find_top_matches(
                _get_terms_by_key(seed_keys, pickled_terms), masked_shards, depth
            )
            splits = np.searchsorted(
                top[0], np.arange(_SEEDS_PER_BLOCK, n_seeds, _SEEDS_PER_BLOCK)
            )
            yield from enumerate(zip(*(np.split(column, splits) for column in top)))

        matches = self._visit(search, masks)
        merge = partial(_merge_blocks, depth=depth)
        if self._context.defaultParallelism > _RESULTS_AT_ONCE:
            matches = _map_pickled(matches.repartition(_RESULTS_AT_ONCE), merge)
        _, blocks = zip(*merge(_unpickle_rows(matches.toArrow())))
        broadcast.destroy()
        seed_ids, keys, _ = map(np.concatenate, zip(*blocks))
        return Ragged.of_owners(self._numbers.get_indexer(keys), seed_ids, n_seeds)

    def _terms_of(self, doc_indices: np.ndarray) -> pa.Table:
        """Collect pickled lists of ``(key, terms)`` pairs, to be deserialized only on executors."""
        mask = np.zeros(len(self.keys), bool)
        mask[doc_indices] = True
        masks = self._by_shard(mask)

        def look_up_terms(shards: Iterator[Shard]) -> Iterator[list]:
            return (
                list(shard.terms_of(_unpack_shard_mask(shard, masks)))
                for shard in shards
            )

        return self._visit(look_up_terms, masks).toArrow()

    def _visit(
        self,
        compute: Callable[[Iterator[Shard]], Iterator],
        first_keys: Iterable[int] = (),
    ) -> DataFrame:
        """Apply ``compute`` to each partition's shards, filtered by ``first_keys`` if non-empty."""
        keys_sql = ", ".join(f"{key}L" for key in first_keys)
        shards = (
            self._stored.where(f"first_key IN ({keys_sql})")
            if keys_sql
            else self._stored
        )
        return _map_pickled(shards, lambda rows: compute(Shard(**row) for row in rows))

    def _by_shard(self, mask: np.ndarray) -> dict[int, np.ndarray]:
        """Split ``mask`` into per-shard bitmaps by first key, omitting those with no bits set."""
        shard_masks = zip(
            self.keys[self._starts].tolist(), np.split(mask, self._starts[1:])
        )
        return {
            key: np.packbits(shard_mask)
            for key, shard_mask in shard_masks
            if shard_mask.any()
        }


def find_top_matches(
    seeds: Ragged, shards: Iterable[tuple[Shard, np.ndarray]], depth: int
) -> tuple:
    """Return the top ``depth`` selected documents per seed query as ``(seeds, keys, scores)``.

    Each seed has a cutoff score that at least ``depth`` documents have reached. A document whose
    upper bound is below it cannot qualify, so it is scored only for the seeds with the lowest
    cutoffs: all, half, a quarter or fewer. Pruning is most effective when the shards with the
    longest texts come first.
    """
    candidates, cutoffs, order = [_NO_MATCHES], np.zeros(len(seeds)), None
    seed_ids = np.arange(len(seeds), dtype=np.min_scalar_type(len(seeds)))
    group_sizes = np.unique(len(seeds) >> np.arange(len(seeds).bit_length() + 1))

    @cache
    def get_query_group(size: int) -> tuple[np.ndarray, Queries]:
        members = seed_ids if size == len(seeds) else seed_ids[order[:size]]
        return members, Queries.of(seeds.take(members))

    for shard, mask in shards:
        n_queries = mask * len(seeds)
        if cutoffs.any():
            order = np.argsort(cutoffs) if order is None else order
            suffix_min = np.minimum.accumulate(cutoffs[order][::-1])[::-1]
            n_required = np.searchsorted(suffix_min, shard.ceilings, side="right")
            n_queries = mask * group_sizes[np.searchsorted(group_sizes, n_required)]
        for size in np.unique(n_queries[n_queries > 0])[::-1].tolist():
            members, queries = get_query_group(size)
            for keys, scores in shard.scored_blocks(queries, n_queries == size):
                row, column = np.divmod(
                    np.flatnonzero(scores >= cutoffs[members]), size
                )
                candidates.append((members[column], keys[row], scores[row, column]))
                if sum(len(batch[0]) for batch in candidates) >= 2 * depth * len(seeds):
                    retained, cutoffs = _prune_candidates(candidates, depth)
                    candidates = [retained]
        candidates = [tuple(map(np.concatenate, zip(*candidates)))]
    return _merge_top_matches(candidates, depth)


def _get_terms_by_key(keys: np.ndarray, pickled_terms: pa.Table) -> Ragged:
    """Return the term hashes of each document in ``keys``."""
    terms_by_key = dict(
        pair for pairs in _unpickle_rows(pickled_terms) for pair in pairs
    )
    doc_terms = [terms_by_key[key] for key in keys.tolist()]
    return Ragged(
        np.concatenate(doc_terms), sizes_to_offsets([len(terms) for terms in doc_terms])
    )


def _map_pickled(rows: DataFrame, compute: Callable[[Iterator], Iterator]) -> DataFrame:
    """Apply ``compute`` like ``RDD.mapPartitions``, using Arrow to move large values faster."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in compute(
            value for batch in batches for value in _unpickle_rows(batch)
        ):
            yield pa.record_batch({"value": [pickle.dumps(result)]})

    return rows.mapInArrow(map_partition, "value binary")


def _unpickle_rows(rows: pa.Table | pa.RecordBatch) -> Iterator:
    return (pickle.loads(value.as_buffer()) for value in rows[0])


def _unpack_shard_mask(shard: Shard, masks: dict[int, np.ndarray]) -> np.ndarray:
    return np.unpackbits(masks[int(shard.keys[0])], count=len(shard.keys)).view(bool)


def _merge_blocks(
    results: Iterator[tuple[int, tuple]], depth: int
) -> list[tuple[int, tuple]]:
    """Incrementally merge partial results into the top matches for each block of seeds."""
    top_matches = {}
    for block, matches in results:
        top_matches[block] = _merge_top_matches(
            [top_matches.get(block, _NO_MATCHES), matches], depth
        )
    return sorted(top_matches.items())


def _prune_candidates(candidates: list[tuple], depth: int) -> tuple[tuple, np.ndarray]:
    """Return the matches that may be in each seed's top ``depth``, and per-seed cutoff scores.

    Every seed must have at least ``depth`` matches. Sorting only the high bits of the scores rounds
    them down and is much faster than a full ranking, which is used only when there are many ties.
    """
    seeds, _, scores = matches = tuple(map(np.concatenate, zip(*candidates)))
    ranked = np.sort(seeds.astype(np.int64) << 32 | scores.view(np.int64) >> 32)
    cutoffs = (ranked[np.cumsum(np.bincount(seeds)) - depth] << 32).view(float)
    keep_idx = np.flatnonzero(scores >= cutoffs.take(seeds))
    matches = tuple(column.take(keep_idx) for column in matches)
    return (
        _merge_top_matches([matches], depth)
        if len(keep_idx) > 1.5 * depth * len(cutoffs)
        else matches
    ), cutoffs


def _merge_top_matches(candidates: list[tuple], depth: int) -> tuple:
    """Merge ``(seeds, keys, scores)`` batches into the sorted top ``depth`` matches per seed."""
    seeds, keys, scores = map(np.concatenate, zip(*candidates))
    # Seeds are small integers and can be radix sorted, so two sorts are far faster than lexsort.
    order = np.argsort(-scores)
    order = order[np.argsort(seeds[order], kind="stable")]
    is_run_start = run_starts(seeds[order]) | run_starts(scores[order])
    tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
    order[tied] = order[tied][
        np.lexsort((keys[order[tied]], np.cumsum(is_run_start)[tied]))
    ]
    counts = np.bincount(seeds)
    order = order[
        concat_ranges(sizes_to_offsets(counts)[:-1], np.minimum(counts, depth))
    ]
    return seeds[order], keys[order], scores[order]
