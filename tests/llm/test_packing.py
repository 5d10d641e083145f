import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from afterdeal.llm import corpus_index, packing
from afterdeal.llm.bm25 import CorpusStatistics, InvertedIndex
from afterdeal.llm.frames import WorkerCachedValue
from afterdeal.llm.packing import fill_windows, pack_sequences
from afterdeal.llm.ragged import Ragged, sizes_to_offsets
from afterdeal.llm.reports import WORD_TOKENIZER
from afterdeal.llm.vocabulary import tokenizer_path
from afterdeal.llm.word_bpe import WordBpe
from tests.llm.corpora import (
    create_partitioned_df,
    edge_case_documents,
    random_words,
    to_string_array,
)
from tests.support import collect_sorted_rows

TOKENIZER_PATH = tokenizer_path(WORD_TOKENIZER)


def test_scores_match_bm25_formula(spark):
    rng = random.Random(0)
    vocabulary = random_words(rng, 60)
    frequencies = [1 / rank**2 for rank in range(1, 61)]
    docs = [
        rng.choices(vocabulary, frequencies, k=rng.randrange(40)) for _ in range(100)
    ]
    texts = [" ".join(words) for words in docs]
    bpe = WordBpe(TOKENIZER_PATH)
    corpus_stats = CorpusStatistics.measure(
        create_partitioned_df(spark, enumerate(texts)), WorkerCachedValue(spark, bpe)
    )
    mean_length = sum(map(len, docs)) / len(docs)

    def bm25_weight(word: str, words: list[str]) -> float:
        doc_freq = sum(word in doc for doc in docs)
        term_freq = words.count(word)
        idf = math.log(1 + (len(docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(words) / mean_length))
        )

    shard = InvertedIndex(bpe.words(to_string_array(texts[:50])), corpus_stats)
    for seed in range(10):
        expected = [
            sum(bm25_weight(word, words) for word in set(docs[seed]))
            for words in docs[:50]
        ]
        assert shard.scores(seed) == pytest.approx(expected, rel=1e-5)


def test_fill_windows_packs_top_unused_neighbours_and_seeds_next_window_with_overflow():
    scores_by_seed = {0: [9, 1, 2, 3, 1], 2: [8, 0, 9, 7, 5]}
    pieces = fill_windows(
        [2, 1, 4, 1, 3], lambda seed: np.array(scores_by_seed[seed], float), 5
    )
    assert list(pieces) == [
        *((0, 0, 2, 0, 0), (3, 0, 1, 0, 2), (2, 0, 2, 0, 3)),
        *((2, 2, 2, 1, 0), (4, 0, 3, 1, 2)),
        (1, 0, 1, 2, 0),
    ]


def test_packs_each_token_of_edge_case_documents_once_without_gaps(scattered):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    docs_df = create_partitioned_df(scattered, edge_case_documents()).withColumns(
        {"shard": F.lit(0), "ids": F.lit(0)}
    )
    pieces_df = pack_sequences(docs_df, TOKENIZER_PATH, window=100, shard_bytes=60_000)
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.length == len(ids) > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    expected = Counter()
    for doc_id, text in edge_case_documents():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected
    n_shards = len({sequence_id >> 32 for sequence_id in sequence_lengths})
    assert max(sequence_lengths.values()) == 100 and 1 < n_shards >= sum(
        n < 100 for n in sequence_lengths.values()
    )


def test_same_topic_documents_share_sequences(spark):
    rng = random.Random(0)
    topics = [
        "cat dog horse cow".split(),
        "red green blue pink".split(),
        "one two six ten".split(),
    ]
    rows = [(i, " ".join(rng.choices(topics[i % 3], k=9))) for i in range(60)]
    pieces_df = pack_sequences(
        create_partitioned_df(spark, rows), TOKENIZER_PATH, window=50
    )
    assert pieces_df.select("sequence_id", F.col("doc_id") % 3).distinct().count() == 12


@pytest.mark.parametrize("spare", [1, 128])
def test_neighbours_are_top_scoring_unused_documents_across_shards(
    spark, monkeypatch, spare
):
    monkeypatch.setattr(packing, "_SPARE_NEIGHBOURS", spare, raising=False)
    rng = random.Random(0)
    bpe = WordBpe(TOKENIZER_PATH)
    vocabulary = "cat dog horse cow red green blue pink one two six ten".split()
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(30)
    ] * 2
    docs_df = create_partitioned_df(spark, enumerate(texts))
    corpus_stats = CorpusStatistics.measure(docs_df, WorkerCachedValue(spark, bpe))
    reference_index = InvertedIndex(bpe.words(to_string_array(texts)), corpus_stats)
    pieces_df = pack_sequences(docs_df, TOKENIZER_PATH, window=30, shard_bytes=6000)
    chains = defaultdict(list)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        if piece.offset == 0:
            seed_scores = reference_index.scores(piece.doc_id)
        if piece.start == 0:
            scores = seed_scores if piece.offset else np.zeros(len(texts))
            chains[piece.sequence_id >> 32].append((piece.doc_id, scores))

    # For some interleaving of the chains, every selection must be the top-scoring unused document.
    unused = np.ones(len(texts), bool)
    for _ in texts:
        for chain in filter(None, chains.values()):
            if chain[0][0] == np.where(unused, chain[0][1], -1).argmax():
                unused[chain.pop(0)[0]] = False
    assert len(chains) > 1 and not unused.any()


@pytest.mark.parametrize("n_documents", [255, 600])
def test_shard_scores_for_unused_documents_match_reference_index(n_documents):
    rng = random.Random(0)
    vocabulary = random_words(rng, 500)
    frequencies = [1 / rank for rank in range(1, 501)]
    docs = [
        rng.choices(vocabulary, frequencies, k=rng.randrange(40))
        for _ in range(n_documents)
    ]
    words = WordBpe(TOKENIZER_PATH).words(
        to_string_array([" ".join(doc) for doc in docs])
    )
    idf = np.random.default_rng(0).random(2**20, np.float32)
    corpus_stats = CorpusStatistics(n_documents, 20 * n_documents, 0, idf)
    keys = np.arange(n_documents)
    expected = np.array(list(map(InvertedIndex(words, corpus_stats).scores, keys)))
    shard = corpus_index.Shard.build(keys, words.codes.sizes, words, corpus_stats)
    terms_per_doc = [terms for _, terms in shard.terms_of(keys >= 0)]
    term_codes, terms = pd.factorize(np.concatenate(terms_per_doc))
    queries = Ragged(term_codes, sizes_to_offsets(list(map(len, terms_per_doc))))
    for unused in (keys >= 0, keys % 3 == 1, keys == 7, words.codes.sizes == 0):
        assert np.array_equal(
            shard.scores(pd.Index(terms), queries, unused), expected[:, unused]
        )


def test_search_skips_exhausted_shards(spark, monkeypatch):
    shard_counts = []
    original_map_pickled = corpus_index._map_pickled

    def spy_map_pickled(shards, compute):
        shard_counts.append(shards.count())
        return original_map_pickled(shards, compute)

    monkeypatch.setattr(corpus_index, "_map_pickled", spy_map_pickled)
    vocabulary = "cat dog horse cow red green blue pink one two six ten".split()
    rows = [(i - 2**63, " ".join(vocabulary[: 1 + i % 12])) for i in range(120)]
    pieces_df = pack_sequences(
        create_partitioned_df(spark, rows).coalesce(1),
        TOKENIZER_PATH,
        window=25,
        shard_bytes=8000,
    )
    assert pieces_df.agg(F.sum("length")).first()[0] == sum(
        2 + i % 12 for i in range(120)
    )
    assert 2 * shard_counts[-1] < shard_counts[0]


@pytest.mark.parametrize("results_at_once", [2, 16])
def test_search_with_many_seeds_is_exact_and_uses_bounded_memory(
    spark, monkeypatch, results_at_once
):
    monkeypatch.setattr(corpus_index, "_RESULTS_AT_ONCE", results_at_once)
    rng = random.Random(0)
    bpe = WordBpe(TOKENIZER_PATH)
    keys = np.arange(1200)
    vocabulary = random_words(rng, 3000)
    texts = to_string_array(
        [" ".join(rng.sample(vocabulary, size)) for size in range(600)] * 2
    )
    idf = np.random.default_rng(0).random(2**20, np.float32)
    corpus_stats = CorpusStatistics(len(keys), 300 * len(keys), 0, idf)
    shards = (
        corpus_index.Shard.build(
            shard_keys, shard_keys, bpe.words(texts.take(shard_keys)), corpus_stats
        )
        for shard_keys in np.split(keys, 8)
    )
    rows = [(shard.to_bytes(), int(shard.keys[0])) for shard in shards]
    index = corpus_index.CorpusIndex(
        create_partitioned_df(spark, rows, "shard binary, first_key bigint")
    )

    tracemalloc.start()
    try:
        neighbours = index.neighbours(np.arange(1024), index.keys % 7 > 0, 128)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    reference_index = InvertedIndex(bpe.words(texts), corpus_stats)
    for seed, key in enumerate(index.keys[:1024]):
        ranked_keys = np.argsort(-reference_index.scores(key), kind="stable")
        assert np.array_equal(
            index.keys[neighbours[seed]], ranked_keys[ranked_keys % 7 > 0][:128]
        )
    assert peak_bytes < 16 * 2**20


def build_shards_and_index(
    texts: list[str], n_shards: int
) -> tuple[list, InvertedIndex]:
    """Return shards paired with all-true document masks, and an unsharded reference index."""
    bpe = WordBpe(TOKENIZER_PATH)
    keys = np.arange(len(texts))
    words = bpe.words(to_string_array(texts))
    idf = 1 + np.random.default_rng(0).random(2**20, np.float32)
    corpus_stats = CorpusStatistics(len(texts), len(words.codes.values), 0, idf)
    shards = (
        corpus_index.Shard.build(
            shard_keys,
            shard_keys,
            bpe.words(to_string_array(texts).take(shard_keys)),
            corpus_stats,
        )
        for shard_keys in np.split(keys, n_shards)
    )
    return [(shard, shard.keys >= 0) for shard in shards], InvertedIndex(
        words, corpus_stats
    )


def seed_terms(shards: list, seeds: np.ndarray) -> Ragged:
    terms_per_seed = [
        terms
        for shard, _ in shards
        for _, terms in shard.terms_of(np.isin(shard.keys, seeds))
    ]
    return Ragged(
        np.concatenate(terms_per_seed), sizes_to_offsets(list(map(len, terms_per_seed)))
    )


def expected_top_keys(
    reference_index: InvertedIndex, seeds: np.ndarray, depth: int
) -> np.ndarray:
    return np.ravel(
        [
            np.argsort(-reference_index.scores(seed), kind="stable")[:depth]
            for seed in seeds
        ]
    )


def test_search_prunes_documents_that_cannot_reach_top_k(monkeypatch):
    rng = random.Random(0)
    score_batches = []
    original_scores = corpus_index.Queries.scores
    vocabulary = random_words(rng, 600)
    texts = [" ".join(rng.sample(vocabulary, int(400 * 0.997**i))) for i in range(2100)]
    shards, reference_index = build_shards_and_index(texts, 7)

    def spy_scores(*args):
        score_batches.append(original_scores(*args))
        return score_batches[-1]

    monkeypatch.setattr(corpus_index.Queries, "scores", spy_scores)
    # The last seeds are short or empty, so any document can be among their top matches.
    seeds = np.append(np.arange(60), [900, 1500, 1900, 2099])
    _, keys, _ = corpus_index.find_top_matches(seed_terms(shards, seeds), shards, 20)
    assert np.array_equal(keys, expected_top_keys(reference_index, seeds, 20))
    assert 2 * sum(batch.size for batch in score_batches) < len(seeds) * len(texts)


def test_search_is_exact_with_large_vocabulary_and_high_term_frequencies():
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(150_000)]
    texts = [
        " ".join(rng.sample(vocabulary, 9000) + ["cat"] * 20 * i) for i in range(40)
    ]
    (shards, reference_index), seeds = build_shards_and_index(texts, 1), np.arange(40)
    _, keys, scores = corpus_index.find_top_matches(
        seed_terms(shards, seeds), shards, 5
    )
    assert np.array_equal(keys, expected_top_keys(reference_index, seeds, 5))
    assert np.array_equal(scores[-5:], reference_index.scores(39)[keys[-5:]])


def test_search_over_many_short_duplicates_uses_bounded_memory():
    shards, reference_index = build_shards_and_index(
        ["cat dog", "cat dog", "red cow", ""] * 5000, 1
    )
    seeds = np.arange(500)
    tracemalloc.start()
    try:
        _, keys, _ = corpus_index.find_top_matches(
            seed_terms(shards, seeds), shards, 20
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(keys, expected_top_keys(reference_index, seeds, 20))
    assert peak_bytes < 16 * 2**20


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_sorted_rows(
            pack_sequences(create_partitioned_df(spark, []), TOKENIZER_PATH)
        )
        == []
    )
