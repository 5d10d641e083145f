import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from afterdeal.llm import jaccard_join, shingles
from afterdeal.llm.forest import UnionFind
from afterdeal.llm.jaccard_join import SimilarTexts
from afterdeal.llm.ragged import Ragged, sizes_to_offsets
from afterdeal.llm.set_trie import SetTrie, WeightedSets
from tests.llm.corpora import (
    create_partitioned_df,
    edge_case_texts,
    random_words,
    to_string_array,
)
from tests.support import collect_sorted_rows


def shingle_set(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_groups(sets: list[set], threshold: Fraction) -> list[int]:
    groups = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if groups[i] != groups[j] and a and len(a & b) >= threshold * len(a | b):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return groups


@given(edge_case_texts, st.integers(1, 5))
def test_hashing_preserves_shingle_overlap(texts, n):
    hashed_sets = [
        set(row)
        for row in shingles.hash_shingles(to_string_array(texts), n)
        .to_lists()
        .to_pylist()
    ]
    raw_sets = [shingle_set(text, n) for text in texts]
    overlaps = [len(a & b) for a in hashed_sets for b in hashed_sets]
    assert overlaps == [len(a & b) for a in raw_sets for b in raw_sets]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_trie_components_match_brute_force(rows, threshold):
    expanded_sets = [
        {(token, k) for token in tokens for k in range(1 + token % 3)}
        | {(i, -1 - k) for k in range(n_unshared)}
        for i, (tokens, n_unshared) in enumerate(rows)
    ]
    values = np.array([token for tokens, _ in rows for token in sorted(tokens)])
    tokens = Ragged(values, sizes_to_offsets([len(tokens) for tokens, _ in rows]))
    weighted_sets = WeightedSets(
        tokens, 1 + values % 3, np.array([len(s) for s in expanded_sets])
    )
    union_find = UnionFind(len(rows))
    set_ids = np.arange(len(rows))
    SetTrie(weighted_sets, set_ids, threshold).link(set_ids, union_find)
    assert union_find.root.tolist() == brute_force_groups(expanded_sets, threshold)


def near_duplicate_texts() -> list[str]:
    """Generate large duplicate groups, transitive chains, near-threshold edits and shared passages."""
    rng = random.Random(0)

    def mutate(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            rng.choice("xyz") if i in positions else word
            for i, word in enumerate(words)
        ]

    hot_doc = random_words(rng, 80)
    passage = random_words(rng, 40)
    chain = random_words(rng, 400)
    texts = [hot_doc] * 60 + [mutate(hot_doc, rng.randrange(5)) for _ in range(120)]
    texts += [passage + random_words(rng, rng.randrange(20)) for _ in range(60)]
    texts += [chain[start : start + 60] for start in rng.sample(range(340), 70)]
    texts += [rng.choices("ab", k=rng.randrange(25)) for _ in range(60)]
    for _ in range(20):
        original = random_words(rng, rng.randrange(20, 90))
        texts += [mutate(original, rng.randrange(4)) for _ in range(3)]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    "threshold, n_words, trie_tokens", [(0.75, 5, 3000), (0.5, 3, 600), (0.9, 5, 10**6)]
)
def test_components_match_brute_force_regardless_of_partitioning(
    scattered, monkeypatch, threshold, n_words, trie_tokens
):
    monkeypatch.setattr(jaccard_join, "MAX_TRIE_TOKENS", trie_tokens)
    monkeypatch.setattr(shingles, "BUCKET_POSTINGS", 3000)
    monkeypatch.setattr(shingles, "MAX_HOT_SHINGLES", 60)
    texts = near_duplicate_texts()
    sets = [shingle_set(text, n_words) for text in texts]
    groups = brute_force_groups(sets, Fraction(str(threshold)))
    result = SimilarTexts.find(
        create_partitioned_df(scattered, enumerate(texts)), threshold, n_words
    )
    expected = [(i, len(sets[i]), group, i == group) for i, group in enumerate(groups)]
    assert collect_sorted_rows(result.components()) == expected


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    long_text = " ".join(random_words(random.Random(0), 50_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Two  Words"), (None, "two\twords")]
    rows += [
        (6, "a b c d e f g h"),
        (7, "a b c d e f g"),
        (8, "same"),
        (8, "same"),
        (8, "other"),
    ]
    rows += [
        (9, long_text),
        (10, "new " + long_text),
        (5, "two wordsÉ"),
        (11, "two wordsé"),
    ]
    docs_df = create_partitioned_df(spark, rows).withColumns(
        dict.fromkeys(["id", "node", "_row_key"], F.lit(0))
    )
    result = SimilarTexts.find(docs_df)
    assert [row[:3] for row in collect_sorted_rows(result.components())] == [
        *((None, 1, 4), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 5)),
        *((6, 4, 6), (7, 3, 6), (8, 1, 8), (8, 1, 8), (8, 1, 8)),
        *((9, 49_996, 9), (10, 49_997, 9), (11, 1, 11)),
    ]
    deduplicated_rows = collect_sorted_rows(result.survivors())
    assert [row[0] for row in deduplicated_rows] == [1, 2, 3, 4, 5, 6, 8, 8, 9, 11]
    assert {row[2:] for row in deduplicated_rows} == {(0, 0, 0)}


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            SimilarTexts.find(create_partitioned_df(spark, [])).components()
        )
        == []
    )
