"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are the 64-bit hashes of its lowercased words and their stems. The model has a
weight per term and a low-rank weight per pair of terms, so it can learn that an insult and the
name of a group are toxic together although each is harmless alone. The vocabulary size is not
capped: it includes every term associated with either label, alone or through an interaction.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdeal.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from afterdeal.llm.frames import with_computed_columns, map_slices, sanitize_text
from afterdeal.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from afterdeal.llm.words import Words, hash_strings
from afterdeal.workspace import materialize

# Word prefixes of these lengths serve as stems, so inflected forms share features.
_STEM_LENGTHS = (4, 5, 6)

# Minimum G statistic against the label for a term to be selected (p = 0.01).
_MIN_EVIDENCE = 6.6

# Sliding window stride in words. Each passage is twice this long.
_PASSAGE_STEP = 100

# Number of terms and of examples per block when counting co-occurrences.
_BLOCK = 512


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. ``terms`` holds the hashes that ``machine`` has parameters for."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
        max_examples: int = 30_000,
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Fit on at most ``max_examples`` labelled texts, using all of their informative terms.

        Labels other than 0 and 1, or without a matching document, are ignored. Ids are
        deduplicated by taking the maximum label and text. With no examples, every text scores 1/3.
        """
        examples = _sample_examples(
            docs.select(
                F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
            ),
            labels.select(
                F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
            ),
            max_examples,
        )
        return cls._fit(
            examples, _select_informative_terms(examples, training), training
        )

    @classmethod
    def _fit(
        cls, examples: DataFrame, terms: np.ndarray, training: TrainingConfig
    ) -> "ToxicityModel":
        features, labels = _collect_features(examples, terms)
        return cls(
            terms, FactorizationMachine.fit(features, labels, len(terms), training)
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the text is toxic, and ``predicted`` (0 or 1).

        The score is the maximum over the full text, where terms interact at any distance, and its
        overlapping passages, which cannot be diluted by the surrounding text.

        A score of exactly 0.5 counts as toxic. Null or empty text scores like text with no
        informative terms. Rows are scored independently. Existing columns of the same name are
        replaced.
        """

        def score_batch(texts: pa.Array) -> tuple:
            words, word_terms = _lookup_terms(texts, self.terms)
            scores = self.machine.predict(_build_features(words, word_terms))
            passages, text_idx = _split_passages(words)
            np.maximum.at(
                scores,
                text_idx,
                self.machine.predict(_build_features(passages, word_terms)),
            )
            return (scores,)

        scored = with_computed_columns(
            docs, sanitize_text(text_col), score_batch, "score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_df = (
        labels.where("label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    )
    matched_df = valid_df.join(texts.select("id").distinct(), "id")
    sampled_df = (
        matched_df.orderBy(F.xxhash64("id"), "id").limit(max_examples).repartition(1)
    )
    labelled_df = texts.join(F.broadcast(sampled_df), "id")
    return materialize(
        labelled_df.groupBy("id", "label").agg(F.max("text").alias("text"))
    )


def _collect_features(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def featurize_batch(texts: pa.Array) -> tuple:
        features = _build_features(*_lookup_terms(texts, terms))
        term_freqs = Ragged(features.amounts, features.terms.offsets)
        return features.terms.to_binary("<i4"), term_freqs.to_binary("<f4")

    features_df = with_computed_columns(
        examples, F.col("text"), featurize_batch, "terms binary, amounts binary"
    )
    table = features_df.drop("text").toArrow().sort_by("id")
    term_idx = Ragged.of_binary(table["terms"].combine_chunks(), "<i4")
    term_freqs = Ragged.of_binary(table["amounts"].combine_chunks(), "<f4")
    return SparseRows(term_idx, term_freqs.values), table["label"].to_numpy()


def _hash_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the word codes of each text and the hashed terms of each distinct word."""

    def normalize(chunks: pa.Array) -> pa.Array:
        non_alnum = pc.invert(pc.utf8_is_alnum(chunks))
        cleaned = pc.replace_substring_regex(
            chunks.filter(non_alnum), r"[^\pL\pM\pN]+", " "
        )
        return pc.utf8_lower(pc.replace_with_mask(chunks, non_alnum, cleaned))

    words = Words.split(texts).rewrite(normalize)
    hashes = [hash_strings(words.distinct)]
    for length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(pc.utf8_slice_codeunits(words.distinct, 0, length))
        hashes.append(hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    terms = np.stack(hashes, axis=1).view(np.int64)
    # The stem of a short word is the word itself, so drop it as a duplicate.
    is_new = (terms != terms[:, :1]) | (np.arange(len(hashes)) == 0)
    return words.codes, Ragged(terms[is_new], sizes_to_offsets(is_new.sum(axis=1)))


def _lookup_terms(texts: pa.Array, terms: np.ndarray) -> tuple[Ragged, Ragged]:
    """Return the word codes of each text and each distinct word's indices into ``terms``."""
    words, hashes = _hash_words(texts)
    term_idx = pd.Index(terms).get_indexer(hashes.values)
    return words, Ragged(term_idx, hashes.offsets).where(term_idx >= 0)


def _build_features(words: Ragged, word_terms: Ragged) -> SparseRows:
    """Build sparse sublinear term-frequency features for each row of words."""
    term_idx, counts = words.expand(word_terms).tally()
    return SparseRows(term_idx, 1 + np.log(counts))


def _split_passages(words: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return overlapping passages of texts longer than one passage, and their text indices."""
    counts = np.where(
        words.sizes > 2 * _PASSAGE_STEP, (words.sizes - 1) // _PASSAGE_STEP, 0
    )
    text_idx = np.repeat(np.arange(len(words)), counts)
    starts = words.starts[text_idx] + _PASSAGE_STEP * concat_ranges(
        np.zeros_like(counts), counts
    )
    sizes = np.minimum(2 * _PASSAGE_STEP, words.offsets[text_idx + 1] - starts)
    return (
        Ragged(words.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)),
        text_idx,
    )


def _select_informative_terms(
    examples: DataFrame, training: TrainingConfig
) -> np.ndarray:
    """Select terms significantly associated with the label, individually or in a pair."""
    toxic_rate = examples.agg(F.zeroifnull(F.avg("label"))).first()[0]
    harmless = F.col("harmless")
    toxic = F.col("toxic")

    def g_summand(observed: Column, expected_rate: float) -> Column:
        return F.zeroifnull(
            observed * F.ln(F.try_divide(observed, (harmless + toxic) * expected_rate))
        )

    g_stat = 2 * (g_summand(toxic, toxic_rate) + g_summand(harmless, 1 - toxic_rate))
    stats_df = materialize(
        _term_sums(examples, F.lit(1.0)).select("term", g_stat.alias("g"))
    )
    significant = stats_df.where(F.col("g") >= _MIN_EVIDENCE).toArrow().sort_by("term")
    # Multiple-testing threshold: roughly the largest G statistic expected by chance among n terms.
    # For pairs of terms it is twice as large.
    noise_threshold = 2 * np.log(max(stats_df.count(), 2))

    # Test pairs against a model of high-confidence terms only, since spurious terms would mask
    # real interactions.
    confident_terms = significant["term"].to_numpy()[
        significant["g"].to_numpy() >= noise_threshold
    ]
    while True:
        scored = materialize(
            ToxicityModel._fit(examples, confident_terms, training).score(examples)
        )
        interaction_terms = _select_interaction_terms(scored, 2 * noise_threshold)
        if np.isin(interaction_terms, confident_terms).all():
            return np.union1d(significant["term"].to_numpy(), confident_terms)
        confident_terms = np.union1d(confident_terms, interaction_terms)


def _term_sums(examples: DataFrame, weight: Column) -> DataFrame:
    """Sum ``weight`` per term over the ``harmless`` and the ``toxic`` texts that contain it."""

    def aggregate_batch(batch: pa.RecordBatch) -> tuple:
        words, hashes = _hash_words(batch["text"])
        term_idx, terms = pd.factorize(hashes.values)
        doc_terms, _ = words.tally()[0].expand(Ragged(term_idx, hashes.offsets)).tally()
        labels = batch["label"].to_numpy()
        weights = batch["weight"].to_numpy()
        sums = np.zeros((2, len(terms)))
        np.add.at(
            sums,
            (labels[doc_terms.owners], doc_terms.values),
            weights[doc_terms.owners],
        )
        return terms, *sums

    weighted_df = examples.select("text", "label", weight.alias("weight"))
    partial_sums = map_slices(
        weighted_df, aggregate_batch, "term bigint, harmless double, toxic double"
    )
    return partial_sums.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("harmless", "toxic"))
    )


def _select_interaction_terms(scored: DataFrame, min_g_stat: float) -> np.ndarray:
    """Select both terms of each pair whose toxic rate differs significantly from predictions."""
    # A pair's G statistic is bounded by the deviance of either term's texts of one label, so
    # terms below the threshold can be pruned without losing any pair.
    likelihood = F.when(F.col("label") == 1, F.col("score")).otherwise(
        1 - F.col("score")
    )
    deviances = _term_sums(scored, -2 * F.ln(F.greatest(likelihood, F.lit(1e-300))))
    candidates = deviances.where(F.greatest("harmless", "toxic") >= float(min_g_stat))
    terms = np.sort(candidates.select("term").toArrow()["term"].to_numpy())
    if not len(terms):
        return terms
    features, labels = _collect_features(scored, terms)
    scores = scored.select("id", "score").toArrow().sort_by("id")["score"].to_numpy()

    def g_summand(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-6))

    is_selected = np.zeros(len(terms), bool)
    for start, counts, expected in _pair_counts(
        features.terms, labels, scores, len(terms)
    ):
        harmless, toxic = counts
        g_stat = 2 * (
            g_summand(toxic, expected)
            + g_summand(harmless, harmless + toxic - expected)
        )
        is_selected[
            start + np.concatenate(np.nonzero(np.triu(g_stat >= min_g_stat, 1)))
        ] = True
    return terms[is_selected]


def _pair_counts(
    doc_terms: Ragged, labels: np.ndarray, scores: np.ndarray, n_terms: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each term block's start index, co-occurrence counts by label and score sums by pair.

    A block's terms are paired with all terms from its start index onwards.
    """
    for start in range(0, n_terms, _BLOCK):
        sums = np.zeros((3, min(_BLOCK, n_terms - start), n_terms - start), np.float32)
        for label in (0, 1):
            text_idx = np.flatnonzero(labels == label)
            for rows in np.split(text_idx, range(_BLOCK, len(text_idx), _BLOCK)):
                batch = doc_terms.take(rows)
                multi_hot = np.zeros((len(rows), n_terms), np.float32)
                multi_hot[batch.owners, batch.values] = 1
                block = multi_hot[:, start : start + _BLOCK].T
                others = multi_hot[:, start:]
                sums[label] += block @ others
                sums[2] += (block * scores[rows].astype(np.float32)) @ others
        yield start, sums[:2], sums[2]
