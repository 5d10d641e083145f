"""Tests for toxicity scoring. All insults and identity groups are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from afterdeal.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from afterdeal.llm.ragged import Ragged
from afterdeal.llm.toxicity import ToxicityModel
from afterdeal.llm.words import hash_strings
from tests.llm.corpora import create_partitioned_df, random_words, to_string_array
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_learns_pairwise_interactions_that_linear_model_cannot():
    features = SparseRows(
        Ragged(np.array([0, 2, 1, 3, 0, 3, 1, 2]), np.arange(0, 9, 2)), np.ones(8)
    )
    labels = np.array([1, 1, 0, 0])
    fm = FactorizationMachine.fit(features, labels, 4)
    assert fm.predict(features) == pytest.approx(labels, abs=0.02)
    linear_model = FactorizationMachine.fit(
        features, labels, 4, TrainingConfig(n_factors=0)
    )
    assert linear_model.predict(features) == pytest.approx(0.5, abs=0.15)


@pytest.mark.parametrize(
    "cases",
    [
        {"red imp": 1, "blue elf": 1, "red elf": 0, "blue imp": 0},
        {"oaf": 1, "no oaf": 0, "no": 0, "": 0},
    ],
    ids=["balanced pairs", "denied insult"],
)
def test_training_selects_terms_predictive_only_in_pairs(spark, cases):
    rng, phrases = random.Random(0), [*cases] * 150
    docs_df = create_partitioned_df(
        spark,
        enumerate(" ".join([phrase, *random_words(rng, 10)]) for phrase in phrases),
    )
    model = ToxicityModel.train(
        docs_df,
        create_partitioned_df(spark, enumerate(map(cases.get, phrases)), LABELS_SCHEMA),
    )
    scored_df = model.score(create_partitioned_df(spark, enumerate(cases)))
    assert dict(collect_sorted_rows(scored_df.select("text", "predicted"))) == cases


def test_training_retains_thousands_of_predictive_terms(spark):
    texts = [" ".join(map(str, range(3000))), ""] * 6
    labels_df = create_partitioned_df(spark, enumerate([1, 0] * 6), LABELS_SCHEMA)
    model = ToxicityModel.train(
        create_partitioned_df(spark, enumerate(texts)),
        labels_df,
        training=TrainingConfig(steps=5),
    )
    assert len(model.terms) == 3000


def test_predict_matches_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    bias, weights, factors = (
        rng.normal(size=shape) for shape in ((1, 1), (1, 5), (3, 5))
    )
    terms = [0, 2, 4]
    interaction_sum = sum(
        factors[:, i] @ factors[:, j] for i in terms for j in terms if i < j
    )
    expected = 1 / (
        1 + np.exp(-(bias.item() + weights[0, terms].sum() / 2 + interaction_sum / 4))
    )
    row = SparseRows(Ragged(np.array(terms), np.array([0, 3])), np.full(3, 0.5))
    assert FactorizationMachine(bias, weights, factors).predict(row) == pytest.approx(
        [expected]
    )


def test_contextual_insult_is_toxic_only_with_group_term_at_any_distance(spark):
    rng = random.Random(0)
    keywords_per_doc = [
        [],
        [],
        ["grubby"],
        ["Martians"],
        ["grubby", "Martians"],
        ["nitwit"],
    ] * 150
    texts = [
        " ".join(rng.sample(keywords + random_words(rng, 30), 30 + len(keywords)))
        for keywords in keywords_per_doc
    ]
    labels = [
        (i, int(len(keywords) == 2 or "nitwit" in keywords))
        for i, keywords in enumerate(keywords_per_doc)
    ]
    labels += [*labels[:9], (0, None), (1, 7), (None, 1), (10**6, 1), (-1, 0)]
    docs_df = create_partitioned_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "nitwit"), (-1, None)]
    )
    model = ToxicityModel.train(
        docs_df.withColumn("toxic", F.lit(1)),
        create_partitioned_df(spark, labels, LABELS_SCHEMA),
    )

    filler = " ".join(random_words(rng, 50_000))
    benign_texts = [None, "", "a grubby sock", "Martians landed", filler, filler]
    toxic_texts = [
        "GRUBBY martians!",
        "you nitwits",
        "grubby " * 20 + filler + " Martians" * 20,
    ]
    toxic_texts += [
        f"grubby {filler} Martians",
        f"{filler} nitwit",
        f"grubby Martians {filler}",
    ]
    test_df = create_partitioned_df(
        spark, enumerate(benign_texts + toxic_texts)
    ).withColumn("predicted", F.lit("old"))
    scored_rows = collect_sorted_rows(
        model.score(test_df).select("doc_id", "predicted", "score")
    )
    assert [row[1] for row in scored_rows] == [0] * len(benign_texts) + [1] * len(
        toxic_texts
    )
    assert scored_rows[0][2] == scored_rows[1][2] and all(
        0 <= row[2] <= 1 for row in scored_rows
    )


def test_distant_benign_words_do_not_lower_toxic_passage_score(spark):
    fm = FactorizationMachine(
        np.array([[-2.0]]), np.array([[4.0, -4.0]]), np.zeros((1, 2))
    )
    model = ToxicityModel(
        hash_strings(to_string_array(["oaf", "dear"])).view(np.int64), fm
    )
    texts = [
        f"dear {'so ' * n}oaf{' so' * m}"
        for n in (199, 298, 299, 20_000)
        for m in (0, 500)
    ]
    scores = collect_sorted_rows(
        model.score(create_partitioned_df(spark, enumerate(["oaf", *texts]))).select(
            "score"
        )
    )
    assert scores == [(pytest.approx(1 / (1 + np.exp(-2))),)] * 9


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = ToxicityModel.train(
        create_partitioned_df(spark, []),
        create_partitioned_df(spark, [], LABELS_SCHEMA),
    )
    assert collect_sorted_rows(
        model.score(create_partitioned_df(spark, [(1, "x")]))
    ) == [(1, "x", pytest.approx(1 / 3), 0)]
    assert collect_sorted_rows(model.score(create_partitioned_df(spark, []))) == []
