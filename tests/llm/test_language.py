import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from afterdeal.llm.byte_gru import PAD, ByteGru, TrainingConfig
from afterdeal.llm.language import LanguageModel
from tests.llm.corpora import create_partitioned_df
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"up": ["abc", "def", "ghi"], "down": ["cba", "fed", "ihg"]}


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, 20, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 40)
    ]
    rows += [
        (None, "up"),
        ("", "void"),
        ("123", "digits"),
        ("unlabelled", None),
        *rows[:1] * 200,
    ]
    return LanguageModel.train(
        create_partitioned_df(spark, rows, LABELLED_SCHEMA),
        training=TrainingConfig(steps=100),
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(w.astype(float) * 3 for w in vars(ByteGru.random(3, 4, rng)).values())
    )
    windows = rng.integers(97, 100, (5, 9), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1, 0])
    windows[1, 4:] = PAD

    def compute_loss() -> float:
        label_probs = network.probabilities(windows)[:, labels, np.arange(5)]
        return -np.log(label_probs[windows.T != PAD]).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        delta = rng.normal(0, 1e-6, weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weights += delta


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    assert model.languages == ("down", "up")
    mixed_text = generate_text("up", 5000) + " " + generate_text("down", 15_000)
    texts = [
        None,
        "",
        "12 + 3!",
        generate_text("up", 3),
        generate_text("up", 3),
        generate_text("down", 30),
        mixed_text,
    ]
    docs_df = create_partitioned_df(spark, enumerate(texts)).withColumn(
        "score", F.lit("old")
    )
    predictions = collect_sorted_rows(
        model.identify(docs_df).select("doc_id", "lang_pred", "score")
    )
    assert [row[1] for row in predictions] == [
        "und",
        "und",
        "und",
        "up",
        "up",
        "down",
        "down",
    ]
    assert [row[2] for row in predictions] == pytest.approx(
        [0, 0, 0, 1, 1, 1, 0.75], abs=0.03
    )
    assert collect_sorted_rows(model.identify(create_partitioned_df(spark, []))) == []


def test_every_byte_is_labelled(spark, model):
    docs_df = create_partitioned_df(
        spark,
        [(1, f"{generate_text('up', 50)} {generate_text('down', 50)}"), (2, None)],
    )
    (*_, labels), (*_, null_text_labels) = collect_sorted_rows(
        model.label_bytes(docs_df)
    )
    assert len(labels) == 699 and null_text_labels == []
    assert set(labels[:320]) == {1} and set(labels[384:]) == {0}


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = LanguageModel.train(
        create_partitioned_df(spark, [], LABELLED_SCHEMA)
    )
    assert collect_sorted_rows(
        untrained_model.identify(create_partitioned_df(spark, [(1, "abc")]))
    ) == [(1, "abc", "und", 0)]
