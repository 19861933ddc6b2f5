"""Tests for GRU gradients and language identification on held-out documents."""

import zlib

import numpy as np
import pytest

from newsloom.llm.gru import PADDING, Network
from newsloom.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from newsloom.llm.queries import document_languages, read_table
from tests.llm import corpus

UMLAUT_TRANSLATION = str.maketrans("aeiou", "äëïöü")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on two synthetic languages with imbalanced classes."""
    rows = [(corpus.generate_sentence(30, seed), "plain") for seed in range(300)]
    rows += [
        (corpus.generate_sentence(30, seed).translate(UMLAUT_TRANSLATION), "dotted")
        for seed in range(5)
    ]
    rows += [(None, "none"), ("a", None)]
    labelled_df = spark.createDataFrame(rows, "text string, lang string")
    return train_language_model(
        labelled_df, TrainingConfig(sample_rows=20, steps=40, batch_size=16)
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = Network(*(weights.astype(float) for weights in Network.random(3, 2, rng)))
    symbols = np.array([[0, 1, 2, 1, 0], [2, 0, 1, PADDING, PADDING]]).T
    labels = np.array([1, 0])

    def compute_loss() -> float:
        true_class_probs = network.probabilities(symbols)[:, labels, [0, 1]]
        return -np.log(true_class_probs[symbols != PADDING]).mean()

    for weights, gradient in zip(network, network.gradients(symbols, labels)):
        delta = rng.normal(0, 1e-6, weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        loss_minus = compute_loss()
        weights += delta
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_prediction_uses_full_text(spark, model):
    prefix = corpus.generate_sentence(20_000, 1)
    suffix = corpus.generate_sentence(30_000, 2)
    texts = {
        1: prefix + suffix.translate(UMLAUT_TRANSLATION),
        2: prefix.translate(UMLAUT_TRANSLATION) + 2 * suffix,
    }
    rows = sorted(identify_languages(corpus.documents(spark, texts), model).collect())
    assert model.languages == ("dotted", "plain")
    assert [row.lang_pred for row in rows] == ["dotted", "plain"]
    assert all(0.5 < row.score < 0.8 for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    edge_case_df = corpus.build_edge_case_documents(spark)
    rows = identify_languages(edge_case_df, model).collect()
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0)] * 4
    assert [row.lang_pred for row in rows[4:8]] == ["plain"] * 4
    assert corpus.conflicting_columns_preserved(rows)
    assert identify_languages(edge_case_df.limit(0), model).collect() == []
    untrained_result_df = identify_languages(
        edge_case_df, train_language_model(edge_case_df.limit(0))
    )
    assert {row.lang_pred for row in untrained_result_df.collect()} == {"und"}


def test_query_meets_accuracy_target_on_held_out_documents(spark, generated_dir):
    labels = dict(
        read_table(spark, generated_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = document_languages(spark, generated_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
