"""Tests for boosted trees, text statistics and quality scoring on held-out labels."""

import zlib

import numpy as np
import pytest

from newsloom.llm.boosted_trees import BoostingConfig, fit_forest
from newsloom.llm.quality import drop_low_quality, score_quality, train_quality_model
from newsloom.llm.queries import quality_scores, read_table
from newsloom.llm.text_statistics import STATISTICS, TextStatistics
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, quality int"


def test_trees_learn_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 2] > -0.2)).astype(int)
    forest = fit_forest(rows[:2000], labels[:2000], BoostingConfig(depth=3))
    assert ((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.96

    def predict_row(row: np.ndarray) -> float:
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probabilities(rows[:50]) == pytest.approx(
        [predict_row(row) for row in rows[:50]]
    )


def test_text_statistics_match_known_values():
    empty_stats, example_stats = TextStatistics()([b"", "Go go, Élan!\n#42".encode()])
    assert not empty_stats.any()
    expected = {
        "characters": 16,
        "capital_share": 2 / 16,
        "symbol_share": 1 / 16,
        "words": 4,
        "stutter_share": 1 / 4,
        "finished_line_share": 1 / 2,
    }
    assert expected.items() <= dict(zip(STATISTICS, example_stats)).items()


def test_detects_spam_at_end_of_long_text(spark):
    # Simulate spam by repeating a single word.
    texts = {
        n: corpus.generate_sentence(50, n) + " buy" * (n % 2) * 5 * n
        for n in range(20, 100)
    }
    labels = [(n, 1 - n % 2) for n in texts] + [
        (20, 1),
        (None, 1),
        (21, None),
        (22, 7),
        (-1, 0),
    ]
    model = train_quality_model(
        corpus.documents(spark, texts),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        sample_rows=60,
    )
    clean_prefix = corpus.generate_sentence(300, 0)
    unseen_df = corpus.documents(
        spark, {1: corpus.generate_sentence(50, 0), 2: clean_prefix + " buy" * 90_000}
    )
    assert [row.doc_id for row in drop_low_quality(unseen_df, model).collect()] == [1]


@pytest.mark.parametrize(
    ("labels", "lowest"), [([], 0.5), ([(1, 1), (6, 1), (6, 1)], 0.75)]
)
def test_scores_edge_case_rows_with_empty_or_single_class_labels(spark, labels, lowest):
    edge_case_df = corpus.build_edge_case_documents(spark)
    model = train_quality_model(
        edge_case_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    rows = score_quality(edge_case_df, model).collect()
    assert len(rows) == 9 and all(lowest <= row.score < 1 for row in rows)
    assert corpus.conflicting_columns_preserved(rows)
    assert score_quality(edge_case_df.limit(0), model).collect() == []


def test_query_meets_accuracy_target_on_held_out_labels(spark, large_dir):
    labels = dict(
        read_table(spark, large_dir, "labels").select("doc_id", "quality").collect()
    )
    rows = quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.99
