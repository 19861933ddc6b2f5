"""Tests for trained models on holdout articles and for the custom model inference hook."""

import logging
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from newsloom.models.linear import _train_shard, as_list_array
from newsloom.models.token_features import TokenBatch
from newsloom.operators.text_model import with_model_outputs
from newsloom.plans import learning
from tests import brute_force, odd_tables
from tests.brute_force import read_rows
from tests.comparing import assert_rows_equal
from tests.sessions import ConcurrentQueryResults, settings


def f1_score(predicted: set, ground_truth: set) -> float:
    return 2 * len(predicted & ground_truth) / (len(predicted) + len(ground_truth))


def read_summaries(data_dir: str) -> dict[int, str]:
    return {row["id"]: row["summary"] for row in read_rows(data_dir, "articles")}


def read_holdout_spans(data_dir: str, tags: tuple[str, ...]) -> dict[int, list[dict]]:
    return {
        row["article_id"]: [span for span in row["spans"] or () if span["tag"] in tags]
        for row in read_rows(data_dir, "summary_annotations")
        if row["holdout"]
    }


def assert_valid_spans(rows: list, summaries: dict[int, str]) -> None:
    assert all(
        row.entity == summaries[row.id][row.char_start : row.char_end] != ""
        for row in rows
    )
    for span, next_span in pairwise(sorted(rows)):
        assert span.id != next_span.id or span.char_end <= next_span.char_start


@pytest.fixture(scope="module")
def no_holdout_dir(spark, odd_rows, tmp_path_factory) -> str:
    training_tables = {
        name: [row for row in odd_rows[name] if not row["holdout"]]
        for name in ("article_labels", "summary_annotations")
    }
    return odd_tables.write(
        odd_rows | training_tables, tmp_path_factory.mktemp("no_holdout")
    )


@pytest.fixture(scope="module")
def results(
    spark, odd_dir, no_holdout_dir, generated_dir, large_dir
) -> ConcurrentQueryResults:
    inputs = {
        learning.discover_topics: [large_dir, odd_dir],
        learning.learn_category_classifier: [large_dir, generated_dir, no_holdout_dir],
        learning.learn_entity_recognizer: [generated_dir, odd_dir, no_holdout_dir],
        learning.learn_keyword_tagger: [generated_dir],
    }
    return ConcurrentQueryResults(
        spark, [(query, data_dir) for query in inputs for data_dir in inputs[query]]
    )


def holdout_accuracy(predictions: list, data_dir: str) -> float:
    predicted = {row.id: row.predicted_category for row in predictions}
    is_correct = [
        predicted[row["article_id"]] == row["editor_category"]
        for row in read_rows(data_dir, "article_labels")
        if row["holdout"]
        and row["editor_category"] is not None
        and row["article_id"] in predicted
    ]
    return sum(is_correct) / len(is_correct)


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("generated_dir", 0.4), ("large_dir", 0.65)]
)
def test_classifier_accuracy_on_holdout(results, request, tables, accuracy):
    data_dir = request.getfixturevalue(tables)
    rows = results.of(learning.learn_category_classifier, data_dir).collect()
    assert holdout_accuracy(rows, data_dir) >= accuracy
    assert sorted(row.id for row in rows) == sorted(read_summaries(data_dir))
    assert all(0 <= row.confidence <= 1 for row in rows)
    training_ids = {
        row["article_id"]
        for row in read_rows(data_dir, "article_labels")
        if row["editor_category"] is not None and not row["holdout"]
    }
    assert all(row.in_training is (row.id in training_ids) for row in rows)


def test_entity_recognizer_f1_on_holdout(results, generated_dir):
    rows = results.of(learning.learn_entity_recognizer, generated_dir).collect()
    assert_valid_spans(rows, read_summaries(generated_dir))
    holdout = read_holdout_spans(generated_dir, ("ORG", "PERSON", "LOC", "GPE"))
    ground_truth = {
        (article_id, *span.values())
        for article_id, spans in holdout.items()
        for span in spans
    }
    predicted = {
        (row.id, row.char_start, row.char_end, row.label)
        for row in rows
        if row.id in holdout
    }
    assert f1_score(predicted, ground_truth) >= 0.8


def test_keyword_tagger_f1_on_holdout(results, generated_dir):
    keywords_by_id = dict(
        results.of(learning.learn_keyword_tagger, generated_dir).collect()
    )
    summaries = read_summaries(generated_dir)
    holdout = read_holdout_spans(generated_dir, ("NOUN", "ADJ"))
    ground_truth = {
        (article_id, summaries[article_id][span["char_start"] : span["char_end"]])
        for article_id, spans in holdout.items()
        for span in spans
    }
    predicted = {
        (article_id, word)
        for article_id in holdout
        for word in keywords_by_id[article_id].split(", ")
    }
    assert (
        f1_score({pair for pair in predicted if pair[1] != "None"}, ground_truth)
        >= 0.88
    )
    assert keywords_by_id.keys() == summaries.keys()
    assert {
        keywords_by_id[article_id] for article_id, text in summaries.items() if not text
    } == {"None"}


def test_holdout_labels_are_used_only_for_evaluation(
    spark, results, odd_dir, no_holdout_dir, caplog
):
    with caplog.at_level(logging.INFO, "newsloom"):
        rows = learning.learn_category_classifier(spark, odd_dir).collect()
    assert f"accuracy {holdout_accuracy(rows, odd_dir)}" in caplog.text
    assert len(rows) == len(read_summaries(odd_dir))
    assert_rows_equal(
        results.of(learning.learn_category_classifier, no_holdout_dir), map(tuple, rows)
    )


def test_holdout_spans_do_not_leak_into_recognizer_training(
    results, odd_dir, no_holdout_dir
):
    rows = results.of(learning.learn_entity_recognizer, odd_dir).collect()
    assert_valid_spans(rows, read_summaries(odd_dir))
    assert ("de Øst", "PERSON") in {(row.entity, row.label) for row in rows}
    assert_rows_equal(
        results.of(learning.learn_entity_recognizer, no_holdout_dir), map(tuple, rows)
    )


def test_topics_align_with_editor_categories(results, large_dir):
    rows = results.of(learning.discover_topics, large_dir).collect()
    label_counts_by_topic = defaultdict(Counter)
    for row in rows:
        if row.editor_category is not None:
            label_counts_by_topic[row.topic_no][row.editor_category] += 1
    labelled_count = sum(counts.total() for counts in label_counts_by_topic.values())
    assert (
        sum(max(counts.values()) for counts in label_counts_by_topic.values())
        >= 0.35 * labelled_count
    )
    topics = {(row.topic_no, row.topic_words) for row in rows}
    assert sorted(topic_no for topic_no, _ in topics) == list(range(1, 12))
    assert all(len(set(words.split(", "))) == 10 for _, words in topics)


def test_every_article_with_keywords_is_assigned_a_topic(results, odd_dir):
    keywords_by_id = brute_force.keywords_by_id(odd_dir)
    expected = [(article_id,) for article_id, words in keywords_by_id.items() if words]
    assert_rows_equal(
        results.of(learning.discover_topics, odd_dir).select("id"), expected
    )


def test_training_peak_memory_is_under_twice_shard_size():
    rng = np.random.default_rng(0)
    features = rng.integers(1000, size=(50_000, 13), dtype=np.int32)
    columns = {"label": features[:, 0] % 2, "lot": rng.permutation(len(features))}
    shard = pa.table({"features": as_list_array(features), **columns})
    tracemalloc.start()
    try:
        shard_result = _train_shard(shard, np.zeros((2000, 2), np.float32))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert shard_result["seen"].to_pylist() == np.bincount(features.ravel()).tolist()
    assert peak_bytes < 2 * shard.nbytes


def test_token_features_are_independent_of_other_texts_in_batch():
    texts = ["", "𐐀𐐨 Labs_x, 🚀 go!", " ", "Acme"]
    batch = TokenBatch(texts)
    token_spans = zip(batch.text_no, batch.start, batch.end, strict=True)
    span_texts = [texts[text_no][start:end] for text_no, start, end in token_spans]
    assert span_texts == batch.tokens.to_pylist() == ["𐐀𐐨", "Labs", "x", "go", "Acme"]
    unbatched_features = [
        row for text in texts for row in TokenBatch([text]).features(999).tolist()
    ]
    assert batch.features(999).tolist() == unbatched_features


def test_model_is_loaded_once_per_task_and_not_called_on_empty_text(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda text: {"initial": text[0], "size": len(text)}

    summaries_df = spark.createDataFrame(
        [("ab",), (None,), ("",), ("cde",), ("f",)], "summary string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        result_df = with_model_outputs(
            summaries_df.coalesce(1),
            load_model,
            "initial string, size int",
            when_empty={"size": 0},
        )
        assert_rows_equal(
            result_df.filter("size != 1"),
            [("ab", "a", 2), (None, None, 0), ("", None, 0), ("cde", "c", 3)],
        )
    assert load_count.value == 1
