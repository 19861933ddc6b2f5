"""Tests that broadcast and join-based word list matching agree, including on long texts and edge cases."""

import pytest

from newsloom.operators.categories import CategoryDictionary
from newsloom.operators.enrich import ENTITY_LABELS, WordListAnnotator
from newsloom.operators.entities import entity_spans
from newsloom.operators.keywords import Lexicon
from newsloom.sources.tables import Tables
from newsloom.workspace import scratch_scope
from tests.comparing import assert_rows_equal
from tests.sessions import settings


@pytest.fixture(autouse=True, params=["broadcast", "joined"])
def list_size(request, spark):
    conf = {"spark.newsloom.broadcastEntries": 0} if request.param == "joined" else {}
    with settings(spark, conf):
        yield


def texts(spark, *summaries):
    return spark.createDataFrame(
        list(enumerate(summaries)), "id bigint, summary string"
    )


def test_matching_handles_context_sensitive_lowercasing(spark):
    df = texts(spark, "ΟΔΟΣ.Α", "İZMİR", "i\N{COMBINING DOT ABOVE}z")
    dictionary = CategoryDictionary.from_mapping(
        spark, {"a": ["x"], "b": ["οδος"], "c": ["İz"]}
    )
    assert_rows_equal(
        dictionary.classify(df).select("id", "category"), [(0, "b"), (1, "c"), (2, "a")]
    )
    words = [("οδος", "NOUN"), ("İZMİR".lower(), "ADJ")]
    lexicon = Lexicon(spark.createDataFrame(words, "word string, pos string"))
    keywords_df = lexicon.with_keywords(df, keep_case=True).select("id", "keywords")
    assert_rows_equal(keywords_df, [(0, ["ΟΔΟΣ"]), (1, ["İZMİR"]), (2, [])])


def test_empty_keyword_matches_every_token(spark):
    dictionary = CategoryDictionary.from_mapping(spark, {"a": ["o"], "b": [""]})
    classified_df = dictionary.classify(
        texts(spark, "one, two, three", " "), score="score"
    )
    assert_rows_equal(classified_df.select("category", "score"), [("b", 3), ("a", 0)])


def test_dictionary_is_reusable_across_scratch_scopes(spark, odd):
    dictionary = odd.dictionary()
    for _ in range(2):
        with scratch_scope(spark):
            assert (
                dictionary.classify(texts(spark, "rocket")).first().category == "alpha"
            )


def test_entity_spans_do_not_cross_row_boundaries(spark, odd):
    df = texts(spark, None, "Acme", "", "Space", "Port Vela", "Space").coalesce(1)
    spans_df = entity_spans(df, odd.gazetteer())
    assert_rows_equal(
        spans_df, [(1, 1, 1, "Acme", "ORG"), (4, 1, 2, "Port Vela", "GPE")]
    )


def test_texts_without_entities_produce_no_spans(spark, odd):
    assert entity_spans(texts(spark, None, "no names"), odd.gazetteer()).isEmpty()


def test_empty_word_lists_produce_no_matches(spark, empty_dir):
    annotated_df = (
        Tables(spark, empty_dir).annotator().annotate(texts(spark, "Acme rocket"))
    )
    assert_rows_equal(
        annotated_df, [(0, "Acme rocket", "None", "None", "None", "None")]
    )


def test_resolves_long_chain_of_overlapping_entities(spark, odd):
    spans_df = entity_spans(texts(spark, "Bo " * 50_001), odd.gazetteer())
    assert_rows_equal(spans_df.select("token_start"), zip(range(1, 50_000, 2)))


def test_long_text_is_not_truncated(spark, odd):
    df = texts(spark, "THE " * 60_000 + "start of Port Vela")
    labels_with_gpe = ENTITY_LABELS | {"entity_place": ("LOC", "GPE")}
    annotator = WordListAnnotator(odd.gazetteer(), odd.lexicon(), labels_with_gpe)
    annotated_df = annotator.annotate(odd.dictionary().classify(df, score="score"))
    assert_rows_equal(
        annotated_df.select("score", "entity_place", "key_words"),
        [(1, "Port Vela", "Port")],
    )
