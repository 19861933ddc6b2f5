"""Supervised models that replace the curated word lists, plus topic and story clustering."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import NONE_PLACEHOLDER
from newsloom.models import topics
from newsloom.models.categories import CategoryClassifier
from newsloom.models.tagging import NAME_TAGS, TokenTagger
from newsloom.operators import stories
from newsloom.operators.enrich import ANNOTATION_COLUMNS, Annotator
from newsloom.operators.joins import lookup
from newsloom.operators.keywords import KEYWORD_TAGS
from newsloom.operators.labels import IN_TRAINING, IS_LABELLED, with_labels
from newsloom.operators.trends import with_published_timestamp
from newsloom.sinks.stores import ParquetStore
from newsloom.sources.tables import Tables
from newsloom.workspace import new_folder

log = logging.getLogger(__name__)

_SPANS = "id bigint, char_start bigint, char_end bigint, entity string, label string"


def learn_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the editors' categories and apply the saved model to every article."""
    tables = Tables(spark, data_dir)
    articles = with_labels(tables.for_text_work(), tables.read("article_labels"))
    classifier = CategoryClassifier.train(
        articles.filter(IN_TRAINING), new_folder(spark, "model")
    )
    if classifier is None:
        predictions = articles.selectExpr(
            "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
        )
    else:
        accuracy = classifier.accuracy(articles.filter(f"{IS_LABELLED} AND holdout"))
        log.info("Category classifier on the holdout articles: accuracy %s", accuracy)
        predictions = classifier.predict(articles)
    return predictions.selectExpr(
        "id", "predicted_category", "confidence", f"{IN_TRAINING} AS in_training"
    )


def learn_entity_recognizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an NER model on the annotated summaries and apply the saved model to every article."""
    tables = Tables(spark, data_dir)
    tagger = _train_tagger(tables, NAME_TAGS)
    if tagger is None:
        return spark.createDataFrame([], _SPANS)
    metrics = tagger.name_quality(tables.annotated_articles().filter("holdout"))
    log.info(
        "Name recognizer on the holdout articles: precision %s, recall %s", *metrics
    )
    return tagger.names(tables.for_text_work())


def learn_keyword_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a noun and adjective tagger and extract article keywords with the saved model."""
    tables = Tables(spark, data_dir)
    tagger = _train_tagger(tables, KEYWORD_TAGS)
    if tagger is not None:
        metrics = tagger.keyword_quality(tables.annotated_articles().filter("holdout"))
        log.info(
            "Keyword tagger on the holdout articles: precision %s, recall %s", *metrics
        )
    return _annotate_articles(tables, tagger).select("id", "key_words")


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised 11-topic model, save its word weights, and join the editors' labels."""
    tables = Tables(spark, data_dir)
    assignments = topics.assign_topics(tables.for_text_work(), tables.lexicon())
    model_store = ParquetStore(spark, new_folder(spark, "model"))
    model_store.write(topics.compute_word_weights(assignments), "topics", "error")
    enriched = lookup(
        assignments, topics.topic_words(model_store.read("topics")), ["topic_no"]
    )
    return with_labels(enriched, tables.read("article_labels")).select(
        "id", "topic_no", "topic_words", "editor_category"
    )


def group_articles_into_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles into stories by shared rare entities and keywords within a few days."""
    tables = Tables(spark, data_dir)
    articles = with_published_timestamp(tables.for_text_work())
    return stories.group_stories(articles, tables.gazetteer(), tables.lexicon())


def story_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly topic trend by story, so widely syndicated articles count once."""
    classified = Tables(spark, data_dir).classified_articles()
    return stories.story_trend(group_articles_into_stories(spark, data_dir), classified)


def _train_tagger(tables: Tables, tags: Sequence[str]) -> TokenTagger | None:
    model_dir = new_folder(tables.spark, "model")
    return TokenTagger.train(
        tables.annotated_articles().filter("NOT holdout"), tags, model_dir
    )


def _annotate_articles(tables: Tables, annotator: Annotator | None) -> DataFrame:
    articles = tables.for_text_work().select("id", "summary")
    if annotator is None:
        return articles.withColumns(
            dict.fromkeys(ANNOTATION_COLUMNS, F.lit(NONE_PLACEHOLDER))
        )
    return annotator.annotate(articles)
