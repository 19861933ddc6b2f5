"""Streaming jobs, each replaying a full table in micro-batches with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.json_values import member
from newsloom.operators.enrich import ANNOTATION_COLUMNS
from newsloom.operators.entities import COMPANY
from newsloom.sources.landing import parse_lines
from newsloom.sources.pages import field_expressions
from newsloom.sources.tables import Tables
from newsloom.streaming import counts
from newsloom.streaming.bursts import BurstTracker
from newsloom.streaming.fact import IncrementalFact
from newsloom.streaming.history import DeliveryHistory
from newsloom.streaming.landing import PageLanding
from newsloom.streaming.runs import StreamJob, replay
from newsloom.workspace import new_folder


def stream_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream article pages into the landing zone, deduplicating records by id."""
    landing = PageLanding(spark, new_folder(spark, "landing"))
    replay(
        Tables(spark, data_dir).for_text_work("api_pages"),
        "page_no",
        lambda pages: landing.writer(pages.filter("endpoint = 'articles'")),
        new_folder(spark, "stream"),
        in_order=True,
    )
    return parse_lines(landing.lines()).selectExpr(
        *field_expressions("id"),
        f"{member('record', 'page_no', 'bigint')} AS page_no",
        *field_expressions("title", "news_site", "published_at", "updated_at", "type"),
    )


def stream_enrich_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming deliveries and append each to the history table exactly once."""
    tables = Tables(spark, data_dir)
    history = DeliveryHistory(spark, new_folder(spark, "history"), tables.enricher())
    _replay_feed(tables.read("article_feed"), history.writer)
    byline_columns = ("delivery_no", "author_position", "id", "author_name", "year")
    return history.read().select(*byline_columns, *ANNOTATION_COLUMNS, "category")


def stream_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily article counts per category, including late-arriving articles."""
    tables = Tables(spark, data_dir)
    topics = counts.DailyTopics(spark, new_folder(spark, "topics"), tables.dictionary())
    _replay_feed(tables.for_text_work("article_feed"), topics.writer)
    return topics.counts.read()


def stream_source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and deliveries per site over sliding seven-day windows."""
    table = counts.activity_table(spark, new_folder(spark, "activity"))
    _replay_feed(
        Tables(spark, data_dir).read("article_feed"),
        lambda feed: counts.build_upsert_writer(counts.sliding_activity(feed), table),
    )
    return table.read()


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fact counts, retracting an article's previous counts when it is revised."""
    tables = Tables(spark, data_dir)
    incremental_fact = IncrementalFact(
        spark, new_folder(spark, "fact"), tables.dictionary()
    )
    _replay_feed(tables.read("article_feed"), incremental_fact.writer)
    return incremental_fact.fact.read()


def stream_entity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize company mentions into bursts, splitting on gaps of more than 48 hours."""
    tables = Tables(spark, data_dir)
    tracker = BurstTracker(
        spark, new_folder(spark, "bursts"), tables.gazetteer([COMPANY])
    )
    _replay_feed(tables.for_text_work("article_feed"), tracker.writer)
    return tracker.bursts.read()


def _replay_feed(feed: DataFrame, job: StreamJob) -> None:
    replay(feed, "delivery_no", job, new_folder(feed.sparkSession, "stream"))
