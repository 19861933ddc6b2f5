"""Incremental load queries: upserts, surrogate keys and version history."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.columns import literal
from newsloom.jobs import merges
from newsloom.jobs.loads import IncrementalFactTable, append_loads
from newsloom.jobs.warehouse import read_star, save_star
from newsloom.operators import revisions, sites
from newsloom.operators.bylines import bylines
from newsloom.operators.ordering import first_per_key
from newsloom.operators.star import AUTHOR, GRAIN, KEYS, build_star, fact_counts
from newsloom.sinks.history import History, year_partition_filter
from newsloom.sinks.stores import ParquetStore
from newsloom.sources.tables import Tables
from newsloom.workspace import new_folder, store


class _SimulatedInterruption(Exception):
    """Raised to simulate an interrupted load."""


def upsert_latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the article table: insert new ids, apply revisions, skip stale rows."""
    tables = Tables(spark, data_dir)
    table = merges.article_table(spark, new_folder(spark, "articles"))
    table.apply(revisions.to_delivery_schema(tables.read("articles")))
    merges.merge_articles(table, tables.read("article_feed"))
    return table.read().selectExpr(
        "* EXCEPT (type, authors, delivery_no)",
        "bigint(array_size(authors)) AS author_count",
        "delivery_no",
    )


def assign_author_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new authors to the author dimension, preserving existing surrogate keys."""
    tables = Tables(spark, data_dir)
    existing_keys = tables.read("author_keys")
    target = ParquetStore(spark, new_folder(spark, "star"))
    target.write(existing_keys, AUTHOR.name, "error")
    merges.extend_dimension(target, AUTHOR, bylines(tables.read("articles")))
    max_existing_key = existing_keys.selectExpr("coalesce(max(id_autor), 0)").scalar()
    return target.read(AUTHOR.name).withColumn(
        "is_new", F.col("id_autor") > max_existing_key
    )


def extend_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, append new feed articles with stable keys, and aggregate both loads."""
    tables = Tables(spark, data_dir)
    articles = tables.for_text_work()
    dictionary = tables.dictionary()
    first_deliveries = first_per_key(tables.read("article_feed"), ["id"], "delivery_no")
    new_articles = first_deliveries.join(tables.read("articles"), "id", "anti")
    target = ParquetStore(spark, new_folder(spark, "star"))
    save_star(build_star(bylines(dictionary.classify(articles))), target)
    save_star(
        build_star(bylines(dictionary.classify(new_articles))), target, keep_keys=True
    )
    return (
        read_star(target)
        .named_fact()
        .groupBy(*KEYS, *GRAIN)
        .agg(
            F.expr("sum(cantidad_noticias_autor) AS byline_count"),
            F.expr("count(*) AS loads"),
        )
    )


def merge_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the fact table and return the inserts, updates and deletes."""
    tables = Tables(spark, data_dir)
    dictionary = tables.dictionary()
    fact = merges.fact_table(spark, new_folder(spark, "fact"))
    fact.apply(fact_counts(dictionary.classify(tables.for_text_work())))
    existing_articles = revisions.to_delivery_schema(tables.read("articles"))
    return merges.merge_fact(
        fact, existing_articles, tables.read("article_feed"), dictionary
    )


def refresh_history_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the history partitions the feed affects and compare counts for every year."""
    tables = Tables(spark, data_dir)
    articles = tables.read("articles")
    history = History.write(bylines(articles), new_folder(spark, "history"))
    before = store(
        history.read().groupBy("year").agg(F.expr("count(*) AS rows_before"))
    ).frame
    rewritten_years = merges.refresh_history(
        history, revisions.to_delivery_schema(articles), tables.read("article_feed")
    )
    after = (
        history.read()
        .groupBy("year")
        .agg(
            F.expr("count(*) AS rows_after"),
            F.expr("count(DISTINCT id) AS articles_after"),
        )
    )
    count_columns = ("rows_before", "rows_after", "articles_after")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("year")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .selectExpr("*", f"{year_partition_filter(rewritten_years)} AS rewritten")
    )


def article_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each article with its validity interval (SCD Type 2)."""
    tables = Tables(spark, data_dir)
    target = ParquetStore(spark, new_folder(spark, "versions"))
    versions = revisions.versions(tables.read("articles"), tables.read("article_feed"))
    target.write(versions, "article_versions", "error")
    return target.read("article_versions").drop("summary", "authors")


def source_activity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bylines per site as of the start of the feed's first load."""
    tables = Tables(spark, data_dir)
    feed = tables.read("article_feed")
    first_fetched_at = literal(
        feed.selectExpr("min(fetched_at)").first()[0], "timestamp_ntz"
    )
    versions = revisions.versions(tables.read("articles"), feed)
    return sites.activity(bylines(revisions.as_of(versions, first_fetched_at)))


def load_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, revised, stale, same-timestamp and late-arriving articles in each load."""
    tables = Tables(spark, data_dir)
    return revisions.count_changes_per_load(
        tables.read("articles"), tables.read("article_feed")
    )


def resume_stopped_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts per load, resuming after a simulated failure between write and ledger entry."""
    tables = Tables(spark, data_dir)
    feed = tables.read("article_feed")
    dictionary = tables.dictionary()
    folder = new_folder(spark, "loads")
    midpoint = feed.selectExpr("(min(load_no) + bigint(max(load_no))) / 2").first()[0]

    def interrupt_at_midpoint(load_no: int) -> None:
        if load_no >= midpoint:
            raise _SimulatedInterruption

    with suppress(_SimulatedInterruption):
        append_loads(
            feed,
            dictionary,
            IncrementalFactTable(spark, folder),
            check=interrupt_at_midpoint,
        )
    resumed_table = IncrementalFactTable(spark, folder)
    append_loads(feed, dictionary, resumed_table)
    return resumed_table.read()
