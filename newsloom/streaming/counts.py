"""Incrementally maintained distinct counts over a stream of deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from newsloom.operators.categories import CategoryDictionary
from newsloom.operators.trends import with_published_timestamp
from newsloom.schemas import to_ddl
from newsloom.sinks.keyed_table import KeyedTable
from newsloom.streaming.repeats import deduplicate_stream
from newsloom.streaming.seen_keys import SeenKeys
from newsloom.workspace import scratch_scope

_DAILY_TOPIC_KEYS = {"published_day": "date", "category": "string"}


class DailyTopics:
    """Maintains ``counts``, the number of distinct ids per publication day and category.

    Each micro-batch is classified as a static DataFrame, so the dictionary can be any size.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dictionary: CategoryDictionary
    ):
        self.spark = spark
        self.dictionary = dictionary
        schema = f"{to_ddl(_DAILY_TOPIC_KEYS)}, article_count bigint"
        self.counts = KeyedTable(
            spark, f"{folder}/counts", schema, list(_DAILY_TOPIC_KEYS)
        )
        self._counted = SeenKeys(
            spark, f"{folder}/counted", _DAILY_TOPIC_KEYS | {"id": "bigint"}
        )

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Build a stream writer that updates the counts from ``feed_df``."""
        projected_df = feed_df.select("id", "summary", "published_at")
        return projected_df.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Count the ids not yet seen for their day and category, however late they arrive."""
        with scratch_scope(self.spark):
            classified_df = self.dictionary.classify(
                with_published_timestamp(batch_df).filter("published IS NOT NULL")
            )
            keys_df = classified_df.selectExpr(
                "date(published) AS published_day", "category", "id"
            )
            new_keys_df = self._counted.admit(keys_df.distinct(), batch_no)
            previous_df = self.counts.read(before=batch_no).selectExpr(
                "*", "false AS is_new"
            )
            merged_df = (
                previous_df.union(
                    new_keys_df.selectExpr(*_DAILY_TOPIC_KEYS, "1", "true")
                )
                .groupBy(*_DAILY_TOPIC_KEYS)
                .agg(
                    F.expr("sum(article_count) AS article_count"),
                    F.expr("any(is_new) AS is_new"),
                )
            )
            self.counts.apply(merged_df.filter("is_new"), commit_no=batch_no)


def activity_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table for the output of ``sliding_activity``."""
    schema = "window_start date, news_site string, article_count bigint, delivery_count bigint"
    return KeyedTable(
        spark, folder, schema, ["window_start", "news_site"], "year(window_start)"
    )


def sliding_activity(feed_df: DataFrame, days: int = 7) -> DataFrame:
    """Count distinct ids and deliveries per site in ``days``-day windows starting each midnight.

    Streaming does not support distinct aggregations, so ids and delivery numbers
    are exploded into separate rows, deduplicated and counted. State holds an id
    once per window, since its publication date can change, and a delivery only once.
    """
    window_starts = f"sequence(day - {days - 1}, day)"
    exploded_df = (
        with_published_timestamp(feed_df)
        .filter("published IS NOT NULL AND news_site IS NOT NULL")
        .selectExpr("*", "date(published) AS day")
        .selectExpr("*", f"explode(array_append({window_starts}, NULL)) AS start")
        .selectExpr(
            "news_site",
            "coalesce(start, day) AS day",
            "start IS NOT NULL AS is_id",
            "if(start IS NULL, delivery_no, id) AS value",
        )
    )
    return (
        deduplicate_stream(exploded_df)
        .selectExpr(
            "*", f"explode(if(is_id, array(day), {window_starts})) AS window_start"
        )
        .groupBy("window_start", "news_site")
        .agg(
            F.expr("count_if(is_id) AS article_count"),
            F.expr("count_if(NOT is_id) AS delivery_count"),
        )
    )


def build_upsert_writer(counts_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a stream writer that upserts each micro-batch's updated counts into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        if batch_no > table.last_commit():
            table.apply(batch_df, commit_no=batch_no)
        else:
            # Already committed, but the batch must be consumed for Spark's state to advance.
            batch_df.write.format("noop").mode("overwrite").save()

    return counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
