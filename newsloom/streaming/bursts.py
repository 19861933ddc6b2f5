"""Sessionize entity mentions into bursts of coverage separated by inactivity gaps.

Spark's session windows would shuffle all of an entity's events to one task and,
without a watermark, emit every session after each batch. This module merges only
daily intervals and existing bursts per entity, and writes only changed bursts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from newsloom.operators.entities import Gazetteer
from newsloom.operators.joins import lookup
from newsloom.operators.trends import with_published_timestamp
from newsloom.sinks.keyed_table import KeyedTable
from newsloom.streaming.batch_log import BatchLog
from newsloom.workspace import MaterializedTable, scratch_scope, store

_EVENT_SCHEMA = "entity string, id bigint, published timestamp_ntz, month int"
_BURST_SCHEMA = "entity string, burst_start timestamp_ntz, burst_end timestamp_ntz, article_count bigint"


class BurstTracker:
    """Maintains the ``bursts`` table. A gap longer than ``pause_days`` ends a burst."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gazetteer: Gazetteer,
        pause_days: int = 2,
    ):
        if pause_days < 1:
            raise ValueError(
                "The pause must be at least a day, so that no day holds two bursts"
            )
        self.spark = spark
        self.gazetteer = gazetteer
        self.pause_days = pause_days
        self.bursts = KeyedTable(
            spark,
            f"{folder}/bursts",
            _BURST_SCHEMA,
            ["entity", "burst_start"],
            "year(burst_start)",
        )
        self._events = BatchLog(spark, f"{folder}/events", _EVENT_SCHEMA, ["month"])

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Build a stream writer that updates the bursts from ``feed_df``."""
        projected_df = feed_df.select("id", "summary", "published_at")
        return projected_df.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch. A late event can extend a burst or merge two bursts."""
        with scratch_scope(self.spark):
            mentions_df = self.gazetteer.mentioned(
                with_published_timestamp(batch_df).filter("published IS NOT NULL")
            )
            new_events_df = mentions_df.select("entity", "id", "published").distinct()
            self._events.write(
                new_events_df.withColumn("month", F.expr(_month_index("published"))),
                batch_no,
            )
            events_df = self._events.read().selectExpr("*", "date(published) AS day")

            intervals = self._merged_spans(
                events_df.filter(f"batch_no = {batch_no}"), batch_no
            )
            deletes_df = intervals.frame.filter(
                "NOT is_new AND start > burst_start"
            ).selectExpr("entity", "start AS burst_start")
            upserts_df = _counted(
                intervals, events_df.filter(f"batch_no <= {batch_no}")
            )
            changes_df = upserts_df.unionByName(deletes_df, allowMissingColumns=True)
            self.bursts.apply(changes_df, "article_count IS NULL", batch_no)

    def _merged_spans(
        self, new_events_df: DataFrame, batch_no: int
    ) -> MaterializedTable:
        """Assign new daily intervals and the existing bursts they affect to merged bursts."""
        daily_df = new_events_df.groupBy("entity", "day").agg(
            F.min("published"), F.max("published")
        )
        intervals_df = (
            self.bursts.read(before=batch_no)
            .join(new_events_df.select("entity").distinct(), "entity", "semi")
            .selectExpr(
                "entity", "burst_start AS start", "burst_end AS stop", "false AS is_new"
            )
            .union(daily_df.drop("day").selectExpr("*", "true"))
        )
        entity_window = "PARTITION BY entity ORDER BY start, is_new"
        prev_max_stop = f"max(stop) OVER ({entity_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        burst_window = "PARTITION BY entity, burst_start"
        return store(
            intervals_df.selectExpr(
                "*",
                f"start - {prev_max_stop} <= INTERVAL {self.pause_days} DAYS AS follows",
            )
            .selectExpr(
                "*",
                f"max(if(follows, NULL, start)) OVER ({entity_window}) AS burst_start",
            )
            .selectExpr(
                "*",
                f"max(stop) OVER ({burst_window}) AS burst_end",
                f"bool_or(is_new) OVER ({burst_window}) AS is_changed",
            )
            .filter("is_changed"),
            months=F.expr(
                f"collect_set(struct({_month_index('burst_start')}, {_month_index('burst_end')}))"
            ),
        )


def _month_index(timestamp_col: str) -> str:
    """Return a SQL expression for the number of months since year 0."""
    return f"12 * year({timestamp_col}) + month({timestamp_col}) - 1"


def _counted(intervals: MaterializedTable, events_df: DataFrame) -> DataFrame:
    """Recount distinct ids per burst; counts are not additive because an id can recur.

    Only the month partitions that these bursts cover are read.
    """
    burst_cols = ["entity", "burst_start", "burst_end"]
    burst_days_df = (
        intervals.frame.select(*burst_cols)
        .distinct()
        .selectExpr("*", "explode(sequence(date(burst_start), date(burst_end))) AS day")
    )
    months = {
        month
        for first, last in intervals.totals["months"]
        for month in range(first, last + 1)
    }
    pruned_df = events_df.filter(f"month IN ({', '.join(map(str, months)) or 'NULL'})")
    burst_events_df = lookup(pruned_df, burst_days_df, ["entity", "day"])
    return burst_events_df.groupBy(*burst_cols).agg(
        F.expr("count(DISTINCT id) AS article_count")
    )
