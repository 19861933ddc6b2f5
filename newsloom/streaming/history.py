"""Enrich streaming deliveries and append them to a history table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from newsloom.operators.enrich import Enricher
from newsloom.schemas import to_ddl
from newsloom.sinks.history import HISTORY_COLUMNS, with_publication_year
from newsloom.streaming.batch_log import read_if_written
from newsloom.streaming.repeats import deduplicate_stream
from newsloom.workspace import scratch_scope

_COLUMNS = HISTORY_COLUMNS | {"delivery_no": "bigint", "author_position": "bigint"}


@dataclass(frozen=True)
class DeliveryHistory:
    """Writes each delivery's enriched bylines exactly once to Parquet partitioned by batch and year."""

    spark: SparkSession
    folder: str
    enricher: Enricher

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Build a stream writer that appends ``feed_df``. Its state holds only delivery numbers."""
        return deduplicate_stream(feed_df, ["delivery_no"]).writeStream.foreachBatch(
            self.apply_batch
        )

    def read(self) -> DataFrame:
        """Read the history table."""
        schema = f"{to_ddl(_COLUMNS)}, batch_no bigint"
        return read_if_written(self.spark, self.folder, schema).select(*_COLUMNS)

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append one micro-batch of new deliveries. A retry overwrites that batch's files."""
        with scratch_scope(self.spark):
            bylines_df = with_publication_year(self.enricher.bylines(batch_df)).select(
                *_COLUMNS
            )
            writer = bylines_df.write.mode("overwrite").partitionBy("year")
            writer.parquet(f"{self.folder}/batch_no={batch_no}")
