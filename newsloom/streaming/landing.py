"""Stream pages into the landing zone and ingest landed files incrementally."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from newsloom.concurrency import run_together
from newsloom.schemas import PAGE_SCHEMA, RECORD_SCHEMA, RECORD_FIELDS
from newsloom.sinks.landing import json_line
from newsloom.sources.landing import LINE_OPTIONS, decode_lines, read_lines
from newsloom.sources.pages import first_records, parse_pages
from newsloom.streaming.batch_log import BatchLog, read_if_written
from newsloom.streaming.runs import run_available_now
from newsloom.streaming.seen_keys import SeenKeys
from newsloom.workspace import scratch_scope, store


class PageLanding:
    """Lands the first record per type and id from pages that arrive in response order.

    A key-only index of landed ids filters out duplicates, however late they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.records_folder = f"{folder}/records"
        self.unusable_pages = BatchLog(spark, f"{folder}/unusable", PAGE_SCHEMA)
        self._ids = SeenKeys(spark, f"{folder}/ids", {"type": "string", "id": "bigint"})

    def writer(self, pages_df: DataFrame) -> DataStreamWriter:
        """Build a stream writer that writes ``pages_df`` to the landing zone."""
        return pages_df.writeStream.foreachBatch(self.apply_batch)

    def lines(self) -> DataFrame:
        """Read the landed JSON lines: full records with their ``type`` and ``page_no``."""
        return read_lines(self.spark, self.records_folder)

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of pages to the landing zone. Retries are idempotent."""
        with scratch_scope(self.spark):
            invalid_body = F.expr("if(results IS NULL, body, NULL)")
            parsed_df = store(
                parse_pages(batch_df).withColumn("body", invalid_body)
            ).frame
            new_records_df = self._ids.admit(first_records(parsed_df), batch_no)
            line_writer = new_records_df.selectExpr(
                json_line("type", "page_no")
            ).write.mode("overwrite")
            invalid_df = parsed_df.filter("results IS NULL").drop("results")
            writes = (
                partial(line_writer.text, f"{self.records_folder}/batch_no={batch_no}"),
                partial(self.unusable_pages.write, invalid_df, batch_no),
            )
            run_together(self.spark, writes)


@dataclass(frozen=True)
class BookmarkedReader:
    """Incrementally loads landed records into a table, processing each file once.

    The bookmark is the stream's checkpoint. It advances only after the file
    sink has committed, and rows from an uncommitted attempt are never read.
    """

    spark: SparkSession
    landing: str
    table_folder: str
    bookmark: str

    def run(self, run_no: int) -> None:
        """Append the records from unprocessed files, tagged with ``run_no``."""
        reader = self.spark.readStream.schema("line string")
        lines_df = reader.options(recursiveFileLookup=True, **LINE_OPTIONS).text(
            self.landing
        )
        records_df = decode_lines(lines_df).filter("id IS NOT NULL")
        tagged_df = records_df.selectExpr(*RECORD_FIELDS, f"{run_no}L AS run_no")
        writer = tagged_df.writeStream.format("parquet").option(
            "path", self.table_folder
        )
        run_available_now(writer, self.bookmark)

    def read(self) -> DataFrame:
        """Read the ingested records."""
        return read_if_written(
            self.spark, self.table_folder, f"{RECORD_SCHEMA}, run_no bigint"
        )

    def progress(self, runs: int) -> DataFrame:
        """Report appended rows, new ids and the cumulative row count for runs 1 to ``runs``."""
        records_df = self.read()
        new_rows_df = records_df.groupBy("run_no").agg(F.expr("count(*) AS new_rows"))
        new_ids_df = (
            records_df.groupBy("id")
            .agg(F.expr("min(run_no) AS run_no"))
            .groupBy("run_no")
            .agg(F.expr("count(*) AS new_ids"))
        )
        cumulative_df = (
            new_rows_df.filter(f"run_no <= {runs}")
            .selectExpr("new_rows", f"explode(sequence(run_no, {runs})) AS run_no")
            .groupBy("run_no")
            .agg(F.expr("sum(new_rows) AS stored_rows"))
        )
        report_df = self.spark.range(1, runs + 1).toDF("run_no")
        for counts_df in (new_rows_df, new_ids_df, cumulative_df):
            report_df = report_df.join(counts_df, "run_no", "left")
        return report_df.fillna(0)
