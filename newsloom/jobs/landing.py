"""Landing job that writes deduplicated records from response pages to the landing zone."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsloom.schemas import RECORD_SCHEMA
from newsloom.sinks.landing import replace_landing, type_folder
from newsloom.sources.catalog import register_table
from newsloom.sources.pages import first_records, parse_pages, extract_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    """Page and record counts for a landing run."""

    pages: int
    unusable_pages: int
    unique_records: int


def land_pages(pages: DataFrame, landing: str) -> LandingReport:
    """Land the first record per type and id, overwriting the existing data for that type.

    Nothing is written if the extract has no records. Counts are observed during
    the write, so the response bodies are fully parsed only once.
    """
    parsed_df = parse_pages(pages)
    page_counts = (
        F.expr("count(*) AS pages"),
        F.expr("count_if(results IS NULL) AS unusable_pages"),
    )
    if extract_records(parsed_df).isEmpty():
        report = LandingReport(*parsed_df.agg(*page_counts).first(), unique_records=0)
        log.warning("The extract has no record; %s stays as it is", landing)
    else:
        page_metrics = Observation()
        record_metrics = Observation()
        deduplicated_df = first_records(parsed_df.observe(page_metrics, *page_counts))
        replace_landing(
            deduplicated_df.observe(
                record_metrics, F.expr("count(*) AS unique_records")
            ),
            landing,
        )
        report = LandingReport(**page_metrics.get, **record_metrics.get)
    log.info(
        "Landed %d unique records; %d of %d pages were unusable",
        report.unique_records,
        report.unusable_pages,
        report.pages,
    )
    return report


def land_rows(articles: DataFrame, landing: str, table: str) -> None:
    """Overwrite the articles in the landing zone and register them as ``table``.

    The files are gzipped because uncompressed JSON Lines is five times the size of the table.
    """
    records_df = articles.selectExpr(
        "'article' AS type", "to_variant_object(struct(*)) AS record"
    )
    replace_landing(records_df, landing, compression="gzip")
    register_articles(articles.sparkSession, landing, table)


def register_articles(spark: SparkSession, landing: str, table: str) -> None:
    """Register the landed articles as a catalog table with the declared schema."""
    register_table(spark, table, type_folder(landing, "article"), "json", RECORD_SCHEMA)
