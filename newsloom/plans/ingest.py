"""Queries that ingest API data into the landing zone and its catalog table."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.columns import array_length
from newsloom.jobs.landing import land_pages
from newsloom.jobs.loads import get_load_numbers
from newsloom.operators import audits
from newsloom.sinks.landing import append_lines, quarantine
from newsloom.sources import crawler
from newsloom.sources.catalog import read_table
from newsloom.sources.collections import pull_collections
from newsloom.sources.landing import decode_lines, read_lines, register_landing
from newsloom.sources.pages import (
    field_expressions,
    parse_pages,
    extract_records,
    slice_listing,
)
from newsloom.sources.recorded import recorded_service, replay_extract
from newsloom.sources.service import Extract, split_into_windows
from newsloom.sources.tables import Tables
from newsloom.streaming.landing import BookmarkedReader
from newsloom.workspace import new_folder

_TEXTS = ("title", "summary", "news_site", "published_at", "updated_at")
_AUTHOR_COUNT = f"{array_length('authors')} AS author_count"


def paged_source_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all collections from the recorded API responses, with pagination and retries."""
    extract = replay_extract(Tables(spark, data_dir).read("api_pages"))
    extract.report_failures()
    return extract.listing().select(
        "endpoint", "page_no", "listing_position", "attempts", "id", "title"
    )


def pull_whole_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store all records from a mock API that caps page size and misreports totals."""
    api_pages = Tables(spark, data_dir).for_text_work("api_pages")
    count_expr = """CASE endpoint WHEN 'articles' THEN total DIV 2 WHEN 'blogs' THEN NULL
               ELSE 2 * total END"""
    service = recorded_service(api_pages, page_cap=100, count=count_expr)
    endpoints = sorted(
        row.endpoint for row in api_pages.select("endpoint").distinct().collect()
    )
    folder = new_folder(spark, "extract")
    pull_collections(spark, service, endpoints).save(folder)
    listing = Extract.load(spark, folder).listing()
    return listing.select(
        "endpoint",
        "listing_position",
        "id",
        "title",
        "summary",
        "news_site",
        "published_at",
    )


def page_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten records from each collection, starting at offset 1."""
    return slice_listing(
        Tables(spark, data_dir).for_text_work("api_pages"), limit=10, offset=1
    )


def page_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges of each collection that are missing from the extract."""
    return audits.find_page_gaps(
        parse_pages(Tables(spark, data_dir).for_text_work("api_pages"))
    )


def refetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests, of at most 100 records each, needed to backfill the extract's gaps."""
    return split_into_windows(
        page_gap_audit(spark, data_dir), page_limit=100
    ).selectExpr("endpoint", "page_offset", "bigint(page_limit)")


def duplicate_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each duplicate's copies and versions, and flag newer versions lost to deduplication."""
    records = extract_records(
        parse_pages(Tables(spark, data_dir).for_text_work("api_pages"))
    )
    decoded = records.selectExpr(
        "*", *field_expressions("title", "summary", "updated_at")
    )
    return audits.audit_duplicate_records(decoded)


def land_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each article's first record to the landing zone as NDJSON and read it back."""
    landing_dir = new_folder(spark, "landing")
    pages = Tables(spark, data_dir).for_text_work("api_pages")
    land_pages(pages.filter("endpoint = 'articles'"), landing_dir)
    return decode_lines(read_lines(spark, landing_dir)).selectExpr(
        "id", *_TEXTS, "type", _AUTHOR_COUNT
    )


def land_all_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land articles, blogs and reports in separate folders and read them with a common schema."""
    landing_dir = new_folder(spark, "landing")
    land_pages(Tables(spark, data_dir).for_text_work("api_pages"), landing_dir)
    return decode_lines(read_lines(spark, landing_dir)).selectExpr(
        *("type", "id", "title", "news_site", "published_at", "url", "featured"),
        _AUTHOR_COUNT,
        f"{array_length('launches')} AS launch_count",
    )


def crawl_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the landing files' schema and register or refresh the ``crawled_landing`` table."""
    return crawler.crawl(
        spark, _write_landing_files(spark, data_dir), "crawled_landing"
    )


def read_landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing files through the catalog and quarantine invalid records."""
    register_landing(spark, "landed_records", _write_landing_files(spark, data_dir))
    decoded = read_table(spark, "landed_records")
    quarantine(decoded, new_folder(spark, "quarantine"))
    output_columns = ("id", *_TEXTS, "type", "author_count")
    masked_exprs = (
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in output_columns
    )
    return decoded.selectExpr("*", _AUTHOR_COUNT).selectExpr(
        "load_no", "status", *masked_exprs
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields added, removed or changed in type between consecutive loads."""
    return crawler.schema_drift(Tables(spark, data_dir).for_text_work("landing_lines"))


def bookmark_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one load at a time, read it incrementally using a bookmark, and report each run."""
    lines = Tables(spark, data_dir).read("landing_lines")
    folder = new_folder(spark, "bookmark")
    landing_dir = f"{folder}/landing"
    batches = [
        lines.filter(f"load_no = {load_no}") for load_no in get_load_numbers(lines)
    ]
    reader = BookmarkedReader(
        spark, landing_dir, f"{folder}/table", f"{folder}/bookmark"
    )
    for run_no, batch in enumerate([*batches, lines.limit(0)], start=1):
        append_lines(batch, landing_dir)
        reader.run(run_no)
    return reader.progress(runs=len(batches) + 1)


def _write_landing_files(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_folder(spark, "landing")
    append_lines(Tables(spark, data_dir).read("landing_lines"), landing_dir)
    return landing_dir
