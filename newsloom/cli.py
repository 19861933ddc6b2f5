"""Command-line interface. Commands exit with status 1 on an unrecoverable read or write failure."""

import argparse
import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from newsloom.default_dictionary import SPACE_NEWS
from newsloom.jobs.incremental import IncrementalWarehouse
from newsloom.jobs.landing import land_pages
from newsloom.jobs.retries import StepRunner
from newsloom.jobs.warehouse import Targets, run_flow, run_warehouse
from newsloom.models.tagging import ALL_TAGS, TokenTagger
from newsloom.operators.categories import CategoryDictionary
from newsloom.operators.enrich import Annotator, Enricher
from newsloom.plans.index import all_queries
from newsloom.schemas import DICTIONARY_SCHEMA, FEED_SCHEMA, PAGE_SCHEMA
from newsloom.session import build_session
from newsloom.sinks.stores import JdbcStore, ParquetStore
from newsloom.sources.collections import fetch_collections, fetch_page
from newsloom.sources.crawler import crawl
from newsloom.sources.service import ENDPOINTS, FULL_PAGE_SIZE, HttpFetcher
from newsloom.sources.tables import Tables
from newsloom.workspace import scratch_scope

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    spark = build_session(args.job_name, args.master, dict(args.conf))
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except Exception:
        log.exception("%s failed", args.job_name)
        return 1
    return 0


def _run_extract(spark: SparkSession, args: Namespace) -> None:
    """Fetch full collections, or one page of each, and overwrite the stored response pages."""
    fetcher = HttpFetcher(args.url)
    if args.offset is None:
        pages = fetch_collections(
            spark, fetcher, args.endpoints, args.page_limit, args.connections
        )
    else:
        pages = fetch_page(spark, fetcher, args.endpoints, args.page_limit, args.offset)
    pages.save(args.pages)


def _run_land(spark: SparkSession, args: Namespace) -> None:
    """Convert stored response pages to newline-delimited JSON, deduplicated by type and id."""
    land_pages(_read_stored_pages(spark, args), args.landing)


def _run_crawl(spark: SparkSession, args: Namespace) -> None:
    """Infer the schema of landed files and register or refresh a catalog table over them."""
    crawl(spark, args.landing, args.table).orderBy("field_path").show(truncate=False)


def _run_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Build history, star schema and reports from a catalog table of articles."""
    enricher = _build_enricher(spark, args)
    targets = _build_targets(spark, args)
    run_warehouse(spark, args.job_name, args.table, enricher, targets, _steps(args))


def _run_apply_load(spark: SparkSession, args: Namespace) -> None:
    """Upsert one load of new and revised articles into the warehouse, creating it if needed."""
    warehouse = IncrementalWarehouse(
        spark, args.warehouse, _build_enricher(spark, args)
    )
    log.info(
        "Run %d is stored",
        warehouse.apply(spark.read.schema(FEED_SCHEMA).parquet(args.load)),
    )


def _run_flow(spark: SparkSession, args: Namespace) -> None:
    """Extract or read article pages, land them and run the warehouse job on the landed data."""
    enricher = _build_enricher(spark, args)
    targets = _build_targets(spark, args)
    if args.url:
        extract = fetch_collections(spark, HttpFetcher(args.url), ["articles"])
        extract.require_complete()
        pages = extract.pages
    else:
        pages = _read_stored_pages(spark, args)
    run_flow(
        pages, args.job_name, args.landing, args.table, enricher, targets, _steps(args)
    )


def _run_train_tagger(spark: SparkSession, args: Namespace) -> None:
    """Train a named entity and keyword tagger, and evaluate it on the holdout articles."""
    annotated_df = Tables(spark, args.data).annotated_articles()
    tagger = TokenTagger.train(
        annotated_df.filter("NOT holdout"), ALL_TAGS, args.tagger
    )
    if tagger is None:
        raise ValueError(f"{args.data} holds no annotated text to learn from")
    holdout_df = annotated_df.filter("holdout")
    log.info("Names: %s", tagger.name_quality(holdout_df))
    log.info("Keywords: %s", tagger.keyword_quality(holdout_df))


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of input tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read_stored_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(args.pages)


def _build_enricher(spark: SparkSession, args: Namespace) -> Enricher:
    if args.dictionary:
        dictionary = CategoryDictionary(
            spark.read.schema(DICTIONARY_SCHEMA).parquet(args.dictionary)
        )
    else:
        dictionary = CategoryDictionary.from_mapping(spark, SPACE_NEWS)
    return Enricher(dictionary, _build_annotator(spark, args))


def _build_annotator(spark: SparkSession, args: Namespace) -> Annotator:
    if args.word_lists:
        return Tables(spark, args.word_lists).annotator()
    return TokenTagger.load(spark, args.tagger)


def _steps(args: Namespace) -> StepRunner:
    return StepRunner(args.attempts, args.wait_seconds)


def _build_targets(spark: SparkSession, args: Namespace) -> Targets:
    if args.jdbc:
        options = json.loads(args.jdbc.read_text(encoding="utf-8"))
        star_store = JdbcStore(spark, options.pop("url"), options)
    else:
        star_store = ParquetStore(spark, args.star)
    keep_keys = args.fact_mode == "append" if args.keep_keys is None else args.keep_keys
    return Targets(args.history, args.reports, star_store, args.fact_mode, keep_keys)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="newsloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--job-name", default=f"newsloom-{name}")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="KEY=VALUE",
        )
        return subparser

    extract_parser = add_command("extract", _run_extract)
    extract_parser.add_argument(
        "--url", required=True, help="the base URL of the web service"
    )
    extract_parser.add_argument(
        "--pages", required=True, help="the folder to store the pages in"
    )
    extract_parser.add_argument("--endpoints", nargs="+", default=ENDPOINTS)
    extract_parser.add_argument("--page-limit", type=int, default=FULL_PAGE_SIZE)
    extract_parser.add_argument(
        "--offset", type=int, help="request only the page that starts here"
    )
    extract_parser.add_argument("--connections", type=int, default=8)

    land_parser = add_command("land", _run_land)
    land_parser.add_argument("--pages", required=True, help="a folder of stored pages")
    land_parser.add_argument("--landing", required=True, help="the landing folder")

    crawl_parser = add_command("crawl", _run_crawl)
    crawl_parser.add_argument(
        "--landing", required=True, help="a folder of newline-delimited JSON"
    )
    crawl_parser.add_argument(
        "--table", required=True, help="the catalog table to register"
    )

    _add_warehouse_options(add_command("warehouse", _run_warehouse))

    load_parser = add_command("apply-load", _run_apply_load)
    load_parser.add_argument(
        "--load", required=True, help="a Parquet folder of articles"
    )
    load_parser.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    _add_enrichment_options(load_parser)

    flow_parser = add_command("flow", _run_flow)
    source_group = flow_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--url", help="the base URL of the web service")
    source_group.add_argument("--pages", help="a folder of stored pages")
    flow_parser.add_argument("--landing", required=True, help="the landing folder")
    _add_warehouse_options(flow_parser)

    train_parser = add_command("train-tagger", _run_train_tagger)
    train_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    train_parser.add_argument(
        "--tagger", required=True, help="a new folder for the tagger"
    )

    _add_query_options(add_command("query", _run_query))
    return parser


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="the catalog table of landed articles"
    )
    parser.add_argument("--history", required=True, help="the folder for the history")
    parser.add_argument("--reports", required=True, help="the folder for the reports")
    star_group = parser.add_mutually_exclusive_group(required=True)
    star_group.add_argument("--star", help="the folder for dimensions and fact")
    star_group.add_argument(
        "--jdbc", type=Path, help="a JSON file with the url and other JDBC options"
    )
    parser.add_argument(
        "--fact-mode", choices=("append", "overwrite"), default="append"
    )
    parser.add_argument(
        "--keep-keys",
        action=argparse.BooleanOptionalAction,
        help="extend the dimensions instead of renumbering them; default: if the fact is appended",
    )
    parser.add_argument(
        "--attempts", type=int, default=StepRunner.attempts, help="tries per step"
    )
    parser.add_argument("--wait-seconds", type=float, default=StepRunner.wait_seconds)
    _add_enrichment_options(parser)


def _add_enrichment_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dictionary", help="a Parquet category dictionary; default: space news"
    )
    model_group = parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--word-lists", help="a folder with gazetteer.parquet and lexicon.parquet"
    )
    model_group.add_argument("--tagger", help="the folder of a trained tagger")


def _add_query_options(parser: ArgumentParser) -> None:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in all_queries().items()
    }
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {summary}" for name, summary in summaries.items()
    )
    parser.add_argument(
        "name", choices=summaries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", help="a new folder for the result; default: show its start"
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value
