"""Queries for the history table, the star schema and the jobs that load them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.concurrency import run_together
from newsloom.jobs.incremental import IncrementalWarehouse
from newsloom.jobs.loads import get_load_numbers
from newsloom.jobs.warehouse import (
    Targets,
    read_star,
    run_flow,
    run_warehouse,
    save_star,
)
from newsloom.operators import audits, sites, star
from newsloom.operators.bylines import build_author_bridge, bylines
from newsloom.schemas import ARTICLE_SCHEMA
from newsloom.sinks.history import History
from newsloom.sinks.stores import JdbcStore, ParquetStore
from newsloom.sources.catalog import register_table
from newsloom.sources.tables import Tables
from newsloom.workspace import new_folder

# SQL expression for the number of bylines that one row of each warehouse output represents.
_BYLINES_PER_ROW = {
    "history": "1",
    star.FACT: "cantidad_noticias_autor",
    "trend_month_number": "count",
    "trend_by_month": "tendencia_count",
    "source_activity": "count",
    "top_sources": "count_sources",
}


def enrich_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per byline, enriched with companies, people, places, keywords and category."""
    tables = Tables(spark, data_dir)
    return tables.enricher().table(tables.for_text_work())


def write_year_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched rows partitioned by year and summarize the resulting table."""
    history = History.write(
        enrich_articles(spark, data_dir), new_folder(spark, "history")
    )
    return audits.summarize_history(history.read())


def history_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest year with the prior year per site, scanning only those two partitions."""
    bylines_df = bylines(Tables(spark, data_dir).read("articles"))
    history = History.write(bylines_df, new_folder(spark, "history"))
    return sites.year_on_year(history.read(), history.latest_year())


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 1-based surrogate keys to byline authors, sites and categories in sorted order."""
    return star.dimension_members(
        bylines(Tables(spark, data_dir).classified_articles())
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, register its tables as SQL views, and return the fact table."""
    target = ParquetStore(spark, new_folder(spark, "star"))
    save_star(
        star.build_star(bylines(Tables(spark, data_dir).classified_articles())), target
    )
    star_schema = read_star(target)
    star_schema.create_views()
    return star_schema.fact


def star_fact_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table with byline-weighted totals, retaining null authors and sites."""
    return star.weighted_fact(Tables(spark, data_dir).classified_articles())


def article_author_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the article-author bridge table with credit weights, including authorless articles."""
    return build_author_bridge(Tables(spark, data_dir).read("articles"))


def load_relational_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema over JDBC twice, appending facts, and count each fact row's copies."""
    jdbc_store = JdbcStore.for_trial(spark)
    star_schema = star.build_star(
        bylines(Tables(spark, data_dir).classified_articles())
    )
    for _ in range(2):
        save_star(star_schema, jdbc_store, fact_mode="append")
    fact_df = read_star(jdbc_store).named_fact()
    return (
        fact_df.groupBy(*fact_df.columns)
        .count()
        .withColumnRenamed("count", "stored_copies")
    )


def run_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse job on a catalog table of articles and count rows in its nine outputs."""
    tables = Tables(spark, data_dir)
    targets = Targets.below(spark, new_folder(spark, "warehouse"))
    register_table(
        spark, "source_articles", tables.path("articles"), "parquet", ARTICLE_SCHEMA
    )
    outputs = run_warehouse(
        spark, "warehouse", "source_articles", tables.enricher(), targets
    )
    return _count_run_outputs([outputs | read_star(targets.star).tables()]).drop(
        "run_no"
    )


def run_incremental_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the initial load and each incremental load, and return output counts per run."""
    tables = Tables(spark, data_dir)
    feed = tables.read("article_feed")
    loads = [feed.filter(f"load_no = {load_no}") for load_no in get_load_numbers(feed)]
    warehouse = IncrementalWarehouse(
        spark, new_folder(spark, "warehouse"), tables.enricher()
    )
    runs = [warehouse.apply(load) for load in (tables.read("articles"), *loads)]
    return _count_run_outputs(
        run_together(spark, (partial(warehouse.outputs, run_no) for run_no in runs))
    )


def run_extract_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from API pages to reports and return the fact table with dimension names."""
    tables = Tables(spark, data_dir)
    targets = Targets.below(spark, new_folder(spark, "warehouse"))
    pages = tables.for_text_work("api_pages")
    landing_dir = new_folder(spark, "landing")
    if run_flow(
        pages, "extract", landing_dir, "landed_articles", tables.enricher(), targets
    ):
        return read_star(targets.star).named_fact()
    return spark.createDataFrame([], star.NAMED_FACT)


def landing_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles with missing text, missing authors or invalid timestamps per site."""
    return audits.profile_data_quality(Tables(spark, data_dir).read("articles"))


def row_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile articles to the fact table per year, showing author fan-out and dropped rows."""
    return audits.reconcile_rows(Tables(spark, data_dir).read("articles"))


def _count_run_outputs(runs: list[dict[str, DataFrame]]) -> DataFrame:
    """Count the rows and bylines of every run's outputs in a single aggregation."""
    zero_rows, count_dfs = [], []
    for run_no, outputs in enumerate(runs):
        for name, df in outputs.items():
            byline_expr = _BYLINES_PER_ROW.get(name)
            zero_rows.append(
                f"({run_no}L, '{name}', 0L, {'0L' if byline_expr else 'NULL'})"
            )
            count_dfs.append(
                df.selectExpr(f"{run_no}L", f"'{name}'", "1L", byline_expr or "NULL")
            )
    zero_counts_df = count_dfs[0].sparkSession.sql(f"VALUES {', '.join(zero_rows)}")
    return (
        reduce(DataFrame.union, count_dfs, zero_counts_df)
        .toDF("run_no", "output_name", "rows", "bylines")
        .groupBy("run_no", "output_name")
        .agg(F.sum("rows").alias("row_count"), F.sum("bylines").alias("byline_total"))
    )
