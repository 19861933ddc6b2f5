"""Low-cost approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import estimates
from newsloom.operators.trends import with_published_timestamp
from newsloom.sinks.stores import ParquetStore
from newsloom.sources.tables import Tables
from newsloom.workspace import new_folder


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and estimate distinct authors per month, per year and overall."""
    target = ParquetStore(spark, new_folder(spark, "sketches"))
    sketches = estimates.build_author_sketches(
        with_published_timestamp(Tables(spark, data_dir).read("articles"))
    )
    target.write(sketches, "monthly_authors", "error")
    return estimates.estimate_distinct_authors(target.read("monthly_authors"))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent keywords (0.1% support among article-keyword pairs) in bounded memory."""
    tables = Tables(spark, data_dir)
    return estimates.find_frequent_keywords(tables.for_text_work(), tables.lexicon())


def approx_update_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-site percentiles of the lag between publication and last update."""
    return estimates.estimate_update_lag_percentiles(
        Tables(spark, data_dir).read("articles")
    )


def approx_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's category shares from a deterministic sample of 2,000 articles."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_category_shares(
        with_published_timestamp(tables.read("articles")), tables.dictionary()
    )
