"""Reports on topics, sites and authors."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import authors, sites, trends
from newsloom.operators.bylines import bylines
from newsloom.operators.entities import COMPANY, PERSON, PLACE
from newsloom.operators.trends import with_published_timestamp
from newsloom.sources.tables import Tables


def trend_month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bylines per month of year and category, across all years."""
    return trends.seasonal_trend(bylines(_read_classified_articles(spark, data_dir)))


def trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bylines per calendar month and category."""
    return trends.monthly_trend(bylines(_read_classified_articles(spark, data_dir)))


def top_category_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top category of each month, counting every article once."""
    return trends.top_monthly_categories(_read_classified_articles(spark, data_dir))


def category_trend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per category with MoM/YoY changes and a moving average."""
    return trends.category_series(_read_classified_articles(spark, data_dir))


def forecast_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of volume per category from the linear trend of the last 36 months."""
    return trends.forecast_volume(_read_classified_articles(spark, data_dir))


def news_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals as a cube over year, site and category."""
    return trends.cube_totals(bylines(_read_classified_articles(spark, data_dir)))


def top_entities_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned companies, people and places of each month."""
    tables = Tables(spark, data_dir)
    gazetteer = tables.gazetteer([COMPANY, PERSON, PLACE])
    return trends.top_entities(
        with_published_timestamp(tables.for_text_work()), gazetteer
    )


def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten keywords by month-over-month growth."""
    tables = Tables(spark, data_dir)
    return trends.top_rising_keywords(
        with_published_timestamp(tables.for_text_work()), tables.lexicon()
    )


def source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bylines per site, sorted by descending count."""
    return sites.activity(bylines(Tables(spark, data_dir).read("articles")))


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sites by byline count."""
    return sites.rank_sites(bylines(Tables(spark, data_dir).read("articles")))


def site_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's category shares and their lift over the shares across all sites."""
    return sites.topic_mix(Tables(spark, data_dir).classified_articles())


def site_publishing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's publishing cadence and the days since its last article."""
    return sites.publishing_cadence(
        with_published_timestamp(Tables(spark, data_dir).read("articles"))
    )


def source_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by how much other sites follow their coverage of a company."""
    tables = Tables(spark, data_dir)
    return sites.rank_by_influence(
        with_published_timestamp(tables.for_text_work()), tables.gazetteer([COMPANY])
    )


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each author's article count, site count, active period and main category."""
    return authors.build_author_profiles(_read_classified_articles(spark, data_dir))


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants of each author's name to the preferred spelling."""
    return authors.map_name_variants(Tables(spark, data_dir).read("articles"))


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coauthor pairs with their shared article count and Jaccard similarity."""
    return authors.find_coauthor_pairs(Tables(spark, data_dir).read("articles"))


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the coauthor graph."""
    return authors.find_coauthor_components(Tables(spark, data_dir).read("articles"))


def _read_classified_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_published_timestamp(Tables(spark, data_dir).classified_articles())
