"""Approximate aggregates with known error bounds, from fixed-size sketches or a sample."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import evaluate_once
from newsloom.functions.times import PUBLISHED, UPDATED, month_start, extract_year
from newsloom.operators.bylines import NON_EMPTY_NAMES
from newsloom.operators.categories import CategoryDictionary
from newsloom.operators.joins import lookup
from newsloom.operators.keywords import KEYWORD_SET, Lexicon
from newsloom.operators.ordering import top_per_group
from newsloom.workspace import store

# 2**14 registers take at most 16 KB and have a standard error of 0.8%.
_HLL_BITS = 14

# Number of intermediate groups in the two-stage merge of frequent-item sketches.
_MERGE_GROUPS = 256


def build_author_sketches(articles: DataFrame) -> DataFrame:
    """Return each month's count of named bylines and a HyperLogLog ``sketch`` of author names."""
    return (
        articles.filter("published IS NOT NULL")
        .selectExpr(
            f"{month_start('published')} AS month",
            f"explode({NON_EMPTY_NAMES}) AS name",
        )
        .groupBy("month")
        .agg(
            F.expr("count(*) AS byline_count"),
            F.expr(f"hll_sketch_agg(name, {_HLL_BITS}) AS sketch"),
        )
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per month, per year and overall ('all') from the sketches alone."""
    periods_expr = "array(left(string(month), 7), left(string(month), 4), 'all')"
    return (
        sketches.selectExpr("*", f"explode({periods_expr}) AS period")
        .groupBy("period")
        .agg(
            F.expr("sum(byline_count) AS byline_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_authors"),
        )
    )


def find_frequent_keywords(
    articles: DataFrame, lexicon: Lexicon, support: float = 0.001
) -> DataFrame:
    """Find keywords that make up at least a ``support`` fraction of all (article, keyword) pairs.

    The count error is at most a quarter of the support, so a threshold at three
    quarters of it has no false negatives and excludes keywords below half of it.
    """
    # The error of a sketch with m counters is at most 3.5 / m of the total item count.
    num_counters = math.ceil(3.5 * 4 / support)
    max_results = math.ceil(2 / support)
    return (
        lexicon.with_keywords(articles)
        .selectExpr(
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group", "keywords"
        )
        .selectExpr("merge_group", f"explode({KEYWORD_SET}) AS keyword")
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(keyword, {num_counters}) AS sketch"),
            F.expr("count(*) AS pairs"),
        )
        # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(pairs) AS total_pairs"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (keyword, approx_articles)",
            "total_pairs",
        )
        .filter(f"approx_articles >= {0.75 * support}d * total_pairs")
    )


def estimate_update_lag_percentiles(
    articles: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each site's median, 90th and 99th percentile update lag in seconds."""
    accuracy = math.ceil(1 / rank_error)
    percentiles_expr = (
        f"percentile_approx(bigint(lag), array(0.5, 0.9, 0.99), {accuracy})"
    )
    return (
        articles.selectExpr(
            "news_site", f"{evaluate_once(f'{UPDATED} - {PUBLISHED}')} AS lag"
        )
        .filter("lag >= INTERVAL 0 SECONDS")
        .groupBy("news_site")
        .agg(F.expr("count(*) AS article_count"), F.expr(f"{percentiles_expr} AS lags"))
        .selectExpr(
            "*", "lags[0] AS lag_p50", "lags[1] AS lag_p90", "lags[2] AS lag_p99"
        )
        .drop("lags")
    )


def estimate_category_shares(
    articles: DataFrame, dictionary: CategoryDictionary, size: int = 2000, seed: int = 0
) -> DataFrame:
    """Estimate each year's category shares by classifying a sample of ``size`` articles.

    Sampling is deterministic: it takes the articles with the lowest id hashes.
    Hashes too high to qualify are filtered out at the scan, with a margin of
    twelve standard deviations and a failure probability below 1 in 10**20.
    """
    dated = articles.filter("published IS NOT NULL").selectExpr(
        f"{extract_year('published')} AS year",
        "id",
        "summary",
        f"xxhash64(id, {seed}) AS lot",
    )
    year_counts = store(dated.groupBy("year").agg(F.expr("count(*) AS year_articles")))
    oversample_size = size + 12 * math.isqrt(size) + 100
    candidates = lookup(
        dated, year_counts.frame, ["year"], size_bound=year_counts.size
    ).filter(f"(lot / pow(2, 64) + 0.5) * year_articles <= {oversample_size}")
    sample = top_per_group(candidates, ["year"], "lot, id", size, "draw")
    sample_counts = dictionary.classify(sample).groupBy("year", "category").count()

    categories = dictionary.entries.selectExpr(
        "array_union(collect_set(category), array(''))"
    )
    year_categories = year_counts.frame.withColumn(
        "categories", categories.scalar()
    ).selectExpr(
        "year",
        "explode(categories) AS category",
        "year_articles",
        f"least(year_articles, {size}) AS sample_size",
    )
    return year_categories.join(sample_counts, ["year", "category"], "left").selectExpr(
        "* EXCEPT (count)", "coalesce(count, 0) / sample_size AS approx_share"
    )
