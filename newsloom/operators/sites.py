"""Reports on the news sites. Site names are compared exactly, including case and whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import literal
from newsloom.functions.times import week_start
from newsloom.operators.entities import Gazetteer
from newsloom.operators.graph import page_rank
from newsloom.operators.joins import lookup
from newsloom.workspace import store


def activity(bylines: DataFrame, weight: str = "1") -> DataFrame:
    """Count bylines per site, weighted by ``weight``, highest first. Null sites form one group."""
    counts = bylines.groupBy("news_site").agg(F.expr(f"sum({weight}) AS count"))
    return counts.orderBy(F.desc("count"), "news_site")


def rank_sites(bylines: DataFrame, k: int = 20, weight: str = "1") -> DataFrame:
    """Rank the top ``k`` non-null sites by byline count, breaking ties by name."""
    return (
        activity(bylines.filter("news_site IS NOT NULL"), weight)
        .limit(k)
        .selectExpr(
            "sort_array(collect_list(struct(-count, news_site, count))) AS leaders"
        )
        .selectExpr("posexplode(leaders) AS (pos, site)")
        .selectExpr(
            "pos + 1L AS site_rank", "site.news_site", "site.count AS count_sources"
        )
    )


def year_on_year(history: DataFrame, year: int | None) -> DataFrame:
    """Compare each site's bylines in ``year`` with the previous year, reading only those years."""
    report_year = literal(year, "bigint")
    return (
        history.filter(f"year IN ({report_year}, {report_year} - 1)")
        .groupBy("news_site")
        .agg(
            F.expr(f"count_if(year = {report_year}) AS byline_count"),
            F.expr(f"count_if(year < {report_year}) AS previous_count"),
        )
        .selectExpr(
            "news_site",
            f"{report_year} AS year",
            "byline_count",
            "previous_count",
            "try_divide(byline_count - previous_count, previous_count) AS growth",
        )
    )


def topic_mix(articles: DataFrame) -> DataFrame:
    """Compute each site's category shares and their ``lift`` over the shares across all sites."""
    counts = store(
        articles.filter("news_site IS NOT NULL AND category != ''")
        .groupBy("news_site", "category")
        .agg(F.expr("count(*) AS article_count")),
        articles=F.expr("coalesce(sum(article_count), 0)"),
    )
    overall_shares = counts.frame.groupBy("category").agg(
        F.expr(f"sum(article_count) / {counts.totals['articles']} AS overall_share")
    )
    # Each site's window has only one row per category.
    site_shares = counts.frame.selectExpr(
        "*",
        "article_count / sum(article_count) OVER (PARTITION BY news_site) AS site_share",
    )
    return lookup(
        site_shares, overall_shares, ["category"], size_bound=counts.size
    ).selectExpr("* EXCEPT (overall_share)", "site_share / overall_share AS lift")


def publishing_cadence(articles: DataFrame) -> DataFrame:
    """Compute each site's active days, longest streak and gap, and days since it last published.

    The windows run over distinct days, so the date range bounds even the largest partition.
    """
    site_window = "OVER (PARTITION BY news_site ORDER BY day)"
    cadence = store(
        articles.filter("news_site IS NOT NULL AND published IS NOT NULL")
        .selectExpr("news_site", "date(published) AS day")
        .distinct()
        .selectExpr(
            "*",
            f"unix_date(day) - row_number() {site_window} AS streak",
            f"datediff(day, lag(day) {site_window}) - 1L AS gap",
        )
        .groupBy("news_site", "streak")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("max(day) AS day"),
            F.expr("max(gap) AS gap"),
        )
        .groupBy("news_site")
        .agg(
            F.expr("sum(days) AS active_days"),
            F.expr("max(day) AS last_day"),
            F.expr("max(days) AS longest_streak"),
            F.expr("coalesce(max(gap), 0) AS longest_gap"),
        ),
        latest=F.expr("string(max(last_day))"),
    )
    max_date = literal(cadence.totals["latest"], "date")
    return cadence.frame.selectExpr(
        "*", f"bigint(datediff({max_date}, last_day)) AS days_silent"
    )


def rank_by_influence(articles: DataFrame, companies: Gazetteer) -> DataFrame:
    """Rank sites by PageRank on the follower-to-leader graph.

    The first site to mention a company in a week is the leader. Every other site
    that mentions it that week adds 1 to the weight of its edge to the leader.
    """
    valid_articles = articles.filter("news_site IS NOT NULL AND published IS NOT NULL")
    coverage = store(
        companies.mentioned(valid_articles)
        .groupBy("entity", F.expr(f"{week_start('published')} AS week"), "news_site")
        .agg(F.expr("min(struct(published, id)) AS debut"))
    )
    leaders = coverage.frame.groupBy("entity", "week").agg(
        F.expr("min_by(news_site, debut) AS target")
    )
    edges = (
        lookup(coverage.frame, leaders, ["entity", "week"], size_bound=coverage.size)
        .filter("news_site != target")
        .groupBy(F.expr("news_site AS source"), "target")
        .agg(F.expr("count(*) AS weight"))
    )
    ranks = page_rank(valid_articles.selectExpr("news_site AS node").distinct(), edges)
    return ranks.selectExpr("node AS news_site", "score AS influence")
