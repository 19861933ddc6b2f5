"""Reports on topic trends over time.

Inputs need the timestamp column ``published``; see ``with_published_timestamp``.
Windows here run over one row per month, so the date range bounds their size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import literal, most_frequent, evaluate_once
from newsloom.functions.times import PUBLISHED, month_start, extract_year
from newsloom.operators.entities import Gazetteer
from newsloom.operators.keywords import KEYWORD_SET, Lexicon
from newsloom.operators.ordering import top_per_group
from newsloom.workspace import MaterializedTable, store

_MONTH = f"{month_start('published')} AS month"


def with_published_timestamp(articles: DataFrame) -> DataFrame:
    """Parse ``published_at`` into the UTC timestamp column ``published``, null if invalid."""
    return articles.selectExpr("*", f"{evaluate_once(PUBLISHED)} AS published")


def seasonal_trend(bylines: DataFrame, weight: str = "1") -> DataFrame:
    """Count bylines per month of year and category across all years, weighted by ``weight``."""
    month = F.expr("bigint(month(published)) AS month")
    counts = bylines.groupBy(month, "category").agg(F.expr(f"sum({weight}) AS count"))
    return counts.orderBy("month", F.desc("count"), "category")


def monthly_trend(bylines: DataFrame, weight: str = "1") -> DataFrame:
    """Count bylines per calendar month and category, weighted by ``weight``."""
    month = F.expr(f"cast({month_start('published')} AS timestamp_ntz) AS month")
    counts = bylines.groupBy(month, "category").agg(
        F.expr(f"sum({weight}) AS tendencia_count")
    )
    return counts.orderBy("month", F.desc("tendencia_count"), "category")


def top_monthly_categories(articles: DataFrame) -> DataFrame:
    """Return each month's top category and its share, excluding uncategorized articles."""
    return (
        _monthly_counts(articles.filter("category != ''"))
        .groupBy("month")
        .agg(
            F.expr(f"{most_frequent('category', 'article_count')} AS category"),
            F.expr("max(article_count) AS article_count"),
            F.expr("max(article_count) / sum(article_count) AS share"),
        )
    )


def category_series(articles: DataFrame) -> DataFrame:
    """Build a zero-filled monthly time series per category.

    Includes month-on-month and year-on-year changes and a three-month moving average.
    """
    counts = _materialize_monthly_counts(articles)
    first_month, last_month = (
        literal(counts.totals[key], "date") for key in ("first", "last")
    )
    month_spine = (
        counts.frame.select("category")
        .distinct()
        .selectExpr(
            f"explode(sequence({first_month}, {last_month}, INTERVAL 1 MONTH)) AS month",
            "category",
            "0L AS article_count",
        )
    )
    category_window = "PARTITION BY category ORDER BY month"
    return (
        counts.frame.unionByName(month_spine)
        .groupBy("category", "month")
        .agg(F.expr("sum(article_count) AS article_count"))
        .selectExpr(
            "*",
            f"article_count - lag(article_count, 1) OVER ({category_window}) AS month_change",
            f"article_count - lag(article_count, 12) OVER ({category_window}) AS year_change",
            f"avg(article_count) OVER ({category_window} ROWS 2 PRECEDING) AS moving_average",
        )
    )


def forecast_volume(
    articles: DataFrame, months: int = 36, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months per category by linear regression on the last ``months``.

    The month index is centred on the middle of the period, so the least-squares
    fit needs only two integer sums, to which empty months contribute nothing.
    """
    counts = _materialize_monthly_counts(articles)
    last_month = literal(counts.totals["last"], "date")
    weighted_sum = f"sum(({months - 1} - 2 * age) * article_count)"
    return (
        counts.frame.selectExpr("*", f"int(months_between({last_month}, month)) AS age")
        .filter(f"age < {months}")
        .groupBy("category")
        .agg(
            F.expr(f"sum(article_count) / {months} AS level"),
            F.expr(f"6 * {weighted_sum} / {months**3 - months} AS slope"),
        )
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS step")
        .selectExpr("*", f"level + slope * ({months - 1} / 2 + step) AS line")
        .selectExpr(
            "category",
            f"add_months({last_month}, step) AS month",
            "slope",
            "if(line > 1e-9, line, 0) AS forecast",
        )
    )


def cube_totals(bylines: DataFrame) -> DataFrame:
    """Count bylines, articles and authors for every grouping set of year, site and category.

    Each article falls in one cell, so counting first-author bylines counts distinct
    articles. The cube's eightfold expansion applies only to the per-author aggregates.
    """
    author_counts = bylines.groupBy(
        F.expr(f"{extract_year('published')} AS year"),
        "news_site",
        "category",
        "author_name",
    ).agg(
        F.expr("count(*) AS bylines"),
        F.expr("count_if(author_position = 1) AS articles"),
    )
    return (
        author_counts.cube("year", "news_site", "category")
        .agg(
            F.expr("bigint(grouping_id()) AS rollup_level"),
            F.expr("sum(bylines) AS byline_count"),
            F.expr("sum(articles) AS article_count"),
            F.expr("count(DISTINCT author_name) AS author_count"),
        )
        .selectExpr("rollup_level", "* EXCEPT (rollup_level)")
    )


def top_entities(articles: DataFrame, gazetteer: Gazetteer, k: int = 10) -> DataFrame:
    """Return the top ``k`` entities per month and label, ranked by article count."""
    counts = (
        gazetteer.mentioned(
            articles.filter("published IS NOT NULL").selectExpr("*", _MONTH)
        )
        .groupBy("month", "label", "entity")
        .agg(
            F.expr("count(*) AS article_count"),
            F.expr("count(DISTINCT news_site) AS site_count"),
        )
    )
    top = top_per_group(
        counts, ["month", "label"], "article_count DESC, entity", k, "entity_rank"
    )
    return top.select(
        "month", "label", "entity_rank", "entity", "article_count", "site_count"
    )


def top_rising_keywords(
    articles: DataFrame, lexicon: Lexicon, k: int = 10
) -> DataFrame:
    """Return the top ``k`` keywords per month, ranked by month-on-month article count growth."""
    window = "OVER (PARTITION BY keyword ORDER BY month)"
    rising_keywords = (
        lexicon.with_keywords(
            articles.filter("published IS NOT NULL").selectExpr("*", _MONTH)
        )
        .selectExpr("month", f"explode({KEYWORD_SET}) AS keyword")
        .groupBy("month", "keyword")
        .agg(F.expr("count(*) AS article_count"))
        .selectExpr(
            "*",
            f"""if(lag(month) {window} = add_months(month, -1), lag(article_count) {window}, 0)
                AS previous_count""",
        )
        .filter("article_count > previous_count")
        .selectExpr("*", "(article_count + 1) / (previous_count + 1) AS growth")
    )
    order_by = "growth DESC, article_count DESC, keyword"
    return top_per_group(
        rising_keywords, ["month"], order_by, k, "keyword_rank"
    ).select(
        "month", "keyword_rank", "keyword", "article_count", "previous_count", "growth"
    )


def _monthly_counts(articles: DataFrame) -> DataFrame:
    dated = articles.filter("published IS NOT NULL")
    return dated.groupBy(F.expr(_MONTH), "category").agg(
        F.expr("count(*) AS article_count")
    )


def _materialize_monthly_counts(articles: DataFrame) -> MaterializedTable:
    return store(
        _monthly_counts(articles),
        first=F.expr("string(min(month))"),
        last=F.expr("string(max(month))"),
    )
