"""DuckDB SQL equivalents of the queries in ``reports``."""

from newsloom.plans.shared_sql import (
    KEYWORDS,
    bylines,
    classified,
    mentions,
    utc_timestamp,
)

_MONTH = "date_trunc('month', published)::date"

_MONTHLY_COUNTS = f"""(
    SELECT {_MONTH} AS month, category, count(*) AS articles FROM {classified()}
    WHERE published IS NOT NULL GROUP BY ALL)"""

_CREDITS = f"(SELECT DISTINCT id, author_name FROM {bylines()} WHERE author_name != '')"

TREND_MONTH_NUMBER = f"""
SELECT month(published) AS month, category, count(*) AS count
FROM {bylines(classified())} GROUP BY ALL
"""

TREND_BY_MONTH = f"""
SELECT {_MONTH}::timestamp AS month, category, count(*) AS tendencia_count
FROM {bylines(classified())} GROUP BY ALL
"""

TOP_CATEGORY_PER_MONTH = f"""
SELECT month, category, articles AS article_count,
    articles / sum(articles) OVER (PARTITION BY month) AS share
FROM {_MONTHLY_COUNTS} WHERE category != ''
QUALIFY row_number() OVER (PARTITION BY month ORDER BY articles DESC, category) = 1
"""

CATEGORY_TREND_CHANGE = f"""
WITH counts AS {_MONTHLY_COUNTS},
grid AS (
    SELECT category, unnest((
        SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM counts
    ))::date AS month
    FROM (SELECT DISTINCT category FROM counts))
SELECT category, month, coalesce(articles, 0) AS article_count,
    article_count - lag(article_count, 1) OVER series AS month_change,
    article_count - lag(article_count, 12) OVER series AS year_change,
    avg(article_count) OVER (series ROWS 2 PRECEDING) AS moving_average
FROM grid LEFT JOIN counts USING (category, month)
WINDOW series AS (PARTITION BY category ORDER BY month)
"""

FORECAST_CATEGORY_VOLUME = f"""
WITH counts AS (
    SELECT *, max(month) OVER () AS last_month, 36 - date_diff('month', month, last_month) AS x
    FROM {_MONTHLY_COUNTS}),
lines AS (
    SELECT category, last_month, regr_slope(coalesce(articles, 0), x) AS fitted,
        regr_intercept(coalesce(articles, 0), x) AS intercept
    FROM (SELECT DISTINCT category, last_month, unnest(range(1, 37)) AS x
          FROM counts WHERE counts.x >= 1)
    LEFT JOIN counts USING (category, last_month, x) GROUP BY ALL)
SELECT category, (last_month + to_months(step::int))::date AS month,
    CASE WHEN abs(fitted) > 1e-9 THEN fitted ELSE 0 END AS slope,
    CASE WHEN intercept + fitted * (36 + step) > 1e-9
        THEN intercept + fitted * (36 + step) ELSE 0 END AS forecast
FROM (SELECT *, unnest([1, 2, 3]) AS step FROM lines)
"""

NEWS_CUBE = f"""
SELECT grouping(year, news_site, category) AS rollup_level, year, news_site, category,
    count(*) AS byline_count, count(DISTINCT id) AS article_count,
    count(DISTINCT author_name) AS author_count
FROM (SELECT *, year(published) AS year FROM {bylines(classified())})
GROUP BY CUBE (year, news_site, category) HAVING count(*) > 0
"""

TOP_ENTITIES_BY_MONTH = f"""
SELECT month, label,
    row_number() OVER (PARTITION BY month, label ORDER BY count(*) DESC, entity) AS entity_rank,
    entity, count(*) AS article_count, count(DISTINCT news_site) AS site_count
FROM (SELECT *, {_MONTH} AS month FROM {mentions()})
WHERE month IS NOT NULL AND label IN ('ORG', 'PERSON', 'LOC')
GROUP BY month, label, entity QUALIFY entity_rank <= 10
"""

RISING_KEYWORDS = f"""
WITH counts AS (
    SELECT {_MONTH} AS month, keyword, count(*) AS article_count
    FROM (SELECT *, {utc_timestamp("published_at")} AS published FROM {KEYWORDS})
    WHERE published IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT own.*, coalesce(previous.article_count, 0) AS previous_count,
        (own.article_count + 1) / (previous_count + 1) AS growth
    FROM counts own LEFT JOIN counts previous
        ON previous.keyword = own.keyword AND previous.month = own.month - INTERVAL 1 MONTH)
SELECT month, row_number() OVER (
        PARTITION BY month ORDER BY growth DESC, article_count DESC, keyword) AS keyword_rank,
    keyword, article_count, previous_count, growth
FROM compared WHERE article_count > previous_count QUALIFY keyword_rank <= 10
"""

SOURCE_ACTIVITY = (
    f"SELECT news_site, count(*) AS count FROM {bylines()} GROUP BY news_site"
)

TOP_SOURCES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, news_site) AS site_rank, news_site,
    count(*) AS count_sources
FROM {bylines()} WHERE news_site IS NOT NULL GROUP BY news_site QUALIFY site_rank <= 20
"""

SITE_TOPIC_MIX = f"""
SELECT news_site, category, count(*) AS article_count,
    count(*) / sum(count(*)) OVER (PARTITION BY news_site) AS site_share,
    site_share / (sum(count(*)) OVER (PARTITION BY category) / sum(count(*)) OVER ()) AS lift
FROM {classified()} WHERE category != '' AND news_site IS NOT NULL GROUP BY news_site, category
"""

SITE_PUBLISHING_GAPS = f"""
WITH days AS (
    SELECT DISTINCT news_site, ({utc_timestamp("published_at")})::date AS day FROM articles
    WHERE news_site IS NOT NULL AND day IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY news_site ORDER BY day) - 1 AS gap FROM days),
streaks AS (
    SELECT *, day + 1 - max(day) FILTER (gap IS DISTINCT FROM 0)
        OVER (PARTITION BY news_site ORDER BY day) AS streak
    FROM gaps)
SELECT news_site, count(*) AS active_days, max(day) AS last_day, max(streak) AS longest_streak,
    coalesce(max(gap), 0) AS longest_gap, (SELECT max(day) FROM days) - max(day) AS days_silent
FROM streaks GROUP BY news_site
"""

AUTHOR_PROFILES = f"""
SELECT author_name, count(*) AS article_count, count(DISTINCT news_site) AS site_count,
    min(published) AS first_published, max(published) AS last_published,
    first(category ORDER BY in_category DESC, category) FILTER (category != '') AS main_category
FROM (
    SELECT *, count(*) OVER (PARTITION BY author_name, category) AS in_category
    FROM {classified()} JOIN {_CREDITS} USING (id))
GROUP BY author_name
"""

AUTHOR_NAME_VARIANTS = rf"""
WITH spellings AS (
    SELECT author_name, trim(regexp_replace(
            lower(nfc_normalize(author_name)), '[\p{{Z}}\t-\r\x{{85}}]+', ' ', 'g'), ' '
        ) AS normal_name, count(*) AS article_count
    FROM {_CREDITS} GROUP BY author_name)
SELECT *, first(author_name) OVER (
    PARTITION BY normal_name ORDER BY article_count DESC, author_name) AS preferred_name
FROM spellings WHERE normal_name != '' QUALIFY count(*) OVER (PARTITION BY normal_name) > 1
"""

COAUTHOR_PAIRS = f"""
WITH credits AS (SELECT *, count(*) OVER (PARTITION BY author_name) AS written FROM {_CREDITS})
SELECT a.author_name AS author_a, b.author_name AS author_b, count(*) AS shared_articles,
    count(*) / (a.written + b.written - count(*)) AS jaccard
FROM credits a JOIN credits b ON a.id = b.id AND a.author_name < b.author_name
GROUP BY a.author_name, b.author_name, a.written, b.written
"""
