"""DuckDB reference SQL for the queries in ``warehouse``."""

from newsloom.plans import reports_sql
from newsloom.plans.shared_sql import (
    bylines,
    classified,
    enriched,
    first_records,
    texts,
    tokens,
    utc_timestamp,
)


def _named_fact(source: str) -> str:
    return f"""
    SELECT id_autor, id_site, id_category, author_name, news_site, category,
        count(*) AS cantidad_noticias_autor,
        count(*) OVER (PARTITION BY id_category) AS cantidad_noticias_categoria,
        count(*) OVER (PARTITION BY id_site) AS cantidad_noticias_site
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY author_name NULLS FIRST) AS id_autor,
            dense_rank() OVER (ORDER BY news_site NULLS FIRST) AS id_site,
            dense_rank() OVER (ORDER BY category NULLS FIRST) AS id_category
        FROM {bylines(classified(source))})
    WHERE author_name IS NOT NULL AND news_site IS NOT NULL
    GROUP BY id_autor, id_site, id_category, author_name, news_site, category"""


ENRICH_ARTICLES = f"""
SELECT id, summary, news_site, published_at, updated_at, title, type, author_name,
    entity_company, entity_people, entity_place, key_words, category
FROM {enriched()}
"""

WRITE_YEAR_HISTORY = f"""
SELECT year(published) AS year, count(*) AS row_count, count(DISTINCT id) AS article_count,
    min(published) AS first_published, max(published) AS last_published,
    count(*) FILTER (entity_company != 'None') AS company_rows,
    count(*) FILTER (entity_people != 'None') AS people_rows,
    count(*) FILTER (entity_place != 'None') AS place_rows,
    count(*) FILTER (key_words != 'None') AS keyword_rows,
    count(*) FILTER (category != '') AS categorized_rows
FROM {enriched()} GROUP BY 1
"""

HISTORY_YEAR_REPORT = f"""
WITH history AS (
    SELECT news_site, year({utc_timestamp("published_at")}) AS own_year, max(own_year) OVER () AS year
    FROM {bylines()})
SELECT news_site, year, count(*) FILTER (own_year = year) AS byline_count,
    count(*) FILTER (own_year < year) AS previous_count,
    (byline_count - previous_count) / nullif(previous_count, 0) AS growth
FROM history WHERE own_year >= year - 1 GROUP BY news_site, year
"""

BUILD_DIMENSIONS = f"""
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY member NULLS FIRST) AS member_key, member
FROM (
    SELECT DISTINCT unnest(['autor', 'site', 'category']) AS dimension,
        unnest([author_name, news_site, category]) AS member
    FROM {bylines(classified())})
"""

BUILD_STAR_SCHEMA = f"""
SELECT * EXCLUDE (author_name, news_site, category) FROM ({_named_fact("articles")})
"""

LOAD_RELATIONAL_WAREHOUSE = f"""
SELECT *, 2::bigint AS stored_copies FROM ({_named_fact("articles")})
"""

STAR_FACT_WEIGHTED = f"""
SELECT author_name, news_site, category, count(*) AS byline_count,
    count(DISTINCT id) AS article_count,
    sum(count(*)) OVER (PARTITION BY author_name)::bigint AS author_total,
    sum(count(*)) OVER (PARTITION BY news_site)::bigint AS site_total,
    sum(count(*)) OVER (PARTITION BY category)::bigint AS category_total
FROM {classified()} LEFT JOIN (SELECT id, author_name FROM {bylines()}) USING (id)
GROUP BY author_name, news_site, category
"""

ARTICLE_AUTHOR_BRIDGE = f"""
SELECT id, coalesce(author_position, 0) AS author_position, author_name, news_site,
    1 / count(*) OVER (PARTITION BY id) AS credit
FROM articles LEFT JOIN (SELECT id, author_position, author_name FROM {bylines()}) USING (id)
"""

RUN_WAREHOUSE_JOB = f"""
SELECT output_name, row_count, byline_total::bigint AS byline_total FROM (
    SELECT 'history' AS output_name, count(*) AS row_count, count(*) AS byline_total
        FROM {bylines()}
    UNION ALL SELECT dimension, count(member_key), NULL
        FROM (SELECT unnest(['autor', 'site', 'category']) AS dimension)
        LEFT JOIN ({BUILD_DIMENSIONS}) USING (dimension) GROUP BY dimension
    UNION ALL SELECT 'hechos', count(*), coalesce(sum(cantidad_noticias_autor), 0)
        FROM ({BUILD_STAR_SCHEMA})
    UNION ALL SELECT 'trend_month_number', count(*), coalesce(sum(count), 0)
        FROM ({reports_sql.TREND_MONTH_NUMBER})
    UNION ALL SELECT 'trend_by_month', count(*), coalesce(sum(tendencia_count), 0)
        FROM ({reports_sql.TREND_BY_MONTH})
    UNION ALL SELECT 'source_activity', count(*), coalesce(sum(count), 0)
        FROM ({reports_sql.SOURCE_ACTIVITY})
    UNION ALL SELECT 'top_sources', count(*), coalesce(sum(count_sources), 0)
        FROM ({reports_sql.TOP_SOURCES}))
"""

RUN_EXTRACT_TO_WAREHOUSE = f"""
WITH landed AS (
    SELECT id, {texts("record", "summary", "news_site", "published_at")},
        [{{name: json_extract_string(author, '$.name')}}
         FOR author IN json_extract(record, '$.authors[*]')] AS authors
    FROM {first_records()} WHERE endpoint = 'articles')
{_named_fact("landed")}
"""

LANDING_QUALITY_PROFILE = f"""
SELECT news_site, count(*) AS article_count,
    count(*) FILTER (title IS NULL OR title = '') AS no_title,
    count(*) FILTER (len({tokens("summary")}) = 0) AS no_text,
    count(*) FILTER (authors IS NULL OR len(authors) = 0) AS no_authors,
    count(*) FILTER (id IN (
        SELECT id FROM {bylines()} WHERE coalesce(author_name, '') = '')) AS nameless_author,
    count(*) FILTER (id IN (
        SELECT id FROM {bylines()} WHERE author_name != ''
        GROUP BY id, author_name HAVING count(*) > 1)) AS repeated_author,
    count(*) FILTER (published IS NULL) AS bad_published,
    count(*) FILTER (updated IS NULL) AS bad_updated,
    count(*) FILTER (updated < published) AS updated_too_early
FROM (SELECT *, {utc_timestamp("published_at")} AS published, {utc_timestamp("updated_at")} AS updated FROM articles)
GROUP BY news_site
"""

ROW_LOSS_RECONCILIATION = f"""
SELECT year({utc_timestamp("published_at")}) AS year, count(DISTINCT id) AS landed_articles,
    count(*) FILTER (author_position IS NULL) AS lost_no_authors,
    count(author_position) AS history_rows,
    count(author_position) FILTER (author_name IS NULL) AS lost_no_name,
    count(author_name) FILTER (news_site IS NULL) AS lost_no_site,
    count(author_name) FILTER (news_site IS NOT NULL) AS fact_bylines,
    count(DISTINCT id) FILTER (author_name IS NOT NULL AND news_site IS NOT NULL) AS fact_articles
FROM articles LEFT JOIN (SELECT id, author_position, author_name FROM {bylines()}) USING (id)
GROUP BY 1
"""
