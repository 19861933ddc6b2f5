"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from newsloom.plans.shared_sql import (
    classified,
    latest_records,
    enriched,
    fact_counts,
    first_records,
    mentions,
    texts,
    utc_timestamp,
)

STREAM_LAND_PAGES = f"""
SELECT id, page_no, {texts("record", "title", "news_site", "published_at", "updated_at")}, type
FROM {first_records()} WHERE endpoint = 'articles'
"""

STREAM_ENRICH_HISTORY = f"""
SELECT delivery_no, author_position, id, author_name, year(published) AS year,
    entity_company, entity_people, entity_place, key_words, category
FROM {enriched("(SELECT DISTINCT * FROM article_feed)")}
"""

STREAM_TOPIC_TRENDS = f"""
SELECT published::date AS published_day, category, count(DISTINCT id) AS article_count
FROM {classified("article_feed")} WHERE published IS NOT NULL GROUP BY ALL
"""

STREAM_SOURCE_ACTIVITY = f"""
SELECT window_start, news_site, count(DISTINCT id) AS article_count,
    count(DISTINCT delivery_no) AS delivery_count
FROM (
    SELECT *, ({utc_timestamp("published_at")})::date - unnest(range(7))::int AS window_start
    FROM article_feed)
WHERE window_start IS NOT NULL AND news_site IS NOT NULL GROUP BY ALL
"""

STREAM_FACT_UPSERT = f"SELECT * FROM {fact_counts(latest_records('article_feed'))}"

STREAM_ENTITY_BURSTS = f"""
WITH events AS (
    SELECT DISTINCT entity, id, published FROM {mentions("article_feed")}
    WHERE label = 'ORG' AND published IS NOT NULL),
pauses AS (
    SELECT *, published > INTERVAL 48 HOUR
        + lag(published) OVER (PARTITION BY entity ORDER BY published) AS paused
    FROM events)
SELECT entity, min(published) AS burst_start, max(published) AS burst_end,
    count(DISTINCT id) AS article_count
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY entity ORDER BY published) AS burst
      FROM pauses)
GROUP BY entity, burst
"""
