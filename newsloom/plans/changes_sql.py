"""DuckDB SQL equivalents of the queries in ``changes``."""

from newsloom.plans.shared_sql import (
    bylines,
    classified,
    latest_records,
    fact_counts,
    utc_timestamp,
)

_ALL_ROWS = "(SELECT * FROM articles UNION ALL BY NAME SELECT * FROM article_feed)"

_FIRST_DELIVERIES = """(
    SELECT * FROM article_feed
    QUALIFY row_number() OVER (PARTITION BY load_no, id ORDER BY delivery_no) = 1)"""

_VERSIONS = f"""(
    WITH states AS (
        SELECT *, {utc_timestamp("updated_at")} AS valid_from, (title, summary, news_site, authors) AS content
        FROM {_ALL_ROWS} WHERE valid_from IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, valid_from ORDER BY delivery_no DESC NULLS LAST) = 1),
    starts AS (
        SELECT * FROM states
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY valid_from))
    SELECT *, row_number() OVER life AS version_no, lead(valid_from) OVER life AS valid_to
    FROM starts WINDOW life AS (PARTITION BY id ORDER BY valid_from))"""

UPSERT_LATEST_ARTICLES = f"""
SELECT id, title, summary, news_site, published_at, updated_at, len(authors) AS author_count,
    delivery_no
FROM {latest_records(_ALL_ROWS)}
"""

ASSIGN_AUTHOR_KEYS = f"""
SELECT id_autor, author_name, false AS is_new FROM author_keys
UNION ALL
SELECT (SELECT coalesce(max(id_autor), 0) FROM author_keys)
    + row_number() OVER (ORDER BY author_name NULLS FIRST), author_name, true
FROM (SELECT author_name FROM {bylines()} EXCEPT SELECT author_name FROM author_keys)
"""

EXTEND_STAR_SCHEMA = f"""
WITH loaded AS (
    SELECT *, delivery_no IS NOT NULL AS is_later FROM {_ALL_ROWS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_no NULLS FIRST) = 1),
debuts AS (
    SELECT *, min(is_later) OVER (PARTITION BY author_name) AS new_author,
        min(is_later) OVER (PARTITION BY news_site) AS new_site,
        min(is_later) OVER (PARTITION BY category) AS new_category
    FROM {bylines(classified("loaded"))})
SELECT id_autor, id_site, id_category, author_name, news_site, category,
    count(*) AS byline_count, count(DISTINCT is_later) AS loads
FROM (
    SELECT *, dense_rank() OVER (ORDER BY new_author, author_name NULLS FIRST) AS id_autor,
        dense_rank() OVER (ORDER BY new_site, news_site NULLS FIRST) AS id_site,
        dense_rank() OVER (ORDER BY new_category, category NULLS FIRST) AS id_category
    FROM debuts)
WHERE author_name IS NOT NULL AND news_site IS NOT NULL GROUP BY ALL
"""

MERGE_FACT_CHANGES = f"""
SELECT author_name, news_site, category, coalesce(earlier.byline_count, 0) AS old_count,
    coalesce(later.byline_count, 0) AS new_count,
    CASE WHEN old_count = 0 THEN 'insert' WHEN new_count = 0 THEN 'delete'
        ELSE 'update' END AS merge_action
FROM {fact_counts("articles")} earlier
FULL JOIN {fact_counts(latest_records(_ALL_ROWS))} later USING (author_name, news_site, category)
WHERE old_count != new_count
"""

REFRESH_HISTORY_YEARS = f"""
WITH latest AS {latest_records(_ALL_ROWS)}
SELECT year({utc_timestamp("published_at")}) AS year, count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    count(DISTINCT id) FILTER (is_after) AS articles_after,
    bool_or(id IN (SELECT id FROM latest WHERE delivery_no IS NOT NULL)) AS rewritten
FROM (
    SELECT id, published_at, false AS is_after FROM {bylines()}
    UNION ALL SELECT id, published_at, true FROM {bylines("latest")})
GROUP BY 1
"""

ARTICLE_VERSION_HISTORY = f"""
SELECT id, version_no, valid_from, valid_to, title, news_site FROM {_VERSIONS}
"""

SOURCE_ACTIVITY_AS_OF = f"""
SELECT news_site, count(*) AS count FROM {bylines(_VERSIONS)}
WHERE valid_from <= (SELECT min(fetched_at) FROM article_feed)
    AND coalesce(valid_to, 'infinity') > (SELECT min(fetched_at) FROM article_feed)
GROUP BY news_site
"""

LOAD_CHANGE_REPORT = f"""
WITH seen AS (
    SELECT *, coalesce({utc_timestamp("updated_at")}, '-infinity') AS updated
    FROM (SELECT * FROM articles UNION ALL BY NAME SELECT * FROM {_FIRST_DELIVERIES})),
compared AS (
    SELECT *, (
        SELECT max(updated) FROM seen other
        WHERE other.id = kept.id AND (other.load_no IS NULL OR other.load_no < kept.load_no)
    ) AS known
    FROM seen kept WHERE load_no IS NOT NULL)
SELECT load_no::bigint AS load_no, delivered_rows, count(*) AS unique_ids,
    count(*) FILTER (known IS NULL) AS new_ids, count(*) FILTER (updated > known) AS revised,
    count(*) FILTER (updated < known) AS stale, count(*) FILTER (updated = known) AS same_time,
    count(*) FILTER (
        known IS NULL AND {utc_timestamp("published_at")} + INTERVAL 30 DAY < fetched_at) AS late_new
FROM compared
JOIN (SELECT load_no, count(*) AS delivered_rows FROM article_feed GROUP BY load_no) USING (load_no)
GROUP BY ALL
"""

RESUME_STOPPED_LOADS = f"""
SELECT * REPLACE (load_no::bigint AS load_no) FROM {fact_counts(_FIRST_DELIVERIES, "load_no")}
"""
