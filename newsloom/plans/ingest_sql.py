"""DuckDB SQL equivalents of the queries in ``ingest``."""

from newsloom.plans.shared_sql import (
    PAGES,
    elements,
    first_records,
    integer_id,
    json_object,
    list_length,
    texts,
    utc_timestamp,
)

_LINES = f"(SELECT *, {json_object('line')} AS record FROM landing_lines)"

_USABLE_PAGES = f"""(
    SELECT * FROM (
        SELECT *, count(*) OVER so_far AS attempts,
            count(*) FILTER (status IS DISTINCT FROM 429) OVER so_far AS tries
        FROM {PAGES}
        WINDOW so_far AS (PARTITION BY endpoint, page_offset, page_limit ORDER BY page_no))
    WHERE results IS NOT NULL AND tries <= 3
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, page_offset, page_limit ORDER BY page_no) = 1)"""

PAGED_SOURCE_READ = f"""
SELECT endpoint, page_no, page_offset + place AS listing_position, attempts, id,
    {texts("record", "title")}
FROM {elements(_USABLE_PAGES)}
"""

PAGE_SLICE = f"""
SELECT endpoint,
    row_number() OVER (PARTITION BY endpoint ORDER BY page_no, place) - 1 AS listing_position,
    id, {texts("record", "title", "published_at")}
FROM {first_records()} QUALIFY listing_position BETWEEN 1 AND 10
"""

PAGE_GAP_AUDIT = f"""
WITH missing AS (
    SELECT endpoint, unnest(range(max(page_offset + page_limit))) AS position
    FROM api_pages GROUP BY endpoint
    EXCEPT
    SELECT endpoint, page_offset + place FROM {elements()})
SELECT endpoint, min(position) AS gap_start, count(*) AS missing_count
FROM (SELECT *, position - row_number() OVER (PARTITION BY endpoint ORDER BY position) AS run
      FROM missing)
GROUP BY endpoint, run
"""

REFETCH_WINDOWS = f"""
SELECT endpoint, gap_start + step AS page_offset, least(100, missing_count - step) AS page_limit
FROM (SELECT *, unnest(range(0, missing_count, 100)) AS step FROM ({PAGE_GAP_AUDIT}))
"""

DUPLICATE_RECORD_AUDIT = f"""
WITH copies AS (
    SELECT endpoint, id, page_no, place, {texts("record", "title", "summary", "updated_at")},
        coalesce({utc_timestamp("updated_at")}, '-infinity') AS updated
    FROM {elements()} WHERE id IS NOT NULL)
SELECT endpoint, id, count(*) AS copies, count(DISTINCT (title, summary, updated_at)) AS versions,
    min(page_no) AS kept_page_no,
    max(updated) > first(updated ORDER BY page_no, place) AS newer_dropped
FROM copies GROUP BY endpoint, id HAVING count(*) > 1
"""

LAND_ARTICLES = f"""
SELECT id, {texts("record", "title", "summary", "news_site", "published_at", "updated_at")}, type,
    {list_length("record", "authors")} AS author_count
FROM {first_records()} WHERE endpoint = 'articles'
"""

LAND_ALL_COLLECTIONS = f"""
SELECT type, id, {texts("record", "title", "news_site", "published_at", "url")},
    CASE WHEN json_type(record, '$.featured') = 'BOOLEAN'
        THEN json_extract_string(record, '$.featured') = 'true' END AS featured,
    {list_length("record", "authors")} AS author_count,
    {list_length("record", "launches")} AS launch_count
FROM {first_records("type")}
"""

CRAWL_LANDING_SCHEMA = f"""
WITH RECURSIVE nodes AS (
    SELECT line_no, entry.key AS field_path, []::varchar[] AS ancestors, entry.value AS value
    FROM (SELECT line_no, unnest(map_entries(record::map(varchar, json))) AS entry FROM {_LINES})
    UNION ALL
    SELECT line_no, field_path || child.step, list_append(ancestors, field_path), child.value
    FROM (
        SELECT *, unnest(CASE json_type(value)
            WHEN 'OBJECT' THEN [{{step: '.' || e.key, value: e.value}}
                                FOR e IN map_entries(try_cast(value AS map(varchar, json)))]
            WHEN 'ARRAY' THEN [{{step: '[]', value: e}} FOR e IN json_extract(value, '$[*]')]
            END) AS child
        FROM nodes)),
kinds AS (
    SELECT *, nullif(replace(replace(lower(json_type(value)), 'ubigint', 'bigint'),
                             'object', 'struct'), 'null') AS kind
    FROM nodes),
paths AS (
    SELECT field_path, min(ancestors) AS ancestors,
        count(DISTINCT line_no) FILTER (kind IS NOT NULL) AS lines_filled,
        CASE WHEN min(kind) = max(kind) THEN replace(min(kind), 'varchar', 'string')
             WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
             ELSE 'string' END AS data_type
    FROM kinds GROUP BY field_path)
SELECT field_path, data_type, lines_filled FROM paths p
WHERE NOT EXISTS (
    SELECT 1 FROM paths above
    WHERE above.data_type = 'string' AND list_contains(p.ancestors, above.field_path))
"""

READ_LANDING_TABLE = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN record IS NULL THEN 'malformed'
        WHEN {integer_id("record")} IS NULL THEN 'bad_id'
        WHEN json_type(record, '$.authors') NOT IN ('NULL', 'ARRAY') THEN 'bad_authors'
        ELSE 'ok' END AS status
    FROM {_LINES} WHERE trim(line, ' ') != '')
SELECT load_no::bigint AS load_no, status, {integer_id("good")} AS id,
    {texts("good", "title", "summary", "news_site", "published_at", "updated_at", "type")},
    {list_length("good", "authors")} AS author_count
FROM (SELECT *, CASE WHEN status = 'ok' THEN record END AS good FROM judged)
"""

SCHEMA_DRIFT_REPORT = f"""
WITH objects AS (
    SELECT *, dense_rank() OVER (ORDER BY load_no) AS turn FROM {_LINES} WHERE record IS NOT NULL),
kinds AS (
    SELECT turn, entry.key AS field_name, CASE
        WHEN json_type(entry.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(entry.value) = 'VARCHAR' THEN 'string'
        ELSE nullif(lower(json_type(entry.value)), 'null') END AS kind
    FROM (SELECT turn, unnest(map_entries(record::map(varchar, json))) AS entry FROM objects)),
fields AS (
    SELECT turn, field_name, coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds
    FROM kinds GROUP BY ALL)
SELECT load_no::bigint AS load_no, field_name,
    CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed'
        ELSE 'retyped' END AS change_kind, old_kinds, new_kinds
FROM (SELECT turn + 1 AS turn, field_name, kinds AS old_kinds FROM fields)
FULL JOIN (SELECT turn, field_name, kinds AS new_kinds FROM fields) USING (turn, field_name)
JOIN (SELECT DISTINCT turn, load_no FROM objects) USING (turn)
WHERE old_kinds IS DISTINCT FROM new_kinds
"""

BOOKMARK_NEW_FILES = f"""
WITH arrived AS (
    SELECT dense_rank() OVER (ORDER BY load_no) AS run, {integer_id("record")} AS id FROM {_LINES})
SELECT run_no,
    (SELECT count(id) FROM arrived WHERE run = run_no) AS new_rows,
    (SELECT count(DISTINCT id) FROM arrived WHERE run <= run_no)
        - (SELECT count(DISTINCT id) FROM arrived WHERE run < run_no) AS new_ids,
    (SELECT count(id) FROM arrived WHERE run <= run_no) AS stored_rows
FROM (SELECT unnest(range(1, coalesce(max(run), 0) + 2)) AS run_no FROM arrived)
"""
