"""DuckDB reference SQL for the queries in ``text``."""

from newsloom.plans.shared_sql import (
    IS_KEYWORD,
    KEYWORDS,
    classified,
    matches,
    mentions,
    places,
    tokens,
    words,
)

_ARTICLE_WORDS = f"(SELECT * FROM articles JOIN {words()} USING (summary))"

_LABELS = """(
    SELECT article_id AS id, editor_category FROM article_labels
    WHERE editor_category IS NOT NULL)"""

CLASSIFY_ARTICLES = f"SELECT id, category, score FROM {classified()}"

CATEGORY_SCORES = f"""
SELECT id, category, count(*) AS score,
    row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, place) AS score_rank,
    count(*) / sum(count(*)) OVER (PARTITION BY id) AS share,
    string_agg(DISTINCT lower(keyword), ', ' ORDER BY lower(keyword)) AS matched
FROM {_ARTICLE_WORDS} JOIN {places()} ON contains(word, lower(keyword))
GROUP BY id, category, place
"""

CLASSIFY_WITH_PHRASES = f"""
WITH parts AS (
    SELECT *, lower(unnest(split)) AS part, generate_subscripts(split, 1) AS step
    FROM (SELECT *, {tokens("keyword")} AS split FROM {places()})),
hits AS (
    SELECT summary, category, place, len(split) AS length
    FROM {words()} JOIN parts ON contains(word, part)
    GROUP BY summary, entry_no, category, place, split, pos - step HAVING count(*) = len(split)),
best AS (
    SELECT summary, first(category ORDER BY hits DESC, place) AS category, max(hits) AS score,
        first(category ORDER BY word_hits DESC, place) FILTER (word_hits > 0) AS word_category
    FROM (
        SELECT summary, category, place, count(*) AS hits, count(*) FILTER (length = 1) AS word_hits
        FROM hits GROUP BY ALL)
    GROUP BY summary)
SELECT id, coalesce(category, fallback) AS category, coalesce(score, 0) AS score,
    coalesce(word_category, fallback) AS word_category
FROM (
    SELECT *, CASE WHEN summary != ''
        THEN (SELECT arg_min(category, entry_no) FROM category_keywords) ELSE '' END AS fallback
    FROM articles)
LEFT JOIN best USING (summary)
"""

RECLASSIFY_WITH_DRAFT = f"""
SELECT used.category AS old_category, draft.category AS new_category, count(*) AS article_count,
    coalesce(sum(len(used.authors)), 0)::bigint AS history_rows,
    used.category != draft.category AS moved
FROM {classified()} used JOIN {classified(dictionary="draft_keywords")} draft USING (id)
GROUP BY used.category, draft.category
"""

DICTIONARY_HIT_AUDIT = rf"""
WITH hits AS (
    SELECT entry_no, id, word, count(*) OVER (PARTITION BY entry_no, word) AS word_hits
    FROM {_ARTICLE_WORDS} JOIN category_keywords ON contains(word, lower(keyword)))
SELECT entry_no, category, keyword, count(word) AS hit_count,
    count(*) FILTER (word = lower(keyword)) AS whole_hits, count(DISTINCT id) AS article_count,
    first(word ORDER BY word_hits DESC, word) AS top_token,
    NOT regexp_matches(keyword, '[^\p{{L}}\p{{N}}]') AS can_match
FROM category_keywords LEFT JOIN hits USING (entry_no) GROUP BY entry_no, category, keyword
"""

DICTIONARY_VS_EDITORS = f"""
WITH judged AS (SELECT * FROM {classified()} JOIN {_LABELS} USING (id))
SELECT name AS category, count(*) FILTER (category = name) AS predicted,
    count(*) FILTER (editor_category = name) AS labelled,
    count(*) FILTER (category = editor_category) AS agreed,
    agreed / nullif(predicted, 0) AS precision_rate, agreed / nullif(labelled, 0) AS recall_rate
FROM (SELECT *, unnest(list_distinct([category, editor_category])) AS name FROM judged)
GROUP BY name
"""

SUGGEST_CATEGORY_KEYWORDS = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY editor_category) AS size
               FROM {_LABELS} SEMI JOIN articles USING (id)),
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS reach FROM {KEYWORDS} JOIN sized USING (id)),
scored AS (
    SELECT editor_category AS category, keyword, count(*) AS article_count,
        count(*) / (size + reach - count(*)) AS score
    FROM pairs WHERE NOT EXISTS (
        SELECT 1 FROM category_keywords known WHERE contains(pairs.keyword, lower(known.keyword)))
    GROUP BY editor_category, keyword, size, reach HAVING count(*) >= 2)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY score DESC, keyword) AS keyword_rank,
    keyword, article_count, score
FROM scored QUALIFY keyword_rank <= 10
"""

EXTRACT_ENTITY_SPANS = f"""
WITH RECURSIVE longest AS (
    SELECT *, row_number() OVER (PARTITION BY summary ORDER BY pos) AS turn FROM (
        SELECT * FROM {matches()} QUALIFY row_number() OVER (
            PARTITION BY summary, pos ORDER BY length DESC, label, entity) = 1)),
walk AS (
    SELECT *, true AS taken, pos + length AS free FROM longest WHERE turn = 1
    UNION ALL
    SELECT m.*, m.pos >= free, CASE WHEN m.pos >= free THEN m.pos + m.length ELSE free END
    FROM walk JOIN longest m ON m.summary = walk.summary AND m.turn = walk.turn + 1)
SELECT id, pos AS token_start, length AS token_count, entity, label
FROM articles JOIN walk USING (summary) WHERE taken
"""

UNLISTED_NAME_CANDIDATES = rf"""
WITH runs AS (
    SELECT id, unnest(regexp_extract_all(summary,
        '\p{{Lu}}[\p{{L}}\p{{N}}]*( \p{{Lu}}[\p{{L}}\p{{N}}]*)+|[\p{{L}}\p{{N}}]+')) AS candidate
    FROM articles)
SELECT candidate, count(*) AS occurrences, count(DISTINCT id) AS article_count, min(id) AS first_id
FROM runs
WHERE contains(candidate, ' ')
    AND {tokens("candidate")} NOT IN (SELECT {tokens("entity")} FROM gazetteer)
GROUP BY candidate HAVING count(DISTINCT id) >= 2
"""

ENTITY_COOCCURRENCE = f"""
WITH named AS (
    SELECT id, entity, label, count(*) OVER (PARTITION BY entity, label) AS reach FROM {mentions()})
SELECT a.entity AS company, b.entity AS other_entity, b.label AS other_label,
    count(*) AS article_count,
    count(*) * (SELECT count(*) FROM articles) / (a.reach * b.reach) AS lift
FROM named a JOIN named b USING (id)
WHERE a.label = 'ORG' AND b.label IN ('PERSON', 'LOC') AND a.entity != b.entity
GROUP BY a.entity, b.entity, b.label, a.reach, b.reach HAVING count(*) >= 2
"""

CORPUS_VOCABULARY = f"""
SELECT word AS token, count(*) AS occurrences, count(DISTINCT id) AS article_count,
    count(DISTINCT news_site) AS site_count,
    CASE WHEN {IS_KEYWORD} THEN 'keyword' WHEN word IN (SELECT word FROM lexicon) THEN 'other'
        ELSE 'unlisted' END AS kind
FROM {_ARTICLE_WORDS} GROUP BY word
"""

TFIDF_KEYWORDS = f"""
WITH terms AS (SELECT id, word, count(*) AS tf FROM {_ARTICLE_WORDS} GROUP BY ALL),
scored AS (
    SELECT id, word AS token,
        tf * ln((SELECT count(DISTINCT id) FROM terms) / count(*) OVER (PARTITION BY word)) AS score
    FROM terms)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, token) AS keyword_rank,
    token, score
FROM scored QUALIFY keyword_rank <= 3
"""

APPLY_TEXT_MODEL = rf"""
SELECT id, count(token) AS token_count,
    coalesce(first(token ORDER BY length(token) DESC, pos), '') AS longest_token,
    coalesce(string_agg(DISTINCT token, ', ' ORDER BY token)
        FILTER (regexp_matches(token, '^\p{{Lu}}')), '') AS capitalized
FROM articles LEFT JOIN {words()} USING (summary) GROUP BY id
"""
