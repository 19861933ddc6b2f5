"""Shared DuckDB SQL fragments that serve as simple reference implementations of each rule."""


def tokens(expr: str) -> str:
    """Tokenize a string expression into an array of alphanumeric tokens."""
    return rf"regexp_extract_all(coalesce({expr}, ''), '[\p{{L}}\p{{N}}]+')"


def utc_timestamp(expr: str) -> str:
    """Parse an ISO-8601 string as a UTC timestamp, or null if invalid."""
    basic_regex = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"
    expr = rf"regexp_replace(replace({expr}, ',', '.'), '{basic_regex}', '\1-\2-\3T\4:\5:\6')"
    naive_regex = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d|{naive_regex}')
            THEN try_cast({expr} AS timestamp)
        WHEN regexp_full_match({expr}, '{naive_regex}(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(try_cast({expr} AS timestamptz))) END"""


def json_object(expr: str) -> str:
    """Parse a string as JSON, or null unless it is a single well-formed object."""
    parsed = f"try_cast({expr} AS json)"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END"


def integer_id(record: str) -> str:
    """Extract a record's id, or null if it is not a JSON integer."""
    return f"""CASE WHEN json_type({record}, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({record}, '$.id') AS bigint) END"""


def list_length(record: str, field: str) -> str:
    """Return the length of a JSON array field, or null if it is missing or not an array."""
    return f"""CASE WHEN json_type({record}, '$.{field}') = 'ARRAY'
        THEN json_array_length({record}, '$.{field}')::bigint END"""


def texts(record: str, *fields: str) -> str:
    """Extract the given JSON fields as string columns."""
    return ", ".join(
        f"json_extract_string({record}, '$.{field}') AS {field}" for field in fields
    )


def words(source: str = "articles") -> str:
    """Explode each distinct ``summary`` into rows of ``token``, ``pos`` and lowercase ``word``."""
    return f"""(
        SELECT *, lower(token) AS word FROM (
            SELECT summary, unnest(split) AS token, generate_subscripts(split, 1) AS pos
            FROM (SELECT DISTINCT summary, {tokens("summary")} AS split FROM {source})))"""


def places(dictionary: str = "category_keywords") -> str:
    """Add ``place``, each category's lowest ``entry_no``, to the dictionary as a tie-breaker."""
    return f"(SELECT *, min(entry_no) OVER (PARTITION BY category) AS place FROM {dictionary})"


def classified(source: str = "articles", dictionary: str = "category_keywords") -> str:
    """Add ``category``, ``score`` and the ``published`` timestamp to ``source``."""
    return f"""(
        SELECT a.*, {utc_timestamp("a.published_at")} AS published, coalesce(best.score, 0) AS score,
            CASE WHEN coalesce(a.summary, '') = '' THEN '' ELSE coalesce(
                best.category, (SELECT arg_min(category, entry_no) FROM {dictionary}))
            END AS category
        FROM {source} a LEFT JOIN (
            SELECT summary, category, count(*) AS score
            FROM {words(source)} JOIN {places(dictionary)} ON contains(word, lower(keyword))
            GROUP BY summary, category, place
            QUALIFY row_number() OVER (PARTITION BY summary ORDER BY count(*) DESC, place) = 1
        ) best ON a.summary = best.summary)"""


def bylines(source: str = "articles") -> str:
    """Explode ``authors`` into one row per byline."""
    return f"""(
        SELECT *, unnest(authors).name AS author_name,
            generate_subscripts(authors, 1) AS author_position FROM {source})"""


def matches(source: str = "articles") -> str:
    """Find every token span that matches a gazetteer entity in each distinct ``summary``."""
    return f"""(
        SELECT summary, pos, len(parts) AS length, entity, label
        FROM {words(source)}
        JOIN (SELECT DISTINCT *, {tokens("entity")} AS parts FROM gazetteer) ON token = parts[1]
        WHERE {tokens("summary")}[pos : pos + len(parts) - 1] = parts)"""


def mentions(source: str = "articles") -> str:
    """Join each row of ``source`` to the distinct ``entity`` and ``label`` pairs it mentions."""
    return f"""(
        SELECT *, {utc_timestamp("published_at")} AS published FROM {source}
        JOIN (SELECT DISTINCT summary, entity, label FROM {matches(source)}) USING (summary))"""


IS_KEYWORD = "word IN (SELECT word FROM lexicon WHERE pos IN ('NOUN', 'ADJ'))"

# One row per article and distinct lowercase keyword.
KEYWORDS = f"""(
    SELECT * FROM articles
    JOIN (SELECT DISTINCT summary, word AS keyword FROM {words()} WHERE {IS_KEYWORD})
        USING (summary))"""


def enriched(source: str = "articles") -> str:
    """Enrich the bylines of ``source`` with entity lists, keywords and category."""

    def concat_distinct(column: str, condition: str = "true") -> str:
        return f"string_agg(DISTINCT {column}, ', ' ORDER BY {column}) FILTER ({condition})"

    return f"""(
        SELECT b.*, coalesce(companies, 'None') AS entity_company,
            coalesce(people, 'None') AS entity_people, coalesce(places, 'None') AS entity_place,
            coalesce(found, 'None') AS key_words
        FROM {bylines(classified(source))} b
        LEFT JOIN (
            SELECT summary, {concat_distinct("entity", "label = 'ORG'")} AS companies,
                {concat_distinct("entity", "label = 'PERSON'")} AS people,
                {concat_distinct("entity", "label = 'LOC'")} AS places
            FROM {matches(source)} GROUP BY summary) USING (summary)
        LEFT JOIN (
            SELECT summary, {concat_distinct("token")} AS found FROM {words(source)}
            WHERE {IS_KEYWORD} GROUP BY summary) USING (summary))"""


def fact_counts(source: str, *keys: str) -> str:
    """Count bylines by non-null author, non-null site, category and any additional ``keys``."""
    return f"""(
        SELECT {", ".join([*keys, "author_name"])}, news_site, category, count(*) AS byline_count
        FROM {bylines(classified(source))}
        WHERE author_name IS NOT NULL AND news_site IS NOT NULL GROUP BY ALL)"""


def latest_records(source: str) -> str:
    """Select the latest record for each id."""
    return f"""(
        SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY id
            ORDER BY {utc_timestamp("updated_at")} DESC NULLS LAST, delivery_no DESC NULLS LAST) = 1)"""


# API pages with their parsed results array, which is null for failed or malformed responses.
PAGES = f"""(
    SELECT * EXCLUDE (body, parsed),
        CASE WHEN status = 200 AND json_type(parsed, '$.results') = 'ARRAY'
            THEN json_extract(parsed, '$.results[*]') END AS results
    FROM (SELECT *, {json_object("body")} AS parsed FROM api_pages))"""


def elements(pages: str = PAGES) -> str:
    """Explode page results into ``record``, zero-based ``place`` and nullable integer ``id``."""
    return f"""(
        SELECT *, {integer_id("record")} AS id FROM (
            SELECT * EXCLUDE (results), unnest(results) AS record,
                generate_subscripts(results, 1) - 1 AS place FROM {pages}))"""


def first_records(id_scope: str = "endpoint") -> str:
    """Deduplicate records by id within ``id_scope``, keeping the first occurrence."""
    return f"""(
        SELECT *, regexp_replace(endpoint, 's$', '') AS type FROM {elements()} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {id_scope}, id ORDER BY page_no, place) = 1)"""
