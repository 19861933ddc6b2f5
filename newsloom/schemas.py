"""Schema definitions as DDL strings. Timestamps are timezone-naive and represent UTC."""

AUTHORS_TYPE = "array<struct<name: string>>"

# Article fields read by the warehouse job. Timestamps remain strings and are parsed on demand.
ARTICLE_FIELDS = {
    "id": "bigint",
    "title": "string",
    "summary": "string",
    "news_site": "string",
    "published_at": "string",
    "updated_at": "string",
    "type": "string",
    "authors": AUTHORS_TYPE,
}

# Landing record fields: the article fields plus the other known API fields.
RECORD_FIELDS = {
    **ARTICLE_FIELDS,
    "url": "string",
    "image_url": "string",
    "featured": "boolean",
    "launches": "array<struct<launch_id: string, provider: string>>",
    "events": "array<struct<event_id: bigint, provider: string>>",
}


def to_ddl(fields: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


ARTICLE_SCHEMA = to_ddl(ARTICLE_FIELDS)
RECORD_SCHEMA = to_ddl(RECORD_FIELDS)
FEED_SCHEMA = (
    f"delivery_no bigint, load_no int, fetched_at timestamp_ntz, {ARTICLE_SCHEMA}"
)
PAGE_SCHEMA = (
    "page_no bigint, endpoint string, page_limit int, page_offset bigint, "
    "fetched_at timestamp_ntz, status int, body string"
)
DICTIONARY_SCHEMA = "entry_no bigint, category string, keyword string"
FACT_COUNTS_SCHEMA = (
    "author_name string, news_site string, category string, byline_count bigint"
)

# Bucket ids into ranges of about four million. Ids increase over time, so a load touches few.
ID_RANGE = "shiftright(id, 22)"

INPUT_TABLES = {
    "articles": ARTICLE_SCHEMA,
    "article_feed": FEED_SCHEMA,
    "api_pages": PAGE_SCHEMA,
    "landing_lines": "line_no bigint, load_no int, line string",
    "author_keys": "id_autor bigint, author_name string",
    "article_labels": "article_id bigint, editor_category string, holdout boolean",
    "summary_annotations": (
        "article_id bigint, holdout boolean, "
        "spans array<struct<char_start: int, char_end: int, tag: string>>"
    ),
    "category_keywords": DICTIONARY_SCHEMA,
    "draft_keywords": DICTIONARY_SCHEMA,
    "gazetteer": "entity string, label string",
    "lexicon": "word string, pos string",
}
