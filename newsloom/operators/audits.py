"""Audits for extraction gaps and for data that the warehouse load would distort or drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import array_length
from newsloom.functions.text import NONE_PLACEHOLDER, TOKEN_CHAR
from newsloom.functions.times import PUBLISHED, UPDATED, extract_year
from newsloom.operators.bylines import AUTHOR_NAMES, BYLINE_COUNT, NON_EMPTY_NAMES
from newsloom.operators.joins import lookup
from newsloom.workspace import store

_QUALITY_CHECKS = {
    "no_title": "coalesce(title, '') = ''",
    "no_text": f"coalesce(summary, '') NOT RLIKE r'{TOKEN_CHAR}'",
    "no_authors": f"{BYLINE_COUNT} = 0",
    "nameless_author": "array_size(names) < array_size(authors)",
    "repeated_author": "array_size(array_distinct(names)) < array_size(names)",
    "bad_published": "published IS NULL",
    "bad_updated": "updated IS NULL",
    "updated_too_early": "updated < published",
}


def profile_data_quality(articles: DataFrame) -> DataFrame:
    """Count the articles with missing text, missing authors or invalid timestamps per site."""
    parsed = articles.selectExpr(
        "*",
        f"{NON_EMPTY_NAMES} AS names",
        f"{PUBLISHED} AS published",
        f"{UPDATED} AS updated",
    )
    return parsed.groupBy("news_site").agg(
        F.expr("count(*) AS article_count"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _QUALITY_CHECKS.items()
        ),
    )


def reconcile_rows(articles: DataFrame) -> DataFrame:
    """Reconcile yearly row counts across landing, history and fact, including dropped rows."""
    return (
        articles.selectExpr(
            f"{extract_year(PUBLISHED)} AS year",
            f"{BYLINE_COUNT} AS bylines",
            f"coalesce({array_length(f'array_compact({AUTHOR_NAMES})')}, 0) AS named",
            "news_site IS NOT NULL AS has_site",
        )
        .groupBy("year")
        .agg(
            F.expr("count(*) AS landed_articles"),
            F.expr("count_if(bylines = 0) AS lost_no_authors"),
            F.expr("sum(bylines) AS history_rows"),
            F.expr("sum(bylines - named) AS lost_no_name"),
            F.expr("sum(if(has_site, 0, named)) AS lost_no_site"),
            F.expr("sum(if(has_site, named, 0)) AS fact_bylines"),
            F.expr("count_if(has_site AND named > 0) AS fact_articles"),
        )
    )


def summarize_history(history: DataFrame) -> DataFrame:
    """Summarize history row counts and enrichment coverage per year."""
    enrichment_cols = {
        "company_rows": "entity_company",
        "people_rows": "entity_people",
        "place_rows": "entity_place",
        "keyword_rows": "key_words",
    }
    coverage_exprs = (
        f"count_if({col} != '{NONE_PLACEHOLDER}') AS {alias}"
        for alias, col in enrichment_cols.items()
    )
    return history.groupBy("year").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT id) AS article_count"),
        F.expr("min(published_at) AS first_published"),
        F.expr("max(published_at) AS last_published"),
        *map(F.expr, coverage_exprs),
        F.expr("count_if(category != '') AS categorized_rows"),
    )


def audit_duplicate_records(records: DataFrame) -> DataFrame:
    """Report what keep-first deduplication discards for each duplicated record."""
    versions = records.groupBy("endpoint", "id", "title", "summary", "updated_at").agg(
        F.expr("count(*) AS copies"), F.expr("min(struct(page_no, place)) AS arrival")
    )
    # Wrap the timestamp in a struct so that null compares as the earliest value.
    return (
        versions.selectExpr("*", f"struct({UPDATED}) AS recency")
        .groupBy("endpoint", "id")
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS versions"),
            F.expr("min(arrival.page_no) AS kept_page_no"),
            F.expr("max(recency) > min_by(recency, arrival) AS newer_dropped"),
        )
        .filter("copies > 1")
    )


def find_page_gaps(parsed_pages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Find the ranges of pagination offsets that were requested but that no valid page covers.

    A gap occurs where a page starts after the maximum end offset of all earlier
    pages. That running maximum is computed within blocks of offsets and carried
    across blocks, so that no task has to sort an entire endpoint.
    """
    page_ranges = store(
        parsed_pages.groupBy("endpoint", F.expr("page_offset AS start")).agg(
            F.expr(f"max(page_offset + {array_length('results')}) AS stop"),
            F.expr("max(page_offset + page_limit) AS asked"),
        )
    )
    expected_ends = page_ranges.frame.groupBy("endpoint").agg(
        F.expr("max(asked) AS expected")
    )
    coverage = lookup(
        page_ranges.frame, expected_ends, ["endpoint"], size_bound=page_ranges.size
    )
    # Add an empty sentinel interval at the expected end to detect a trailing gap.
    intervals = (
        coverage.filter("stop > start AND start < expected")
        .select("endpoint", "start", "stop")
        .union(expected_ends.select("endpoint", "expected", "expected"))
        .selectExpr("*", f"start DIV {block_size} AS block")
    )
    preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_block_max = (
        intervals.groupBy("endpoint", "block")
        .agg(F.expr("max(stop) AS stop"))
        .selectExpr(
            "endpoint",
            "block",
            f"max(stop) OVER (PARTITION BY endpoint ORDER BY block {preceding_rows}) AS carried",
        )
    )
    max_in_block = (
        f"max(stop) OVER (PARTITION BY endpoint, block ORDER BY start {preceding_rows})"
    )
    return (
        lookup(
            intervals,
            prior_block_max,
            ["endpoint", "block"],
            size_bound=page_ranges.size,
        )
        .selectExpr(
            "endpoint", "start", f"greatest(0, carried, {max_in_block}) AS gap_start"
        )
        .filter("start > gap_start")
        .selectExpr("endpoint", "gap_start", "start - gap_start AS missing_count")
    )
