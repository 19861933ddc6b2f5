"""Builders for small test inputs. All articles and names are synthetic."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom.schemas import ARTICLE_SCHEMA, FEED_SCHEMA, PAGE_SCHEMA

FETCHED_AT = datetime(2025, 1, 1)


def article(article_id: int, *author_names: str | None, **overrides) -> dict:
    """Build an article record with the given authors and field overrides."""
    defaults = {
        "id": article_id,
        "title": f"No. {article_id}",
        "summary": "Acme rocket",
        "news_site": "Orbit",
        "published_at": "2024-05-01T00:00:00Z",
        "updated_at": "2024-05-01T00:00:00Z",
        "type": "article",
        "authors": [{"name": name} for name in author_names],
    }
    return defaults | overrides


def articles(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(list(rows), ARTICLE_SCHEMA)


def build_feed(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a feed that delivers the articles in the given order. ``load_no`` defaults to 1."""
    deliveries = [
        {"delivery_no": delivery_no, "load_no": 1, "fetched_at": FETCHED_AT} | row
        for delivery_no, row in enumerate(rows)
    ]
    return spark.createDataFrame(deliveries, FEED_SCHEMA)


def page(*records: dict, **overrides) -> dict:
    """Build a valid page of articles, then apply ``overrides``."""
    body = json.dumps({"count": len(records), "results": records})
    request = {"endpoint": "articles", "page_limit": 10, "page_offset": 0}
    return request | {"fetched_at": FETCHED_AT, "status": 200, "body": body} | overrides


def pages(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of pages numbered in response order."""
    numbered_rows = [{"page_no": page_no} | row for page_no, row in enumerate(rows)]
    return spark.createDataFrame(numbered_rows, PAGE_SCHEMA)
