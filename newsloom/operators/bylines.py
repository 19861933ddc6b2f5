"""Bylines: one row for each element of an article's author list."""

from pyspark.sql import DataFrame

from newsloom.functions.columns import array_length

# All names in ``authors``, including nulls and duplicates.
AUTHOR_NAMES = "authors.name"

# Non-null, non-empty names, including duplicates.
NON_EMPTY_NAMES = f"filter({AUTHOR_NAMES}, name -> name != '')"

# Distinct non-empty names, sorted by code point.
AUTHOR_SET = f"sort_array(array_distinct({NON_EMPTY_NAMES}))"

BYLINE_COUNT = f"coalesce({array_length('authors')}, 0)"


def bylines(articles: DataFrame, keep_authorless: bool = False) -> DataFrame:
    """Explode ``authors`` into ``author_name`` and a 1-based ``author_position``.

    Articles without authors are dropped unless ``keep_authorless`` is set, in
    which case each produces one row at position 0.
    """
    explode_fn = "posexplode_outer" if keep_authorless else "posexplode"
    exploded = articles.selectExpr(
        "*", f"{explode_fn}({AUTHOR_NAMES}) AS (_pos, author_name)"
    )
    return exploded.selectExpr(
        "* EXCEPT (authors, _pos)", "coalesce(_pos + 1L, 0) AS author_position"
    )


def build_author_bridge(articles: DataFrame) -> DataFrame:
    """Build the article-author bridge table, splitting each article's ``credit`` of 1 evenly."""
    with_credit = articles.selectExpr("*", f"1 / greatest({BYLINE_COUNT}, 1) AS credit")
    return bylines(with_credit, keep_authorless=True).select(
        "id", "author_position", "author_name", "news_site", "credit"
    )
