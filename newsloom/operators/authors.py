"""Author reports: publication activity, name variants and co-authorship."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import most_frequent, evaluate_once
from newsloom.operators.arrays import count_cooccurrences
from newsloom.operators.bylines import AUTHOR_SET
from newsloom.operators.graph import connected_components
from newsloom.operators.joins import lookup
from newsloom.workspace import store


def build_author_profiles(articles: DataFrame) -> DataFrame:
    """Return each author's article count, site count, active period and most frequent category."""
    by_site = ["author_name", "news_site"]
    by_category = ["author_name", "category"]
    main_category = most_frequent("nullif(category, '')", "articles")
    return (
        articles.selectExpr("*", f"explode({AUTHOR_SET}) AS author_name")
        .groupingSets([by_site, by_category], "author_name", "news_site", "category")
        .agg(
            F.expr("grouping(category) = 1 AS is_site"),
            F.expr("count(*) AS articles"),
            F.expr("min(published) AS earliest"),
            F.expr("max(published) AS latest"),
        )
        .groupBy("author_name")
        .agg(
            F.expr("sum(articles) FILTER (WHERE is_site) AS article_count"),
            F.expr("count(news_site) AS site_count"),
            F.expr("min(earliest) AS first_published"),
            F.expr("max(latest) AS last_published"),
            F.expr(f"{main_category} AS main_category"),
        )
    )


def map_name_variants(articles: DataFrame) -> DataFrame:
    """Map names differing only in case, whitespace or Unicode form to the most frequent variant."""
    normalized_name = (
        r"trim(regexp_replace(lower(composed), r'\p{IsWhite_Space}+', ' '))"
    )
    variants = store(
        _count_articles_per_author(articles)
        .withColumn("composed", F.arrow_udf(_normalize_nfc, "string")("author_name"))
        .selectExpr(
            "author_name",
            f"{evaluate_once(normalized_name)} AS normal_name",
            "article_count",
        )
        .filter("normal_name != ''")
    )
    preferred_names = (
        variants.frame.groupBy("normal_name")
        .agg(
            F.expr(
                f"{most_frequent('author_name', 'article_count')} AS preferred_name"
            ),
            F.expr("count(*) AS spellings"),
        )
        .filter("spellings > 1")
        .drop("spellings")
    )
    return lookup(
        variants.frame, preferred_names, ["normal_name"], size_bound=variants.size
    )


def find_coauthor_pairs(articles: DataFrame) -> DataFrame:
    """Return co-author pairs with the Jaccard similarity of their article sets."""
    coauthor_sets = _get_coauthor_sets(articles).selectExpr(
        "team AS author_a", "team AS author_b"
    )
    pairs = count_cooccurrences(
        coauthor_sets, "author_a", "author_b", "author_a < author_b"
    )
    article_counts = store(_count_articles_per_author(articles))
    for side in ("a", "b"):
        side_counts = article_counts.frame.toDF(f"author_{side}", f"articles_{side}")
        pairs = lookup(
            pairs, side_counts, [f"author_{side}"], size_bound=article_counts.size
        )
    return pairs.selectExpr(
        "author_a",
        "author_b",
        "count AS shared_articles",
        "count / (articles_a + articles_b - count) AS jaccard",
    )


def find_coauthor_components(articles: DataFrame) -> DataFrame:
    """Find the co-author graph's connected components, labelled by the name that sorts first."""
    # Linking each author to the article's first sorted name gives the same components as all pairs.
    edges = _get_coauthor_sets(articles).selectExpr(
        "explode(team) AS node", "team[0] AS other"
    )
    components = connected_components(edges)
    non_root_members = components.frame.toDF("author_name", "group_name")
    sizes = non_root_members.groupBy("group_name").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    members = (
        _count_articles_per_author(articles)
        .join(non_root_members, "author_name", "left")
        .selectExpr("author_name", "coalesce(group_name, author_name) AS group_name")
    )
    return lookup(members, sizes, ["group_name"], "left", components.size).fillna(
        {"group_size": 1}
    )


def _count_articles_per_author(articles: DataFrame) -> DataFrame:
    names = articles.selectExpr(f"explode({AUTHOR_SET}) AS author_name")
    return names.groupBy("author_name").agg(F.expr("count(*) AS article_count"))


def _get_coauthor_sets(articles: DataFrame) -> DataFrame:
    return articles.filter("size(authors) > 1").selectExpr(
        f"{evaluate_once(AUTHOR_SET)} AS team"
    )


def _normalize_nfc(names: pa.Array) -> pa.Array:
    """Normalize names to Unicode NFC, for which Spark has no built-in function."""
    return pa.array(
        [unicodedata.normalize("NFC", name) for name in names.to_pylist()], pa.string()
    )
