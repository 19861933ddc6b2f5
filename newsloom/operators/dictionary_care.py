"""Maintenance tools for the category dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import most_frequent
from newsloom.functions.text import TOKEN_CHAR, tokens
from newsloom.operators.bylines import BYLINE_COUNT
from newsloom.operators.categories import CategoryDictionary
from newsloom.operators.joins import lookup
from newsloom.operators.keywords import KEYWORD_SET, Lexicon
from newsloom.operators.ordering import top_per_group
from newsloom.workspace import store

# Deduplicate terms so that entries with the same keyword do not double-count its hits.
_DISTINCT_TERMS = "explode(array_distinct(hits.term)) AS term"


def count_category_changes(
    articles: DataFrame, current: CategoryDictionary, draft: CategoryDictionary
) -> DataFrame:
    """Count articles and history rows by their categories under ``current`` and ``draft``."""
    return (
        draft.classify(current.classify(articles, "old_category"), "new_category")
        .groupBy("old_category", "new_category")
        .agg(
            F.expr("count(*) AS article_count"),
            F.expr(f"sum({BYLINE_COUNT}) AS history_rows"),
        )
        .selectExpr("*", "NOT old_category <=> new_category AS moved")
    )


def audit_keyword_hits(
    articles: DataFrame, dictionary: CategoryDictionary
) -> DataFrame:
    """Report each entry's total hits, whole-word hits and most frequently matched token."""
    word_counts = (
        articles.selectExpr(f"explode({tokens('summary')}) AS word")
        .groupBy("word")
        .count()
    )
    vocabulary = word_counts.selectExpr("lower(word) AS token", "count")
    token_stats = (
        dictionary.matcher.in_word(vocabulary, "token")
        .selectExpr(_DISTINCT_TERMS, "token", "count")
        .groupBy("term", "token")
        .agg(F.expr("sum(count) AS count"))
        .groupBy("term")
        .agg(
            F.expr("sum(count) AS hit_count"),
            F.expr("sum(count) FILTER (WHERE token = term) AS whole_hits"),
            F.expr(f"{most_frequent('token', 'count')} AS top_token"),
        )
    )
    article_counts = (
        dictionary.matcher.in_summary(articles)
        .selectExpr(_DISTINCT_TERMS)
        .groupBy("term")
        .agg(F.expr("count(*) AS article_count"))
    )
    term_stats = token_stats.join(article_counts, "term")
    count_cols = ["hit_count", "whole_hits", "article_count"]
    can_match = rf"keyword RLIKE r'\A{TOKEN_CHAR}*\z' AS can_match"
    return (
        dictionary.entries.join(term_stats, F.expr("lower(keyword) = term"), "left")
        .fillna(0, count_cols)
        .selectExpr(
            "entry_no", "category", "keyword", *count_cols, "top_token", can_match
        )
    )


def evaluate_categories(labelled: DataFrame) -> DataFrame:
    """Compute per-category precision and recall of ``category`` against ``editor_category``."""
    return (
        labelled.selectExpr(
            "category = editor_category AS agrees",
            "stack(2, category, true, editor_category, false) AS (category, is_prediction)",
        )
        .groupBy("category")
        .agg(
            F.expr("count_if(is_prediction) AS predicted"),
            F.expr("count_if(NOT is_prediction) AS labelled"),
            F.expr("count_if(is_prediction AND agrees) AS agreed"),
        )
        .selectExpr(
            "*",
            "try_divide(agreed, predicted) AS precision_rate",
            "try_divide(agreed, labelled) AS recall_rate",
        )
    )


def suggest_keywords(
    labelled: DataFrame,
    lexicon: Lexicon,
    dictionary: CategoryDictionary,
    k: int = 10,
    min_articles: int = 2,
) -> DataFrame:
    """Suggest the top ``k`` keywords per editor category that the dictionary does not yet match.

    ``score`` is the Jaccard similarity of the keyword's and the category's article sets.
    """
    # Append a null sentinel keyword to every article to get category totals in the same aggregation.
    counts = store(
        lexicon.with_keywords(labelled)
        .selectExpr(
            "editor_category AS category",
            f"explode(array_append({KEYWORD_SET}, NULL)) AS keyword",
        )
        .groupBy("category", "keyword")
        .agg(F.expr("count(*) AS article_count"))
    )
    category_sizes = counts.frame.filter("keyword IS NULL").selectExpr(
        "category", "article_count AS size"
    )
    # Each keyword's window partition is small: at most one row per category.
    candidates = (
        counts.frame.filter("keyword IS NOT NULL")
        .selectExpr("*", "sum(article_count) OVER (PARTITION BY keyword) AS reach")
        .filter(f"article_count >= {min_articles}")
    )
    unmatched = dictionary.matcher.in_word(candidates, "keyword").filter(
        "size(hits) = 0"
    )
    scored = lookup(
        unmatched, category_sizes, ["category"], size_bound=counts.size
    ).selectExpr("*", "article_count / (reach + size - article_count) AS score")
    top_k = top_per_group(
        scored, ["category"], "score DESC, keyword", k, "keyword_rank"
    )
    return top_k.select("category", "keyword_rank", "keyword", "article_count", "score")
