"""Editor-assigned category labels and their propagation to unlabelled articles."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import most_frequent
from newsloom.operators.entities import Gazetteer
from newsloom.operators.joins import lookup
from newsloom.workspace import MaterializedTable, store

IS_LABELLED = "editor_category IS NOT NULL"
IN_TRAINING = f"{IS_LABELLED} AND NOT holdout"

# An uncategorized article that can still receive a category through its entities.
_IS_PENDING = "category IS NULL AND size(entities) > 0"


def with_labels(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join articles to ``labels``, which must have at most one row per ``article_id``."""
    return articles.join(labels.withColumnRenamed("article_id", "id"), "id", "left")


def propagate_labels(
    articles: DataFrame, labels: DataFrame, gazetteer: Gazetteer
) -> DataFrame:
    """Propagate training labels through shared entities until no more articles can be labelled.

    Each article or entity takes its labelled neighbours' most frequent category, with ties
    broken by code point. ``round_no`` is the iteration that labelled an article, 0 for seeds.

    A pending article shares no entity with those labelled in earlier iterations,
    so each iteration only needs votes from the newly labelled articles.
    """
    article_entities = gazetteer.with_mentions(articles).selectExpr(
        "id", "array_distinct(mentions.entity) AS entities"
    )
    seeded = with_labels(article_entities, labels).selectExpr(
        "id", "entities", f"if({IN_TRAINING}, editor_category, NULL) AS category"
    )
    state = _materialize_iteration(seeded)
    results = []
    for iteration in count():
        is_last = not state.totals["reached"] or not state.totals["open"]
        finalized = (
            state.frame if is_last else state.frame.filter(f"NOT ({_IS_PENDING})")
        )
        results.append(
            finalized.selectExpr(
                "id",
                "category",
                f"if(category IS NULL, NULL, {iteration}L) AS round_no",
            )
        )
        if is_last:
            break
        state = _materialize_iteration(_assign_majority_category(state))
    return reduce(DataFrame.unionByName, results)


def _materialize_iteration(articles: DataFrame) -> MaterializedTable:
    return store(
        articles,
        reached=F.expr("count(category)"),
        open=F.expr(f"count_if({_IS_PENDING})"),
    )


def _assign_majority_category(state: MaterializedTable) -> DataFrame:
    """Return each pending article with its entities' most frequent category, or null if none."""
    mentions = state.frame.selectExpr("id", "category", "explode(entities) AS entity")
    entity_categories = (
        mentions.filter("category IS NOT NULL")
        .groupBy("entity", "category")
        .count()
        .groupBy("entity")
        .agg(F.expr(f"{most_frequent('category', 'count')} AS choice"))
    )
    return (
        lookup(
            mentions.filter("category IS NULL"), entity_categories, ["entity"], "left"
        )
        .groupBy("id")
        .agg(
            F.expr("collect_list(entity) AS entities"),
            F.mode("choice", deterministic=True).alias("category"),
        )
    )
