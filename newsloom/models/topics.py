"""Unsupervised topic clustering based on article keywords."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import evaluate_once
from newsloom.operators.keywords import KEYWORD_SET, Lexicon
from newsloom.operators.ordering import top_per_group
from newsloom.workspace import store

_HASHED_FEATURES = 1 << 15


def assign_topics(
    articles: DataFrame,
    lexicon: Lexicon,
    num_topics: int = 11,
    max_iter: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Return ``id``, ``keywords`` and a 1-based ``topic_no`` for each article with keywords.

    Uses spherical k-means (Dhillon and Modha, 2001) on IDF-weighted keywords.
    """
    documents = store(
        lexicon.with_keywords(articles)
        .selectExpr("id", f"{evaluate_once(KEYWORD_SET)} AS keywords")
        .filter("size(keywords) > 0")
    )
    if not documents.rows:
        return documents.frame.selectExpr("*", "1L AS topic_no").limit(0)
    hashing_tf = HashingTF(
        inputCol="keywords", outputCol="counts", numFeatures=_HASHED_FEATURES
    )
    # Adding one empty document keeps all IDF weights positive, so no vector is zero.
    empty_document = articles.sparkSession.range(1).selectExpr(
        "id", "array() AS keywords"
    )
    term_frequencies = hashing_tf.transform(documents.frame.union(empty_document))
    idf_model = IDF(inputCol="counts", outputCol="features").fit(term_frequencies)
    vectors = idf_model.transform(hashing_tf.transform(documents.frame))
    kmeans = KMeans(k=num_topics, maxIter=max_iter, seed=seed, distanceMeasure="cosine")
    clustered = kmeans.fit(vectors).transform(vectors)
    return store(
        clustered.selectExpr("id", "keywords", "prediction + 1L AS topic_no")
    ).frame


def compute_word_weights(topic_assignments: DataFrame) -> DataFrame:
    """Weight each keyword by its article count in a topic times the topic's share of its articles."""
    return (
        topic_assignments.selectExpr("topic_no", "explode(keywords) AS keyword")
        .groupBy("topic_no", "keyword")
        .agg(F.expr("count(*) AS article_count"))
        .selectExpr(
            "*",
            "pow(article_count, 2) / sum(article_count) OVER (PARTITION BY keyword) AS weight",
        )
    )


def topic_words(weights: DataFrame, k: int = 10) -> DataFrame:
    """Label each topic with its top ``k`` keywords by weight, joined by ', '."""
    top_k = top_per_group(weights, ["topic_no"], "weight DESC, keyword", k, "place")
    ranked_words = "sort_array(collect_list(struct(place, keyword))).keyword"
    return top_k.groupBy("topic_no").agg(
        F.expr(f"array_join({ranked_words}, ', ') AS topic_words")
    )
