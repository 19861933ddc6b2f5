"""Keyword extraction using a lexicon or corpus statistics (TF-IDF)."""

from collections.abc import Collection
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import lower_tokens, join_tokens, tokens
from newsloom.operators import word_lists
from newsloom.operators.arrays import count_elements
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import top_per_group
from newsloom.operators.token_arrays import match_tokens
from newsloom.settings import BROADCAST_BYTES
from newsloom.workspace import MaterializedTable, row_size, store

KEYWORD_TAGS = ("NOUN", "ADJ")

# An article's deduplicated ``keywords``.
KEYWORD_SET = "array_distinct(keywords)"


class Lexicon:
    """A table of lower-case ``word`` and ``pos``; words with one of ``tags`` are keywords."""

    def __init__(self, entries: DataFrame, tags: Collection[str] = KEYWORD_TAGS):
        self.entries = entries.withColumn("is_keyword", F.col("pos").isin(*tags))
        self._terms = self.entries.filter("is_keyword").selectExpr("word AS term")

    def with_keywords(self, articles: DataFrame, keep_case: bool = False) -> DataFrame:
        """Add ``keywords``: the keyword tokens in ``summary``, preserving order and duplicates.

        They are lowercased unless ``keep_case`` is set.
        """
        broadcast_terms = self._broadcast
        if broadcast_terms is None:
            return self._keywords_by_join(articles, keep_case)

        def find_keywords(joined_tokens: pa.Array) -> pa.Array:
            return match_tokens(joined_tokens, broadcast_terms.value, keep_case)

        keywords_udf = F.arrow_udf(find_keywords, "array<string>")
        return articles.withColumn(
            "keywords", keywords_udf(F.expr(join_tokens("summary")))
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        terms = word_lists.collect_if_short(self._terms)
        sc = self._terms.sparkSession.sparkContext
        return None if terms is None else sc.broadcast(terms["term"].unique())

    def _keywords_by_join(self, articles: DataFrame, keep_case: bool) -> DataFrame:
        def match_keywords(words: DataFrame) -> DataFrame:
            terms = words.selectExpr("_text_key", "pos", "lower(token) AS term")
            return lookup(terms, self._terms.distinct(), ["term"], "semi")

        matched = word_lists.match_by_join(
            articles, tokens("summary"), match_keywords, "_found"
        )
        keywords_expr = (
            "transform(_found.pos, pos -> _words[pos])" if keep_case else "_found.term"
        )
        return matched.selectExpr(
            "* EXCEPT (_words, _found)", f"{keywords_expr} AS keywords"
        )


def build_vocabulary(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count each lower-case token and set its ``kind`` to 'keyword', 'other' or 'unlisted'."""
    token_counts = (
        count_elements(articles, lower_tokens("summary"), "token", keep=["news_site"])
        .groupBy("token")
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("count(*) AS article_count"),
            F.expr("count(DISTINCT news_site) AS site_count"),
        )
    )
    token_kinds = lexicon.entries.groupBy(F.expr("word AS token")).agg(
        F.expr("if(bool_or(is_keyword), 'keyword', 'other') AS kind")
    )
    return token_counts.join(token_kinds, "token", "left").fillna({"kind": "unlisted"})


def top_tfidf_terms(articles: DataFrame, k: int = 3) -> DataFrame:
    """Return each article's top ``k`` tokens by TF-IDF, ``tf * ln(N / df)``.

    N is the number of articles with at least one token. Scores are compared at six
    decimal places, so ties are broken by token rather than by floating-point noise.
    """
    tokens_expr = lower_tokens("summary")
    # An article with tokens has exactly one at position 0, so N needs no separate pass.
    frequencies = store(
        articles.selectExpr(
            f"posexplode(array_distinct({tokens_expr})) AS (pos, token)"
        )
        .groupBy("token")
        .agg(F.expr("count(*) AS df"), F.expr("count_if(pos = 0) AS openings")),
        articles=F.expr("coalesce(sum(openings), 0)"),
    )
    term_counts = count_elements(articles, tokens_expr, "token", keep=["id"])
    scored = _with_document_frequencies(term_counts, frequencies).selectExpr(
        "id",
        "token",
        f"occurrences * ln({frequencies.totals['articles']} / df) AS score",
    )
    top_terms = top_per_group(
        scored, ["id"], "floor(score * 1e6 + 0.5d) DESC, token", k, "keyword_rank"
    )
    return top_terms.select("id", "keyword_rank", "token", "score")


def _with_document_frequencies(
    terms: DataFrame, frequencies: MaterializedTable
) -> DataFrame:
    """Add ``df``, broadcasting the most frequent tokens that fit so only rare ones are shuffled."""
    table = frequencies.frame.select("token", "df")
    budget_bytes = BROADCAST_BYTES.of(terms.sparkSession)
    if frequencies.size <= budget_bytes:
        return terms.join(F.broadcast(table), "token")
    frequency_bucket = F.floor(F.log2("df"))
    bucket_sizes = (
        table.groupBy(frequency_bucket).agg(F.expr(f"sum({row_size(table)})")).collect()
    )
    broadcast_buckets = [
        bucket
        for bucket, size in sorted(bucket_sizes, reverse=True)
        if (budget_bytes := budget_bytes - size) >= 0
    ]
    is_common = frequency_bucket.isin(broadcast_buckets)
    joined = store(
        terms.join(F.broadcast(table.filter(is_common)), "token", "left")
    ).frame
    rare_terms = (
        joined.filter("df IS NULL").drop("df").join(table.filter(~is_common), "token")
    )
    return joined.filter("df IS NOT NULL").unionByName(rare_terms)
