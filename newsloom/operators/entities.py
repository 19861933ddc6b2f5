"""Gazetteer-based named entity recognition.

An entity matches wherever its tokens occur consecutively in the text.
Matching is case-sensitive and ignores the separators between tokens.
"""

from collections.abc import Collection
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import literal, evaluate_once
from newsloom.functions.text import TOKEN_CHAR, join_tokens, tokens
from newsloom.operators import word_lists
from newsloom.operators.arrays import count_cooccurrences, count_elements
from newsloom.operators.joins import lookup
from newsloom.operators.token_arrays import (
    phrase_prefixes,
    match_phrases,
    without_overlaps,
)
from newsloom.workspace import store

COMPANY = "ORG"
PERSON = "PERSON"
PLACE = "LOC"
TOWN = "GPE"

# The distinct (entity, label) pairs in an article's ``mentions``.
MENTIONED_NAMES = """array_distinct(
    transform(mentions, found -> named_struct('entity', found.entity, 'label', found.label)))"""

_MENTIONS_TYPE = "array<struct<pos: int, length: int, label: string, entity: string>>"

# Possessive quantifiers stop Java's regex engine recursing once per word of a long upper-case text.
_CAPITALIZED = rf"\p{{Lu}}{TOKEN_CHAR}*+"
_CAPITALIZED_RUN = rf"(?=\p{{Lu}})(?<!{TOKEN_CHAR}){_CAPITALIZED}(?: {_CAPITALIZED})++"


class Gazetteer:
    """A lookup table of ``entity`` and ``label``, optionally filtered by label."""

    def __init__(self, entries: DataFrame, labels: Collection[str] | None = None):
        if labels is not None:
            entries = entries.filter(F.col("label").isin(*labels))
        self.names = entries.filter(f"entity RLIKE r'{TOKEN_CHAR}'").selectExpr(
            f"{join_tokens('entity')} AS term",
            f"size({tokens('entity')}) AS length",
            "label",
            "entity",
        )

    def with_mentions(self, articles: DataFrame) -> DataFrame:
        """Add ``mentions``: ``pos``, ``length``, ``label`` and ``entity`` of every match.

        Nested and repeated matches in ``summary`` are included.
        """
        broadcast_names = self._broadcast
        if broadcast_names is None:
            return self._mentions_by_join(articles)

        def find_mentions(joined_tokens: pa.Array) -> pa.Array:
            return match_phrases(joined_tokens, *broadcast_names.value)

        mentions_udf = F.arrow_udf(find_mentions, _MENTIONS_TYPE)
        return articles.withColumn(
            "mentions", mentions_udf(F.expr(join_tokens("summary")))
        )

    def with_spans(self, articles: DataFrame) -> DataFrame:
        """Add non-overlapping ``mentions`` using leftmost-longest matching.

        Ties between entities with identical tokens are broken by label, then spelling.
        """
        remove_overlaps_udf = F.arrow_udf(without_overlaps, _MENTIONS_TYPE)
        return self.with_mentions(articles).withColumn(
            "mentions", remove_overlaps_udf("mentions")
        )

    def mentioned(self, articles: DataFrame) -> DataFrame:
        """Return one row per distinct ``entity`` and ``label`` mentioned in each article."""
        return self.with_mentions(articles).selectExpr(
            "* EXCEPT (mentions)", f"inline({MENTIONED_NAMES})"
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        entries = word_lists.collect_if_short(self.names)
        if entries is None:
            return None
        names = entries.group_by(entries.column_names).aggregate([])
        return self.names.sparkSession.sparkContext.broadcast(
            (names, phrase_prefixes(names))
        )

    def _mentions_by_join(self, articles: DataFrame) -> DataFrame:
        """Join on each entity's first token, then build n-grams only of the candidates' lengths."""
        names = store(self.names.distinct(), longest=F.expr("coalesce(max(length), 1)"))
        first_tokens = names.frame.selectExpr(
            "substring_index(term, ' ', 1) AS token", "length"
        )
        ngram_expr = (
            f"array_join(slice(_words, pos + 1, {names.totals['longest']}), ' ') AS run"
        )

        def match_entities(words: DataFrame) -> DataFrame:
            ngrams = words.selectExpr("_text_key", "pos", "token", ngram_expr)
            phrases = lookup(ngrams, first_tokens.distinct(), ["token"]).selectExpr(
                "_text_key",
                "pos",
                "length",
                "substring_index(run, ' ', length) AS term",
            )
            return lookup(
                phrases, names.frame, ["term", "length"], size_bound=names.size
            )

        matched = word_lists.match_by_join(
            articles, tokens("summary"), match_entities, "mentions"
        )
        return matched.drop("_words")


def entities_with_labels(mentions: str, labels: Collection[str]) -> str:
    """Return a SQL expression for the ``entity`` of every mention with one of ``labels``."""
    labels_expr = literal(sorted(labels), "array<string>")
    return f"filter({mentions}, found -> array_contains({labels_expr}, found.label)).entity"


def entity_spans(articles: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return one row per mention from ``Gazetteer.with_spans``; ``token_start`` is 1-based."""
    return (
        gazetteer.with_spans(articles)
        .selectExpr("id", f"{evaluate_once('mentions')} AS mentions")
        .selectExpr("id", "inline(mentions)")
        .selectExpr(
            "id",
            "pos + 1L AS token_start",
            "bigint(length) AS token_count",
            "entity",
            "label",
        )
    )


def find_unlisted_names(
    articles: DataFrame, gazetteer: Gazetteer, min_articles: int = 2
) -> DataFrame:
    """Find recurring sequences of two or more capitalized words missing from the gazetteer."""
    candidates_expr = f"regexp_extract_all(summary, r'{_CAPITALIZED_RUN}', 0)"
    return (
        count_elements(articles, candidates_expr, "candidate", keep=["id"])
        .groupBy("candidate")
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("count(*) AS article_count"),
            F.expr("min(id) AS first_id"),
        )
        .filter(f"article_count >= {min_articles}")
        .join(gazetteer.names.selectExpr("term AS candidate"), "candidate", "anti")
    )


def count_company_cooccurrences(
    articles: DataFrame, gazetteer: Gazetteer, min_articles: int = 2
) -> DataFrame:
    """Count the articles that mention a company together with an entity of another label.

    ``lift`` is the ratio of the observed count to the count expected under independence.
    """
    article_entities = store(
        gazetteer.with_mentions(articles).selectExpr(f"{MENTIONED_NAMES} AS names")
    )
    split_entities = article_entities.frame.selectExpr(
        f"filter(names, name -> name.label = '{COMPANY}') AS company",
        f"filter(names, name -> name.label != '{COMPANY}') AS other",
    )
    pairs = (
        count_cooccurrences(
            split_entities, "company", "other", "company.entity != other.entity"
        )
        .filter(f"count >= {min_articles}")
        .select("company.*", "other.*", "count")
        .toDF(
            "company_entity",
            "company_label",
            "other_entity",
            "other_label",
            "article_count",
        )
    )
    entity_counts = store(
        article_entities.frame.selectExpr("inline(names)")
        .groupBy("entity", "label")
        .count()
    )
    for side in ("company", "other"):
        join_keys = [f"{side}_entity", f"{side}_label"]
        pairs = lookup(
            pairs,
            entity_counts.frame.toDF(*join_keys, f"{side}_reach"),
            join_keys,
            size_bound=entity_counts.size,
        )
    return pairs.selectExpr(
        "company_entity AS company",
        "other_entity",
        "other_label",
        "article_count",
        f"double(article_count) * {article_entities.rows} / (double(company_reach) * other_reach) AS lift",
    )
