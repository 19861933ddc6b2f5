"""Text classification using a keyword dictionary.

A hit pairs a token occurrence with a dictionary entry whose keyword the token
contains, both lowercased. The category with the most hits is selected. Ties, even
at zero hits, go to the category listed first; null or empty text is assigned ''.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.columns import let, literal, evaluate_once
from newsloom.functions.text import join_sorted_distinct, lower_tokens
from newsloom.operators import word_lists
from newsloom.operators.hits import InlineMatcher, JoinMatcher
from newsloom.schemas import DICTIONARY_SCHEMA

# Size limit for inline matching, which scans all entries for each token known to contain a keyword.
_MAX_INLINE_ENTRIES = 1000


class CategoryDictionary:
    """A table of ``entry_no``, ``category`` and ``keyword``, prepared for matching."""

    def __init__(self, entries: DataFrame):
        self.entries = entries
        self._readings = entries.selectExpr(
            "entry_no",
            "category",
            "array(lower(keyword)) AS whole",
            f"{lower_tokens('keyword')} AS phrase",
        )
        self._in_order = self._readings.orderBy("entry_no")
        self._rows = word_lists.collect_if_short(self._in_order, _MAX_INLINE_ENTRIES)

    @classmethod
    def from_mapping(
        cls, spark: SparkSession, keywords: Mapping[str, Sequence[str]]
    ) -> Self:
        """Build a dictionary from a category-to-keywords mapping, preserving its order."""
        pairs = [
            (category, word) for category, words in keywords.items() for word in words
        ]
        entries = [(entry_no, *pair) for entry_no, pair in enumerate(pairs, start=1)]
        return cls(spark.createDataFrame(entries, DICTIONARY_SCHEMA))

    @cached_property
    def first_category(self) -> str | None:
        """The default category for texts with no hits."""
        rows = self._in_order.take(1) if self._rows is None else self._rows.to_pylist()
        return rows[0]["category"] if rows else None

    @cached_property
    def matcher(self) -> InlineMatcher | JoinMatcher:
        """The matcher for keywords within a single token. Multi-word keywords never match."""
        return self._matcher("whole")

    def classify(
        self,
        articles: DataFrame,
        output_col: str = "category",
        score: str | None = None,
    ) -> DataFrame:
        """Add the category of ``summary`` as ``output_col`` and optionally its score as ``score``."""
        output_exprs = [
            f"_best.category AS {output_col}",
            *([f"_best.score AS {score}"] if score else []),
        ]
        return (
            self.matcher.in_summary(articles)
            .selectExpr("*", f"{evaluate_once(self._best('hits'))} AS _best")
            .selectExpr("* EXCEPT (hits, _best)", *output_exprs)
        )

    def classify_with_phrases(self, articles: DataFrame) -> DataFrame:
        """Classify articles, matching multi-word keywords against consecutive tokens.

        ``word_category`` is the result of using only the single-word entries.
        """
        return (
            self._matcher("phrase")
            .in_summary(articles)
            .selectExpr("*", "filter(hits, hit -> size(hit.rest) = 0) AS word_hits")
            .selectExpr(
                "id",
                f"inline(array({self._best('hits')}))",
                f"{self._best('word_hits')}.category AS word_category",
            )
        )

    def scores(self, articles: DataFrame) -> DataFrame:
        """Rank each article's matching categories and list their matched keywords."""
        category_terms = "filter(hits, hit -> hit.place = standing.place).term"
        return (
            self.matcher.in_summary(articles)
            .selectExpr(
                "*",
                f"posexplode(sort_array({_category_sort_keys('hits')})) AS (pos, standing)",
            )
            .selectExpr(
                "id",
                "standing.category",
                "-standing.negated_score AS score",
                "pos + 1L AS score_rank",
                "-standing.negated_score / size(hits) AS share",
                f"{join_sorted_distinct(category_terms)} AS matched",
            )
        )

    def _matcher(self, match_mode: str) -> InlineMatcher | JoinMatcher:
        """Build a matcher that treats each keyword as one term ('whole') or as tokens ('phrase')."""
        if self._rows is None:
            priorities = self._readings.groupBy("category").agg(
                F.expr("min(entry_no) AS place")
            )
            entries_df = self._readings.join(priorities, "category").selectExpr(
                f"get({match_mode}, 0) AS term",
                f"filter({match_mode}, (word, pos) -> pos > 0) AS rest",
                "category",
                "place",
            )
            return JoinMatcher(entries_df)
        priority_by_category: dict[str, int] = {}
        entries = []
        for row in self._rows.to_pylist():
            category = row["category"]
            priority = priority_by_category.setdefault(category, row["entry_no"])
            term, *rest = row[match_mode] or [None]
            entries.append(
                {"term": term, "rest": rest, "category": category, "place": priority}
            )
        return InlineMatcher(entries)

    def _best(self, hits: str) -> str:
        fallback = f"if(summary != '', {literal(self.first_category, 'string')}, '')"
        return let(
            "leader",
            f"array_min({_category_sort_keys(hits)})",
            f"""named_struct('category', coalesce(leader.category, {fallback}),
                             'score', coalesce(-leader.negated_score, 0))""",
        )


def _category_sort_keys(hits: str) -> str:
    """Return SQL for one sort key struct per matched category; the best category sorts first."""
    return let(
        "places",
        f"{hits}.place",
        f"""transform(array_distinct(places), own -> named_struct(
            'negated_score', bigint(size(array_remove(places, own)) - size(places)),
            'place', own,
            'category', element_at({hits}, int(array_position(places, own))).category))""",
    )
