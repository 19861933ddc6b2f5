"""Build the enriched table: bylines with entities, keywords and a category from the summary."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from newsloom.functions.text import join_sorted_distinct, placeholder_if_empty
from newsloom.operators.bylines import bylines
from newsloom.operators.categories import CategoryDictionary
from newsloom.operators.entities import (
    COMPANY,
    PERSON,
    PLACE,
    Gazetteer,
    entities_with_labels,
)
from newsloom.operators.keywords import Lexicon

ENTITY_LABELS = {
    "entity_company": (COMPANY,),
    "entity_people": (PERSON,),
    "entity_place": (PLACE,),
}
ANNOTATION_COLUMNS = (*ENTITY_LABELS, "key_words")
ARTICLE_COLUMNS = (
    "id",
    "summary",
    "news_site",
    "published_at",
    "updated_at",
    "title",
    "type",
)
ENRICHED_COLUMNS = (*ARTICLE_COLUMNS, "author_name", *ANNOTATION_COLUMNS, "category")


class Annotator(Protocol):
    """Interface for entity and keyword extraction, backed by word lists or a trained model."""

    def annotate(self, articles: DataFrame) -> DataFrame:
        """Add ``ANNOTATION_COLUMNS``: sorted lists joined by ', ', or 'None' if empty."""


@dataclass(frozen=True)
class WordListAnnotator:
    """Extracts entities with a gazetteer and keywords with a lexicon.

    ``labels`` maps each output column to its gazetteer labels; add 'GPE' to
    ``entity_place`` to count towns and countries as places.
    """

    gazetteer: Gazetteer
    lexicon: Lexicon
    labels: Mapping[str, tuple[str, ...]] = field(default_factory=ENTITY_LABELS.copy)

    def annotate(self, articles: DataFrame) -> DataFrame:
        """Add the lists of companies, people, places and keywords in ``summary``."""
        with_keywords = self.lexicon.with_keywords(articles, keep_case=True)
        return to_annotation_columns(
            self.gazetteer.with_mentions(with_keywords), self.labels
        )


def to_annotation_columns(
    annotated: DataFrame, labels: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Convert the ``mentions`` and ``keywords`` arrays to ``ANNOTATION_COLUMNS``."""
    entity_exprs = {
        column: entities_with_labels("mentions", column_labels)
        for column, column_labels in labels.items()
    }
    annotation_exprs = (
        f"{placeholder_if_empty(join_sorted_distinct(array_expr))} AS {column}"
        for column, array_expr in (entity_exprs | {"key_words": "keywords"}).items()
    )
    return annotated.selectExpr("* EXCEPT (mentions, keywords)", *annotation_exprs)


@dataclass(frozen=True)
class Enricher:
    """Annotates and classifies articles."""

    dictionary: CategoryDictionary
    annotator: Annotator

    def bylines(self, articles: DataFrame) -> DataFrame:
        """Return enriched bylines with all input columns, processing text once per article."""
        return bylines(self.annotator.annotate(self.dictionary.classify(articles)))

    def table(self, articles: DataFrame) -> DataFrame:
        """Return enriched bylines with exactly ``ENRICHED_COLUMNS``."""
        return self.bylines(articles).select(*ENRICHED_COLUMNS)
