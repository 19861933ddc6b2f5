"""Readers for the input tables, stored as ``<name>.parquet`` in a single directory."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.categories import CategoryDictionary
from newsloom.operators.enrich import Enricher, WordListAnnotator
from newsloom.operators.entities import COMPANY, PERSON, PLACE, Gazetteer
from newsloom.operators.keywords import Lexicon
from newsloom.operators.labels import with_labels
from newsloom.operators.partitions import repartition_if_small
from newsloom.schemas import INPUT_TABLES


@dataclass(frozen=True)
class Tables:
    """Reads the tables defined in ``schemas.INPUT_TABLES`` from ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def for_text_work(self, name: str = "articles") -> DataFrame:
        """Read a table for CPU-heavy processing, repartitioning it if needed to use all cores."""
        df = self.read(name)
        return repartition_if_small(df, key=df.columns[0])

    def dictionary(self, name: str = "category_keywords") -> CategoryDictionary:
        """Load the default category dictionary, or another one by table name."""
        return CategoryDictionary(self.read(name))

    def gazetteer(self, labels: Collection[str] | None = None) -> Gazetteer:
        """Load the entity gazetteer, optionally filtered to ``labels``."""
        return Gazetteer(self.read("gazetteer"), labels)

    def lexicon(self) -> Lexicon:
        """Load the lexicon."""
        return Lexicon(self.read("lexicon"))

    def annotator(self) -> WordListAnnotator:
        """Build an annotator from the gazetteer and the lexicon."""
        return WordListAnnotator(
            self.gazetteer((COMPANY, PERSON, PLACE)), self.lexicon()
        )

    def enricher(self) -> Enricher:
        """Build an enricher from the category dictionary, gazetteer and lexicon."""
        return Enricher(self.dictionary(), self.annotator())

    def annotated_articles(self) -> DataFrame:
        """Return articles with hand-labeled ``spans`` and a ``holdout`` flag, null if unlabeled."""
        return with_labels(self.read("articles"), self.read("summary_annotations"))

    def classified_articles(self) -> DataFrame:
        """Return articles with the ``category`` assigned by the dictionary."""
        return self.dictionary().classify(self.for_text_work())
