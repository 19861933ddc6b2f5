"""A category classifier trained on editor-assigned labels."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from newsloom.functions.columns import literal
from newsloom.functions.text import lower_tokens
from newsloom.workspace import store

_WORDS = (
    f"""array_distinct({lower_tokens("concat_ws(' ', title, summary)")}) AS _words"""
)


@dataclass(frozen=True)
class CategoryClassifier:
    """Complement naive Bayes (Rennie et al., 2003) on title and summary tokens.

    It trains in one pass and, unlike standard naive Bayes, is not biased
    towards the majority classes.
    """

    pipeline: PipelineModel

    @classmethod
    def train(
        cls, labelled: DataFrame, path: str, num_features: int = 1 << 16
    ) -> Self | None:
        """Train on ``editor_category``, save to a new ``path`` and return the reloaded model.

        All tokens are hashed into ``num_features`` buckets. Returns None if the input is empty.
        """
        examples = store(labelled.selectExpr("editor_category", _WORDS))
        if not examples.rows:
            return None
        stages = [
            StringIndexer(inputCol="editor_category", outputCol="_label"),
            HashingTF(
                inputCol="_words", outputCol="_features", numFeatures=num_features
            ),
            NaiveBayes(
                featuresCol="_features", labelCol="_label", modelType="complement"
            ),
        ]
        Pipeline(stages=stages).fit(examples.frame).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved classifier."""
        return cls(PipelineModel.load(path))

    def predict(self, articles: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and its ``confidence``, between 0 and 1."""
        indexer, vectorizer, naive_bayes = self.pipeline.stages
        scored = naive_bayes.transform(
            vectorizer.transform(articles.selectExpr("*", _WORDS))
        )
        return scored.withColumn("_odds", vector_to_array("probability")).selectExpr(
            *articles.columns,
            f"{literal(indexer.labels, 'array<string>')}[int(prediction)] AS predicted_category",
            "array_max(_odds) AS confidence",
        )

    def accuracy(self, labelled: DataFrame) -> float | None:
        """Return the accuracy against ``editor_category``, or None if there are no labels."""
        is_correct = "int(predicted_category = editor_category)"
        return self.predict(labelled).selectExpr(f"avg({is_correct})").first()[0]
