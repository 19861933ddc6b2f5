"""A named entity and keyword tagger trained on manually annotated spans of summaries.

Each token is classified from its own spelling and that of its neighbours, so
the tagger generalizes to unseen words. Offsets are 0-based code point
positions with an exclusive end.

Training uses one row per annotated token. Inference needs neither token rows
nor a shuffle: each task scores the texts in its own partition.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.columns import literal
from newsloom.models.linear import LinearModel, as_list_array
from newsloom.models.token_features import FEATURES, TokenBatch
from newsloom.operators.enrich import ENTITY_LABELS, to_annotation_columns
from newsloom.operators.entities import COMPANY, PERSON, PLACE, TOWN
from newsloom.operators.keywords import KEYWORD_TAGS
from newsloom.operators.text_model import with_struct_fields
from newsloom.workspace import store

NAME_TAGS = (COMPANY, PERSON, PLACE, TOWN)
ALL_TAGS = NAME_TAGS + KEYWORD_TAGS

# BIO scheme: a token is outside any span, a keyword, or begins ('B-') or continues ('I-') an entity.
_OUTSIDE, _KEYWORD = "O", "KEYWORD"

_TOKEN_ROW_SCHEMA = (
    "id bigint, token string, char_start bigint, char_end bigint, features array<int>"
)
_ANNOTATION_SCHEMA = """
    mentions array<struct<char_start: bigint, char_end: bigint, entity: string, label: string>>,
    keywords array<string>"""

# Hash buckets per feature. This value caps the broadcast weights at 9 MB.
BUCKETS = 16_000

# Keeps a task's arrays small even when all its texts are long.
_TEXTS_PER_BATCH = 2048


class EvaluationMetrics(NamedTuple):
    """Precision and recall against the ground truth; None where the denominator is zero."""

    precision: float | None
    recall: float | None


@dataclass(frozen=True)
class TokenTagger:
    """Logistic regression over token features. Can replace the gazetteer and lexicon."""

    model: LinearModel

    @classmethod
    def train(
        cls,
        annotated: DataFrame,
        tags: Sequence[str],
        path: str,
        buckets: int = BUCKETS,
    ) -> Self | None:
        """Train on ``spans`` with these tags, save to a new ``path`` and return the reloaded model.

        Returns None if there are no training tokens.
        """
        texts = store(annotated.select("id", "summary", "spans"))
        classes = [_OUTSIDE, _KEYWORD]
        classes += [
            f"{prefix}-{tag}"
            for tag in tags
            if tag not in KEYWORD_TAGS
            for prefix in "BI"
        ]
        examples = store(
            _label_tokens(texts.frame, tags, buckets).selectExpr(
                "features",
                f"array_position({literal(classes, 'array<string>')}, class) - 1 AS label",
                "xxhash64(id, char_start) AS lot",
            )
        )
        if not examples.rows:
            return None
        return cls(LinearModel.train(examples, classes, buckets * len(FEATURES), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved tagger."""
        return cls(LinearModel.load(spark, path))

    def with_findings(self, articles: DataFrame) -> DataFrame:
        """Add the ``mentions`` and ``keywords`` extracted from ``summary``.

        A mention has ``char_start``, ``char_end``, ``entity`` and the ``label`` of its first token.
        """
        broadcast_model = articles.sparkSession.sparkContext.broadcast(
            astuple(self.model)
        )

        def tag_summaries(summaries: pa.Array) -> pa.Array:
            model = LinearModel(*broadcast_model.value)
            batches = batched(summaries.fill_null("").to_pylist(), _TEXTS_PER_BATCH)
            return pa.concat_arrays(
                [_predict_annotations(texts, model) for texts in batches]
            )

        return with_struct_fields(
            articles, F.arrow_udf(tag_summaries, _ANNOTATION_SCHEMA)("summary")
        )

    def names(self, articles: DataFrame) -> DataFrame:
        """Return one row per article ``id`` and entity mention."""
        return self.with_findings(articles).selectExpr("id", "inline(mentions)")

    def annotate(self, articles: DataFrame) -> DataFrame:
        """Add the lists of companies, people, places and keywords in ``summary``."""
        return to_annotation_columns(self.with_findings(articles), ENTITY_LABELS)

    def name_quality(self, annotated: DataFrame) -> EvaluationMetrics:
        """Evaluate predicted entities against annotations; offsets and label must match exactly."""
        return _compute_metrics(
            self.names(annotated).drop("entity"), _get_valid_spans(annotated, NAME_TAGS)
        )

    def keyword_quality(self, annotated: DataFrame) -> EvaluationMetrics:
        """Evaluate each article's distinct predicted keywords against its annotations."""
        expected = _label_tokens(annotated, KEYWORD_TAGS).filter(
            f"class = '{_KEYWORD}'"
        )
        predicted = self.with_findings(annotated).selectExpr("id", "explode(keywords)")
        return _compute_metrics(predicted, expected.select("id", "token"))


def _predict_annotations(texts: Sequence[str], model: LinearModel) -> pa.Array:
    batch = TokenBatch(texts)
    features = batch.features(buckets=len(model.weights) // len(FEATURES))
    classes = np.array(model.classes)[model.predict(features)]

    is_keyword = classes == _KEYWORD
    in_entity = ~is_keyword & (classes != _OUTSIDE)
    follows_entity = np.roll(in_entity, 1) & (np.diff(batch.text_no, prepend=-1) == 0)
    is_continuation = follows_entity & np.char.startswith(classes, "I-")
    is_start = in_entity & ~is_continuation
    is_end = in_entity & ~np.roll(is_continuation, -1)

    text_indices = batch.text_no[is_start]
    starts = batch.start[is_start]
    ends = batch.end[is_end]
    spans = zip(text_indices.tolist(), starts.tolist(), ends.tolist(), strict=True)
    entities = pa.array(
        (texts[text_idx][start:end] for text_idx, start, end in spans), pa.string()
    )
    labels = pa.array(
        (bio_tag[2:] for bio_tag in classes[is_start].tolist()), pa.string()
    )
    mentions = pa.StructArray.from_arrays(
        [starts, ends, entities, labels], ["char_start", "char_end", "entity", "label"]
    )

    def group_by_text(values: pa.Array, token_mask: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(batch.text_no[token_mask], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, values)

    return pa.StructArray.from_arrays(
        [
            group_by_text(mentions, is_start),
            group_by_text(batch.tokens.filter(is_keyword), is_keyword),
        ],
        ["mentions", "keywords"],
    )


def _iter_token_rows(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per token, including its article id, offsets and ``features``."""
    for record_batch in batches:
        for chunk in pa.Table.from_batches([record_batch]).to_batches(_TEXTS_PER_BATCH):
            token_batch = TokenBatch(chunk["summary"].to_pylist())
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(token_batch.text_no),
                    "token": token_batch.tokens,
                    "char_start": token_batch.start,
                    "char_end": token_batch.end,
                    "features": as_list_array(token_batch.features(buckets)),
                }
            )


def _get_valid_spans(annotated: DataFrame, tags: Sequence[str]) -> DataFrame:
    return (
        annotated.selectExpr("id", "length(summary) AS size", "inline(spans)")
        .filter(F.col("tag").isin(*tags))
        .filter("0 <= char_start AND char_start < char_end AND char_end <= size")
        .drop("size")
    )


def _label_tokens(
    annotated: DataFrame, tags: Sequence[str], buckets: int = 1
) -> DataFrame:
    """Return token rows with their ground-truth ``class``. If spans overlap, use the earliest."""
    texts = annotated.select("id", "summary").dropna()
    token_rows = texts.mapInArrow(
        partial(_iter_token_rows, buckets=buckets), _TOKEN_ROW_SCHEMA
    )
    span_by_offset = (
        _get_valid_spans(annotated, tags)
        .selectExpr(
            "id",
            "struct(char_start, char_end, tag) AS span",
            "explode(sequence(bigint(char_start), char_end - 1L)) AS char_start",
        )
        .groupBy("id", "char_start")
        .agg(F.expr("min(span) AS span"))
    )
    is_keyword = f"array_contains({literal(KEYWORD_TAGS, 'array<string>')}, span.tag)"
    return token_rows.join(span_by_offset, ["id", "char_start"], "left").selectExpr(
        "* EXCEPT (span)",
        f"""CASE WHEN NOT {is_keyword} THEN if(span.char_start = char_start, 'B-', 'I-') || span.tag
                 WHEN span.char_start = char_start AND span.char_end = char_end THEN '{_KEYWORD}'
                 ELSE '{_OUTSIDE}' END AS class""",
    )


def _compute_metrics(predicted: DataFrame, expected: DataFrame) -> EvaluationMetrics:
    combined = predicted.selectExpr("*", "true AS is_found").union(
        expected.selectExpr("*", "false")
    )
    match_flags = combined.groupBy(*predicted.columns).agg(
        F.expr("bool_or(is_found) AS found"), F.expr("bool_or(NOT is_found) AS marked")
    )
    metrics = match_flags.selectExpr(
        "try_divide(count_if(found AND marked), count_if(found))",
        "try_divide(count_if(found AND marked), count_if(marked))",
    )
    return EvaluationMetrics(*metrics.first())
