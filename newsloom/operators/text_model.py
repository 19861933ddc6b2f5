"""Run inference on a text column with a user-supplied Python model."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Outputs = Mapping[str, Any]
TextModel = Callable[[str], Outputs]
BatchModel = Callable[[Sequence[str]], Sequence[Outputs]]


def with_model_outputs(
    texts: DataFrame,
    load_model: Callable[[], TextModel],
    schema: str,
    when_empty: Outputs | None = None,
    column: str = "summary",
) -> DataFrame:
    """Add the columns in ``schema``, all populated by a single model call per text.

    ``load_model`` runs on the executors, once per task, so the model need not
    be picklable. Null and empty texts skip the model and default to ``when_empty``.
    """

    def load_batch_model() -> BatchModel:
        model = load_model()
        return lambda batch: [model(text) for text in batch]

    return with_batch_outputs(texts, load_batch_model, schema, when_empty, column)


def with_batch_outputs(
    texts: DataFrame,
    load_model: Callable[[], BatchModel],
    schema: str,
    when_empty: Outputs | None = None,
    column: str = "summary",
) -> DataFrame:
    """Add model outputs like ``with_model_outputs``, using batch inference.

    Texts are deduplicated within each batch before they are passed to the model.
    """
    output_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_type)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            values = batch.to_pylist()
            distinct_texts = list(dict.fromkeys(filter(None, values)))
            outputs = dict(zip(distinct_texts, model(distinct_texts), strict=True))
            yield pa.array(
                [outputs.get(text, when_empty) for text in values], arrow_type
            )

    return with_struct_fields(texts, F.arrow_udf(predict, output_type)(column))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns without downstream filters re-evaluating it."""
    return df.select("*", F.inline(F.array(struct_col)))
