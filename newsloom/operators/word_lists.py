"""Broadcast and join strategies for matching texts against a word list.

A list within the size limits is broadcast, so matching needs no shuffle.
A larger list stays a DataFrame and is joined to the texts' tokens.
Both strategies return the same rows.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from newsloom.functions.columns import evaluate_once
from newsloom.operators.joins import lookup
from newsloom.settings import BROADCAST_BYTES, BROADCAST_ENTRIES


def collect_if_short(table: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect ``table`` to the driver if it is small enough to broadcast, else return None."""
    spark = table.sparkSession
    limit = BROADCAST_ENTRIES.of(spark)
    limit = limit if max_rows is None else min(limit, max_rows)
    rows = table.take(limit + 1)
    if len(rows) > limit:
        return None
    entries = pa.Table.from_pylist(
        [row.asDict() for row in rows], to_arrow_schema(table.schema)
    )
    return entries if entries.nbytes <= BROADCAST_BYTES.of(spark) else None


def match_by_join(
    texts: DataFrame,
    tokens_expr: str,
    match_fn: Callable[[DataFrame], DataFrame],
    output_col: str,
) -> DataFrame:
    """Add each text's tokens from ``tokens_expr`` as ``_words`` and its matches as ``output_col``.

    ``match_fn`` receives one row per ``token`` with its ``pos``, ``_words`` and
    ``_text_key``. It returns one row per match with ``_text_key`` and the fields
    to collect. Duplicate texts are matched only once.
    """
    if texts.isStreaming:
        raise ValueError(
            "This word list is too long to broadcast; match it inside foreachBatch"
        )
    keyed_texts = texts.selectExpr(
        "*", f"{evaluate_once(tokens_expr)} AS _words"
    ).selectExpr("*", "unhex(sha2(array_join(_words, ' '), 224)) AS _text_key")
    distinct_texts = keyed_texts.select("_text_key", "_words").distinct()
    matches = match_fn(
        distinct_texts.selectExpr("*", "posexplode(_words) AS (pos, token)")
    )
    fields = F.struct(*matches.drop("_text_key").columns)
    matches_by_text = matches.groupBy("_text_key").agg(
        F.sort_array(F.collect_list(fields)).alias(output_col)
    )
    joined = lookup(keyed_texts, matches_by_text, ["_text_key"], "left").drop(
        "_text_key"
    )
    return joined.withColumn(output_col, F.coalesce(output_col, F.array()))
