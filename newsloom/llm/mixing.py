"""Corpus sampling to match target weights across dimensions such as source, language and topic."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.frames import TextFunction, draw, map_texts, pack_rows, unpack_rows
from newsloom.llm.raking import Marginal, RakingConfig, calibrate
from newsloom.llm.words import WordHasher
from newsloom.operators.joins import lookup

TOKEN_SHARE = 0.5

_KEYWORD_CHARS = 6


def mix_documents(
    documents: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float = TOKEN_SHARE,
    tokens: Column | None = None,
    config: RakingConfig = RakingConfig(),
    seed: int = 0,
) -> DataFrame:
    """Sample documents totalling ``token_share`` of the tokens to match the target ``marginals``.

    Returns the sampled rows with their sampling ``probability``. Only per-cell token counts are
    shuffled. By default, tokens are whitespace-delimited. Every document counts as at least one
    token, so null and empty texts are sampled like the rest of their cell. Null is a separate
    category in every dimension. Sampling hashes the id, text and seed, so it is deterministic
    and duplicate rows are kept or dropped together. If the marginals conflict, the last one
    takes precedence.
    """
    token_count = F.expr(r"regexp_count(text, r'\S+')") if tokens is None else tokens
    dimensions = (
        F.col(m.column) if isinstance(m.column, str) else m.column for m in marginals
    )
    cell = F.array(*(dimension.cast("string") for dimension in dimensions)).alias(
        "cell"
    )
    cell_tokens_df = (
        documents.select(cell, F.greatest(token_count, F.lit(1)).alias("tokens"))
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
    )
    packed_df = pack_rows(documents, cell, draw(seed, "doc_id", "text").alias("draw"))
    calibrated_df = lookup(
        packed_df, calibrate(cell_tokens_df, marginals, token_share, config), ["cell"]
    )
    return unpack_rows(calibrated_df.filter("draw < probability"), "probability")


def keyword_topic(num_topics: int = 8) -> Column:
    """Approximate a topic for unlabelled text as the hash bucket of its most frequent long word.

    Texts with the same top keyword share a topic. Texts with no long words get null.
    """

    def make_topic_fn() -> TextFunction:
        hasher = WordHasher()

        def get_topic(keywords: np.ndarray) -> int | None:
            unique_hashes, counts = np.unique(keywords, return_counts=True)
            return (
                int(unique_hashes[counts.argmax()]) % num_topics
                if len(unique_hashes)
                else None
            )

        def assign_topics(texts: list[bytes]) -> pa.Array:
            words = hasher(texts)
            is_long = words.lengths >= _KEYWORD_CHARS
            topic_ids = [
                get_topic(words.hashes[span][is_long[span]]) for span in words.spans()
            ]
            return pa.array(topic_ids, pa.int32())

        return assign_topics

    return map_texts(make_topic_fn, "int")
