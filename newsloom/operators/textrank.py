"""TextRank: keyword centrality within each article."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.keywords import Lexicon

_RANKED_KEYWORDS_TYPE = (
    "array<struct<keyword: string, neighbour_count: bigint, score: double>>"
)


def textrank(
    articles: DataFrame, lexicon: Lexicon, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each article's distinct keywords, treating consecutive keywords as neighbours.

    Articles are independent, so the iterations need no shuffle: all graphs in
    an Arrow batch are processed together as one sparse graph.
    """

    def rank_keywords(keyword_lists: pa.Array) -> pa.Array:
        return _rank_batch(keyword_lists, iterations, damping)

    ranked = F.arrow_udf(rank_keywords, _RANKED_KEYWORDS_TYPE)("keywords")
    return lexicon.with_keywords(articles).select("id", F.inline(ranked))


def _rank_batch(keyword_lists: pa.Array, iterations: int, damping: float) -> pa.Array:
    words = keyword_lists.flatten()
    text_ids = np.repeat(
        np.arange(len(keyword_lists)), keyword_lists.value_lengths().to_numpy()
    )
    codes = words.dictionary_encode().indices.to_numpy()
    _, first_indices, node_ids = np.unique(
        text_ids << 32 | codes, return_index=True, return_inverse=True
    )
    num_nodes = len(first_indices)

    left, right = node_ids[:-1], node_ids[1:]
    is_edge = (text_ids[:-1] == text_ids[1:]) & (left != right)
    left, right = left[is_edge], right[is_edge]
    source, target = np.divmod(
        np.union1d(left << 32 | right, right << 32 | left), 1 << 32
    )
    degree = np.bincount(source, minlength=num_nodes)

    scores = np.ones(num_nodes)
    for _ in range(iterations):
        contribs = scores / np.maximum(degree, 1)
        scores = (
            1
            - damping
            + damping * np.bincount(target, contribs[source], minlength=num_nodes)
        )

    ranked = pa.StructArray.from_arrays(
        [words.take(first_indices), degree, scores],
        ["keyword", "neighbour_count", "score"],
    )
    offsets = np.searchsorted(
        text_ids[first_indices], np.arange(len(keyword_lists) + 1)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ranked)
