"""Benchmark decontamination: finding test items inside training documents.

The benchmark is indexed in blocks of bounded size. Each block is broadcast for one pass over
the documents, so no text is shuffled and frequent shingles or copies make no task larger.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from newsloom.llm.containment import ContainmentIndex, ContainmentConfig
from newsloom.llm.frames import (
    TEXT_DIGEST,
    TextFunction,
    map_texts,
    pack_rows,
    unpack_rows,
)
from newsloom.llm.words import WordHasher
from newsloom.operators.joins import lookup
from newsloom.workspace import store

BLOCK_BYTES = 64 << 20

# What an item takes in the index: its signature, and its shingles for each byte of text.
_INDEX_BYTES = "2048 + 4 * octet_length(text)"


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """List ``doc_id``, ``item_id`` and the exact ``containment`` of every item found in a text.

    ``benchmark`` has the columns ``item_id`` (a whole number) and ``text``. Texts are searched
    whole, ignoring case and punctuation. Items and documents that are null or shorter than one
    shingle match nothing. Repeated items count once, repeated documents are listed each time,
    and ids may be null. ``block_bytes`` bounds the broadcast index.
    """
    return _find_matches(documents, benchmark, search, block_bytes).drop("digest")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep, unchanged, the rows in whose text ``find_benchmark_items`` finds nothing."""
    tainted = (
        _find_matches(documents, benchmark, search, block_bytes)
        .select("digest")
        .distinct()
    )
    rows = pack_rows(documents, "doc_id", f"{TEXT_DIGEST} AS digest")
    return unpack_rows(lookup(rows, tainted, ["digest"], "anti"))


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig,
    block_bytes: int,
) -> DataFrame:
    blocks = _iter_item_blocks(benchmark, block_bytes)
    return reduce(
        DataFrame.union, (_search_block(documents, items, search) for items in blocks)
    )


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    items = store(
        benchmark.selectExpr("bigint(item_id)", "binary(text)")
        .dropna(subset="text")
        .distinct(),
        index_bytes=F.expr(f"coalesce(sum({_INDEX_BYTES}), 0)"),
    )
    blocks = items.totals["index_bytes"] // block_bytes + 1
    for block in range(blocks):
        yield items.frame.filter(
            f"pmod(xxhash64(item_id, text), {blocks}) = {block}"
        ).collect()


def _search_block(
    documents: DataFrame, items: list[Row], search: ContainmentConfig
) -> DataFrame:
    index = ContainmentIndex(WordHasher()([item.text for item in items]), search)
    # Pickled with its code, as tasks are, since the executors need not have this package.
    pickled = cloudpickle.dumps((index, [item.item_id for item in items]))
    shared = documents.sparkSession.sparkContext.broadcast(pickled)
    match_type = "array<struct<item_id: bigint, containment: double>>"
    found = F.inline(
        map_texts(partial(_make_search_fn, shared), match_type, slice_bytes=1 << 20)
    )
    try:
        return store(
            documents.select("doc_id", F.expr(TEXT_DIGEST).alias("digest"), found)
        ).frame
    finally:
        shared.destroy()


def _make_search_fn(shared: Broadcast) -> TextFunction:
    hasher = WordHasher()
    index, item_ids = cloudpickle.loads(shared.value)
    match_type = pa.list_(
        pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
    )

    def search(texts: list[bytes]) -> pa.Array:
        matches = index.matches(hasher(texts))
        return pa.array(
            [[(item_ids[n], share) for n, share in own] for own in matches], match_type
        )

    return search
