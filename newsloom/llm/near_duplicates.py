"""Near-duplicate clustering with Order MinHash, verified by banded alignment.

Exact duplicates are collapsed first. Texts that share a sketch value form a bucket, and only
those texts have their content shuffled. Buckets are split into blocks of bounded size, each
verified independently to produce a spanning forest instead of all pairs. This fully resolves
single-block buckets and connects most of any large cluster. The remaining cross-block
candidates are then compared exactly, so bucket sizes are never capped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.frames import (
    TEXT_DIGEST,
    TextFunction,
    join_stored,
    map_texts,
    pack_rows,
    iter_rows,
    unpack_rows,
)
from newsloom.llm.order_minhash import EPSILON, OrderMinHash
from newsloom.llm.words import WordHasher
from newsloom.operators.graph import connected_components
from newsloom.operators.joins import lookup
from newsloom.workspace import MaterializedTable, store

BLOCK_TEXTS = 512

# Long texts use one slot of block capacity per this many shingles.
_SHINGLES_PER_SLOT = 1024

_BYTES_PER_WORD = 8


def cluster_near_duplicates(
    documents: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Assign each row to a cluster, returning ``doc_id``, ``class_id`` and ``class_size`` (row count).

    A cluster contains texts that are identical or transitively linked (see ``OrderMinHash``) and
    is identified by its lowest id. Texts are never truncated. A text with no words matches only
    exact duplicates, and null is treated as empty. Clustering depends only on the text, so ids
    may be null or duplicated; ``class_id`` is null if all ids in the cluster are null.
    ``block_texts`` bounds per-task memory and does not affect the result.
    """
    clusters = _build_clusters(documents, method, block_texts)
    nodes_df = documents.selectExpr("doc_id", f"{TEXT_DIGEST} AS node")
    return join_stored(nodes_df, clusters, ["node"], "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep the row with the lowest id in each cluster (see ``cluster_near_duplicates``).

    Null ids sort last. Exactly one row is kept even if it has duplicates.
    """
    clusters = _build_clusters(documents, method, block_texts)
    packed_df = pack_rows(documents, "doc_id", f"{TEXT_DIGEST} AS node")
    singletons_df = join_stored(packed_df, clusters, ["node"], "anti")
    dedup_window = Window.partitionBy("node").orderBy(F.expr("xxhash64(string(row))"))
    canonical_df = (
        join_stored(packed_df, clusters, ["node"])
        .filter("leads AND doc_id <=> class_id")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return unpack_rows(singletons_df).union(unpack_rows(canonical_df))


def _build_clusters(
    documents: DataFrame, method: OrderMinHash, block_texts: int
) -> MaterializedTable:
    """Return the distinct texts (``node``) of multi-row clusters; ``leads`` flags the canonical text."""
    sketch = map_texts(method.sketcher, "shingles bigint, buckets array<bigint>")
    sketches = store(
        documents.select(
            "doc_id", F.expr(f"{TEXT_DIGEST} AS node"), sketch.alias("sketch")
        )
        .groupBy("node")
        .agg(
            F.expr("min(doc_id) AS doc_id"),
            F.expr("count(*) AS copies"),
            F.expr("first(sketch) AS sketch"),
        )
        .select("node", "doc_id", "copies", "sketch.*")
    )
    roots = _find_text_components(documents, sketches, method, block_texts)
    nodes_df = _with_roots(sketches.frame.select("node", "doc_id", "copies"), roots)
    clusters_df = nodes_df.groupBy("root").agg(
        F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, node)) AS leader"),
        F.expr("sum(copies) AS class_size"),
    )
    multi_row_clusters = store(clusters_df.filter("class_size > 1"), sketches.size)
    return store(
        join_stored(nodes_df, multi_row_clusters, ["root"]).selectExpr(
            "node",
            "leader.doc_id AS class_id",
            "class_size",
            "node = leader.node AS leads",
        )
    )


def _find_text_components(
    documents: DataFrame,
    sketches: MaterializedTable,
    method: OrderMinHash,
    block_texts: int,
) -> MaterializedTable:
    """Map each linked text to the ``root`` of its connected component."""
    members = _get_bucket_members(sketches, block_texts)
    all_texts_df = documents.selectExpr("doc_id", f"{TEXT_DIGEST} AS node", "text")
    candidate_nodes_df = members.frame.select("node").distinct()
    candidates_df = lookup(
        all_texts_df, candidate_nodes_df, ["node"], "semi", members.size
    )
    candidate_texts = store(
        candidates_df.select("node", "text").dropDuplicates(["node"]),
        members.totals["bytes"],
    )

    tile_sql = "xxhash64(bucket, pmod(xxhash64(node, bucket), blocks)) AS tile"
    block_tiles_df = members.frame.selectExpr("node", "node AS root", tile_sql)
    tiled_df = lookup(
        candidate_texts.frame, block_tiles_df, ["node"], size_bound=members.size
    )
    roots = connected_components(
        _verify_candidate_pairs(tiled_df, method), members.size
    )
    if not members.totals["crowded"]:
        return roots

    multi_block_members = store(
        _with_roots(members.frame.filter("blocks > 1"), roots), members.size
    )
    remaining_candidates = _prune_candidates(
        multi_block_members, candidate_texts, method
    )
    cross_block_tiles = store(_assign_tiles(remaining_candidates, block_texts))
    if not cross_block_tiles.rows:
        return roots
    edges_df = _verify_candidate_pairs(
        join_stored(candidate_texts.frame, cross_block_tiles, ["node"]), method
    )
    return connected_components(
        edges_df.union(roots.frame), cross_block_tiles.size + roots.size
    )


def _get_bucket_members(
    sketches: MaterializedTable, block_texts: int
) -> MaterializedTable:
    """Return the members of multi-text buckets, deduplicating buckets with identical members."""
    members_df = sketches.frame.selectExpr(
        "explode(buckets) AS bucket",
        "node",
        "shingles",
        f"least(ceil(shingles / {_SHINGLES_PER_SLOT}), {block_texts}) AS places",
    )
    buckets_df = (
        members_df.groupBy("bucket")
        .agg(
            F.expr("count(*) AS texts"),
            F.expr("bit_xor(xxhash64(node)) AS membership"),
            F.expr(f"ceil(sum(places) / {block_texts}) AS blocks"),
            F.expr("min(shingles) AS fewest"),
        )
        .filter("texts > 1")
        .groupBy("membership", "blocks", "fewest")
        .agg(F.expr("min(bucket) AS bucket"))
        .drop("membership")
    )
    return store(
        join_stored(members_df, store(buckets_df, sketches.size), ["bucket"]),
        sketches.size,
        crowded=F.expr("count_if(blocks > 1)"),
        bytes=F.expr(f"coalesce(sum(shingles), 0) * {_BYTES_PER_WORD}"),
    )


def _with_roots(nodes_df: DataFrame, roots: MaterializedTable) -> DataFrame:
    joined_df = join_stored(nodes_df, roots, ["node"], "left")
    return joined_df.withColumn("root", F.coalesce("root", "node"))


def _prune_candidates(
    members: MaterializedTable, texts: MaterializedTable, method: OrderMinHash
) -> MaterializedTable:
    """Drop bucket members that cannot match any text outside their own cluster.

    Only shingles that occur in multiple clusters can contribute to a cross-cluster match. This
    bound prunes, in linear time, texts that share a bucket only because of a common passage.
    """
    shingles = map_texts(partial(_make_shingle_fn, method), "array<bigint>")
    clusters_df = members.frame.select(
        "node", F.xxhash64("root").alias("owner")
    ).distinct()
    occurrences_df = join_stored(
        texts.frame, store(clusters_df, members.size), ["node"]
    ).select("node", "owner", F.explode_outer(shingles).alias("shingle"))
    cross_cluster_shingles_df = (
        occurrences_df.groupBy("shingle")
        .agg(F.expr("min(owner) < max(owner) AS in_several"))
        .filter("in_several")
        .select("shingle")
    )
    shared_df = join_stored(
        occurrences_df,
        store(cross_cluster_shingles_df, texts.size),
        ["shingle"],
        "semi",
    )
    max_similarity_sql = "count / (shingles + greatest(fewest - count, 0))"
    return store(
        lookup(
            members.frame,
            shared_df.groupBy("node").count(),
            ["node"],
            size_bound=members.size,
        )
        .filter(F.expr(max_similarity_sql) >= method.similarity - EPSILON)
        .select("bucket", "node", "root", "places")
    )


def _assign_tiles(members: MaterializedTable, block_texts: int) -> DataFrame:
    """Assign members to tiles (block pairs) so every cross-cluster pair in a bucket shares a tile.

    The largest cluster in a bucket gets the last blocks, which are never paired with each other.
    """
    buckets_df = (
        members.frame.groupBy("bucket", "root")
        .agg(F.expr("sum(places) AS places"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(places, root)).root AS largest"),
            F.expr(f"ceil(max(places) / {block_texts}) AS inner_blocks"),
            F.expr(
                f"ceil((sum(places) - max(places)) / {block_texts}) AS outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )
    return (
        lookup(members.frame, buckets_df, ["bucket"], size_bound=members.size)
        .selectExpr(
            "*",
            """if(root = largest, outer_blocks + pmod(xxhash64(node), inner_blocks),
                  pmod(xxhash64(node), outer_blocks)) AS own""",
            "explode(sequence(0, outer_blocks + if(root = largest, 0, inner_blocks) - 1)) AS met",
        )
        .selectExpr(
            "node",
            "root",
            "xxhash64(bucket, least(own, met), greatest(own, met)) AS tile",
        )
    )


def _verify_candidate_pairs(tiled_df: DataFrame, method: OrderMinHash) -> DataFrame:
    return (
        tiled_df.selectExpr("tile", "root", "binary(text) AS text")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_find_tile_edges, method), "node binary, other binary")
    )


def _find_tile_edges(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    edges = []
    for _, tile_rows in groupby(iter_rows(batches), itemgetter(0)):
        _, roots, texts = zip(*tile_rows)
        index_pairs = method.spanning_links(hasher(texts).per_text(), roots)
        edges += ({"node": roots[src], "other": roots[dst]} for src, dst in index_pairs)
        if len(edges) >= BLOCK_TEXTS:
            yield pa.RecordBatch.from_pylist(edges)
            edges = []
    if edges:
        yield pa.RecordBatch.from_pylist(edges)


def _make_shingle_fn(method: OrderMinHash) -> TextFunction:
    hasher = WordHasher()
    return lambda texts: pa.array(
        [
            method.labelled_shingles(words).view(np.int64)
            for words in hasher(texts).per_text()
        ]
    )
