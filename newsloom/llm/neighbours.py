"""Approximate nearest neighbour search using an inverted file (IVF) index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. Lists are split into shards
and their queries into groups (the ``party`` column), both of bounded size, and each query group is
joined with every shard of its list. A first pass over the closest lists gives each query a search
radius, which is used to prune candidates early when scanning the remaining probed lists.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.columns import literal
from newsloom.llm.dimension_scan import (
    DimensionScan,
    Quantizer,
    find_nearest_centroids,
    squared_distances,
)
from newsloom.llm.frames import draw, take_lowest_ranked
from newsloom.operators.joins import lookup
from newsloom.workspace import MaterializedTable, store

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
             AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"""
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_SHARD_SCHEMA = "list long, shard long, ids array<long>, originals array<double>, blocks array<double>"
_COORDINATES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for building and searching the index.

    The rotation, centroids and number of probes are fitted on a hash-based sample of at most
    ``sample_rows`` vectors to reach the target ``recall`` on that sample. The number of inverted
    lists is roughly the square root of the row count, capped at ``max_lists``.
    """

    k: int = 10
    recall: float = 0.97
    sample_rows: int = 16_384
    max_lists: int = 1024
    shard_rows: int = 2048
    party_rows: int = 1024
    scan: DimensionScan = DimensionScan()
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id. The
    score is the exact double-precision Euclidean distance between the original vectors. Ranks
    start at 1, with ties broken by ascending id. With fewer than ``k`` candidates, all are returned.

    Rows are dropped if their id is null, or if their vector is null, is all zeros, contains a null
    or non-finite value, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. The result is empty if there are no valid
    vectors or no valid queries.
    """
    valid_vectors = store(_filter_valid_vectors(vectors))
    length_counts = valid_vectors.frame.groupBy(
        F.size("vector").alias("length")
    ).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    index = _Index.build(
        _deduplicate_vectors(valid_vectors, most_common.length), config
    )
    query_table = _deduplicate_vectors(
        store(_filter_valid_vectors(queries)), most_common.length
    )
    valid_queries = query_table.frame.withColumnRenamed("vec_id", "query_id")

    candidates = index.search(
        valid_queries.withColumn("radius", F.lit(math.inf)), closest=True
    )
    initial_top_k = store(
        _best(candidates, config.k).drop("rank"), query_table.size
    ).frame
    radii = initial_top_k.groupBy("query_id").agg(F.max("score").alias("radius"))
    bounded_queries = lookup(
        valid_queries, radii, ["query_id"], size_bound=query_table.size
    )
    return _best(
        initial_top_k.union(index.search(bounded_queries, closest=False)), config.k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id)", "CAST(embedding AS array<double>) AS vector"
    )
    return typed_vectors.filter(_IS_VALID_VECTOR)


def _deduplicate_vectors(
    vectors: MaterializedTable, dimension: int
) -> MaterializedTable:
    filtered = vectors.frame.filter(F.size("vector") == dimension)
    return store(
        filtered.groupBy("vec_id").agg(F.min("vector").alias("vector")), vectors.size
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _Index:
    """IVF index materialized as one row per shard: ids, original vectors and rotated column blocks."""

    settings: SearchConfig
    quantizer: Quantizer
    list_sizes: np.ndarray
    shards: DataFrame

    @classmethod
    def build(cls, vectors: MaterializedTable, config: SearchConfig) -> "_Index":
        """Fit the quantizer on a sample and assign every vector to an inverted list and shard."""
        sample_rank = draw(config.seed, "vec_id") * vectors.rows
        sampled_vectors = take_lowest_ranked(
            vectors.frame, sample_rank, config.sample_rows
        )
        sample = _to_matrix(sampled_vectors.toArrow()["vector"].combine_chunks())
        num_lists = min(math.isqrt(vectors.rows), config.max_lists)
        quantizer = Quantizer.fit(
            sample, num_lists, config.k, config.recall, config.seed
        )

        @F.arrow_udf("long")
        def assign_list(vector: pa.Array) -> pa.Array:
            return pa.array(
                find_nearest_centroids(_to_matrix(vector), quantizer.centroids)
            )

        assigned = store(vectors.frame.withColumn("list", assign_list("vector"))).frame
        list_sizes = _count_rows_per_list(assigned, quantizer)
        shard = F.pmod(
            F.xxhash64("vec_id"), _num_parts_for_list(list_sizes, config.shard_rows)
        )
        shards = (
            assigned.groupBy("list", shard.alias("shard"))
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias("members"))
            .mapInArrow(
                partial(_pack_shards, quantizer.rotation, config.scan), _SHARD_SCHEMA
            )
        )
        return cls(config, quantizer, list_sizes, store(shards, vectors.size).frame)

    def search(self, queries: DataFrame, closest: bool) -> DataFrame:
        """Return candidate neighbours for each query.

        If ``closest`` is true, scan just enough of the nearest lists to cover ``k`` vectors besides
        the query itself. Otherwise, scan the remaining probed lists.
        """
        select_lists = partial(
            _select_lists_to_probe,
            self.quantizer,
            self.list_sizes,
            self.settings.k,
            closest,
        )

        @F.arrow_udf("array<long>")
        def assign_probe_lists(vector: pa.Array) -> pa.Array:
            return pa.array(select_lists(_to_matrix(vector)), pa.list_(pa.int64()))

        routed_queries = store(
            queries.withColumn("lists", assign_probe_lists("vector"))
        ).frame
        probes = routed_queries.withColumn("list", F.explode("lists"))
        queries_per_list = _count_rows_per_list(probes, self.quantizer)
        num_groups = _num_parts_for_list(queries_per_list, self.settings.party_rows)
        num_shards = _num_parts_for_list(self.list_sizes, self.settings.shard_rows)
        query_groups = (
            probes.groupBy(
                "list", F.pmod(F.xxhash64("query_id"), num_groups).alias("party")
            )
            .agg(
                F.collect_list(F.struct("query_id", "vector", "radius")).alias(
                    "queries"
                )
            )
            .withColumn("shard", _explode_range(num_shards))
        )
        shards = self.shards.filter(num_groups > 0).withColumn(
            "party", _explode_range(num_groups)
        )
        scan = partial(_scan_query_shard_pairs, self.quantizer, self.settings)
        # Force a sort-merge join. Spark estimates both sides from their file sizes, before rows are
        # replicated per probe and query group, and would collect them all on the driver to broadcast.
        return (
            query_groups.join(shards.hint("merge"), ["list", "shard", "party"])
            .select("queries", "ids", "originals", "blocks")
            .mapInArrow(scan, "query_id long, vec_id long, score double")
        )


def _count_rows_per_list(df: DataFrame, quantizer: Quantizer) -> np.ndarray:
    counts = dict(df.groupBy("list").count().collect())
    return np.array(
        [counts.get(list_id, 0) for list_id in range(len(quantizer.centroids))]
    )


def _num_parts_for_list(rows_per_list: np.ndarray, rows_per_part: int) -> Column:
    num_parts = -(-rows_per_list // rows_per_part)
    return F.expr(f"{literal(num_parts.tolist(), 'array<bigint>')}[list]")


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _select_lists_to_probe(
    quantizer: Quantizer,
    list_sizes: np.ndarray,
    k: int,
    closest: bool,
    queries: np.ndarray,
) -> Iterator[np.ndarray]:
    for query in queries[:, None]:
        order = squared_distances(query, quantizer.centroids)[0].argsort(kind="stable")
        num_closest = np.searchsorted(list_sizes[order].cumsum(), k + 1) + 1
        yield order[:num_closest] if closest else order[num_closest : quantizer.probes]


def _pack_shards(
    rotation: np.ndarray, scan: DimensionScan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = [members.values for members in batch["members"]]
        originals = [_to_matrix(shard.field("vector")) for shard in shards]
        yield pa.record_batch(
            {
                "list": batch["list"],
                "shard": batch["shard"],
                "ids": [shard.field("vec_id").to_numpy() for shard in shards],
                "originals": [matrix.ravel() for matrix in originals],
                "blocks": [
                    scan.column_blocks(matrix, rotation).ravel() for matrix in originals
                ],
            }
        )


def _scan_query_shard_pairs(
    quantizer: Quantizer, config: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, *shard in zip(*batch.columns):
            ids, originals, blocks = (column.values.to_numpy() for column in shard)
            originals = originals.reshape(len(ids), -1)
            blocks = blocks.reshape(-1, len(ids), config.scan.block_width)
            batch_size = max(_COORDINATES_PER_BATCH // originals.size, 1)
            for start in range(0, len(queries), batch_size):
                query_batch = queries.values[start : start + batch_size]
                yield _scan_shard(
                    query_batch, ids, originals, blocks, quantizer.rotation, config
                )


def _scan_shard(
    queries: pa.StructArray,
    ids: np.ndarray,
    originals: np.ndarray,
    blocks: np.ndarray,
    rotation: np.ndarray,
    config: SearchConfig,
) -> pa.RecordBatch:
    """Return each query's top ``k`` unpruned candidates in a shard, scored on the original vectors."""
    query_ids = queries.field("query_id").to_numpy()
    vectors = _to_matrix(queries.field("vector"))
    query_blocks = config.scan.column_blocks(vectors, rotation)
    radii = queries.field("radius").to_numpy()
    query_idx, candidate_idx = config.scan.within_radius(
        query_blocks, blocks, radii, len(rotation)
    )
    scores = np.linalg.norm(vectors[query_idx] - originals[candidate_idx], axis=1)
    order = np.lexsort((ids[candidate_idx], scores, query_idx))
    order = order[(query_ids[query_idx] != ids[candidate_idx])[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
        < config.k
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[candidate_idx[top_k]],
            "score": scores[top_k],
        }
    )
