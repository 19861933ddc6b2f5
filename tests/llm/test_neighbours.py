"""Tests for approximate nearest neighbour search against brute force."""

import math
import re

import numpy as np
import pytest

from newsloom.llm.dimension_scan import DimensionScan, Quantizer
from newsloom.llm.neighbours import SearchConfig, find_nearest_neighbours
from newsloom.llm.queries import embedding_neighbours, read_table
from tests.comparing import physical_plan
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10, asserting exact scores and ordered ranks. IDs index into ``vectors``."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        query_rows = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in query_rows] == list(range(1, 11))
        assert [row.score for row in query_rows] == pytest.approx(
            sorted(distances[row.vec_id] for row in query_rows), rel=1e-12
        )
        hits += len(
            {row.vec_id for row in query_rows}
            & set(distances.argsort(kind="stable")[:10])
        )
    return hits / (10 * len(query_ids))


def test_query_meets_recall_target(spark, large_dir):
    rows = read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    neighbours = embedding_neighbours(spark, large_dir).collect()
    assert recall(neighbours, vectors, range(0, len(vectors), 100)) >= 0.93


def test_shards_skewed_vectors_and_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 21))[rng.integers(12, size=900)]
    vectors += rng.normal(0, 0.1, vectors.shape)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    config = SearchConfig(shard_rows=40, party_rows=7)
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), config
    ).collect()
    assert recall(neighbours, vectors, range(0, 900, 20)) >= 0.93
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 60] == list(
        range(0, 30, 3)
    )


def test_joins_query_batches_to_shards_without_broadcast(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 8))
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    plan = physical_plan(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"))
    )
    assert re.findall(r"(\w+Join) \[list#", plan) == ["SortMergeJoin"]


def test_scan_prunes_distant_candidates_before_last_block():
    rng = np.random.default_rng(1)
    vectors = np.vstack([rng.normal(0, 0.1, (50, 64)), rng.normal(0, 0.3, (500, 64))])
    rotation = Quantizer.fit(vectors, lists=2, k=10, recall=0.9, seed=0).rotation
    scan = DimensionScan()
    blocks = scan.column_blocks(vectors, rotation)
    radius = np.linalg.norm(vectors[:50] - vectors[0], axis=1).max(keepdims=True)
    half_scan_candidates = scan.within_radius(blocks[:2, :1], blocks[:2], radius, 64)[1]
    assert len(half_scan_candidates) < 80
    assert scan.within_radius(blocks[:, :1], blocks, radius, 64)[1].tolist() == list(
        range(50)
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [4.0, 4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=3), (None, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert sorted(result_df.collect()) == [(0, 1, 1, 2.0), (0, 2, 2, 5.0)]
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    assert (
        find_nearest_neighbours(vectors_df.limit(1), vectors_df.limit(1)).collect()
        == []
    )
    assert (
        find_nearest_neighbours(vectors_df.limit(0), vectors_df).dtypes
        == result_df.dtypes
    )
