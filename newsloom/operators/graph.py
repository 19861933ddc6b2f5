"""Iterative graph algorithms. Every step is a partial aggregate or a skew-safe join."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import lookup
from newsloom.workspace import MaterializedTable, store

# A task contracts this many edges at a time.
_EDGES_PER_CHUNK = 500_000

# Number of PageRank iterations between checkpoints that truncate the lineage.
_CHECKPOINT_INTERVAL = 5


def connected_components(
    edges: DataFrame,
    source_size: int | None = None,
    share_edges: int = _EDGES_PER_CHUNK,
) -> MaterializedTable:
    """Map each ``node`` to its ``root``, the minimum node of its connected component.

    ``edges`` holds undirected edges in the columns ``node`` and ``other``. Roots
    have no output row of their own. ``source_size`` is passed to ``store``.

    Each task contracts chunks of about ``share_edges`` edges. If components still
    span chunks, leaves are set aside and the rest is processed recursively after
    a large-star and a small-star step (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), which keep the recursion shallow even for long chains.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    unique_edges = store(_distinct_edges(oriented_edges), source_size)
    num_chunks = unique_edges.rows // share_edges + 1
    contract = partial(_contract_edges, share_edges)
    contracted = store(
        unique_edges.frame.coalesce(num_chunks).mapInArrow(
            contract, unique_edges.frame.schema
        )
    )
    if num_chunks == 1:
        return contracted

    nodes = store(
        contracted.frame.selectExpr(
            "stack(2, node, root, root, node) AS (node, neighbour)"
        )
        .groupBy("node")
        .agg(
            F.expr("least(node, min(neighbour)) AS lowest"),
            F.expr("count(*) AS degree"),
        ),
        contracted.size,
        unsettled=F.expr("count_if(lowest < node AND degree > 1)"),
    )
    if not nodes.totals["unsettled"]:
        return contracted

    leaves = nodes.frame.filter("lowest < node AND degree = 1")
    core_edges = lookup(
        contracted.frame, leaves.select("node"), ["node"], "anti", nodes.size
    )
    roots = connected_components(
        _small_star(_large_star(core_edges, nodes)), contracted.size, share_edges
    )
    leaf_roots = lookup(
        leaves, roots.frame.toDF("lowest", "root"), ["lowest"], "left", roots.size
    )
    return store(
        roots.frame.union(leaf_roots.selectExpr("node", "coalesce(root, lowest)"))
    )


def _large_star(edges: DataFrame, nodes: MaterializedTable) -> MaterializedTable:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.frame.selectExpr("node AS root", "lowest")
    joined = lookup(edges, min_neighbours, ["root"], size_bound=nodes.size)
    return store(
        _distinct_edges(joined.selectExpr("node", "lowest AS root")), nodes.size
    )


def _small_star(edges: MaterializedTable) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.frame.groupBy("node").agg(F.expr("min(root) AS lowest"))
    joined = lookup(edges.frame, min_neighbours, ["node"], size_bound=edges.size)
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS other")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != root").distinct()


def _contract_edges(
    share_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's edges with one from every non-root node to its local component root."""
    for chunk in _chunk_batches(batches, share_edges):
        endpoints = pa.chunked_array(
            [batch[column] for column in ("node", "root") for batch in chunk]
        )
        nodes = endpoints.unique().sort()
        left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
        star_edges = pa.record_batch({"node": nodes, "root": nodes.take(roots)})
        yield star_edges.filter(roots != np.arange(len(nodes)))


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield chunk
            chunk, row_count = [], 0
    if chunk:
        yield chunk


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank per non-null ``node`` over edges of ``source``, ``target`` and ``weight``.

    Scores start uniform and sum to 1. Dangling nodes distribute their score uniformly.

    Each score is the node's incoming contributions plus a common base score that
    brings the total to 1. A null sentinel node holds the base score: its edges
    are the subtotals of the other edges. Each iteration therefore needs one
    join and one aggregation, with nothing collected to the driver in between.
    """
    all_nodes = store(nodes.selectExpr("node", "0d AS amount"))
    uniform_score = 1 / max(all_nodes.rows, 1)
    weighted_edges = store(edges)
    out_weights = weighted_edges.frame.groupBy("source").agg(
        F.expr("sum(weight) AS given")
    )
    transitions = store(
        lookup(
            weighted_edges.frame,
            out_weights,
            ["source"],
            size_bound=weighted_edges.size,
        )
        .cube(F.expr("source AS node"), "target")
        .agg(F.expr(f"sum({damping}d * weight / given) AS share"))
    ).frame

    inflow_expr = "sum(share * amount)"
    score_expr = F.expr(
        f"if(target IS NULL, (1 - {inflow_expr}) * {uniform_score!r}d, {inflow_expr}) AS amount"
    )
    contributions = transitions.filter("node IS NULL").withColumn(
        "amount", F.lit(uniform_score)
    )
    for iteration in range(1, iterations):
        scores = contributions.groupBy("target").agg(score_expr).toDF("node", "amount")
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = store(scores).frame
        contributions = lookup(transitions, scores, ["node"], size_bound=all_nodes.size)

    final_scores = store(
        contributions.groupBy("target").agg(score_expr).toDF("node", "amount"),
        base=F.expr(
            f"coalesce(max(if(node IS NULL, amount, NULL)), {uniform_score!r}d)"
        ),
    )
    scored = lookup(
        all_nodes.frame.select("node"),
        final_scores.frame,
        ["node"],
        "left",
        final_scores.size,
    )
    return scored.selectExpr(
        "node", f"coalesce(amount, 0) + {final_scores.totals['base']!r}d AS score"
    )
