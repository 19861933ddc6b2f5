"""Deduplication, top-k and row numbering without shuffling a large group into one task."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import literal
from newsloom.workspace import MaterializedTable, store

# Up to this k, Spark prunes each group to k rows per partition before the shuffle.
MAX_PRUNED_TOP = 1000


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key by the expressions in ``order_by``, with nulls sorted first.

    Partial aggregation means each task shuffles one row per key, regardless of duplicates.
    """
    return _select_per_key(rows, keys, order_by, "min_by")


def last_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the last row per key by the expressions in ``order_by``, with nulls sorted first."""
    return _select_per_key(rows, keys, order_by, "max_by")


def _select_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, agg_func: str
) -> DataFrame:
    value_cols = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    agg_expr = F.expr(
        f"{agg_func}(struct({value_cols}), struct({order_by})) AS _picked"
    )
    columns = (name if name in keys else f"_picked.`{name}`" for name in rows.columns)
    return rows.groupBy(*keys).agg(agg_expr).selectExpr(*columns)


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: str, k: int, rank_col: str
) -> DataFrame:
    """Keep each group's top ``k`` rows by the SQL ``order_by``, ranked from 1 in ``rank_col``."""
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}"
    top_rows = rows.selectExpr(
        "*", f"row_number() OVER ({window}) AS {rank_col}"
    ).filter(f"{rank_col} <= {k}")
    return top_rows.withColumn(rank_col, F.expr(f"bigint({rank_col})"))


def number_rows(
    rows: DataFrame, order_by: Sequence[str], output_col: str, within: str | None = None
) -> MaterializedTable:
    """Add row numbers 1 to n as ``output_col``, sorted by the ``order_by`` columns, nulls first.

    ``row_number`` would sort everything in one task. Here the sort is range
    partitioned, and only per-partition row counts are collected to compute
    offsets. ``within`` names a non-null, low-cardinality string column;
    numbering restarts for each of its values.
    """
    ordered = rows.orderBy(within, *order_by) if within else rows.orderBy(*order_by)
    materialized = store(
        ordered.selectExpr(
            "*",
            f"{within} AS _series" if within else "'' AS _series",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _slot",
        )
    )
    partition_stats = (
        materialized.frame.groupBy("_series", "_part")
        .agg(F.min("_slot"), F.count("*"))
        .collect()
    )

    num_partitions = 1 + max((stats["_part"] for stats in partition_stats), default=0)
    offsets: dict[str, list[int]] = defaultdict(lambda: [0] * num_partitions)
    running_counts: dict[str, int] = defaultdict(int)
    for group, partition_id, first_id, count in sorted(partition_stats):
        offsets[group][partition_id] = running_counts[group] + 1 - first_id
        running_counts[group] += count

    row_number_expr = f"_slot + {literal(offsets, 'map<string, array<bigint>>')}[_series][_part] AS {output_col}"
    return MaterializedTable(
        materialized.frame.select(*rows.columns, F.expr(row_number_expr)),
        materialized.rows,
        materialized.size,
        {},
    )
