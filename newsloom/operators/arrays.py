"""Count the elements of array columns without shuffling individual elements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import array_length, evaluate_once
from newsloom.settings import SHUFFLE_PARTITIONS

TILE_SIZE = 64


def count_elements(
    df: DataFrame, array_expr: str, output_col: str, keep: list[str]
) -> DataFrame:
    """Return one row per input row and distinct element of ``array_expr``, including null.

    The output has the ``keep`` columns, the element as ``output_col`` and its
    ``occurrences`` in the row, computed as its run length in the sorted array.
    """
    run_starts = """array_remove(
        transform(_sorted, (value, i) -> if(i > 0 AND value <=> _sorted[i - 1], -1, i)), -1)"""
    return (
        df.selectExpr(*keep, f"sort_array({array_expr}) AS _sorted")
        .selectExpr("*", f"{evaluate_once(run_starts)} AS _starts")
        .selectExpr("*", "posexplode(_starts) AS (_run, _start)")
        .selectExpr(
            *keep,
            f"_sorted[_start] AS {output_col}",
            "coalesce(get(_starts, _run + 1), size(_sorted)) - _start AS occurrences",
        )
    )


def count_cooccurrences(
    df: DataFrame, left: str, right: str, condition: str
) -> DataFrame:
    """Count the rows in which an element of array ``left`` co-occurs with one of array ``right``.

    Returns ``left`` and ``right`` as scalars with their ``count``, for the
    pairs that satisfy ``condition``. Pairs are generated within each row
    rather than by a join, so very frequent values cause no join skew.
    Long arrays are split into tiles, which are deduplicated and then
    repartitioned across all tasks so that each distinct tile is exploded once.
    """
    num_pairs = f"{array_length(left)} * {array_length(right)}"
    small_rows = df.filter(f"{num_pairs} <= {TILE_SIZE**2}").selectExpr(
        left, right, "1L AS count"
    )
    tiles = (
        df.filter(f"{num_pairs} > {TILE_SIZE**2}")
        .selectExpr(f"explode({_blocks(left)}) AS {left}", right)
        .selectExpr(left, f"explode({_blocks(right)}) AS {right}")
        .groupBy(left, right)
        .count()
        .repartition(SHUFFLE_PARTITIONS.of(df.sparkSession), left, right, "count")
    )
    return (
        small_rows.unionByName(tiles)
        .withColumn(left, F.explode(left))
        .withColumn(right, F.explode(right))
        .filter(condition)
        .groupBy(left, right)
        .agg(F.expr("sum(count) AS count"))
    )


def _blocks(array_expr: str) -> str:
    starts = f"sequence(1, size({array_expr}), {TILE_SIZE})"
    return f"transform({starts}, start -> slice({array_expr}, start, {TILE_SIZE}))"
