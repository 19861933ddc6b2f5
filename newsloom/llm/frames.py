"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import lookup
from newsloom.workspace import MaterializedTable

# Content hash that identifies a text regardless of its id. Null is treated as the empty string.
TEXT_DIGEST = "unhex(md5(coalesce(text, '')))"

# Small enough for the arrays built from one slice to fit in the CPU cache.
SLICE_BYTES = 1 << 18

_ROWS_PER_BATCH = 256

TextFunction = Callable[[list[bytes]], pa.Array]


def pack_rows(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with working columns."""
    working_columns = (
        F.expr(column) if isinstance(column, str) else column for column in columns
    )
    return documents.select(F.struct("*").alias("row"), *working_columns)


def unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Undo ``pack_rows`` and add ``extra_columns``, replacing any columns of the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return df.select(
        *(columns | {name.lower(): F.col(name) for name in extra_columns}).values()
    )


def join_stored(
    df: DataFrame, table: MaterializedTable, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized table, broadcasting it if it is small and salting hot keys otherwise."""
    return lookup(df, table.frame, on, how, table.size)


def draw(seed: int, *columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) / 2**53


def take_lowest_ranked(
    df: DataFrame, rank: Column, count: int, *tie_breakers: str
) -> DataFrame:
    """Return up to ``count`` rows with the lowest ``rank`` (a ``draw`` times the total row count).

    Higher ranks are filtered out first; otherwise every task would send ``count`` rows to one task.
    """
    return df.filter(rank < 2 * count).orderBy(rank, *tie_breakers).limit(count)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(*batch.slice(start, _ROWS_PER_BATCH).to_pydict().values())


def map_texts(
    make_function: Callable[[], TextFunction],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a column from ``text`` with an Arrow UDF, one slice of complete texts at a time.

    ``make_function`` is called once per task. The function it returns receives the texts as UTF-8
    bytes, with nulls as empty, and must return one value per text.
    """

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_fn = make_function()
        for batch in batches:
            yield pa.concat_arrays(
                [text_fn(texts) for texts in _iter_slices(batch, slice_bytes)]
            )

    return map_batches(F.expr("binary(coalesce(text, ''))"))


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[list[bytes]]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end].to_pylist()
