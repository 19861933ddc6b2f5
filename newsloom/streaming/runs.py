"""Run streaming queries with the available-now trigger and replay tables as streams."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from newsloom import filesystem

StreamJob = Callable[[DataFrame], DataStreamWriter]

# Caps the micro-batch size, which also limits the data one task can receive for any key.
MAX_BYTES_PER_BATCH = 16 << 30


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from ``checkpoint_dir``, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(
    table: DataFrame,
    order_col: str,
    job: StreamJob,
    folder: str,
    num_chunks: int = 3,
    in_order: bool = False,
) -> None:
    """Replay a stored table through a streaming job, for a backfill or a test run.

    The table is split into chunks by ranges of the integer column ``order_col``.
    For each chunk, the job resumes from its checkpoint and runs to completion.
    Large chunks are split into micro-batches in no particular order; with
    ``in_order``, a large table is split into more, smaller chunks instead.
    """
    low, high = table.selectExpr(f"min({order_col})", f"max({order_col})").first()
    if low is None:
        return
    staging_dir = f"{folder}/inbox"
    reader = table.sparkSession.readStream.schema(table.schema)
    if in_order:
        size_bytes = sum(
            filesystem.size(table.sparkSession, file) for file in table.inputFiles()
        )
        num_chunks = max(num_chunks, size_bytes // MAX_BYTES_PER_BATCH + 1)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    bounds = sorted(
        {low + (high + 1 - low) * i // num_chunks for i in range(num_chunks + 1)}
    )
    for start, stop in pairwise(bounds):
        chunk_df = table.filter(f"{order_col} BETWEEN {start} AND {stop - 1}")
        chunk_df.write.mode("append").parquet(staging_dir)
        run_available_now(job(reader.parquet(staging_dir)), f"{folder}/progress")
