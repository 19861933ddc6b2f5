"""Streaming deduplication that tolerates skewed keys."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.session import configure_state_store


def deduplicate_stream(
    stream_df: DataFrame, keys: list[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on ``keys``, however late the duplicates arrive.

    In streaming, Spark shuffles all rows for a key to one task before dropping any
    duplicates, so each Arrow batch is deduplicated first. Only keys are sent to Python.
    """
    keys = keys or stream_df.columns
    configure_state_store(stream_df.sparkSession)

    @F.arrow_udf("boolean")
    def is_first_in_batch(key_values: pa.Array) -> pa.Array:
        row_indices = np.arange(len(key_values))
        indexed_keys = pa.Table.from_struct_array(key_values).append_column(
            "_row", [row_indices]
        )
        first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(np.isin(row_indices, first_rows["_row_min"]))

    is_first = is_first_in_batch.asNondeterministic()(F.struct(*keys))
    return stream_df.filter(is_first).dropDuplicates(keys)
