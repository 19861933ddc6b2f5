"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that is used twice, or that ends an iteration, is written there as
Parquet. That cuts its lineage, survives the loss of any executor, and yields
its exact size, which decides whether it may be broadcast.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    UserDefinedType,
    VariantType,
)

from newsloom import filesystem
from newsloom.settings import is_single_process

_FIELD_OVERHEAD_BYTES = 16
_BYTES_PER_FILE = 16 << 20
_BYTES_FOR_ONE_TASK = 4 << 20

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, only a single-process session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    folder = f"{shared_folder(spark)}/newsloom/{prefix}-{uuid.uuid4().hex}"
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories allocated by ``new_folder`` inside the block.

    DataFrames built inside the block must not be used after it exits.
    """
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            file_system, hadoop_path = filesystem.resolve(spark, folder)
            file_system.delete(hadoop_path, True)


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    size: int
    totals: dict[str, Any]

    @property
    def compact(self) -> DataFrame:
        """The DataFrame, coalesced to one partition if it is too small to benefit from a shuffle."""
        return (
            self.frame.coalesce(1) if self.size <= _BYTES_FOR_ONE_TASK else self.frame
        )


def store(
    df: DataFrame, source_size: int | None = None, **aggregates: Column
) -> MaterializedTable:
    """Materialize ``df`` as Parquet in the shared directory.

    ``aggregates`` are computed over all rows during the write, without an extra pass.
    ``source_size`` is the measured size of the upstream data in bytes. If it is given,
    a small table is written as one file per core instead of one per shuffle partition.
    """
    spark = df.sparkSession
    if source_size is not None:
        num_cores = spark.sparkContext.defaultParallelism
        df = df.coalesce(max(num_cores, source_size // _BYTES_PER_FILE))
    folder = new_folder(spark, "table")
    observation = Observation()
    df.observe(
        observation,
        F.expr("count(1) AS _rows"),
        F.expr(f"sum({row_size(df)}) AS _size"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    ).write.parquet(folder)
    metrics = dict(observation.get)
    row_count = metrics.pop("_rows")
    size_bytes = metrics.pop("_size") or 0
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(folder), row_count, size_bytes, metrics
    )


def row_size(df: DataFrame) -> str:
    """Return a SQL expression for the uncompressed size of a row in bytes."""
    terms = [f"{_FIELD_OVERHEAD_BYTES * len(df.columns)}L"]
    for field in df.schema:
        quoted_name = f"`{field.name}`"
        if isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({quoted_name}), 0)")
        elif isinstance(getattr(field.dataType, "elementType", None), NumericType):
            terms.append(
                f"{_FIELD_OVERHEAD_BYTES}L * coalesce(array_size({quoted_name}), 0)"
            )
        elif isinstance(field.dataType, VariantType) or not isinstance(
            field.dataType, AtomicType | UserDefinedType
        ):
            terms.append(f"coalesce(octet_length(string({quoted_name})), 0)")
    return " + ".join(terms)
