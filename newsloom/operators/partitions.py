"""Partition sizing: enough partitions to use all cores, each small enough to sort in memory."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from newsloom import filesystem
from newsloom.session import size_at_most

# Spark's minimum file split is 4 MB, so less than this per core leaves half the cores idle.
_BYTES_PER_CORE = 2 << 20

# Minimum input size that justifies the overhead of a separate task.
_BYTES_PER_TASK = 256 << 10

# Compressed text expands to about ten times its file size as rows in memory.
_SORTED_BYTES_PER_TASK = 24 << 20


def repartition_if_small(table: DataFrame, key: str) -> DataFrame:
    """Repartition a table of a few small files for parallelism. Larger tables are not shuffled."""
    spark = table.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = table.inputFiles()
    if 2 * len(files) > num_cores:
        return table
    total_bytes = sum(filesystem.size(spark, file) for file in files)
    num_partitions = min(total_bytes // _BYTES_PER_TASK, num_cores)
    if num_partitions <= len(files) or total_bytes >= num_cores * _BYTES_PER_CORE:
        return table
    return table.repartition(num_partitions, key)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the file split size so each task can sort its input without spilling.

    A partitioned write sorts each task's rows by the partition columns.
    """
    return size_at_most(
        spark, "spark.sql.files.maxPartitionBytes", _SORTED_BYTES_PER_TASK
    )
