"""An append-only Parquet table with idempotent micro-batch writes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsloom import filesystem


def read_if_written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a stream's Parquet output, or return an empty DataFrame if none exists yet."""
    paths = [folder] if filesystem.exists(spark, folder) else []
    return spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by ``batch_no``; a retried batch overwrites its own partition."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch to its partition."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            f"{self.folder}/batch_no={batch_no}", "overwrite", list(self.partition_by)
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_no`` partition column."""
        return read_if_written(
            self.spark, self.folder, f"{self.schema}, batch_no bigint"
        )
