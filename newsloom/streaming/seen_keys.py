"""Cross-batch deduplication that tracks seen keys in files instead of the state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.joins import lookup
from newsloom.schemas import ID_RANGE, to_ddl
from newsloom.streaming.batch_log import BatchLog
from newsloom.workspace import store


class SeenKeys:
    """An index of keys that include ``id``, partitioned by id range for partition pruning."""

    def __init__(self, spark: SparkSession, folder: str, key_types: dict[str, str]):
        self._key = list(key_types)
        self._log = BatchLog(
            spark, folder, f"{to_ddl(key_types)}, id_range bigint", ["id_range"]
        )

    def admit(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Record keys not seen in earlier batches and return their rows. Expects one row per key."""
        incoming = store(df, ranges=F.expr(f"collect_set({ID_RANGE})"))
        new_df = incoming.compact
        if batch_no:
            pruned_df = self._log.read().filter(
                F.col("id_range").isin(*incoming.totals["ranges"])
            )
            seen_df = pruned_df.filter(f"batch_no < {batch_no}").select(*self._key)
            duplicates_df = lookup(
                seen_df, new_df.select(*self._key), self._key, "semi", incoming.size
            )
            new_df = lookup(new_df, duplicates_df, self._key, "anti", incoming.size)
        self._log.write(
            new_df.selectExpr(*self._key, f"{ID_RANGE} AS id_range"), batch_no
        )
        return new_df
