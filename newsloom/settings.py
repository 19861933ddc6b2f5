"""Tuning settings, read from the Spark session so that ``--conf`` can override them."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, None) or self.default)


# Broadcast threshold for a table's measured, uncompressed size.
BROADCAST_BYTES = IntSetting("spark.newsloom.broadcastBytes", 64 << 20)

# Maximum number of entries in a broadcast word list; larger lists are joined instead.
BROADCAST_ENTRIES = IntSetting("spark.newsloom.broadcastEntries", 250_000)

# Join keys with more rows than this are treated as skewed and split across tasks.
HOT_KEY_ROWS = IntSetting("spark.newsloom.hotKeyRows", 500_000)

SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

# Config key for the JDBC URL used in trial loads of the star schema.
JDBC_URL = "spark.newsloom.jdbcUrl"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode (e.g. ``local[8]``), running all tasks in one JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
