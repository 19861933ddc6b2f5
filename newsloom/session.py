"""SparkSession setup for the CLI, and configuration the library requires in any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of treating the object as malformed.

    Every JSON reader calls this, so results do not depend on how the session was created.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def configure_state_store(spark: SparkSession) -> None:
    """Default to the RocksDB state store, since late data is never dropped and state grows."""
    if spark.conf.get(f"{_STATE_STORE}.providerClass", None) is None:
        spark.conf.set(f"{_STATE_STORE}.providerClass", _ROCKSDB)
        spark.conf.set(f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled", "true")


@contextmanager
def size_at_most(spark: SparkSession, key: str, limit: int) -> Iterator[None]:
    """Temporarily cap a Spark size setting at ``limit`` bytes for jobs inside the block."""
    original = spark.conf.get(key)
    if (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(original)
        <= limit
    ):
        yield
        return
    spark.conf.set(key, limit)
    try:
        yield
    finally:
        spark.conf.set(key, original)


def build_session(
    app_name: str, master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value from spark-submit.

    The Spark UI is disabled unless enabled in ``options``.
    """
    settings = {"spark.ui.enabled": "false", **(options or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    if not spark.sparkContext.getConf().contains("spark.sql.session.timeZone"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    allow_duplicate_json_keys(spark)
    configure_state_store(spark)
    return spark
