"""Helpers for temporarily overriding Spark session config and running queries concurrently."""

from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from newsloom.plans.index import Query
from newsloom.workspace import store

MAX_CONCURRENT_QUERIES = 6

# Force the large-input plans: disable broadcasts and partition coalescing, and salt hot keys.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.newsloom.broadcastBytes": -1,
    "spark.newsloom.broadcastEntries": 0,
    "spark.newsloom.hotKeyRows": 2,
}


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set Spark config values.

    Keys are unset on exit rather than restored, so use only keys the session does not already set.
    """
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)


class ConcurrentQueryResults:
    """Results of queries run concurrently, since one query on small tables leaves most cores idle."""

    def __init__(self, spark: SparkSession, runs: Iterable[tuple[Query, str]]):
        def run_query(query: Query, data_dir: str) -> DataFrame:
            return store(query(spark, data_dir)).frame

        with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
            self._runs: dict[tuple, Future] = {
                run: pool.submit(run_query, *run) for run in runs
            }

    def of(self, query: Query, data_dir: str) -> DataFrame:
        """Return the result of `query` on `data_dir`, re-raising its exception if it failed."""
        return self._runs[query, data_dir].result()
