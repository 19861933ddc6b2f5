"""Append each extract's facts exactly once, even across job restarts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsloom import filesystem
from newsloom.operators.categories import CategoryDictionary
from newsloom.operators.revisions import first_deliveries
from newsloom.operators.star import fact_counts
from newsloom.schemas import FACT_COUNTS_SCHEMA
from newsloom.workspace import new_folder, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalFactTable:
    """A fact table partitioned by load, with a ledger of committed loads.

    Only committed loads are read. A retry overwrites the output of an interrupted attempt.
    """

    spark: SparkSession
    folder: str

    def finished(self) -> set[int]:
        """Return the committed load numbers from the ledger."""
        return {
            int(name)
            for name in filesystem.children(self.spark, f"{self.folder}/ledger")
        }

    def write(self, load_no: int, facts: DataFrame) -> None:
        """Write a load's rows. They are not visible to readers until ``finish`` is called."""
        facts.write.mode("overwrite").parquet(self._load_folder(load_no))

    def finish(self, load_no: int) -> None:
        """Commit a load by recording it in the ledger."""
        filesystem.touch(self.spark, f"{self.folder}/ledger/{load_no}")

    def read(self) -> DataFrame:
        """Read the rows of all committed loads."""
        reader = self.spark.read.schema(f"{FACT_COUNTS_SCHEMA}, load_no bigint")
        paths = [self._load_folder(load_no) for load_no in sorted(self.finished())]
        if paths:
            reader = reader.option("basePath", f"{self.folder}/facts")
        return reader.parquet(*paths).selectExpr("load_no", "* EXCEPT (load_no)")

    def _load_folder(self, load_no: int) -> str:
        return f"{self.folder}/facts/load_no={load_no}"


def get_load_numbers(df: DataFrame) -> list[int]:
    """Return the distinct load numbers in ascending order; there is one per extract run."""
    return sorted(row.load_no for row in df.select("load_no").distinct().collect())


def append_loads(
    feed: DataFrame,
    dictionary: CategoryDictionary,
    fact_table: IncrementalFactTable,
    check: Callable[[int], None] | None = None,
) -> list[int]:
    """Append the facts of every pending load in ascending order and return the load numbers.

    ``check`` is called with the load number after the write and before the
    commit. If it raises, the job stops and the load remains uncommitted.
    """
    committed = fact_table.finished()
    pending = [
        load_no for load_no in get_load_numbers(feed) if load_no not in committed
    ]
    if not pending:
        return []
    with scratch_scope(fact_table.spark):
        articles = _classify_by_load(
            feed.filter(feed.load_no.isin(pending)), dictionary
        )
        for load_no in pending:
            fact_table.write(
                load_no, fact_counts(articles.filter(f"load_no = {load_no}"))
            )
            if check is not None:
                check(load_no)
            fact_table.finish(load_no)
            log.info("Load %d is done", load_no)
    return pending


def _classify_by_load(feed: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Classify all loads in one pass and materialize them without text, partitioned by load."""
    projected_df = feed.select(
        "load_no", "id", "delivery_no", "summary", "news_site", "authors"
    )
    articles = dictionary.classify(first_deliveries(projected_df)).drop("summary")
    path = new_folder(feed.sparkSession, "classified")
    articles.write.partitionBy("load_no").parquet(path)
    return feed.sparkSession.read.schema(articles.schema).parquet(path)
