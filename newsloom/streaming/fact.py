"""Incremental maintenance of the fact table from a stream of new and revised articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from newsloom.jobs.merges import fact_table, move_counts
from newsloom.operators.categories import CategoryDictionary
from newsloom.operators.joins import lookup
from newsloom.operators.revisions import get_superseding_rows
from newsloom.schemas import AUTHORS_TYPE, ID_RANGE
from newsloom.sinks.keyed_table import KeyedTable
from newsloom.workspace import scratch_scope, store

_CONTRIBUTION_SCHEMA = (
    f"id bigint, updated_at string, delivery_no bigint, news_site string, authors {AUTHORS_TYPE}, "
    "category string"
)


class IncrementalFact:
    """Maintains ``fact``, the counts over the latest version of each article.

    A second table tracks each article's contribution so that a revision can
    retract it exactly. Both tables are committed under the batch number and
    read as of before that batch, which makes replaying a batch idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dictionary: CategoryDictionary
    ):
        self.spark = spark
        self.dictionary = dictionary
        self.fact = fact_table(spark, f"{folder}/fact")
        self._contributions = KeyedTable(
            spark, f"{folder}/contributions", _CONTRIBUTION_SCHEMA, ["id"], ID_RANGE
        )

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        """Build a stream writer that updates the fact table from ``feed_df``."""
        projected_df = feed_df.select(
            "id", "updated_at", "delivery_no", "news_site", "authors", "summary"
        )
        return projected_df.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the fact and contribution tables."""
        with scratch_scope(self.spark):
            pruned_df = self._contributions.read(before=batch_no, near=batch_df)
            existing_df = store(
                lookup(pruned_df, batch_df.select("id").distinct(), ["id"], "semi")
            ).frame
            classified_df = self.dictionary.classify(
                get_superseding_rows(batch_df, existing_df)
            )
            upserts = store(classified_df.drop("summary"))
            superseded_df = lookup(
                existing_df, upserts.frame.select("id"), ["id"], "semi", upserts.size
            )
            move_counts(self.fact, superseded_df, upserts.frame, batch_no)
            self._contributions.apply(upserts.frame, commit_no=batch_no)
