"""The history table: bylines stored as Parquet, partitioned by publication year."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom import filesystem
from newsloom.functions.times import PUBLISHED, extract_year
from newsloom.operators.enrich import ENRICHED_COLUMNS
from newsloom.operators.joins import lookup
from newsloom.operators.partitions import limit_split_size
from newsloom.workspace import MaterializedTable, store

HISTORY_COLUMNS = dict.fromkeys(ENRICHED_COLUMNS, "string") | {
    "id": "bigint",
    "published_at": "timestamp_ntz",
    "year": "bigint",
}

# The history table is mostly text. Small row groups let large files be split across tasks.
HISTORY_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}


def year_folder(year: int | None) -> str:
    """Return Spark's partition directory name for ``year``."""
    return f"year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"


def with_publication_year(df: DataFrame) -> DataFrame:
    """Parse ``published_at`` as a timestamp and add a ``year`` column; both may be null."""
    return df.withColumn("published_at", F.expr(PUBLISHED)).selectExpr(
        "*", f"{extract_year('published_at')} AS year"
    )


def year_partition_filter(years: set[int | None]) -> str:
    """Build a partition-pruning predicate for the given years."""
    in_list = ", ".join(str(year) for year in sorted(years - {None})) or "NULL"
    return f"coalesce(year IN ({in_list}), false) OR (year IS NULL AND {None in years})"


@dataclass(frozen=True)
class History:
    """A history table with an explicit schema, so it can be read even when empty."""

    spark: SparkSession
    folder: str
    schema: StructType

    @classmethod
    def write(cls, df: DataFrame, folder: str) -> Self:
        """Overwrite the table in ``folder`` with ``df``, truncating partitions with no new rows.

        New files are staged and committed at the end, so a failed write preserves existing data.
        """
        history = cls(df.sparkSession, folder, with_publication_year(df).schema)
        old_partitions = {
            name
            for name in filesystem.children(history.spark, folder)
            if "year=" in name
        }
        observation = Observation()
        history._swap_in(
            with_publication_year(df).observe(
                observation, F.expr("collect_set(struct(year)) AS years")
            )
        )
        if old_partitions:
            history._empty(
                old_partitions
                - {year_folder(year) for (year,) in observation.get["years"]}
            )
        return history

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an existing history table."""
        df = spark.read.parquet(folder).withColumn("year", F.expr("bigint(year)"))
        return cls(spark, folder, df.schema)

    def read(self) -> DataFrame:
        """Read the full table. Filtering on ``year`` enables partition pruning."""
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def latest_year(self) -> int | None:
        """Return the latest non-empty year without scanning earlier partitions."""
        folders = filesystem.children(self.spark, self.folder)
        names = (folder.removeprefix("year=") for folder in folders)
        years = sorted(
            (int(name) for name in names if name.lstrip("-").isdigit()), reverse=True
        )
        df = self.read()
        return next(
            (year for year in years if not df.filter(f"year = {year}").isEmpty()), None
        )

    def replace_articles(self, ids: DataFrame, df: DataFrame) -> set[int | None]:
        """Replace all rows matching ``ids`` with ``df`` and return the rewritten years.

        Other partitions are left untouched. The call is idempotent, so it is
        safe to retry after a failure.
        """
        changed_ids = store(ids.select("id"))
        incoming_df = with_publication_year(df).select(*self.schema.names)
        has_rows_by_year = self._touched_years(changed_ids, incoming_df)

        existing_df = self.read().filter(year_partition_filter(set(has_rows_by_year)))
        unchanged_df = lookup(
            existing_df, changed_ids.frame, ["id"], "anti", changed_ids.size
        )
        self._swap_in(unchanged_df.unionByName(incoming_df))
        self._empty(
            year_folder(year)
            for year, has_rows in has_rows_by_year.items()
            if not has_rows
        )
        return set(has_rows_by_year)

    def _swap_in(self, df: DataFrame) -> None:
        writer = df.write.options(
            partitionOverwriteMode="dynamic", **HISTORY_WRITE_OPTIONS
        )
        with limit_split_size(self.spark):
            writer.parquet(self.folder, "overwrite", "year")

    def _empty(self, partitions: Iterable[str]) -> None:
        """Truncate partitions explicitly, since dynamic overwrite skips those with no new rows."""
        empty_df = self.spark.read.schema(self.schema).parquet().drop("year").limit(0)
        for name in partitions:
            empty_df.write.parquet(f"{self.folder}/{name}", "overwrite")

    def _touched_years(
        self, ids: MaterializedTable, incoming_df: DataFrame
    ) -> dict[int | None, bool]:
        """Map each year with deletes or inserts to whether it has any rows afterwards.

        Years have four digits, which bounds the result collected to the driver.
        """
        deletes_df = ids.frame.withColumn("leaves", F.lit(True))
        years_df = (
            lookup(
                self.read().select("id", "year"), deletes_df, ["id"], "left", ids.size
            )
            .selectExpr(
                "year", "leaves IS NOT NULL AS changes", "leaves IS NULL AS remains"
            )
            .union(incoming_df.selectExpr("year", "true", "true"))
            .groupBy("year")
            .agg(
                F.expr("bool_or(changes) AS changes"),
                F.expr("bool_or(remains) AS remains"),
            )
        )
        return {row.year: row.remains for row in years_df.filter("changes").collect()}
