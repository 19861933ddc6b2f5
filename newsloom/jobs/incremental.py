"""Incremental warehouse job that applies one load at a time without a full rebuild.

Each run writes only to its own directories: the affected year partitions of the history, new
dimension members, and the fact table and reports, which are derived from running counts. The
run becomes visible only when it finally commits the articles under its run number. A failed
run therefore has no visible effect, and the next run overwrites its output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom import filesystem
from newsloom.concurrency import run_together
from newsloom.jobs.warehouse import REPORT_GRAIN, REPORTS, report_counts
from newsloom.operators import star
from newsloom.operators.bylines import bylines
from newsloom.operators.enrich import ENRICHED_COLUMNS, Enricher
from newsloom.operators.joins import lookup
from newsloom.operators.partitions import limit_split_size
from newsloom.operators.revisions import get_superseding_rows, to_delivery_schema
from newsloom.operators.star import DIMENSIONS, FACT, GRAIN, Dimension
from newsloom.schemas import (
    ARTICLE_SCHEMA,
    ARTICLE_FIELDS,
    FACT_COUNTS_SCHEMA,
    ID_RANGE,
    to_ddl,
)
from newsloom.sinks.history import (
    HISTORY_COLUMNS,
    HISTORY_WRITE_OPTIONS,
    with_publication_year,
    year_folder,
)
from newsloom.sinks.keyed_table import KeyedTable
from newsloom.workspace import scratch_scope, store

_FACT_SCHEMA = to_ddl(dict.fromkeys(star.KEYS + star.MEASURES, "bigint"))
_REPORT_COUNTS_SCHEMA = (
    "published date, news_site string, category string, byline_count bigint"
)


class IncrementalWarehouse:
    """Single-writer warehouse of articles, history, star schema and reports under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, enricher: Enricher):
        self.spark = spark
        self.folder = folder
        self.enricher = enricher
        schema = f"{ARTICLE_SCHEMA}, delivery_no bigint, category string"
        self.articles = KeyedTable(
            spark, f"{folder}/articles", schema, ["id"], ID_RANGE
        )

    def apply(self, load_df: DataFrame) -> int:
        """Upsert one load of articles and return the zero-based run number.

        Only rows that become current are enriched, so stale and duplicate rows have no effect.
        On ``updated_at`` ties, rows with a ``delivery_no`` take precedence over rows without one.
        """
        run_no = self.articles.last_commit() + 1
        load_df = (
            load_df if "delivery_no" in load_df.columns else to_delivery_schema(load_df)
        )
        with scratch_scope(self.spark), limit_split_size(self.spark):
            existing_df = self.articles.read(near=load_df)
            superseding_df = get_superseding_rows(
                load_df.select(*ARTICLE_FIELDS, "delivery_no"), existing_df
            )
            upserts = store(self.enricher.dictionary.classify(superseding_df))
            upsert_ids = upserts.compact.select("id")
            replaced_df = lookup(existing_df, upsert_ids, ["id"], "semi", upserts.size)
            delta_columns = ("authors", "news_site", "category", "published_at")
            signed_df = upserts.compact.selectExpr(
                *delta_columns, "1L AS byline_count"
            ).union(replaced_df.selectExpr(*delta_columns, "-1"))
            deltas = store(
                with_publication_year(bylines(signed_df)),
                years=F.expr("collect_set(struct(year))"),
            )
            years = {year for (year,) in deltas.totals["years"]}
            unchanged_df = lookup(
                self._history(run_no - 1, years),
                upsert_ids,
                ["id"],
                "anti",
                upserts.size,
            )
            writes = (
                partial(
                    self._write_history, run_no, years, unchanged_df, upserts.compact
                ),
                partial(self._write_star, run_no, deltas.compact),
                partial(self._write_reports, run_no, deltas.compact),
            )
            run_together(self.spark, writes)
            self.articles.apply(upserts.compact, commit_no=run_no)
        return run_no

    def outputs(self, run_no: int | None = None) -> dict[str, DataFrame]:
        """Return history, dimensions, fact and reports by name as of a run (default: latest)."""
        run_no = self.articles.last_commit() if run_no is None else run_no
        return {
            "history": self._history(run_no),
            **{
                dimension.name: self._dimension(dimension, run_no)
                for dimension in DIMENSIONS
            },
            FACT: self._read(_FACT_SCHEMA, [self._path(FACT, run_no)]),
            **{
                name: self.spark.read.parquet(self._path(name, run_no))
                for name in REPORTS
            },
        }

    def _write_history(
        self,
        run_no: int,
        years: set[int | None],
        unchanged_df: DataFrame,
        upserts_df: DataFrame,
    ) -> None:
        enriched_df = bylines(self.enricher.annotator.annotate(upserts_df)).select(
            *ENRICHED_COLUMNS
        )
        path = self._path("history", run_no)
        # Unchanged rows are already partitioned by year, so rebalance only the new rows.
        # Without this, every run would fragment each year into many more small files.
        new_df = (
            with_publication_year(enriched_df).hint("rebalance", "year")
            if run_no
            else with_publication_year(enriched_df)
        )
        writer = unchanged_df.unionByName(new_df).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.options(**HISTORY_WRITE_OPTIONS).parquet(path, "overwrite", "year")
        # A partition that is now empty still needs a directory to supersede those of earlier runs.
        for year in years:
            filesystem.make_directory(self.spark, f"{path}/{year_folder(year)}")

    def _write_star(self, run_no: int, deltas_df: DataFrame) -> None:
        def extend_dimension(dimension: Dimension) -> None:
            existing_df = self._dimension(dimension, run_no - 1)
            new_members_df = star.new_members(
                existing_df, deltas_df.filter("byline_count > 0"), dimension
            )
            self._write(new_members_df, dimension.name, run_no)

        update_counts = partial(
            self._add_counts,
            "fact_counts",
            FACT_COUNTS_SCHEMA,
            GRAIN,
            deltas_df,
            run_no,
        )
        counts, *_ = run_together(
            self.spark,
            [update_counts, *(partial(extend_dimension, d) for d in DIMENSIONS)],
        )
        dimensions = {
            dimension: self._dimension(dimension, run_no) for dimension in DIMENSIONS
        }
        self._write(star.keyed_fact(counts, dimensions), FACT, run_no)

    def _write_reports(self, run_no: int, deltas_df: DataFrame) -> None:
        report_deltas_df = report_counts(deltas_df, "byline_count")
        counts = self._add_counts(
            "report_counts",
            _REPORT_COUNTS_SCHEMA,
            REPORT_GRAIN,
            report_deltas_df,
            run_no,
        )
        reports = (
            (build_report(counts, weight="byline_count"), name)
            for name, build_report in REPORTS.items()
        )
        run_together(
            self.spark, (partial(self._write, *report, run_no) for report in reports)
        )

    def _add_counts(
        self,
        name: str,
        schema: str,
        grain: list[str],
        deltas_df: DataFrame,
        run_no: int,
    ) -> DataFrame:
        previous_df = self._read(
            schema, [self._path(name, run_no - 1)] if run_no else []
        )
        combined_df = previous_df.union(deltas_df.select(*previous_df.columns))
        counts = combined_df.groupBy(*grain).agg(
            F.sum("byline_count").alias("byline_count")
        )
        self._write(counts.filter("byline_count > 0"), name, run_no)
        return self._read(schema, [self._path(name, run_no)])

    def _history(self, run_no: int, years: set[int | None] | None = None) -> DataFrame:
        """Read the latest version of each year partition as of ``run_no``."""
        run_paths = (self._path("history", number) for number in range(run_no + 1))
        latest_paths = {
            name: f"{run_path}/{name}"
            for run_path in run_paths
            for name in filesystem.children(self.spark, run_path)
            if name.startswith("year=")
        }
        partitions = (
            latest_paths
            if years is None
            else latest_paths.keys() & map(year_folder, years)
        )
        schema = f"{to_ddl(HISTORY_COLUMNS)}, run bigint"
        paths = [latest_paths[name] for name in partitions]
        read_options = {"basePath": f"{self.folder}/history"} if paths else {}
        return self._read(schema, paths, **read_options).select(*HISTORY_COLUMNS)

    def _dimension(self, dimension: Dimension, run_no: int) -> DataFrame:
        paths = [self._path(dimension.name, number) for number in range(run_no + 1)]
        return self._read(f"{dimension.member} string, {dimension.key} bigint", paths)

    def _path(self, name: str, run_no: int) -> str:
        return f"{self.folder}/{name}/run={run_no}"

    def _read(self, schema: str, paths: list[str], **options: str) -> DataFrame:
        df = self.spark.read.schema(schema).options(**options).parquet(*paths)
        return df if paths else df.limit(0)

    def _write(self, df: DataFrame, name: str, run_no: int) -> None:
        df.write.parquet(self._path(name, run_no), "overwrite")
