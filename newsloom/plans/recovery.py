"""Fault injection to exercise the pipeline's recovery from read and write failures."""

from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newsloom.concurrency import run_together
from newsloom.jobs.landing import land_rows
from newsloom.jobs.retries import StepFailedError, StepRunner
from newsloom.jobs.warehouse import Targets, load_warehouse
from newsloom.operators.star import FACT, Star
from newsloom.schemas import to_ddl
from newsloom.sinks.history import HISTORY_COLUMNS
from newsloom.sources.catalog import read_table
from newsloom.sources.landing import read_lines
from newsloom.sources.tables import Tables
from newsloom.workspace import new_folder

_STEPS = ("landing", "read", "history", "fact")
_OUTCOMES = (
    "run_no bigint, step_name string, outcome string, attempts bigint, row_count bigint"
)


def retry_passing_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline three times with injected failures; report step outcomes and row counts.

    In run 1, every step fails twice. In run 2, the history write exhausts its retries and must
    leave the existing history intact. In run 3, the star schema store refuses one connection.
    """
    tables = Tables(spark, data_dir)
    articles = tables.for_text_work()
    enricher = tables.enricher()
    landing_dir = new_folder(spark, "landing")
    table = "retried_articles"
    targets = Targets.below(spark, new_folder(spark, "warehouse"))
    runners = (
        _FaultInjector(failures=dict.fromkeys(_STEPS, 2)),
        _FaultInjector(failures={"history": StepRunner.attempts}),
        _FaultInjector(failures={"fact": 1}, breaks_writes=False),
    )
    outcomes = []
    for run_no, runner in enumerate(runners, start=1):
        with suppress(StepFailedError):
            runner.run(
                "landing",
                partial(land_rows, landing=landing_dir, table=table),
                articles,
            )
            load_warehouse(spark, table, enricher, targets, runner)
        step_outputs = (
            read_lines(spark, landing_dir),
            read_table(spark, table),
            spark.read.schema(to_ddl(HISTORY_COLUMNS)).parquet(targets.history),
            targets.star.read(FACT),
        )
        outcomes += (
            (
                run_no,
                step,
                runner.outcomes.get(step, "skipped"),
                runner.tries[step],
                count,
            )
            for step, count in zip(
                _STEPS, run_together(spark, (df.count for df in step_outputs))
            )
        )
    return spark.createDataFrame(outcomes, _OUTCOMES)


@dataclass
class _FaultInjector(StepRunner):
    """Step runner that fails a step's first ``failures[step]`` attempts mid-write or on connect."""

    wait_seconds: float = 0.0
    failures: Mapping[str, int] = field(default_factory=dict)
    breaks_writes: bool = True

    def attempt[T](
        self, step: str, action: Callable[..., T], *inputs: DataFrame | Star
    ) -> T:
        if self.tries[step] > self.failures.get(step, 0):
            return action(*inputs)
        if inputs and self.breaks_writes:
            return action(*map(_with_failing_task, inputs))
        raise ConnectionRefusedError("connection refused on purpose")


def _with_failing_task(rows: DataFrame | Star) -> DataFrame | Star:
    """Append a partition whose task fails, so that earlier tasks leave a partial write."""
    if isinstance(rows, Star):
        return replace(rows, fact=_with_failing_task(rows.fact))
    dummy_df = rows.sparkSession.range(1, numPartitions=1)
    failing_df = dummy_df.filter(
        "id = bigint(raise_error('broken off on purpose'))"
    ).drop("id")
    return rows.unionByName(failing_df, allowMissingColumns=True)
