"""Tests for incremental warehouse loads and pipeline retries under injected failures."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from newsloom.jobs.incremental import IncrementalWarehouse
from newsloom.plans import recovery, warehouse
from newsloom.sinks.keyed_table import KeyedTable
from tests.builders import article, articles, build_feed
from tests.comparing import assert_rows_equal, physical_plan


def test_load_moves_revised_rows_between_partitions_atomically(spark, odd, tmp_path):
    job = IncrementalWarehouse(spark, str(tmp_path), odd.enricher())
    initial = (
        article(n, name, published_at=f"202{n}-05-01")
        for n, name in enumerate(["Cy", "Bo"])
    )
    job.apply(articles(spark, *initial))
    updates_df = build_feed(
        spark, article(1, "Al", None), article(0, "Stale", updated_at="2000-01-01")
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "apply", lambda *args, **kwargs: 1 / 0)
        job.apply(updates_df)
    assert_rows_equal(
        job.outputs()["history"].select("author_name"), [("Cy",), ("Bo",)]
    )

    assert [job.apply(updates_df), job.apply(updates_df)] == [1, 2]
    assert not (tmp_path / "history" / "run=1" / "year=2020").exists()
    outputs = job.outputs()
    history_df = outputs["history"].select("id", "author_name", "year")
    assert_rows_equal(history_df, [(0, "Cy", 2020), (1, "Al", 2024), (1, None, 2024)])
    assert_rows_equal(outputs["autor"], [("Bo", 1), ("Cy", 2), (None, 3), ("Al", 4)])
    assert_rows_equal(outputs["hechos"], [(2, 1, 1, 1, 2, 2), (4, 1, 1, 1, 2, 2)])
    expected_trend = [
        (datetime(2020, 5, 1), "alpha", 1),
        (datetime(2024, 5, 1), "alpha", 2),
    ]
    assert_rows_equal(outputs["trend_by_month"], expected_trend)
    assert_rows_equal(outputs["source_activity"], [("Orbit", 3)])


def test_load_does_not_shuffle_unchanged_history_rows(
    spark, odd, tmp_path, monkeypatch
):
    job = IncrementalWarehouse(spark, str(tmp_path), odd.enricher())
    job.apply(articles(spark, article(0, "Cy"), article(1, "Bo")))
    plans = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, *args):
        plans[path] = physical_plan(writer._df)
        original_write(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    job.apply(build_feed(spark, article(1, "Al")))
    plan_above_scan = plans[f"{tmp_path}/history/run=1"].partition("FileScan")[0]
    assert "LeftAnti" in plan_above_scan and "Exchange" not in plan_above_scan
    assert_rows_equal(
        job.outputs()["history"].select("id", "author_name"), [(0, "Cy"), (1, "Al")]
    )


def test_retries_do_not_lose_or_duplicate_rows(spark, odd, odd_dir):
    landed_count = odd.read("articles").count()
    history_count = warehouse.enrich_articles(spark, odd_dir).count()
    fact_count = warehouse.build_star_schema(spark, odd_dir).count()
    step_counts = {
        "landing": landed_count,
        "read": landed_count,
        "history": history_count,
        "fact": fact_count,
    }
    expected = [
        (1, step, "done", 3, row_count) for step, row_count in step_counts.items()
    ]
    expected += [
        (run, step, "done", 1, landed_count)
        for run in (2, 3)
        for step in ("landing", "read")
    ]
    expected += [
        (2, "history", "failed", 3, history_count),
        (2, "fact", "skipped", 0, fact_count),
    ]
    expected += [
        (3, "history", "done", 1, history_count),
        (3, "fact", "done", 2, 2 * fact_count),
    ]
    assert_rows_equal(recovery.retry_passing_failures(spark, odd_dir), expected)
