"""Rerun and failure tests for the history, keyed tables, database and load ledger."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from newsloom.jobs.loads import IncrementalFactTable, append_loads
from newsloom.operators.bylines import bylines
from newsloom.operators.revisions import to_delivery_schema
from newsloom.operators.sites import year_on_year
from newsloom.sinks.history import History
from newsloom.sinks.keyed_table import KeyedTable
from tests.builders import article, articles, build_feed
from tests.comparing import assert_rows_equal, get_data_file_mtimes
from tests.sessions import settings

LATER_TIMESTAMP = "2025-01-01T00:00:00Z"


@pytest.fixture
def stored(spark):
    dates = ["2020-06-01", "2022-06-01", "2023-06-01", "2023-07-01", "unknown"]
    return articles(
        spark, *(article(n, "Ana", published_at=date) for n, date in enumerate(dates))
    )


@pytest.fixture
def history(stored, tmp_path) -> History:
    return History.write(bylines(stored), str(tmp_path))


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), "key string, n int", ["key"], changes_per_snapshot=2
    )


def test_history_overwrite_removes_stale_year_partitions(spark, history):
    History.write(bylines(articles(spark, article(9, "Bo"))), history.folder)
    assert_rows_equal(
        History.open(spark, history.folder).read().select("id", "year"), [(9, 2024)]
    )


def test_failed_write_preserves_existing_history(stored, history):
    failing_df = bylines(stored).withColumn(
        "title", F.expr("string(raise_error('lost on purpose'))")
    )
    with pytest.raises(Exception, match="lost on purpose"):
        History.write(failing_df, history.folder)
    assert history.read().count() == 5


def test_year_on_year_report_prunes_unrelated_partitions(history, tmp_path):
    # Corrupt this partition so that any attempt to read it fails.
    for file in get_data_file_mtimes(tmp_path / "year=2020"):
        file.write_text("not Parquet")
    assert_rows_equal(
        year_on_year(history.read(), history.latest_year()),
        [("Orbit", 2023, 2, 1, 1.0)],
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, table):
    expected = {}
    for changes in (
        {"a": 1, "b": 1},
        {"a": 0, "c": 2},
        {"a": 3, "c": 0},
        {"b": 0},
        {"b": 5},
    ):
        previous = expected
        table.apply(
            spark.createDataFrame(list(changes.items()), table.schema), deleted="n = 0"
        )
        expected = {key: n for key, n in (previous | changes).items() if n}
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(before=table.last_commit()), previous.items())


def test_changes_are_evaluated_once_even_when_writing_snapshot(spark, table):
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluations(batches):
        evaluation_count.add(1)
        return batches

    changes_df = spark.range(1, numPartitions=1).selectExpr("'a' AS key", "1 AS n")
    for _ in range(5):
        table.apply(changes_df.mapInPandas(count_evaluations, table.schema))
    assert evaluation_count.value == 5
    assert len(list(Path(table.folder).glob("snapshot-*"))) == 2


def test_duplicate_commit_is_ignored(spark, table):
    for n in (1, 2):
        table.apply(spark.createDataFrame([("a", n)], table.schema), commit_no=7)
    assert_rows_equal(table.read(), [("a", 1)])


def test_failed_commit_preserves_previous_state(spark, table):
    df = spark.createDataFrame([("a", 1)], table.schema)
    table.apply(df)
    with pytest.raises(Exception, match="lost on purpose"):
        table.apply(df.withColumn("n", F.expr("int(raise_error('lost on purpose'))")))
    assert_rows_equal(table.read(), [("a", 1)])
    table.apply(df.withColumn("n", F.lit(2)))
    assert_rows_equal(table.read(), [("a", 2)])


def test_uncommitted_load_is_not_visible_and_is_reprocessed_once(spark, odd, tmp_path):
    deliveries_df = build_feed(
        spark, *(article(1, "Ana", load_no=load_no) for load_no in (1, 2, 2, 3))
    )
    dictionary = odd.dictionary()
    fact_table = IncrementalFactTable(spark, str(tmp_path))

    def fail_second_load(load_no):
        if load_no == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        append_loads(deliveries_df, dictionary, fact_table, check=fail_second_load)
    assert get_data_file_mtimes(tmp_path / "facts" / "load_no=2")
    assert_rows_equal(fact_table.read().select("load_no"), [(1,)])
    assert append_loads(deliveries_df, dictionary, fact_table) == [2, 3]
    assert append_loads(deliveries_df, dictionary, fact_table) == []
    assert_rows_equal(
        fact_table.read(),
        [(load_no, "Ana", "Orbit", "alpha", 1) for load_no in (1, 2, 3)],
    )
