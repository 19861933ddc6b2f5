"""Tests for stream recovery from a failure between the sink write and the checkpoint commit."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from newsloom.operators.categories import CategoryDictionary
from newsloom.sources.landing import decode_lines
from newsloom.streaming import counts
from newsloom.streaming.bursts import BurstTracker
from newsloom.streaming.fact import IncrementalFact
from newsloom.streaming.history import DeliveryHistory
from newsloom.streaming.landing import BookmarkedReader, PageLanding
from newsloom.streaming.repeats import deduplicate_stream
from newsloom.streaming.runs import run_available_now
from tests.builders import article, build_feed, page, pages
from tests.comparing import assert_rows_equal, physical_plan, corrupt_files


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Run a job on two micro-batches. The second fails after writing its output and is replayed."""
    attempts = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def flaky_foreach_batch(writer, apply_batch):
        def process_batch(batch_df, batch_no):
            apply_batch(batch_df, batch_no)
            attempts.append(batch_no)
            if attempts == [0, 1]:
                raise InterruptedError("crashed on purpose")

        return original_foreach_batch(writer, process_batch)

    def run(build_writer, first_df, second_df):
        input_dir = f"{tmp_path}/inbox"
        checkpoint_dir = f"{tmp_path}/progress"
        first_df.write.parquet(input_dir)
        stream_df = spark.readStream.schema(first_df.schema).parquet(input_dir)
        run_available_now(build_writer(stream_df), checkpoint_dir)
        second_df.write.mode("append").parquet(input_dir)
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            run_available_now(build_writer(stream_df), checkpoint_dir)
        run_available_now(build_writer(stream_df), checkpoint_dir)
        assert attempts == [0, 1, 1]

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", flaky_foreach_batch)
    return run


def test_page_landing_deduplicates_by_id(spark, tmp_path, run_with_a_crash):
    landing = PageLanding(spark, f"{tmp_path}/landing")
    later_pages = (
        page(article(1, title="Edited"), article(2), page_no=1),
        page(status=500, page_no=2),
    )
    run_with_a_crash(
        landing.writer, pages(spark, page(article(1))), pages(spark, *later_pages)
    )
    assert_rows_equal(
        decode_lines(landing.lines()).select("id", "title"),
        [(1, "No. 1"), (2, "No. 2")],
    )
    assert_rows_equal(landing.unusable_pages.read().select("page_no"), [(2,)])


def test_history_stores_each_delivery_exactly_once(
    spark, odd, tmp_path, run_with_a_crash
):
    history = DeliveryHistory(spark, f"{tmp_path}/history", odd.enricher())
    original = article(1, "Ana")
    run_with_a_crash(
        history.writer,
        build_feed(spark, original),
        build_feed(spark, original, original),
    )
    history_df = history.read().select("delivery_no", "id", "year", "entity_company")
    assert_rows_equal(history_df, [(0, 1, 2024, "Acme"), (1, 1, 2024, "Acme")])


def test_deduplication_does_not_send_text_columns_to_python(spark):
    duplicates_df = build_feed(
        spark, *(article(n % 2, delivery_no=n % 2) for n in range(20))
    )
    deduplicated_df = deduplicate_stream(duplicates_df, ["delivery_no"])
    (udf_call,) = (
        line
        for line in physical_plan(deduplicated_df).splitlines()
        if "is_first_in_batch" in line
    )
    assert "summary" not in udf_call
    assert_rows_equal(deduplicated_df.select("id"), [(0,), (1,)])


def test_daily_topics_count_late_rows_once_with_large_dictionary(
    spark, tmp_path, run_with_a_crash
):
    keywords = {"filler": [f"word{n}" for n in range(1000)], "alpha": ["rocket"]}
    dictionary = CategoryDictionary.from_mapping(spark, keywords)
    topics = counts.DailyTopics(spark, f"{tmp_path}/topics", dictionary)
    table = topics.counts
    run_with_a_crash(
        topics.writer,
        build_feed(spark, article(1)),
        build_feed(
            spark, article(1), article(2), article(3, published_at="1999-01-01")
        ),
    )
    assert_rows_equal(
        table.read(), [(date(2024, 5, 1), "alpha", 2), (date(1999, 1, 1), "alpha", 1)]
    )


def test_revision_retracts_previous_bylines_exactly_once(
    spark, odd, tmp_path, run_with_a_crash
):
    job = IncrementalFact(spark, f"{tmp_path}/fact", odd.dictionary())
    revised = article(1, "Cy", delivery_no=5)
    stale = article(2, "Di", delivery_no=6, updated_at="2020-01-01")
    initial_df = build_feed(spark, article(1, "Ana", "Bo"), article(2, "Ana"))
    run_with_a_crash(job.writer, initial_df, build_feed(spark, revised, stale))
    assert_rows_equal(
        job.fact.read(), [("Ana", "Orbit", "alpha", 1), ("Cy", "Orbit", "alpha", 1)]
    )


def test_late_event_merges_two_bursts(spark, odd, tmp_path, run_with_a_crash):
    def build_batch(*id_day_pairs):
        return build_feed(
            spark,
            *(article(n, published_at=f"2024-05-{day}") for n, day in id_day_pairs),
        )

    tracker = BurstTracker(spark, f"{tmp_path}/bursts", odd.gazetteer(["ORG"]))
    run_with_a_crash(
        tracker.writer, build_batch((1, 11), (2, 15), (3, 18)), build_batch((1, 13))
    )
    assert_rows_equal(
        tracker.bursts.read(),
        [
            ("Acme", datetime(2024, 5, 11), datetime(2024, 5, 15), 2),
            ("Acme", datetime(2024, 5, 18), datetime(2024, 5, 18), 1),
        ],
    )


def test_sliding_counts_are_idempotent_on_batch_replay(
    spark, tmp_path, run_with_a_crash
):
    table = counts.activity_table(spark, f"{tmp_path}/activity")
    run_with_a_crash(
        lambda stream_df: counts.build_upsert_writer(
            counts.sliding_activity(stream_df, days=1), table
        ),
        build_feed(spark, article(1)),
        build_feed(spark, article(1), article(1), article(2)),
    )
    assert_rows_equal(table.read(), [(date(2024, 5, 1), "Orbit", 2, 3)])


def test_burst_tracker_prunes_unrelated_month_partitions(spark, odd, tmp_path):
    def build_batch(*days):
        return build_feed(
            spark, *(article(int(day[-2:]), published_at=day) for day in days)
        )

    tracker = BurstTracker(spark, str(tmp_path), odd.gazetteer(["ORG"]))
    tracker.apply_batch(build_batch("2020-01-31", "2022-01-15"), 0)
    corrupt_files(tmp_path / "events" / "batch_no=0" / f"month={12 * 2022}")
    tracker.apply_batch(build_batch("2020-02-01", "2024-01-20"), 1)
    bursts_df = tracker.bursts.read().selectExpr("year(burst_start)", "article_count")
    assert_rows_equal(bursts_df, [(2020, 2), (2022, 1), (2024, 1)])


def test_landing_prunes_unrelated_id_range_partitions(spark, tmp_path):
    landing = PageLanding(spark, str(tmp_path))
    high_id = 10**9
    landing.apply_batch(pages(spark, page(article(1), article(high_id))), 0)
    corrupt_files(tmp_path / "ids" / "batch_no=0" / "id_range=0")
    landing.apply_batch(pages(spark, page(article(high_id), article(high_id + 1))), 1)
    assert_rows_equal(
        decode_lines(landing.lines()).select("id"), [(1,), (high_id,), (high_id + 1,)]
    )


def test_failed_run_does_not_advance_bookmark(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    reader = BookmarkedReader(
        spark, str(landing_dir), f"{tmp_path}/table", f"{tmp_path}/bookmark"
    )
    (landing_dir / "a.json").write_text('{"id": 1}\n')
    reader.run(1)
    # Deliberately unreadable: the file has a .gz extension but is not compressed.
    (landing_dir / "b.json.gz").write_text("not compressed")
    with pytest.raises(StreamingQueryException):
        reader.run(2)
    (landing_dir / "b.json.gz").write_bytes(gzip.compress(b'{"id": 2}\n'))
    reader.run(3)
    reader.run(4)
    assert_rows_equal(reader.read().select("id", "run_no"), [(1, 1), (2, 3)])
