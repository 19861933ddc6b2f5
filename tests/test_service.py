"""Tests for API extraction using stubbed responses; no network requests are made."""

import gc
import io
import json
from itertools import repeat
from urllib.error import HTTPError

import pyarrow as pa
import pytest

from newsloom.plans.ingest import pull_whole_collections
from newsloom.sources.collections import fetch_collections, pull_collections
from newsloom.sources.pages import slice_listing
from newsloom.sources.service import (
    PageResponse,
    Extract,
    HttpFetcher,
    IncompleteExtractError,
    RetryPolicy,
    fetch_windows,
)
from tests.builders import page, pages
from tests.comparing import assert_rows_equal

WINDOW = "endpoint string, page_offset bigint, page_limit int"


def build_page_response(
    window, size: int, max_page_size: int = 100, **envelope
) -> PageResponse:
    record_ids = range(size)[window["page_offset"] :][
        : min(window["page_limit"], max_page_size)
    ]
    next_page = "more" if record_ids.stop < size else None
    results = [{"id": record_id} for record_id in record_ids]
    return PageResponse(
        200, json.dumps({"next": next_page, "results": results, **envelope})
    )


def test_fetches_every_page_exactly_once(spark):
    sizes = {"articles": 25, "blogs": 10, "reports": 0}
    request_count = spark.sparkContext.accumulator(0)

    def fetcher(window):
        request_count.add(1)
        yield build_page_response(
            window, sizes[window["endpoint"]], count=sizes[window["endpoint"]]
        )

    extract = fetch_collections(
        spark, fetcher, list(sizes), page_limit=10, connections=2
    )
    extract.require_complete()
    expected = [
        (endpoint, n, n) for endpoint, size in sizes.items() for n in range(size)
    ]
    assert_rows_equal(
        extract.listing().select("endpoint", "listing_position", "id"), expected
    )
    assert extract.pages.count() == request_count.value == 5


def test_fetches_all_records_despite_wrong_counts_and_partial_pages(spark):
    count_hints = {"low": {"count": 12}, "missing": {}, "high": {"count": 10**15}}

    def fetcher(window):
        max_page_size = 4 if window["page_offset"] == 14 else 7
        yield build_page_response(
            window, 50, max_page_size, **count_hints[window["endpoint"]]
        )

    extract = fetch_collections(
        spark, fetcher, list(count_hints), page_limit=10, connections=2
    )
    extract.require_complete()
    expected = [(endpoint, n, n) for endpoint in count_hints for n in range(50)]
    assert_rows_equal(
        extract.listing().select("endpoint", "listing_position", "id"), expected
    )


def test_remainder_of_partial_page_is_requested_in_one_batch(spark):
    page_sizes = {"articles": 7, "blogs": 10}
    batches = []

    def fetcher(window):
        yield build_page_response(window, 40, page_sizes[window["endpoint"]])

    def fetch_batch(windows_df):
        batches.append(fetch_windows(windows_df, fetcher))
        return batches[-1]

    extract = pull_collections(spark, fetch_batch, list(page_sizes), page_limit=40)
    extract.require_complete()
    expected = [(endpoint, n, n) for endpoint in page_sizes for n in range(40)]
    assert_rows_equal(
        extract.listing().select("endpoint", "listing_position", "id"), expected
    )
    nonempty_pages = [
        (endpoint, offset)
        for endpoint, size in page_sizes.items()
        for offset in range(0, 40, size)
    ]
    assert_rows_equal(
        extract.pages.filter("received > 0").select("endpoint", "page_offset"),
        nonempty_pages,
    )
    assert len(batches) == 2


@pytest.mark.parametrize(
    "trouble", [PageResponse(429), PageResponse(200, '{"next": "more", "results": []}')]
)
def test_failed_pull_preserves_previous_extract(spark, tmp_path, trouble):
    def fetch_and_save(fetcher) -> None:
        policy = RetryPolicy(sleep=lambda seconds: None)
        fetch_collections(spark, fetcher, ["articles"], 2, 1, policy).save(
            str(tmp_path)
        )

    fetch_and_save(lambda window: [build_page_response(window, 1)])
    with pytest.raises(IncompleteExtractError):
        fetch_and_save(
            lambda window: repeat(
                trouble if window["page_offset"] else build_page_response(window, 3)
            )
        )
    assert_rows_equal(Extract.load(spark, str(tmp_path)).listing().select("id"), [(0,)])


def test_pull_from_recorded_pages_returns_complete_listings(spark, generated_dir):
    result_df = pull_whole_collections(spark, generated_dir)
    pages_df = spark.read.parquet(f"{generated_dir}/api_pages.parquet")
    expected_df = slice_listing(
        pages_df, limit=10**9, offset=0, columns=result_df.columns[3:]
    )
    assert_rows_equal(result_df, map(tuple, expected_df.collect()))


def test_pull_preserves_null_text_and_skips_duplicates_and_empty_listings(
    spark, tmp_path
):
    listing_page = page(
        *({"id": record_id, "title": None} for record_id in range(250)), {"id": None}
    )
    pages_df = pages(
        spark, listing_page, listing_page, page(body=None), page(endpoint="blogs")
    )
    pages_df.write.parquet(f"{tmp_path}/api_pages.parquet")
    result_df = pull_whole_collections(spark, str(tmp_path))
    assert_rows_equal(
        result_df, [("articles", n, n, None, None, None, None) for n in range(250)]
    )


def test_rate_limits_back_off_and_only_failures_exhaust_retries(spark):
    success = PageResponse(200, '{"results": [{"id": 1}]}')
    responses = {
        0: [
            PageResponse(429),
            PageResponse(500),
            PageResponse(429),
            PageResponse(429),
            PageResponse(None),
            success,
        ],
        10: [
            PageResponse(503),
            PageResponse(200, '{"results": ['),
            PageResponse(200, "{}"),
            success,
        ],
    }
    sleep_seconds = spark.sparkContext.accumulator(0.0)
    windows_df = spark.createDataFrame(
        [("articles", 0, 10), ("articles", 10, 10)], WINDOW
    )
    extract = fetch_windows(
        windows_df,
        lambda window: responses[window["page_offset"]],
        RetryPolicy(sleep=sleep_seconds.add),
    )
    assert_rows_equal(extract.listing().select("attempts", "id"), [(6, 1)])
    assert_rows_equal(
        extract.failed_windows().select("page_offset", "attempts"), [(10, 3)]
    )
    assert sleep_seconds.value == 3 * 60 + 2 * (2 + 4)
    with pytest.raises(IncompleteExtractError):
        extract.require_complete()


def test_arrow_memory_per_task_is_bounded_for_large_windows(spark):
    def fetcher(window):
        arrow_bytes = sum(
            obj.nbytes for obj in gc.get_objects() if type(obj) is pa.RecordBatch
        )
        yield build_page_response(window, 40, count=arrow_bytes)

    windows_df = spark.range(40, numPartitions=1).selectExpr(
        "'articles' AS endpoint",
        "id AS page_offset",
        "1 AS page_limit",
        "space(1000000) AS body",
    )
    original_batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    extract = fetch_windows(windows_df, fetcher)
    assert_rows_equal(
        extract.listing().select("id"), [(record_id,) for record_id in range(40)]
    )
    assert (
        1_000_000 < extract.pages.selectExpr("max(count_hint)").first()[0] < 10_000_000
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_batch_bytes
    )


def test_http_fetcher_converts_errors_to_responses():
    class FakeResponse(io.BytesIO):
        status = 200

    outcomes = [
        HTTPError("", 429, "", None, None),
        TimeoutError(),
        FakeResponse("{é}".encode()),
    ]
    urls = []

    def open_url(url, timeout):
        urls.append(url)
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    fetcher = HttpFetcher("https://news.example/v4/", open_url=open_url)
    responses = fetcher({"endpoint": "blogs", "page_limit": 10, "page_offset": 20})
    assert [next(responses) for _ in range(3)] == [
        PageResponse(429),
        PageResponse(None),
        PageResponse(200, "{é}"),
    ]
    assert urls == ["https://news.example/v4/blogs?limit=10&offset=20"] * 3
