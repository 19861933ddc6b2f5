"""Read a paginated web service into a DataFrame, with each task fetching its own windows.

A request window is a row with ``endpoint``, ``page_offset`` and ``page_limit``.
A page fetcher lazily yields the responses to successive requests for a window;
each request is only sent when the iterator advances.
"""

import http.client
import json
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.schemas import PAGE_SCHEMA, RECORD_FIELDS
from newsloom.session import size_at_most
from newsloom.sources.pages import elements, field_expressions, parse_pages
from newsloom.workspace import store

log = logging.getLogger(__name__)

ENDPOINTS = ("articles", "blogs", "reports")

# Maximum number of records per request.
FULL_PAGE_SIZE = 2553

RATE_LIMITED = 429

_FETCH_RESULT_SCHEMA = f"{PAGE_SCHEMA}, attempts bigint, usable boolean, received int, is_last boolean, count_hint bigint"
_FETCH_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "page_no": pa.int64(),
        "endpoint": pa.string(),
        "page_limit": pa.int32(),
        "page_offset": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "body": pa.string(),
        "attempts": pa.int64(),
        "usable": pa.bool_(),
        "received": pa.int32(),
        "is_last": pa.bool_(),
        "count_hint": pa.int64(),
    }
)

# Response bodies can be several megabytes, so keep batches small to limit memory use.
_PAGES_PER_BATCH = 64
_BYTES_PER_BATCH = 2 << 20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_WINDOWS_PER_BLOCK = 10_000


class IncompleteExtractError(RuntimeError):
    """Raised when windows exhaust their retries or the pages do not form complete collections."""


class PageResponse(NamedTuple):
    """One response; ``status`` is None after a timeout. ``page_no`` defaults to the window's."""

    status: int | None
    body: str | None = None
    page_no: int | None = None


PageFetcher = Callable[[Mapping[str, Any]], Iterable[PageResponse]]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limits and backoff settings.

    Rate-limited responses do not count toward ``tries``, but a window fails if it is still
    rate limited after ``rate_limit_waits`` waits.
    """

    tries: int = 3
    first_backoff_seconds: float = 2.0
    rate_limit_seconds: float = 60.0
    rate_limit_waits: float = 60
    sleep: Callable[[float], None] = time.sleep


@dataclass(frozen=True)
class HttpFetcher:
    """A page fetcher that requests ``<base_url>/<endpoint>?limit=...&offset=...``."""

    base_url: str
    timeout_seconds: float = 60.0
    open_url: Callable = urllib.request.urlopen

    def __call__(self, window: Mapping[str, Any]) -> Iterator[PageResponse]:
        """Yield responses for the window indefinitely, sending one request per iteration."""
        query = f"limit={window['page_limit']:d}&offset={window['page_offset']:d}"
        while True:
            yield self.get(f"{urllib.parse.quote(window['endpoint'])}?{query}")

    def get(self, resource: str) -> PageResponse:
        """Send one GET request for a page or a single object such as ``info``."""
        url = f"{self.base_url.rstrip('/')}/{resource}"
        try:
            with self.open_url(url, timeout=self.timeout_seconds) as response:
                return PageResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except urllib.error.HTTPError as error:
            return PageResponse(error.code)
        except (OSError, http.client.HTTPException):
            return PageResponse(None)


@dataclass(frozen=True)
class Extract:
    """The final response for each window, materialized to avoid calling the service again."""

    pages: DataFrame
    failed_count: int = 0
    inconsistent: tuple[str, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved extract."""
        return cls(spark.read.schema(_FETCH_RESULT_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Validate that the extract is complete, then overwrite its endpoints' partitions.

        New files are staged and swapped in on commit, so a failure preserves the existing data.
        """
        self.require_complete()
        writer = self.pages.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path, "overwrite", "endpoint")

    def failed_windows(self) -> DataFrame:
        """Return the windows without a usable page, which can be retried with ``fetch_windows``."""
        return self.pages.filter("NOT usable").drop("body", "usable")

    def report_failures(self, sample_size: int = 10) -> None:
        """Log the count and a sample of failed windows, if there are any."""
        if self.failed_count:
            failed_df = self.failed_windows().select(
                "endpoint", "page_offset", "page_limit"
            )
            samples = [tuple(window) for window in failed_df.take(sample_size)]
            log.warning("%d windows failed, among them %s", self.failed_count, samples)

    def require_complete(self) -> None:
        """Raise on failed windows or missing records, so partial data never replaces full data."""
        self.report_failures()
        if self.failed_count:
            raise IncompleteExtractError(
                f"{self.failed_count} windows gave no usable page"
            )
        if self.inconsistent:
            raise IncompleteExtractError(
                f"Records are missing from {', '.join(self.inconsistent)}"
            )

    def listing(self) -> DataFrame:
        """Return all elements of usable pages with ``listing_position`` and the declared fields."""
        field_names = (name for name in RECORD_FIELDS if name != "type")
        return elements(parse_pages(self.pages.filter("usable"))).selectExpr(
            "endpoint",
            "page_no",
            "page_offset + place AS listing_position",
            "attempts",
            *field_expressions(*field_names),
        )


def fetch_windows(
    windows_df: DataFrame,
    fetcher: PageFetcher,
    policy: RetryPolicy | None = None,
    connections: int | None = None,
) -> Extract:
    """Fetch every window using ``connections`` tasks, or the existing partitioning if unset."""
    policy = policy or RetryPolicy()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return _to_record_batches(
            _fetch_with_retries(window, fetcher, policy) for window in rows
        )

    partitioned_df = (
        windows_df.repartition(connections, "endpoint", "page_offset")
        if connections
        else windows_df
    )
    # Cap the Arrow batch size because windows may contain full response bodies, as in a replay.
    with size_at_most(windows_df.sparkSession, _ARROW_BATCH_BYTES, _BYTES_PER_BATCH):
        materialized = store(
            partitioned_df.mapInArrow(fetch_partition, _FETCH_RESULT_SCHEMA),
            failed=F.expr("count_if(NOT usable)"),
        )
    return Extract(materialized.frame, materialized.totals["failed"])


def split_into_windows(ranges_df: DataFrame, page_limit: int | str) -> DataFrame:
    """Split offset ranges (``endpoint``, ``gap_start``, ``missing_count``) into request windows.

    ``page_limit`` is a number or a column name. Each window uses its offset as ``page_no`` so
    that response order matches listing order. Large ranges are first split into blocks and
    distributed across tasks.
    """
    block_size_expr = f"{_WINDOWS_PER_BLOCK}L * {page_limit}"
    offsets_expr = f"sequence(block_start, least(block_start + {block_size_expr}, gap_end) - 1, {page_limit})"
    return (
        ranges_df.filter("missing_count > 0")
        .selectExpr("*", "gap_start + missing_count AS gap_end")
        .selectExpr(
            "*",
            f"explode(sequence(gap_start, gap_end - 1, {block_size_expr})) AS block_start",
        )
        .repartition(
            ranges_df.sparkSession.sparkContext.defaultParallelism, "block_start"
        )
        .selectExpr("*", f"explode({offsets_expr}) AS page_offset")
        .selectExpr(
            "endpoint",
            "page_offset",
            f"int(least({page_limit}, gap_end - page_offset)) AS page_limit",
            "page_offset AS page_no",
        )
    )


def _to_record_batches(results: Iterable[dict[str, Any]]) -> Iterator[pa.RecordBatch]:
    """Buffer fetch results into Arrow batches, flushing at the page count or size limit."""
    buffer, buffer_size = [], 0
    for result in results:
        buffer.append(result)
        buffer_size += len(result["body"] or "")
        if len(buffer) == _PAGES_PER_BATCH or buffer_size >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, _FETCH_RESULT_ARROW_SCHEMA)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _FETCH_RESULT_ARROW_SCHEMA)


def _fetch_with_retries(
    window: Mapping[str, Any], fetcher: PageFetcher, policy: RetryPolicy
) -> dict[str, Any]:
    """Request a window until a response is usable or retries or rate-limit waits are exhausted."""
    response = PageResponse(None)
    attempts = 0
    failures = 0
    metadata = None
    for response in fetcher(window):
        attempts += 1
        if response.status == RATE_LIMITED:
            if attempts - failures > policy.rate_limit_waits:
                break
            policy.sleep(policy.rate_limit_seconds)
            continue
        metadata = _parse_page_metadata(response)
        if metadata or failures + 1 == policy.tries:
            break
        policy.sleep(policy.first_backoff_seconds * 2**failures)
        failures += 1
    return {
        **window,
        **(metadata or {}),
        "page_no": (
            window.get("page_no") if response.page_no is None else response.page_no
        ),
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        "status": response.status,
        "body": response.body,
        "attempts": attempts,
        "usable": metadata is not None,
    }


def _parse_page_metadata(response: PageResponse) -> dict[str, Any] | None:
    """Return the page's pagination metadata, or None if the page is unusable.

    If ``next`` is absent, an empty page marks the end of the collection.
    """
    if response.status != 200 or response.body is None:
        return None
    try:
        # Python accepts NaN and Infinity, which are not valid JSON; ``int`` rejects them.
        body = json.loads(response.body, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    if not isinstance(body, dict) or not isinstance(
        results := body.get("results"), list
    ):
        return None
    count = body.get("count")
    return {
        "received": len(results),
        "is_last": body["next"] is None if "next" in body else not results,
        "count_hint": count if type(count) is int and count.bit_length() < 64 else None,
    }
