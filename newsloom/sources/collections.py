"""Fetch complete collections from a service with unreliable counts and truncated pages.

Windows are requested in batches. Each batch covers the remainder of every truncated page, plus
the next offset range of each collection whose end is still unknown. Both are split into windows
matching the page size observed from the service. The reported count is only a hint for sizing
the next range.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.columns import literal
from newsloom.sources.service import (
    FULL_PAGE_SIZE,
    Extract,
    PageFetcher,
    RetryPolicy,
    fetch_windows,
    split_into_windows,
)

# Fetches the pages for a DataFrame of request windows.
Requester = Callable[[DataFrame], Extract]

# Caps the growth of the total requested range per batch, however high the reported count is.
_MAX_GROWTH_FACTOR = 256

_OFFSET_RANGES_TYPE = "array<struct<endpoint: string, gap_start: bigint, missing_count: bigint, step: int>>"


@dataclass
class _CollectionProgress:
    """Pagination state for one collection, based on the responses received so far."""

    step: int
    planned: int = 0
    received: int = 0
    count_hint: int = 0
    end: int | None = None

    def next_stretch(self) -> dict[str, int]:
        start = self.planned
        target_end = self.count_hint if self.count_hint > start else 2 * start
        self.planned = max(
            min(target_end, _MAX_GROWTH_FACTOR * start), start + self.step
        )
        return {
            "gap_start": start,
            "missing_count": self.planned - start,
            "step": self.step,
        }

    def take_in(self, summary: Row) -> None:
        self.received += summary.received
        self.count_hint = summary.count_hint or 0
        if summary.short_pages:
            self.step = summary.longest
        if summary.end is not None:
            self.end = summary.end if self.end is None else min(self.end, summary.end)


def fetch_collections(
    spark: SparkSession,
    fetcher: PageFetcher,
    endpoints: Sequence[str],
    page_limit: int = FULL_PAGE_SIZE,
    connections: int = 8,
    policy: RetryPolicy | None = None,
) -> Extract:
    """Fetch complete collections with ``fetcher``, distributed across ``connections`` tasks."""
    requester = partial(
        fetch_windows, fetcher=fetcher, policy=policy, connections=connections
    )
    return pull_collections(spark, requester, endpoints, page_limit)


def fetch_page(
    spark: SparkSession,
    fetcher: PageFetcher,
    endpoints: Sequence[str],
    limit: int,
    offset: int,
) -> Extract:
    """Fetch a single page from each collection."""
    offset_range = {"gap_start": offset, "missing_count": limit, "step": limit}
    return fetch_windows(
        _build_request_windows(spark, dict.fromkeys(endpoints, offset_range)), fetcher
    )


def pull_collections(
    spark: SparkSession,
    requester: Requester,
    endpoints: Sequence[str],
    page_limit: int = FULL_PAGE_SIZE,
) -> Extract:
    """Request windows until every collection is exhausted or a window fails permanently.

    The extract is complete only if every offset before each collection's end was received.
    """
    progress = {endpoint: _CollectionProgress(page_limit) for endpoint in endpoints}
    is_truncated = "received < page_limit AND NOT is_last"
    extract, gaps_df = None, None
    while True:
        next_ranges = {
            name: state.next_stretch()
            for name, state in progress.items()
            if state.end is None
        }
        batch = requester(_build_request_windows(spark, next_ranges, gaps_df))
        extract = (
            replace(batch, pages=extract.pages.unionByName(batch.pages))
            if extract
            else batch
        )
        if batch.failed_count:
            return extract

        summaries_df = batch.pages.groupBy("endpoint").agg(
            F.expr("sum(least(received, page_limit)) AS received"),
            F.expr("max(least(received, page_limit)) AS longest"),
            F.expr("max(count_hint) AS count_hint"),
            F.expr("min(if(is_last, page_offset + received, NULL)) AS end"),
            F.expr(f"count_if({is_truncated}) AS short_pages"),
            F.expr("bool_or(received = 0 AND NOT is_last) AS is_stuck"),
        )
        truncated_count = 0
        for summary in summaries_df.collect():
            if summary.is_stuck:
                return replace(extract, inconsistent=(summary.endpoint,))
            progress[summary.endpoint].take_in(summary)
            truncated_count += summary.short_pages
        if not truncated_count and all(
            state.end is not None for state in progress.values()
        ):
            inconsistent = tuple(
                name for name, state in progress.items() if state.received != state.end
            )
            return replace(extract, inconsistent=inconsistent)
        page_sizes = {name: state.step for name, state in progress.items()}
        gaps_df = batch.pages.filter(is_truncated).selectExpr(
            "endpoint",
            "page_offset + received AS gap_start",
            "page_limit - received AS missing_count",
            f"{literal(page_sizes, 'map<string, int>')}[endpoint] AS step",
        )


def _build_request_windows(
    spark: SparkSession,
    ranges: dict[str, dict[str, int]],
    gaps_df: DataFrame | None = None,
) -> DataFrame:
    rows = [
        {"endpoint": endpoint, **offset_range}
        for endpoint, offset_range in ranges.items()
    ]
    ranges_df = spark.sql(f"SELECT inline({literal(rows, _OFFSET_RANGES_TYPE)})")
    return split_into_windows(
        ranges_df if gaps_df is None else ranges_df.unionByName(gaps_df), "step"
    )
