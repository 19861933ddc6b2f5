"""Replay an extract from its response log without calling the service."""

import math
from collections.abc import Iterator, Mapping
from itertools import repeat
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import lookup
from newsloom.operators.ordering import first_per_key, number_rows, top_per_group
from newsloom.sources.collections import Requester
from newsloom.sources.pages import RESPONSE_ORDER, parse_pages, extract_records
from newsloom.sources.service import (
    RATE_LIMITED,
    PageResponse,
    Extract,
    RetryPolicy,
    fetch_windows,
)

_WINDOW_KEYS = ["endpoint", "page_offset", "page_limit"]


def replay_extract(log_df: DataFrame, max_attempts: int = RetryPolicy.tries) -> Extract:
    """Replay every window in ``log_df`` using its recorded responses in ``page_no`` order."""
    policy = RetryPolicy(
        max_attempts, rate_limit_waits=math.inf, sleep=lambda seconds: None
    )
    return fetch_windows(
        _recorded_windows(log_df, max_attempts), _recorded_responses, policy
    )


def recorded_service(
    log_df: DataFrame, page_cap: int, count: str = "total"
) -> Requester:
    """Build a requester that serves arbitrary windows from the listings in ``log_df``.

    Each listing is deduplicated by ID, keeping the first occurrence. Pages contain at most
    ``page_cap`` records. ``count`` is a SQL expression for the reported count and may reference
    ``endpoint`` and the actual ``total``. A single join serves all windows in a batch.
    """
    records_df = extract_records(parse_pages(log_df)).selectExpr(
        "endpoint", "id", "page_no", "place", "to_json(record) AS record"
    )
    deduplicated_df = first_per_key(records_df, ["endpoint", "id"], RESPONSE_ORDER)
    listing = number_rows(
        deduplicated_df, ["page_no", "place"], "number", within="endpoint"
    )
    totals_df = listing.frame.groupBy("endpoint").agg(F.expr("count(*) AS total"))
    end_expr = f"page_offset + least(page_limit, {page_cap})"
    body_expr = f"""concat(
        '{{', coalesce(concat('"count":', {count}, ','), ''),
        '"next":', if({end_expr} < total, concat('"?offset=', {end_expr}, '"'), 'null'),
        ',"results":[', array_join(shown.record, ','), ']}}') AS body"""

    def serve_windows(windows_df: DataFrame) -> Extract:
        pages_df = (
            windows_df.selectExpr(
                "*", f"explode(sequence(page_offset + 1, {end_expr})) AS number"
            )
            .join(listing.frame.drop("page_no"), ["endpoint", "number"], "left")
            .groupBy(*windows_df.columns)
            .agg(F.expr("sort_array(collect_list(struct(number, record))) AS shown"))
        )
        responses_df = lookup(
            pages_df, totals_df, ["endpoint"], "left", listing.size
        ).fillna(0, "total")
        return fetch_windows(
            responses_df.selectExpr(*windows_df.columns, body_expr),
            lambda page: [PageResponse(200, page["body"])],
        )

    return serve_windows


def _recorded_windows(log_df: DataFrame, max_attempts: int) -> DataFrame:
    """Return each window with up to its first ``max_attempts`` non-rate-limited responses.

    Rate-limited responses are only counted, so rows stay small regardless of the retry count.
    """
    is_rate_limited = f"status <=> {RATE_LIMITED}"
    metadata_df = log_df.select(*_WINDOW_KEYS, "page_no", "status")
    attempts_df = top_per_group(
        metadata_df.filter(f"NOT {is_rate_limited}"),
        _WINDOW_KEYS,
        "page_no",
        max_attempts,
        "try_no",
    )
    rate_limits_df = (
        lookup(
            metadata_df,
            attempts_df.selectExpr(*_WINDOW_KEYS, "page_no AS answer_no"),
            _WINDOW_KEYS,
            "left",
        )
        .groupBy(*_WINDOW_KEYS, "answer_no")
        .agg(
            F.expr(
                f"count_if({is_rate_limited} AND (page_no > answer_no) IS NOT TRUE) AS limits_so_far"
            )
        )
    )
    responses_df = rate_limits_df.join(
        log_df.selectExpr("page_no AS answer_no", "status", "body"), "answer_no"
    )
    response_expr = "struct(answer_no, limits_so_far, status, body)"
    return (
        responses_df.unionByName(
            rate_limits_df.filter("answer_no IS NULL"), allowMissingColumns=True
        )
        .groupBy(*_WINDOW_KEYS)
        .agg(F.expr(f"sort_array(collect_list({response_expr})) AS answers"))
    )


def _recorded_responses(window: Mapping[str, Any]) -> Iterator[PageResponse]:
    rate_limits_emitted = 0
    for response in window["answers"]:
        yield from repeat(
            PageResponse(RATE_LIMITED), response["limits_so_far"] - rate_limits_emitted
        )
        rate_limits_emitted = response["limits_so_far"]
        if response["answer_no"] is not None:
            yield PageResponse(
                response["status"], response["body"], response["answer_no"]
            )
