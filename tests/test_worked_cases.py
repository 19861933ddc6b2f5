"""Report tests on small tables with hand-computed results. All articles and names are fictional."""

from datetime import date, datetime

import pytest

from newsloom.plans import changes, ingest, reports
from tests import odd_tables
from tests.builders import FETCHED_AT, article

DICTIONARY = odd_tables.build_dictionary_rows(
    [("launches", "rocket"), ("science", "moon")]
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables: list[dict]) -> list[tuple]:
        input_dir = odd_tables.write(
            {"category_keywords": DICTIONARY} | tables, tmp_path
        )
        return [tuple(row) for row in query(spark, input_dir).collect()]

    return run_query


def build_delivery_rows(*loads: list[dict]) -> list[dict]:
    rows = [
        row | {"load_no": load_no}
        for load_no, load in enumerate(loads, 1)
        for row in load
    ]
    return [
        row | {"delivery_no": index, "fetched_at": FETCHED_AT}
        for index, row in enumerate(rows)
    ]


def test_forecast_extrapolates_linear_trends_and_clamps_at_zero(run):
    articles = [article(0, summary="rocket", published_at="2021-12-31")]
    for month in range(36):
        published_at = f"{2022 + month // 12}-{month % 12 + 1:02}-15"
        for summary in ["rocket"] * (month + 1) + ["moon"] * (36 - month) + [""]:
            articles.append(
                article(len(articles), summary=summary, published_at=published_at)
            )

    rows = sorted(run(reports.forecast_category_volume, articles=articles))

    months = [date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1)]
    categories = ["", "launches", "science"]
    assert [row[:2] for row in rows] == [
        (name, month) for name in categories for month in months
    ]
    assert [row[2] for row in rows] == pytest.approx([0, 0, 0, 1, 1, 1, -1, -1, -1])
    assert [row[3] for row in rows] == pytest.approx([1, 1, 1, 37, 38, 39, 0, 0, 0])


def test_cube_distinguishes_null_site_from_all_sites_total(run):
    articles = [
        article(1, "Ana", "Ana", None),
        article(2, "Ana", "Bo", news_site=None),
        article(3, summary="moon"),
    ]
    rows = run(reports.news_cube, articles=articles)

    orbit_site = (3, 1, 1)
    null_site = (2, 1, 2)
    all_sites = (5, 2, 2)
    assert len(rows) == 12
    assert {row[:4]: row[4:] for row in rows} == {
        (0, 2024, "Orbit", "launches"): orbit_site,
        (0, 2024, None, "launches"): null_site,
        (1, 2024, "Orbit", None): orbit_site,
        (1, 2024, None, None): null_site,
        (2, 2024, None, "launches"): all_sites,
        (3, 2024, None, None): all_sites,
        (4, None, "Orbit", "launches"): orbit_site,
        (4, None, None, "launches"): null_site,
        (5, None, "Orbit", None): orbit_site,
        (5, None, None, None): null_site,
        (6, None, None, "launches"): all_sites,
        (7, None, None, None): all_sites,
    }


def test_change_report_compares_each_load_with_latest_prior_version(run):
    existing_articles = [article(1), article(2), article(3, updated_at=None)]
    first_load = [
        article(1, updated_at="2024-07-01"),
        article(1, updated_at="2024-12-01"),
        article(2, updated_at="2024-05-01T02:00:00+02:00"),
        article(3, updated_at="unknown"),
        article(4, published_at="2024-12-02T00:00:00Z"),
        article(5, published_at="2024-12-01T23:59:59Z"),
    ]
    second_load = [
        article(1, updated_at="2024-06-01"),
        article(2, updated_at=None),
        article(4),
    ]
    third_load = [article(1, updated_at="2024-08-01")]

    feed = build_delivery_rows(first_load, second_load, third_load)
    rows = run(
        changes.load_change_report, articles=existing_articles, article_feed=feed
    )

    # Columns: load number, row count, distinct ID count, then new, revised, stale, unchanged and late ID counts.
    assert sorted(rows) == [
        (1, 6, 5, 2, 1, 0, 2, 1),
        (2, 3, 3, 0, 0, 2, 1, 0),
        (3, 1, 1, 0, 1, 0, 0, 0),
    ]


def test_version_stays_current_until_content_changes(run):
    feed = [
        article(1, "Bo", "Ana", title="Second", updated_at="2024-08-01"),
        article(1, "Ana", "Bo", title="First", updated_at="2024-06-01"),
        article(1, "Ana", "Bo", title="Overtaken", updated_at="2024-07-01"),
        article(1, "Ana", "Bo", title="Second", updated_at="2024-07-01T02:00:00+02:00"),
        article(1, title="Undated", updated_at="unknown"),
        article(2, title="Delivered"),
    ]
    existing_articles = [
        article(1, "Ana", "Bo", title="First"),
        article(2),
        article(3, updated_at=None),
    ]

    rows = run(
        changes.article_version_history,
        articles=existing_articles,
        article_feed=build_delivery_rows(feed),
    )

    may, july, august = (datetime(2024, month, 1) for month in (5, 7, 8))
    assert sorted(rows) == [
        (1, 1, may, july, "First", "Orbit"),
        (1, 2, july, august, "Second", "Orbit"),
        (1, 3, august, None, "Second", "Orbit"),
        (2, 1, may, None, "Delivered", "Orbit"),
    ]


def test_schema_drift_compares_with_last_load_containing_valid_json_object(run):
    raw_lines = [
        (1, '{"id": 1, "title": "A", "note": null}'),
        (2, '{"id": 2, "cut": '),
        (2, "[1]"),
        (3, '{"id": 3, "Title": "B", "note": null}'),
        (3, '{"id": "4", "links": {"id": true}}'),
    ]
    lines = [
        {"line_no": n, "load_no": load, "line": line}
        for n, (load, line) in enumerate(raw_lines)
    ]

    assert sorted(run(ingest.schema_drift_report, landing_lines=lines)) == [
        (1, "id", "added", None, "number"),
        (1, "note", "added", None, ""),
        (1, "title", "added", None, "string"),
        (3, "Title", "added", None, "string"),
        (3, "id", "retyped", "number", "number,string"),
        (3, "links", "added", None, "object"),
        (3, "title", "removed", "string", None),
    ]
